"""Helpers for building test tables and comparing results."""

from collections.abc import Container, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerhouse import schemas
from ledgerhouse.sources import tables

TABLES = (
    "bank_txns",
    "txn_extracts",
    "accounts",
    "accounts_previous",
    "account_changes",
    "terminals",
    "terminal_snapshots",
    "blocklist",
    "blocklist_previous",
    "txn_reviews",
    "branches",
)

parse_ts = datetime.fromisoformat


def write_inputs(input_dir: Path, **rows: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted values are null."""
    input_dir.mkdir(exist_ok=True)
    for name in TABLES:
        schema = to_arrow_schema(
            getattr(schemas, name.removesuffix("_previous").upper())
        )
        table = pa.Table.from_pylist(rows.get(name, []), schema)
        pq.write_table(table, input_dir / f"{name}.parquet")
    return str(input_dir)


def create_df(
    spark: SparkSession, rows: Sequence[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_delivery(
    txn_id: int, txn_ts: str, amount: str | None = "10", **values: object
) -> dict:
    """Build an approved payment on account 1, received at ``txn_ts``; ``values`` overrides fields."""
    return {
        "txn_id": txn_id,
        "txn_ts": parse_ts(txn_ts),
        "account_id": 1,
        "terminal_id": 1,
        "txn_type": "PAYMENT",
        "status": "APPROVED",
        "amount": amount and Decimal(amount),
        **values,
        "received_at": parse_ts(values.get("received_at", txn_ts)),
    }


def make_block_order(
    account_id: int, start: str = "2024-01-01", end: str | None = None
) -> dict:
    """Build a blocklist record for an account."""
    return {
        "account_id": account_id,
        "blocked_from": parse_ts(start),
        "blocked_to": end and parse_ts(end),
    }


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return _sort_nulls_first(
        map(tuple, (df.select(*columns) if columns else df).collect())
    )


def run_sql(input_dir: str, sql: str, **named_dfs: DataFrame) -> pa.Table:
    """Run DuckDB SQL against the input tables and any DataFrames passed by name."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'"
            )
        for name, df in named_dfs.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(sql))


def assert_matches_sql(
    df: DataFrame, input_dir: str, sql: str, **named_dfs: DataFrame
) -> int:
    """Assert that schema and rows match DuckDB within float tolerance; return the row count."""
    actual, expected = df.toArrow(), run_sql(input_dir, sql, **named_dfs)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.select(exact_cols).to_pylist() == expected.select(exact_cols).to_pylist()
    )
    for name in float_cols:
        expected_values = pytest.approx(
            expected[name].drop_null().to_pylist(), rel=1e-9, abs=1e-9
        )
        assert actual[name].is_null() == expected[name].is_null(), name
        assert actual[name].drop_null().to_pylist() == expected_values, name
    return actual.num_rows


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate the job being killed."""


def list_data_files_by_partition(table_path: Path) -> dict[str, set[str]]:
    """Return a table's data file names, keyed by partition value."""
    partition_dirs = table_path.glob("*=*")
    return {
        d.name.split("=")[1]: {file.name for file in d.glob("part-*")}
        for d in partition_dirs
    }


def corrupt_partitions_except(
    table_path: Path, intact_partitions: Container[str]
) -> None:
    """Corrupt all data files outside ``intact_partitions`` so that any read of them fails."""
    for file in table_path.glob("*=*/part-*"):
        if file.parent.name.split("=")[1] not in intact_partitions:
            file.write_bytes(b"spoiled for the test")


def get_final_physical_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_nulls_first(rows: Iterator[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
