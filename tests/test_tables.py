"""Tests that table writes modify only the affected data and are safe to interrupt."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from ledgerhouse import scratch
from ledgerhouse.schemas import BANK_TXNS, DATE, LONG, TEXT, schema
from ledgerhouse.sources.inputs import SchemaMismatch, read_table
from ledgerhouse.sources.tables import DayTable
from ledgerhouse.warehouse.facts import FactTable
from tests.support import (
    list_data_files_by_partition,
    make_delivery,
    create_df,
    collect_sorted,
)

COUNTERS_SCHEMA = schema(txn_date=DATE, name=TEXT, n=LONG)
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def counters(spark, tmp_path):
    table = DayTable(spark, f"{tmp_path}/counters", COUNTERS_SCHEMA)
    table.replace(
        create_df(
            spark,
            [(day, "a", 1) for day in (MONDAY, TUESDAY, WEDNESDAY)],
            COUNTERS_SCHEMA,
        )
    )
    return table


def increment_counters(df):
    return df.withColumn("n", col("n") + 1)


def test_replace_clears_partition_without_new_rows_and_preserves_other_files(
    spark, counters
):
    files_before = list_data_files_by_partition(Path(counters.path))
    counters.replace(
        create_df(spark, [(MONDAY, "b", 2)], COUNTERS_SCHEMA), [MONDAY, TUESDAY]
    )
    assert collect_sorted(counters.read()) == [(MONDAY, "b", 2), (WEDNESDAY, "a", 1)]
    assert (
        list_data_files_by_partition(Path(counters.path))["2024-01-03"]
        == files_before["2024-01-03"]
    )


def test_merged_table_is_readable_as_plain_parquet(spark, counters):
    counters.merge(
        create_df(spark, [(MONDAY, "b", 2), (TUESDAY, "a", 5)], COUNTERS_SCHEMA),
        ["txn_date", "name"],
    )
    rows = collect_sorted(spark.read.parquet(counters.path), *COUNTERS_SCHEMA.names)
    assert rows == [
        (MONDAY, "a", 1),
        (MONDAY, "b", 2),
        (TUESDAY, "a", 5),
        (WEDNESDAY, "a", 1),
    ]
    assert not list(Path(counters.path).glob("_staged/*"))


def test_upsert_moves_corrected_fact_to_new_partition_and_ignores_stale_records(
    spark, tmp_path
):
    facts = FactTable(spark, f"{tmp_path}/facts")
    original_df = create_df(
        spark,
        [make_delivery(1, "2024-01-01"), make_delivery(2, "2024-01-03")],
        BANK_TXNS,
    )
    facts.upsert(original_df)
    assert facts.upsert(
        create_df(spark, [make_delivery(1, "2024-01-02")], BANK_TXNS)
    ) == {MONDAY, TUESDAY}
    facts.upsert(original_df)
    assert collect_sorted(facts.read(), "txn_id", "txn_date") == [
        (1, TUESDAY),
        (2, WEDNESDAY),
    ]


def test_schema_mismatch_reports_missing_and_mistyped_columns(spark, tmp_path):
    create_df(spark, [("x", "1")], "name string, n string").write.parquet(
        f"{tmp_path}/table"
    )
    with pytest.raises(
        SchemaMismatch, match="txn_date is missing.*n is string, expected bigint"
    ):
        read_table(spark, f"{tmp_path}/table", COUNTERS_SCHEMA)


def test_get_checkpoint_root_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_root(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_root = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    outer_df = scratch.checkpoint_to_parquet(spark.range(3))
    paths_before = set(checkpoint_root.iterdir())
    with scratch.scratch_scope():
        scratch.checkpoint_to_parquet(outer_df)
        assert set(checkpoint_root.iterdir()) > paths_before
    assert set(checkpoint_root.iterdir()) == paths_before
    assert outer_df.count() == 3
