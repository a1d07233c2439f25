"""Tests that loads keep shuffle volume and output size close to the minimum."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from ledgerhouse.fraud.rules import invalid_account
from ledgerhouse.operators import joins
from ledgerhouse.operators.increments import Batch
from ledgerhouse.operators.snapshots import apply_diff
from ledgerhouse.plans.dimensions import rekey_facts
from ledgerhouse.schemas import BANK_TXNS
from ledgerhouse.scratch import checkpoint_to_parquet
from ledgerhouse.sources.compaction import file_sizes
from ledgerhouse.sources.inputs import Inputs
from ledgerhouse.sources.tables import DayTable
from ledgerhouse.warehouse.backfill import Backfill
from ledgerhouse.warehouse.facts import FactTable
from tests.support import (
    parse_ts,
    make_delivery,
    create_df,
    collect_sorted,
    settings,
    write_inputs,
)

NUM_ROWS = 160_000
NUM_TXNS = 5_000
BYTES_PER_UNIT = {"B": 1, "KiB": 2**10, "MiB": 2**20}
SHUFFLE_SIZE_PATTERN = re.compile(r"ShuffleQueryStage.*sizeInBytes=([\d.]+) (\w+)")


@contextmanager
def shuffling_at_most(spark, limit):
    """Assert that writes in the block shuffle at most ``limit`` uncompressed bytes.

    Automatic broadcast joins are disabled to simulate large tables.
    """
    shuffle_sizes = []
    original_init = DataFrameWriter.__init__

    def record_shuffle_sizes(writer, df):
        df.toArrow()
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        shuffle_sizes.extend(
            float(n) * BYTES_PER_UNIT[unit]
            for n, unit in SHUFFLE_SIZE_PATTERN.findall(plan)
        )
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", record_shuffle_sizes)
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            yield
    assert 0 < sum(shuffle_sizes) <= limit


@pytest.fixture
def keyed(spark, tmp_path):
    """Create a table with four daily partitions and a 64-character hex key per row."""
    date_expr = "date_add(DATE '2024-01-01', int(id % 4)) AS txn_date"
    df = spark.range(NUM_ROWS).selectExpr(
        "id", date_expr, "sha2(string(id), 256) AS key"
    )
    table = DayTable(spark, f"{tmp_path}/keyed", df.schema, sort_by=["id"])
    table.replace(df)
    return table


def test_hex_keys_compress_to_about_half_their_length(keyed):
    assert sum(map(sum, file_sizes(keyed).values())) < 40 * NUM_ROWS


def test_applying_small_diff_shuffles_few_rows(spark, keyed):
    changes_df = (
        keyed.read()
        .filter("id < 100")
        .selectExpr("id", "txn_date", "'x' AS key", "'U' AS op")
    )
    with shuffling_at_most(spark, NUM_ROWS):
        merged_df = checkpoint_to_parquet(apply_diff(keyed.read(), changes_df, ["id"]))
    assert merged_df.selectExpr("count(*)", "count_if(key = 'x')").first() == (
        NUM_ROWS,
        100,
    )


@pytest.mark.parametrize("words", [1, 2**20])
def test_replace_by_key_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    target_df = create_df(spark, [(n,) for n in (None, *range(400), 1, 2)], "id bigint")
    delete_keys_df = create_df(spark, [(n,) for n in (None, *range(2, 400))], "id int")
    result_df = joins.replace_by_key(
        target_df, delete_keys_df, create_df(spark, [(7,)], "id bigint"), "id"
    )
    assert collect_sorted(result_df) == [(None,), (0,), (1,), (1,), (7,)]


def test_rewrite_does_not_shuffle_large_partitions(spark, keyed):
    with shuffling_at_most(spark, NUM_ROWS):
        keyed.rewrite(keyed.days(), lambda df: df.filter("id >= 10"))
    assert keyed.read().selectExpr("count(*)", "min(id)").first() == (NUM_ROWS - 10, 10)


@pytest.fixture
def inputs(spark, tmp_path):
    """Create one day of transactions for a valid account, plus a correction to the first one."""
    txns = [make_delivery(n, "2024-01-02") for n in range(NUM_TXNS)]
    correction = make_delivery(0, "2024-01-02", "11", received_at="2024-01-03")
    change = {
        "changed_at": parse_ts("2024-01-01"),
        "op": "U",
        "received_at": parse_ts("2024-01-01"),
    }
    input_dir = write_inputs(
        tmp_path / "inputs",
        bank_txns=[correction, *txns],
        accounts=[{"account_id": 1, "expires_at": parse_ts("2030-01-01")}],
        account_changes=[{"account_id": 1, "seq": 1, **change}],
    )
    return Inputs(spark, input_dir)


def test_backfill_shuffles_full_fact_rows_once(spark, inputs, tmp_path):
    cutoff = parse_ts("2024-01-02")
    backfill = Backfill(spark, inputs.bank_txns, f"{tmp_path}/dwh")
    with shuffling_at_most(spark, 170 * NUM_TXNS):
        backfill.run([Batch(1, None, cutoff)])
    assert collect_sorted(backfill.run([Batch(2, cutoff)])) == [
        (1, NUM_TXNS, NUM_TXNS, 0, 0, NUM_TXNS, 10 * NUM_TXNS),
        (2, 1, 0, 1, 0, NUM_TXNS, 10 * NUM_TXNS + 1),
    ]


def test_upsert_shuffles_full_fact_rows_once(spark, inputs, tmp_path):
    fact_table = FactTable(spark, f"{tmp_path}/facts")
    with shuffling_at_most(spark, 170 * NUM_TXNS):
        fact_table.upsert(inputs.bank_txns)
    assert fact_table.totals() == (NUM_TXNS, 10 * NUM_TXNS + 1, 0)


def test_transactions_before_any_expiry_or_block_are_not_shuffled(spark, inputs):
    txns_df = inputs.bank_txns.union(
        create_df(spark, [make_delivery(-1, "2030-01-01")], BANK_TXNS)
    )
    with shuffling_at_most(spark, NUM_TXNS):
        flagged_df = invalid_account(txns_df, inputs.accounts, inputs.blocklist)
    assert collect_sorted(flagged_df, "txn_id", "expired") == [(-1, True)]
