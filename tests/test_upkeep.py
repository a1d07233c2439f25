"""Tests that compaction, erasure and both card system loads are idempotent and restartable."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from ledgerhouse import cli
from ledgerhouse.models.clients import match_clients
from ledgerhouse.operators.increments import batches
from ledgerhouse.schemas import BANK_TXNS, TXN_EXTRACTS
from ledgerhouse.sources.compaction import append_batch, compact, file_sizes
from ledgerhouse.sources.tables import DayTable
from ledgerhouse.warehouse.consolidation import CardSystems
from tests.support import (
    parse_ts,
    make_delivery,
    create_df,
    collect_sorted,
)

BUSY, QUIET = date(2024, 1, 1), date(2024, 1, 2)


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(args)


@pytest.fixture
def batch_rows(spark):
    return spark.range(50).select(
        (col("id") % 40).alias("v"), lit(BUSY).alias("txn_date")
    )


@pytest.fixture
def archive(spark, tmp_path, batch_rows):
    """Return a table with four batches in one date partition and a fifth in another."""
    table = DayTable(
        spark, f"{tmp_path}/archive", batch_rows.withColumn("batch", lit(0)).schema
    )
    for batch_id in range(4):
        append_batch(table, batch_rows, batch_id)
    append_batch(table, batch_rows.withColumn("txn_date", lit(QUIET)), 4)
    return table


def test_compaction_limits_files_per_partition_by_target_size(archive):
    rows_before = collect_sorted(archive.read())
    partition_bytes = sum(file_sizes(archive)[BUSY])
    assert compact(archive, target_bytes=partition_bytes // 4) == set()
    assert compact(archive, target_bytes=partition_bytes - 1) == {BUSY}
    assert len(file_sizes(archive)[BUSY]) <= 2
    assert collect_sorted(archive.read()) == rows_before


def test_reloading_one_card_system_preserves_other_source_and_lineage(spark, tmp_path):
    # Synthetic extract lines; the last one is truncated.
    raw_lines = [
        f"7;2024-01-01 10:00:00;1;1;PAYMENT;APPROVED;{amount}" for amount in (1, 2)
    ] + ["8;"]
    extracts_df = create_df(
        spark,
        [("a", n, BUSY, line) for n, line in enumerate(raw_lines, 1)],
        TXN_EXTRACTS,
    )
    feed_rows = [
        make_delivery(7, "2024-01-01"),
        make_delivery(9, "2024-01-01", None),
        make_delivery(7, "2024-01-02"),
    ]

    systems = CardSystems(spark, str(tmp_path))
    systems.load_extracts(extracts_df)
    systems.load_feed(create_df(spark, feed_rows[:2], BANK_TXNS))
    systems.load_feed(create_df(spark, feed_rows, BANK_TXNS))
    systems.load_extracts(extracts_df)
    facts = systems.facts.read()
    assert collect_sorted(
        facts, "source", "txn_id", "txn_date", "line_no", "received_at"
    ) == [
        ("extract", 7, BUSY, 2, None),
        ("feed", 7, QUIET, None, parse_ts("2024-01-02")),
    ]
    assert collect_sorted(systems.rejected(), "source", "reasons", "raw_line") == [
        ("extract", "shape", "8;"),
        ("feed", "amount", None),
    ]
