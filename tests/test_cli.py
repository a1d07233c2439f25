"""Tests for the CLI, run against the shared test SparkSession."""

from pathlib import Path

import pytest

from ledgerhouse import cli
from ledgerhouse.plans.catalog import QUERIES
from ledgerhouse.plans.columns_sql import DATE_FUNCTIONS
from tests.support import (
    assert_matches_sql,
    make_delivery,
    collect_sorted,
    write_inputs,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_every_query_is_listed_and_documented(capsys):
    cli.main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"`{name}`" not in readme] == []


def test_query_writes_result_to_parquet(spark, tiny_dir, tmp_path):
    cli.main(
        ["query", "date_functions", "--inputs", tiny_dir, "--output", f"{tmp_path}/out"]
    )
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/out"), tiny_dir, DATE_FUNCTIONS)


def test_incremental_load_after_build_uses_custom_thresholds(spark, tmp_path):
    terminals = [{"terminal_id": 1, "city": "A"}, {"terminal_id": 2, "city": "B"}]
    txns = [
        make_delivery(1, "2024-01-01 23:00"),
        make_delivery(2, "2024-01-02 00:30", terminal_id=2),
    ]
    monday_dir = write_inputs(
        tmp_path / "monday", bank_txns=txns[:1], terminals=terminals
    )
    tuesday_dir = write_inputs(
        tmp_path / "tuesday", bank_txns=txns, terminals=terminals
    )
    common_args = [
        "--warehouse",
        str(tmp_path),
        "--first-day",
        "2024-01-01",
        "--jump-minutes",
        "90",
    ]

    cli.main(
        ["build", "--inputs", monday_dir, "--last-day", "2024-01-01", *common_args]
    )
    cli.main(["load", "--inputs", tuesday_dir, "--until", "2024-01-03", *common_args])
    flags_df = spark.read.parquet(f"{tmp_path}/mart_fraud")
    assert collect_sorted(flags_df, "txn_id", "rule") == [(2, "location_jump")]
