"""Tests for the extract reader, loader and nightly job using text files on disk.

All input lines, including the malformed ones, are synthetic.
"""

from datetime import date
from decimal import Decimal

import pandas as pd
import pytest
from ledgerhouse.schemas import TXN_EXTRACTS
from ledgerhouse.sources.extract_files import TextFolder, open_inbox
from ledgerhouse.sources.extracts import cleanse_lines
from ledgerhouse.sources.inputs import Inputs
from ledgerhouse.warehouse.extract_load import ExtractLoader
from tests.awkward import HEADER
from tests.support import (
    parse_ts,
    create_df,
    collect_sorted,
    settings,
)


def test_line_numbers_are_preserved_across_file_splits(spark, tiny_dir, tmp_path):
    archived_rows = collect_sorted(
        open_inbox(spark, Inputs(spark, tiny_dir).extract_inbox()).lines()
    )
    lines = [line for *_, line in archived_rows]
    (tmp_path / "txn_2024-02-09_a.csv").write_text(
        "\n".join(lines) + "\n", encoding="utf-8"
    )
    (tmp_path / "txn 2024-02-10 [б+1%].csv").write_bytes(
        "\r\n".join(lines[:50]).encode()
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        actual_rows = collect_sorted(TextFolder(spark, str(tmp_path)).lines())
    assert actual_rows == [
        *(
            ("txn 2024-02-10 [б+1%].csv", n, date(2024, 2, 10), line)
            for n, line in enumerate(lines[:50], 1)
        ),
        *(
            ("txn_2024-02-09_a.csv", n, date(2024, 2, 9), line)
            for n, line in enumerate(lines, 1)
        ),
    ]


def test_reader_handles_custom_encoding_and_invalid_bytes(spark, tmp_path):
    (tmp_path / "2024-01-01.txt").write_bytes("café\n".encode("latin-1"))
    latin1_source = TextFolder(spark, str(tmp_path), "ISO-8859-1")
    assert collect_sorted(latin1_source.lines(), "raw_line") == [("café",)]
    assert collect_sorted(TextFolder(spark, str(tmp_path)).lines(), "raw_line") == [
        ("caf�",)
    ]


def test_rejection_reasons_list_every_invalid_field(spark):
    cases = {
        "007; 2024-03-01 10:00:00 ;;;payment;;1 234,5": (
            7,
            Decimal("1234.50"),
            "PAYMENT",
            None,
        ),
        "2;2024-02-30 10:00:00;1;1;FEE;APPROVED;5,00": (None, None, None, "txn_ts"),
        "3;2024-03-01 10:00:00;-1;T-1;FEE;APPROVED;5": (
            None,
            None,
            None,
            "account_id,terminal_id",
        ),
        " ;2024-03-01 10:00:00;1;1;FEE;APPROVED;5.00": (
            None,
            None,
            None,
            "txn_id,amount",
        ),
        '5;2024-03-01 10:00:00;1;1;"FEE;X";APPROVED;5': (None, None, None, "shape"),
    }
    lines_df = create_df(
        spark,
        [("f", n, None, line) for n, line in enumerate([*cases, HEADER])],
        TXN_EXTRACTS,
    )
    cleansed_rows = collect_sorted(
        cleanse_lines(lines_df), "line_no", "txn_id", "amount", "txn_type", "reasons"
    )
    assert [row[1:] for row in cleansed_rows] == list(cases.values())


def test_backlog_is_fully_loaded_in_batches(spark, tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    for day in (1, 2, 3):
        lines = [f"{txn_id};2024-01-01 10:00:00;1;;;;{day}" for txn_id in (day, 9)]
        (inbox_dir / f"txn_2024-01-0{day}.csv").write_text("\n".join(lines))
    loader = ExtractLoader(spark, str(tmp_path / "warehouse"))
    loader.load(TextFolder(spark, str(inbox_dir)), files_per_run=2)
    expected_batches = [
        (1, date(2024, 1, 1)),
        (1, date(2024, 1, 2)),
        (2, date(2024, 1, 3)),
    ]
    assert (
        collect_sorted(loader.loaded_files.log(), "batch", "file_date")
        == expected_batches
    )
    assert collect_sorted(loader.facts.read(), "txn_id", "amount") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (9, 3),
    ]
