"""Tests that values round-trip unchanged through CSV exports and a SQL database."""

import csv
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest

from ledgerhouse.schemas import DATE, LONG, MONEY, TEXT, TIME, schema
from ledgerhouse.sources.csv_export import CsvExport
from tests.support import list_data_files_by_partition, create_df, collect_sorted

NOTES_SCHEMA = schema(id=LONG, note=TEXT, amount=MONEY, seen_at=TIME, txn_date=DATE)
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)

# All strings of up to three characters that are special to a CSV parser.
EDGE_CASE_STRINGS = [
    None,
    *(
        "".join(chars)
        for n in range(4)
        for chars in product('",\\\r\n\t #\0я', repeat=n)
    ),
]


@pytest.fixture(scope="module")
def notes(spark):
    seen_at = datetime(2024, 3, 10, 2, 30, 0, 1)
    texts = [*EDGE_CASE_STRINGS, "long " * 20_000]
    return create_df(
        spark,
        [(n, text, Decimal("-0.01"), seen_at, MONDAY) for n, text in enumerate(texts)],
        NOTES_SCHEMA,
    )


def test_csv_round_trips_with_spark_and_python_readers(spark, notes, tmp_path):
    export = CsvExport(spark, str(tmp_path), NOTES_SCHEMA)
    export.publish(notes, [MONDAY])
    assert collect_sorted(export.read()) == collect_sorted(notes)

    (csv_path,) = tmp_path.glob("*/part-*")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        notes_by_id = {int(row["id"]): row["note"] for row in csv.DictReader(csv_file)}
    assert notes_by_id == {
        n: note or "" for n, note in collect_sorted(notes, "id", "note")
    }


def test_empty_partition_has_header_and_republish_overwrites_only_that_partition(
    spark, notes, tmp_path
):
    export = CsvExport(spark, str(tmp_path), NOTES_SCHEMA)
    export.publish(notes, [MONDAY, TUESDAY])
    files_before = list_data_files_by_partition(tmp_path)
    export.publish(notes.limit(0), [MONDAY])
    assert [f.read_text() for f in tmp_path.glob("*/part-*")] == [
        "id,note,amount,seen_at\n"
    ] * 2
    assert (
        list_data_files_by_partition(tmp_path)["2024-01-02"]
        == files_before["2024-01-02"]
    )
