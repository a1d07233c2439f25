"""Readers for the bank's input tables, with schema validation."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ledgerhouse import files, schemas
from ledgerhouse.functions.times import day_literal


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table's declared columns, failing if any is missing or has the wrong type.

    Passing the schema to Spark's reader would silently fill missing columns with nulls.
    """
    df = spark.read.parquet(path)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {expected}"
        for field in schema
        if actual_types.get(field.name) != (expected := field.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaMismatch(f"{path}: {'; '.join(mismatches)}")
    return df.select(*schema.names)


def _table_property(name: str, schema: StructType) -> cached_property:
    def read(inputs: "Inputs") -> DataFrame:
        return read_table(inputs.spark, inputs.path(name), schema)

    return cached_property(read)


class Inputs:
    """Lazily loaded input tables, stored as ``<table>.parquet`` files or directories."""

    bank_txns = _table_property("bank_txns", schemas.BANK_TXNS)
    accounts = _table_property("accounts", schemas.ACCOUNTS)
    accounts_previous = _table_property("accounts_previous", schemas.ACCOUNTS)
    account_changes = _table_property("account_changes", schemas.ACCOUNT_CHANGES)
    terminals = _table_property("terminals", schemas.TERMINALS)
    terminal_snapshots = _table_property(
        "terminal_snapshots", schemas.TERMINAL_SNAPSHOTS
    )
    blocklist = _table_property("blocklist", schemas.BLOCKLIST)
    blocklist_previous = _table_property("blocklist_previous", schemas.BLOCKLIST)
    txn_reviews = _table_property("txn_reviews", schemas.TXN_REVIEWS)
    branches = _table_property("branches", schemas.BRANCHES)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def terminals_previous(self) -> DataFrame:
        """Return the terminals from the latest registry snapshot."""
        latest_date = self.terminal_snapshots.agg(F.max("snapshot_date")).first()[0]
        snapshot = self.terminal_snapshots.filter(
            col("snapshot_date") == day_literal(latest_date)
        )
        return snapshot.drop("snapshot_date").distinct()

    def extract_inbox(self) -> str:
        """Return the ``txn_extracts`` text directory if it exists, otherwise the archive path."""
        text_dir = f"{self.folder}/txn_extracts"
        return (
            text_dir
            if files.exists(self.spark, text_dir)
            else self.path("txn_extracts")
        )
