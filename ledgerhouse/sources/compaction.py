"""Idempotent batch appends and small-file compaction for append-only, date-partitioned tables."""

from datetime import date
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerhouse import files
from ledgerhouse.functions.keys import row_hash
from ledgerhouse.operators.quality import QualityError
from ledgerhouse.sources.tables import DayTable, distinct_days

TARGET_BYTES = 128 << 20


def append_batch(table: DayTable, df: DataFrame, batch: int) -> None:
    """Append rows with their batch ID in a ``batch`` column, unless already committed.

    Partial writes from an interrupted attempt are rolled back first.
    """
    progress = files.JsonMetadataStore(table.spark, f"{table.path}/_appends")
    if f"{batch}-done" in progress:
        return
    if f"{batch}-begun" in progress:
        table.recover()
        is_current_batch = col("batch") == batch
        days = distinct_days(table.read().filter(is_current_batch), table.day)
        table.rewrite(days, lambda existing: existing.filter(~is_current_batch))
    progress.add(f"{batch}-begun")
    table.append(df.withColumn("batch", lit(batch)))
    progress.add(f"{batch}-done")


def file_sizes(table: DayTable) -> dict[date, list[int]]:
    """Return the data file sizes, in bytes, for each date partition."""
    return {
        day: files.part_file_sizes(table.spark, table.folder(day))
        for day in table.days()
    }


def compact(table: DayTable, target_bytes: int = TARGET_BYTES) -> set[date]:
    """Compact partitions that have too many files for their size and return their dates.

    Partitions with at most ``ceil(size / target_bytes)`` files are skipped. Old files are deleted
    only after the new rows have been written and validated against the originals. Rerun to
    complete an interrupted compaction.
    """
    table.recover()
    file_limits = {
        day: file_limit
        for day, sizes in file_sizes(table).items()
        if len(sizes) > (file_limit := ceil(sum(sizes) / target_bytes))
    }
    if file_limits:
        check = partial(_validate_same_rows, table.read(file_limits), table.day)
        table.rewrite(
            file_limits, lambda existing: existing, check=check, max_files=file_limits
        )
    return set(file_limits)


def _validate_same_rows(old: DataFrame, day: str, new: DataFrame) -> None:
    """Raise `QualityError` if the row count or sum of row hashes differs for any partition."""
    hashed = row_hash(*old.columns).cast("decimal(20,0)").alias("hash")
    combined = old.select(day, hashed, lit(1).alias("sign")).union(
        new.select(day, hashed, lit(-1))
    )
    differs = (F.sum("sign") != 0) | (F.sum(col("sign") * col("hash")) != 0)
    if mismatched_days := distinct_days(
        combined.groupBy(day).agg(differs.alias("wrong")).filter("wrong"), day
    ):
        raise QualityError(
            f"compaction would change {', '.join(sorted(map(str, mismatched_days)))}"
        )
