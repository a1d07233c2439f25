"""Tables stored as plain partitioned Parquet that any Spark or SQL reader can open.

Writes can be retried after an interruption. Each table assumes a single writer at a time.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import partial
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    create_map,
    from_json,
    inline,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from ledgerhouse import files
from ledgerhouse.operators.joins import replace_by_key
from ledgerhouse.operators.snapshots import apply_diff
from ledgerhouse.parallel import run_concurrently
from ledgerhouse.schemas import INT
from ledgerhouse.scratch import checkpoint_to_parquet
from ledgerhouse.session import create_isolated_session

Transform = Callable[[DataFrame], DataFrame]

# Below this size, shuffling all staged data is faster than inspecting its file layout.
SMALL_STAGE_BYTES = 4 << 20
# A (staged file, day) group gets its own output file at this row count or share of the day's rows.
PIECE_ROWS = 100_000
PIECE_SHARE = 0.25


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as empty."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literals without starting Python workers on executors."""
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows], default=str)
    parsed = from_json(lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(parsed))


def distinct_days(rows: DataFrame, column: str) -> set[date]:
    """Collect the distinct values of a date column, whose low cardinality keeps the set small."""
    return set(rows.agg(collect_set(column)).first()[0])


def write_partitions(
    rows: DataFrame,
    path: str,
    by: str,
    sort_by: Sequence[str] = (),
    file_format: str = "parquet",
    max_files: Mapping[str, int] | None = None,
    gathered: bool = False,
    **options: str,
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

    Rebalancing gives a small partition one file and spreads a large one over many tasks. Rows read
    directly from Parquet can instead be hashed evenly into ``max_files`` per partition value.
    Set ``gathered`` to skip the rebalance when rows are already clustered by partition.
    """
    if max_files:
        file_limits = create_map(
            *(lit(item) for entry in max_files.items() for item in entry)
        )
        row_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
        partitioned_df = rows.repartition(
            col(by), pmod(row_hash, file_limits[col(by).cast("string")])
        )
    else:
        partitioned_df = rows if gathered else rows.hint("rebalance", by)
    writer = files.compressed_writer(
        partitioned_df.sortWithinPartitions(by, *sort_by), file_format
    )
    writer.save(
        path, file_format, "overwrite", by, partitionOverwriteMode="dynamic", **options
    )


def write_snapshot(
    rows: DataFrame,
    path: str,
    by: str,
    value: date | int | str,
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Overwrite partition ``by=value``, even with no rows, leaving the others readable."""
    writer = files.compressed_writer(rows.drop(by), file_format)
    writer.save(f"{path}/{by}={value}", file_format, "overwrite", **options)


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a full-refresh table as a single batch and read it back."""
    return BatchTable(rows.sparkSession, path, rows.schema).write(0, rows)


class _StagedTable(ABC):
    """Base class for tables that support crash-safe, in-place partition rewrites.

    Parquet readers ignore its internal directories: ``_staged`` holds rows waiting to be published,
    and ``_orders`` holds the rewrite plans that record which partitions they replace.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def exists(self) -> bool:
        """Return whether the table path exists, even if only from a partial write."""
        return files.exists(self.spark, self.path)

    def recover(self) -> None:
        """Complete any interrupted rewrite. Writers call this before reading the table."""
        for name in files.list_directory(self.spark, f"{self.path}/_orders"):
            plan_store = files.JsonMetadataStore(
                self.spark, f"{self.path}/_orders/{name}"
            )
            if "plan" in plan_store and "recovered" not in plan_store:
                plan = plan_store.read("plan")
                self._publish(self._staged(plan["rows"]), plan)
                plan_store.add("recovered")

    def scrub_leftovers(self, transform: Transform) -> None:
        """Apply ``transform`` to the rows that interrupted runs left in ``_staged``."""
        self.recover()
        for name in files.list_directory(self.spark, f"{self.path}/_staged"):
            rows = checkpoint_to_parquet(
                transform(self._staged(name)).select(*self.schema.names)
            )
            files.compressed_writer(rows).parquet(
                f"{self.path}/_staged/{name}", mode="overwrite"
            )

    @abstractmethod
    def _publish(self, staged_df: DataFrame, plan: Mapping[str, Any]) -> None:
        """Write staged rows to their target partitions. Must be idempotent."""

    def _stage_and_publish(
        self,
        rows: DataFrame,
        plan: Mapping[str, Any],
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        staging_dir = files.ManagedDirectory(self.spark, f"{self.path}/_staged", "rows")
        files.compressed_writer(rows.select(*self.schema.names)).mode("append").parquet(
            staging_dir.path
        )
        if check:
            check(self._staged(staging_dir.name))
        plan_dir = files.ManagedDirectory(self.spark, f"{self.path}/_orders", "rewrite")
        plan = {"rows": staging_dir.name, **plan}
        files.JsonMetadataStore(self.spark, plan_dir.path).add("plan", plan)
        self._publish(self._staged(staging_dir.name), plan)
        plan_dir.remove()
        staging_dir.remove()

    def _staged(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/_staged/{name}"
        )


class DayTable(_StagedTable):
    """A table partitioned by day, where updates rewrite only the affected partitions."""

    file_format: ClassVar[str] = "parquet"
    write_options: ClassVar[Mapping[str, str]] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day: str = "txn_date",
        sort_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema)
        self.day = day
        self.sort_by = sort_by
        self._receipts = files.JsonMetadataStore(spark, f"{path}/_applied")

    def days(self) -> set[date]:
        """Return the dates of all existing partitions, including empty ones."""
        return set(
            map(
                date.fromisoformat,
                files.partition_values(self.spark, self.path, self.day),
            )
        )

    def folder(self, day: date) -> str:
        """Return the partition path for ``day``."""
        return f"{self.path}/{self.day}={day}"

    def read(self, days: Iterable[date] | None = None, **options: str) -> DataFrame:
        """Read the given days (all by default) without listing files in other partitions."""
        existing_days = self.days() if days is None else self.days() & set(days)
        if not existing_days:
            return create_empty_df(self.spark, self.schema)
        paths = [self.folder(day) for day in sorted(existing_days)]
        reader = self.spark.read.schema(self.schema).options(
            basePath=self.path, **options
        )
        return reader.load(paths, self.file_format).select(*self.schema.names)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance by day, so a small partition goes to one task and a large one to several."""
        return rows.hint("rebalance", self.day)

    def append(self, rows: DataFrame) -> None:
        """Append rows to their partitions as new files."""
        self.recover()
        rebalanced_df = self.gather(rows.select(*self.schema.names))
        sorted_df = rebalanced_df.sortWithinPartitions(self.day, *self.sort_by)
        writer = files.compressed_writer(sorted_df, self.file_format)
        writer.save(
            self.path, self.file_format, "append", self.day, **self.write_options
        )

    def replace(
        self,
        rows: DataFrame,
        days: Iterable[date] | None = None,
        gathered: bool = False,
    ) -> None:
        """Overwrite the given days, or the whole table, with ``rows``.

        ``rows`` must be recomputable; use `rewrite` if they are derived from this table.
        Set ``gathered`` to skip the shuffle when they were already rebalanced by `gather`.
        """
        self.recover()
        replaced_days = self.days() if days is None else self.days() & set(days)
        self._overwrite(rows, replaced_days, gathered=gathered)

    def rewrite(
        self,
        days: Iterable[date],
        transform: Transform,
        once_as: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
        max_files: Mapping[date, int] | None = None,
        gathered: bool = False,
    ) -> None:
        """Rewrite the given days by applying ``transform``, without data loss if interrupted.

        The output must not fall in any other existing partition. It is staged first, after which
        `recover` can complete the rewrite. A non-idempotent transform, such as incrementing a
        counter, needs an idempotency key in ``once_as`` and is skipped if already applied.
        ``check`` validates the staged rows before the old ones are overwritten, and may raise.
        ``gathered`` means that the rows added by the transform were rebalanced by `gather`.
        """
        self.recover()
        if once_as and once_as in self._receipts:
            return
        replaced_days = self.days() & set(days)
        rows = transform(self.read(replaced_days)).select(*self.schema.names)
        if not replaced_days and not once_as:
            self._overwrite(rows, replaced_days, gathered=gathered)
            return
        file_limits = {str(day): count for day, count in (max_files or {}).items()}
        plan = {
            "days": sorted(map(str, replaced_days)),
            "once_as": once_as,
            "max_files": file_limits,
        }
        self._stage_and_publish(rows, plan, check)

    def merge(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows, replacing existing ones with the same non-null keys on the same day.

        ``rows`` is evaluated several times, so it should be materialised or cached.
        """
        rows = rows.select(*self.schema.names)
        if days := distinct_days(rows, self.day):
            self.rewrite(
                days, lambda existing_df: replace_by_key(existing_df, rows, rows, *keys)
            )

    def apply(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Apply a materialised `snapshot_diff` to its days only. Its keys must include the day."""
        if days := distinct_days(changes, self.day):
            self.rewrite(
                days, lambda existing_df: apply_diff(existing_df, changes, keys)
            )

    def _publish(self, staged_df: DataFrame, plan: Mapping[str, Any]) -> None:
        days = set(map(date.fromisoformat, plan["days"]))
        max_files = plan.get("max_files")
        staging_path = f"{self.path}/_staged/{plan['rows']}"
        if (
            max_files
            or sum(files.part_file_sizes(self.spark, staging_path)) < SMALL_STAGE_BYTES
        ):
            self._overwrite(staged_df, days, max_files)
        else:
            self._overwrite(self._gather_strays(staging_path), days, gathered=True)
        if plan["once_as"]:
            self._receipts.add(plan["once_as"])

    def _gather_strays(self, staging_path: str) -> DataFrame:
        """Rebalance only small (file, day) groups; most staged rows are already clustered."""
        # Each task sorts its input split, and one row group is small enough not to spill.
        split_conf = {"spark.sql.files.maxPartitionBytes": str(files.ROW_GROUP_BYTES)}
        staged_df = (
            create_isolated_session(self.spark, split_conf)
            .read.schema(self.schema)
            .parquet(staging_path)
        )
        rows = staged_df.withColumn("_file", col("_metadata.file_name"))
        group_keys = ["_file", self.day]
        share = col("count") / F.sum("count").over(Window.partitionBy(self.day))
        is_large = (col("count") >= PIECE_ROWS) | (share >= PIECE_SHARE)
        groups_df = (
            rows.groupBy(*group_keys)
            .count()
            .select(*group_keys, is_large.alias("_large"))
        )
        large_groups_df = broadcast(groups_df.filter("_large"))
        fragmented_df = rows.join(large_groups_df, group_keys, "left_anti").drop(
            "_file"
        )
        return (
            rows.join(large_groups_df, group_keys, "left_semi")
            .drop("_file")
            .union(self.gather(fragmented_df))
        )

    def _overwrite(
        self,
        rows: DataFrame,
        days: set[date],
        max_files: Mapping[str, int] | None = None,
        gathered: bool = False,
    ) -> None:
        """Overwrite the partitions in ``rows``, and truncate any of ``days`` that get no rows."""
        options = {"file_format": self.file_format, **self.write_options}
        old_files = {
            day: files.find_part_file(self.spark, self.folder(day)) for day in days
        }
        rows = rows.select(*self.schema.names)
        layout = {"max_files": max_files, "gathered": gathered}
        write_partitions(rows, self.path, self.day, self.sort_by, **layout, **options)
        if not days:
            return

        # Spark uses new file names for each write, so a day whose old file remains got no rows.
        stale_days = {
            day
            for day, path in old_files.items()
            if path and files.exists(self.spark, path)
        }
        empty_df = create_empty_df(self.spark, self.schema)
        truncate = partial(write_snapshot, empty_df, self.path, self.day, **options)
        run_concurrently(
            self.spark,
            *(partial(truncate, day) for day in stale_days | (days - self.days())),
        )


class BatchTable(_StagedTable):
    """A table partitioned by batch ID, holding either a log or a series of full snapshots.

    A batch is committed once its ``_SUCCESS`` marker exists. Writing it again overwrites it.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, column: str = "batch"
    ) -> None:
        super().__init__(spark, path, schema)
        self.column = column

    def write(self, batch: int, rows: DataFrame) -> DataFrame:
        """Write a batch and read it back."""
        marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        write_snapshot(
            rows.select(*self.schema.names),
            self.path,
            self.column,
            batch,
            **marker_options,
        )
        return self.read(batch)

    def rewrite(self, batch: int, transform: Transform) -> None:
        """Rewrite a batch by applying ``transform``. If interrupted, `recover` completes it."""
        self.recover()
        self._stage_and_publish(transform(self.read(batch)), {"batch": batch})

    def has(self, batch: int) -> bool:
        """Return whether the batch is committed."""
        return files.exists(self.spark, f"{self._folder(batch)}/_SUCCESS")

    def read(self, batch: int) -> DataFrame:
        """Read a single batch."""
        return self.spark.read.schema(self.schema).parquet(self._folder(batch))

    def last_batch(self, before: int | None = None) -> int | None:
        """Return the highest committed batch ID, optionally below ``before``."""
        return next(filter(self.has, reversed(self._started(before))), None)

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, optionally below ``before``; empty if there is none."""
        batch = self.last_batch(before)
        return (
            create_empty_df(self.spark, self.schema)
            if batch is None
            else self.read(batch)
        )

    def batches(self, after: int | None = None, before: int | None = None) -> list[int]:
        """List committed batch IDs in ascending order, within optional exclusive bounds."""
        started = (
            batch for batch in self._started(before) if after is None or batch > after
        )
        return list(filter(self.has, started))

    def log(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, optionally below ``before``, with the batch ID column."""
        return self.read_batches(self.batches(before=before))

    def read_batches(self, batches: Sequence[int]) -> DataFrame:
        """Read the given batches, with the batch ID column."""
        full_schema = StructType([StructField(self.column, INT), *self.schema])
        if not batches:
            return create_empty_df(self.spark, full_schema)
        paths = [self._folder(batch) for batch in batches]
        rows = self.spark.read.load(paths, "parquet", full_schema, basePath=self.path)
        return rows.select(*full_schema.names)

    def _publish(self, staged_df: DataFrame, plan: Mapping[str, Any]) -> None:
        self.write(plan["batch"], staged_df)

    def _folder(self, batch: int) -> str:
        return f"{self.path}/{self.column}={batch}"

    def _started(self, before: int | None) -> list[int]:
        batches = sorted(
            map(int, files.partition_values(self.spark, self.path, self.column))
        )
        return [batch for batch in batches if before is None or batch < before]
