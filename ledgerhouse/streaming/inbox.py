"""Parquet file stream sources and helpers for running streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ledgerhouse import files
from ledgerhouse.scratch import scratch_scope

MAX_BATCH_BYTES = 16 << 30


@dataclass(frozen=True)
class Inbox:
    """A landing directory for Parquet files with a declared schema.

    A backlog is processed oldest file first, in micro-batches of about ``max_batch_bytes``.
    """

    spark: SparkSession
    path: str
    schema: StructType
    max_batch_bytes: int | None = MAX_BATCH_BYTES

    def stream(self) -> DataFrame:
        """Read the directory as a streaming DataFrame."""
        files.ensure_directory(self.spark, self.path)
        rate_limit = (
            {"maxBytesPerTrigger": self.max_batch_bytes} if self.max_batch_bytes else {}
        )
        return (
            self.spark.readStream.schema(self.schema)
            .options(**rate_limit)
            .parquet(self.path)
        )

    def deliver(self, df: DataFrame) -> None:
        """Append rows to the directory as Parquet files."""
        df.select(*self.schema.names).write.mode("append").parquet(self.path)


def foreach_batch_writer(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch and its ID.

    Spark retries an unfinished batch on restart, so ``process_batch`` must be idempotent.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(run_batch)


def drain(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Resume a job from its checkpoint, process all available data, and stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
