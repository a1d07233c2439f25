"""Streaming warehouse loads that accept out-of-order and arbitrarily late rows."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import DataStreamWriter

from ledgerhouse.functions.times import truncate_to_month
from ledgerhouse.operators.history import scd2_merge
from ledgerhouse.schemas import DATE, schema
from ledgerhouse.sources.tables import BatchTable
from ledgerhouse.streaming.inbox import foreach_batch_writer
from ledgerhouse.streaming.live import LiveFacts, LiveTable
from ledgerhouse.warehouse.dimensions import TIER_CHANGES, VERSIONS

# Versions are partitioned by the month in which they ended; open versions use date.max.
LIVE_VERSIONS = schema(*VERSIONS, end_month=DATE)
VERSION_KEY = ("account_id", "valid_from")


def load_facts(deliveries: DataFrame, facts: LiveFacts) -> DataStreamWriter:
    """Upsert the latest delivery of each transaction into a fact table."""
    return foreach_batch_writer(deliveries, facts.upsert)


def load_account_history(
    changes: DataFrame, change_log: BatchTable, versions: LiveTable
) -> DataStreamWriter:
    """Maintain the SCD Type 2 account dimension from all changes received so far.

    A change can only affect versions that are open or ended after it, so a batch reads only the
    recent ``end_month`` partitions, and writes only the versions that changed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_changes_df = change_log.write(batch_id, batch_df.distinct())
        first_month = new_changes_df.agg(
            F.min(truncate_to_month("changed_at"))
        ).first()[0]

        def merge_changes(existing_df: DataFrame) -> DataFrame:
            merged_df = scd2_merge(
                existing_df.drop("end_month"),
                change_log.log(),
                new_changes_df,
                TIER_CHANGES,
            )
            return merged_df.withColumn(
                "end_month", coalesce(truncate_to_month("valid_to"), lit(date.max))
            )

        if first_month:
            versions.revise(
                batch_id,
                new_changes_df.select("account_id").distinct(),
                first_month,
                merge_changes,
            )

    return foreach_batch_writer(changes, process_batch)
