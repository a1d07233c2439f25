"""Resumable batch backfill with a load log that stays accurate across restarts."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, zeroifnull

from ledgerhouse.operators.dedup import dedup_latest, split_duplicate_keys
from ledgerhouse.operators.increments import Batch
from ledgerhouse.operators.joins import split_candidates
from ledgerhouse.schemas import LONG, MONEY_TOTAL, TRANSACTION, schema
from ledgerhouse.scratch import checkpoint_to_parquet, scratch_scope
from ledgerhouse.sources.tables import BatchTable
from ledgerhouse.warehouse.facts import FactTable, with_txn_date

MERGE_COUNTS = schema(extracted=LONG, inserted=LONG, updated=LONG, unchanged=LONG)
LOAD_LOG = schema(*MERGE_COUNTS, stored_rows=LONG, stored_amount=MONEY_TOTAL)


class Backfill:
    """Loads batches of deliveries into a fact table, in order.

    Each batch's merge counts are saved before the fact table is modified. Recomputing them after
    a restart would find the batch's rows already stored, and log them all as unchanged.
    """

    def __init__(
        self, spark: SparkSession, deliveries: DataFrame, warehouse_dir: str
    ) -> None:
        self.deliveries = deliveries.select(*TRANSACTION.names, "received_at")
        self.facts = FactTable(spark, f"{warehouse_dir}/fact_transaction")
        self.effects = BatchTable(spark, f"{warehouse_dir}/batch_effects", MERGE_COUNTS)
        self.log = BatchTable(spark, f"{warehouse_dir}/load_log", LOAD_LOG)

    def run(self, batches: Iterable[Batch]) -> DataFrame:
        """Load every batch not yet logged as complete, and return the load log."""
        for batch in batches:
            if not self.log.has(batch.number):
                self.write_facts(batch)
                self.record(batch)
        return self.log.log()

    def write_facts(self, batch: Batch) -> None:
        """Save merge counts and upsert the batch, unless it is already logged (step 1 of 2)."""
        if self.log.has(batch.number):
            return
        with scratch_scope():
            duplicates_df, unique_df = split_duplicate_keys(
                batch.of(self.deliveries), ["txn_id"], ["received_at"]
            )
            latest_df = dedup_latest(
                duplicates_df, ["txn_id"], ["received_at"], deliveries=count("*")
            )
            latest_df = checkpoint_to_parquet(
                latest_df.unionByName(unique_df.withColumn("deliveries", lit(1)))
            )
            days = self.facts.touched_days(latest_df)
            if not self.effects.has(batch.number):
                self.effects.write(
                    batch.number,
                    _compute_merge_counts(latest_df, self.facts.read(days)),
                )
            self.facts.swap(
                latest_df, self.facts.gather(with_txn_date(latest_df)), days
            )

    def record(self, batch: Batch) -> None:
        """Log the batch as complete, with the current fact table totals (step 2 of 2)."""
        fact_totals = self.facts.totals()
        total_columns = {
            "stored_rows": lit(fact_totals.rows).cast(LONG),
            "stored_amount": lit(fact_totals.amount).cast(MONEY_TOTAL),
        }
        self.log.write(
            batch.number, self.effects.read(batch.number).withColumns(total_columns)
        )


def _compute_merge_counts(latest_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    values = struct(*TRANSACTION.names)
    old_values = col("old")
    source_candidates_df, new_df = split_candidates(latest_df, existing_df, "txn_id")
    target_candidates_df, _ = split_candidates(existing_df, latest_df, "txn_id")
    joined_df = source_candidates_df.join(
        target_candidates_df.select("txn_id", values.alias("old")), "txn_id", "left"
    )
    return joined_df.unionByName(new_df, allowMissingColumns=True).agg(
        zeroifnull(F.sum("deliveries")).alias("extracted"),
        count_if(old_values.isNull()).alias("inserted"),
        count_if(old_values != values).alias("updated"),
        count_if(old_values == values).alias("unchanged"),
    )
