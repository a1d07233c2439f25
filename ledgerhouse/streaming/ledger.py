"""Deduplication for streaming metrics: accept the first on-time delivery of each transaction."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerhouse.functions.times import interval_literal
from ledgerhouse.operators.dedup import dedup_earliest
from ledgerhouse.parallel import run_concurrently
from ledgerhouse.schemas import LONG, schema
from ledgerhouse.sources.tables import BatchTable, distinct_days
from ledgerhouse.warehouse.facts import FACTS, FactTable, with_txn_date


class OnTimeLedger:
    """Stores the deduplicated, on-time transactions of a stream ordered by arrival time.

    Spark's streaming deduplication is unsuitable: within a batch it keeps an arbitrary row rather
    than the earliest, and a watermark can evict an ID that reappears with a corrected event time.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        allowed_delay: timedelta = timedelta(hours=24),
    ) -> None:
        self.spark = spark
        self.allowed_delay = allowed_delay
        self.counted = FactTable(
            spark, f"{base_dir}/counted", schema(*FACTS, batch=LONG)
        )
        self.set_aside = BatchTable(spark, f"{base_dir}/not_on_time", FACTS)

    def admit(self, deliveries: DataFrame, batch: int) -> tuple[DataFrame, set[date]]:
        """Append a batch's new on-time transactions, and quarantine early or late rows.

        Returns the accepted rows and the days they may fall on. A retry returns the same result.
        """
        delay = col("received_at") - col("txn_ts")
        is_on_time = delay.between(
            interval_literal(timedelta(0)), interval_literal(self.allowed_delay)
        )
        txns_df = with_txn_date(deliveries).select(*FACTS.names)
        on_time_df = txns_df.filter(is_on_time)

        def append_new_txns() -> None:
            earliest_df = dedup_earliest(on_time_df, ["txn_id"], ["received_at"])
            new_df = earliest_df.join(
                self.counted.ids_near(on_time_df), "txn_id", "left_anti"
            )
            self.counted.append(new_df.withColumn("batch", lit(batch).cast(LONG)))

        days, *_ = run_concurrently(
            self.spark,
            lambda: distinct_days(on_time_df, "txn_date"),
            lambda: self.set_aside.write(batch, txns_df.filter(~is_on_time)),
            append_new_txns,
        )
        return self.counted.read(days).filter(col("batch") == batch), days
