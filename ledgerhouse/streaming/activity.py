"""Streaming activity metrics. Each micro-batch is merged into the stored aggregates."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from ledgerhouse.fraud.report import expand_dates
from ledgerhouse.functions.money import total
from ledgerhouse.functions.times import truncate_to_day, truncate_to_hour
from ledgerhouse.functions.txns import has, is_approved, is_declined
from ledgerhouse.operators.intervals import merge_runs
from ledgerhouse.operators.joins import join_nullable_key
from ledgerhouse.schemas import DATE, LONG, MONEY_TOTAL, TEXT, TIME, schema
from ledgerhouse.sources.tables import DayTable
from ledgerhouse.streaming.inbox import foreach_batch_writer
from ledgerhouse.streaming.ledger import OnTimeLedger
from ledgerhouse.streaming.live import LiveTable

HOURLY = schema(
    hour_start=TIME,
    region=TEXT,
    txns=LONG,
    declined=LONG,
    turnover=MONEY_TOTAL,
    txn_date=DATE,
)
# Sessions are partitioned by the date of their last transaction.
SESSIONS = schema(
    account_id=LONG,
    started_at=TIME,
    ended_at=TIME,
    txns=LONG,
    amount=MONEY_TOTAL,
    txn_date=DATE,
)
SESSION_KEY = ("account_id", "started_at")


def track_hourly_turnover(
    deliveries: DataFrame,
    terminals: DataFrame,
    ledger: OnTimeLedger,
    hourly_metrics: DayTable,
) -> DataStreamWriter:
    """Maintain transaction counts, decline counts and approved turnover per hour and region."""
    group_keys = ["txn_date", "hour_start", "region"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted_df, days = ledger.admit(batch_df, batch_id)
        increments_df = join_nullable_key(accepted_df, terminals, "terminal_id").select(
            "txn_date",
            truncate_to_hour("txn_ts").alias("hour_start"),
            "region",
            lit(1).alias("txns"),
            when(is_declined(), 1).otherwise(0).alias("declined"),
            when(is_approved(), col("amount")).alias("turnover"),
        )

        def add_increments(existing_df: DataFrame) -> DataFrame:
            sums = [F.sum(name).alias(name) for name in ("txns", "declined")]
            combined_df = existing_df.unionByName(increments_df)
            return combined_df.groupBy(*group_keys).agg(
                *sums, total("turnover").alias("turnover")
            )

        if days:
            hourly_metrics.rewrite(days, add_increments, once_as=f"batch-{batch_id}")

    return foreach_batch_writer(deliveries, process_batch)


def track_sessions(
    deliveries: DataFrame,
    ledger: OnTimeLedger,
    sessions: LiveTable,
    session_gap: timedelta = timedelta(minutes=30),
) -> DataStreamWriter:
    """Maintain each account's transaction sessions, split at gaps longer than ``session_gap``.

    Spark's session windows are emitted only after the watermark closes them, and process each
    account in one task. Here open sessions are visible immediately, and a late event can still
    merge two of them. Each batch merges only the recent sessions of the accounts it contains.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted_df, days = ledger.admit(batch_df, batch_id)
        if not days:
            return
        events_df = accepted_df.filter(has("account_id")).select(
            "account_id",
            col("txn_ts").alias("started_at"),
            col("txn_ts").alias("ended_at"),
            lit(1).alias("txns"),
            "amount",
        )

        def merge_sessions(existing_df: DataFrame) -> DataFrame:
            intervals_df = existing_df.drop("txn_date").unionByName(events_df)
            aggregations = {"txns": F.sum, "amount": total}
            merged_df = merge_runs(
                intervals_df,
                "account_id",
                "started_at",
                "ended_at",
                session_gap,
                aggregations,
            )
            return merged_df.withColumn("txn_date", truncate_to_day("ended_at"))

        since = min(expand_dates(days, before=session_gap.days + 1))
        sessions.revise(
            batch_id, events_df.select("account_id").distinct(), since, merge_sessions
        )

    return foreach_batch_writer(deliveries, process_batch)
