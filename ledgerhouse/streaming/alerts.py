"""Streaming fraud alerts.

All state is kept in tables rather than Spark's state store. This avoids state growth on executor
heaps, hot keys being pinned to one task, and rows being dropped by a watermark.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest
from pyspark.sql.streaming import DataStreamWriter

from ledgerhouse.fraud.report import (
    apply_history_rules,
    unpivot_rule_flags,
    expand_dates,
)
from ledgerhouse.fraud.rules import Thresholds, invalid_account
from ledgerhouse.functions.times import (
    day_literal,
    truncate_to_day,
    interval_literal,
    format_interval,
    is_in_dates,
    ceil_days,
)
from ledgerhouse.functions.txns import has, is_debit, is_declined
from ledgerhouse.parallel import run_concurrently
from ledgerhouse.schemas import DATE, FLAG, LONG, MONEY, TEXT, TIME, schema
from ledgerhouse.scratch import checkpoint_to_parquet
from ledgerhouse.sources.tables import DayTable, distinct_days
from ledgerhouse.streaming.inbox import foreach_batch_writer
from ledgerhouse.streaming.ledger import OnTimeLedger
from ledgerhouse.streaming.live import LiveTable
from ledgerhouse.warehouse.facts import with_txn_date

# Deduplication key: deliveries that match on these columns are the same attempt.
ATTEMPT_COLUMNS = ["txn_id", "account_id", "txn_ts"]

INVALID_ATTEMPTS = schema(
    txn_id=LONG, account_id=LONG, txn_ts=TIME, expired=FLAG, blocked=FLAG, txn_date=DATE
)
RULE_ALERTS = schema(
    txn_id=LONG, rule=TEXT, account_id=LONG, txn_ts=TIME, amount=MONEY, txn_date=DATE
)
ALERT_KEY = ("txn_id", "rule")
DECLINES = schema(txn_id=LONG, account_id=LONG, txn_ts=TIME, txn_date=DATE)
BURSTS = schema(account_id=LONG, window_start=TIME, declines=LONG, txn_date=DATE)
SEEN_DELIVERIES = schema(
    txn_id=LONG, received_at=TIME, account_id=LONG, amount=MONEY, day=DATE
)
SEEN_VERDICTS = schema(txn_id=LONG, review_id=LONG, reviewed_at=TIME, day=DATE)
CONFIRMED_FRAUD = schema(
    review_id=LONG,
    txn_id=LONG,
    reviewed_at=TIME,
    received_at=TIME,
    account_id=LONG,
    amount=MONEY,
)


def alert_invalid_accounts(
    deliveries: DataFrame, accounts: DataFrame, blocklist: DataFrame, alerts: DayTable
) -> DataStreamWriter:
    """Append one alert per attempt on an expired or blocked account.

    Alerts are deduplicated against the output table, so redeliveries are detected at any delay.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        flagged_df = invalid_account(
            batch_df.select(*ATTEMPT_COLUMNS).distinct(), accounts, blocklist
        )
        _append_new(
            alerts, checkpoint_to_parquet(with_txn_date(flagged_df)), ATTEMPT_COLUMNS
        )

    return foreach_batch_writer(deliveries, process_batch)


def alert_on_history_rules(
    deliveries: DataFrame,
    terminals: DataFrame,
    ledger: OnTimeLedger,
    alerts: LiveTable,
    thresholds: Thresholds = Thresholds(),
) -> DataStreamWriter:
    """Maintain alerts for the three history rules across batches and out-of-order events.

    Each batch rescores the affected accounts and days from the ledger. An alert is therefore
    raised immediately instead of after the allowed delay, and retracted if a late event
    invalidates it. Only changed alerts are written.
    """
    lookback_days = thresholds.lookback_days
    short_lookback_days = ceil_days(
        max(thresholds.location_jump.within, thresholds.amount_probing.within)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted_df, days = ledger.admit(batch_df, batch_id)
        affected_days = expand_dates(days, after=lookback_days) & ledger.counted.days()
        if not affected_days:
            return
        # Only the spike rule looks beyond the short lookback, and it needs only debits.
        in_short_lookback = is_in_dates(
            col("txn_date"), expand_dates(affected_days, before=short_lookback_days)
        )
        recent_df = ledger.counted.read(
            expand_dates(affected_days, before=lookback_days)
        ).filter(in_short_lookback | is_debit())
        account_ids_df = checkpoint_to_parquet(
            accepted_df.select("account_id").distinct()
        )
        txns_df = checkpoint_to_parquet(
            recent_df.join(account_ids_df, "account_id", "left_semi")
        )
        flags_df = with_txn_date(apply_history_rules(txns_df, terminals, thresholds))
        hits_df = unpivot_rule_flags(flags_df, (rule.name for rule in thresholds.rules))

        def replace_alerts(existing_df: DataFrame) -> DataFrame:
            is_affected = is_in_dates(col("txn_date"), affected_days)
            return existing_df.filter(~is_affected).unionByName(
                hits_df.filter(is_affected)
            )

        alerts.revise(batch_id, account_ids_df, min(affected_days), replace_alerts)

    return foreach_batch_writer(deliveries, process_batch)


def watch_decline_bursts(
    deliveries: DataFrame,
    declines: DayTable,
    bursts: DayTable,
    window_duration: timedelta = timedelta(minutes=10),
    slide_duration: timedelta = timedelta(minutes=5),
    min_declines: int = 3,
) -> DataStreamWriter:
    """Upsert the sliding windows in which an account had at least ``min_declines`` declines.

    Every distinct decline is stored in ``declines``, so late events are always counted. Each batch
    updates only the windows that contain its declines.
    """
    window_keys = ["account_id", "window_start"]

    def assign_windows(attempts_df: DataFrame) -> DataFrame:
        window = F.window(
            "txn_ts", format_interval(window_duration), format_interval(slide_duration)
        )
        return attempts_df.select("account_id", window["start"].alias("window_start"))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_df = checkpoint_to_parquet(with_txn_date(batch_df.distinct()))
        days = _append_new(declines, new_df, ATTEMPT_COLUMNS)
        candidates_df = declines.read(
            expand_dates(days, ceil_days(window_duration), ceil_days(window_duration))
        )
        counts_df = (
            assign_windows(
                candidates_df.join(
                    new_df.select("account_id").distinct(), "account_id", "left_semi"
                )
            )
            .groupBy(*window_keys)
            .agg(count("*").alias("declines"))
            .filter(col("declines") >= min_declines)
            .join(assign_windows(new_df).distinct(), window_keys, "left_semi")
            .withColumn(
                "txn_date",
                greatest(truncate_to_day("window_start"), day_literal(date.min)),
            )
        )
        bursts.merge(checkpoint_to_parquet(counts_df), window_keys)

    return foreach_batch_writer(
        deliveries.filter(is_declined() & has("account_id")).select(*ATTEMPT_COLUMNS),
        process_batch,
    )


class ReviewTables:
    """State tables for deliveries and fraud verdicts by arrival date, plus their ``matches``."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        match_schema = schema(*CONFIRMED_FRAUD, day=DATE)
        self.deliveries = DayTable(
            spark, f"{base_dir}/delivered", SEEN_DELIVERIES, "day", ["txn_id"]
        )
        self.verdicts = DayTable(
            spark, f"{base_dir}/verdicts", SEEN_VERDICTS, "day", ["txn_id"]
        )
        self.matches = DayTable(
            spark, f"{base_dir}/confirmed_fraud", match_schema, "day"
        )


def report_confirmed_fraud(
    deliveries: DataFrame,
    reviews: DataFrame,
    tables: ReviewTables,
    max_delay: timedelta = timedelta(days=14),
) -> DataStreamWriter:
    """Append fraud verdicts joined to their transaction's deliveries up to ``max_delay`` earlier.

    Each side's new rows are joined to the other side's stored partitions in that time range. Rows
    may therefore arrive in any order, either stream may run ahead, and no watermark applies.
    """
    max_delay_days = ceil_days(max_delay)
    delivered_df = deliveries.withColumn("day", truncate_to_day("received_at")).select(
        *SEEN_DELIVERIES.names
    )
    confirmed_df = reviews.filter("is_fraud").withColumn(
        "day", truncate_to_day("reviewed_at")
    )
    review_delay = col("reviewed_at") - col("received_at")

    def append_state(table: DayTable, df: DataFrame) -> tuple[DataFrame, set[date]]:
        new_df = checkpoint_to_parquet(df.select(*table.schema.names).distinct())
        # A retried batch appends its rows again, but matches are deduplicated.
        table.append(new_df)
        return new_df, distinct_days(new_df, "day")

    def join_verdicts(verdicts_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
        joined_df = verdicts_df.join(candidates_df.drop("day"), "txn_id")
        return joined_df.filter(
            review_delay.between(
                interval_literal(timedelta(0)), interval_literal(max_delay)
            )
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        (new_deliveries_df, arrival_days), (new_verdicts_df, review_days) = (
            run_concurrently(
                tables.matches.spark,
                lambda: append_state(
                    tables.deliveries, batch_df.filter(has("received_at"))
                ),
                lambda: append_state(
                    tables.verdicts, batch_df.filter(has("reviewed_at"))
                ),
            )
        )
        verdict_matches_df = join_verdicts(
            new_verdicts_df,
            tables.deliveries.read(expand_dates(review_days, before=max_delay_days)),
        )
        delivery_matches_df = join_verdicts(
            tables.verdicts.read(expand_dates(arrival_days, after=max_delay_days)),
            new_deliveries_df,
        )
        matches_df = checkpoint_to_parquet(
            verdict_matches_df.unionByName(delivery_matches_df).distinct()
        )
        _append_new(tables.matches, matches_df, ["review_id", "received_at"])

    return foreach_batch_writer(
        delivered_df.unionByName(confirmed_df, allowMissingColumns=True), process_batch
    )


def _append_new(table: DayTable, df: DataFrame, keys: list[str]) -> set[date]:
    """Append rows whose keys are not in the target partitions, and return all days in ``df``.

    ``df`` must already be materialised and deduplicated.
    """
    if days := distinct_days(df, table.day):
        table.append(df.join(table.read(days), keys, "left_anti"))
    return days
