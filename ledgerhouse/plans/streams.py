"""Queries that run the streaming jobs on a replay of the archived feeds.

A replay delivers a table in chunks, in arrival order. After each chunk the job restarts from its
checkpoint, processes the available data and stops, as it would under a scheduler. Each query
returns its job's output table after merging any pending journal entries.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.schemas import ACCOUNT_CHANGES, TRANSACTION
from ledgerhouse.scratch import create_scratch_dir
from ledgerhouse.sources.inputs import Inputs
from ledgerhouse.sources.tables import BatchTable, DayTable
from ledgerhouse.streaming import activity, alerts, loads
from ledgerhouse.streaming.ledger import OnTimeLedger
from ledgerhouse.streaming.live import LiveFacts, LiveTable
from ledgerhouse.streaming.replay import Replay
from ledgerhouse.warehouse.facts import FactTable

PARTS = 3
DELIVERY = [*TRANSACTION.names, "received_at"]


def stream_load_fact(
    spark: SparkSession, input_dir: str, work_dir: str | None = None, parts: int = PARTS
) -> DataFrame:
    """Return the fact table with corrections applied and transactions deduplicated."""
    inputs = Inputs(spark, input_dir)
    replay = Replay(work_dir or create_scratch_dir(spark), parts)
    facts = LiveFacts(FactTable(spark, f"{replay.folder}/fact_transaction"))
    replay.run(
        loads.load_facts(replay.stream(inputs.bank_txns.select(*DELIVERY)), facts)
    )
    facts.fold()
    return facts.read()


def stream_account_history(
    spark: SparkSession, input_dir: str, work_dir: str | None = None, parts: int = PARTS
) -> DataFrame:
    """Return the SCD Type 2 account dimension, including late-arriving changes."""
    inputs = Inputs(spark, input_dir)
    replay = Replay(work_dir or create_scratch_dir(spark), parts)
    change_log = BatchTable(spark, f"{replay.folder}/account_changes", ACCOUNT_CHANGES)
    target = DayTable(
        spark, f"{replay.folder}/dim_account_hist", loads.LIVE_VERSIONS, "end_month"
    )
    versions = LiveTable(target, loads.VERSION_KEY)
    replay.run(
        loads.load_account_history(
            replay.stream(inputs.account_changes), change_log, versions
        )
    )
    versions.fold()
    return versions.read().drop("account_sk", "end_month")


def stream_invalid_account(
    spark: SparkSession, input_dir: str, work_dir: str | None = None, parts: int = PARTS
) -> DataFrame:
    """Return alerts for transaction attempts on expired or blocked accounts."""
    inputs = Inputs(spark, input_dir)
    replay = Replay(work_dir or create_scratch_dir(spark), parts)
    sink = DayTable(spark, f"{replay.folder}/invalid_attempts", alerts.INVALID_ATTEMPTS)
    deliveries = replay.stream(
        inputs.bank_txns.select(*alerts.ATTEMPT_COLUMNS, "received_at")
    )
    replay.run(
        alerts.alert_invalid_accounts(
            deliveries, inputs.accounts, inputs.blocklist, sink
        )
    )
    return sink.read().drop("txn_date")


def stream_fraud_alerts(
    spark: SparkSession, input_dir: str, work_dir: str | None = None, parts: int = PARTS
) -> DataFrame:
    """Return alerts from the three history-based fraud rules for on-time transactions."""
    inputs = Inputs(spark, input_dir)
    replay = Replay(work_dir or create_scratch_dir(spark), parts, in_order=True)
    ledger = OnTimeLedger(spark, replay.folder)
    target = DayTable(spark, f"{replay.folder}/rule_alerts", alerts.RULE_ALERTS)
    sink = LiveTable(target, alerts.ALERT_KEY)
    deliveries = replay.stream(inputs.bank_txns.select(*DELIVERY))
    replay.run(
        alerts.alert_on_history_rules(deliveries, inputs.terminals, ledger, sink)
    )
    sink.fold()
    return sink.read().drop("txn_date")


def stream_hourly_turnover(
    spark: SparkSession, input_dir: str, work_dir: str | None = None, parts: int = PARTS
) -> DataFrame:
    """Aggregate on-time transactions into counts, declines and turnover per hour and region."""
    inputs = Inputs(spark, input_dir)
    replay = Replay(work_dir or create_scratch_dir(spark), parts, in_order=True)
    ledger = OnTimeLedger(spark, replay.folder)
    metrics = DayTable(spark, f"{replay.folder}/hourly_turnover", activity.HOURLY)
    deliveries = replay.stream(inputs.bank_txns.select(*DELIVERY))
    replay.run(
        activity.track_hourly_turnover(deliveries, inputs.terminals, ledger, metrics)
    )
    return metrics.read().drop("txn_date")


def stream_decline_bursts(
    spark: SparkSession, input_dir: str, work_dir: str | None = None, parts: int = PARTS
) -> DataFrame:
    """Return the ten-minute sliding windows in which an account had three or more declines."""
    inputs = Inputs(spark, input_dir)
    replay = Replay(work_dir or create_scratch_dir(spark), parts)
    declines = DayTable(
        spark, f"{replay.folder}/declines", alerts.DECLINES, sort_by=["account_id"]
    )
    bursts = DayTable(spark, f"{replay.folder}/decline_bursts", alerts.BURSTS)
    deliveries = replay.stream(
        inputs.bank_txns.select(*alerts.ATTEMPT_COLUMNS, "status", "received_at")
    )
    replay.run(alerts.watch_decline_bursts(deliveries, declines, bursts))
    return bursts.read().drop("txn_date")


def stream_account_sessions(
    spark: SparkSession, input_dir: str, work_dir: str | None = None, parts: int = PARTS
) -> DataFrame:
    """Sessionize each account's on-time transactions using a 30-minute inactivity gap."""
    inputs = Inputs(spark, input_dir)
    replay = Replay(work_dir or create_scratch_dir(spark), parts, in_order=True)
    ledger = OnTimeLedger(spark, replay.folder)
    target = DayTable(spark, f"{replay.folder}/sessions", activity.SESSIONS)
    sessions = LiveTable(target, activity.SESSION_KEY)
    deliveries = replay.stream(inputs.bank_txns.select(*DELIVERY))
    replay.run(activity.track_sessions(deliveries, ledger, sessions))
    sessions.fold()
    return sessions.read().drop("txn_date")


def stream_review_join(
    spark: SparkSession, input_dir: str, work_dir: str | None = None, parts: int = PARTS
) -> DataFrame:
    """Join each confirmed fraud review to its transaction's deliveries from the prior 14 days."""
    inputs = Inputs(spark, input_dir)
    replay = Replay(work_dir or create_scratch_dir(spark), parts)
    tables = alerts.ReviewTables(spark, replay.folder)
    deliveries = replay.stream(inputs.bank_txns.select(*DELIVERY))
    reviews = replay.stream(inputs.txn_reviews, arrival="reviewed_at")
    replay.run(alerts.report_confirmed_fraud(deliveries, reviews, tables))
    return tables.matches.read().drop("day")
