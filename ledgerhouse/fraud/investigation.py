"""Investigation queries: fraud cases, duplicate charges and terminals suspected of skimming."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    struct,
    when,
)

from ledgerhouse.fraud.rules import RULE_NAMES
from ledgerhouse.functions.money import ratio, total
from ledgerhouse.functions.times import interval_literal, to_micros, micros_between
from ledgerhouse.functions.txns import has, is_approved, is_money_movement
from ledgerhouse.operators.intervals import merge_runs
from ledgerhouse.operators.measures import Lag, Lead, BackwardFill
from ledgerhouse.operators.windows import SlicedWindow
from ledgerhouse.scratch import checkpoint_to_parquet

# Payments that match on these columns are candidate duplicates.
CHARGE_KEY = ("account_id", "terminal_id", "amount")


def build_fraud_cases(
    flagged: DataFrame, max_gap: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Sessionize flagged transactions by account; a gap over ``max_gap`` starts a new case."""
    flags = flagged.withColumns(
        {
            "first": struct("txn_ts", "txn_id"),
            "opened_at": col("txn_ts"),
            "last_at": col("txn_ts"),
            "txns": lit(1),
        }
    )
    aggregations = {
        "first": F.min,
        "txns": F.sum,
        "amount": total,
        **dict.fromkeys(RULE_NAMES, bool_or),
    }
    rules_hit = [when(col(name), name) for name in sorted(RULE_NAMES)]
    return merge_runs(
        flags, "account_id", "opened_at", "last_at", max_gap, aggregations
    ).select(
        "account_id",
        col("first.txn_id").alias("first_txn_id"),
        "opened_at",
        "last_at",
        "txns",
        "amount",
        concat_ws(",", *rules_hit).alias("rules"),
    )


def charge_window(feed: DataFrame) -> SlicedWindow:
    """Fit a window to ``feed``, partitioned by `CHARGE_KEY` and ordered by timestamp and id."""
    return SlicedWindow.fit(feed, CHARGE_KEY, ["txn_ts", "txn_id"])


def find_duplicate_charges(
    txns: DataFrame,
    max_gap: timedelta = timedelta(seconds=60),
    window: SlicedWindow | None = None,
) -> DataFrame:
    """Find payments that duplicate an earlier one within ``max_gap``, under another ``txn_id``."""
    payments = txns.filter(is_money_movement("PAYMENT") & has(*CHARGE_KEY))
    return (
        (window or charge_window(txns))
        .apply(payments, previous=Lag(struct("txn_id", "txn_ts")))
        .select(
            "txn_id",
            *CHARGE_KEY,
            col("previous.txn_id").alias("prev_txn_id"),
            micros_between(col("previous.txn_ts"), col("txn_ts")).alias("gap_micros"),
        )
        .filter(col("gap_micros") <= to_micros(max_gap))
    )


def compromised_terminals(
    txns: DataFrame, fraud_labels: DataFrame, lookahead: timedelta = timedelta(days=14)
) -> DataFrame:
    """Count, per terminal, accounts with confirmed fraud elsewhere within ``lookahead`` of a visit.

    A visit is an approved transaction not labeled as fraud. The first fraud elsewhere after a visit
    is either the account's next fraud or, if that is at the same terminal, the first fraud after
    the terminal changes. One backward fill per account finds both, which avoids joining visits to
    frauds.
    """
    is_fraud = col("is_fraud")
    events = checkpoint_to_parquet(
        txns.filter(has("account_id"))
        .join(fraud_labels.filter(is_fraud), "txn_id", "left")
        .filter(is_fraud | (is_approved() & has("terminal_id")))
        .select(
            "account_id",
            "txn_ts",
            is_fraud.isNull().alias("is_visit"),
            "txn_id",
            "terminal_id",
        )
    )
    # Sort frauds before visits with the same timestamp so they don't count as subsequent fraud.
    window = SlicedWindow.fit(events, ["account_id"], ["txn_ts", "is_visit", "txn_id"])
    is_visit = col("is_visit")
    terminal = col("terminal_id")
    event_struct = struct("txn_ts", "terminal_id")

    frauds = window.apply(events.filter(~is_visit), following=Lead(event_struct))
    terminal_change_ts = when(
        ~terminal.eqNullSafe(col("following.terminal_id")), col("following.txn_ts")
    )
    frauds = frauds.withColumn("moves_on_at", terminal_change_ts).drop("following")
    visits = window.apply(
        events.filter(is_visit).unionByName(frauds, allowMissingColumns=True),
        next_fraud=BackwardFill(when(~is_visit, event_struct)),
        next_move=BackwardFill("moves_on_at"),
    ).filter(is_visit)

    same_terminal = col("next_fraud.terminal_id") == terminal
    fraud_ts = when(same_terminal, col("next_move")).otherwise(col("next_fraud.txn_ts"))
    return (
        visits.groupBy("terminal_id", "account_id")
        .agg(
            bool_or(fraud_ts - col("txn_ts") <= interval_literal(lookahead)).alias(
                "is_victim"
            )
        )
        .groupBy("terminal_id")
        .agg(count("*").alias("visitors"), count_if("is_victim").alias("victims"))
        .filter(col("victims") > 0)
        .withColumn("victim_share", ratio(col("victims"), col("visitors")))
    )
