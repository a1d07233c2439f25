"""Velocity features: rolling aggregates of account activity before each transaction."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from ledgerhouse.functions.money import coalesce_zero
from ledgerhouse.functions.times import interval_literal
from ledgerhouse.functions.txns import has, is_declined
from ledgerhouse.operators.measures import Lag, Lead, NthValue, TrailingSum
from ledgerhouse.operators.windows import SlicedWindow, account_window
from ledgerhouse.parallel import run_concurrently

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)


def add_velocity_features(txns: DataFrame, feed: DataFrame | None = None) -> DataFrame:
    """Add per-account counts and sums over the trailing hour, day and week, and ``new_terminal``.

    Each window excludes rows at or after the transaction's timestamp. Rows without an account are
    dropped. ``feed`` is an optional, cheaper DataFrame to fit the windows to.

    Distinct terminals are counted without collecting sets: a terminal enters the 24-hour count on a
    visit that follows a gap of over a day, and leaves a day after a visit that precedes such a gap.
    """
    feed = txns if feed is None else feed
    by_account, by_terminal = run_concurrently(
        txns.sparkSession,
        lambda: account_window(feed),
        lambda: SlicedWindow.fit(
            feed, ["account_id", "terminal_id"], ["txn_ts", "txn_id"]
        ),
    )
    ts = col("txn_ts")
    has_terminal = has("terminal_id")
    visits = by_terminal.apply(
        txns.filter(has("account_id")),
        _first=NthValue(ts, 1),
        _previous=Lag(ts),
        _next=Lead(ts),
    )
    follows_gap = col("_previous").isNull() | (
        ts - col("_previous") > interval_literal(DAY)
    )
    precedes_gap = col("_next").isNull() | (col("_next") - ts > interval_literal(DAY))
    txns_with_flags = visits.select(
        *txns.columns,
        (has_terminal & follows_gap).cast("int").alias("_enters"),
        (has_terminal & precedes_gap).cast("int").alias("_leaves"),
        when(has_terminal, ts == col("_first")).alias("new_terminal"),
    )
    measures = {
        "txns_1h": TrailingSum(lit(1), HOUR),
        "txns_24h": TrailingSum(lit(1), DAY),
        "txns_7d": TrailingSum(lit(1), WEEK),
        "amount_24h": TrailingSum("amount", DAY),
        "declines_24h": TrailingSum(is_declined().cast("int"), DAY),
        "terminals_24h": TrailingSum("_enters", DAY, leaving=col("_leaves")),
    }
    return (
        by_account.apply(txns_with_flags, **measures)
        .withColumn("amount_24h", coalesce_zero("amount_24h"))
        .select(*txns.columns, *measures, "new_terminal")
    )
