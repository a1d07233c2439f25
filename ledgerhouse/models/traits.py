"""Categorical transaction features shared by both fraud scoring models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    from_json,
    hour,
    lit,
    log1p,
    try_divide,
    when,
    width_bucket,
)

from ledgerhouse.functions.text import trimmed
from ledgerhouse.functions.txns import has, is_declined, is_type
from ledgerhouse.operators.dedup import get_latest_deliveries
from ledgerhouse.operators.joins import join_nullable_key
from ledgerhouse.operators.measures import Lag, ForwardFill, NthValue, RunningSum
from ledgerhouse.operators.windows import account_window
from ledgerhouse.schemas import TRANSACTION

_PROPS_SCHEMA = (
    "channel string, entry string, pin_tries long, device struct<known: boolean>"
)
_PROPS_FEATURES = ("channel", "entry", "pin_tries", "device_known")
_DERIVED_FEATURES = (
    "time_of_day",
    "size",
    "size_against_habit",
    "pace",
    "after_decline",
    "moved",
)
TRANSACTION_FEATURES = (
    "txn_type",
    "status",
    "kind",
    *_PROPS_FEATURES,
    *_DERIVED_FEATURES,
)

# Minimum number of prior transactions needed to compute an account's baseline.
MIN_BASELINE_TXNS = 3


def build_transaction_features(
    deliveries: DataFrame, terminals: DataFrame
) -> DataFrame:
    """Return ``txn_id``, ``txn_ts``, ``account_id`` and `TRANSACTION_FEATURES` per transaction.

    Features have low cardinality and are null when unknown. None depends on a later transaction.
    ``size_against_habit`` compares the amount with the account's prior payments, and ``pace``
    compares the gap since its previous transaction with its mean gap, both on a natural log scale.
    """
    parsed = deliveries.withColumn("props", from_json("props", _PROPS_SCHEMA))
    parsed = parsed.select(
        "*", "props.*", col("props.device.known").alias("device_known")
    )
    txns = get_latest_deliveries(parsed, *TRANSACTION.names, *_PROPS_FEATURES)
    terminal_lookup = terminals.select(
        "terminal_id", "kind", trimmed("city").alias("city")
    )
    log_amount = log1p(F.abs("amount"))
    log_payment = when(is_type("PAYMENT"), log_amount)
    history = account_window(deliveries).apply(
        join_nullable_key(txns, terminal_lookup, "terminal_id"),
        earlier=RunningSum(lit(1), include_current=False),
        payments=RunningSum(log_payment.isNotNull().cast("int"), include_current=False),
        paid=RunningSum(log_payment, include_current=False),
        first_at=NthValue("txn_ts", 1),
        previous_at=Lag("txn_ts"),
        after_decline=Lag(is_declined()),
        last_city=ForwardFill("city", include_current=False),
    )

    mean_log_payment = when(
        col("payments") >= MIN_BASELINE_TXNS, try_divide("paid", "payments")
    )
    mean_gap = when(
        col("earlier") >= MIN_BASELINE_TXNS,
        try_divide(_seconds_since("first_at"), "earlier"),
    )
    account_features = {
        "size_against_habit": _round_and_clamp(log_amount - mean_log_payment, -4, 5),
        "pace": _round_and_clamp(
            log1p(_seconds_since("previous_at")) - log1p(mean_gap), -8, 1
        ),
        "after_decline": col("after_decline"),
        "moved": col("city") != col("last_city"),
    }
    return history.withColumns(
        {
            "time_of_day": floor(hour("txn_ts") / 2),
            "size": _round_and_clamp(log_amount, 0, 10),
            **{
                name: when(has("account_id"), feature)
                for name, feature in account_features.items()
            },
        }
    ).select("txn_id", "txn_ts", "account_id", *TRANSACTION_FEATURES)


def _seconds_since(start_col: str) -> Column:
    """Return the whole seconds elapsed from ``start_col`` to ``txn_ts``."""
    return (col("txn_ts") - col(start_col)).cast("long")


def _round_and_clamp(value: Column, lower: int, upper: int) -> Column:
    """Round to the nearest integer and clamp to ``[lower, upper]``."""
    bucket = width_bucket(value, lit(lower + 0.5), lit(upper - 0.5), upper - lower - 1)
    return (bucket + lower).cast("int")
