"""Window function queries partitioned by account or segment."""

from datetime import timedelta
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, zeroifnull

from ledgerhouse.functions.money import coalesce_zero, ratio
from ledgerhouse.functions.txns import has, is_settled
from ledgerhouse.models.anomaly import AMOUNT_SCORES_SCHEMA, score_amounts
from ledgerhouse.operators import groups
from ledgerhouse.operators.dedup import get_latest_deliveries
from ledgerhouse.operators.measures import (
    LastValue,
    Lag,
    Lead,
    NthValue,
    RunningSum,
    PartitionSum,
    TrailingSum,
)
from ledgerhouse.operators.ranking import rank_in_groups
from ledgerhouse.operators.windows import account_window
from ledgerhouse.sources.inputs import Inputs


def window_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank accounts within each segment by opening balance, descending with nulls last."""
    accounts = Inputs(spark, input_dir).accounts.select(
        "account_id", "segment", "opening_balance"
    )
    balance_desc = [isnull("opening_balance"), -col("opening_balance")]
    ranked = rank_in_groups(accounts, ["segment"], balance_desc, "account_id", tiles=4)
    return ranked.withColumnRenamed("tile", "quartile").drop("opening_balance")


def window_offsets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the account's previous, next, first, last and third amounts to each transaction."""
    deliveries = Inputs(spark, input_dir).bank_txns
    txns = get_latest_deliveries(deliveries, "account_id", "txn_ts", "amount").filter(
        has("account_id")
    )
    with_offsets = account_window(deliveries).apply(
        txns,
        prev_amount=Lag("amount"),
        next_amount=Lead("amount"),
        first_amount=NthValue("amount", 1),
        last_amount=LastValue("amount"),
        third_amount=NthValue("amount", 3),
    )
    return with_offsets.drop("txn_ts")


def window_frames(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the running total, five-row moving average, 24-hour sum and share of account total."""
    deliveries = Inputs(spark, input_dir).bank_txns
    txns = get_latest_deliveries(
        deliveries, "account_id", "txn_ts", "amount", where=is_settled()
    )
    lags = {f"amount_{offset}_back": Lag("amount", offset) for offset in range(1, 5)}
    windowed = account_window(deliveries).apply(
        txns.filter(has("account_id")),
        running=RunningSum("amount"),
        recent=TrailingSum("amount", timedelta(hours=24), include_now=True),
        whole=PartitionSum("amount"),
        **lags,
    )
    moving_sum = reduce(add, map(zeroifnull, lags), col("amount"))
    moving_count = reduce(add, (has(name).cast("int") for name in lags), lit(1))
    return windowed.select(
        "txn_id",
        "account_id",
        coalesce_zero("running").alias("running_total"),
        ratio(moving_sum, moving_count).alias("moving_mean"),
        coalesce_zero("recent").alias("total_24h"),
        ratio(col("amount"), col("whole")).alias("share_of_total"),
    )


def apply_per_group(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each approved amount's z-score and median-based robust score within its account."""
    deliveries = Inputs(spark, input_dir).bank_txns
    txns = get_latest_deliveries(deliveries, "account_id", "amount", where=is_settled())
    account_txns = txns.filter(has("account_id"))
    return groups.apply_per_group(
        account_txns, ["account_id"], score_amounts, AMOUNT_SCORES_SCHEMA
    )
