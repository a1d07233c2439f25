"""Transaction aggregates by account, segment, region, branch and period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    max_by,
    size,
    sort_array,
    stddev_samp,
    struct,
    zeroifnull,
)

from ledgerhouse.functions.money import coalesce_zero, ratio, total
from ledgerhouse.functions.text import trimmed
from ledgerhouse.functions.times import truncate_to_month
from ledgerhouse.functions.txns import (
    has,
    is_approved,
    is_declined,
    is_settled,
    is_type,
)
from ledgerhouse.operators import resample as series
from ledgerhouse.operators.dedup import get_latest_deliveries
from ledgerhouse.operators.graph import subtree_totals
from ledgerhouse.operators.joins import join_nullable_key, join_lookup_null_safe
from ledgerhouse.operators.statistics import correlation, exact_quantiles
from ledgerhouse.scratch import checkpoint_to_parquet
from ledgerhouse.sources.inputs import Inputs
from ledgerhouse.warehouse.balances import BOOKING_COLUMNS, daily_turnover

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
TYPE_COLUMNS = {
    "PAYMENT": "payments",
    "WITHDRAWAL": "withdrawals",
    "DEPOSIT": "deposits",
    "TRANSFER": "transfers",
    "FEE": "fees",
}


def group_aggregate(
    spark: SparkSession, input_dir: str, min_txns: int = 5
) -> DataFrame:
    """Aggregate counts and amounts for each account with at least ``min_txns`` transactions."""
    return (
        get_latest_deliveries(
            Inputs(spark, input_dir).bank_txns, "account_id", "status", "amount"
        )
        .filter(has("account_id"))
        .groupBy("account_id")
        .agg(
            count("*").alias("txns"),
            F.sum("amount").alias("total"),
            ratio(F.sum("amount"), count("amount")).alias("mean_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            count_if(is_declined()).alias("declined"),
            total(where=is_approved()).alias("approved_total"),
        )
        .filter(col("txns") >= min_txns)
    )


def distinct_aggregate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each account's distinct terminal and city counts, and its sorted list of cities."""
    inputs = Inputs(spark, input_dir)
    txns = get_latest_deliveries(inputs.bank_txns, "account_id", "terminal_id")
    cities = sort_array(collect_set(trimmed("city")))
    account_terminals = (
        txns.filter(has("account_id")).select("account_id", "terminal_id").distinct()
    )
    return (
        join_nullable_key(
            account_terminals, inputs.terminals, "terminal_id", spread_by="account_id"
        )
        .groupBy("account_id")
        .agg(
            count("terminal_id").alias("terminal_count"),
            size(cities).cast("long").alias("city_count"),
            array_join(cities, ",").alias("cities"),
        )
    )


def subtotals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cube approved turnover by region and type; ``grain`` is each row's aggregation level."""
    inputs = Inputs(spark, input_dir)
    columns = ("account_id", "terminal_id", "txn_type", "amount")
    grain = lit(["region_type", "region", "type", "total"])[grouping_id().cast("int")]
    txns = get_latest_deliveries(inputs.bank_txns, *columns, where=is_approved())
    cube = (
        join_nullable_key(txns, inputs.terminals, "terminal_id")
        # Pre-aggregate, because the cube expands each input row into four grouping sets.
        .groupBy("region", "txn_type", "account_id")
        .agg(count("*").alias("txns"), total().alias("turnover"))
        .cube("region", "txn_type")
        .agg(
            grain.alias("grain"),
            F.sum("txns").alias("txns"),
            count_distinct("account_id").alias("accounts"),
            F.sum("turnover").alias("turnover"),
        )
    )
    # Spark's cube omits the grand total row when its input is empty.
    default_total_row = spark.range(1).select(lit("total").alias("grain"))
    return (
        cube.unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("grain", "region", "txn_type")
        .agg(
            *(zeroifnull(F.sum(c)).alias(c) for c in ("txns", "accounts")),
            total("turnover").alias("turnover"),
        )
    )


def describe_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact quantiles, stddev and correlation of approved amounts per segment and type."""
    inputs = Inputs(spark, input_dir)
    keys = ["segment", "txn_type"]
    columns = ("account_id", "txn_type", "amount")
    txns = get_latest_deliveries(inputs.bank_txns, *columns, where=is_settled())
    enriched = join_nullable_key(txns, inputs.accounts, "account_id")
    enriched = checkpoint_to_parquet(
        enriched.select(*keys, "amount", "opening_balance")
    )
    moments = enriched.groupBy(*keys).agg(
        count("*").alias("txns"),
        ratio(F.sum("amount"), count("*")).alias("mean_amount"),
        stddev_samp("amount").alias("stddev_amount"),
        correlation("amount", "opening_balance").alias("balance_corr"),
    )
    stats = join_lookup_null_safe(
        moments, exact_quantiles(enriched, keys, "amount", QUANTILES), keys
    )
    quantiles = [col(name).cast("double") for name in QUANTILES]
    return stats.select(
        *keys, "txns", "mean_amount", "stddev_amount", *quantiles, "balance_corr"
    )


def pivot_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot each account's monthly approved turnover into one column per transaction type."""
    type_totals = [
        total(where=is_type(code)).alias(name) for code, name in TYPE_COLUMNS.items()
    ]
    is_other = ~has("txn_type") | ~is_type(*TYPE_COLUMNS)
    columns = ("account_id", "txn_ts", "txn_type", "amount")
    return (
        get_latest_deliveries(
            Inputs(spark, input_dir).bank_txns, *columns, where=is_settled()
        )
        .filter(has("account_id"))
        .groupBy("account_id", truncate_to_month("txn_ts").alias("month"))
        .agg(*type_totals, total(where=is_other).alias("other_types"))
    )


def unpivot_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot each account's daily credit and debit into two ledger rows."""
    txns = get_latest_deliveries(Inputs(spark, input_dir).bank_txns, *BOOKING_COLUMNS)
    daily = daily_turnover(txns).withColumnRenamed("date", "txn_date")
    return daily.unpivot(
        ["account_id", "txn_date"], ["credit", "debit"], "side", "amount"
    )


def resample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resample each terminal's approved transactions by day, forward-filling the last amount."""
    deliveries = Inputs(spark, input_dir).bank_txns
    txns = get_latest_deliveries(
        deliveries, "terminal_id", "txn_ts", "amount", where=is_settled()
    )
    daily = series.resample(
        txns.filter(has("terminal_id")),
        ["terminal_id"],
        "txn_ts",
        every="day",
        flows={"txns": count("*"), "turnover": total()},
        levels={"last_amount": max_by("amount", struct("txn_ts", "txn_id"))},
    )
    return daily.withColumnRenamed("period", "txn_date")


def cohort_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group accounts into cohorts by opening month and compute the share active in each month."""
    inputs = Inputs(spark, input_dir)
    cohorts = inputs.accounts.select(
        "account_id", truncate_to_month("opened_on").alias("cohort")
    )
    active_counts = (
        get_latest_deliveries(
            inputs.bank_txns, "account_id", "txn_ts", where=is_approved()
        )
        .select("account_id", truncate_to_month("txn_ts").alias("month"))
        .distinct()
        .join(cohorts, "account_id")
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_accounts"))
    )
    cohort_sizes = cohorts.groupBy("cohort").agg(count("*").alias("cohort_size"))
    share = ratio(col("active_accounts"), col("cohort_size")).alias("active_share")
    activity = join_lookup_null_safe(active_counts, cohort_sizes, ["cohort"])
    return activity.select("cohort", "month", "cohort_size", "active_accounts", share)


def branch_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up branch counts, account counts and approved turnover over each branch's subtree."""
    inputs = Inputs(spark, input_dir)
    per_account = (
        get_latest_deliveries(
            inputs.bank_txns, "account_id", "amount", where=is_approved()
        )
        .groupBy("account_id")
        .agg(total().alias("turnover"))
    )
    per_branch = (
        inputs.accounts.join(per_account, "account_id", "left")
        .groupBy("branch_id")
        .agg(count("*").alias("accounts"), total("turnover").alias("turnover"))
    )
    tree = inputs.branches.join(per_branch, "branch_id", "left").select(
        col("branch_id").alias("node"),
        col("parent_id").alias("parent"),
        lit(1).alias("branches"),
        "accounts",
        "turnover",
    )
    return subtree_totals(tree, ["branches", "accounts", "turnover"]).select(
        col("node").alias("branch_id"),
        col("branches").alias("branch_count"),
        zeroifnull("accounts").alias("account_count"),
        coalesce_zero("turnover").alias("turnover"),
    )
