"""Common relational queries: filters, joins, subqueries, sorting and set operations."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    col,
    count_if,
    date_add,
    desc,
    desc_nulls_last,
    explode,
    greatest,
    inline,
    least,
    lit,
    nullifzero,
    pmod,
    struct,
    try_divide,
    when,
)

from ledgerhouse.functions.money import ratio, total
from ledgerhouse.functions.times import truncate_to_day, is_night
from ledgerhouse.functions.txns import has, is_approved, is_debit, is_settled, is_type
from ledgerhouse.operators import ranking
from ledgerhouse.operators.dedup import get_latest_deliveries
from ledgerhouse.operators.joins import join_lookup, anti_join
from ledgerhouse.schemas import MONEY
from ledgerhouse.sources.inputs import Inputs

BAND_STARTS = (0, 10, 100, 1000, 10000)


def project_filter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Filter the raw feed to approved magnetic stripe payments and withdrawals of 50 to 5000."""
    return (
        Inputs(spark, input_dir)
        .bank_txns.filter(is_approved() & is_type("PAYMENT", "WITHDRAWAL"))
        .filter(col("amount").between(50, 5000) & col("props").contains("stripe"))
        .select(
            "txn_id",
            "account_id",
            "received_at",
            truncate_to_day("txn_ts").alias("txn_date"),
            (col("amount") * 100).cast("long").alias("amount_cents"),
            is_night("txn_ts").alias("is_night"),
        )
    )


def equi_joins(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the full outer join of transactions and accounts, with the match status in ``side``.

    Spark can neither broadcast a full outer join nor split its skewed partitions, so this unions a
    left join with the accounts that have no transactions.
    """
    inputs = Inputs(spark, input_dir)
    txns = get_latest_deliveries(inputs.bank_txns, "account_id", "amount")
    accounts = inputs.accounts.select("account_id", "segment", "opening_balance")
    joined_txns = txns.join(
        accounts.withColumn("side", lit("both")), "account_id", "left"
    )
    unused_accounts = anti_join(accounts, txns, "account_id").withColumn(
        "side", lit("account_only")
    )
    return (
        joined_txns.fillna({"side": "txn_only"})
        .unionByName(unused_accounts, allowMissingColumns=True)
        .select("account_id", "txn_id", "side", "amount", "segment", "opening_balance")
    )


def semi_anti_joins(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each account as ``active``, ``attempts_only`` or ``unused``.

    Pre-aggregating to one flag per account covers both existence checks in one skew-free join.
    """
    inputs = Inputs(spark, input_dir)
    txns = get_latest_deliveries(inputs.bank_txns, "account_id", "status")
    activity = when(bool_or(is_approved()), "active").otherwise("attempts_only")
    account_activity = txns.groupBy("account_id").agg(activity.alias("activity"))
    accounts = inputs.accounts.select("account_id", "segment")
    return accounts.join(account_activity, "account_id", "left").fillna(
        {"activity": "unused"}
    )


def theta_cross_joins(
    spark: SparkSession, input_dir: str, band_starts: Sequence[int] = BAND_STARTS
) -> DataFrame:
    """Count and sum transactions by amount band and type, including empty combinations.

    All bands are aggregated in one pass per type and then exploded into rows, which produces every
    combination without a range join or a cross join.
    """

    def aggregate_band(start: int, end: int | None) -> Column:
        amount = col("amount")
        in_band = amount >= start if end is None else (amount >= start) & (amount < end)
        return struct(
            lit(start).cast(MONEY).alias("band_from"),
            lit(end).cast(MONEY).alias("band_to"),
            count_if(in_band).alias("txns"),
            total(where=in_band).alias("amount"),
        )

    band_aggregates = [
        aggregate_band(start, end) for start, end in pairwise([*band_starts, None])
    ]
    return (
        get_latest_deliveries(Inputs(spark, input_dir).bank_txns, "txn_type", "amount")
        .filter(has("txn_type"))
        .groupBy("txn_type")
        .agg(array(*band_aggregates).alias("cells"))
        .select("txn_type", inline("cells"))
        .select("band_from", "band_to", "txn_type", "txns", "amount")
    )


def subqueries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return payments above both the account and global means, on known, never-blocked accounts."""
    inputs = Inputs(spark, input_dir)
    is_payment = is_settled() & is_type("PAYMENT")
    payments = get_latest_deliveries(
        inputs.bank_txns, "account_id", "amount", where=is_payment
    )
    # Amounts are whole cents, so exceeding a mean is the same as exceeding it rounded down.
    sum_cents = F.sum("amount") * 100
    count = F.count("*")
    mean_cents = try_divide(sum_cents - pmod(sum_cents, nullifzero(count)), count).cast(
        "long"
    )

    account_means = payments.groupBy("account_id").agg(
        mean_cents.alias("mean_cents"),
        ratio(F.sum("amount"), count).alias("account_mean"),
    )
    known_accounts = account_means.join(inputs.accounts, "account_id", "left_semi")
    eligible_accounts = anti_join(known_accounts, inputs.blocklist, "account_id")
    above_mean_payments = payments.filter(
        col("amount") * 100 > payments.agg(mean_cents).scalar()
    )
    return (
        join_lookup(above_mean_payments, eligible_accounts, "account_id", "inner")
        .filter(col("amount") * 100 > col("mean_cents"))
        .select("txn_id", "account_id", "amount", "account_mean")
    )


def sort_limit(
    spark: SparkSession, input_dir: str, page: int = 2, page_size: int = 100
) -> DataFrame:
    """Return one page of transactions sorted by amount in descending order."""
    txns = get_latest_deliveries(
        Inputs(spark, input_dir).bank_txns, "txn_ts", "account_id", "amount"
    )
    return ranking.page(
        txns, [desc_nulls_last("amount"), asc("txn_id")], page, page_size
    )


def top_k_per_group(spark: SparkSession, input_dir: str, k: int = 3) -> DataFrame:
    """Return the ``k`` largest approved debits for each account."""
    deliveries = Inputs(spark, input_dir).bank_txns
    debits = get_latest_deliveries(
        deliveries, "account_id", "txn_ts", "amount", where=is_debit()
    )
    order_by = [desc("amount"), asc("txn_id")]
    top_debits = ranking.top_k_per_group(
        debits.filter(has("account_id")), ["account_id"], order_by, k
    )
    return top_debits.select("account_id", "place", "txn_id", "txn_ts", "amount")


def set_operations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the union, intersection and difference of each day's accounts and the previous day's.

    All six set and multiset cardinalities are derived from each account's two daily counts.
    """
    txns = get_latest_deliveries(
        Inputs(spark, input_dir).bank_txns, "account_id", "txn_ts"
    )
    today_count = col("today")
    yesterday_count = col("yesterday")
    return (
        txns.filter(has("account_id"))
        .withColumn("age", explode(lit([0, 1])))
        .groupBy(
            "account_id", date_add(truncate_to_day("txn_ts"), "age").alias("txn_date")
        )
        .agg(
            count_if(col("age") == 0).alias("today"),
            count_if(col("age") == 1).alias("yesterday"),
        )
        .groupBy("txn_date")
        .agg(
            F.count("*").alias("union_set"),
            count_if((today_count > 0) & (yesterday_count > 0)).alias("intersect_set"),
            count_if(yesterday_count == 0).alias("except_set"),
            F.sum(today_count + yesterday_count).alias("union_bag"),
            F.sum(least(today_count, yesterday_count)).alias("intersect_bag"),
            F.sum(greatest(today_count - yesterday_count, lit(0))).alias("except_bag"),
        )
        .filter(col("intersect_set") + col("except_set") > 0)
    )
