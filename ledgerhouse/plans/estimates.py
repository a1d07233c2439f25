"""Approximate queries using sketches and sampling, with documented error bounds."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.functions.times import truncate_to_month
from ledgerhouse.functions.txns import has, is_settled
from ledgerhouse.operators import sketches
from ledgerhouse.operators.dedup import get_latest_deliveries
from ledgerhouse.operators.sampling import stratified_sample
from ledgerhouse.scratch import create_scratch_dir
from ledgerhouse.sources.inputs import Inputs
from ledgerhouse.sources.tables import overwrite_table
from ledgerhouse.warehouse.facts import with_txn_date


def approx_active_accounts(
    spark: SparkSession, input_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate daily and 30-day active accounts per region to within 5%, from stored sketches."""
    inputs = Inputs(spark, input_dir)
    activity = (
        with_txn_date(inputs.bank_txns)
        .join(inputs.terminals, "terminal_id")
        .filter(has("account_id", "region"))
    )
    daily_sketches = sketches.build_daily_sketches(
        activity, ["region"], "txn_date", "account_id"
    )
    stored_sketches = overwrite_table(
        daily_sketches,
        f"{work_dir or create_scratch_dir(spark)}/active_account_sketches",
    )
    counts = sketches.estimate_trailing_distinct(
        stored_sketches, ["region"], "txn_date", days=30
    )
    return counts.withColumnsRenamed(
        {"on_day": "accounts_1d", "in_span": "accounts_30d"}
    )


def approx_amount_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of approved amounts per month and type, within 0.1% rank error."""
    deliveries = Inputs(spark, input_dir).bank_txns
    txns = get_latest_deliveries(
        deliveries, "txn_ts", "txn_type", "amount", where=is_settled()
    )
    settled_txns = txns.withColumn("month", truncate_to_month("txn_ts"))
    percentiles = sketches.approx_percentiles(
        settled_txns, ["month", "txn_type"], "amount", (50, 90, 99), rank_error=0.001
    )
    return percentiles.withColumnRenamed("count", "txns")


def approx_heavy_hitters(
    spark: SparkSession, input_dir: str, share: float = 0.005
) -> DataFrame:
    """Find accounts and terminals that each appear in at least ``share`` of the raw feed's rows."""
    dimensions = {"account": "account_id", "terminal": "terminal_id"}
    return sketches.find_heavy_hitters(
        Inputs(spark, input_dir).bank_txns, dimensions, share
    )


def audit_sample(
    spark: SparkSession, input_dir: str, seed: int = 42, one_in: int = 100
) -> DataFrame:
    """Draw a reproducible random sample of transactions for audit, stratified by month and type."""
    columns = ("txn_ts", "txn_type", "account_id", "amount")
    txns = get_latest_deliveries(Inputs(spark, input_dir).bank_txns, *columns)
    population = txns.select(
        "txn_id", truncate_to_month("txn_ts").alias("month"), *columns[1:]
    )
    return stratified_sample(population, ["month", "txn_type"], "txn_id", one_in, seed)
