"""Data quality checks, source-to-target reconciliation and column profiling."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.operators import quality
from ledgerhouse.operators.dedup import get_latest_deliveries
from ledgerhouse.operators.increments import batches
from ledgerhouse.plans.defaults import LAST_NIGHT_LOAD
from ledgerhouse.sources.inputs import Inputs
from ledgerhouse.warehouse.facts import with_txn_date


def quality_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count violations of not-null, unique, range, foreign-key and no-overlap checks."""
    inputs = Inputs(spark, input_dir)
    delivery_checks = {
        "account_not_null": quality.not_null("account_id"),
        "amount_not_null": quality.not_null("amount"),
        "txn_id_unique": quality.unique("txn_id"),
        "amount_range": quality.in_range(
            "amount", Decimal("0.01"), Decimal("1000000.00")
        ),
        "account_known": quality.known_in(inputs.accounts, "account_id"),
        "terminal_known": quality.known_in(inputs.terminals, "terminal_id"),
    }
    blocklist_checks = {
        "blocks_no_overlap": quality.no_overlap(
            "account_id", "blocked_from", "blocked_to"
        )
    }
    return quality.quality_checks(inputs.bank_txns, delivery_checks).unionByName(
        quality.quality_checks(inputs.blocklist, blocklist_checks)
    )


def reconcile(
    spark: SparkSession, input_dir: str, loaded_until: datetime = LAST_NIGHT_LOAD
) -> DataFrame:
    """Reconcile the source against data loaded up to ``loaded_until``, by day and terminal."""
    deliveries = Inputs(spark, input_dir).bank_txns
    columns = ("txn_ts", "terminal_id", "amount", "received_at")
    target, late_txns = (
        get_latest_deliveries(b.of(deliveries), *columns) for b in batches(loaded_until)
    )
    source = get_latest_deliveries(target.union(late_txns))
    return quality.reconcile(
        with_txn_date(source), with_txn_date(target), ["txn_date", "terminal_id"]
    )


def column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile null counts, cardinality and skew for each column of the raw transaction feed."""
    return quality.column_profile(Inputs(spark, input_dir).bank_txns)
