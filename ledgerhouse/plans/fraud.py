"""Plans for the individual fraud rules, the combined fraud report, and related analyses."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, explode, struct, when

from ledgerhouse.fraud import evaluation, investigation, rules, velocity
from ledgerhouse.fraud.report import FraudScreen, fraud_mart
from ledgerhouse.fraud.rules import AmountProbing, LocationJump, SpendSpike, Thresholds
from ledgerhouse.functions.times import day_literal, date_range, truncate_to_month
from ledgerhouse.functions.txns import has
from ledgerhouse.operators.dedup import get_latest_deliveries
from ledgerhouse.operators.increments import batches
from ledgerhouse.operators.joins import anti_join
from ledgerhouse.operators.windows import SlicedWindow, account_window
from ledgerhouse.parallel import run_concurrently
from ledgerhouse.plans.defaults import FIRST_DAY, LAST_DAY, LAST_NIGHT_LOAD
from ledgerhouse.schemas import TRANSACTION
from ledgerhouse.scratch import checkpoint_to_parquet, create_scratch_dir, scratch_scope
from ledgerhouse.sources.inputs import Inputs
from ledgerhouse.warehouse.extract_load import fraud_export, run_nightly
from ledgerhouse.warehouse.facts import FactTable

# Maps each rule variant to backtest to the threshold value that labels it in the results.
SWEEP = {
    **{
        LocationJump(timedelta(minutes=minutes)): minutes
        for minutes in (5, 15, 30, 60, 120)
    },
    **{
        AmountProbing(timedelta(minutes=minutes)): minutes
        for minutes in (5, 20, 60, 1440)
    },
    **{SpendSpike(factor=factor): factor for factor in (2, 3, 4, 6, 10)},
}


def invalid_account(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag transactions attempted while the account was expired or blocked."""
    inputs = Inputs(spark, input_dir)
    txns = get_latest_deliveries(inputs.bank_txns, "account_id", "txn_ts")
    return rules.invalid_account(txns, inputs.accounts, inputs.blocklist)


def location_jump(
    spark: SparkSession, input_dir: str, rule: LocationJump = LocationJump()
) -> DataFrame:
    """Flag a city change between an account's consecutive attempts, by default within an hour."""
    inputs = Inputs(spark, input_dir)
    txns = get_latest_deliveries(
        inputs.bank_txns, "account_id", "txn_ts", "terminal_id"
    )
    txns_with_city = rules.with_city(txns, inputs.terminals)
    return rules.location_jump(txns_with_city, rule, account_window(inputs.bank_txns))


def location_jump_as_of(
    spark: SparkSession, input_dir: str, rule: LocationJump = LocationJump()
) -> DataFrame:
    """Apply `location_jump` using each terminal's location as of the transaction date.

    Relocating a terminal later does not affect the result.
    """
    inputs = Inputs(spark, input_dir)
    deliveries = inputs.bank_txns.filter(has("terminal_id"))
    window_by_account, window_by_terminal = run_concurrently(
        spark,
        lambda: account_window(deliveries),
        lambda: SlicedWindow.fit(deliveries, ["terminal_id"], ["txn_ts", "txn_id"]),
    )
    txns = get_latest_deliveries(
        inputs.bank_txns, "account_id", "txn_ts", "terminal_id"
    )
    txns_with_city = rules.with_city_as_of(
        txns.filter(has("terminal_id")), inputs.terminal_snapshots, window_by_terminal
    )
    return rules.location_jump(txns_with_city, rule, window_by_account)


def amount_probing(
    spark: SparkSession, input_dir: str, rule: AmountProbing = AmountProbing()
) -> DataFrame:
    """Flag approvals that directly follow two declines, with strictly decreasing amounts."""
    deliveries = Inputs(spark, input_dir).bank_txns
    txns = get_latest_deliveries(deliveries, "account_id", "txn_ts", "status", "amount")
    return rules.amount_probing(txns, rule, account_window(deliveries))


def spend_spike(
    spark: SparkSession, input_dir: str, rule: SpendSpike = SpendSpike()
) -> DataFrame:
    """Flag large debits, by default over four times the account's trailing seven-day mean debit."""
    deliveries = Inputs(spark, input_dir).bank_txns
    txns = get_latest_deliveries(
        deliveries, "account_id", "txn_ts", "txn_type", "status", "amount"
    )
    return rules.spend_spike(txns, rule, account_window(deliveries))


def fraud_report(
    spark: SparkSession,
    input_dir: str,
    work_dir: str | None = None,
    thresholds: Thresholds = Thresholds(),
    days: Iterable[date] | None = None,
) -> DataFrame:
    """Apply all four rules, then write and return the report for ``days`` (all days if None)."""
    days = None if days is None else set(days)
    inputs = Inputs(spark, input_dir)
    mart = fraud_mart(spark, work_dir or create_scratch_dir(spark))
    screen = FraudScreen.from_inputs(inputs, thresholds)
    with scratch_scope():
        mart.replace(screen.report_from_feed(inputs.bank_txns, days), days)
    return mart.read(days)


def fraud_report_refresh(
    spark: SparkSession,
    input_dir: str,
    work_dir: str | None = None,
    cut: datetime = LAST_NIGHT_LOAD,
) -> DataFrame:
    """Refresh the report with late-arriving data and label each flag added, withdrawn or kept."""
    inputs = Inputs(spark, input_dir)
    base_dir = work_dir or create_scratch_dir(spark)
    facts = FactTable(spark, f"{base_dir}/fact_transaction")
    mart = fraud_mart(spark, base_dir)
    screen = FraudScreen.from_inputs(inputs)
    initial_batch, late_batch = batches(cut)

    def read_flags(struct_name: str) -> DataFrame:
        return mart.read().select(
            "txn_id",
            "rule",
            struct("txn_date", "account_id", "amount").alias(struct_name),
        )

    screen.refresh(mart, facts, facts.upsert(initial_batch.of(inputs.bank_txns)))
    old_flags = checkpoint_to_parquet(read_flags("old"))
    screen.refresh(mart, facts, facts.upsert(late_batch.of(inputs.bank_txns)))
    outcome = (
        when(~has("old"), "added").when(~has("new"), "withdrawn").otherwise("kept")
    )
    return (
        old_flags.join(read_flags("new"), ["txn_id", "rule"], "full")
        .select(
            "txn_id",
            "rule",
            outcome.alias("outcome"),
            coalesce("new", "old").alias("flag"),
        )
        .select("txn_id", "rule", "outcome", "flag.*")
    )


def fraud_report_export(
    spark: SparkSession, input_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the report to one CSV directory per day and read it back.

    A day with no flags yields a single row with only ``report_date`` populated.
    """
    inputs = Inputs(spark, input_dir)
    export = fraud_export(spark, work_dir or create_scratch_dir(spark))
    with scratch_scope():
        report = FraudScreen.from_inputs(inputs).report_from_feed(inputs.bank_txns)
        export.publish(report, {*date_range(FIRST_DAY, LAST_DAY), *export.days()})
    date_array = array(*map(day_literal, export.days()))
    export_dates = spark.range(1).select(explode(date_array).alias("txn_date"))
    flags = export.read()
    result = anti_join(export_dates, flags, "txn_date").unionByName(
        flags, allowMissingColumns=True
    )
    return result.withColumnRenamed("txn_date", "report_date")


def extracts_to_fraud_report(
    spark: SparkSession,
    input_dir: str,
    work_dir: str | None = None,
    today: date = LAST_DAY,
) -> DataFrame:
    """Run the nightly job on extracts before ``today``, then on all extracts; return the report."""
    inputs = Inputs(spark, input_dir)
    base_dir = work_dir or create_scratch_dir(spark)
    inbox = inputs.extract_inbox()
    screen = FraudScreen.from_inputs(inputs)
    run_nightly(spark, inbox, base_dir, today - timedelta(days=1), screen)
    return run_nightly(spark, inbox, base_dir, date.max, screen)


def fraud_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate flags, accounts and amounts by month, segment and rule, and across all rules."""
    inputs = Inputs(spark, input_dir)
    segments = inputs.accounts.select("account_id", "segment")
    flagged_txns = _get_flagged_transactions(inputs).join(
        segments, "account_id", "left"
    )
    flagged_with_month = flagged_txns.withColumn("month", truncate_to_month("txn_ts"))
    return evaluation.fraud_summary(flagged_with_month, ["month", "segment"])


def fraud_threshold_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest each threshold in `SWEEP` on the full history and return its alert volume."""
    inputs = Inputs(spark, input_dir)
    txns_with_city = rules.with_city(_get_latest_transactions(inputs), inputs.terminals)
    return evaluation.threshold_sweep(
        txns_with_city, SWEEP, account_window(inputs.bank_txns)
    )


def fraud_rule_precision(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each rule's precision and recall, using analyst verdicts as labels."""
    inputs = Inputs(spark, input_dir)
    known_txn_ids = inputs.bank_txns.select("txn_id").distinct()
    labels = evaluation.verdicts(inputs.txn_reviews).join(known_txn_ids, "txn_id")
    return evaluation.rule_precision(_get_flagged_transactions(inputs), labels)


def fraud_cases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sessionize each account's flags into cases; a gap of over 24 hours starts a new case."""
    return investigation.build_fraud_cases(
        _get_flagged_transactions(Inputs(spark, input_dir))
    )


def compromised_terminals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score terminals by the share of accounts with confirmed fraud elsewhere soon after use."""
    inputs = Inputs(spark, input_dir)
    txns = get_latest_deliveries(
        inputs.bank_txns, "account_id", "txn_ts", "terminal_id", "status"
    )
    return investigation.compromised_terminals(
        txns, evaluation.verdicts(inputs.txn_reviews)
    )


def duplicate_charges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find payments repeated within a minute under a different transaction ID."""
    inputs = Inputs(spark, input_dir)
    window = investigation.charge_window(inputs.bank_txns)
    return investigation.find_duplicate_charges(
        _get_latest_transactions(inputs), window=window
    )


def velocity_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute account velocity features over the hour, day and week before each transaction."""
    deliveries = Inputs(spark, input_dir).bank_txns
    input_columns = ("txn_ts", "terminal_id", "status", "amount")
    txns = get_latest_deliveries(deliveries, "account_id", *input_columns)
    return velocity.add_velocity_features(txns, deliveries).drop(*input_columns)


def _get_latest_transactions(inputs: Inputs) -> DataFrame:
    return get_latest_deliveries(inputs.bank_txns, *TRANSACTION.names)


def _get_flagged_transactions(inputs: Inputs) -> DataFrame:
    screen = FraudScreen.from_inputs(inputs)
    return screen.flagged(
        _get_latest_transactions(inputs), window=account_window(inputs.bank_txns)
    )
