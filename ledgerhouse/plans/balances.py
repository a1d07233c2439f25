"""Daily and monthly account balances."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.operators.dedup import get_latest_deliveries
from ledgerhouse.operators.increments import batches
from ledgerhouse.plans.defaults import FIRST_DAY, LAST_DAY, LAST_NIGHT_LOAD
from ledgerhouse.scratch import create_scratch_dir
from ledgerhouse.sources.inputs import Inputs
from ledgerhouse.warehouse import balances
from ledgerhouse.warehouse.facts import FactTable


def daily_balance(
    spark: SparkSession,
    input_dir: str,
    work_dir: str | None = None,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
) -> DataFrame:
    """Write turnover and closing balance per account and day, including days with no activity."""
    mart = balances.balance_mart(spark, work_dir or create_scratch_dir(spark))
    mart.replace(_compute_daily_balances(Inputs(spark, input_dir), first, last))
    return mart.read()


def daily_balance_refresh(
    spark: SparkSession,
    input_dir: str,
    work_dir: str | None = None,
    cut: datetime = LAST_NIGHT_LOAD,
) -> DataFrame:
    """Restate the stored balances after a late-arriving batch and return the changed rows."""
    inputs = Inputs(spark, input_dir)
    base_dir = work_dir or create_scratch_dir(spark)
    facts = FactTable(spark, f"{base_dir}/fact_transaction")
    mart = balances.balance_mart(spark, base_dir)
    initial_batch, late_batch = batches(cut)

    facts.upsert(initial_batch.of(inputs.bank_txns))
    mart.replace(
        balances.daily_balance(facts.read(), inputs.accounts, FIRST_DAY, LAST_DAY)
    )
    affected_dates = facts.upsert(late_batch.of(inputs.bank_txns))
    start_date = min(
        (day for day in affected_dates if FIRST_DAY <= day <= LAST_DAY),
        default=LAST_DAY,
    )
    return balances.restate_balances(mart, facts, inputs.accounts, start_date, LAST_DAY)


def monthly_statement(
    spark: SparkSession, input_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Return turnover and opening, closing, minimum and mean balance per account and month."""
    return balances.monthly_statement(
        _compute_daily_balances(Inputs(spark, input_dir), first, last)
    )


def overdraft_spells(
    spark: SparkSession, input_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Find each account's periods of consecutive days with a negative closing balance."""
    return balances.overdraft_spells(
        _compute_daily_balances(Inputs(spark, input_dir), first, last), last
    )


def _compute_daily_balances(inputs: Inputs, first: date, last: date) -> DataFrame:
    txns = get_latest_deliveries(inputs.bank_txns, *balances.BOOKING_COLUMNS)
    return balances.daily_balance(txns, inputs.accounts, first, last)
