"""The fraud report: one row per transaction and triggered rule, partitioned by date."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from ledgerhouse.fraud.rules import (
    INVALID_ACCOUNT,
    RULE_NAMES,
    Thresholds,
    invalid_account,
    with_city,
    with_history,
)
from ledgerhouse.functions.times import truncate_to_day, timestamp_literal, is_in_dates
from ledgerhouse.operators.dedup import prefilter_deliveries, get_latest_deliveries
from ledgerhouse.operators.windows import SlicedWindow, account_window
from ledgerhouse.schemas import DATE, LONG, MONEY, TEXT, TIME, TRANSACTION, schema
from ledgerhouse.scratch import scratch_scope
from ledgerhouse.sources.inputs import Inputs
from ledgerhouse.sources.tables import DayTable

REPORT_SCHEMA = schema(
    txn_id=LONG,
    rule=TEXT,
    txn_ts=TIME,
    txn_date=DATE,
    account_id=LONG,
    client_name=TEXT,
    segment=TEXT,
    amount=MONEY,
)
REPORT_KEY = ("txn_date", "txn_id", "rule")
CLIENT_COLUMNS = ("client_name", "segment")


def fraud_mart(spark: SparkSession, warehouse_dir: str) -> DayTable:
    """Return the mart table that stores the fraud report."""
    return DayTable(spark, f"{warehouse_dir}/mart_fraud", REPORT_SCHEMA)


def expand_dates(dates: Iterable[date], before: int = 0, after: int = 0) -> set[date]:
    """Return each date along with the ``before`` preceding and ``after`` following days."""
    ordinals = {
        day.toordinal() + offset
        for day in dates
        for offset in range(-before, after + 1)
    }
    return {date.fromordinal(n) for n in ordinals if 1 <= n <= date.max.toordinal()}


def unpivot_rule_flags(flagged: DataFrame, rule_names: Iterable[str]) -> DataFrame:
    """Unpivot the boolean rule columns into one row per triggered ``rule``."""
    rule_cols = list(rule_names)
    id_cols = [column for column in flagged.columns if column not in rule_cols]
    return (
        flagged.unpivot(id_cols, rule_cols, "rule", "_hit").filter("_hit").drop("_hit")
    )


def apply_history_rules(
    txns: DataFrame,
    terminals: DataFrame,
    thresholds: Thresholds,
    window: SlicedWindow | None = None,
) -> DataFrame:
    """Return all transactions that have an account, with a boolean column per history rule."""
    txns_with_city = with_city(txns.select(*TRANSACTION.names), terminals)
    flags = [
        coalesce(rule.is_hit(), lit(False)).alias(rule.name)
        for rule in thresholds.rules
    ]
    txns_with_history = with_history(txns_with_city, thresholds.rules, window)
    return txns_with_history.select("txn_id", "txn_ts", "account_id", "amount", *flags)


@dataclass(frozen=True)
class FraudScreen:
    """The four fraud rules and the master data they depend on."""

    accounts: DataFrame
    terminals: DataFrame
    blocklist: DataFrame
    thresholds: Thresholds = Thresholds()

    @classmethod
    def from_inputs(
        cls, inputs: Inputs, thresholds: Thresholds = Thresholds()
    ) -> "FraudScreen":
        """Create a `FraudScreen` from the master data in an input directory."""
        return cls(inputs.accounts, inputs.terminals, inputs.blocklist, thresholds)

    def flagged(
        self,
        txns: DataFrame,
        dates: Iterable[date] | None = None,
        window: SlicedWindow | None = None,
    ) -> DataFrame:
        """Return one row per flagged transaction, with a boolean column for each of `RULE_NAMES`.

        If ``dates`` is given, only transactions on those dates are returned, and earlier history
        is only scored within the rules' lookback period.
        """
        if dates is None:
            flags = apply_history_rules(txns, self.terminals, self.thresholds, window)
        else:
            dates = set(dates)
            lookback_txns = txns.filter(self._visible_from(dates))
            flags = apply_history_rules(
                lookback_txns, self.terminals, self.thresholds, window
            )
            flags = flags.filter(_txn_date_filter(dates))
        any_hit = reduce(or_, (col(rule.name) for rule in self.thresholds.rules))
        return (
            invalid_account(flags, self.accounts, self.blocklist, also_keep=any_hit)
            .withColumn(INVALID_ACCOUNT, col("expired") | col("blocked"))
            .drop("expired", "blocked")
        )

    def report(
        self,
        txns: DataFrame,
        dates: Iterable[date] | None = None,
        window: SlicedWindow | None = None,
    ) -> DataFrame:
        """Build the fraud report for the given dates, or for all dates by default."""
        clients = self.accounts.select("account_id", *CLIENT_COLUMNS)
        flagged = self.flagged(txns, dates, window).join(clients, "account_id", "left")
        flagged_with_date = flagged.withColumn("txn_date", truncate_to_day("txn_ts"))
        return unpivot_rule_flags(flagged_with_date, RULE_NAMES).select(
            *REPORT_SCHEMA.names
        )

    def report_from_feed(
        self, deliveries: DataFrame, dates: Iterable[date] | None = None
    ) -> DataFrame:
        """Run `report` on the raw feed after resolving duplicate and corrected deliveries."""
        if dates is not None:
            dates = set(dates)
            deliveries = prefilter_deliveries(deliveries, self._visible_from(dates))
        txns = get_latest_deliveries(deliveries, *TRANSACTION.names)
        return self.report(txns, dates, account_window(deliveries))

    def refresh(
        self, mart: DayTable, facts: DayTable, changed_dates: Iterable[date]
    ) -> set[date]:
        """Recompute the mart partitions that changed facts can affect, and return their dates."""
        lookback_days = self.thresholds.lookback_days
        affected_dates = expand_dates(changed_dates, after=lookback_days) & facts.days()
        if affected_dates:
            lookback_txns = facts.read(
                expand_dates(affected_dates, before=lookback_days)
            )
            with scratch_scope():
                mart.replace(self.report(lookback_txns, affected_dates), affected_dates)
        return affected_dates

    def _visible_from(self, dates: set[date]) -> Column:
        """Return a predicate for transactions on the given dates or in their lookback period."""
        return _txn_date_filter(
            expand_dates(dates, before=self.thresholds.lookback_days)
        )


def _txn_date_filter(dates: set[date]) -> Column:
    """Return a predicate for ``txn_ts`` on the given dates. The range enables file skipping."""
    if not dates:
        return lit(False)
    start = datetime.combine(min(dates), time.min)
    end = datetime.combine(max(dates), time.max)
    in_range = col("txn_ts").between(timestamp_literal(start), timestamp_literal(end))
    is_contiguous = max(dates) - min(dates) == timedelta(days=len(dates) - 1)
    return (
        in_range
        if is_contiguous
        else in_range & is_in_dates(truncate_to_day("txn_ts"), dates)
    )
