"""The four fraud detection rules.

Three of them depend on account history. Each of those declares the window measures it needs and
a predicate on them, so any number of rules and thresholds can share one pass over the data.
All expect one row per transaction, and order an account's rows by ``txn_ts``, then ``txn_id``.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal
from functools import reduce
from itertools import pairwise
from operator import and_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, when, xxhash64

from ledgerhouse.functions.text import trimmed
from ledgerhouse.functions.times import (
    interval_literal,
    to_micros,
    micros_between,
    ceil_days,
)
from ledgerhouse.functions.txns import has, is_approved, is_debit, is_declined
from ledgerhouse.operators.intervals import (
    as_of_join,
    is_nonempty_period,
    latest_end,
    mark_covered,
)
from ledgerhouse.operators.joins import FILTER_WORDS, join_nullable_key, join_lookup
from ledgerhouse.operators.measures import Lag, ForwardFill, Measure, TrailingSum
from ledgerhouse.operators.windows import SlicedWindow, account_window
from ledgerhouse.schemas import MONEY_TOTAL
from ledgerhouse.scratch import checkpoint_to_parquet

INVALID_ACCOUNT = "invalid_account"


class HistoryRule(ABC):
    """A rule that compares a transaction with account history over a lookback of ``within``."""

    name: ClassVar[str]
    within: timedelta

    @abstractmethod
    def measures(self) -> dict[str, Measure]:
        """Return the required window measures. Measures that share a name must be identical."""

    @abstractmethod
    def is_hit(self) -> Column:
        """Return the predicate that flags a row from its measures; null is treated as false."""


@dataclass(frozen=True)
class LocationJump(HistoryRule):
    """Flag a rapid change of ``city`` since the account's previous attempt with a known city."""

    name: ClassVar[str] = "location_jump"
    within: timedelta = timedelta(hours=1)

    def measures(self) -> dict[str, Measure]:
        location = when(has("city"), struct("txn_id", "txn_ts", "city"))
        return {"last_place": ForwardFill(location, include_current=False)}

    def is_hit(self) -> Column:
        in_window = col("txn_ts") - col("last_place.txn_ts") <= interval_literal(
            self.within
        )
        return (col("city") != col("last_place.city")) & in_window


@dataclass(frozen=True)
class AmountProbing(HistoryRule):
    """Flag an approval directly after consecutive declines, with strictly decreasing amounts."""

    name: ClassVar[str] = "amount_probing"
    within: timedelta = timedelta(hours=24)
    declines: int = 2

    def chain(self) -> list[str]:
        """Return the names of the lag columns holding prior attempts if declined, oldest first."""
        return [f"decline_{lag}_back" for lag in range(self.declines, 0, -1)]

    def measures(self) -> dict[str, Measure]:
        decline = when(is_declined(), struct("txn_id", "txn_ts", "amount"))
        return {
            name: Lag(decline, lag)
            for lag, name in enumerate(reversed(self.chain()), 1)
        }

    def is_hit(self) -> Column:
        amounts = [*(col(f"{name}.amount") for name in self.chain()), col("amount")]
        is_decreasing = reduce(
            and_, (earlier > later for earlier, later in pairwise(amounts))
        )
        in_window = col("txn_ts") - col(
            f"{self.chain()[0]}.txn_ts"
        ) <= interval_literal(self.within)
        return is_approved() & is_decreasing & in_window


@dataclass(frozen=True)
class SpendSpike(HistoryRule):
    """Flag a debit that exceeds ``factor`` times the mean of the account's recent debits."""

    name: ClassVar[str] = "spend_spike"
    within: timedelta = timedelta(days=7)
    factor: int | Decimal = 4
    min_history: int = 5

    def history(self) -> tuple[str, str]:
        """Return the column names for the trailing debit count and sum."""
        window_micros = to_micros(self.within)
        return f"debits_in_{window_micros}", f"debited_in_{window_micros}"

    def measures(self) -> dict[str, Measure]:
        count_col, total_col = self.history()
        return {
            count_col: TrailingSum(when(is_debit(), 1), self.within),
            total_col: TrailingSum(when(is_debit(), col("amount")), self.within),
        }

    def is_hit(self) -> Column:
        count, total = map(col, self.history())
        # Cross-multiply using decimal types narrow enough to avoid precision loss in both products.
        scaled_amount = col("amount") * count.cast("decimal(19,0)")
        threshold = lit(Decimal(self.factor)) * total.cast(MONEY_TOTAL)
        return is_debit() & (count >= self.min_history) & (scaled_amount > threshold)


@dataclass(frozen=True)
class Thresholds:
    """Configuration for the three tunable rules."""

    location_jump: LocationJump = LocationJump()
    amount_probing: AmountProbing = AmountProbing()
    spend_spike: SpendSpike = SpendSpike()

    @property
    def rules(self) -> tuple[HistoryRule, ...]:
        """The three configured history rules."""
        return self.location_jump, self.amount_probing, self.spend_spike

    @property
    def lookback_days(self) -> int:
        """The longest lookback of any rule, rounded up to whole days."""
        return ceil_days(max(rule.within for rule in self.rules))


RULE_NAMES = (INVALID_ACCOUNT, LocationJump.name, AmountProbing.name, SpendSpike.name)


def with_city(txns: DataFrame, terminals: DataFrame) -> DataFrame:
    """Add the current ``city`` of each transaction's terminal, or null if unknown."""
    cities = terminals.select("terminal_id", trimmed("city").alias("city"))
    return join_nullable_key(txns, cities, "terminal_id")


def with_city_as_of(
    txns: DataFrame, snapshots: DataFrame, terminal_window: SlicedWindow
) -> DataFrame:
    """Add the ``city`` from the terminal's latest snapshot on or before the transaction date."""
    cities = snapshots.select(
        "terminal_id", "snapshot_date", trimmed("city").alias("city")
    )
    txns_with_city = as_of_join(
        txns, cities.distinct(), terminal_window, "snapshot_date"
    )
    return txns_with_city.drop("snapshot_date")


def with_history(
    txns: DataFrame, rules: Iterable[HistoryRule], window: SlicedWindow | None = None
) -> DataFrame:
    """Add the window measures required by ``rules``, dropping transactions without an account."""
    measures = {
        name: measure for rule in rules for name, measure in rule.measures().items()
    }
    return (window or account_window(txns)).apply(
        txns.filter(has("account_id")), **measures
    )


def location_jump(
    txns: DataFrame,
    rule: LocationJump = LocationJump(),
    window: SlicedWindow | None = None,
) -> DataFrame:
    """Return `LocationJump` hits with the previous attempt. Requires a ``city`` column."""
    hits = with_history(txns.filter(has("city")), [rule], window).filter(rule.is_hit())
    return hits.select(
        "txn_id",
        "account_id",
        "txn_ts",
        "city",
        col("last_place.txn_id").alias("prev_txn_id"),
        col("last_place.city").alias("prev_city"),
        micros_between(col("last_place.txn_ts"), col("txn_ts")).alias("gap_micros"),
    )


def amount_probing(
    txns: DataFrame,
    rule: AmountProbing = AmountProbing(),
    window: SlicedWindow | None = None,
) -> DataFrame:
    """Return `AmountProbing` hits with the first decline of each sequence."""
    first_decline = col(rule.chain()[0])
    hits = with_history(txns, [rule], window).filter(rule.is_hit())
    return hits.select(
        "txn_id",
        "account_id",
        "txn_ts",
        "amount",
        first_decline["txn_id"].alias("first_txn_id"),
        first_decline["amount"].alias("first_amount"),
        micros_between(first_decline["txn_ts"], col("txn_ts")).alias("span_micros"),
    )


def spend_spike(
    txns: DataFrame, rule: SpendSpike = SpendSpike(), window: SlicedWindow | None = None
) -> DataFrame:
    """Return `SpendSpike` hits with the debit count and total used as their baseline."""
    count, total = map(col, rule.history())
    hits = with_history(txns.filter(is_debit()), [rule], window).filter(rule.is_hit())
    return hits.select(
        "txn_id",
        "account_id",
        "txn_ts",
        "amount",
        count.alias("history_count"),
        total.cast(MONEY_TOTAL).alias("history_total"),
    )


def invalid_account(
    txns: DataFrame,
    accounts: DataFrame,
    blocklist: DataFrame,
    also_keep: Column | None = None,
) -> DataFrame:
    """Return attempts on accounts that were ``expired`` or ``blocked`` at transaction time.

    One join against each account's expiry and the outer bounds of its block periods filters out
    almost all transactions; only the rest are checked against individual periods. Rows matching
    ``also_keep`` are returned regardless of account status.
    """
    blocks = blocklist.filter(is_nonempty_period("blocked_from", "blocked_to"))
    block_bounds = blocks.groupBy("account_id").agg(
        F.min("blocked_from").alias("_first"), latest_end("blocked_to").alias("_last")
    )
    expiries = accounts.filter(has("expires_at")).select("account_id", "expires_at")
    bounds = expiries.join(block_bounds, "account_id", "full")

    ts = col("txn_ts")
    is_expired = ts >= col("expires_at")
    maybe_blocked = (ts >= col("_first")) & (
        col("_last").isNull() | (ts < col("_last"))
    )
    always_keep = col("expired") if also_keep is None else col("expired") | also_keep
    start_times = expiries.union(blocks.select("account_id", "blocked_from"))
    candidates = checkpoint_to_parquet(
        join_lookup(
            _prefilter_by_start_time(txns, start_times, also_keep), bounds, "account_id"
        )
        .select(
            *txns.columns, is_expired.alias("expired"), maybe_blocked.alias("blocked")
        )
        .fillna(False, ["expired", "blocked"])
        .filter(always_keep | col("blocked"))
    )
    to_check = candidates.filter("blocked").drop("blocked")
    window = account_window(
        to_check, blocks.withColumnRenamed("blocked_from", "txn_ts")
    )
    checked = mark_covered(
        to_check, blocks, window, "blocked_from", "blocked_to", "blocked"
    )
    return candidates.filter(~col("blocked")).union(
        checked.filter(always_keep | col("blocked"))
    )


def _prefilter_by_start_time(
    txns: DataFrame, start_times: DataFrame, also_keep: Column | None
) -> DataFrame:
    """Drop most transactions that precede all of their account's ``start_times``.

    Accounts are hashed into a bounded number of buckets, and each bucket's earliest start time is
    broadcast to avoid shuffling the transactions.
    """
    account_id = col("account_id").cast(txns.schema["account_id"].dataType)
    bucket = pmod(xxhash64(account_id), lit(FILTER_WORDS))
    by_bucket = start_times.toDF("account_id", "_start").groupBy(
        bucket.alias("_bucket")
    )
    earliest_starts = broadcast(by_bucket.agg(F.min("_start").alias("_start")))
    in_range = col("txn_ts") >= col("_start")
    joined = txns.join(earliest_starts, bucket == col("_bucket"), "left")
    return joined.filter(
        in_range if also_keep is None else in_range | also_keep
    ).select(*txns.columns)
