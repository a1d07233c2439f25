"""The date dimension, the SCD Type 2 account dimension, and inferred dimension members."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, time
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    max_by,
    quarter,
    sequence,
    struct,
    when,
    year,
)

from ledgerhouse.functions.keys import surrogate_key
from ledgerhouse.functions.times import (
    day_literal,
    truncate_to_day,
    timestamp_literal,
    iso_weekday,
)
from ledgerhouse.functions.txns import has
from ledgerhouse.operators.history import ChangeLog, is_delete, scd2_build, scd2_merge
from ledgerhouse.operators.intervals import point_in_time_join
from ledgerhouse.operators.joins import join_lookup
from ledgerhouse.operators.windows import SlicedWindow, account_window
from ledgerhouse.schemas import (
    ACCOUNT_CHANGES,
    DATE,
    FLAG,
    INT,
    LONG,
    TEXT,
    TIME,
    schema,
)
from ledgerhouse.scratch import checkpoint_to_parquet
from ledgerhouse.sources.tables import BatchTable, DayTable

TIER_CHANGES = ChangeLog(
    keys=("account_id",), tracked=("tier",), version_key="account_sk"
)

VERSIONS = schema(
    account_sk=TEXT,
    account_id=LONG,
    tier=LONG,
    valid_from=TIME,
    valid_to=TIME,
    is_current=FLAG,
)
CALENDAR = schema(
    date=DATE, year=INT, quarter=INT, month=INT, iso_weekday=INT, is_weekend=FLAG
)


class AccountHistory:
    """The account change log and the per-batch SCD2 versions derived from it."""

    def __init__(self, spark: SparkSession, warehouse_dir: str) -> None:
        self.changes = BatchTable(
            spark, f"{warehouse_dir}/account_changes", ACCOUNT_CHANGES
        )
        self.versions = BatchTable(spark, f"{warehouse_dir}/dim_account_hist", VERSIONS)

    def apply(self, batch: int, changes: DataFrame) -> DataFrame:
        """Log a batch of changes, then write and return the resulting versions.

        A batch builds only on earlier batches, so reapplying it is idempotent.
        """
        batch_changes = self.changes.write(
            batch, changes.select(*ACCOUNT_CHANGES.names).distinct()
        )
        previous_batch = self.versions.last_batch(before=batch)
        if previous_batch is None:
            return self.versions.write(batch, scd2_build(batch_changes, TIER_CHANGES))
        change_log = self.changes.log(before=batch + 1)
        merged = scd2_merge(
            self.versions.read(previous_batch), change_log, batch_changes, TIER_CHANGES
        )
        return self.versions.write(batch, merged)


def version_window(txns: DataFrame, versions: DataFrame) -> SlicedWindow:
    """Build the window for joining transactions to versions, handling hot keys on either side."""
    return account_window(txns, versions.withColumnRenamed("valid_from", "txn_ts"))


def with_version_key(
    txns: DataFrame,
    versions: DataFrame,
    window: SlicedWindow | None = None,
    gather_for: DayTable | None = None,
) -> DataFrame:
    """Set ``account_sk`` to the key of the version valid at ``txn_ts``, or null if there is none.

    If ``gather_for`` is given, the result is repartitioned by that table's date column for writing.
    """
    # Recompute the surrogate key from ``valid_from`` at the end to avoid shuffling its 64 digits.
    intervals = versions.select("account_id", "valid_from", "valid_to")
    joined = point_in_time_join(
        txns, intervals, window or version_window(txns, versions)
    )
    if gather_for:
        joined = gather_for.gather(joined)
    account_sk = when(has("valid_from"), surrogate_key("account_id", "valid_from"))
    return joined.withColumn("account_sk", account_sk).drop("valid_from", "valid_to")


def rekey_affected_facts(
    facts: DayTable, changes: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return the facts ``changes`` may affect, with ``old_sk`` and a recomputed ``account_sk``.

    These are the facts at or after their account's earliest change; earlier partitions are pruned.
    """
    earliest_day = (
        changes.agg(F.min(truncate_to_day("changed_at"))).first()[0] or date.max
    )
    first_changes = changes.groupBy("account_id").agg(
        F.min("changed_at").alias("_since")
    )
    recent_facts = facts.read(day for day in facts.days() if day >= earliest_day)
    affected_facts = checkpoint_to_parquet(
        join_lookup(recent_facts, first_changes, "account_id", "inner")
        .filter(col("txn_ts") >= col("_since"))
        .withColumnRenamed("account_sk", "old_sk")
        .drop("_since")
    )
    return with_version_key(affected_facts, versions)


def key_changed() -> Column:
    """Return whether a row from `rekey_affected_facts` has a new key and must be rewritten."""
    return ~col("account_sk").eqNullSafe(col("old_sk"))


def date_dimension(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build the date dimension from ``start_date`` to ``end_date``, inclusive."""
    date_range = spark.range(1).select(
        day_literal(start_date).alias("first"), day_literal(end_date).alias("last")
    )
    return _build_calendar(date_range)


def build_calendar_for_txns(txns: DataFrame) -> DataFrame:
    """Build the date dimension from the earliest to the latest transaction date."""
    date_range = txns.agg(F.min("txn_ts").alias("first"), F.max("txn_ts").alias("last"))
    return _build_calendar(date_range)


def _build_calendar(date_range: DataFrame) -> DataFrame:
    days = date_range.select(
        explode(sequence(truncate_to_day("first"), truncate_to_day("last"))).alias(
            "date"
        )
    )
    return days.select(
        "date",
        year("date").alias("year"),
        quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        iso_weekday("date").alias("iso_weekday"),
        (iso_weekday("date") >= 6).alias("is_weekend"),
    )


def member_usage(txns: DataFrame, dimension_keys: Mapping[str, str]) -> DataFrame:
    """Return the transaction count and first and last timestamps for each dimension member."""
    member_ids = txns.select(
        "txn_ts", *(col(key).alias(name) for name, key in dimension_keys.items())
    )
    return (
        member_ids.unpivot("txn_ts", list(dimension_keys), "dimension", "member_id")
        .filter(has("member_id"))
        .groupBy("dimension", "member_id")
        .agg(
            count("*").alias("txns"),
            F.min("txn_ts").alias("first_seen"),
            F.max("txn_ts").alias("last_seen"),
        )
    )


def with_inferred_members(dimension: DataFrame, referenced_ids: DataFrame) -> DataFrame:
    """Add a placeholder row, flagged ``inferred``, for each distinct id not in the dimension."""
    missing_ids = referenced_ids.join(dimension, referenced_ids.columns, "left_anti")
    return dimension.withColumn("inferred", lit(False)).unionByName(
        missing_ids.withColumn("inferred", lit(True)), allowMissingColumns=True
    )


def tier_migration(changes: DataFrame, month_starts: Sequence[date]) -> DataFrame:
    """Count accounts per state transition between the starts of consecutive months.

    A state is the tier as a string, ``unset`` for a null tier, or ``absent``. A single aggregation
    computes each account's state at every month start, which avoids building the SCD2 history.
    """
    tier = coalesce(col("tier").cast(TEXT), lit("unset"))
    state = when(is_delete(), "absent").otherwise(tier)

    def get_state_as_of(day: date) -> Column:
        is_effective = col("changed_at") <= timestamp_literal(
            datetime.combine(day, time.min)
        )
        latest_state = max_by(state, when(is_effective, struct("changed_at", "seq")))
        return coalesce(latest_state, lit("absent"))

    transitions = [
        struct(
            lit(month).alias("month"),
            get_state_as_of(month).alias("from_state"),
            get_state_as_of(next_month).alias("to_state"),
        )
        for month, next_month in pairwise(month_starts)
    ]
    return (
        changes.groupBy("account_id")
        .agg(array(*transitions).alias("moves"))
        .select(inline("moves"))
        .groupBy("month", "from_state", "to_state")
        .agg(count("*").alias("accounts"))
    )
