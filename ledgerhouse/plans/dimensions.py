"""Dimension loads, slowly changing dimensions (SCD) and point-in-time lookups for facts."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from ledgerhouse.functions import keys
from ledgerhouse.operators import history, intervals, snapshots
from ledgerhouse.operators.dedup import (
    get_latest_deliveries,
    get_latest_stored_deliveries,
)
from ledgerhouse.operators.increments import Batch, batches
from ledgerhouse.parallel import run_concurrently
from ledgerhouse.plans.defaults import (
    LAST_DAY,
    LAST_NIGHT_LOAD,
    MARCH_LOAD,
    MONTH_STARTS,
)
from ledgerhouse.schemas import (
    ACCOUNT_CHANGES,
    DATE,
    INT,
    LONG,
    MONEY,
    TEXT,
    TIME,
    TRANSACTION,
    schema,
)
from ledgerhouse.scratch import checkpoint_to_parquet, create_scratch_dir
from ledgerhouse.sources.inputs import Inputs
from ledgerhouse.sources.tables import BatchTable, overwrite_table
from ledgerhouse.warehouse import dimensions, etl
from ledgerhouse.warehouse.dimensions import (
    TIER_CHANGES,
    AccountHistory,
    version_window,
    with_version_key,
)
from ledgerhouse.warehouse.facts import FactTable, with_txn_date
from ledgerhouse.warehouse.star import KEYED_FACTS

INSERT_ONLY_FACTS = schema(
    txn_id=LONG,
    txn_ts=TIME,
    txn_date=DATE,
    account_id=LONG,
    account_sk=TEXT,
    terminal_id=LONG,
    txn_type=TEXT,
    status=TEXT,
    amount=MONEY,
    batch=INT,
)


def date_dimension(
    spark: SparkSession, input_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a date dimension covering the full date range of the transaction feed."""
    calendar = dimensions.build_calendar_for_txns(Inputs(spark, input_dir).bank_txns)
    return overwrite_table(
        calendar, f"{work_dir or create_scratch_dir(spark)}/dim_date"
    )


def snapshot_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive terminal registry snapshots."""
    registry = Inputs(spark, input_dir).terminal_snapshots
    return snapshots.snapshot_changes(registry, ["terminal_id"], "snapshot_date")


def scd2_from_snapshots(
    spark: SparkSession, input_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build and write the SCD2 terminal history from the registry snapshots."""
    registry = Inputs(spark, input_dir).terminal_snapshots
    versions = snapshots.snapshot_versions(registry, ["terminal_id"], "snapshot_date")
    return overwrite_table(
        versions, f"{work_dir or create_scratch_dir(spark)}/dim_terminal_hist"
    )


def scd1_merge(
    spark: SparkSession, input_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge a month of changes into the SCD1 tier snapshot and return each account's outcome."""
    changes = Inputs(spark, input_dir).account_changes
    base_dir = work_dir or create_scratch_dir(spark)
    table = BatchTable(spark, f"{base_dir}/dim_tier", ACCOUNT_CHANGES, "as_of")

    def merge_batch(batch: Batch, snapshot_date: date) -> DataFrame:
        as_of = int(f"{snapshot_date:%Y%m%d}")
        merged = history.scd1_merge(
            table.latest(before=as_of), batch.of(changes), TIER_CHANGES
        )
        return table.write(as_of, merged)

    previous, current = map(merge_batch, batches(MARCH_LOAD), (MARCH_LOAD, LAST_DAY))
    old = col("old")
    is_deleted = history.is_delete()
    previous_tiers = previous.filter(~is_deleted).select(
        "account_id", struct("tier").alias("old")
    )
    outcome = (
        when(is_deleted, "deleted")
        .when(old.isNull(), "inserted")
        .when(old == struct("tier"), "unchanged")
        .otherwise("updated")
    )
    return (
        current.join(previous_tiers, "account_id", "left")
        .filter(~is_deleted | old.isNotNull())
        .select(
            "account_id",
            when(~is_deleted, col("tier")).alias("tier"),
            "changed_at",
            outcome.alias("outcome"),
        )
    )


def scd2_build(
    spark: SparkSession, input_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build and write the SCD2 account history from the full change log."""
    versions = history.scd2_build(
        Inputs(spark, input_dir).account_changes, TIER_CHANGES
    )
    return overwrite_table(
        versions, f"{work_dir or create_scratch_dir(spark)}/dim_account_hist"
    )


def scd2_merge(
    spark: SparkSession,
    input_dir: str,
    work_dir: str | None = None,
    cut: datetime = LAST_NIGHT_LOAD,
) -> DataFrame:
    """Merge a late-arriving batch into the account history and return each version's outcome."""
    changes = Inputs(spark, input_dir).account_changes
    account_history = AccountHistory(spark, work_dir or create_scratch_dir(spark))
    before, after = [
        account_history.apply(batch.number, batch.of(changes)) for batch in batches(cut)
    ]

    join_keys = ["account_id", "valid_from"]
    attrs = struct("tier", "valid_to")
    old = col("old")
    outcome = (
        when(old.isNull(), "new").when(old == attrs, "unchanged").otherwise("changed")
    )
    joined = after.join(
        before.select(*join_keys, attrs.alias("old")), join_keys, "left"
    )
    return joined.select(*after.drop("account_sk").columns, outcome.alias("outcome"))


def surrogate_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Generate a surrogate key for each account and change timestamp, independent of load time."""
    change_keys = (
        Inputs(spark, input_dir)
        .account_changes.select("account_id", "changed_at")
        .distinct()
    )
    return change_keys.withColumn(
        "account_sk", keys.surrogate_key(*change_keys.columns)
    )


def point_in_time_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Left join each transaction to the account version valid at its timestamp."""
    inputs = Inputs(spark, input_dir)
    changes = inputs.account_changes
    txns = get_latest_deliveries(inputs.bank_txns, "account_id", "txn_ts")
    versions = history.scd2_build(changes, TIER_CHANGES).drop(
        "account_sk", "is_current"
    )
    window = version_window(
        inputs.bank_txns, changes.withColumnRenamed("changed_at", "valid_from")
    )
    return intervals.point_in_time_join(txns, versions, window)


def load_fact(
    spark: SparkSession,
    input_dir: str,
    work_dir: str | None = None,
    cut: datetime = MARCH_LOAD,
) -> DataFrame:
    """Append new transactions from two batches to an insert-only table, with surrogate keys."""
    inputs = Inputs(spark, input_dir)
    base_dir = work_dir or create_scratch_dir(spark)
    facts = FactTable(spark, f"{base_dir}/fact_transaction", INSERT_ONLY_FACTS)
    versions = checkpoint_to_parquet(
        history.scd2_build(inputs.account_changes, TIER_CHANGES)
    )
    for batch in batches(cut):
        etl.load_fact(facts, inputs.bank_txns, batch, versions)
    return facts.read()


def rekey_facts(
    spark: SparkSession,
    input_dir: str,
    work_dir: str | None = None,
    cut: datetime = LAST_NIGHT_LOAD,
) -> DataFrame:
    """Rekey stored facts after backdated changes and return those whose account version changed."""
    inputs = Inputs(spark, input_dir)
    base_dir = work_dir or create_scratch_dir(spark)
    account_history = AccountHistory(spark, base_dir)
    facts = FactTable(spark, f"{base_dir}/fact_transaction", KEYED_FACTS)
    initial_batch, late_batch = batches(cut)
    late_changes = late_batch.of(inputs.account_changes)

    old_versions = account_history.apply(
        initial_batch.number, initial_batch.of(inputs.account_changes)
    )
    txns = with_txn_date(
        get_latest_stored_deliveries(
            inputs.bank_txns, *TRANSACTION.names, "received_at"
        )
    )

    def write_initial_facts() -> None:
        window = version_window(inputs.bank_txns, old_versions)
        facts.replace(
            with_version_key(txns, old_versions, window, gather_for=facts),
            gathered=True,
        )

    new_versions, _ = run_concurrently(
        spark,
        lambda: account_history.apply(late_batch.number, late_changes),
        write_initial_facts,
    )
    affected_facts = checkpoint_to_parquet(
        dimensions.rekey_affected_facts(facts, late_changes, new_versions)
    )
    facts.merge(affected_facts.filter(dimensions.key_changed()), ["txn_id"])

    version_columns = ("account_sk", "valid_from", "tier")
    old_lookup = old_versions.select(*version_columns).toDF(
        "old_sk", "old_from", "old_tier"
    )
    new_lookup = new_versions.select(*version_columns).toDF(
        "account_sk", "new_from", "new_tier"
    )
    return (
        affected_facts.join(old_lookup, "old_sk", "left")
        .join(new_lookup, "account_sk", "left")
        .filter("NOT (old_from <=> new_from AND old_tier <=> new_tier)")
        .select(
            "txn_id",
            "account_id",
            "txn_ts",
            "old_from",
            "old_tier",
            "new_from",
            "new_tier",
        )
    )


def inferred_members(
    spark: SparkSession, input_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write both dimensions with inferred members for unknown IDs and return the members' usage."""
    inputs = Inputs(spark, input_dir)
    base_dir = work_dir or create_scratch_dir(spark)
    master_tables = {"account": inputs.accounts, "terminal": inputs.terminals}
    id_columns = {name: f"{name}_id" for name in master_tables}
    txns = get_latest_deliveries(inputs.bank_txns, "txn_ts", *id_columns.values())
    usage = checkpoint_to_parquet(dimensions.member_usage(txns, id_columns))

    def load_dimension(name: str) -> DataFrame:
        dim_usage = usage.filter(col("dimension") == name)
        members = dimensions.with_inferred_members(
            master_tables[name], dim_usage.select("member_id").toDF(id_columns[name])
        )
        inferred = overwrite_table(members, f"{base_dir}/dim_{name}").filter("inferred")
        return dim_usage.join(
            inferred, col("member_id") == col(id_columns[name]), "left_semi"
        )

    accounts, terminals = run_concurrently(
        spark, *(partial(load_dimension, name) for name in master_tables)
    )
    return accounts.unionByName(terminals)


def merge_block_periods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge overlapping or adjacent block periods per account and count the orders in each."""
    orders = Inputs(spark, input_dir).blocklist
    return intervals.merge_periods(
        orders, "account_id", "blocked_from", "blocked_to", "order_count"
    )


def tier_migration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count accounts for each tier transition between consecutive month starts."""
    return dimensions.tier_migration(
        Inputs(spark, input_dir).account_changes, MONTH_STARTS
    )
