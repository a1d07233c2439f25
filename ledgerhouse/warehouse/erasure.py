"""Erasure of expired accounts' personal data from the warehouse."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, when

from ledgerhouse.functions.times import timestamp_literal
from ledgerhouse.functions.txns import has
from ledgerhouse.models.clients import match_clients
from ledgerhouse.operators.joins import join_nullable_key
from ledgerhouse.operators.quality import QualityError
from ledgerhouse.parallel import run_concurrently
from ledgerhouse.scratch import checkpoint_to_parquet, scratch_scope
from ledgerhouse.sources.tables import BatchTable, DayTable, distinct_days
from ledgerhouse.warehouse.facts import FactTable
from ledgerhouse.warehouse.people import ClientTables
from ledgerhouse.warehouse.star import Warehouse, audit_table

# Columns that identify a transaction's owner. The warehouse never stores payees or properties.
OWNER_COLUMNS = ("account_id", "account_sk")

Table = DayTable | BatchTable


def get_accounts_to_erase(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Return the known accounts that expired by ``cutoff`` and are not on the blocklist."""
    expired = warehouse.dim_account.latest().filter(
        col("expires_at") <= timestamp_literal(cutoff)
    )
    blocked = warehouse.blocklist.latest().select("account_id").distinct()
    return expired.select("account_id").join(blocked, "account_id", "left_anti")


def erase_expired_accounts(warehouse: Warehouse, cutoff: datetime) -> None:
    """Erase expired accounts from the star schema and client tables, including old copies.

    Accounts are selected by `get_accounts_to_erase`. Their transactions are anonymized rather than
    deleted, to preserve turnover totals. Only partitions and batches that reference them are
    rewritten. The latest ``dim_account`` is rewritten last, so rerunning an interrupted erasure
    selects the same accounts. Source data is not modified, so a later load restores any data still
    present there.
    """
    related_tables = [
        warehouse.facts,
        warehouse.rejected,
        warehouse.mart_daily_balance,
        warehouse.mart_fraud,
        warehouse.history.changes,
        warehouse.history.versions,
        warehouse.blocklist,
        audit_table(warehouse.dim_account),
    ]
    for table in (*related_tables, warehouse.dim_account):
        table.recover()
    with scratch_scope():
        due = checkpoint_to_parquet(get_accounts_to_erase(warehouse, cutoff))
        if due.isEmpty():
            return
        run_concurrently(
            warehouse.spark,
            *(partial(_erase_from_table, table, due) for table in related_tables),
        )
        clients = ClientTables(warehouse.spark, warehouse.folder)
        if clients.dim_client.exists():
            remaining_accounts = _exclude_accounts(warehouse.dim_account.latest(), due)
            clients.rebuild(
                match_clients(remaining_accounts), warehouse.mart_fraud.read()
            )
        _validate_erasure(related_tables, due)
        _erase_from_table(warehouse.dim_account, due)
        _validate_erasure([warehouse.dim_account], due)


def _erase_from_table(table: Table, due: DataFrame) -> None:
    scrub = partial(
        _anonymize_transactions if isinstance(table, FactTable) else _exclude_accounts,
        due=due,
    )
    table.scrub_leftovers(scrub)
    if isinstance(table, BatchTable):
        for batch in sorted(
            _find_referencing_rows(table, due).agg(collect_set(table.column)).first()[0]
        ):
            table.rewrite(batch, scrub)
    elif days := distinct_days(_find_referencing_rows(table, due), table.day):
        table.rewrite(days, scrub)


def _exclude_accounts(rows: DataFrame, due: DataFrame) -> DataFrame:
    return rows.join(due, "account_id", "left_anti")


def _anonymize_transactions(txns: DataFrame, due: DataFrame) -> DataFrame:
    flagged = join_nullable_key(txns, due.withColumn("_due", lit(True)), "account_id")
    pii_columns = [name for name in OWNER_COLUMNS if name in txns.columns]
    return flagged.withColumns(
        {name: when(~has("_due"), col(name)) for name in pii_columns}
    )


def _find_referencing_rows(table: Table, due: DataFrame) -> DataFrame:
    """Return all rows in a table that reference an account due for erasure."""
    rows = table.log() if isinstance(table, BatchTable) else table.read()
    return rows.join(due, "account_id", "left_semi")


def _validate_erasure(tables: list[Table], due: DataFrame) -> None:
    violations = [
        _find_referencing_rows(table, due).select(lit(table.path)) for table in tables
    ]
    if paths := [
        path for (path,) in reduce(DataFrame.union, violations).distinct().collect()
    ]:
        raise QualityError(
            f"erased accounts are still named in {', '.join(sorted(paths))}"
        )
