"""Merge-on-read tables that journal each micro-batch instead of rewriting whole partitions.

A batch writes only its own rows, to the table's ``_journal`` directory. `read` merges the journal
with the base table, and `fold` periodically compacts it into the base table. Reading the Parquet
directory directly gives the table as of the last compaction.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ledgerhouse.files import JsonMetadataStore
from ledgerhouse.functions.times import day_literal
from ledgerhouse.operators.dedup import dedup_latest
from ledgerhouse.operators.snapshots import apply_diff, snapshot_diff
from ledgerhouse.schemas import TEXT, schema
from ledgerhouse.scratch import checkpoint_to_parquet, scratch_scope
from ledgerhouse.sources.tables import BatchTable, DayTable
from ledgerhouse.warehouse.facts import FactTable, with_txn_date

COMPACTION_INTERVAL = 24


class _JournaledTable(ABC):
    def __init__(
        self, table: DayTable, journal_schema: StructType, fold_every: int
    ) -> None:
        self.table = table
        self.journal = BatchTable(table.spark, f"{table.path}/_journal", journal_schema)
        self._fold_every = fold_every
        self._folds = JsonMetadataStore(table.spark, f"{table.path}/_folds")

    def fold(self, before: int | None = None) -> None:
        """Compact the journal, or its batches below ``before``, into the base table.

        Batches that the stream may still retry must be excluded, so omit ``before`` only after a
        clean shutdown. Compaction is safe to retry after an interruption.
        """
        if batches := self._pending(before):
            with scratch_scope():
                self._merge(self.journal.read_batches(batches))
            self._folds.add(str(batches[-1]))

    @abstractmethod
    def _merge(self, journal_df: DataFrame) -> None:
        """Apply journal entries to the base table."""

    def _begin(self, batch: int) -> None:
        self.table.recover()
        if len(self._pending(batch)) >= self._fold_every:
            self.fold(batch)

    def _pending(self, before: int | None) -> list[int]:
        last_compacted = max(map(int, self._folds.names()), default=None)
        return self.journal.batches(after=last_compacted, before=before)


class LiveFacts(_JournaledTable):
    """A fact table that journals deliveries. Journal writes do not read existing rows."""

    table: FactTable

    def __init__(self, table: FactTable, fold_every: int = COMPACTION_INTERVAL) -> None:
        super().__init__(table, table.schema, fold_every)

    def upsert(self, deliveries: DataFrame, batch: int) -> None:
        """Journal a batch, which may contain duplicates or rows older than the stored ones."""
        self._begin(batch)
        self.journal.write(batch, with_txn_date(deliveries))

    def read(self) -> DataFrame:
        """Return the latest record for each transaction."""
        if not (batches := self._pending(None)):
            return self.table.read()
        base_df = self.table.read()
        journal_df = self.journal.read_batches(batches)
        txn_ids_df = journal_df.select("txn_id").distinct()
        merged_df = self.table.merged(
            base_df.join(txn_ids_df, "txn_id", "left_semi"), journal_df
        )
        return base_df.join(txn_ids_df, "txn_id", "left_anti").unionByName(merged_df)

    def _merge(self, journal_df: DataFrame) -> None:
        self.table.upsert(journal_df)


class LiveTable(_JournaledTable):
    """A derived table, unique by day and ``keys``, that journals row-level changes."""

    def __init__(
        self,
        table: DayTable,
        keys: Sequence[str],
        fold_every: int = COMPACTION_INTERVAL,
    ) -> None:
        super().__init__(table, schema(*table.schema, op=TEXT), fold_every)
        self._keys = [table.day, *keys]

    def revise(
        self,
        batch: int,
        affected_keys_df: DataFrame,
        since: date,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``transform`` to the rows matching ``affected_keys_df``, from ``since`` onwards.

        A batch reads only earlier batches, so a retry writes the same diff to the journal.
        """
        self._begin(batch)
        affected_df = self.read(since, before=batch).join(
            affected_keys_df, affected_keys_df.columns, "left_semi"
        )
        old_df = checkpoint_to_parquet(affected_df.select(*self.table.schema.names))
        new_df = transform(old_df).select(*self.table.schema.names)
        self.journal.write(batch, snapshot_diff(old_df, new_df, self._keys))

    def read(self, since: date = date.min, before: int | None = None) -> DataFrame:
        """Read rows from ``since`` onwards, optionally as of the start of batch ``before``."""
        base_df = self.table.read(day for day in self.table.days() if day >= since)
        if not (batches := self._pending(before)):
            return base_df
        in_date_range = col(self.table.day) >= day_literal(since)
        journal_df = self.journal.read_batches(batches).filter(in_date_range)
        return apply_diff(base_df, self._net(journal_df), self._keys)

    def _merge(self, journal_df: DataFrame) -> None:
        self.table.apply(checkpoint_to_parquet(self._net(journal_df)), self._keys)

    def _net(self, journal_df: DataFrame) -> DataFrame:
        return dedup_latest(journal_df, self._keys, ["batch"]).drop("batch")
