"""Fact tables with one row per transaction, partitioned by transaction date."""

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from datetime import date
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, lit
from pyspark.sql.types import StructType

from ledgerhouse import files
from ledgerhouse.functions.money import total
from ledgerhouse.functions.times import truncate_to_day
from ledgerhouse.functions.txns import has
from ledgerhouse.operators.dedup import dedup_latest, split_duplicate_keys
from ledgerhouse.operators.joins import replace_by_key
from ledgerhouse.operators.slicing import assign_slice_ids
from ledgerhouse.schemas import DATE, LONG, MONEY, TEXT, TIME, schema
from ledgerhouse.sources.tables import DayTable, distinct_days

FACTS = schema(
    txn_id=LONG,
    txn_ts=TIME,
    txn_date=DATE,
    account_id=LONG,
    terminal_id=LONG,
    txn_type=TEXT,
    status=TEXT,
    amount=MONEY,
    received_at=TIME,
)


def with_txn_date(txns: DataFrame) -> DataFrame:
    """Add ``txn_date``, derived from ``txn_ts``."""
    return txns.withColumn("txn_date", truncate_to_day("txn_ts"))


class DaySummary(NamedTuple):
    """Statistics for one partition, valid while its file listing digest matches ``listing``."""

    listing: str
    rows: int = 0
    cents: int = 0
    unversioned: int = 0
    lowest_id: int = 0
    highest_id: int = 0


class Totals(NamedTuple):
    """A fact table's row count, total amount, and number of rows without an account version."""

    rows: int
    amount: Decimal
    unversioned: int


class FactTable(DayTable):
    """Transactions partitioned by ``txn_date``, keeping the highest ``version`` per ``txn_id``.

    Partition statistics are cached in ``_summaries``. They provide table totals and identify the
    partitions that may hold earlier versions of a batch's rows, so loads avoid a full table scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType = FACTS,
        version_columns: Sequence[str] = ("received_at",),
    ) -> None:
        super().__init__(spark, path, schema, sort_by=["txn_id"])
        self.version = version_columns
        self._summaries = files.JsonMetadataStore(spark, f"{path}/_summaries")

    def summaries(self) -> dict[date, DaySummary]:
        """Return the summary of each non-empty partition.

        Only partitions whose files changed since the last call are scanned. Checking the files
        prevents stale summaries, even after an external write or an interrupted job.
        """
        latest_version = max(map(int, self._summaries.names()), default=0)
        metadata = self._summaries.read(str(latest_version)) if latest_version else {}
        cached = {
            date.fromisoformat(day): DaySummary(*values)
            for day, values in metadata.items()
        }
        digests = {
            day: files.listing_digest(self.spark, self.folder(day))
            for day in self.days()
        }
        if stale_days := [
            d for d in digests if d not in cached or cached[d].listing != digests[d]
        ]:
            stats = self._summarise(stale_days)
            cached |= {
                day: DaySummary(digests[day], *stats.get(day, ())) for day in stale_days
            }
            self._summaries.add(
                str(latest_version + 1), {str(day): cached[day] for day in digests}
            )
        return {day: cached[day] for day in digests if cached[day].rows}

    def totals(self) -> Totals:
        """Return table totals aggregated from `summaries`."""
        summaries = self.summaries().values()
        amount = Decimal(sum(s.cents for s in summaries)).scaleb(-2)
        return Totals(
            sum(s.rows for s in summaries),
            amount,
            sum(s.unversioned for s in summaries),
        )

    def touched_days(self, batch: DataFrame) -> set[date]:
        """Return the batch's dates plus those of partitions that already hold its transactions."""
        self.recover()
        candidate_days, batch_days = self._near(batch)
        if candidate_days <= batch_days:
            return batch_days
        batch_ids = batch.select("txn_id").distinct()
        matched = self.read(candidate_days - batch_days).join(
            batch_ids, "txn_id", "left_semi"
        )
        return batch_days | distinct_days(matched, self.day)

    def upsert(self, batch: DataFrame, days: Iterable[date] | None = None) -> set[date]:
        """Upsert a batch, which may hold duplicate or stale rows, and return the affected dates.

        A corrected timestamp moves a row to its new partition. Pass ``days`` if `touched_days` has
        already been computed.
        """
        self.recover()
        merge = partial(self.merged, batch=batch, mostly_unique=True)
        if not self.days():
            self.rewrite((), merge)
            return self.days()
        days = self.touched_days(batch) if days is None else set(days)
        if days:
            self.rewrite(days, merge)
        return days

    def merged(
        self, existing: DataFrame, batch: DataFrame, mostly_unique: bool = False
    ) -> DataFrame:
        """Merge existing rows with a batch, keeping the latest version of each transaction.

        With ``mostly_unique``, only duplicated transactions are shuffled, at the cost of two extra
        scans of both inputs.
        """
        incoming = with_txn_date(batch).select(*self.schema.names)
        if not mostly_unique:
            return dedup_latest(existing.union(incoming), ["txn_id"], self.version)
        duplicate_rows, unique_rows = split_duplicate_keys(
            existing.union(incoming), ["txn_id"], self.version
        )
        return dedup_latest(duplicate_rows, ["txn_id"], self.version).union(unique_rows)

    def swap(
        self, deletes: DataFrame, inserts: DataFrame, days: Iterable[date]
    ) -> None:
        """Remove the transactions in ``deletes`` and add ``inserts`` in the given partitions.

        Cheaper than `upsert` when the caller knows its rows are unique and the latest versions.
        Repartition ``inserts`` with `gather` first, or every task may write one file per date.
        """
        inserts = with_txn_date(inserts).select(*self.schema.names)
        self.rewrite(
            days,
            lambda existing: replace_by_key(existing, deletes, inserts, "txn_id"),
            gathered=True,
        )

    def ids_near(self, batch: DataFrame) -> DataFrame:
        """Return stored ``txn_id``s, including all matching the batch; anti-join to find new ones."""
        return self.read(self._near(batch)[0] if self.days() else ()).select("txn_id")

    def _near(self, batch: DataFrame) -> tuple[set[date], set[date]]:
        """Return the partition dates whose id range contains a batch id, and the batch's dates.

        The range boundaries split the batch's ids into slices, at most two per stored partition.
        """
        summaries = self.summaries()
        boundaries = {
            (bound,)
            for s in summaries.values()
            for bound in (s.lowest_id, s.highest_id + 1)
        }
        batch_ids = batch.select("txn_id", truncate_to_day("txn_ts").alias(self.day))
        id_ranges = sorted(
            assign_slice_ids(
                batch_ids, [col("txn_id")], sorted(boundaries) or [(0,)], "stretch"
            )
            .groupBy("stretch")
            .agg(F.min("txn_id"), F.max("txn_id"), collect_set(self.day))
            .drop("stretch")
            .collect()
        )

        def overlaps_batch(summary: DaySummary) -> bool:
            index = bisect_left(
                id_ranges, summary.lowest_id, key=lambda id_range: id_range[1]
            )
            return index < len(id_ranges) and id_ranges[index][0] <= summary.highest_id

        batch_days = {day for _, _, days in id_ranges for day in days}
        return {day for day in summaries if overlaps_batch(summaries[day])}, batch_days

    def _summarise(self, days: Iterable[date]) -> dict[date, list[int]]:
        is_unversioned = (
            ~has("account_sk") if "account_sk" in self.schema.names else lit(False)
        )
        agg_exprs = count("*"), total() * 100, count_if(is_unversioned)
        daily_stats = (
            self.read(days)
            .groupBy(self.day)
            .agg(*agg_exprs, F.min("txn_id"), F.max("txn_id"))
        )
        return {day: list(map(int, stats)) for day, *stats in daily_stats.collect()}
