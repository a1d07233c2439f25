"""Deduplicate feeds that contain duplicates and corrections to one row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct, when

from ledgerhouse.functions.txns import has
from ledgerhouse.operators.joins import mark_candidates


def dedup_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Keep the latest row per key, ordered by ``order_by``. Tied rows must be identical.

    ``extra_aggs`` are computed over all rows of the key. Partial aggregation removes duplicates
    before the shuffle, so even a hot key shuffles only one row per task.
    """
    return _deduplicate(df, keys, order_by, max_by, extra_aggs)


def dedup_earliest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the earliest row per key, ordered by ``order_by``. Tied rows must be identical."""
    return _deduplicate(df, keys, order_by, min_by, {})


def split_duplicate_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may need `dedup_latest` and rows it would return unchanged.

    Most keys in a feed are unique, so counting keys first avoids shuffling their other columns.
    ``df`` is read three times and should be materialised.
    """
    duplicate_keys = (
        df.groupBy(*keys).agg(count("*").alias("_rows")).filter("_rows > 1")
    )
    marked = mark_candidates(df, duplicate_keys, keys, "_repeated")
    skip_dedup = ~col("_repeated") & has(*keys, *order_by)
    return marked.filter(~skip_dedup).drop("_repeated"), marked.filter(skip_dedup).drop(
        "_repeated"
    )


def get_latest_deliveries(
    deliveries: DataFrame, *columns: str, where: Column | None = None
) -> DataFrame:
    """Return ``txn_id`` and ``columns`` (all by default) from each transaction's latest delivery.

    The columns are shuffled as one struct, so all uses of the result within a query reuse that
    shuffle. The trade-off is that Spark cannot prune them afterwards, so request only those needed.

    ``where`` filters transactions on their latest delivery. Non-matching deliveries may supersede
    a matching one, so they are still shuffled, but with a null payload.
    """
    payload = struct(
        *(name for name in columns or deliveries.columns if name != "txn_id")
    )
    latest = max_by(
        payload if where is None else when(where, payload), "received_at"
    ).alias("row")
    txns = deliveries.groupBy("txn_id").agg(latest)
    return txns.filter(col("row").isNotNull()).select("txn_id", "row.*")


def get_latest_stored_deliveries(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Like `get_latest_deliveries`, but shuffle only duplicates. The feed should be cheap to rescan."""
    duplicates, unique_rows = split_duplicate_keys(
        deliveries, ["txn_id"], ["received_at"]
    )
    latest = get_latest_deliveries(duplicates, *columns)
    return latest.union(unique_rows.select(*latest.columns))


def prefilter_deliveries(deliveries: DataFrame, predicate: Column) -> DataFrame:
    """Filter to the ``txn_id`` range that spans all deliveries matching ``predicate``.

    Applying the predicate directly could drop a correction and keep the delivery it supersedes.
    IDs are roughly chronological, so an ID range keeps corrections and still skips most files.
    """
    min_id, max_id = (
        deliveries.filter(predicate).agg(F.min("txn_id"), F.max("txn_id")).first()
    )
    return deliveries.filter(col("txn_id").between(min_id, max_id))


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    payload = struct(*(name for name in df.columns if name not in keys))
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    extra_cols = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    deduped = df.groupBy(*keys).agg(
        agg_func(payload, sort_key).alias("_row"), *extra_cols
    )
    return deduped.select(
        *(c if c in keys else f"_row.{c}" for c in df.columns), *extra_aggs
    )
