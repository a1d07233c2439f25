"""Change data capture and version history for sources that only deliver full snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from ledgerhouse.operators.history import is_delete
from ledgerhouse.operators.joins import replace_by_key


def snapshot_diff(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changes between two snapshots: ``op`` I or U with new values, D with old ones.

    Keys must be unique within each snapshot. Value comparison is null-safe.
    """
    values = struct(*(name for name in new_df.columns if name not in keys))
    old_values = col("_was")
    new_values = col("_now")
    op = when(old_values.isNull(), "I").when(new_values.isNull(), "D").otherwise("U")
    return (
        old_df.select(*keys, values.alias("_was"))
        .join(new_df.select(*keys, values.alias("_now")), list(keys), "full")
        .filter(~old_values.eqNullSafe(new_values))
        .select(
            *keys, op.alias("op"), coalesce(new_values, old_values).alias("_values")
        )
        .select(*keys, "op", "_values.*")
    )


def apply_diff(old_df: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply the changes from `snapshot_diff` and return the resulting snapshot."""
    return replace_by_key(
        old_df, changes, changes.filter(~is_delete()).drop("op"), *keys
    )


def snapshot_changes(
    snapshots: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Compute `snapshot_diff` across a series of dated snapshots; the first yields only inserts."""
    op = when(col("_was").isNull(), "I").otherwise("U")
    upsert = struct(col(date_col), op.alias("op"))
    delete = struct(col("_next_date").alias(date_col), lit("D").alias("op"))
    changes = array(
        when(~col("_now").eqNullSafe(col("_was")), upsert),
        when(col("_next").isNull() & col("_next_date").isNotNull(), delete),
    )
    return (
        _with_adjacent_snapshots(snapshots, keys, date_col)
        .select(*keys, inline(changes), "_now")
        .filter(col("op").isNotNull())
        .select(*keys, date_col, "op", "_now.*")
    )


def snapshot_versions(
    snapshots: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Build one SCD Type 2 version per run of consecutive snapshots in which a key is unchanged."""
    window = Window.partitionBy(*keys).orderBy(date_col)
    version_start = when(~col("_now").eqNullSafe(col("_was")), col(date_col))
    return (
        _with_adjacent_snapshots(snapshots, keys, date_col)
        .withColumn("valid_from", F.max(version_start).over(window))
        .filter(~col("_now").eqNullSafe(col("_next")))
        .select(
            *keys,
            "valid_from",
            col("_next_date").alias("valid_to"),
            col("_next_date").isNull().alias("is_current"),
            "_now.*",
        )
    )


def _with_adjacent_snapshots(
    snapshots: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Return each key's values in the current, previous and next snapshots, null where absent.

    After deduplication a key has one row per date, so the number of snapshot dates bounds both its
    window partition and the broadcast calendar.
    """
    calendar = (
        snapshots.agg(sort_array(collect_set(date_col)).alias("dates"))
        .select("dates", posexplode("dates").alias("place", date_col))
        .select(date_col, get("dates", col("place") + 1).alias("_next_date"))
    )
    values = struct(
        *(name for name in snapshots.columns if name not in (*keys, date_col))
    )
    window = Window.partitionBy(*keys).orderBy(date_col)
    in_previous = lag("_next_date").over(window) == col(date_col)
    in_next = lead(date_col).over(window) == col("_next_date")
    return (
        snapshots.distinct()
        .join(broadcast(calendar), date_col)
        .select(*keys, date_col, "_next_date", values.alias("_now"))
        .withColumns(
            {
                "_was": when(in_previous, lag("_now").over(window)),
                "_next": when(in_next, lead("_now").over(window)),
            }
        )
    )
