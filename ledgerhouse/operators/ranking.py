"""Ranking, top-k selection and pagination."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ledgerhouse.operators.joins import join_lookup
from ledgerhouse.operators.measures import (
    Lag,
    ForwardFill,
    Lead,
    BackwardFill,
    RunningSum,
    PartitionSum,
)
from ledgerhouse.operators.windows import SlicedWindow
from ledgerhouse.scratch import checkpoint_to_parquet

# Affects only the query plan, never the result.
MAX_GATHERED_ROWS = 100_000


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    ties: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked in ``place``; ``ties`` also keeps tied rows.

    Spark keeps only each task's top ``k`` rows per group before the shuffle, so skewed groups are
    safe. This applies up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
    """
    rank = (F.rank() if ties else row_number()).over(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    return df.withColumn("place", rank).filter(col("place") <= k)


def page(
    df: DataFrame, order_by: Sequence[Column], page_number: int, size: int
) -> DataFrame:
    """Return one page (1-based) of totally ordered rows, with the global row number in ``place``.

    Early pages avoid a full sort by taking only the rows up to the end of the page. Deep pages use
    a range-partitioned sort and derive each partition's row offset from the partition sizes.
    """
    first = (page_number - 1) * size + 1
    last = page_number * size
    if last <= MAX_GATHERED_ROWS:
        sorted_df = df.orderBy(*order_by).limit(last)
        row_no = row_number().over(Window.orderBy(*order_by)).cast("long")
    else:
        id_columns = {
            "_range": spark_partition_id(),
            "_serial": monotonically_increasing_id(),
        }
        sorted_df = checkpoint_to_parquet(df.orderBy(*order_by).withColumns(id_columns))
        partition_stats = sorted_df.groupBy("_range").agg(
            count("*").alias("n"), F.max("_serial").alias("end")
        )
        offset = F.sum("n").over(Window.orderBy("_range")) - col("end")
        sorted_df = join_lookup(
            sorted_df,
            partition_stats.select("_range", offset.alias("_shift")),
            "_range",
        )
        row_no = col("_serial") + col("_shift")
    return sorted_df.select(row_no.alias("place"), *df.columns).filter(
        col("place").between(first, last)
    )


def rank_in_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    tiebreaker: str,
    tiles: int,
) -> DataFrame:
    """Compute SQL's six ranking functions for groups that are too large for one task.

    Rows are sorted by ``order_by``, ascending with nulls first. ``tiebreaker`` must be unique
    within a group and affects only ``row_no`` and ``tile``. The other output columns are
    ``rank_no``, ``dense_rank_no``, ``relative_rank`` (percent rank) and ``cumulative_share``
    (cumulative distribution).
    """
    sort_columns = {f"_by_{index}": column for index, column in enumerate(order_by)}
    keyed_df = df.withColumns(sort_columns)
    window = SlicedWindow.fit(keyed_df, keys, [*sort_columns, tiebreaker])
    sort_key = struct(*sort_columns)
    row_no = col("row_no")
    size = col("_size")

    numbered_df = window.apply(
        keyed_df,
        row_no=RunningSum(lit(1)),
        _size=PartitionSum(lit(1)),
        _was=Lag(sort_key),
        _next=Lead(sort_key),
    )
    is_first_peer = ~sort_key.eqNullSafe(col("_was"))
    is_last_peer = ~sort_key.eqNullSafe(col("_next"))
    ranked_df = window.apply(
        numbered_df,
        rank_no=ForwardFill(when(is_first_peer, row_no)),
        dense_rank_no=RunningSum(is_first_peer.cast("int")),
        _through=BackwardFill(when(is_last_peer, row_no)),
    )
    return ranked_df.select(
        *df.columns,
        "row_no",
        "rank_no",
        "dense_rank_no",
        _ntile(row_no, size, tiles).alias("tile"),
        zeroifnull(try_divide(col("rank_no") - 1, size - 1)).alias("relative_rank"),
        (col("_through") / size).alias("cumulative_share"),
    )


def _ntile(row_no: Column, size: Column, tiles: int) -> Column:
    """Assign a row to one of ``tiles`` nearly equal buckets, larger buckets first."""
    base_size = floor(size / tiles)
    remainder = size % tiles
    in_larger_bucket = row_no <= remainder * (base_size + 1)
    bucket = when(in_larger_bucket, row_no / (base_size + 1))
    return ceil(bucket.otherwise(try_divide(row_no - remainder, base_size))).cast("int")
