"""Approximate aggregations based on mergeable sketches."""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
)

from ledgerhouse.operators.joins import join_lookup_null_safe
from ledgerhouse.scratch import checkpoint_to_parquet

# 2**14 registers: a standard error of 0.8% in at most 16 KB.
SKETCH_PRECISION = 14
# Significant decimal digits preserved in a round trip through a double.
DOUBLE_DIGITS = 15


def build_daily_sketches(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of the distinct values per key and day."""
    return df.groupBy(*keys, date_col).agg(
        hll_sketch_agg(value_col, SKETCH_PRECISION).alias("sketch")
    )


def estimate_trailing_distinct(
    sketches: DataFrame, keys: Sequence[str], date_col: str, days: int
) -> DataFrame:
    """Estimate daily (``on_day``) and trailing (``in_span``) distinct counts per sketch date."""
    is_current_day = col("_age") == 0
    return (
        sketches.withColumn("_age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(*keys, date_add(date_col, "_age").alias(date_col))
        .agg(
            F.max(when(is_current_day, hll_sketch_estimate("sketch"))).alias("on_day"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("in_span"),
        )
        .filter(col("on_day").isNotNull())
    )


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Return an approximate decimal percentile and the exact ``count`` per group and ``pct``.

    The result is always a value that occurs in the group. Spark's sketch stores doubles, so in the
    rare case that an estimate exceeds double precision, a second pass recovers the source decimal.
    """
    data_type = df.schema[value_col].dataType
    as_double = col(value_col).cast("double")
    estimates = percentile_approx(
        as_double, [p / 100 for p in percentiles], ceil(1 / rank_error)
    )
    summary = checkpoint_to_parquet(
        df.groupBy(*keys)
        .agg(count(value_col).alias("count"), estimates.alias("_rough"))
        .withColumn("pct", lit(list(percentiles)))
        .select(*keys, "count", inline(arrays_zip("pct", "_rough")))
    )
    if summary.filter(
        F.abs("_rough") >= 10 ** (DOUBLE_DIGITS - data_type.scale)
    ).isEmpty():
        return summary.select(
            *keys, "pct", "count", col("_rough").cast(data_type).alias(value_col)
        )
    matched_df = join_lookup_null_safe(
        df.withColumn("_rough", as_double), summary, [*keys, "_rough"], "inner"
    )
    return matched_df.groupBy(*keys, "pct", "count").agg(
        F.min(value_col).alias(value_col)
    )


def find_heavy_hitters(
    df: DataFrame, dimensions: Mapping[str, str], share: float
) -> DataFrame:
    """Find each dimension's values that occur in at least ``share`` of all rows, in one scan.

    The fixed-size frequent-items sketch has an error below a tenth of ``share``, so the result
    includes every qualifying value and none with a frequency below half of ``share``.
    """
    k = lit(ceil(2 / share) + 1)
    max_items_tracked = lit(ceil(40 / share))
    aggregates = [
        call_function("approx_top_k", col(column), k, max_items_tracked).alias(name)
        for name, column in dimensions.items()
    ]
    return (
        df.agg(count("*").alias("_rows"), *aggregates)
        .unpivot("_rows", list(dimensions), "dimension", "_top")
        .select("dimension", "_rows", inline("_top"))
        .filter(col("item").isNotNull() & (col("count") >= 0.75 * share * col("_rows")))
        .select(
            "dimension",
            col("item").alias("member_id"),
            col("count").alias("approx_rows"),
        )
    )
