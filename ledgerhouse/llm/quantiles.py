"""Mergeable quantile sketches stored as plain ``(*keys, bucket, n)`` rows.

Implements DDSketch (Masson, Rim and Lee, 2019): non-negative values are counted in buckets of
geometrically increasing width. Merging sums the counts, so a sketch is independent of partitioning,
row order and retries, and its size depends on the range of the values rather than the row count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, log, when

RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Low enough that the bucket's value underflows to zero.
_ZERO_BUCKET = -(2**31)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per key from the non-null values of ``value_col``."""
    bucket = coalesce(
        ceil(log(value_col) / math.log(_BUCKET_GROWTH_FACTOR)), lit(_ZERO_BUCKET)
    )
    non_null_df = df.filter(col(value_col).isNotNull())
    return non_null_df.groupBy(*keys, bucket.alias("bucket")).agg(count("*").alias("n"))


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that have the same ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return the count ``n`` and each named quantile per key, to within `RELATIVE_ERROR`."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    bucket_value = F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") * (1 - RELATIVE_ERROR)
    estimates = [
        F.min(when(col("reached") >= probability, bucket_value)).alias(name)
        for name, probability in probabilities.items()
    ]
    cumulative_df = merge(sketches, keys).withColumn("reached", cdf)
    return cumulative_df.groupBy(*keys).agg(F.sum("n").alias("n"), *estimates)
