"""Exact statistics for groups of any size."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    covar_pop,
    floor,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from ledgerhouse.functions.txns import has
from ledgerhouse.operators.measures import RunningSum, PartitionSum
from ledgerhouse.operators.windows import SlicedWindow
from ledgerhouse.scratch import checkpoint_to_parquet

_FRACTION_TYPE = "decimal(7,6)"


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per group, one column per named fraction.

    Spark's `percentile` collects all distinct values of a group in one task. This counts each
    value and accumulates the counts in slices instead. Decimals stay exact; nulls are ignored.
    """
    counts = checkpoint_to_parquet(
        df.filter(has(value_col)).groupBy(*keys, value_col).count()
    )
    cumulative_counts = SlicedWindow.fit(counts, keys, [value_col]).apply(
        counts,
        _below=RunningSum("count", include_current=False),
        _size=PartitionSum("count"),
    )

    def get_value_at(index: Column) -> Column:
        return F.max(when(col("_below") <= index, col(value_col)))

    def compute_quantile(fraction: float) -> Column:
        decimal_fraction = lit(Decimal(str(fraction))).cast(_FRACTION_TYPE)
        position = decimal_fraction * (col("_size") - 1)
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        weight = (decimal_fraction * (F.max("_size") - 1) % 1).cast(_FRACTION_TYPE)
        return lower + weight * (upper - lower)

    return cumulative_counts.groupBy(*keys).agg(
        *(compute_quantile(p).alias(name) for name, p in fractions.items())
    )


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation aggregate over non-null pairs; null if either is constant.

    Spark's `corr` fails on a constant column in ANSI mode.
    """
    xs, ys = (when(has(x, y), col(name)) for name in (x, y))
    both_vary = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(xs) * stddev_pop(ys)))
