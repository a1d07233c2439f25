"""Resampling of irregular events into regular time series."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    sequence,
    trunc,
    when,
)

from ledgerhouse.functions.times import truncate_to_day

# Supported calendar frequencies and the interval between consecutive periods.
FREQUENCY_INTERVALS = {
    "day": "INTERVAL 1 DAY",
    "week": "INTERVAL 7 DAYS",
    "month": "INTERVAL 1 MONTH",
    "quarter": "INTERVAL 3 MONTHS",
    "year": "INTERVAL 1 YEAR",
}


def resample(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    every: str,
    flows: Mapping[str, Column],
    levels: Mapping[str, Column],
) -> DataFrame:
    """Return one row per key and ``period``, from the key's first event to its last.

    ``flows`` and ``levels`` are aggregate expressions. In empty periods, flows are zero-filled and
    levels are forward-filled. Events are aggregated first, so a key's window partition holds at
    most one row per period.
    """
    if every not in FREQUENCY_INTERVALS:
        raise ValueError(f"every must be one of {', '.join(FREQUENCY_INTERVALS)}")
    interval = expr(FREQUENCY_INTERVALS[every])
    start = (
        truncate_to_day(time_col)
        if every == "day"
        else trunc(truncate_to_day(time_col), every)
    )
    aggregates = [
        aggregate.alias(name) for name, aggregate in {**flows, **levels}.items()
    ]
    next_start = lead("_start").over(Window.partitionBy(*keys).orderBy("_start"))
    has_events = col("period") == col("_start")
    return (
        df.groupBy(*keys, start.alias("_start"))
        .agg(*aggregates)
        .withColumn("_last", coalesce(next_start - interval, "_start"))
        .withColumn("period", explode(sequence("_start", "_last", interval)))
        .select(
            *keys,
            "period",
            *(when(has_events, col(name)).otherwise(0).alias(name) for name in flows),
            *levels,
        )
    )
