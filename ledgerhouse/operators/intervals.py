"""Sort-based joins and merges on time intervals.

A range join compares every row of a key with every period of that key. These operators instead
union rows and periods into one timeline and scan it once using a `SlicedWindow`.
"""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, every, lit, pmod, struct, when

from ledgerhouse.functions.times import end_micros, epoch_micros, to_micros
from ledgerhouse.functions.txns import has
from ledgerhouse.operators.measures import ForwardFill, Measure, RunningMax
from ledgerhouse.operators.windows import SlicedWindow

_EVENT = "_event"
_FOUND = "_found"


def as_of_join(
    df: DataFrame, updates: DataFrame, window: SlicedWindow, update_time_col: str
) -> DataFrame:
    """Join each row to the latest update for its key at or before the row's timestamp.

    ``window`` defines the join keys and row order: a timestamp, then a non-null column.
    ``update_time_col`` must be unique per key. Unmatched rows get nulls.
    """
    payload = struct(*(name for name in updates.columns if name not in window.keys))
    joined = _measure_as_of(
        df, updates, window, update_time_col, payload, ForwardFill(_EVENT)
    )
    return joined.select(*df.columns, f"{_FOUND}.*")


def point_in_time_join(
    facts: DataFrame, history: DataFrame, window: SlicedWindow
) -> DataFrame:
    """Left join each fact to the version whose ``[valid_from, valid_to)`` contains its timestamp."""
    joined = as_of_join(facts, history, window, "valid_from")
    is_valid = col("valid_to").isNull() | (col(window.order[0]) < col("valid_to"))
    history_cols = [name for name in history.columns if name not in window.keys]
    return joined.withColumns(
        {name: when(is_valid, col(name)) for name in history_cols}
    )


def mark_covered(
    df: DataFrame,
    periods: DataFrame,
    window: SlicedWindow,
    start: str,
    end: str,
    flag_col: str,
) -> DataFrame:
    """Add ``flag_col``, true if the row's timestamp is in any period ``[start, end)`` for its key.

    Periods may be overlapping, empty or reversed. A null end means open-ended.
    """
    longest = periods.groupBy(*window.keys, start).agg(latest_end(end).alias(end))
    joined = _measure_as_of(
        df, longest, window, start, end_micros(col(end)), RunningMax(_EVENT)
    )
    is_covered = col(_FOUND) > epoch_micros(col(window.order[0]))
    return joined.select(*df.columns, coalesce(is_covered, lit(False)).alias(flag_col))


def merge_runs(
    periods: DataFrame,
    key: str,
    start: str,
    end: str,
    max_gap: timedelta,
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge each key's periods into runs, allowing gaps of up to ``max_gap`` (gaps and islands).

    A null end means open-ended. ``agg_funcs`` maps additional columns to aggregate functions, such
    as `F.sum`, that can be reapplied to their partial results.

    Periods that start in the same ``max_gap``-wide time bucket always belong to the same run, so
    they are pre-aggregated. With a gap of a minute or more, the number of buckets bounds the rows
    per key, so no key needs slicing.
    """
    agg_exprs = [
        F.min(start).alias(start),
        latest_end(end).alias(end),
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()),
    ]
    start_micros = epoch_micros(col(start))
    bucket_size = to_micros(max_gap) + 1
    buckets = periods.groupBy(
        key, (start_micros - pmod(start_micros, bucket_size)).alias("_step")
    ).agg(*agg_exprs)
    if max_gap >= timedelta(minutes=1):
        window = SlicedWindow((key,), (start,))
    else:
        window = SlicedWindow.fit(periods, [key], [start])

    with_max_end = window.apply(
        buckets, _reach=RunningMax(end_micros(col(end)), include_current=False)
    )
    run_start = when(
        start_micros <= col("_reach") + to_micros(max_gap), None
    ).otherwise(col(start))
    labelled = window.apply(with_max_end, _run=ForwardFill(run_start))
    return labelled.groupBy(key, "_run").agg(*agg_exprs).drop("_run")


def latest_end(end: str) -> Column:
    """Return an aggregate for the maximum end time, or null if any period is open-ended."""
    return when(every(col(end).isNotNull()), F.max(end))


def merge_periods(
    periods: DataFrame, key: str, start: str, end: str, count_col: str
) -> DataFrame:
    """Merge overlapping, nested or adjacent periods, dropping empty and reversed ones."""
    valid_periods = periods.filter(is_nonempty_period(start, end)).withColumn(
        count_col, lit(1)
    )
    return merge_runs(valid_periods, key, start, end, timedelta(0), {count_col: F.sum})


def is_nonempty_period(start: str, end: str) -> Column:
    """Return whether ``[start, end)`` is open-ended or has a positive duration."""
    return col(end).isNull() | (col(end) > col(start))


def _measure_as_of(
    df: DataFrame,
    events: DataFrame,
    window: SlicedWindow,
    event_time_col: str,
    payload: Column,
    measure: Measure,
) -> DataFrame:
    """Compute ``measure`` for each row over its key's events at or before the row's timestamp."""
    if len(window.order) < 2:
        raise ValueError(
            "the window needs a second order column to put events ahead of rows"
        )
    time_col = window.order[0]
    aligned_events = events.filter(has(*window.keys)).select(
        *window.keys,
        col(event_time_col).cast(df.schema[time_col].dataType).alias(time_col),
        payload.alias(_EVENT),
    )
    # Events have nulls in the secondary sort columns, so they precede rows with the same timestamp.
    timeline = df.unionByName(aligned_events, allowMissingColumns=True)
    return window.apply(timeline, **{_FOUND: measure}).filter(col(_EVENT).isNull())
