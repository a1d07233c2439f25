"""Exact window functions that tolerate skewed partition keys.

Spark sends all rows of a window partition to one task, and adaptive execution cannot split them. A
pooled account with a third of all transactions would therefore dominate every rule's runtime.

`SlicedWindow` detects such hot keys by sampling and splits their rows, in window order, into slices
of about equal size. Each slice is its own window partition. One summary row per slice holds the
state that other slices need (its last rows, its sum), and the summaries are broadcast back. All
other keys use a regular Spark window.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, inline, lit, row_number, struct

from ledgerhouse.operators.measures import (
    FROM_END,
    FROM_START,
    POSITION,
    WindowFrames,
    Measure,
    RowMeasure,
    RunningSum,
    TrailingSum,
)
from ledgerhouse.operators.slicing import (
    SplitPoint,
    as_number,
    find_split_points,
    key_hash,
    assign_slice_ids,
)
from ledgerhouse.scratch import checkpoint_to_parquet

_CLOCK = "_clock"
_REAL = "_real"
_SLICE = "_slice"


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys`` and sorted by ``order``, ascending with nulls first.

    The split points in ``cuts`` affect only the balance between tasks, never the results. Rows that
    tie on all ``order`` columns cannot be split across slices, so aggregate such rows first.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[SplitPoint, ...] = ()

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "SlicedWindow":
        """Create a window with split points estimated from ``df``.

        Any DataFrame with roughly the same distribution as the actual input works, so pass the
        cheapest: the raw feed rather than its deduplicated form.
        """
        return cls(tuple(keys), tuple(order_by), find_split_points(df, keys, order_by))

    def apply(self, df: DataFrame, **measures: Measure) -> DataFrame:
        """Add one column per measure, all in one shuffle.

        A `TrailingSum` requires a timestamp as the first order column. Slices take several passes,
        so hot-key rows, and only those, are checkpointed first. ``df`` is evaluated twice and must
        be deterministic.
        """
        time_measures = {
            name: m for name, m in measures.items() if isinstance(m, TrailingSum)
        }
        row_measures = {
            name: m for name, m in measures.items() if isinstance(m, RowMeasure)
        }
        columns = [*df.columns, *measures]
        if not self.cuts:
            return self._on_whole_keys(df, time_measures, row_measures).select(*columns)

        is_hot = key_hash(self.keys).isin(self._hot_keys)
        regular_df = self._on_whole_keys(
            df.filter(~is_hot), time_measures, row_measures
        )
        hot_df = self._on_slices(
            checkpoint_to_parquet(df.filter(is_hot)), time_measures, row_measures
        )
        return regular_df.select(*columns).union(hot_df.select(*columns))

    def _on_whole_keys(
        self,
        df: DataFrame,
        time_measures: Mapping[str, TrailingSum],
        row_measures: Mapping[str, RowMeasure],
    ) -> DataFrame:
        order_by = self.order
        if time_measures:
            # Repartition first to keep the numeric time and measure inputs out of the shuffle.
            df = df.repartition(*self.keys) if self.keys else df
            df = df.withColumn(_CLOCK, as_number(df, order_by[0]))
            order_by = (_CLOCK, *order_by[1:])
        frames = WindowFrames(self.keys, order_by)
        # Evaluate row frames first: range frames can reuse their sort, but not vice versa.
        for measures in filter(None, (row_measures, time_measures)):
            df = df.withColumns(
                {name: m.within(frames) for name, m in measures.items()}
            )
        return df

    def _on_slices(
        self,
        df: DataFrame,
        time_measures: Mapping[str, TrailingSum],
        row_measures: Mapping[str, RowMeasure],
    ) -> DataFrame:
        delays = sorted(
            {delay for measure in time_measures.values() for delay in measure.echoes()}
        )
        # A burst of rows causes a burst of delta rows at each delay, so add shifted split points.
        split_points = [(key, ts, True, *rest) for key, ts, *rest in self.cuts]
        split_points += [
            (key, ts + d, False, *rest) for key, ts, *rest in self.cuts for d in delays
        ]
        sort_key = [key_hash(self.keys), *map(col, self._slice_order)]
        if len(self._hot_keys) == 1:
            sort_key, split_points = sort_key[1:], [point[1:] for point in split_points]

        events = df.withColumns(
            {_CLOCK: as_number(df, self.order[0]), _REAL: lit(True)}
        )
        if time_measures:
            events = events.unionByName(
                self._echoes(events, time_measures, delays), allowMissingColumns=True
            )
        result = events = assign_slice_ids(events, sort_key, split_points, _SLICE)
        if time_measures:
            running_sums = {name: RunningSum(f"_echo_{name}") for name in time_measures}
            result = self._finish(events, events, running_sums).filter(_REAL)
        return (
            self._finish(result, events.filter(_REAL), row_measures)
            if row_measures
            else result
        )

    @property
    def _hot_keys(self) -> list[int]:
        return sorted({point[0] for point in self.cuts})

    @property
    def _slice_order(self) -> tuple[str, ...]:
        """Sort columns. Delta rows sort first so input rows at the same timestamp include them."""
        return _CLOCK, _REAL, *self.order[1:]

    def _echoes(
        self,
        df: DataFrame,
        time_measures: Mapping[str, TrailingSum],
        delays: Sequence[int],
    ) -> DataFrame:
        """Emit one time-shifted delta row per input row and delay, with its change to each sum."""
        deltas = {
            f"_echo_{name}": measure.echoes() for name, measure in time_measures.items()
        }
        delta_structs = [
            struct(
                (col(_CLOCK) + delay).alias(_CLOCK),
                *(
                    by_delay.get(delay, lit(None)).alias(name)
                    for name, by_delay in deltas.items()
                ),
            )
            for delay in delays
        ]
        deltas_df = df.select(
            *self.keys, *self.order[1:], inline(array(*delta_structs))
        )
        return deltas_df.withColumn(_REAL, lit(False))

    def _finish(
        self,
        df: DataFrame,
        summary_source: DataFrame,
        measures: Mapping[str, RowMeasure],
    ) -> DataFrame:
        """Add measures to the sliced ``df``, using slice summaries from ``summary_source``."""
        row_frames = WindowFrames((*self.keys, _SLICE), self._slice_order)
        slice_frames = WindowFrames(self.keys, [_SLICE])
        slice_id = struct(*self.keys, _SLICE).alias("_slice_id")
        # Spark prunes the two row numbers, and their shuffle, unless a summary references them.
        helper_columns = {
            POSITION: struct(*self._slice_order),
            FROM_START: row_number().over(row_frames.ordered),
            FROM_END: row_number().over(row_frames.backwards),
        }
        carry_columns = [
            m.carry(col(f"_of_{n}"), slice_frames).alias(f"_to_{n}")
            for n, m in measures.items()
        ]
        carry_df = (
            summary_source.withColumns(helper_columns)
            .groupBy(*self.keys, _SLICE)
            .agg(*(m.summary().alias(f"_of_{name}") for name, m in measures.items()))
            .select(slice_id, *carry_columns)
        )
        # Safe to broadcast: there is one row per slice, and the number of slices is bounded.
        joined_df = df.select("*", slice_id).join(
            broadcast(carry_df), "_slice_id", "left"
        )
        return joined_df.withColumns(
            {n: m.across(row_frames, col(f"_to_{n}")) for n, m in measures.items()}
        )


def account_window(*feeds: DataFrame) -> SlicedWindow:
    """Return a chronological window over each account's transactions, fitted to the given feeds.

    Each feed must have ``account_id`` and ``txn_ts``; the first must also have ``txn_id``.
    """
    columns = ["account_id", "txn_ts", "txn_id"]
    combined_df = feeds[0].select(*columns)
    for feed in feeds[1:]:
        combined_df = combined_df.unionByName(feed, allowMissingColumns=True).select(
            *columns
        )
    return SlicedWindow.fit(combined_df, columns[:1], columns[1:])
