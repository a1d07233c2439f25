"""Window calculations that can be computed from per-slice partial aggregates.

`SlicedWindow` splits the rows of a hot key into consecutive slices. Each measure defines how to
evaluate it over an unsplit key, how to summarise a slice, and how to merge a slice's local result
with the summaries of the other slices.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    nth_value,
    reverse,
    row_number,
    sort_array,
    struct,
    when,
)

from ledgerhouse.functions.times import to_micros

# Helper columns that `SlicedWindow` provides to summaries: a row's sort key, and its row number
# within the slice in ascending and descending order.
POSITION = "_position"
FROM_START = "_from_start"
FROM_END = "_from_end"


class WindowFrames:
    """Window specs that share the same partition keys and order columns."""

    def __init__(self, keys: Sequence[str], order_by: Sequence[str]) -> None:
        self._unordered = Window.partitionBy(*keys)
        self._order = order_by

    @cached_property
    def ordered(self) -> WindowSpec:
        """The window in ascending order, for ranking and offset functions."""
        return self._unordered.orderBy(*self._order)

    @cached_property
    def backwards(self) -> WindowSpec:
        """The window in descending order."""
        return self._unordered.orderBy(*map(desc, self._order))

    @cached_property
    def whole(self) -> WindowSpec:
        """The frame covering the entire partition."""
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def before(self, include_current: bool = False) -> WindowSpec:
        """Return the frame of all preceding rows."""
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, 0 if include_current else -1
        )

    def after(self, include_current: bool = False) -> WindowSpec:
        """Return the frame of all following rows, reversed since Spark rescans shrinking frames."""
        return self.backwards.rowsBetween(
            Window.unboundedPreceding, 0 if include_current else -1
        )

    def older_by(self, delay: int) -> WindowSpec:
        """Return the range frame of rows at least ``delay`` earlier in the first order column."""
        time_window = self._unordered.orderBy(self._order[0])
        return time_window.rangeBetween(Window.unboundedPreceding, -delay)


class Measure(ABC):
    """Base class for a window calculation on ``value``."""

    def __init__(self, value: Column | str) -> None:
        self.value = col(value) if isinstance(value, str) else value

    @abstractmethod
    def within(self, frames: WindowFrames) -> Column:
        """Evaluate the measure when ``frames`` covers all rows of the key."""


class RowMeasure(Measure):
    """A measure that depends only on row order, not on timestamps."""

    @abstractmethod
    def summary(self) -> Column:
        """Return the aggregate expression that summarises one slice."""

    @abstractmethod
    def carry(self, summary: Column, slice_frames: WindowFrames) -> Column:
        """Combine a key's slice summaries into the value carried into each slice."""

    @abstractmethod
    def across(self, frames: WindowFrames, carry: Column) -> Column:
        """Evaluate the measure using ``carry`` when ``frames`` covers a single slice."""


class _PositionalValue(RowMeasure):
    """The value at a row position. A struct wrapper distinguishes a null from a missing row."""

    @cached_property
    def box(self) -> Column:
        return struct(self.value.alias("value"))

    def _edge(self, row_number_col: str, size: int) -> Column:
        """Aggregate the first or last ``size`` rows of a slice into an array, outermost first."""
        if size == 1:
            agg_func = min_by if row_number_col == FROM_START else max_by
            return array(agg_func(self.box, POSITION))
        edge_row = when(
            col(row_number_col) <= size, struct(row_number_col, self.box.alias("box"))
        )
        return sort_array(collect_list(edge_row))["box"]


class Lag(_PositionalValue):
    """The value ``offset`` rows earlier."""

    def __init__(self, value: Column | str, offset: int = 1) -> None:
        super().__init__(value)
        self.offset = offset

    def within(self, frames: WindowFrames) -> Column:
        return lag(self.value, self.offset).over(frames.ordered)

    def summary(self) -> Column:
        return self._edge(FROM_END, self.offset)

    def carry(self, summary: Column, slice_frames: WindowFrames) -> Column:
        tails = collect_list(summary).over(
            slice_frames.ordered.rowsBetween(-self.offset, -1)
        )
        return F.slice(flatten(reverse(tails)), 1, self.offset)

    def across(self, frames: WindowFrames, carry: Column) -> Column:
        carry_index = self.offset - row_number().over(frames.ordered)
        carried_value = get(carry, carry_index)["value"]
        return when(carry_index < 0, self.within(frames)).otherwise(carried_value)


class Lead(_PositionalValue):
    """The value in the next row."""

    def within(self, frames: WindowFrames) -> Column:
        return lead(self.value).over(frames.ordered)

    def summary(self) -> Column:
        return self._edge(FROM_START, 1)[0]

    def carry(self, summary: Column, slice_frames: WindowFrames) -> Column:
        return lead(summary).over(slice_frames.ordered)

    def across(self, frames: WindowFrames, carry: Column) -> Column:
        return coalesce(lead(self.box).over(frames.ordered), carry)["value"]


class NthValue(_PositionalValue):
    """The value in the key's n-th row (1-based)."""

    def __init__(self, value: Column | str, n: int) -> None:
        super().__init__(value)
        self.n = n

    def within(self, frames: WindowFrames) -> Column:
        return nth_value(self.value, self.n).over(frames.whole)

    def summary(self) -> Column:
        return self._edge(FROM_START, self.n)

    def carry(self, summary: Column, slice_frames: WindowFrames) -> Column:
        heads = [
            nth_value(summary, i + 1).over(slice_frames.whole) for i in range(self.n)
        ]
        return get(flatten(array_compact(array(*heads))), self.n - 1)["value"]

    def across(self, frames: WindowFrames, carry: Column) -> Column:
        return carry


class LastValue(_PositionalValue):
    """The value in the key's last row."""

    def within(self, frames: WindowFrames) -> Column:
        return last(self.value).over(frames.whole)

    def summary(self) -> Column:
        return self._edge(FROM_END, 1)[0]["value"]

    def carry(self, summary: Column, slice_frames: WindowFrames) -> Column:
        return last(summary).over(slice_frames.whole)

    def across(self, frames: WindowFrames, carry: Column) -> Column:
        return carry


class _CumulativeMeasure(RowMeasure):
    """A value accumulated from one end of the window partition up to the current row."""

    def __init__(self, value: Column | str, include_current: bool = True) -> None:
        super().__init__(value)
        self.include_current = include_current


class ForwardFill(_CumulativeMeasure):
    """The nearest non-null value at or before the current row."""

    def within(self, frames: WindowFrames) -> Column:
        return last(self.value, ignorenulls=True).over(
            frames.before(self.include_current)
        )

    def summary(self) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), col(POSITION)))

    def carry(self, summary: Column, slice_frames: WindowFrames) -> Column:
        return last(summary, ignorenulls=True).over(slice_frames.before())

    def across(self, frames: WindowFrames, carry: Column) -> Column:
        return coalesce(self.within(frames), carry)


class BackwardFill(_CumulativeMeasure):
    """The nearest non-null value at or after the current row."""

    def within(self, frames: WindowFrames) -> Column:
        return last(self.value, ignorenulls=True).over(
            frames.after(self.include_current)
        )

    def summary(self) -> Column:
        return min_by(self.value, when(self.value.isNotNull(), col(POSITION)))

    def carry(self, summary: Column, slice_frames: WindowFrames) -> Column:
        return last(summary, ignorenulls=True).over(slice_frames.after())

    def across(self, frames: WindowFrames, carry: Column) -> Column:
        return coalesce(self.within(frames), carry)


class RunningMax(_CumulativeMeasure):
    """The cumulative maximum."""

    def within(self, frames: WindowFrames) -> Column:
        return F.max(self.value).over(frames.before(self.include_current))

    def summary(self) -> Column:
        return F.max(self.value)

    def carry(self, summary: Column, slice_frames: WindowFrames) -> Column:
        return F.max(summary).over(slice_frames.before())

    def across(self, frames: WindowFrames, carry: Column) -> Column:
        return greatest(self.within(frames), carry)


class RunningSum(_CumulativeMeasure):
    """The cumulative sum of non-null values, or 0 if there are none."""

    def within(self, frames: WindowFrames) -> Column:
        return _sum_over(self.value, frames.before(self.include_current))

    def summary(self) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, slice_frames: WindowFrames) -> Column:
        return _sum_over(summary, slice_frames.before())

    def across(self, frames: WindowFrames, carry: Column) -> Column:
        return self.within(frames) + carry


class PartitionSum(RowMeasure):
    """The sum of non-null values over all rows of the key, or 0 if there are none."""

    def within(self, frames: WindowFrames) -> Column:
        return _sum_over(self.value, frames.whole)

    def summary(self) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, slice_frames: WindowFrames) -> Column:
        return _sum_over(summary, slice_frames.whole)

    def across(self, frames: WindowFrames, carry: Column) -> Column:
        return carry


class TrailingSum(Measure):
    """The rolling sum over ``[t - span, t)``, or ``[t - span, t]`` with ``include_now``.

    Spark recomputes a sliding frame for every row, which is quadratic for a hot key. This runs in
    linear time by subtracting the cumulative sum of rows that have left the window from that of
    rows that have entered it. An expiring row subtracts ``leaving``, which defaults to ``value``.
    Values should be integers or decimals so that the subtraction is exact.
    """

    def __init__(
        self,
        value: Column | str,
        span: timedelta,
        include_now: bool = False,
        leaving: Column | None = None,
    ) -> None:
        if span <= timedelta(0):
            raise ValueError("the span must be positive")
        super().__init__(value)
        self.leaving = self.value if leaving is None else leaving
        self.enters_after = 0 if include_now else 1
        self.leaves_after = to_micros(span) + 1

    def within(self, frames: WindowFrames) -> Column:
        entered_sum = _sum_over(self.value, frames.older_by(self.enters_after))
        return entered_sum - _sum_over(self.leaving, frames.older_by(self.leaves_after))

    def echoes(self) -> dict[int, Column]:
        """Return a row's deltas to the sum, keyed by delay in microseconds from its timestamp.

        The window may span any number of slices, so per-slice summaries are not enough. Instead,
        each row of a hot key emits an entry and an exit delta, and the result is their running sum.
        """
        return {self.enters_after: self.value, self.leaves_after: -self.leaving}


def _sum_over(value: Column, frame: WindowSpec) -> Column:
    return coalesce(F.sum(value).over(frame), lit(0))
