"""Split a feed into incremental batches by arrival time."""

from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from ledgerhouse.functions.times import timestamp_literal


def incremental_extract(
    df: DataFrame, arrival_col: str, after: datetime | None, until: datetime | None
) -> DataFrame:
    """Return rows with ``after < arrival_col <= until``; a bound of None means unbounded.

    The column must record arrival time rather than event time, or late-arriving rows are missed.
    Both bounds are pushed down to the scan.
    """
    return df.filter(in_arrival_range(arrival_col, after, until))


def in_arrival_range(
    arrival_col: str, after: datetime | None, until: datetime | None
) -> Column:
    """Return the filter predicate used by `incremental_extract`."""
    is_new = lit(True) if after is None else col(arrival_col) > timestamp_literal(after)
    return (
        is_new
        if until is None
        else is_new & (col(arrival_col) <= timestamp_literal(until))
    )


@dataclass(frozen=True)
class Batch:
    """A numbered batch covering the arrival time range ``(after, until]``."""

    number: int
    after: datetime | None = None
    until: datetime | None = None

    def of(self, feed: DataFrame) -> DataFrame:
        """Return the rows of ``feed`` received in this batch."""
        return incremental_extract(feed, "received_at", self.after, self.until)

    def follows(self, other: "Batch") -> bool:
        """Return whether this batch directly follows ``other``, with no gap or overlap."""
        if (
            self.number <= other.number
            or other.until is None
            or self.after != other.until
        ):
            return False
        return self.until is None or self.until > other.until


def batches(*cutoffs: datetime) -> list[Batch]:
    """Build batches numbered from 1 that end at ``cutoffs``, plus a final open-ended batch."""
    bounds = pairwise([None, *cutoffs, None])
    return [
        Batch(number, after, until) for number, (after, until) in enumerate(bounds, 1)
    ]
