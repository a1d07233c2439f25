"""Arithmetic on the bank's wall-clock times (``timestamp_ntz``)."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, hour, lit, trunc, weekday

from ledgerhouse.schemas import DATE, TIME

EPOCH = datetime(1970, 1, 1)
NIGHT_END_HOUR = 6

# Stands for the end of a period that has none, in microseconds since the epoch. It lies beyond
# every real time and leaves room to add a span without overflow.
OPEN_END_MICROS = 2**62


def date_range(first: date, last: date) -> list[date]:
    """The days from one to another, both included."""
    return [first + timedelta(days=n) for n in range((last - first).days + 1)]


def timestamp_literal(moment: datetime) -> Column:
    """A wall-clock literal. `F.lit` would pass the value through this machine's time zone."""
    return lit(moment.isoformat(sep=" ")).cast(TIME)


def day_literal(day: date | None) -> Column:
    """A date literal. `F.lit` fails on years before 1000, which a mistyped time can have."""
    return lit(day and day.isoformat()).cast(DATE)


def is_in_dates(day: Column, days: Iterable[date]) -> Column:
    """Whether a date is one of the given days."""
    return day.isin([day_literal(candidate) for candidate in sorted(days)])


def to_micros(span: timedelta) -> int:
    """The length of a span in microseconds."""
    return span // timedelta(microseconds=1)


def ceil_days(span: timedelta) -> int:
    """Across how many midnights a span can reach."""
    return -(-span // timedelta(days=1))


def format_interval(span: timedelta) -> str:
    """A span as time windows expect it."""
    return f"{to_micros(span)} microseconds"


def interval_literal(span: timedelta) -> Column:
    """A span as a literal that the difference of two times can be compared with."""
    return expr(f"INTERVAL '{format_interval(span)}'")


def micros_between(earlier: Column, later: Column) -> Column:
    """Exact microseconds from one time to another, untouched by daylight saving."""
    return ((later - earlier).cast("decimal(18,6)") * 1_000_000).cast("long")


def epoch_micros(time: Column) -> Column:
    """A time as microseconds since 1970-01-01 00:00 on the same clock."""
    return micros_between(timestamp_literal(EPOCH), time)


def end_micros(end: Column) -> Column:
    """Like `epoch_micros` for the end of a period, where null means that it never ends."""
    return coalesce(epoch_micros(end), lit(OPEN_END_MICROS))


def truncate_to_hour(time: str) -> Column:
    """The start of the clock hour of a time column."""
    return truncate_to_day(time).cast(TIME) + interval_literal(
        timedelta(hours=1)
    ) * hour(time)


def truncate_to_day(time: str) -> Column:
    """The calendar day of a time column."""
    return col(time).cast(DATE)


def truncate_to_month(time: str) -> Column:
    """The first day of the month of a time or date column."""
    return trunc(truncate_to_day(time), "month")


def iso_weekday(day: str) -> Column:
    """1 for Monday to 7 for Sunday."""
    return weekday(day) + 1


def is_night(time: str) -> Column:
    """Whether the time of day is before 06:00."""
    return hour(time) < NIGHT_END_HOUR
