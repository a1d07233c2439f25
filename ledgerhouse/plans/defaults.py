"""Default reporting period and load cutoffs for the built-in queries."""

from datetime import date, datetime

FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2024, 3, 31)
MONTH_STARTS = tuple(date(2024, month, 1) for month in (1, 2, 3, 4))

# Each load includes records received at or before its cutoff.
FEBRUARY_LOAD = datetime(2024, 2, 1)
MARCH_LOAD = datetime(2024, 3, 1)
LAST_NIGHT_LOAD = datetime(2024, 3, 31)
