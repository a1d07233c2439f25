"""Strict parsers for the field formats of the extract files. Each returns null for invalid input.

Spark's own casts are too lenient to be used alone: they accept signs, exponents, other date
formats and stray whitespace.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, upper, when

from ledgerhouse.functions.text import NO_BREAK_SPACE
from ledgerhouse.schemas import LONG, MONEY, TIME

# The patterns are anchored, so the entire field must match.
ID_PATTERN = r"\A[0-9]{1,18}\z"
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
AMOUNT_PATTERN = r"\A-?[0-9]{1,16}(,[0-9]{1,2})?\z"


def parse_id(text: Column) -> Column:
    """Parse an ID of up to 18 digits, allowing leading zeros."""
    return when(text.rlike(ID_PATTERN), text.try_cast(LONG))


def parse_time(text: Column) -> Column:
    """Parse a valid timestamp such as ``2024-02-09 17:45:03``."""
    return when(text.rlike(TIME_PATTERN), text.try_cast(TIME))


def parse_amount(text: Column) -> Column:
    """Parse an amount with a decimal comma, such as ``-2 071,35``."""
    without_spaces = replace(replace(text, lit(" ")), lit(NO_BREAK_SPACE))
    normalized = replace(without_spaces, lit(","), lit("."))
    return when(without_spaces.rlike(AMOUNT_PATTERN), normalized.try_cast(MONEY))


def parse_code(text: Column) -> Column:
    """Convert a code to upper case. Any string is accepted."""
    return upper(text)
