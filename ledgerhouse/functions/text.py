"""Normalization of names, codes and numbers stored as strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lpad,
    nullif,
    regexp_replace,
    right,
    rlike,
    substring,
    trim,
    upper,
    when,
)

NO_BREAK_SPACE = "\u00a0"


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def trimmed(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return empty_to_null(trim(text))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of spaces, tabs and no-break spaces into one space, then trim."""
    return trimmed(regexp_replace(text, f"[ \t{NO_BREAK_SPACE}]+", " "))


def digits(text: Column | str) -> Column:
    """Keep only the ASCII digits of a string, returning null if there are none."""
    return empty_to_null(regexp_replace(text, "[^0-9]+", ""))


def normalize_id_digits(text: Column | str) -> Column:
    """Return the digits of a document or phone number, or null for placeholders like all zeros."""
    return when(rlike(text, lit("[1-9]")), digits(text))


def mask_number(
    number: Column | str, visible_digits: int = 4, width: int = 12
) -> Column:
    """Mask a number by keeping its last digits and left-padding with asterisks."""
    return lpad(right(digits(number), lit(visible_digits)), width, "*")


def format_initial(word: Column) -> Column:
    """Return a word's upper-case initial with a full stop, or an empty string for null."""
    return coalesce(concat(upper(substring(word, 1, 1)), lit(".")), lit(""))
