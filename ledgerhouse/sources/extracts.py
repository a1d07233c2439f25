"""Parsing for the legacy card system's daily extracts (semicolon-delimited, unquoted)."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, size, split, when

from ledgerhouse.functions.parsing import parse_amount, parse_code, parse_id, parse_time
from ledgerhouse.functions.text import empty_to_null
from ledgerhouse.operators.cleanse import Field, cleanse

# Record layout, in field order.
FIELDS = (
    Field("txn_id", parse_id, required=True),
    Field("txn_ts", parse_time, required=True),
    Field("account_id", parse_id),
    Field("terminal_id", parse_id),
    Field("txn_type", parse_code),
    Field("status", parse_code),
    Field("amount", parse_amount, required=True),
)
FIELD_NAMES = tuple(field.name for field in FIELDS)
SEPARATOR = ";"


def is_header(names: Sequence[str] = FIELD_NAMES, separator: str = SEPARATOR) -> Column:
    """Return whether a line exactly matches the header, regardless of its position in the file."""
    return col("raw_line") == separator.join(names)


def read_delimited(
    lines: DataFrame, names: Sequence[str] = FIELD_NAMES, separator: str = SEPARATOR
) -> DataFrame:
    """Drop headers and split lines into the named string columns, with empty fields as null.

    Lines with the wrong field count are kept, with ``malformed`` set to true and all fields null.
    Spark's CSV reader is not used because it skips empty lines and does not expose line numbers.
    """
    well_formed = size("_parts") == len(names)
    fields = {
        name: when(well_formed, empty_to_null(get("_parts", index)))
        for index, name in enumerate(names)
    }
    return (
        lines.filter(~is_header(names, separator))
        .withColumn("_parts", split("raw_line", re.escape(separator)))
        .withColumns({**fields, "malformed": ~well_formed})
        .drop("_parts")
    )


def cleanse_lines(lines: DataFrame) -> DataFrame:
    """Parse all non-header lines. Rejected lines have ``reasons`` set and retain ``raw_line``."""
    cleansed = cleanse(read_delimited(lines), FIELDS)
    reasons = when(col("malformed"), "shape").otherwise(col("reasons"))
    rejected_line = when(reasons.isNotNull(), col("raw_line"))
    return cleansed.withColumns({"reasons": reasons, "raw_line": rejected_line}).drop(
        "malformed"
    )
