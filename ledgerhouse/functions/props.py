"""Extract typed fields from the JSON properties that the card system attaches to a transaction."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

# Maps each output column to its JSON path and required type.
SCALAR_FIELDS = {
    "channel": ("channel", "STRING"),
    "pin_tries": ("pin_tries", "BIGINT"),
    "device_id": ("device.id", "STRING"),
    "device_known": ("device.known", "BOOLEAN"),
}

_END_SENTINEL = uuid4().hex


def unpack_props(txns: DataFrame) -> DataFrame:
    """Replace ``props`` with ``is_valid``, the `SCALAR_FIELDS` and ``check_count``.

    A valid document is exactly one JSON object without duplicate keys; anything else yields nulls.
    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with a unique sentinel, and is valid only if the sentinel is the second element.
    """
    wrapped_json = concat(lit("["), "props", lit(f',"{_END_SENTINEL}"]'))
    is_object = col("props").rlike(r"\A\s*\{")
    sentinel_matches = try_variant_get("props", "$[1]", "string").eqNullSafe(
        _END_SENTINEL
    )

    def get_field(path: str, sql_type: str) -> Column:
        return when(col("is_valid"), try_variant_get("props", f"$[0].{path}", sql_type))

    return (
        txns.withColumn("props", when(is_object, try_parse_json(wrapped_json)))
        .withColumn("is_valid", sentinel_matches)
        .withColumns(
            {
                name: get_field(path, "variant")
                for name, (path, _) in SCALAR_FIELDS.items()
            }
        )
        .withColumns(
            {
                name: _get_if_type(name, dtype)
                for name, (_, dtype) in SCALAR_FIELDS.items()
            }
        )
        .withColumn("check_count", array_size(get_field("checks", "array<variant>")))
        .drop("props")
    )


def _get_if_type(variant_col: str, sql_type: str) -> Column:
    """Return a variant's value if its type matches exactly; ``"3"`` and ``3.0`` aren't integers."""
    has_type = schema_of_variant(variant_col) == sql_type
    return when(has_type, try_variant_get(variant_col, "$", sql_type))
