"""Tests for column expressions on synthetic edge cases."""

from datetime import datetime, timedelta

from pyspark.sql.functions import col

from ledgerhouse.functions import text, times
from ledgerhouse.functions.props import unpack_props
from tests.support import create_df, collect_sorted

INVALID_JSON_OBJECTS = [
    '{"a":1} x',
    '{"a":1}}',
    '{"a":1}]',
    '{"a":1},"b"',
    '{"a":1},{"b":1}',
    '{"a":1,}',
    '{"a":[1',
    "{'a':1}",
    '{"a":NaN}',
    '{"a":01}',
    '{"a":"tab\there"}',
    '{"a":1,"\\u0061":2}',
    '{"a":[{"b":1,"b":2}]}',
    "{/* remark */}",
    "\x0b{}",
    '"{}"',
]


def test_unpack_props_requires_single_standard_json_object(spark):
    json_df = create_df(
        spark,
        [(payload, payload) for payload in INVALID_JSON_OBJECTS],
        "text string, props string",
    )
    assert (
        collect_sorted(unpack_props(json_df).filter("is_valid IS NOT false"), "text")
        == []
    )


def test_integer_props_accept_only_64_bit_json_integers(spark):
    cases = {"3": 3, "-0": 0, str(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys(["3.0", "1e2", str(2**63), '"3"', "true", "[3]", "null"])
    json_df = create_df(
        spark,
        [(v, f'\n{{"pin_tries": {v}}}\t') for v in cases],
        "v string, props string",
    )
    assert (
        dict(collect_sorted(unpack_props(json_df).filter("is_valid"), "v", "pin_tries"))
        == cases
    )


def test_timestamp_arithmetic_is_exact_and_ignores_dst(spark):
    timestamps = [
        datetime(1900, 1, 1, 0, 0, 0, 1),
        datetime(2024, 3, 10, 2, 45),
        datetime.max,
    ]
    ts_col = col("at")
    result_df = create_df(
        spark, [(ts,) for ts in timestamps], "at timestamp_ntz"
    ).select(times.epoch_micros(ts_col), times.truncate_to_hour("at"))
    assert collect_sorted(result_df) == [
        (
            (ts - times.EPOCH) // timedelta(microseconds=1),
            ts.replace(minute=0, second=0, microsecond=0),
        )
        for ts in timestamps
    ]


def test_id_numbers_are_normalized_to_ascii_digits_and_masked(spark):
    numbers_df = create_df(
        spark, list(enumerate(["00 12-345", "7", "0-00", "٣", None])), "n int, v string"
    )
    result_df = numbers_df.select(
        "n", text.normalize_id_digits("v"), text.mask_number("v", width=6)
    )
    assert collect_sorted(result_df) == [
        (0, "0012345", "**2345"),
        (1, "7", "*****7"),
        (2, None, "***000"),
        (3, None, None),
        (4, None, None),
    ]
