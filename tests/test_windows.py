"""Tests that sliced windows match brute force for any boundaries and split hot keys evenly."""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, spark_partition_id

from ledgerhouse.operators import measures as m
from ledgerhouse.operators.slicing import MIN_HOT_ROWS_SETTING, as_number, key_hash
from ledgerhouse.operators.windows import SlicedWindow
from tests.support import get_final_physical_plan, create_df, collect_sorted, settings

SPAN = timedelta(hours=3)
INPUT_SCHEMA = "key long, at timestamp_ntz, id long, value long"


def build_all_measures():
    return {
        "lag_1": m.Lag("value"),
        "lag_3": m.Lag("value", 3),
        "lead": m.Lead("value"),
        "third": m.NthValue("value", 3),
        "final": m.LastValue("value"),
        "last_seen": m.ForwardFill("value", include_current=False),
        "next_seen": m.BackwardFill("value"),
        "highest": m.RunningMax("value"),
        "running": m.RunningSum("value"),
        "total": m.PartitionSum("value"),
        "before_now": m.TrailingSum("value", SPAN),
        "up_to_now": m.TrailingSum("value", SPAN, include_now=True),
    }


def compute_measures_brute_force(rows):
    for key in {row[0] for row in rows}:
        group = sorted((row for row in rows if row[0] == key), key=lambda row: row[1:3])
        values = dict(enumerate(row[3] for row in group))
        non_null = {
            index: value for index, value in values.items() if value is not None
        }
        for index, (_, current_ts, row_id, _) in enumerate(group):
            running_values = [value for i, value in non_null.items() if i <= index]
            yield (
                row_id,
                values.get(index - 1),
                values.get(index - 3),
                values.get(index + 1),
                values.get(2),
                values[len(group) - 1],
                non_null.get(max((i for i in non_null if i < index), default=None)),
                non_null.get(min((i for i in non_null if i >= index), default=None)),
                max(running_values, default=None),
                sum(running_values),
                sum(non_null.values()),
                sum(
                    value or 0
                    for _, ts, _, value in group
                    if current_ts - SPAN <= ts < current_ts
                ),
                sum(
                    value or 0
                    for _, ts, _, value in group
                    if current_ts - SPAN <= ts <= current_ts
                ),
            )


def make_window_with_boundaries(df, keys, order_cols):
    """Return a sliced window with a slice boundary at every row of `df`."""
    boundaries = df.select(
        key_hash(keys), *(as_number(df, name) for name in order_cols)
    ).collect()
    return SlicedWindow(tuple(keys), tuple(order_cols), tuple(map(tuple, boundaries)))


@pytest.mark.parametrize("share_of_rows_cut_at", [0, 0.1, 1])
@given(seed=st.integers(0, 10**6))
def test_measures_match_brute_force_for_any_slice_boundaries(
    spark, share_of_rows_cut_at, seed
):
    rng = Random(seed)
    rows = [
        (
            rng.choice([None, 1, 1, 1, 2, 10 + row_id // 2]),
            datetime(2024, 3, 10)
            + timedelta(hours=rng.randrange(12), microseconds=rng.randrange(2)),
            row_id,
            rng.choice([None, None, -5, 0, 1, 7, 100]),
        )
        for row_id in rng.sample(range(-60, 60), 120)
    ]
    boundaries_df = create_df(
        spark, rng.sample(rows, int(share_of_rows_cut_at * len(rows))), INPUT_SCHEMA
    )
    result = make_window_with_boundaries(boundaries_df, ["key"], ["at", "id"]).apply(
        create_df(spark, rows, INPUT_SCHEMA), **build_all_measures()
    )
    assert collect_sorted(result, "id", *build_all_measures()) == sorted(
        compute_measures_brute_force(rows)
    )


def test_order_is_preserved_when_sort_keys_round_to_same_double(spark):
    rows = [
        (1, Decimal("9999999999999999.00") + Decimal(n) / 100, -n) for n in range(30)
    ]
    df = create_df(spark, rows, "key long, amount decimal(18,2), id long")
    numbered_df = make_window_with_boundaries(df, ["key"], ["amount", "id"]).apply(
        df, place=m.RunningSum(lit(1))
    )
    assert collect_sorted(numbered_df, "place", "id") == [
        (n + 1, -n) for n in range(30)
    ]


@pytest.mark.parametrize(
    "seconds",
    ["id * 10", "0", "if(id < 100, id * 100000, id % 60)"],
    ids=["even", "instant", "burst"],
)
def test_hot_key_is_split_across_partitions(spark, slicing, seconds):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key",
        f"TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, {seconds}) AS at",
        "id",
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        window = SlicedWindow.fit(df, ["key"], ["at", "id"])
        result = window.apply(df, recent=m.TrailingSum("id", SPAN), before=m.Lag("id"))
        partition_stats = result.groupBy(spark_partition_id()).agg(
            count_if(col("key") == -1).alias("hot"), F.max("recent"), F.max("before")
        )
        hot_row_counts = [row.hot for row in partition_stats.collect()]
    assert sum(hot_row_counts) == 20_000
    assert max(hot_row_counts) < 3_000


def test_sliced_window_matches_unsliced_with_many_boundaries(spark):
    df = spark.range(40_000).selectExpr(
        "id % 3 * (id % 7) AS key", "id div 5 AS at", "id"
    )
    with settings(
        spark, {"spark.sql.shuffle.partitions": "100", MIN_HOT_ROWS_SETTING: "1"}
    ):
        window = SlicedWindow.fit(df, ["key"], ["at", "id"])
    assert len(window.cuts) > 5_000
    unsliced_window = SlicedWindow(window.keys, window.order)
    sliced_df, unsliced_df = (
        w.apply(df, running=m.RunningSum("id")) for w in (window, unsliced_window)
    )
    assert sliced_df.exceptAll(unsliced_df).isEmpty()


def test_window_without_hot_keys_uses_single_shuffle(spark, slicing):
    df = spark.range(5_000).selectExpr("id % 500 AS key", "id")
    window = SlicedWindow.fit(df, ["key"], ["id"])
    plan = get_final_physical_plan(
        window.apply(df, before=m.Lag("id"), running=m.RunningSum("id"))
    )
    assert not window.cuts
    assert plan.count("Exchange ") == 1


def test_trailing_sum_requires_positive_span(spark):
    with pytest.raises(ValueError, match="positive"):
        m.TrailingSum("value", timedelta(0))
