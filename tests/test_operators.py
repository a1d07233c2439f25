"""Tests that compare general-purpose operators with brute-force reference results."""

from datetime import date, datetime
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, ntile

from ledgerhouse.operators import ranking
from ledgerhouse.operators.graph import connected_components, subtree_totals
from ledgerhouse.operators.groups import apply_per_group
from ledgerhouse.operators.ranking import page, rank_in_groups, top_k_per_group
from ledgerhouse.operators.resample import resample
from ledgerhouse.operators.statistics import exact_quantiles
from tests.support import get_final_physical_plan, create_df, collect_sorted, settings


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = Random(0).sample(range(1000, 1400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 499)),
        (2, 1),
        (1, 2),
        (7, 7),
    ]
    expected = (
        {1: 1, 2: 1, 500: 100}
        | dict.fromkeys(range(100, 499), 100)
        | dict.fromkeys(chain, 1000)
    )
    components = connected_components(create_df(spark, edges, "node long, other long"))
    assert collect_sorted(components) == sorted(expected.items())


@pytest.mark.parametrize(
    "parents",
    [
        [None, *range(63)],
        [*range(1, 64), 0],
        [Random(node).choice([*range(64), None, 99]) for node in range(64)],
    ],
    ids=["chain", "loop", "tangle"],
)
def test_subtree_totals_match_brute_force_ancestor_traversal(spark, parents):
    expected = dict.fromkeys(range(len(parents)), 0)
    for start in expected:
        node, visited = start, set()
        while node in expected and node not in visited:
            visited.add(node)
            expected[node] += start + 1
            node = parents[node]
    rows = [(node, parent, node + 1) for node, parent in enumerate(parents)]
    totals = subtree_totals(
        create_df(spark, rows, "node long, parent long, v long"), ["v"]
    )
    assert collect_sorted(totals) == list(expected.items())


def test_exact_quantiles_match_numpy(spark, slicing):
    rng = Random(0)
    groups = {None: [rng.randrange(300) for _ in range(1000)], 1: [5], 2: [1, 2]}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    probabilities = {"lowest": 0, "third": 0.333, "median": 0.5, "highest": 1}
    df = create_df(spark, rows, "key long, v long")
    for key, *quantiles in exact_quantiles(df, ["key"], "v", probabilities).collect():
        assert list(map(float, quantiles)) == pytest.approx(
            np.quantile(groups[key], list(probabilities.values()))
        )


@pytest.mark.parametrize("tiles", [1, 3, 7])
def test_tiles_match_spark_ntile_for_every_group_size(spark, tiles):
    df = spark.range(300).selectExpr("id", "floor(sqrt(2 * id)) AS key", "id % 4 AS v")
    ranked_df = rank_in_groups(df, ["key"], [col("v")], "id", tiles)
    expected_df = df.select(
        "id", ntile(tiles).over(Window.partitionBy("key").orderBy("v", "id"))
    )
    assert collect_sorted(ranked_df, "id", "tile") == collect_sorted(expected_df)


def test_top_k_supports_ties_and_limits_rows_before_shuffle(spark):
    df = spark.range(20).selectExpr("id % 2 AS key", "id div 6 AS v")
    assert top_k_per_group(df, ["key"], [col("v")], 2, ties=True).count() == 6
    assert "2, Partial" in get_final_physical_plan(
        top_k_per_group(df, ["key"], [col("v")], 2)
    )


@pytest.mark.parametrize("gathered", [0, ranking.MAX_GATHERED_ROWS])
def test_pagination_has_no_overlaps_or_gaps(spark, monkeypatch, gathered):
    monkeypatch.setattr(ranking, "MAX_GATHERED_ROWS", gathered)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        pages = [
            collect_sorted(page(spark.range(7), [desc("id")], n, 3))
            for n in (1, 2, 3, 4)
        ]
    assert sum(pages, []) == [(position, 7 - position) for position in range(1, 8)]


def test_resampling_by_month(spark):
    df = create_df(
        spark,
        [(1, datetime(2024, 1, 31), 5), (1, datetime(2024, 4, 1), 7)],
        "key int, at timestamp_ntz, v int",
    )
    resampled_df = resample(
        df, ["key"], "at", "month", flows={"n": count("*")}, levels={"v": F.max("v")}
    )
    expected = [(1, 1, 5), (2, 0, 5), (3, 0, 5), (4, 1, 7)]
    assert collect_sorted(resampled_df) == [
        (1, date(2024, month, 1), n, v) for month, n, v in expected
    ]


def test_apply_per_group_runs_custom_function_on_skewed_groups(spark):
    df = spark.range(120_000).selectExpr(
        "if(id < 110000, 0, nullif(id % 4, 0)) AS key", "id"
    )

    def normalize_excess_over_p90(group):
        excess = col("id") - group.quantile(col("id"), 0.9)
        (max_excess,) = group.aggregate(F.max(excess))
        return {"share": excess / max_excess}

    result = apply_per_group(
        df, ["key"], normalize_excess_over_p90, "id int, share double"
    )
    grouped_ids = (
        df.toPandas().set_index("id", drop=False).groupby("key", dropna=False)["id"]
    )
    expected = grouped_ids.transform(
        lambda v: (v - v.quantile(0.9)) / (v.max() - v.quantile(0.9))
    )
    assert result.dtypes == [("id", "int"), ("share", "double")]
    assert np.allclose(
        result.toPandas().sort_values("id")["share"], expected.sort_index()
    )


def test_apply_per_group_preserves_bigint_precision_when_another_group_has_nulls(spark):
    df = create_df(spark, [(1, 2**53 + 1), (1, 2**53), (2, None)], "key long, v long")

    def compute_gap_to_max(group):
        return {"gap": group.aggregate(F.max("v"))[0] - col("v")}

    result = apply_per_group(df, ["key"], compute_gap_to_max, "v long, gap long")
    assert collect_sorted(result) == [(None, None), (2**53, 1), (2**53 + 1, 0)]
