"""Tests that sketches and samples stay within their documented error bounds."""

from math import ceil, sqrt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, length

from ledgerhouse.operators.sampling import stratified_sample
from ledgerhouse.operators.sketches import (
    build_daily_sketches,
    find_heavy_hitters,
    estimate_trailing_distinct,
)
from ledgerhouse.plans import estimates
from ledgerhouse.plans.shared_sql import TXNS
from tests.support import collect_sorted, run_sql


@pytest.fixture(params=["small_dir", "awkward_dir"])
def input_dir(request):
    return request.getfixturevalue(request.param)


def test_active_account_estimates_are_within_five_percent(spark, input_dir):
    sql = """
    WITH visits AS (
        SELECT DISTINCT region, txn_ts::DATE AS d, account_id FROM bank_txns JOIN terminals
        USING (terminal_id) WHERE account_id IS NOT NULL AND region IS NOT NULL
    )
    SELECT * FROM result FULL JOIN (
        SELECT region, txn_date, count(*) FILTER (d = txn_date) AS on_day,
               count(DISTINCT account_id) AS in_span
        FROM (SELECT DISTINCT region, d AS txn_date FROM visits) JOIN visits USING (region)
        WHERE txn_date - d BETWEEN 0 AND 29 GROUP BY ALL
    ) USING (region, txn_date)
    """
    result_df = estimates.approx_active_accounts(spark, input_dir)
    columns = run_sql(input_dir, sql, result=result_df).to_pydict()
    assert columns["accounts_1d"] == pytest.approx(columns["on_day"], rel=0.05, abs=2)
    assert columns["accounts_30d"] == pytest.approx(columns["in_span"], rel=0.05, abs=2)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    visits_df = spark.range(600_000).selectExpr(
        "date_add(DATE '2024-01-01', int(id % 3)) AS day", "id div 2 AS member"
    )
    sketches_df = build_daily_sketches(visits_df, [], "day", "member")
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 20_000
    trailing_counts = [
        row[2]
        for row in collect_sorted(
            estimate_trailing_distinct(sketches_df, [], "day", days=2)
        )
    ]
    assert trailing_counts == pytest.approx([200_000, 300_000, 300_000], rel=0.05)


def test_percentiles_are_observed_amounts_within_rank_tolerance(spark, input_dir):
    sql = f"""
    SELECT pct, txns, count(*) AS n, count(*) FILTER (t.amount < r.amount) AS below,
           count(*) FILTER (t.amount <= r.amount) AS through
    FROM (FROM ({TXNS}) WHERE status = 'APPROVED' AND amount IS NOT NULL) t
    FULL JOIN result r ON r.month = t.month AND r.txn_type IS NOT DISTINCT FROM t.txn_type
    GROUP BY t.month, t.txn_type, pct, txns
    """
    result_df = estimates.approx_amount_quantiles(spark, input_dir)
    for row in run_sql(input_dir, sql, result=result_df).to_pylist():
        target_rank = row["pct"] / 100 * row["n"]
        tolerance = 0.002 * row["n"] + 1
        assert row["txns"] == row["n"]
        assert row["below"] < row["through"]
        assert row["below"] - tolerance <= target_rank <= row["through"] + tolerance


def test_heavy_hitter_estimates_are_within_error_bounds(spark, input_dir):
    sql = """
    SELECT n / total AS share, approx_rows / total AS estimate FROM result FULL JOIN (
        SELECT dimension, member_id, count(*) AS n, (SELECT count(*) FROM bank_txns) AS total
        FROM (UNPIVOT bank_txns ON account_id AS account, terminal_id AS terminal
              INTO NAME dimension VALUE member_id)
        GROUP BY dimension, member_id
    ) USING (dimension, member_id)
    """
    result_df = estimates.approx_heavy_hitters(spark, input_dir)
    for row in run_sql(input_dir, sql, result=result_df).to_pylist():
        if row["estimate"] is None:
            assert row["share"] < 0.005
        else:
            assert row["share"] >= 0.0025
            assert row["estimate"] == pytest.approx(row["share"], abs=0.0025)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 401 = 1 THEN -2 WHEN id % 3 > 0 THEN id END AS v"
    result_df = find_heavy_hitters(
        spark.range(1_000_000).selectExpr(value_expr), {"v": "v"}, share=0.005
    )
    assert collect_sorted(result_df, "member_id", "approx_rows") == [
        (-1, pytest.approx(5_000, abs=500))
    ]


def test_audit_sample_has_exact_sizes_and_is_unbiased(spark, input_dir):
    sql = f"""
    SELECT count(*) AS n, max(stratum_size) AS size, count(r.txn_id) AS drawn,
           count(r.txn_id) FILTER (by_id < 0.5) AS early,
           count(r.txn_id) FILTER (by_amount < 0.5) AS small
    FROM (
        SELECT *, percent_rank() OVER (w ORDER BY txn_id) AS by_id,
               percent_rank() OVER (w ORDER BY amount NULLS FIRST, txn_id) AS by_amount
        FROM ({TXNS}) WINDOW w AS (PARTITION BY month, txn_type)
    ) t LEFT JOIN result r USING (txn_id) GROUP BY t.month, t.txn_type
    """
    strata = run_sql(
        input_dir, sql, result=estimates.audit_sample(spark, input_dir)
    ).to_pydict()
    assert strata["size"] == strata["n"]
    assert strata["drawn"] == [ceil(n / 100) for n in strata["n"]]
    approx_half = pytest.approx(
        sum(strata["drawn"]) / 2, abs=2 * sqrt(sum(strata["drawn"]))
    )
    assert (sum(strata["early"]), sum(strata["small"])) == (approx_half, approx_half)


def test_stratified_sample_sizes_are_exact_with_many_strata(spark, slicing):
    population_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 700) AS stratum"
    )
    sample_counts_df = (
        stratified_sample(population_df, ["stratum"], "id", 10, seed=0)
        .groupBy("stratum")
        .count()
    )
    stratum_sizes = collect_sorted(population_df.groupBy("stratum").count())
    assert collect_sorted(sample_counts_df) == [
        (stratum, ceil(size / 10)) for stratum, size in stratum_sizes
    ]


def test_sample_depends_on_seed_but_not_partitioning_or_row_order(spark):
    population_df = spark.range(5_000).selectExpr("id", "nullif(id % 3, 0) AS stratum")

    def collect_sample(df, seed):
        return collect_sorted(stratified_sample(df, ["stratum"], "id", 10, seed))

    assert collect_sample(population_df, 1) == collect_sample(
        population_df.repartition(5).sortWithinPartitions(desc("id")), 1
    )
    assert collect_sample(population_df, 1) != collect_sample(population_df, 2)
