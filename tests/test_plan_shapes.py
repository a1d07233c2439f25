"""Tests that physical plans scale to large, skewed inputs."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    xxhash64,
)

from ledgerhouse.operators.increments import Batch
from ledgerhouse.operators.joins import (
    join_nullable_key,
    join_lookup,
    join_lookup_null_safe,
)
from ledgerhouse.operators.measures import Lag
from ledgerhouse.operators.windows import SlicedWindow
from ledgerhouse.plans import relational
from ledgerhouse.plans.catalog import QUERIES
from ledgerhouse.sources.inputs import Inputs
from tests.support import get_final_physical_plan, settings

# Makes a small join behave like one that is too large to broadcast.
LARGE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|Python|Window.*\n.*Sort.*\n.*SinglePartition"
)


@pytest.mark.parametrize(
    "name",
    [
        "fraud_report",
        "scd2_merge",
        "load_fact",
        "daily_balance",
        "compromised_terminals",
    ],
)
def test_plans_avoid_cross_joins_single_partition_windows_and_python_udfs(
    spark, awkward_dir, slicing, monkeypatch, name
):
    write_plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        write_plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    QUERIES[name](spark, awkward_dir).write.format("noop").mode("overwrite").save()
    assert len(write_plans) > 1
    assert UNSCALABLE_PLAN_PATTERN.findall("\n".join(write_plans)) == []


def test_equi_joins_reuse_one_scan_for_deduplicated_transactions(spark, tiny_dir):
    plan = get_final_physical_plan(relational.equi_joins(spark, tiny_dir))
    assert len(re.findall(r"FileScan parquet \[txn_id", plan)) == 1


def test_lookup_joins_allow_aqe_skew_join_optimization(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 999) AS key", "rand(1) AS v"
    )
    lookup_df = spark.range(2_000).groupBy((col("id") % 999).alias("key")).count()
    with settings(spark, LARGE_JOIN_CONF):
        assert "skew=true" in get_final_physical_plan(
            join_lookup(skewed_df, lookup_df, "key").agg(F.max("v"), F.max("count"))
        )
        aggregated_df = (
            join_lookup_null_safe(skewed_df, lookup_df, ["key"])
            .groupBy("key")
            .max("v", "count")
        )
        assert "skew=true" in get_final_physical_plan(aggregated_df)


def test_null_join_keys_are_spread_across_partitions_and_never_match(spark):
    df = spark.range(4000).selectExpr("id AS txn_id", "if(id < 1000, id, NULL) AS key")
    lookup_df = df.select(
        coalesce("key", xxhash64("txn_id")).alias("key"), lit(1).alias("v")
    )
    with settings(spark, LARGE_JOIN_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_nullable_key(df, lookup_df, "key").withColumn(
            "task", spark_partition_id()
        )
        partition_stats = joined_df.groupBy("task").agg(
            count("*").alias("n"), count("v").alias("found")
        )
        max_partition_rows, match_count = partition_stats.agg(
            F.max("n"), F.sum("found")
        ).first()
    assert max_partition_rows < 200
    assert match_count == 1000


def test_sliced_window_materializes_only_hot_key_rows(spark, slicing):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    result = SlicedWindow.fit(df, ["key"], ["id"]).apply(df, previous=Lag("id"))
    assert spark.read.parquet(*result.inputFiles()).count() == 1000
    assert result.agg(count("*"), count("previous")).first() == (3000, 999)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_physical_plan(relational.project_filter(spark, tiny_dir))
        batch_df = Batch(2, datetime(2024, 2, 1)).of(Inputs(spark, tiny_dir).bank_txns)
        assert "GreaterThan(received_at,2024-02-01T00:00)" in get_final_physical_plan(
            batch_df
        )
    assert "EqualTo(status,APPROVED)" in plan
    assert "payee_id" not in plan
