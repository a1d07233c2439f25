"""Cluster accounts into peer groups by transaction behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log

from ledgerhouse.functions.money import ratio
from ledgerhouse.functions.times import is_night
from ledgerhouse.functions.txns import has, is_approved, is_type
from ledgerhouse.parallel import run_concurrently
from ledgerhouse.scratch import checkpoint_to_parquet

FEATURES = ["log_txns", "log_mean", "cash_share", "transfer_share", "night_share"]


def build_usage_profiles(txns: DataFrame, min_txns: int = 10) -> DataFrame:
    """Compute `FEATURES` for accounts with at least ``min_txns`` approved, positive transactions."""
    txn_count = count("*")
    return (
        txns.filter(is_approved() & (col("amount") > 0) & has("account_id"))
        .groupBy("account_id")
        .agg(
            txn_count.alias("txns"),
            log(txn_count).alias("log_txns"),
            log(ratio(F.sum("amount"), txn_count)).alias("log_mean"),
            (count_if(is_type("WITHDRAWAL")) / txn_count).alias("cash_share"),
            (count_if(is_type("TRANSFER")) / txn_count).alias("transfer_share"),
            (count_if(is_night("txn_ts")) / txn_count).alias("night_share"),
        )
        .filter(col("txns") >= min_txns)
        .drop("txns")
    )


def cluster_accounts(
    profiles: DataFrame, num_clusters: int = 5, restarts: int = 4
) -> DataFrame:
    """Assign each account a ``cluster`` using k-means on features scaled to unit variance.

    K-means can converge to a poor local optimum, so the best of several seeded runs is used.
    """
    profiles = checkpoint_to_parquet(profiles)
    num_clusters = min(num_clusters, profiles.select(*FEATURES).distinct().count())
    if num_clusters < 2:
        return profiles.withColumn("cluster", lit(0))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(profiles)
    scaled = (
        StandardScaler(inputCol="raw", outputCol="features")
        .fit(assembled)
        .transform(assembled)
    )
    estimators = [
        KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=5e-3, predictionCol="cluster"
        )
        for seed in range(restarts)
    ]
    models = run_concurrently(
        profiles.sparkSession, *(partial(kmeans.fit, scaled) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(*profiles.columns, "cluster")
