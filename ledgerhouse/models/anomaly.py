"""Unsupervised anomaly scoring for transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lit,
    log,
    stddev_samp,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerhouse.functions.money import ratio
from ledgerhouse.functions.txns import has
from ledgerhouse.models.traits import TRANSACTION_FEATURES
from ledgerhouse.operators.groups import GroupContext
from ledgerhouse.operators.joins import join_nullable_key, join_lookup_null_safe
from ledgerhouse.scratch import checkpoint_to_parquet

AMOUNT_SCORES_SCHEMA = "txn_id long, account_id long, amount decimal(18,2), z_score double, robust_score double"


def score_anomalies(features: DataFrame) -> DataFrame:
    """Score each transaction by how rare its feature values are within its transaction type.

    Uses the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012): the sum over
    features of log(count of the most common value / count of this value). Null features contribute
    nothing. Histograms have one bin per distinct value. They are checkpointed before joining, so
    Spark broadcasts them only when their measured size is small enough.
    """
    feature_cols = [name for name in TRANSACTION_FEATURES if name != "txn_type"]
    bin_exprs = {
        name: when(has(name), xxhash64(lit(name), "txn_type", name))
        for name in feature_cols
    }
    binned = checkpoint_to_parquet(features.withColumns(bin_exprs)).unpivot(
        ["txn_id", "account_id", "txn_type"], feature_cols, "trait", "bar"
    )
    group_cols = ["trait", "txn_type"]
    counts = checkpoint_to_parquet(
        binned.filter(has("bar")).groupBy(*group_cols, "bar").count()
    )
    max_counts = counts.groupBy(*group_cols).agg(F.max("count").alias("peak"))
    rarity = log(col("peak") / col("count")).alias("rarity")
    bin_scores = checkpoint_to_parquet(
        join_lookup_null_safe(counts, max_counts, group_cols).select("bar", rarity)
    )
    return (
        join_nullable_key(binned, bin_scores, "bar")
        .groupBy("txn_id", "account_id")
        .agg(zeroifnull(F.sum("rarity")).alias("score"))
    )


def score_amounts(account: GroupContext) -> dict[str, Column]:
    """Return the z-score and robust (median/MAD) score of each ``amount`` within its account."""
    # Subtract the median in decimal arithmetic to avoid losing precision on very large amounts.
    deviation = col("amount") - account.quantile(col("amount"), 0.5)
    mean, stddev = account.aggregate(
        avg(deviation.cast("double")), stddev_samp(deviation)
    )
    return {
        "z_score": ratio(deviation - mean, stddev),
        "robust_score": ratio(deviation, account.quantile(F.abs(deviation), 0.5)),
    }
