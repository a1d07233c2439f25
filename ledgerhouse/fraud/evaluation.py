"""Fraud rule evaluation: alert volume, and precision and recall against analyst reviews."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from ledgerhouse.fraud.report import unpivot_rule_flags
from ledgerhouse.fraud.rules import RULE_NAMES, HistoryRule, with_history
from ledgerhouse.functions.money import ratio, total
from ledgerhouse.functions.txns import has
from ledgerhouse.operators.dedup import dedup_latest
from ledgerhouse.operators.windows import SlicedWindow

ANY_RULE = "all"


def verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_fraud`` label for each reviewed transaction."""
    labeled_reviews = reviews.filter(has("is_fraud"))
    latest_reviews = dedup_latest(
        labeled_reviews, ["txn_id"], ["reviewed_at", "review_id"]
    )
    return latest_reviews.select("txn_id", "is_fraud")


def fraud_summary(flagged: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate flags, distinct accounts and amount per group, for each rule and across all rules.

    ``flagged`` comes from `FraudScreen.flagged`, so the total counts each transaction once.
    """
    hits = unpivot_rule_flags(
        flagged.withColumn(ANY_RULE, lit(True)), [*RULE_NAMES, ANY_RULE]
    )
    return _aggregate_alerts(hits, [*group_cols, "rule"])


def threshold_sweep(
    txns: DataFrame,
    settings: Mapping[HistoryRule, int],
    window: SlicedWindow | None = None,
) -> DataFrame:
    """Compute the alert volume of each rule variant in one pass, labeled with its ``setting``.

    `LocationJump` variants require ``txns`` to have a ``city`` column.
    """
    labels = [
        struct(lit(rule.name).alias("rule"), lit(setting).alias("setting"))
        for rule, setting in settings.items()
    ]
    hit_labels = array(
        *(when(rule.is_hit(), label) for rule, label in zip(settings, labels))
    )
    hits = (
        with_history(txns, settings, window)
        .select("account_id", "amount", inline(hit_labels))
        .filter(has("rule"))
    )
    all_variants = txns.sparkSession.range(1).select(inline(array(*labels)))
    padded_hits = hits.unionByName(all_variants, allowMissingColumns=True)
    return _aggregate_alerts(padded_hits, ["rule", "setting"])


def rule_precision(flagged: DataFrame, fraud_labels: DataFrame) -> DataFrame:
    """Compute precision and recall, per rule and overall, against the labels from `verdicts`."""
    is_fraud = col("is_fraud")
    rule_names = [*RULE_NAMES, ANY_RULE]
    count_exprs = [
        struct(
            count_if(name).alias("flagged"),
            count_if(col(name) & is_fraud.isNotNull()).alias("reviewed"),
            count_if(col(name) & is_fraud).alias("confirmed"),
        ).alias(name)
        for name in rule_names
    ]
    return (
        flagged.withColumn(ANY_RULE, lit(True))
        .join(fraud_labels, "txn_id", "full")
        .agg(count_if(is_fraud).alias("frauds"), *count_exprs)
        .unpivot("frauds", rule_names, "rule", "tally")
        .select(
            "rule",
            "tally.*",
            ratio(col("tally.confirmed"), col("tally.reviewed")).alias(
                "precision_rate"
            ),
            ratio(col("tally.confirmed"), col("frauds")).alias("recall_rate"),
        )
    )


def _aggregate_alerts(hits: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return hits.groupBy(*group_cols).agg(
        count("account_id").alias("flags"),
        count_distinct("account_id").alias("accounts"),
        total().alias("amount"),
    )
