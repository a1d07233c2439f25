"""A consolidated fact table for both card systems, and cross-system fraud detection.

The systems assign transaction ids independently, so ``source`` and ``txn_id`` form a fact's
composite key. Account and terminal ids are shared by both systems.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, count, every, lit, pmod, when
from pyspark.sql.types import StructType

from ledgerhouse.fraud.report import (
    FraudScreen,
    apply_history_rules,
    unpivot_rule_flags,
)
from ledgerhouse.fraud.rules import INVALID_ACCOUNT, RULE_NAMES
from ledgerhouse.operators.cleanse import split_rejects
from ledgerhouse.operators.dedup import dedup_latest
from ledgerhouse.operators.snapshots import snapshot_diff
from ledgerhouse.parallel import run_concurrently
from ledgerhouse.schemas import DATE, LONG, TEXT, schema
from ledgerhouse.scratch import checkpoint_to_parquet, scratch_scope
from ledgerhouse.sources.extracts import cleanse_lines
from ledgerhouse.sources.tables import DayTable, write_snapshot
from ledgerhouse.warehouse.extract_load import LINE_ORDER
from ledgerhouse.warehouse.facts import FACTS, with_txn_date
from ledgerhouse.warehouse.star import stage_deliveries

# This order breaks ties between transactions with the same timestamp and id.
SOURCES = EXTRACT, FEED = "extract", "feed"

# Lineage columns: ``received_at`` for feed rows, file and line number for extract rows.
CARD_FACTS = schema(
    *schema(source=TEXT), *FACTS, file_date=DATE, file_name=TEXT, line_no=LONG
)
CARD_REJECTS = schema(*CARD_FACTS, raw_line=TEXT, reasons=TEXT)

_ROW_KEY = ["txn_date", "source", "txn_id"]


class CardSystems:
    """Fact and quarantine tables for both card systems, which may be loaded in any order."""

    def __init__(self, spark: SparkSession, warehouse_dir: str) -> None:
        self.spark = spark
        path = f"{warehouse_dir}/fact_card_transaction"
        self.facts = DayTable(spark, path, CARD_FACTS, sort_by=["source", "txn_id"])
        self._quarantine = f"{warehouse_dir}/card_rejects"

    def load_feed(self, deliveries: DataFrame) -> None:
        """Replace the feed facts with the latest delivery of each transaction."""
        with scratch_scope():
            self._store(FEED, *split_rejects(stage_deliveries(deliveries)))

    def load_extracts(self, lines: DataFrame) -> None:
        """Replace the extract facts with the latest valid line of each transaction."""
        with scratch_scope():
            valid, rejected = split_rejects(checkpoint_to_parquet(cleanse_lines(lines)))
            self._store(
                EXTRACT,
                with_txn_date(dedup_latest(valid, ["txn_id"], LINE_ORDER)),
                rejected,
            )

    def rejected(self) -> DataFrame:
        """Return the quarantined rows with their source and rejection reasons."""
        return self.spark.read.schema(CARD_REJECTS).parquet(self._quarantine)

    def _store(self, source: str, facts: DataFrame, rejected: DataFrame) -> None:
        """Replace one source's rows, rewriting only the fact partitions that changed."""

        def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
            return df.withColumn("source", lit(source)).to(target_schema)

        write_snapshot(
            conform_to_schema(rejected, CARD_REJECTS),
            self._quarantine,
            "source",
            source,
        )
        self.facts.recover()
        existing = self.facts.read().filter(col("source") == source)
        incoming = conform_to_schema(facts, CARD_FACTS)
        if existing.isEmpty():
            self.facts.append(incoming)
        else:
            self.facts.apply(
                checkpoint_to_parquet(snapshot_diff(existing, incoming, _ROW_KEY)),
                _ROW_KEY,
            )


def cross_system_hits(facts: DataFrame, screen: FraudScreen) -> DataFrame:
    """Return each fact's rule hits from screening the sources combined and separately.

    ``found`` is ``together`` (combined only), ``alone`` (within its own source only) or ``both``.
    """
    # Encode ``(txn_id, source)`` as one order-preserving id so the rules can run across systems.
    source_index = array_position(lit(list(SOURCES)), col("source")) - 1
    txns = facts.withColumn(
        "txn_id", col("txn_id").cast("decimal(19,0)") * len(SOURCES) + source_index
    )

    def get_combined_hits() -> DataFrame:
        return unpivot_rule_flags(screen.flagged(txns), RULE_NAMES).withColumn(
            "alone", lit(False)
        )

    def get_source_hits(source: str) -> DataFrame:
        source_txns = txns.filter(col("source") == source)
        flags = apply_history_rules(source_txns, screen.terminals, screen.thresholds)
        hits = unpivot_rule_flags(
            flags, (rule.name for rule in screen.thresholds.rules)
        )
        return hits.withColumn("alone", lit(True))

    hit_dfs = run_concurrently(
        facts.sparkSession,
        get_combined_hits,
        *(partial(get_source_hits, s) for s in SOURCES),
    )
    # Whether an account is valid does not depend on any other transaction.
    found_in_both = (col("rule") == INVALID_ACCOUNT) | (count("*") > 1)
    found = (
        when(found_in_both, "both").when(every("alone"), "alone").otherwise("together")
    )
    source_index = pmod("txn_id", lit(len(SOURCES))).cast("int")
    return (
        reduce(DataFrame.unionByName, hit_dfs)
        .groupBy("txn_id", "rule", "txn_ts", "account_id", "amount")
        .agg(found.alias("found"))
        .withColumn("source", lit(list(SOURCES))[source_index])
        .withColumn(
            "txn_id", ((col("txn_id") - source_index) / len(SOURCES)).cast(LONG)
        )
        .select("source", "txn_id", "rule", "found", "txn_ts", "account_id", "amount")
    )
