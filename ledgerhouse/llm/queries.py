"""Predefined queries that run each operator on a full input table with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from ledgerhouse.llm.decontamination import find_contamination
from ledgerhouse.llm.language import identify_languages, train_language_model
from ledgerhouse.llm.license_templates import FAMILY_NAMES, TEMPLATES
from ledgerhouse.llm.licenses import scan_licenses
from ledgerhouse.llm.main_text import extract_main_text
from ledgerhouse.llm.packing import pack_sequences
from ledgerhouse.llm.quality import evaluate_quality
from ledgerhouse.llm.secret_scan import PATTERN_KINDS, scan_secrets
from ledgerhouse.llm.sharding import assign_shards, shard_of
from ledgerhouse.llm.simhash import near_duplicate_groups
from ledgerhouse.llm.tables import read_corpus_table
from ledgerhouse.llm.token_matrices import pack_token_matrices, write_token_matrices
from ledgerhouse.llm.tokens import load_encoding
from ledgerhouse.scratch import create_scratch_dir


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text counts, quality filter result and outlier signals."""
    return evaluate_quality(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect licenses per document. The ``base`` columns cover only major license family names."""
    family_indices = [TEMPLATES.index(template) for template in FAMILY_NAMES]
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(family_indices)
    )
    return scan_licenses(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        _array_size(base_matches).alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        _to_sorted_csv(base_matches["label"]).alias("base_labels"),
        _to_sorted_csv(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def token_matrices(
    spark: SparkSession, sf_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write all documents as packed token id matrices and return the stored matrices."""
    matrices = pack_token_matrices(
        read_corpus_table(spark, sf_dir, "documents"), load_encoding()
    )
    return write_token_matrices(
        matrices, f"{work_dir or create_scratch_dir(spark)}/token_matrices"
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans. Counts and digest cover the three `PATTERN_KINDS`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return scan_secrets(
        read_corpus_table(spark, sf_dir, "documents"), load_encoding()
    ).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id among its near duplicates."""
    groups = near_duplicate_groups(read_corpus_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's overlap with benchmark items and a digest of the matching item ids."""
    docs, items = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        _array_size(col("hit_words")).alias("n_hit"),
        _array_size(col("item_ids")).alias("n_items"),
        sha2(_to_sorted_csv(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (size("hit_words") > 0).alias("contaminated"),
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, sf_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_repeated_words",
    )


def sequence_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a plan for packing all documents into sequences of 512 to 8,192 tokens."""
    return pack_sequences(
        read_corpus_table(spark, sf_dir, "documents"), load_encoding()
    )


def shard_manifest(spark: SparkSession, sf_dir: str, n_shards: int = 40) -> DataFrame:
    """Return each document's size, checksum, shard and slot, and its shard if one were added."""
    content = coalesce("text", lit("")).cast("binary")
    entries = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 16).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = shard_of(col("doc_id"), n_shards + 1)
    return assign_shards(entries, n_shards).withColumn(
        "grown_shard", shard_after_resize
    )


def _array_size(values: Column) -> Column:
    return size(values).cast("long")


def _to_sorted_csv(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
