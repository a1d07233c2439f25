"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve their input columns, including extra ones. Edge cases (null, empty or
very long texts, null or duplicate ids, ties, empty tables) behave as each operator documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ledgerhouse.llm.decontamination import drop_contaminated
from ledgerhouse.llm.packing import pack_sequences
from ledgerhouse.llm.quality import drop_low_quality
from ledgerhouse.llm.secret_scan import redact_secrets
from ledgerhouse.llm.simhash import drop_near_duplicates
from ledgerhouse.llm.tables import read_corpus_table
from ledgerhouse.llm.tokens import load_encoding
from ledgerhouse.scratch import create_scratch_dir, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty, short or repetitive documents, and outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``, without dropping any documents."""
    redacted = redact_secrets(docs, load_encoding())
    return redacted.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return pack_sequences(docs, load_encoding())


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each output is written as Parquet to a new directory named after the stage, under ``output_dir``
    or in the session's shared scratch space, and read back, so losing an executor only reruns tasks
    of the current stage. The plan's token offsets refer to the texts in ``secret_scans``.
    """
    base_dir = output_dir or create_scratch_dir(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
