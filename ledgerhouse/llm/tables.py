"""Schemas and reader for the corpus input tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.schemas import LONG, TEXT, schema
from ledgerhouse.sources.inputs import Inputs, read_table

SCHEMAS = {
    "documents": schema(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG),
    "benchmark": schema(item_id=LONG, text=TEXT),
    "pages": schema(page_id=LONG, url=TEXT, html=TEXT),
}


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``input_dir``, validating it against its declared schema."""
    return read_table(spark, Inputs(spark, input_dir).path(name), SCHEMAS[name])
