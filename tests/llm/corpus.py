"""Helpers for building and querying small synthetic test corpora."""

from collections.abc import Iterable, Sequence
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerhouse.llm.tables import SCHEMAS
from tests.support import create_df

SYLLABLES = "an be co di el fa gu hi jo ka lu me no pi ra se ti um vo we".split()

# Column names the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "row key group words counts signals kept fingerprint leader spans hash span rank draw section "
    "count item_id token_offset n_tokens n_words host page blocks lot size"
).split()


def random_text(
    seed: int,
    num_words: int = 60,
    syllables: Sequence[str] = SYLLABLES,
    longest: int = 4,
) -> str:
    """Generate seeded random text with at most ``longest`` syllables per word."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, longest)))
        for _ in range(num_words)
    )
    return " ".join(words)


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering null, empty, blank and long texts, null and shared IDs, and duplicates."""
    texts = [
        None,
        "",
        " \t\r\n",
        "\x00",
        "naïve 😀 İ ß x",
        random_text(90_000, 30_000),
        "z" * 40_000,
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_row_id = first_id + len(texts)
    shared_id = first_id + len(texts) + 1
    return [
        *rows,
        *[(duplicate_row_id, random_text(90_001))] * 2,
        (shared_id, random_text(90_002)),
        (shared_id, random_text(90_003)),
        (None, random_text(90_004)),
        (None, None),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create documents from full or partial ``(doc_id, text, lang, source)``, plus clashing columns."""
    return with_clashing_columns(
        create_df(spark, list(rows), SCHEMAS["documents"]).repartition(3)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in `CLASHING_NAMES`."""
    return df.withColumns({name: lit(f"my {name}") for name in CLASHING_NAMES})


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first, matching the order of `collect_sorted`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def query_corpus(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query on the corpus tables in ``data_dir`` and return the sorted rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return sort_rows(connection.sql(sql).fetchall())
