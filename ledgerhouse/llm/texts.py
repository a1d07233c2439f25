"""Apply Python functions to text columns and build keys to join the results back to their rows."""

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerhouse import schemas

SLICE_BYTES = 2 << 20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def plain_words(text: str) -> list[bytes]:
    """Split text into words on non-alphanumeric ASCII characters, lowercasing only A-Z."""
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def map_texts(
    df: DataFrame,
    func: Callable[[list[str]], Iterable[tuple]],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Replace a text column with the columns of ``schema``, computed by ``func`` as one tuple
    per text.

    ``func`` receives about `SLICE_BYTES` of whole texts per call, regardless of Spark's batch
    size. Nulls are passed as empty strings, and invalid UTF-8 as replacement characters.
    """
    added_schema = StructType.fromDDL(schema)
    output_schema = StructType([*df.drop(column).schema, *added_schema]).toNullable()
    arrow_type = pa.struct(list(to_arrow_schema(added_schema)))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(
                batch, pc.binary_length(batch[column]), SLICE_BYTES
            ):
                computed = pa.array(list(func(chunk[column].to_pylist())), arrow_type)
                columns = [*chunk.drop_columns(column).columns, *computed.flatten()]
                yield pa.record_batch(columns, names=output_schema.names)

    valid_text = make_valid_utf8(coalesce(column, lit("")))
    return df.withColumn(column, valid_text).mapInArrow(process_batches, output_schema)


def slice_batch(
    batch: pa.RecordBatch, sizes: pa.Array, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks whose total ``sizes`` exceed ``limit`` by at most one row."""
    chunk_ids = np.cumsum(sizes.to_numpy(), dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def texts_with_key(docs: DataFrame) -> DataFrame:
    """Return ``text`` and a composite ``key`` whose text hash disambiguates ``key.doc_id``."""
    return docs.select(_document_key(docs), "text")


def rows_with_key(docs: DataFrame) -> DataFrame:
    """Return the `texts_with_key` ``key`` and the full ``row``, nested to avoid name collisions."""
    return docs.select(_document_key(docs), struct("*").alias("row"))


def _document_key(docs: DataFrame) -> Column:
    # Match the key's persisted type so that joins avoid a cast and the extra shuffle it causes.
    key_schema = schemas.schema(
        doc_id=docs.schema["doc_id"].dataType, text_hash=schemas.LONG
    )
    return struct("doc_id", xxhash64("text")).cast(key_schema).alias("key")
