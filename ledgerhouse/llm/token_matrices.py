"""Pack documents into token id matrices for model training.

Texts are tokenised map-side and shuffled once, at two or four bytes per token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from pyspark.sql.pandas.types import from_arrow_schema
from tiktoken import Encoding

from ledgerhouse.llm.arrays import expand_ranges
from ledgerhouse.llm.best_fit import (
    GROUP_BYTES,
    pack_best_fit,
    texts_with_row_hash,
    group_for_packing,
)
from ledgerhouse.llm.texts import map_texts
from ledgerhouse.llm.tokens import encode

PIECES_SCHEMA = "pieces array<struct<token_offset: long, ids: binary>>"

MATRICES_SCHEMA = pa.schema(
    {
        "matrix_id": pa.int64(),
        "n_sequences": pa.int32(),
        "n_tokens": pa.int64(),
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
        "cu_seqlens": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "token_offsets": pa.list_(pa.int64()),
    }
)

# Rows are large, so use small row groups to limit reader and writer memory usage.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.enable.dictionary": "false",
}


def pack_token_matrices(
    docs: DataFrame,
    encoding: Encoding,
    sequence_length: int = 2048,
    matrix_rows: int = 16,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Pack all documents into sequences by best-fit decreasing; return one row per matrix.

    Each document gets a trailing end-of-text token. Only documents longer than ``sequence_length``
    are split, into full-length pieces and a remainder, with no truncation. A matrix holds up to
    ``matrix_rows`` sequences. A segment is one piece or a sequence's trailing padding. Columns:

    - ``matrix_id`` (unique and deterministic), ``n_sequences`` and ``n_tokens`` (excluding
      padding);
    - ``input_ids``, padded with end-of-text, and ``position_ids``, which restart at 0 for each
      segment: both serialised in ``.npy`` format and readable with `load_matrix`;
    - ``cu_seqlens``: cumulative segment lengths over the flattened matrix, starting at 0, as
      expected by variable-length attention kernels;
    - ``doc_ids`` and ``token_offsets``: the source of each segment; both null for padding.

    Null or empty text produces only the end-of-text token. Null ids are preserved, and duplicate
    rows are packed once per occurrence. Pieces of equal length are ordered by id. Extra columns
    are ignored, and empty input produces no matrices.
    """
    layout = _MatrixLayout(
        sequence_length, matrix_rows, encoding.eot_token, encoding.max_token_value
    )
    encoding_bc = docs.sparkSession.sparkContext.broadcast(encoding)

    def encode_and_split(texts: list[str]) -> Iterator[tuple]:
        return ((layout.pieces(encode(encoding_bc.value, text)),) for text in texts)

    tokenised = map_texts(texts_with_row_hash(docs), encode_and_split, PIECES_SCHEMA)
    pieces = tokenised.select("doc_id", "draw", inline("pieces"))
    groups = group_for_packing(pieces, docs, group_bytes)
    return groups.applyInArrow(
        lambda group: layout.pack(group), from_arrow_schema(MATRICES_SCHEMA)
    )


def write_token_matrices(matrices: DataFrame, path: str) -> DataFrame:
    """Write matrices to a new Parquet directory and return the written table.

    Spark commits the files, so task retries do not produce duplicates.
    """
    matrices.write.options(**PARQUET_OPTIONS).parquet(path)
    return matrices.sparkSession.read.schema(matrices.schema).parquet(path)


def load_matrix(value: bytes) -> np.ndarray:
    """Deserialise an ``input_ids`` or ``position_ids`` value into a NumPy array."""
    return np.load(BytesIO(value))


@dataclass(frozen=True)
class _MatrixLayout:
    length: int
    rows: int
    end_of_text: int
    highest_id: int

    def __post_init__(self) -> None:
        if min(self.length, self.rows) < 1:
            raise ValueError("a matrix needs at least one row and one column")

    @property
    def id_type(self) -> np.dtype:
        return np.dtype("<u2" if self.highest_id < 1 << 16 else "<u4")

    def pieces(self, tokens: np.ndarray) -> list[tuple[int, bytes]]:
        ids = np.append(tokens, self.end_of_text).astype(self.id_type)
        offsets = range(0, len(ids), self.length)
        return [
            (offset, ids[offset : offset + self.length].tobytes()) for offset in offsets
        ]

    def pack(self, group: pa.Table) -> pa.Table:
        sizes = pc.divide(pc.binary_length(group["ids"]), self.id_type.itemsize)
        tiebreakers = [
            (name, "ascending") for name in ("doc_id", "token_offset", "ids")
        ]
        group = group.append_column("size", sizes).sort_by(
            [("size", "descending"), *tiebreakers]
        )
        sequence_ids, starts = pack_best_fit(
            group["size"].to_pylist(), self.length, lambda _: self.length
        )

        order = np.lexsort((starts, sequence_ids))
        matrix_idx, row_idx = np.divmod(sequence_ids[order], self.rows)
        flat_offsets = row_idx * self.length + starts[order]
        bounds = np.searchsorted(matrix_idx, np.arange(matrix_idx[-1] + 2))
        base_id = group["group"][0].as_py() << 32
        matrices = [
            self._matrix(
                base_id + i, group.take(order[start:end]), flat_offsets[start:end]
            )
            for i, (start, end) in enumerate(pairwise(bounds))
        ]
        return pa.Table.from_pylist(matrices, MATRICES_SCHEMA)

    def _matrix(self, matrix_id: int, pieces: pa.Table, starts: np.ndarray) -> dict:
        """Build a matrix record from pieces and their start offsets in the flattened matrix."""
        ends = starts + pieces["size"].to_numpy()
        num_rows = starts[-1] // self.length + 1
        ids = np.full(num_rows * self.length, self.end_of_text, self.id_type)
        _, token_idx = expand_ranges(starts, ends)
        ids[token_idx] = np.frombuffer(
            b"".join(pieces["ids"].to_pylist()), self.id_type
        )

        bounds = np.unique([*starts, *ends, len(ids)])
        positions = np.arange(len(ids)) - np.repeat(bounds[:-1], np.diff(bounds))
        segment_to_piece = pc.index_in(pa.array(bounds[:-1]), pa.array(starts))
        return {
            "matrix_id": matrix_id,
            "n_sequences": num_rows,
            "n_tokens": len(token_idx),
            "input_ids": self._npy(ids),
            "position_ids": self._npy(
                positions.astype(np.min_scalar_type(self.length - 1))
            ),
            "cu_seqlens": bounds.tolist(),
            "doc_ids": pieces["doc_id"].take(segment_to_piece).to_pylist(),
            "token_offsets": pieces["token_offset"].take(segment_to_piece).to_pylist(),
        }

    def _npy(self, values: np.ndarray) -> bytes:
        buffer = BytesIO()
        np.save(buffer, values.reshape(-1, self.length))
        return buffer.getvalue()
