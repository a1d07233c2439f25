"""Best-fit packing into sequences of several allowed lengths.

Implements adapted best-fit decreasing for bins of variable size and cost (Crainic, Perboli, Rei and
Tadei, 2011). Only token counts are shuffled; the result is a placement plan for document pieces.
"""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence
from tiktoken import Encoding

from ledgerhouse.llm.best_fit import (
    GROUP_BYTES,
    pack_best_fit,
    texts_with_row_hash,
    group_for_packing,
)
from ledgerhouse.llm.texts import map_texts
from ledgerhouse.llm.tokens import encode

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)

PLAN_SCHEMA = (
    "doc_id long, token_offset long, n_tokens long, "
    "sequence_id long, sequence_length long, position long"
)


def training_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: int = 128,
    attention_parity: int = 24_576,
) -> dict[int, float]:
    """Return the training cost, in tokens, of one sequence of each length.

    The cost is the token count plus a fixed ``overhead`` and a quadratic attention term, which
    equals the linear term at length ``attention_parity``.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_sequences(
    docs: DataFrame,
    encoding: Encoding,
    costs: Mapping[int, float] | None = None,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Build a packing plan using the sequence lengths in ``costs`` (`training_costs` by default).

    Pieces are placed, longest first, in the open sequence with the tightest fit, regardless of its
    length. If none fits, a new sequence is opened at the length with the lowest cost per token that
    holds the piece. Finally, each sequence shrinks to the cheapest length that holds its contents.

    A document consists of its tokens plus one end-of-text token, and is split only if it exceeds
    the maximum length. The output has one row per piece: ``n_tokens`` tokens of ``doc_id``,
    starting at ``token_offset``, are placed at ``position`` in sequence ``sequence_id`` of length
    ``sequence_length``.

    Null or empty text counts as one token. Null ids are preserved, and duplicate rows are packed
    once per occurrence. Pieces of equal length are ordered by id. Cost ties go to the longest
    length when opening a sequence and to the shortest when shrinking it. Extra columns are ignored,
    and empty input produces empty output.
    """
    costs = dict(training_costs() if costs is None else costs)
    if min(costs, default=0) < 1:
        raise ValueError("give at least one sequence length, and only positive ones")
    broadcast_encoding = docs.sparkSession.sparkContext.broadcast(encoding)

    def count_tokens(texts: list[str]) -> Iterator[tuple]:
        return ((len(encode(broadcast_encoding.value, text)) + 1,) for text in texts)

    doc_tokens = col("doc_tokens")
    max_length = lit(max(costs)).cast("long")
    pieces = (
        map_texts(texts_with_row_hash(docs), count_tokens, "doc_tokens long")
        .withColumn(
            "token_offset", explode(sequence(lit(0), doc_tokens - 1, max_length))
        )
        .withColumn("n_tokens", least(doc_tokens - col("token_offset"), max_length))
        .drop("doc_tokens")
    )
    groups = group_for_packing(pieces, docs, group_bytes)
    return groups.applyInArrow(
        lambda group: _build_packing_plan(group, costs), PLAN_SCHEMA
    )


def _build_packing_plan(group: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    by_unit_cost = sorted(costs, key=lambda length: (costs[length] / length, -length))
    by_cost = sorted(costs, key=lambda length: (costs[length], length))

    tie_breakers = [("doc_id", "ascending"), ("token_offset", "ascending")]
    group = group.sort_by([("n_tokens", "descending"), *tie_breakers])
    sizes = group["n_tokens"].to_pylist()
    sequences, positions = pack_best_fit(
        sizes, max(costs), lambda n: _first_fitting_length(n, by_unit_cost)
    )
    lengths = np.array(
        [_first_fitting_length(load, by_cost) for load in np.bincount(sequences, sizes)]
    )
    return pa.table(
        {
            "doc_id": group["doc_id"].cast(pa.int64()),
            "token_offset": group["token_offset"],
            "n_tokens": group["n_tokens"],
            "sequence_id": (group["group"].to_numpy() << 32) + sequences,
            "sequence_length": lengths[sequences],
            "position": positions,
        }
    )


def _first_fitting_length(size: int, lengths: Iterable[int]) -> int:
    return next(length for length in lengths if length >= size)
