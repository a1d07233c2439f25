"""Test that sequence packing preserves all tokens and matches naive best-fit bin packing."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from tiktoken import Encoding

from ledgerhouse.llm import queries
from ledgerhouse.llm.best_fit import pack_best_fit
from ledgerhouse.llm.packing import pack_sequences
from ledgerhouse.llm.token_matrices import (
    load_matrix,
    pack_token_matrices,
    write_token_matrices,
)
from ledgerhouse.llm.tokens import encode
from tests.llm.corpus import create_documents_df, sort_rows, edge_case_rows, random_text
from tests.support import collect_sorted

# One token per byte, with an end-of-text ID that does not fit in 16 bits.
BYTE_ENCODING = Encoding(
    "bytes",
    pat_str=r"[\s\S]",
    mergeable_ranks={bytes([byte]): byte for byte in range(256)},
    special_tokens={"<|endoftext|>": 70_000},
)
ROWS = [
    *((n, random_text(n, n * 3)) for n in range(60)),
    (60, "a <|endoftext|> b"),
    *edge_case_rows(),
]


def reference_chunks(encoding, chunk_size):
    for doc_id, text in ROWS:
        ids = [*encode(encoding, text or "").tolist(), encoding.eot_token]
        yield from (
            (doc_id, offset, ids[offset : offset + chunk_size])
            for offset in range(0, len(ids), chunk_size)
        )


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_segment_tree_selects_best_fit_bin(capacity):
    sizes = Random(capacity).choices(range(1, capacity + 1), k=500)
    free_space = []
    for size, bin_index, start in zip(
        sizes, *pack_best_fit(sizes, capacity, lambda _: capacity)
    ):
        if all(free < size for free in free_space):
            free_space.append(capacity)
        assert (
            free_space[bin_index]
            == capacity - start
            == min(free for free in free_space if free >= size)
        )
        free_space[bin_index] -= size


def test_encode_matches_tokenizer_on_long_text_and_round_trips_long_runs(encoding):
    text = "".join(
        Random(0).choices(["it's", " ", "  ", "\n", "é", "12", "?!"], k=60_000)
    )
    assert encode(encoding, text).tolist() == encoding.encode_ordinary(text)
    for run in (" " * 1_200_000, "語" * 50_000):
        assert encoding.decode(encode(encoding, run).tolist()) == run


def test_written_matrices_preserve_all_tokens(spark, encoding, tmp_path):
    packed_df = pack_token_matrices(
        create_documents_df(spark, ROWS), encoding, 128, 4, group_bytes=60_000
    )
    matrices = write_token_matrices(packed_df, f"{tmp_path}/matrices").collect()
    chunks = []
    for matrix in matrices:
        ids, positions = load_matrix(matrix.input_ids), load_matrix(matrix.position_ids)
        assert ids.shape == positions.shape == (matrix.n_sequences, 128)
        assert ids.dtype == np.uint16
        assert set(range(0, ids.size + 1, 128)) <= set(matrix.cu_seqlens)
        segments = zip(
            pairwise(matrix.cu_seqlens), matrix.doc_ids, matrix.token_offsets
        )
        for (start, end), doc_id, offset in segments:
            assert positions.flat[start:end].tolist() == list(range(end - start))
            if offset is None:
                assert end % 128 == 0 and set(ids.flat[start:end]) == {
                    encoding.eot_token
                }
            else:
                chunks.append((doc_id, offset, ids.flat[start:end].tolist()))
    assert sort_rows(chunks) == sort_rows(reference_chunks(encoding, 128))
    assert sum(matrix.n_tokens for matrix in matrices) == sum(
        len(ids) for *_, ids in chunks
    )
    assert len({matrix.matrix_id for matrix in matrices}) == len(matrices)


def test_token_matrix_matches_hand_computed_example(spark):
    docs_df = create_documents_df(spark, enumerate(["ab", "abcdefghi", "abcd", ""]))
    (matrix,) = pack_token_matrices(docs_df, BYTE_ENCODING, 8).collect()
    eot = BYTE_ENCODING.eot_token
    assert load_matrix(matrix.input_ids).tolist() == [
        [*b"abcdefgh"],
        [*b"abcd", eot, *b"ab", eot],
        [*b"i", eot, eot, eot, eot, eot, eot, eot],
    ]
    assert load_matrix(matrix.position_ids)[2].tolist() == [0, 1, 0, 0, 1, 2, 3, 4]
    assert matrix.cu_seqlens == [0, 8, 13, 16, 18, 19, 24]
    assert matrix.doc_ids == [1, 2, 0, 1, 3, None]


def test_selects_lowest_cost_sequence_length_and_shrinks_bins_to_fit(spark):
    sizes = [20, 11, 7, 6, 2]
    docs_df = create_documents_df(
        spark, ((n, "x" * (size - 1)) for n, size in enumerate(sizes))
    )
    plan_df = pack_sequences(docs_df, BYTE_ENCODING, costs={4: 6, 8: 8, 16: 20})
    assert collect_sorted(
        plan_df, "sequence_id", "sequence_length", "position", "doc_id", "n_tokens"
    ) == [
        (0, 16, 0, 0, 16),
        (1, 16, 0, 1, 11),
        (1, 16, 11, 0, 4),
        (2, 8, 0, 2, 7),
        (3, 8, 0, 3, 6),
        (3, 8, 6, 4, 2),
    ]
    single_doc_plan_df = pack_sequences(
        docs_df.where("doc_id = 4"), BYTE_ENCODING, costs={4: 6, 8: 8, 16: 20}
    )
    assert collect_sorted(single_doc_plan_df, "sequence_length") == [(4,)]


def test_plan_covers_each_token_once_regardless_of_input_partitioning(spark, encoding):
    costs = {32: 40, 64: 70, 256: 300}
    docs_df = create_documents_df(spark, ROWS)
    plan = collect_sorted(pack_sequences(docs_df, encoding, costs, group_bytes=60_000))
    expected = [
        (doc_id, offset, len(ids))
        for doc_id, offset, ids in reference_chunks(encoding, 256)
    ]
    assert [row[:3] for row in plan] == sort_rows(expected)

    sequences = defaultdict(list)
    for _, _, size, sequence_id, length, position in plan:
        sequences[sequence_id, length].extend(range(position, position + size))
    for (_, length), positions in sequences.items():
        assert sorted(positions) == list(range(len(positions)))
        assert length == min(
            capacity for capacity in costs if capacity >= len(positions)
        )
    assert plan == collect_sorted(
        pack_sequences(docs_df.coalesce(1), encoding, costs, group_bytes=60_000)
    )


def test_duplicate_rows_are_spread_across_packing_groups(spark):
    docs_df = create_documents_df(spark, [(None, "abcd")] * 2000)
    plan = collect_sorted(
        pack_sequences(docs_df, BYTE_ENCODING, group_bytes=4000), "sequence_id"
    )
    chunks_per_group = Counter(sequence_id >> 32 for (sequence_id,) in plan)
    assert chunks_per_group.total() == 2000
    assert max(chunks_per_group.values()) < 300


def test_empty_input_returns_empty_output(spark):
    assert pack_sequences(create_documents_df(spark, []), BYTE_ENCODING).isEmpty()
    assert pack_token_matrices(create_documents_df(spark, []), BYTE_ENCODING).isEmpty()


def test_packing_queries_have_equal_token_counts_and_high_utilization(spark, small_dir):
    matrices_df = queries.token_matrices(spark, small_dir)
    num_tokens, num_sequences = (
        matrices_df.groupBy().sum("n_tokens", "n_sequences").first()
    )
    plan_pdf = queries.sequence_plan(spark, small_dir).toPandas()
    assert num_tokens == plan_pdf.n_tokens.sum()
    assert num_tokens > 0.99 * 2048 * num_sequences
    assert (
        num_tokens > 0.99 * plan_pdf.groupby("sequence_id").sequence_length.max().sum()
    )
