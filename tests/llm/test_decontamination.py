"""Test winnowing-based decontamination against brute-force n-gram matching."""

import re
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from ledgerhouse.llm import decontamination, queries, queries_sql
from ledgerhouse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    winnow,
)
from ledgerhouse.llm.tables import SCHEMAS
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    random_text,
    query_corpus,
)
from tests.support import create_df, collect_sorted


def tokenize_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_hits(rows, benchmark_rows):
    ngram_index = defaultdict(set)
    for item_id, words in (
        (item_id, tokenize_words(text)) for item_id, text in benchmark_rows
    ):
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[words[start : start + 10]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in rows):
        spans = [
            (start, start + n)
            for n in ngram_sizes
            for start in range(len(words) - n + 1)
        ]
        spans = [
            (start, end) for start, end in spans if words[start:end] in ngram_index
        ]
        hit_positions = {position for span in spans for position in range(*span)}
        item_ids = {
            item_id for start, end in spans for item_id in ngram_index[words[start:end]]
        } - {None}
        yield doc_id, len(words), sorted(hit_positions), sorted(item_ids)


def test_winnow_selects_leftmost_minimum_hash_per_window():
    assert winnow(np.array([7, 3, 3, 9, 8, 8, -1]), 3).tolist() == [1, 2, 4, 6]
    assert winnow(np.array([7, 3]), 3).tolist() == []


@pytest.mark.parametrize("bitmap_bits", [64, decontamination.MAX_BITMAP_BITS])
def test_hits_match_brute_force_regardless_of_bitmap_saturation(
    spark, monkeypatch, bitmap_bits
):
    monkeypatch.setattr(decontamination, "MAX_BITMAP_BITS", bitmap_bits)
    rng = Random(bitmap_bits)

    def make_repetitive_text(num_words):
        return "".join(rng.choices(["a ", "B, ", "é-"], [5, 4, 1], k=num_words))

    benchmark_rows = [(n, make_repetitive_text(n)) for n in (7, 8, 9, 10, 11, 25, 40)]
    benchmark_rows += [
        (1, "Rare"),
        (2, "x y"),
        (2, "x y"),
        (2, "p q r"),
        (3, "a " * 30),
        (4, None),
    ]
    benchmark_rows += [
        (5, "?!"),
        (None, random_text(90_001, 12)),
        (6, random_text(90_002, 15)),
    ]
    texts = [make_repetitive_text(rng.randrange(120)) for _ in range(150)]
    rows = [
        *enumerate(["x", "y", "RARE", "x y p q r", "a " * 500, *texts]),
        *edge_case_rows(),
    ]
    hits_df = find_contamination(
        create_documents_df(spark, rows),
        create_df(spark, benchmark_rows, SCHEMAS["benchmark"]),
    )
    assert collect_sorted(hits_df) == sort_rows(reference_hits(rows, benchmark_rows))


def test_drops_ten_word_overlap_but_keeps_nine_word_overlap(spark):
    benchmark_df = create_df(spark, [(1, random_text(0, 30))], SCHEMAS["benchmark"])
    clean_rows = [(1, f"{random_text(1)} {random_text(0, 9)}"), *edge_case_rows()]
    docs_df = create_documents_df(
        spark,
        [
            *clean_rows,
            (1, random_text(0, 10)),
            (None, f"{random_text(2)} {random_text(0, 10)}"),
        ],
    )
    assert collect_sorted(drop_contaminated(docs_df, benchmark_df)) == collect_sorted(
        create_documents_df(spark, clean_rows)
    )
    assert collect_sorted(
        drop_contaminated(docs_df, benchmark_df.limit(0))
    ) == collect_sorted(docs_df)
    assert find_contamination(docs_df.limit(0), benchmark_df).isEmpty()


def test_benchmark_overlap_matches_reference_sql(spark, tiny_dir):
    actual = collect_sorted(queries.benchmark_overlap(spark, tiny_dir))
    assert actual == query_corpus(tiny_dir, queries_sql.BENCHMARK_OVERLAP)
    assert any(contaminated for *_, contaminated in actual)
