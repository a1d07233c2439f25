"""Test that quality counts are exact and outlier thresholds are set per language and source."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from ledgerhouse.llm import quantiles, queries, queries_sql
from ledgerhouse.llm.quality import drop_low_quality, evaluate_quality
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    random_text,
    query_corpus,
)
from tests.support import collect_sorted

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = re.findall(r"\S+", text or "", re.ASCII)
    lines = [
        line for line in (text or "").split("\n") if re.search(r"\S", line, re.ASCII)
    ]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 5 * len(repeated_positions) > len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_counts_match_brute_force_on_edge_cases(spark):
    rng = Random(0)
    fragments = ["a ", "b ", "a\n", "\n", "\x0b", "#", "é ", "\r\n"]
    noisy_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(150)
    ]
    text_at_repeat_limit = f"a b c d e {random_text(1, 40)} a b c d e"
    rows = [
        *enumerate([text_at_repeat_limit, "x " * 5, "x " * 6, *noisy_texts]),
        *edge_case_rows(),
    ]
    quality_df = evaluate_quality(create_documents_df(spark, rows))
    assert collect_sorted(quality_df, "doc_id", *COUNT_COLUMNS) == sort_rows(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    assert reference_counts(text_at_repeat_limit)[-2:] == (10, False)
    assert quality_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_outlier_thresholds_depend_on_language_and_source(spark):
    def make_code_text(seed):
        return random_text(seed).replace(" ", "* ")

    def make_long_word_text(seed):
        return random_text(seed, longest=12)

    baseline_rows = [
        *((n, random_text(n), "en", "news") for n in range(200)),
        *((n, make_code_text(n), "en", "code") for n in range(200, 255)),
        *((n, make_long_word_text(n), None, "news") for n in range(300, 355)),
    ]
    cases = {
        (make_code_text(1), "en", "news"): ["symbols"],
        (make_code_text(1), "en", "code"): [],
        (make_long_word_text(2), "en", "news"): ["word_length"],
        (make_long_word_text(2), None, "news"): [],
        (random_text(3).upper(), "en", "news"): ["capitals"],
        # Sources with too few documents fall back to language-level or corpus-level thresholds.
        (make_long_word_text(2), None, None): [],
        (make_long_word_text(2), "en", "blog"): ["word_length"],
        (make_long_word_text(2), "xx", "blog"): ["word_length"],
    }
    rows = [*baseline_rows, *((n, *case) for n, case in enumerate(cases, 1000))]
    actual = collect_sorted(
        evaluate_quality(create_documents_df(spark, rows)), "doc_id", "outliers", "kept"
    )
    assert all(passed for _, _, passed in actual[: len(baseline_rows)])
    assert [row[1:] for row in actual[len(baseline_rows) :]] == [
        (outliers, not outliers) for outliers in cases.values()
    ]


def test_drop_low_quality_returns_valid_rows_unchanged(spark):
    valid_rows = [
        (1, random_text(1)),
        (1, random_text(1)),
        (None, random_text(2)),
        (3, random_text(3)),
    ]
    docs_df = create_documents_df(spark, [*valid_rows, (3, "too short"), (None, None)])
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted(filtered_df) == collect_sorted(
        create_documents_df(spark, valid_rows)
    )
    assert drop_low_quality(docs_df.limit(0)).isEmpty()


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    df = spark.range(5000).selectExpr(
        "0 whole", "id % 7 part", "pow(id div 900, id / 999) v"
    )
    merged_df = quantiles.merge(
        quantiles.build_sketches(df, ["whole", "part"], "v"), ["whole"]
    )
    assert collect_sorted(merged_df) == collect_sorted(
        quantiles.build_sketches(df, ["whole"], "v")
    )

    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    exact = np.quantile(
        df.toPandas().v, [*probabilities.values()], method="inverted_cdf"
    )
    estimates = (
        quantiles.estimate_quantiles(merged_df, ["whole"], **probabilities)
        .select(*probabilities)
        .first()
    )
    assert list(estimates) == pytest.approx(exact, rel=quantiles.RELATIVE_ERROR * 1.001)


def test_quality_counts_match_reference_sql(spark, tiny_dir):
    quality_df = queries.quality_verdicts(spark, tiny_dir)
    assert collect_sorted(quality_df, "doc_id", *COUNT_COLUMNS) == query_corpus(
        tiny_dir, queries_sql.QUALITY_COUNTS
    )
