"""Word-based language identification with backoff to progressively shorter character n-grams.

This is the HeLI method (Jauhiainen, Lindén and Jauhiainen, 2016). A word in any language's
vocabulary is scored by its log frequency in each language. An out-of-vocabulary word gets the mean
score of its longest n-grams found in the model. The model is a table that can be persisted, and
inference does not shuffle the documents.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    floor,
    inline,
    least,
    length,
    lit,
    log,
    log2,
    octet_length,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerhouse.llm.texts import map_texts
from ledgerhouse.operators.joins import join_lookup
from ledgerhouse.scratch import checkpoint_to_parquet

UNDETERMINED = "und"
SAMPLE_BYTES = 16 << 20
MAX_LANGUAGES = 1000
MAX_MODEL_ROWS = 10_000_000

# Fallback log frequency for a word or n-gram missing from a language's training data.
UNSEEN_LOG_FREQUENCY = math.log(1e-8)
# The ``gram_size`` of whole words.
WHOLE_WORD = 0
# Scripts written without spaces are split into tokens of up to 64 characters.
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]{0,63}")


def train_language_model(
    labelled_docs: DataFrame, sample_bytes: int = SAMPLE_BYTES, max_ngram_size: int = 5
) -> DataFrame:
    """Train a model of ``(lang, gram_size, feature, log_frequency)`` rows on ``text`` and ``lang``.

    The model is fitted on a sample of whole texts with a total budget of ``sample_bytes``, split
    equally among the languages, each of which gets at least one text. It stores every word and
    n-gram in the sample, so ``sample_bytes`` bounds its size. Rows with a null language or no
    letters are ignored, and duplicate rows count once.
    """

    def count_words(texts: list[str]) -> Iterator[tuple]:
        return ((list(Counter(_extract_words(text)).items()),) for text in texts)

    sample = _sample_by_language(labelled_docs, sample_bytes)
    counts_per_doc = map_texts(
        sample, count_words, "words array<struct<word: string, n: long>>"
    )
    word_counts = counts_per_doc.select("lang", inline("words"))
    word_counts = word_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))

    padded = concat(lit(" "), "word", lit(" "))
    size = col("gram_size")
    sizes = sequence(lit(WHOLE_WORD), least(length(padded), lit(max_ngram_size)))
    starts = sequence(lit(1), length(padded) - size + 1)
    ngrams = transform(starts, lambda start: padded.substr(start, size))
    features = when(size == WHOLE_WORD, array("word")).otherwise(ngrams)
    feature_counts = checkpoint_to_parquet(
        word_counts.withColumn("gram_size", explode(sizes))
        .withColumn("feature", explode(features))
        .filter("feature != ' '")
        .groupBy("lang", "gram_size", "feature")
        .agg(F.sum("n").alias("n"))
    )
    totals = feature_counts.groupBy("lang", "gram_size").agg(F.sum("n").alias("total"))
    return join_lookup(feature_counts, totals, ["lang", "gram_size"]).select(
        "lang",
        "gram_size",
        "feature",
        log(col("n") / col("total")).alias("log_frequency"),
    )


def identify_languages(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, the ``lang_pred`` of its full text and a ``score`` in [0, 1].

    A text that is null or has no letters is `UNDETERMINED` with score 0, as is every text if the
    model is empty. Ties go to the language that sorts first. Predictions depend only on the text,
    regardless of IDs or duplicate rows. Extra columns are ignored, and empty input produces empty
    output. The model is broadcast, so exceeding `MAX_MODEL_ROWS` raises `ValueError`.
    """
    rows_per_language = dict(model.groupBy("lang").count().collect())
    if sum(rows_per_language.values()) > MAX_MODEL_ROWS:
        raise ValueError(
            "the model is too large to broadcast; train it with fewer sample_bytes"
        )
    languages = sorted(rows_per_language)
    tables_bc = docs.sparkSession.sparkContext.broadcast(
        _build_lookup_tables(model, languages)
    )

    def predict_batch(texts: list[str]) -> Iterator[tuple[str, float]]:
        words = [_extract_words(text) if languages else [] for text in texts]
        word_counts = np.array([len(text_words) for text_words in words])
        encoded = pa.array(
            list(chain.from_iterable(words)), pa.string()
        ).dictionary_encode()
        word_scores = _score_words(encoded.dictionary, tables_bc.value, len(languages))
        for word_indices in np.split(
            encoded.indices.to_numpy(), np.cumsum(word_counts)[:-1]
        ):
            yield _predict_language(word_scores[word_indices], languages)

    return map_texts(
        docs.select("doc_id", "text"), predict_batch, "lang_pred string, score double"
    )


def _extract_words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def _sample_by_language(labelled_docs: DataFrame, sample_bytes: int) -> DataFrame:
    """Take a deterministic stratified sample of ``(lang, text)`` with a byte budget per language.

    Rows are hashed into at most 1,024 buckets of geometrically increasing size. Some buckets thus
    hold only a few rows at any scale, and only the bucket sizes are collected to the driver.
    """
    row_hash = shiftrightunsigned(xxhash64("doc_id", "text"), 1)
    docs = labelled_docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    docs = docs.select(
        "doc_id", "lang", "text", floor(16 * log2(row_hash + 1.0)).alias("lot")
    )
    bucket_sizes = docs.groupBy("lang", "lot").agg(
        F.sum(octet_length("text")).alias("size")
    )
    sorted_buckets = sort_array(collect_list(struct("lot", "size")))
    languages = bucket_sizes.groupBy("lang").agg(sorted_buckets).head(MAX_LANGUAGES + 1)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} values")

    selected_buckets = []
    for language, ((first_bucket, first_size), *other_buckets) in languages:
        selected_buckets.append(f"{first_bucket}:{language}")
        remaining_bytes = sample_bytes // len(languages) - first_size
        for bucket, size in other_buckets:
            if size <= remaining_bytes:
                selected_buckets.append(f"{bucket}:{language}")
                remaining_bytes -= size
    sample = docs.filter(concat_ws(":", "lot", "lang").isin(selected_buckets))
    return sample.distinct().select("lang", "text")


def _build_lookup_tables(
    model: DataFrame, languages: Sequence[str]
) -> dict[int, pa.Table]:
    """Build one lookup table per n-gram size, mapping each ``feature`` to the ``languages`` that
    contain it and their ``gains`` over `UNSEEN_LOG_FREQUENCY`."""
    lang_idx = (
        array_position(lit(list(languages)).cast("array<string>"), col("lang")) - 1
    )
    table = model.groupBy("gram_size", "feature").agg(
        collect_list(lang_idx.cast("short")).alias("languages"),
        collect_list(col("log_frequency") - UNSEEN_LOG_FREQUENCY).alias("gains"),
    )
    table = table.toArrow()
    sizes = table["gram_size"].unique().to_pylist()
    return {
        size: table.filter(pc.field("gram_size") == size).combine_chunks()
        for size in sizes
    }


def _score_words(
    words: pa.Array, tables: Mapping[int, pa.Table], num_languages: int
) -> np.ndarray:
    """Return a word-by-language score matrix, backing off to shorter n-grams until one matches."""
    scores = np.zeros((len(words), num_languages))
    unscored = np.arange(len(words))
    for size in sorted(tables, key=lambda size: (size != WHOLE_WORD, -size)):
        if not len(unscored):
            break
        features, word_indices = _extract_features(words.take(unscored), size)
        table = tables[size]
        word_indices = unscored[word_indices]
        rows = pc.index_in(features, table["feature"].chunk(0))
        hits, word_indices = (
            table.take(rows.drop_null()),
            word_indices[np.array(rows.is_valid())],
        )
        word_idx = word_indices[pc.list_parent_indices(hits["gains"]).to_numpy()]
        lang_idx, gain = (
            pc.list_flatten(hits[c]).to_numpy() for c in ("languages", "gains")
        )
        hit_counts = np.bincount(word_indices, minlength=len(words))
        np.add.at(scores, (word_idx, lang_idx), gain / hit_counts[word_idx])
        unscored = unscored[hit_counts[unscored] == 0]
    return scores


def _extract_features(words: pa.Array, ngram_size: int) -> tuple[pa.Array, np.ndarray]:
    """Return all features of the given size, and the index of each feature's source word."""
    word_indices = np.arange(len(words))
    if ngram_size == WHOLE_WORD:
        return words, word_indices
    suffixes = pc.binary_join_element_wise(" ", words, " ", "")
    ngrams, source_indices = [], []
    while len(suffixes):
        long_enough = np.array(pc.utf8_length(suffixes)) >= ngram_size
        suffixes = suffixes.filter(long_enough)
        word_indices = word_indices[long_enough]
        ngrams.append(pc.utf8_slice_codeunits(suffixes, 0, ngram_size))
        source_indices.append(word_indices)
        suffixes = pc.utf8_slice_codeunits(suffixes, 1)
    return pa.concat_arrays(ngrams), np.concatenate(source_indices)


def _predict_language(
    word_scores: np.ndarray, languages: Sequence[str]
) -> tuple[str, float]:
    """Return the highest-scoring language for a text and its softmax probability.

    Words are not statistically independent, so logits scale with the square root of the word count.
    """
    if not len(word_scores):
        return UNDETERMINED, 0.0
    logits = word_scores.sum(axis=0) / math.sqrt(len(word_scores))
    return languages[logits.argmax()], 1 / np.exp(logits - logits.max()).sum()
