"""Detect benchmark passages in documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A span of t words contains t - k + 1 n-grams of k words. The one with the minimum hash depends only
on the span, so it is a fingerprint of every text containing the span: there are no false negatives.
Documents and benchmark items are joined on their fingerprints. Each candidate is then expanded to
the surrounding spans, using its t - k words of context on either side, and these are matched
exactly against the items' spans. As a result, hash collisions cause no false positives, full texts
are never shuffled, and a common phrase does not pair a document with otherwise unrelated items.
A bitmap of bounded size filters out nearly all non-matching fingerprints before the join. The
benchmark itself is never collected to the driver and may be of any size.

Null and empty texts have no words and match nothing. Rows with a null or duplicate ``doc_id`` are
distinguished by their text, and duplicate rows get identical results. Items that share an ID count
as one; an item with a null ID flags words but is not listed. Extra columns are ignored. Empty input
produces no rows, and an empty benchmark produces no hits.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    flatten,
    inline,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    transform,
)

from ledgerhouse.llm.arrays import hash_ngrams, hash_words
from ledgerhouse.llm.texts import rows_with_key, texts_with_key, map_texts, plain_words
from ledgerhouse.operators.joins import join_lookup, semi_join
from ledgerhouse.scratch import checkpoint_to_parquet

WINDOW_WORDS = 10
BITS_PER_FINGERPRINT = 4096
MAX_BITMAP_BITS = 1 << 28

# ``starts`` holds the word offset of each occurrence of the fingerprint's ``context`` in the text.
FINGERPRINTS = """
    n_words long,
    fingerprints array<struct<span: int, hash: long, context: array<string>, starts: array<int>>>
"""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, matched word positions (``hit_words``) and
    matching benchmark ``item_ids``. Both arrays are sorted.

    A word matches if it is part of ``window_words`` consecutive words shared with an item, or of a
    full occurrence of a shorter item. Matching ignores case and punctuation.
    """
    scanned, hits = _find_benchmark_matches(docs, benchmark, window_words)
    hits_per_doc = hits.groupBy("key").agg(
        sort_array(array_distinct(flatten(collect_set("words")))).alias("hit_words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    array_cols = [
        coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")
    ]
    return scanned.join(hits_per_doc, "key", "left").select(
        "key.doc_id", "n_words", *array_cols
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a match, preserving all columns."""
    # Use a constant item ID, so that a passage shared by many items matches a document only once.
    _, hits = _find_benchmark_matches(
        docs, benchmark.withColumn("item_id", lit(0)), window_words
    )
    contaminated_keys = checkpoint_to_parquet(hits.select("key").distinct())
    return (
        rows_with_key(docs).join(contaminated_keys, "key", "left_anti").select("row.*")
    )


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of each sliding window's minimum hash, leftmost on ties."""
    selected = np.zeros(len(hashes), bool)
    if len(hashes) >= window:
        offsets = sliding_window_view(hashes, window).argmin(axis=1)
        selected[offsets + np.arange(len(offsets))] = True
    return np.flatnonzero(selected)


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return all documents with their ``n_words``, and the hits as ``(key, item_id, words)``."""

    def fingerprint_items(texts: list[str]) -> Iterator[tuple]:
        for words in map(plain_words, texts):
            yield from _compute_fingerprints(
                [words], [min(len(words), window)] if words else []
            )

    items = map_texts(
        benchmark.select("item_id", "text"), fingerprint_items, FINGERPRINTS
    )
    items = checkpoint_to_parquet(
        items.select("item_id", inline("fingerprints")).drop("starts")
    )
    num_fingerprints, spans = items.agg(count("*"), collect_set("span")).first()
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_bitmap(items, num_fingerprints)
    )

    def fingerprint_docs(texts: list[str]) -> Iterator[tuple]:
        return _compute_fingerprints(
            [plain_words(text) for text in texts], spans, bitmap.value
        )

    scanned = checkpoint_to_parquet(
        map_texts(texts_with_key(docs), fingerprint_docs, FINGERPRINTS)
    )
    candidates = semi_join(
        scanned.select("key", inline("fingerprints")), items, "span", "hash"
    )
    passages = _expand_passages(items).select("item_id", "passage").distinct()
    first = col("offset")
    last = col("offset") + col("span") - 1
    positions = flatten(
        transform("starts", lambda pos: sequence(pos + first, pos + last))
    )
    hits = join_lookup(_expand_passages(candidates), passages, "passage", "inner")
    return scanned.drop("fingerprints"), hits.select(
        "key", "item_id", positions.alias("words")
    )


def _expand_passages(fingerprints: DataFrame) -> DataFrame:
    """Explode each context into one row per ``passage`` of ``span`` words, with its ``offset``."""
    context, span = col("context"), col("span")
    starts = sequence(lit(1), size(context) - span + 1)
    passages = transform(
        starts, lambda start: array_join(F.slice(context, start, span), " ")
    )
    return fingerprints.select("*", posexplode(passages).alias("offset", "passage"))


def _build_bitmap(items: DataFrame, num_fingerprints: int) -> np.ndarray:
    """Build a bitmap of 64-bit words, setting the bit indexed by each fingerprint's low bits."""
    num_bits = min(
        BITS_PER_FINGERPRINT << num_fingerprints.bit_length(), MAX_BITMAP_BITS
    )
    index = shiftright(col("hash").bitwiseAND(num_bits - 1), 6).alias("index")
    word = expr("bit_or(shiftleft(1L, int(hash & 63)))").alias("word")
    nonzero_words = items.groupBy(index).agg(word).toArrow()
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[nonzero_words["index"].to_numpy()] = nonzero_words["word"].to_numpy()
    return bitmap


def _compute_fingerprints(
    texts: list[list[bytes]], spans: Iterable[int], bitmap: np.ndarray | None = None
) -> Iterator[tuple]:
    """Yield a `FINGERPRINTS` row per text, filtering its fingerprints by the bitmap if given.

    The texts are winnowed as one sequence. Windows crossing a text boundary only add fingerprints.
    """
    text_offsets = np.cumsum([0, *map(len, texts)])
    word_hashes = hash_words(list(chain.from_iterable(texts)))
    fingerprints: list[dict[tuple, list[int]]] = [defaultdict(list) for _ in texts]
    for span in spans:
        context_radius = span // 2
        ngram_hashes = hash_ngrams(word_hashes, span - context_radius)
        positions = winnow(ngram_hashes, context_radius + 1)
        if bitmap is not None:
            selected = ngram_hashes[positions]
            positions = positions[
                bitmap[(selected >> 6) & (len(bitmap) - 1)] >> (selected & 63) & 1 == 1
            ]
        text_indices = np.searchsorted(text_offsets, positions, "right") - 1
        starts = positions - text_offsets[text_indices]
        for text_idx, start, ngram_hash in zip(
            text_indices.tolist(), starts.tolist(), ngram_hashes[positions].tolist()
        ):
            context_start = max(start - context_radius, 0)
            context = tuple(texts[text_idx][context_start : start + span])
            if len(context) >= span:
                fingerprints[text_idx][span, ngram_hash, context].append(context_start)
    for words, entries in zip(texts, fingerprints):
        yield len(words), [
            (*entry, context_starts) for entry, context_starts in entries.items()
        ]
