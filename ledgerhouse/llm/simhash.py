"""Near-duplicate detection using SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints are deduplicated first, so exact duplicates add no comparisons. They are then bucketed
by several bit masks, chosen so that any two within the Hamming radius match on at least one mask,
and are only compared within a bucket. Oversized buckets are split on the bits that vary within
them. Buckets that remain large are divided into tiles, and tile pairs are compared across tasks.
Each task reduces its matches to a spanning forest, which preserves connectivity without emitting
more edges than entries.

Null texts and texts with no words have fingerprint zero and are matched normally. Rows with a null
id are matched too, but only represent a group that has no non-null id. Rows with the same id are
distinguished by text. Extra columns do not affect matching, and empty input produces empty output.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ledgerhouse.llm.bit_slices import BITS, find_pairs_within_radius
from ledgerhouse.llm.texts import rows_with_key, texts_with_key, map_texts, slice_batch
from ledgerhouse.operators.graph import connected_components
from ledgerhouse.operators.joins import join_lookup
from ledgerhouse.scratch import checkpoint_to_parquet

SEED = 42
SHINGLE_WORDS = 4
RADIUS = 4
TILE_SIZE = 1024
# Above this many tiles, splitting a bucket is usually cheaper than comparing all tile pairs.
SPLIT_TILES = 16
MAX_CHOICES = 128
ENTRY_BATCH_SIZE = 32_768


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.
    The component id is the smallest id reachable via fingerprints at most ``radius`` bits apart.
    """
    grouped = _assign_representatives(
        _compute_fingerprints(docs, shingle_words), radius, tile_size
    )
    return grouped.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group, the one with the smallest id.

    Texts are shuffled at most once, and only if there are duplicate (id, text) rows or the
    checkpointed keys of the rows to drop are too large to broadcast.
    """
    fingerprinted = _compute_fingerprints(docs, shingle_words)
    grouped = _assign_representatives(fingerprinted, radius, TILE_SIZE)
    duplicate_keys = checkpoint_to_parquet(
        grouped.filter(col("key") != col("leader")).select("key")
    )
    keyed_docs = rows_with_key(docs)
    if not fingerprinted.groupBy("key").count().filter("count > 1").isEmpty():
        keyed_docs = keyed_docs.dropDuplicates(["key"])
    return keyed_docs.join(duplicate_keys, "key", "left_anti").select("row.*")


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Word splitting and lowercasing are ASCII-only. A text shorter than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def link_fingerprints(
    fingerprints: DataFrame, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``(node, other)`` edges with the same connectivity as all pairs within ``radius``."""
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must be from 0 to {BITS - 1}")
    simhash = col("fingerprint")
    masks = _build_band_masks(fingerprints.count(), radius, tile_size)
    buckets = array(*(xxhash64(lit(mask), simhash.bitwiseAND(mask)) for mask in masks))
    entries = fingerprints.select(explode(buckets).alias("bucket"), simhash)

    num_tiles = col("tiles")
    tile = col("own")
    other_tile = col("met")
    tile_pairs = (
        tile_buckets(entries, radius, tile_size)
        .withColumn("own", pmod(xxhash64(simhash), num_tiles))
        .withColumn("met", explode(sequence(lit(0), num_tiles - 1)))
        .groupBy("bucket", least(tile, other_tile), greatest(tile, other_tile))
        .agg(
            count("*").alias("entries"),
            collect_list(when(tile <= other_tile, simhash)).alias("queries"),
            collect_list(when(tile >= other_tile, simhash)).alias("targets"),
        )
        .filter("entries > 1 AND size(targets) > 0")
        .select("entries", "queries", "targets")
    )
    return tile_pairs.mapInArrow(partial(_link_tiles, radius), "node long, other long")


def tile_buckets(entries: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Add the bucket's tile count, ``tiles``, to each ``(bucket, fingerprint)`` entry.

    Buckets with more than `SPLIT_TILES` tiles are split recursively if that saves at least a third
    of their comparisons. Fingerprints within ``radius`` that shared a bucket still share one.
    """
    sizes = entries.groupBy("bucket").agg(ceil(count("*") / tile_size).alias("tiles"))
    multi_tile_buckets = checkpoint_to_parquet(sizes.filter("tiles > 1"))
    tiled = entries.join(multi_tile_buckets, "bucket", "left").fillna({"tiles": 1})
    oversized = multi_tile_buckets.filter(col("tiles") > SPLIT_TILES)
    if oversized.isEmpty():
        return tiled

    rebucketed = checkpoint_to_parquet(
        _split_into_sub_buckets(entries.join(oversized, "bucket", "left_semi"), radius)
    )
    cost_before = F.pow(F.sum("count") / (radius + 1), 2)
    cost_after = F.sum(F.pow("count", 2))
    sub_bucket_sizes = rebucketed.groupBy("bucket", "finer").count()
    split_decisions = sub_bucket_sizes.groupBy("bucket").agg(
        (3 * cost_after <= 2 * cost_before).alias("pays")
    )
    to_split = checkpoint_to_parquet(split_decisions.filter("pays").select("bucket"))
    sub_entries = rebucketed.join(to_split, "bucket", "left_semi")
    sub_entries = sub_entries.select(col("finer").alias("bucket"), "fingerprint")
    return tiled.join(to_split, "bucket", "left_anti").union(
        tile_buckets(sub_entries, radius, tile_size)
    )


def _split_into_sub_buckets(entries: DataFrame, radius: int) -> DataFrame:
    """Explode each entry into ``radius + 1`` sub-buckets (``finer``), one per band of bits.

    Fingerprints within ``radius`` must match on at least one band. Near-duplicates differ in a few
    high-variance bits, so each bucket's bits are assigned to bands round-robin in variance order.
    """
    simhash = col("fingerprint")
    num_bands = radius + 1

    def compute_bit_bias(bit: int) -> Column:
        bias = F.abs(2 * F.sum(getbit(simhash, lit(bit))) - count("*"))
        return struct(
            bias.alias("bias"), shiftleft(lit(1).cast("long"), bit).alias("mask")
        )

    def build_band_mask(band: Column) -> Column:
        band_bits = F.filter("bits", lambda _, rank: rank % num_bands == band)
        return aggregate(
            band_bits, lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    ranked_bits = sort_array(array(*map(compute_bit_bias, range(BITS))))["mask"]
    masks = transform(sequence(lit(0), lit(radius)), build_band_mask).alias("masks")
    bucket_masks = (
        entries.groupBy("bucket").agg(ranked_bits.alias("bits")).select("bucket", masks)
    )
    sub_buckets = transform(
        "masks", lambda mask: xxhash64("bucket", mask, simhash.bitwiseAND(mask))
    )
    banded = join_lookup(entries, bucket_masks, "bucket")
    return banded.select("bucket", explode(sub_buckets).alias("finer"), simhash)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute and checkpoint each row's ``key`` and ``fingerprint``."""

    def fingerprint_batch(texts: list[str]) -> Iterator[tuple]:
        return ((fingerprint(text, shingle_words),) for text in texts)

    return checkpoint_to_parquet(
        map_texts(texts_with_key(docs), fingerprint_batch, "fingerprint long")
    )


def _assign_representatives(
    fingerprinted: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Add the group representative's key, ``leader``, to each ``(key, fingerprint)`` row."""
    sort_key = struct(col("key.doc_id").isNull().alias("no_id"), "key")
    distinct = checkpoint_to_parquet(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(link_fingerprints(distinct, radius, tile_size))
    linked = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    linked = checkpoint_to_parquet(linked)
    min_keys = linked.groupBy("component").agg(F.min("first").alias("first_linked"))
    representatives = join_lookup(linked, min_keys, "component").select(
        "fingerprint", "first_linked"
    )
    representative = coalesce("first_linked", "first")["key"].alias("leader")
    lookup = distinct.join(representatives, "fingerprint", "left").select(
        "fingerprint", representative
    )
    return join_lookup(fingerprinted, lookup, "fingerprint")


def _build_band_masks(num_fingerprints: int, radius: int, tile_size: int) -> list[int]:
    """Build a bit mask for every way of omitting ``radius`` bands.

    More bands produce more masks, each with more bits. Use just enough for a typical bucket to fit
    in one tile, which bounds the work per fingerprint. The band count does not affect connectivity.
    """
    masks: list[int] = []
    for num_bands in range(radius + 1, BITS + 1):
        bounds = [BITS * band // num_bands for band in range(num_bands + 1)]
        bands = [2**high - 2**low for low, high in pairwise(bounds)]
        candidate_masks = [
            sum(selected) for selected in combinations(bands, num_bands - radius)
        ]
        if len(candidate_masks) > MAX_CHOICES:
            break
        masks = candidate_masks
        if 2 * num_fingerprints <= tile_size << min(mask.bit_count() for mask in masks):
            break
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _link_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_batch(batch, batch["entries"], ENTRY_BATCH_SIZE):
            queries, targets = (
                chunk[name].flatten().to_numpy() for name in ("queries", "targets")
            )
            pair_idx = pc.list_parent_indices(chunk["queries"]).to_numpy()
            bounds = np.cumsum([0, *pc.list_value_length(chunk["targets"]).to_numpy()])
            nodes, node_idx = np.unique(
                np.concatenate([queries, targets]), return_inverse=True
            )
            roots = np.arange(len(nodes))
            for query_idx, target_idx in find_pairs_within_radius(
                queries, targets, bounds[pair_idx], bounds[pair_idx + 1], radius
            ):
                _union_sets(
                    roots, node_idx[query_idx], node_idx[len(queries) + target_idx]
                )
            is_child = nodes[roots] != nodes
            yield pa.record_batch(
                {"node": nodes[is_child], "other": nodes[roots[is_child]]}
            )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in place using vectorised union-find with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
