"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import re
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgerhouse.llm import queries
from ledgerhouse.llm.bit_slices import find_pairs_within_radius
from ledgerhouse.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    tile_buckets,
)
from tests.llm.corpus import create_documents_df, sort_rows, edge_case_rows, random_text
from tests.support import get_final_physical_plan, create_df, collect_sorted, settings


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"\S+", lowered, re.ASCII)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_groups(fingerprints, radius=4):
    return find_connected_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if hamming_distance(a, b) <= radius
        ),
    )


def clustered_fingerprints(count):
    """Generate signed 64-bit fingerprints, most by flipping a few bits of an earlier one."""
    rng, fingerprints = Random(0), [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 4, 5, 6, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 8, 33])
def test_bit_sliced_radius_search_matches_brute_force(radius):
    fingerprints = clustered_fingerprints(1200)
    rng = np.random.default_rng(radius)
    starts = rng.integers(0, len(fingerprints), len(fingerprints))
    ends = np.minimum(
        starts + rng.integers(1, 200, len(fingerprints)), len(fingerprints)
    )
    actual = [
        pair
        for batch in find_pairs_within_radius(
            fingerprints, fingerprints, starts, ends, radius
        )
        for pair in zip(*batch)
    ]
    fingerprint_list = fingerprints.tolist()
    assert sorted(actual) == [
        (query, target)
        for query in range(len(fingerprint_list))
        for target in range(starts[query], ends[query])
        if hamming_distance(fingerprint_list[query], fingerprint_list[target]) <= radius
    ]


@pytest.mark.parametrize(("radius", "tile_size"), [(4, 1024), (4, 7), (0, 1), (7, 2)])
def test_tiling_and_bucket_splitting_preserve_connected_components(
    spark, radius, tile_size
):
    fingerprints = clustered_fingerprints(400).tolist()
    fingerprints_df = create_df(
        spark, [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, radius, tile_size).distinct().collect()
    assert find_connected_components(fingerprints, edges) == reference_groups(
        fingerprints, radius
    )


def test_splitting_large_bucket_reduces_replication_and_colocates_near_duplicates(
    spark,
):
    rng = Random(0)
    varying_bits = [-(2**63), *(1 << bit for bit in rng.sample(range(63), 19))]
    fingerprints = sorted(
        {sum(bit for bit in varying_bits if rng.random() < 0.5) for _ in range(1500)}
    )
    entries_df = create_df(
        spark, [(0, fp) for fp in fingerprints], "bucket long, fingerprint long"
    )
    tiled_rows = tile_buckets(entries_df, radius=4, tile_size=4).collect()
    # A single split would still leave 5/16 of the entries needed to compare all tile pairs.
    assert sum(row.tiles for row in tiled_rows) < 0.25 * len(fingerprints) ** 2 / 4

    buckets = defaultdict(set)
    for row in tiled_rows:
        buckets[row.fingerprint].add(row.bucket)
    near_pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and hamming_distance(a, b) <= 4
    ]
    assert near_pairs and all(buckets[a] & buckets[b] for a, b in near_pairs)


def test_simhash_groups_match_brute_force(spark, tmp_path):
    near_duplicates = [
        f"{random_text(n % 3, 500)} {random_text(n, n // 3)}" for n in range(45)
    ]
    rows = [*enumerate(["A b", "a\tB", "É", "é", *near_duplicates]), *edge_case_rows()]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups({fp for _, fp in doc_fingerprints})
    assert max(map(len, groups.values())) > 3

    def get_group_min_id(fingerprint):
        return min(
            (
                n
                for n, fp in doc_fingerprints
                if fp in groups[fingerprint] and n is not None
            ),
            default=None,
        )

    assert collect_sorted(queries.simhash_groups(spark, str(tmp_path))) == sort_rows(
        (doc_id, f"{fp:016x}", get_group_min_id(fp)) for doc_id, fp in doc_fingerprints
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    unique_rows = [
        (1, random_text(1)),
        (1, random_text(2)),
        (None, random_text(3)),
        (4, None),
    ]
    duplicates = [
        *unique_rows,
        (None, random_text(1)),
        (5, ""),
        *((n, random_text(2).upper()) for n in range(10, 300)),
    ]
    docs_df = create_documents_df(spark, unique_rows + duplicates)
    assert collect_sorted(drop_near_duplicates(docs_df)) == collect_sorted(
        create_documents_df(spark, unique_rows)
    )
    assert drop_near_duplicates(docs_df.limit(0)).isEmpty()


def test_texts_are_shuffled_only_if_duplicates_cannot_be_broadcast(spark, tmp_path):
    create_documents_df(
        spark, [(n, random_text(n % 5)) for n in range(20)]
    ).write.parquet(f"{tmp_path}/docs")
    deduplicated_df = drop_near_duplicates(spark.read.parquet(f"{tmp_path}/docs"))
    expected = [(n, random_text(n)) for n in range(5)]
    assert "hashpartitioning" not in get_final_physical_plan(deduplicated_df)
    assert collect_sorted(deduplicated_df, "doc_id", "text") == expected
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_sorted(deduplicated_df, "doc_id", "text") == expected
