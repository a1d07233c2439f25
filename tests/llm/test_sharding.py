"""Test that shard assignments are balanced and stable, with contiguous slots."""

from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
from xxhash import xxh64_intdigest

from ledgerhouse.llm import queries, sharding
from ledgerhouse.llm.sharding import assign_shards, jump_hash, write_shards
from tests.llm.corpus import create_documents_df, sort_rows, edge_case_rows
from tests.support import collect_sorted

KEYS = np.random.default_rng(0).integers(0, 2**64, 40_000, np.uint64)


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(assignments):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_vectorized_jump_hash_matches_scalar_reference():
    for num_shards in (1, 2, 40, 100_000):
        expected = [reference_jump_hash(key, num_shards) for key in KEYS[:500].tolist()]
        assert jump_hash(KEYS[:500].view(np.int64), num_shards).tolist() == expected


def test_adding_shard_keeps_balance_and_moves_keys_only_to_new_shard():
    before = jump_hash(KEYS, 39)
    after = jump_hash(KEYS, 40)
    assert set(after[before != after]) == {39}
    assert all(880 < size < 1120 for size in np.bincount(after))


def test_manifest_shard_assignments_depend_only_on_doc_id(spark, tmp_path):
    rows = [*((n * 2**40 - 5, "é" * n) for n in range(300)), *edge_case_rows()]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    manifest_df = queries.shard_manifest(spark, str(tmp_path))

    def build_expected_entry(doc_id, text):
        content = (text or "").encode()
        key = 42 if doc_id is None else xxh64_intdigest(str(doc_id).encode(), 42)
        shards = reference_jump_hash(key, 40), reference_jump_hash(key, 41)
        return doc_id, len(content) + 16, crc32(content), "key", *shards

    assert collect_sorted(manifest_df.drop("slot")) == sort_rows(
        build_expected_entry(*row) for row in rows
    )
    assert_contiguous_slots(collect_sorted(manifest_df, "shard", "slot"))


def test_table_with_hot_key_is_resharded_and_written_in_slot_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "SECTIONS", 16)
    docs_df = create_documents_df(
        spark, [*((max(n, 100), str(n)) for n in range(300)), *edge_case_rows()]
    )
    sharded_df = assign_shards(assign_shards(docs_df, 2), 3)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    write_shards(sharded_df, f"{tmp_path}/shards", rows_per_file=50)

    stored_df = spark.read.parquet(f"{tmp_path}/shards")
    assert collect_sorted(stored_df, *sharded_df.columns) == collect_sorted(
        assign_shards(docs_df.coalesce(1), 3)
    )
    assert_contiguous_slots(collect_sorted(stored_df, "shard", "slot"))
    for file in tmp_path.glob("shards/*/*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots[0] % 50 == 0 and slots == list(
            range(slots[0], slots[0] + len(slots))
        )
    assert assign_shards(docs_df.limit(0), 3).isEmpty()
