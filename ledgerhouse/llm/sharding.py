"""Stable shard assignment using jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no lookup table is needed. Adding a
shard moves only a proportional share of the rows, all of them to the new shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    floor,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from ledgerhouse.llm.copies import number_duplicates

# The multiplier of the algorithm's linear congruential generator.
MULTIPLIER = np.uint64(2862933555777941757)

SECTIONS = 1 << 16
MAX_SHARDS = 1 << 20


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each 64-bit key to a shard from 0 to ``num_shards - 1``."""
    shard_ids = np.zeros(len(keys), np.int32)
    states = keys.astype(np.uint64)
    active = np.arange(len(keys))
    while len(active):
        states = states * MULTIPLIER + 1
        targets = (shard_ids[active] + 1) * (2.0**31 / ((states >> 33) + 1))
        in_range = targets < num_shards
        states = states[in_range]
        active = active[in_range]
        shard_ids[active] = targets[in_range]
    return shard_ids


def shard_of(key: Column, num_shards: int) -> Column:
    """Return a key's shard. Keys are hashed as strings, so type widening does not move rows."""
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"there must be from 1 to {MAX_SHARDS} shards")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return jump_hash_udf(xxhash64(key.cast("string")))


def assign_shards(rows: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a row hash, giving each shard a deterministic pseudorandom order. To avoid
    numbering a whole shard in one task, the hash splits shards into sections whose cumulative
    counts give their starting slots. This offset table has at most `SECTIONS` rows, or one per
    shard, so it can be broadcast. Duplicate rows are also spread across sections.

    Null is a valid key. Rows with the same key go to the same shard, and every row, including
    duplicates, gets its own slot. Existing ``shard`` and ``slot`` columns are replaced, e.g. when
    resharding; other columns are unchanged. Empty input produces empty output.
    """
    shard = shard_of(col("key"), num_shards)
    rows = rows.drop("shard", "slot")
    hash_cols = [
        f"`{f.name}`"
        for f in rows.schema
        if isinstance(f.dataType, NumericType | StringType)
    ]
    hashed = rows.select(
        struct("*").alias("row"),
        col(key).alias("key"),
        xxhash64(key, *hash_cols).alias("hash"),
    )
    sharded = (
        number_duplicates(hashed, "key")
        .select("row", shard.alias("shard"), xxhash64("hash", "copy").alias("draw"))
        .withColumn("section", pmod("draw", lit(max(SECTIONS // num_shards, 1))))
    )

    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("section"))
    sections = sharded.groupBy("shard", "section").count()
    sections = sections.select(
        "shard", "section", (running_total - col("count")).alias("first_slot")
    )
    rank = row_number().over(Window.partitionBy("shard", "section").orderBy("draw"))
    return (
        sharded.withColumn("rank", rank)
        .join(broadcast(sections), ["shard", "section"], "left")
        .select("row.*", "shard", (col("first_slot") + col("rank") - 1).alias("slot"))
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write `assign_shards` output to a new directory, partitioned as ``shard=S/shard_part=P``.

    Each part is one sorted file of ``rows_per_file`` consecutive slots, so multiple tasks can write
    a shard in parallel. Any existing ``shard_part`` column is replaced.
    """
    partition_cols = "shard", "shard_part"
    parts = sharded.withColumn("shard_part", floor(col("slot") / rows_per_file))
    ordered = parts.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "slot"
    )
    ordered.write.partitionBy(*partition_cols).parquet(path)
