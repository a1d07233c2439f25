"""Joins that stay parallel when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

# Maximum number of rows that `mark_candidates` broadcasts, regardless of input size.
FILTER_WORDS = 2**20


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join skewed rows to a computed lookup table that has one row per key.

    Adaptive query execution broadcasts a small side and otherwise splits skewed partitions across
    tasks, but it can only split them if each side has its own shuffle before the join. An aggregate
    on the join key would skip that shuffle, leaving the hot key in a single task. Rebalancing the
    lookup side restores the shuffle. A materialised table does not need this and can be joined
    directly.
    """
    return rows.join(
        lookup.hint("rebalance"), keys if isinstance(keys, str) else list(keys), how
    )


def join_lookup_null_safe(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like `join_lookup`, but null keys match each other, as they do when grouping.

    Also use this when the result is then grouped by the same keys. After a plain join, Spark would
    skip skew handling to save that shuffle; joining on a derived column prevents this.
    """
    join_key = struct(*keys)
    keyed_lookup = lookup.withColumn("_group", join_key).drop(*keys)
    return join_lookup(
        rows.withColumn("_group", join_key), keyed_lookup, "_group", how
    ).drop("_group")


def join_nullable_key(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str = "txn_id"
) -> DataFrame:
    """Left join on an integer key that is often null, such as a transaction's terminal ID.

    Null keys never match, but a shuffle would send them all to one partition. To avoid that skew,
    they are salted with a hash of ``spread_by``.
    """
    salted_key = coalesce(key, xxhash64(spread_by))
    join_condition = (salted_key == col("_key")) & col(key).isNotNull()
    return rows.join(
        lookup.withColumnRenamed(key, "_key"), join_condition, "left"
    ).drop("_key")


def mark_candidates(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for every row whose key is in ``other``, with some false positives.

    Uses a Bloom filter, so ``rows`` is not shuffled, but an exact check must follow. The false
    positive rate rises beyond roughly ten million keys, which only affects performance.
    """
    word_index, mask = _bloom_filter_bits(
        [col(key).cast(rows.schema[key].dataType) for key in keys]
    )
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    word_index, mask = _bloom_filter_bits(keys)
    is_candidate = zeroifnull("_bits").bitwiseAND(mask) == mask
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    return joined.select(*rows.columns, is_candidate.alias(flag_col))


def split_candidates(
    rows: DataFrame, other: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key may be in ``other`` and those whose key definitely is not."""
    marked = mark_candidates(rows, other, keys, "_candidate")
    is_candidate = col("_candidate")
    return marked.filter(is_candidate).drop("_candidate"), marked.filter(
        ~is_candidate
    ).drop("_candidate")


def replace_by_key(
    rows: DataFrame, deletes: DataFrame, inserts: DataFrame, *keys: str
) -> DataFrame:
    """Remove rows whose key is in ``deletes``, then append ``inserts``.

    Only candidates for deletion are shuffled. ``rows`` and ``deletes`` are read twice.
    """
    candidates, unaffected = split_candidates(rows, deletes, *keys)
    false_positives = candidates.join(deletes, list(keys), "left_anti")
    return unaffected.unionByName(false_positives).unionByName(inserts)


def semi_join(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key appears at least once in ``other``."""
    return join_lookup(rows, other.select(*keys).distinct(), keys, "left_semi").select(
        *rows.columns
    )


def anti_join(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key does not appear in ``other``."""
    return join_lookup(rows, other.select(*keys).distinct(), keys, "left_anti").select(
        *rows.columns
    )


def _bloom_filter_bits(keys: Sequence[Column | str]) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and a mask of the three bits it sets in that word."""
    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", one, position) for position in positions
    )
    return pmod(key_hash, lit(FILTER_WORDS)), bit1.bitwiseOR(bit2).bitwiseOR(bit3)
