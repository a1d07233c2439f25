"""Small NumPy routines that several operators use inside their tasks."""

from collections.abc import Collection

import numpy as np
from xxhash import xxh3_64_intdigest

# 2^64 divided by the golden ratio, the usual odd multiplier for mixing hashes.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Collection[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """A signed 64-bit hash of every stretch of ``length`` consecutive hashes."""
    count = max(len(hashes) - length + 1, 0)
    grams = np.zeros(count, np.uint64)
    for offset in range(length):
        grams *= HASH_MULTIPLIER
        grams += hashes[offset : offset + count]
    return grams.view(np.int64)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every member of the half-open ranges: the index of its range, and the member."""
    sizes = ends - starts
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) + (ends - np.cumsum(sizes))[owners]
