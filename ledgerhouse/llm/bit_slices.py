"""Bit-sliced Hamming distance search over 64-bit fingerprints.

A block stores 64 fingerprints as 64 bit planes, where plane b is a word holding bit b of each.
One XOR compares a query bit with the whole block, and bit-sliced counters accumulate all 64
distances in parallel.
"""

from collections.abc import Iterator

import numpy as np

from ledgerhouse.llm.arrays import expand_ranges

BITS = 64
LANES = 64
ALL_LANES = np.uint64(2**LANES - 1)
QUERY_BATCH_SIZE = 1024
PLANES_BETWEEN_CHECKS = 8


def find_pairs_within_radius(
    queries: np.ndarray,
    targets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare query i with ``targets[starts[i]:ends[i]]``, which must not be empty.

    For each bounded batch of queries, yields the query and target indices of the pairs whose
    Hamming distance is at most ``radius``.
    """
    planes = _to_bit_planes(targets)
    for batch_start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = slice(batch_start, batch_start + QUERY_BATCH_SIZE)
        query_idx, block_idx = expand_ranges(
            starts[batch] // LANES, (ends[batch] - 1) // LANES + 1
        )
        query_idx += batch_start
        skip_low = (starts[query_idx] - block_idx * LANES).clip(0).astype(np.uint64)
        skip_high = (
            ((block_idx + 1) * LANES - ends[query_idx]).clip(0).astype(np.uint64)
        )
        masks = (ALL_LANES << skip_low) & (ALL_LANES >> skip_high)
        matches, masks = _within_radius(
            queries[query_idx].view(np.uint64), planes, block_idx, masks, radius
        )
        row, lane = np.nonzero(_unpack_bits(masks))
        yield query_idx[matches[row]], block_idx[matches[row]] * LANES + lane


def _within_radius(
    queries: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of query-block pairs with a match, and the masks of their matching lanes.

    Only lanes set in ``masks`` can match. The counters are initialized with a bias, so that a
    lane's counter overflows exactly when its distance exceeds the radius.
    """
    counter_bits = max(radius.bit_length(), 1)
    bias = 2**counter_bits - 1 - radius
    counters = np.zeros((counter_bits, len(masks)), np.uint64)
    counters[[digit for digit in range(counter_bits) if bias >> digit & 1]] = ALL_LANES
    indices = np.arange(len(masks))

    for bit in range(0, BITS, 2):
        diff0, diff1 = (
            planes[b][blocks] ^ (queries >> b & 1) * ALL_LANES for b in (bit, bit + 1)
        )
        # A carry-save adder adds two difference planes to the least significant counter bit.
        half_sum = diff0 ^ diff1
        carry = diff0 & diff1 | half_sum & counters[0]
        counters[0] ^= half_sum
        for digit in range(1, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        masks = masks & ~carry

        if (bit + 2) % PLANES_BETWEEN_CHECKS == 0:
            active = masks != 0
            indices, queries, blocks, masks = (
                indices[active],
                queries[active],
                blocks[active],
                masks[active],
            )
            counters = counters[:, active]
    return indices, masks


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, indexed by bit and block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    packed = np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)
