"""Best-fit-decreasing bin packing, run on groups of bounded size.

Following Ding et al., "Fewer Truncations Improve Language Modeling" (2024), open bins are indexed
by their remaining capacity in a segment tree, so placing an item takes logarithmic time in the
sequence length, regardless of the number of open bins.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from ledgerhouse.llm.copies import number_duplicates

GROUP_BYTES = 8 << 20
# Per-row overhead added to the text size, so that groups of empty texts are bounded too.
ROW_BYTES = 16


def texts_with_row_hash(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and a row hash, ``draw``, that differs even for duplicates."""
    numbered = number_duplicates(docs.select("doc_id", "text"), "doc_id")
    return numbered.select(
        "doc_id", xxhash64("doc_id", "text", "copy").alias("draw"), "text"
    )


def group_for_packing(
    chunks: DataFrame, docs: DataFrame, group_bytes: int
) -> GroupedData:
    """Hash-partition document chunks into groups covering about ``group_bytes`` of text each.

    The key is ``token_offset`` plus the ``draw`` hash from `texts_with_row_hash`. Each group is
    therefore stable across retries and a uniform sample of chunk lengths, regardless of sources,
    duplicate rows or very long texts. Packing by group costs about one partly filled bin per group.
    """
    row_bytes = coalesce(octet_length("text"), lit(0)) + ROW_BYTES
    num_groups = (docs.agg(F.sum(row_bytes)).first()[0] or 0) // group_bytes + 1
    group_id = pmod(xxhash64("draw", "token_offset"), lit(num_groups))
    return chunks.withColumn("group", group_id).drop("draw").groupBy("group")


def pack_best_fit(
    sizes: Sequence[int], max_capacity: int, capacity_for: Callable[[int], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the bin with the least remaining capacity that fits it.

    If none fits, open a bin of ``capacity_for(size)``, which must not exceed ``max_capacity``.
    Returns each item's bin ID, numbered from 0 in creation order, and its offset within the bin.
    """
    open_bins = _OpenBins(max_capacity)
    capacities: list[int] = []
    bin_ids, offsets = np.empty((2, len(sizes)), np.int64)
    for i, size in enumerate(sizes):
        if (best_bin := open_bins.take(size)) is None:
            capacities.append(capacity_for(size))
            best_bin = len(capacities) - 1, capacities[-1]
        bin_id, remaining = best_bin
        bin_ids[i], offsets[i] = bin_id, capacities[bin_id] - remaining
        open_bins.put(bin_id, remaining - size)
    return bin_ids, offsets


class _OpenBins:
    """Max segment tree of open bins. Leaf r is r if a bin has remaining capacity r, else 0."""

    def __init__(self, max_capacity: int) -> None:
        self._leaves = 1 << max_capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def put(self, bin_id: int, remaining: int) -> None:
        if remaining:
            self._with_room[remaining].append(bin_id)
            self._set_leaf(remaining, remaining)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fitting bin for ``size``, if any; return its ID and remaining capacity."""
        if self._tree[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < size)
        remaining = node - self._leaves
        bin_id = self._with_room[remaining].pop()
        if not self._with_room[remaining]:
            self._set_leaf(remaining, 0)
        return bin_id, remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        self._tree[node] = value
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])
