"""Build suffix arrays over token streams and find n-grams shared across pages."""

import numpy as np


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order.

    Uses prefix doubling (Larsson and Sadakane, 2007): each pass sorts only the suffixes still tied,
    by the rank of what follows their common prefix. In prose, few ties remain after two passes.
    """
    num_tokens = len(tokens)
    order = np.arange(num_tokens)
    tied = np.arange(num_tokens)
    keys = tokens
    # A suffix's rank is the start index of its tie group plus one; the empty suffix has rank 0.
    ranks = np.zeros(num_tokens + 1, np.int64)
    depth = 1
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = order[tied][key_order]
        keys = keys[key_order]
        order[tied] = suffixes
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0)) + 1
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        suffixes = order[tied]
        keys = (
            ranks[suffixes] * (num_tokens + 1)
            + ranks[np.minimum(suffixes + depth, num_tokens)]
        )
        depth *= 2
    return order


def find_shared_runs(
    tokens: np.ndarray, page_ids: np.ndarray, length: int, min_pages: int
) -> np.ndarray:
    """Return one start offset per run of ``length`` tokens found on at least ``min_pages`` pages.

    ``tokens`` holds the concatenated pages and ``page_ids`` maps each token to its page. Suffixes
    that start with the same run are adjacent in the suffix array. A longer repeat is the union of
    the runs it contains.
    """
    starts = build_suffix_array(tokens)
    starts = starts[starts + length <= len(tokens)]
    starts = starts[page_ids[starts] == page_ids[starts + length - 1]]
    # Find adjacent suffixes whose longest common prefix is at least `length` tokens.
    matches = np.arange(1, len(starts))
    for offset in reversed(range(length)):
        matches = matches[
            tokens[starts[matches] + offset] == tokens[starts[matches - 1] + offset]
        ]
    is_group_start = np.ones(len(starts), bool)
    is_group_start[matches] = False
    run_ids = np.cumsum(is_group_start) - 1
    is_frequent = np.bincount(run_ids)[run_ids] >= min_pages
    page_counts = count_pages(
        run_ids[is_frequent], page_ids[starts[is_frequent]], is_group_start.sum()
    )
    return starts[is_group_start][page_counts >= min_pages]


def count_pages(run_ids: np.ndarray, page_ids: np.ndarray, num_runs: int) -> np.ndarray:
    """Count the distinct pages for each of ``num_runs`` runs, given all their occurrences."""
    return np.bincount(np.unique(run_ids << 32 | page_ids) >> 32, minlength=num_runs)
