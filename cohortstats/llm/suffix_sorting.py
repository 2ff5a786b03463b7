"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across groups.

Suffixes are bucketed by their first two bytes. Multikey quicksort then sorts each bucket to a
shallow depth, and blind tries sort the groups that are still tied. A *group* is a set of suffixes
that occupies a contiguous range of the suffix array; its *rank* is the start index of that range.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cohortstats.llm.buffers import sliding_uint64_view

SHALLOW_BYTES = 24


class SuffixArray(NamedTuple):
    """Suffix sort result. ``order`` holds the indices of the input suffixes in ascending order.

    ``runs`` holds the positions in ``order`` where each run of equal suffixes starts.
    """

    order: np.ndarray
    runs: np.ndarray


def sort_suffixes(text: np.ndarray, starts: np.ndarray, depth: int) -> SuffixArray:
    """Sort the suffixes of a byte array that begin at ``starts`` by their first ``depth`` bytes.

    ``depth`` must be at least 8, and every suffix must be at least ``depth`` bytes long.
    """
    if not len(starts):
        return SuffixArray(np.empty(0, np.int64), np.empty(0, np.int64))
    shallow_depth = min(SHALLOW_BYTES, depth - depth % 8)
    ranks = _multikey_quicksort(text, starts, shallow_depth)
    tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    if depth > shallow_depth:
        tails = sliding_window_view(text, depth - shallow_depth)[
            starts[tied] + shallow_depth
        ]
        ranks[tied] = _blind_trie_sort(tails, ranks[tied])
    order = np.argsort(ranks)
    return SuffixArray(order, np.flatnonzero(np.diff(ranks[order], prepend=-1)))


def _multikey_quicksort(
    text: np.ndarray, starts: np.ndarray, max_depth: int
) -> np.ndarray:
    """Rank suffixes by their first ``max_depth`` bytes. Ties share a rank.

    Each pass does a three-way partition of every active group around a pivot, comparing eight
    bytes at a time. Only the partition equal to the pivot advances to the next eight bytes.
    """
    words = sliding_uint64_view(text, ">")
    ranks = np.empty(len(starts), np.int64)
    # The last member of a group becomes its pivot, so shuffling once gives random pivots.
    suffix = np.random.default_rng(0).permutation(len(starts))
    key = words[starts[suffix]].astype(np.uint64)
    group = (key >> 48).astype(np.int64)
    size = np.bincount(group)
    group_rank = np.cumsum(size) - size
    depth = np.zeros(len(size), np.int64)
    while len(suffix):
        pivots = np.empty(len(group_rank), np.uint64)
        pivots[group] = key
        pivot = pivots[group]
        equal = key == pivot
        partition = 3 * group + ((key > pivot).view(np.int8) * 2 + equal)
        size = np.bincount(partition, minlength=3 * len(group_rank)).reshape(-1, 3)
        group_rank = (group_rank[:, None] + np.cumsum(size, axis=1) - size).ravel()
        depth = (depth[:, None] + [0, 8, 0]).ravel()

        is_active = (size.ravel() > 1) & (depth < max_depth)
        pending = is_active[partition]
        done = np.flatnonzero(~pending)
        to_advance = np.flatnonzero(pending & equal)
        ranks[suffix[done]] = group_rank[partition[done]]
        key[to_advance] = words[
            starts[suffix[to_advance]] + depth[partition[to_advance]]
        ]
        suffix = suffix[pending]
        key = key[pending]
        group = (np.cumsum(is_active) - 1)[partition[pending]]
        group_rank = group_rank[is_active]
        depth = depth[is_active]
    return ranks


def _blind_trie_sort(tails: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Refine the ranks of tied suffixes by their remaining bytes (one row of ``tails`` each).

    Each group is the root of a blind trie, built level by level. A node skips the common prefix of
    its suffixes and branches on the first differing byte, so a long prefix takes only one step.
    Children are ranked from left to right, and each leaf holds equal suffixes.
    """
    ranks, width = ranks.copy(), tails.shape[1]
    suffix = np.arange(len(tails))
    node_rank, node = np.unique(ranks, return_inverse=True)
    while len(suffix):
        representative = np.empty(len(node_rank), np.int64)
        representative[node] = suffix
        differs = tails[suffix] != tails[representative[node]]
        lcp = np.full(len(node_rank), width)
        np.minimum.at(
            lcp, node, np.where(differs.any(axis=1), differs.argmax(axis=1), width)
        )

        is_internal = lcp[node] < width
        suffix = suffix[is_internal]
        node = node[is_internal]
        branch = 256 * node + tails[suffix, lcp[node]]
        edges, node, size = np.unique(branch, return_inverse=True, return_counts=True)
        parent = edges // 256
        offsets = np.cumsum(size) - size
        node_rank = (
            node_rank[parent] + offsets - offsets[np.searchsorted(parent, parent)]
        )
        ranks[suffix] = node_rank[node]
        tied = size[node] > 1
        suffix, node = suffix[tied], node[tied]
    return ranks
