"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), up to a fixed depth.

Suffixes are bucketed by their leading bytes and ordered by multikey quicksort to a shallow depth.
Groups that are still tied have long common prefixes and are sorted with blind tries. Each step is
vectorised across all unsorted groups, so the loops iterate over rounds rather than suffixes.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from orbitmart.llm.arrays import (
    lengths_to_bounds,
    segment_ids,
    concat_ranges,
    run_bounds,
    sort_hashes,
)

KEY_BYTES = 8

_SHALLOW_BYTES = 24
_BUCKET_MASK = 0xFFFF_FFFF_FF00_0000
_LEADING_ZEROS = np.array([8 - value.bit_length() for value in range(256)])


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Returns the suffix array and the bounds of its runs of equal prefixes. Every suffix must have
    at least ``depth`` bytes, and ``depth`` must exceed ``KEY_BYTES``.
    """
    if not len(starts):
        return starts, np.zeros(1, np.int64)
    keys = sliding_window_view(data, KEY_BYTES).view(">u8")[:, 0].astype(np.uint64)
    shallow_depth = min(_SHALLOW_BYTES, (depth - 1) // KEY_BYTES * KEY_BYTES)
    buckets, order = sort_hashes(keys[starts] & _BUCKET_MASK)
    suffixes = starts[order]
    group_starts, sizes = _multikey_quicksort(
        keys, suffixes, run_bounds(buckets), shallow_depth
    )

    positions = concat_ranges(group_starts, sizes)
    tied_suffixes = suffixes[positions]
    tries = _BlindTries(
        sliding_window_view(data, depth - shallow_depth)[tied_suffixes + shallow_depth],
        sizes,
    )
    ranks = np.repeat(group_starts, sizes) + tries.count_smaller()
    suffixes[positions] = tied_suffixes[np.argsort(ranks, kind="stable")]

    is_boundary = np.ones(len(suffixes) + 1, bool)
    is_boundary[positions] = False
    is_boundary[ranks] = True
    return suffixes, np.flatnonzero(is_boundary)


def _multikey_quicksort(
    keys: np.ndarray, suffixes: np.ndarray, bucket_bounds: np.ndarray, max_depth: int
):
    """Sort bucketed ``suffixes`` in place and return the start and size of each tied group."""
    starts = bucket_bounds[:-1]
    sizes = np.diff(bucket_bounds)
    depths = np.zeros(len(bucket_bounds) - 1, np.int64)
    tied_groups, rng = [], np.random.default_rng(0)
    while len(starts):
        at_max_depth = np.flatnonzero((sizes > 1) & (depths == max_depth))
        tied_groups.append((starts[at_max_depth], sizes[at_max_depth]))
        unsorted = np.flatnonzero((sizes > 1) & (depths < max_depth))
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]

        group_ids = segment_ids(sizes)
        offsets = lengths_to_bounds(sizes)[:-1]
        positions = (starts - offsets)[group_ids] + np.arange(len(group_ids))
        active_suffixes = suffixes[positions]
        values = keys[active_suffixes + depths[group_ids]]
        pivots = values[offsets + (sizes * rng.random()).astype(np.int64)][group_ids]
        partition_ids = 3 * group_ids + (values >= pivots) + (values > pivots)
        suffixes[positions] = active_suffixes[np.argsort(partition_ids, kind="stable")]

        sizes = np.bincount(partition_ids)
        non_singletons = np.flatnonzero(sizes > 1)
        starts = positions[lengths_to_bounds(sizes)[non_singletons]]
        sizes = sizes[non_singletons]
        parent_ids = non_singletons // 3
        depths = depths[parent_ids] + KEY_BYTES * (non_singletons - 3 * parent_ids == 1)
    starts, sizes = map(np.concatenate, zip(*tied_groups))
    order = np.argsort(starts, kind="stable")
    return starts[order], sizes[order]


class _BlindTries:
    """One binary blind trie for each group of equal-length strings.

    A node stores only the position of the bit that it branches on. ``links`` holds the roots
    followed by two children per node; a link is a node index, or ``~string_id`` for a leaf.
    """

    def __init__(self, strings: np.ndarray, sizes: np.ndarray):
        self.strings = strings
        self.roots = segment_ids(sizes)
        self.n_roots = len(sizes)
        self.links = np.append(
            ~lengths_to_bounds(sizes)[:-1], np.zeros(2 * len(strings), np.int64)
        )
        self.branch_bits = np.zeros(len(strings), np.int64)
        self.n_nodes = 0
        pending = np.flatnonzero(self.roots[1:] == self.roots[:-1]) + 1
        while len(pending):
            pending = self._insert(pending)

    def count_smaller(self) -> np.ndarray:
        """Return, for each string, the number of strictly smaller strings in its group."""
        counts = np.zeros(len(self.strings), np.int64)
        string_ids = np.arange(len(self.strings))
        nodes = self.links[self.roots]
        while (is_internal := nodes >= 0).any():
            string_ids = string_ids[is_internal]
            nodes = nodes[is_internal]
            right = self._bit(string_ids, self.branch_bits[nodes])
            counts[string_ids] += (
                right * np.bincount(nodes[right == 0], None, self.n_nodes)[nodes]
            )
            nodes = self.links[self.n_roots + 2 * nodes + right]
        return counts

    def _insert(self, string_ids: np.ndarray) -> np.ndarray:
        """Insert at most one string per link, skipping duplicates; return the ids still pending."""
        max_bits = np.full(len(string_ids), 8 * self.strings.shape[1])
        leaves = ~self.links[self._descend(string_ids, max_bits)]
        diffs = self.strings.take(string_ids, 0) ^ self.strings.take(leaves, 0)
        byte_offsets = (diffs != 0).argmax(axis=1)
        first_diffs = diffs[np.arange(len(string_ids)), byte_offsets]
        unseen = np.flatnonzero(first_diffs)
        string_ids = string_ids[unseen]
        bits = 8 * byte_offsets[unseen] + _LEADING_ZEROS[first_diffs[unseen]]

        links, selected = np.unique(self._descend(string_ids, bits), return_index=True)
        nodes = self.n_nodes + np.arange(len(links))
        right = self._bit(string_ids[selected], bits[selected])
        self.branch_bits[nodes] = bits[selected]
        self.links[self.n_roots + 2 * nodes + right] = ~string_ids[selected]
        self.links[self.n_roots + 2 * nodes + 1 - right] = self.links[links]
        self.links[links] = nodes
        self.n_nodes += len(nodes)
        return np.delete(string_ids, selected)

    def _descend(self, string_ids: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return the link each string reaches via the nodes that branch before its bit limit."""
        links = self.roots[string_ids]
        active = np.arange(len(string_ids))
        while len(active):
            active = active[self.links[links[active]] >= 0]
            nodes = self.links[links[active]]
            below_limit = self.branch_bits[nodes] < bit_limits[active]
            active = active[below_limit]
            nodes = nodes[below_limit]
            right = self._bit(string_ids[active], self.branch_bits[nodes])
            links[active] = self.n_roots + 2 * nodes + right
        return links

    def _bit(self, string_ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self.strings[string_ids, bits >> 3] >> (7 - (bits & 7)) & 1
