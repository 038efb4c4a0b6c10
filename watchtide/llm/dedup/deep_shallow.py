"""Deep-shallow suffix sorting, based on Manzini and Ferragina (Algorithmica 40, 2004).

Multikey quicksort sorts suffixes up to a shallow depth. Suffixes that are still tied share a long
prefix, which is slow for quicksort, so each tied group is sorted with a blind trie instead. Every
step processes all unsorted groups at once, which keeps the work vectorized in NumPy.
"""

from typing import NamedTuple

import numpy as np

from watchtide.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    find_runs,
)
from watchtide.llm.text import CELL_BYTES, Texts

_POWERS_OF_256 = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


class _Groups(NamedTuple):
    """Groups of suffixes that share a prefix of ``depths`` bytes and start at ``slots`` in the suffix array."""

    suffixes: np.ndarray
    sizes: np.ndarray
    slots: np.ndarray
    depths: np.ndarray

    def where(self, mask: np.ndarray) -> "_Groups":
        members = np.flatnonzero(np.repeat(mask, self.sizes))
        groups = np.flatnonzero(mask)
        return _Groups(
            self.suffixes[members],
            self.sizes[groups],
            self.slots[groups],
            self.depths[groups],
        )


def _concat_groups(parts: list[_Groups]) -> _Groups:
    return _Groups(*map(np.concatenate, zip(*parts)))


def _partition(cells: np.ndarray, groups: _Groups, rng: np.random.Generator) -> _Groups:
    """Run one multikey quicksort step: a three-way partition of each group on its next eight bytes."""
    starts = counts_to_offsets(groups.sizes)[:-1]
    group_ids = counts_to_parent_indices(groups.sizes)
    keys = cells[groups.suffixes + groups.depths[group_ids]]
    pivots = keys[starts + rng.integers(groups.sizes)][group_ids]
    parts, slots = [], groups.slots
    for mask, depth_increment in (
        (keys < pivots, 0),
        (keys == pivots, CELL_BYTES),
        (keys > pivots, 0),
    ):
        members = np.flatnonzero(mask)
        sizes = np.bincount(group_ids[members], minlength=len(starts))
        non_empty = np.flatnonzero(sizes)
        depths = groups.depths[non_empty] + depth_increment
        parts.append(
            _Groups(
                groups.suffixes[members], sizes[non_empty], slots[non_empty], depths
            )
        )
        slots = slots + sizes
    return _concat_groups(parts)


def _skip_common_prefix(cells: np.ndarray, nodes: _Groups, depth: int) -> _Groups:
    """Advance each trie node to the first byte at which its suffixes differ, up to ``depth``."""
    node_ids = counts_to_parent_indices(nodes.sizes)
    node_starts = counts_to_offsets(nodes.sizes)[node_ids]
    branch_depths = np.full(len(nodes.sizes), depth)
    for offset in range(nodes.depths.min(), depth, CELL_BYTES):
        keys = cells[offset:][nodes.suffixes]
        diff_bits = keys ^ keys[node_starts]
        mismatches = np.flatnonzero(diff_bits)
        equal_bytes = CELL_BYTES - np.searchsorted(
            _POWERS_OF_256, diff_bits[mismatches], "right"
        )
        np.minimum.at(branch_depths, node_ids[mismatches], offset + equal_bytes)
    return nodes._replace(depths=branch_depths)


def _split_trie_nodes(data: np.ndarray, nodes: _Groups) -> _Groups:
    """Return the children of the trie nodes in sorted order. In a blind trie, a single byte selects the child."""
    node_ids = counts_to_parent_indices(nodes.sizes)
    edges = node_ids * 256 + data[nodes.suffixes + nodes.depths[node_ids]]
    order = np.argsort(edges)
    starts, sizes = find_runs(edges[order])
    parents = node_ids[starts]
    slots = nodes.slots[parents] + starts - counts_to_offsets(nodes.sizes)[parents]
    return _Groups(nodes.suffixes[order], sizes, slots, nodes.depths[parents] + 1)


def sort_suffixes(
    texts: Texts,
    suffixes: np.ndarray,
    bucket_sizes: np.ndarray,
    depth: int,
    shallow_depth: int = 16,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each bucket of ``suffixes`` by their first ``depth`` bytes. Every suffix must be at least that long.

    Returns the suffix array and the start index of each run of equal suffixes in it.
    """
    cells = texts.cells(">").astype(np.uint64)
    rng = np.random.default_rng(0)
    groups = _Groups(
        suffixes,
        bucket_sizes,
        counts_to_offsets(bucket_sizes)[:-1],
        np.zeros_like(bucket_sizes),
    )
    empty_groups = groups.where(np.zeros(len(bucket_sizes), bool))

    shallow_sorted = [empty_groups]
    while len(groups.sizes):
        unsorted = (groups.sizes > 1) & (
            groups.depths + CELL_BYTES <= min(shallow_depth, depth)
        )
        shallow_sorted.append(groups.where(~unsorted))
        groups = _partition(cells, groups.where(unsorted), rng)

    nodes = _concat_groups(shallow_sorted)
    leaves = [empty_groups]
    while len(nodes.sizes):
        nodes = _skip_common_prefix(cells, nodes, depth)
        leaves.append(nodes.where(nodes.depths == depth))
        nodes = _split_trie_nodes(texts.data, nodes.where(nodes.depths < depth))

    sorted_groups = _concat_groups(leaves)
    suffix_array = np.empty_like(suffixes)
    suffix_array[concat_ranges(sorted_groups.slots, sorted_groups.sizes)] = (
        sorted_groups.suffixes
    )
    return suffix_array, np.sort(sorted_groups.slots)
