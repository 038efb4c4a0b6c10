"""SimHash fingerprints of sliding windows, and an index for Hamming radius search.

The index follows Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index
Hashing" (CVPR 2012): two fingerprints that differ in at most r bits differ in at most r // 4 bits
in at least one of their four blocks.
"""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from watchtide.llm import arrays

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
# Selects bit i of byte i, which is the presence flag for block i.
_PRIMARY_BLOCK_MASK = np.uint32(0x08040201)


def sliding_fingerprints(
    features: np.ndarray, widths: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width in ascending order, with the SimHash of every window of that many feature hashes.

    A bit is set if at least half of the features have it set. All 64 counters of a window are updated
    together, as two's complement bit planes that store the number of ones minus half the width.
    """
    sign, planes = np.zeros_like(features), []
    for width in range(1, min(max(widths), len(features)) + 1):
        if width.bit_length() > len(planes) + 1:
            planes.append(sign.copy())
        sign, *planes = (
            plane[: len(features) - width + 1] for plane in (sign, *planes)
        )
        if width % 2:
            carry = ~features[width - 1 :]
            for plane in planes:
                plane ^= carry
                carry &= plane
        else:
            carry = features[width - 1 :]
            for plane in planes:
                carry, flipped = carry & plane, carry
                plane ^= flipped
        sign ^= carry
        if width in widths:
            yield width, ~sign


def fingerprint(features: np.ndarray) -> np.uint64:
    """Return the SimHash of all ``features``."""
    bit_counts = np.unpackbits(features.view(np.uint8).reshape(-1, 8), axis=1).sum(
        axis=0
    )
    return np.packbits(2 * bit_counts >= len(features)).view(np.uint64)[0]


class HammingIndex:
    """Inverted index that maps each block value to the fingerprints whose block is within ``radius // 4`` bits."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        )
        blocks = (
            fingerprints.view(np.uint16).reshape(-1, _BLOCKS)
            + np.arange(_BLOCKS) * _BLOCK_VALUES
        )
        keys = (blocks[:, :, None] ^ flip_masks).ravel()
        counts = np.bincount(keys, minlength=_BLOCKS * _BLOCK_VALUES)
        self._postings = (np.argsort(keys) // (_BLOCKS * len(flip_masks))).astype(
            np.int32
        )
        self._offsets = arrays.counts_to_offsets(counts).astype(np.int32)
        # Presence bitmap with one bit per value and block, small enough to stay in the CPU cache.
        self._listed = pa.array(
            np.packbits(counts.reshape(_BLOCKS, -1) > 0, axis=0, bitorder="little")[0]
        )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all pairs within the radius. May contain duplicates."""
        values = queries.view(np.uint16)
        presence = (
            pc.take(self._listed, values, boundscheck=False).to_numpy().view(np.uint32)
            & _PRIMARY_BLOCK_MASK
        )
        candidates = np.flatnonzero(presence != 0)
        values = queries[candidates].view(np.uint16)
        hits = np.flatnonzero(presence[candidates].view(np.uint8) != 0)
        keys = (hits & (_BLOCKS - 1)) * _BLOCK_VALUES + values[hits]
        starts = self._offsets[keys]
        counts = self._offsets[keys + 1] - starts
        query_ids = np.repeat(candidates[hits // _BLOCKS], counts)
        entry_ids = self._postings[arrays.concat_ranges(starts, counts)]
        matches = np.flatnonzero(
            np.bitwise_count(queries[query_ids] ^ self._fingerprints[entry_ids])
            <= self._radius
        )
        return query_ids[matches], entry_ids[matches]
