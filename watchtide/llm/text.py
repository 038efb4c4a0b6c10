"""Vectorised word tokenisation and hashing for text batches stored in a single byte buffer."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from watchtide.llm.arrays import counts_to_offsets, concat_ranges

CELL_BYTES = 8

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_CELL_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(CELL_BYTES + 1)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


class Texts(NamedTuple):
    """Concatenated texts, each followed by a space, with ``CELL_BYTES`` spaces of end padding."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        delimited = pc.binary_join_element_wise(
            column.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        sizes = pc.binary_length(delimited).to_numpy().astype(np.int64)
        offsets = counts_to_offsets(sizes)
        data = np.full(offsets[-1] + CELL_BYTES, ord(" "), np.uint8)
        data[: offsets[-1]] = np.frombuffer(
            delimited.buffers()[2], np.uint8, offsets[-1]
        )
        return cls(data, offsets[:-1], sizes - 1)

    def cells(self, byte_order: str = "<") -> np.ndarray:
        """Return a strided view that reads the eight bytes at each offset as a uint64."""
        return np.ndarray(
            len(self.data) - CELL_BYTES + 1, f"{byte_order}u8", self.data, strides=(1,)
        )

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1


class Words(NamedTuple):
    """Tokenised ``Texts``: offset and hash per word, first word index and word count per text."""

    positions: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: Texts, word_mask: np.ndarray | None = None) -> "Words":
        """Tokenise ``texts``. ``word_mask`` marks word bytes (default: all but ASCII whitespace)."""
        if word_mask is None:
            word_mask = (texts.data != 0x20) & (
                (texts.data < 0x09) | (texts.data > 0x0D)
            )
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        positions = boundaries[0::2].copy()
        sizes = boundaries[1::2] - boundaries[0::2]
        starts = np.searchsorted(positions, texts.starts)
        hashes = _hash_strings(texts.cells(), positions, sizes)
        return cls(positions, hashes, starts, np.diff(starts, append=len(positions)))

    def rows_at(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, word_indices, "right") - 1


def _hash_strings(
    cells: np.ndarray, positions: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    def hash_cells(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        cell = cells[offsets] & _CELL_MASKS[np.minimum(remaining_bytes, CELL_BYTES)]
        return mix64(mix64(cell) + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_cells(positions, sizes)
    long_indices = np.flatnonzero(sizes > CELL_BYTES)
    extra_cell_counts = (sizes[long_indices] - 1) // CELL_BYTES
    string_indices = np.repeat(long_indices, extra_cell_counts)
    cell_offsets = CELL_BYTES * concat_ranges(1, extra_cell_counts)
    np.add.at(
        hashes,
        string_indices,
        hash_cells(
            positions[string_indices] + cell_offsets,
            sizes[string_indices] - cell_offsets,
        ),
    )
    return hashes


def rolling_polynomial_sums(
    values: np.ndarray, width: int, step: int = 1
) -> np.ndarray:
    """Compute a polynomial hash of each full window of ``width`` values spaced ``step`` apart."""
    if width == 1:
        return values
    half_sums = rolling_polynomial_sums(values, width // 2, step)
    right_sums = half_sums[width // 2 * step :]
    sums = (
        half_sums[: len(right_sums)]
        * np.uint64(pow(int(GOLDEN_RATIO_64), width // 2, 1 << 64))
        + right_sums
    )
    if width % 2:
        last_values = values[(width - 1) * step :]
        sums = sums[: len(last_values)] * GOLDEN_RATIO_64 + last_values
    return sums


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` consecutive hashes into one hash."""
    return mix64(rolling_polynomial_sums(hashes, width))
