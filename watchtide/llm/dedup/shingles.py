"""Document shingle sets and batched Jaccard comparison between groups of them."""

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from watchtide.llm import arrays
from watchtide.llm.text import Texts, Words, rolling_hashes

_COLUMNS_PER_CHUNK = 4096


def compute_shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingles as 64-bit hashes.

    A non-blank text with fewer than ``width`` words has a single shingle.
    """
    words = Words.of(Texts.of(pc.ascii_lower(column)))
    shingles = rolling_hashes(words.hashes, width).view(np.int64)

    def get_text_shingles(start: int, length: int) -> np.ndarray:
        if length >= width:
            return arrays.distinct(shingles[start : start + length - width + 1])
        return rolling_hashes(
            words.hashes[start : start + length], max(length, 1)
        ).view(np.int64)

    return list(map(get_text_shingles, words.starts.tolist(), words.lengths.tolist()))


def compute_set_digests(sets: list[np.ndarray]) -> pa.BinaryArray:
    return pa.array(
        [hashlib.blake2b(tokens, digest_size=16).digest() for tokens in sets],
        pa.binary(),
    )


def sets_to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return arrays.to_list_array(
        np.concatenate(sets), np.array([len(tokens) for tokens in sets])
    )


class Sets(NamedTuple):
    """A batch of shingle sets: their ids, document counts, sizes and concatenated tokens."""

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of_each(cls, column: pa.ListArray) -> Iterator["Sets"]:
        members = column.flatten()
        ids = arrays.flatten_struct_field(column, "set_id")
        copies = arrays.flatten_struct_field(column, "copies")
        token_lists = pc.struct_field(members, "tokens")
        sizes = arrays.list_lengths(token_lists).astype(np.int64)
        tokens = token_lists.flatten().to_numpy()
        row_offsets = arrays.counts_to_offsets(arrays.list_lengths(column))
        token_offsets = arrays.counts_to_offsets(sizes)
        for start, end in zip(row_offsets, row_offsets[1:]):
            yield cls(
                ids[start:end],
                copies[start:end],
                sizes[start:end],
                tokens[token_offsets[start] : token_offsets[end]],
            )

    def where(self, mask: np.ndarray) -> "Sets":
        tokens = self.tokens[np.repeat(mask, self.sizes)]
        return Sets(self.ids[mask], self.copies[mask], self.sizes[mask], tokens)

    def overlaps(self, vocabulary: np.ndarray) -> np.ndarray:
        """Count the tokens of each set that are in the sorted ``vocabulary``."""
        in_vocab = arrays.lookup_sorted(vocabulary, self.tokens)[1]
        return np.bincount(
            arrays.counts_to_parent_indices(self.sizes)[in_vocab],
            minlength=len(self.ids),
        )

    def matrix(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return a binary incidence matrix with a row per set and a column per token of the sorted ``vocabulary``."""
        in_range = np.flatnonzero(
            (self.tokens >= vocabulary[0]) & (self.tokens <= vocabulary[-1])
        )
        columns, in_vocab = arrays.lookup_sorted(vocabulary, self.tokens[in_range])
        matrix = np.zeros((len(self.ids), len(vocabulary)), np.float32)
        matrix[
            arrays.counts_to_parent_indices(self.sizes)[in_range[in_vocab]],
            columns[in_vocab],
        ] = 1
        return matrix


def find_links_between(
    queries: Sets, members: Sets, vocabulary: np.ndarray, percent: int
) -> np.ndarray:
    """Return the adjacency matrix of query-member pairs with a Jaccard similarity of at least ``percent``.

    ``vocabulary`` must contain every token that they share.
    """
    intersection = np.zeros((len(queries.ids), len(members.ids)), np.int64)
    for start in range(0, len(vocabulary), _COLUMNS_PER_CHUNK):
        vocab_chunk = vocabulary[start : start + _COLUMNS_PER_CHUNK]
        member_matrix = members.matrix(vocab_chunk)
        intersection += (
            (member_matrix if queries is members else queries.matrix(vocab_chunk))
            @ member_matrix.T
        ).astype(np.int64)
    union = queries.sizes[:, None] + members.sizes - intersection
    return (100 * intersection >= percent * union) & (
        queries.ids[:, None] != members.ids
    )


def find_links_within(members: Sets, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the adjacency matrix of ``members`` and the minimum id in each member's connected component."""
    tokens = np.sort(members.tokens)
    shared_tokens = arrays.distinct(tokens[1:][tokens[1:] == tokens[:-1]])
    adjacency = find_links_between(members, members, shared_tokens, percent)
    return (
        adjacency,
        min_reachable_ids(
            adjacency | np.eye(len(adjacency), dtype=bool), members.ids, members.ids
        )[0],
    )


def min_reachable_ids(
    adjacency: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray
) -> list[np.ndarray]:
    """Return the minimum id reachable from each row and each column of ``adjacency``, by label propagation."""
    while True:
        column_ids = np.minimum(
            column_ids, np.where(adjacency, row_ids[:, None], column_ids).min(axis=0)
        )
        new_row_ids = np.where(adjacency, column_ids, row_ids[:, None]).min(axis=1)
        if (new_row_ids == row_ids).all():
            return [row_ids, column_ids]
        row_ids = new_row_ids
