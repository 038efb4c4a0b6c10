"""Feature vectors for the block classifier: tag path, hashed bag of words and shape features."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from watchtide.llm import arrays
from watchtide.llm.extraction.blocks import (
    BLOCK_TAGS,
    SECTION_KEYWORDS,
    PATH_BITS,
    Block,
    DomContext,
)
from watchtide.llm.text import Texts, Words

WORD_HASH_BUCKETS = 32
_TAG_INDICES = {tag: index for index, tag in enumerate(BLOCK_TAGS)}
_SECTION_INDICES = {
    section: index for index, section in enumerate(["", *SECTION_KEYWORDS])
}


def _encode_tag_paths(contexts: list[DomContext]) -> np.ndarray:
    """Encode each context as its path bits followed by its one-hot tag and one-hot section."""
    num_bytes = -(-PATH_BITS // 8)
    packed = np.frombuffer(
        b"".join(context.path.to_bytes(num_bytes, "little") for context in contexts),
        np.uint8,
    )
    bits = np.unpackbits(
        packed.reshape(-1, num_bytes), axis=1, count=PATH_BITS, bitorder="little"
    )
    tags = np.eye(len(_TAG_INDICES), dtype=np.uint8)[
        [_TAG_INDICES[context.tag] for context in contexts]
    ]
    sections = np.eye(len(_SECTION_INDICES), dtype=np.uint8)[
        [_SECTION_INDICES[context.part] for context in contexts]
    ]
    return np.hstack([bits, tags, sections])


def _encode_hashed_words(words: Words) -> np.ndarray:
    """Return the smoothed fraction of each block's words in each hash bucket."""
    buckets = arrays.counts_to_parent_indices(words.lengths) * WORD_HASH_BUCKETS + (
        words.hashes & (WORD_HASH_BUCKETS - 1)
    ).view(np.int64)
    counts = np.bincount(
        buckets, minlength=len(words.lengths) * WORD_HASH_BUCKETS
    ).reshape(-1, WORD_HASH_BUCKETS)
    return counts / (words.lengths[:, None] + 2)


def _compute_shape_features(
    blocks: list[Block], word_counts: np.ndarray, page_sizes: list[int]
) -> np.ndarray:
    """Compute each block's length, link density, end punctuation, and relation to its container and previous block."""
    page_indices = arrays.counts_to_parent_indices(page_sizes)
    page_starts = arrays.counts_to_offsets(page_sizes)[:-1]
    link_density = np.array([block.link_share for block in blocks])
    depths = np.array([block.place.depth for block in blocks])
    container_ids = np.unique(
        (page_indices << 32) + [block.place.container for block in blocks],
        return_inverse=True,
    )[1]
    non_link_words = (
        np.bincount(container_ids, word_counts * (1 - link_density))[container_ids] + 1
    )
    same_container = np.diff(container_ids, prepend=-1) == 0
    depth_delta = np.tanh(np.diff(depths, prepend=0))
    depth_delta[page_starts] = 0
    ends_sentence = [block.text[-1] in ".!?" for block in blocks]
    container_weight = (
        non_link_words / np.maximum.reduceat(non_link_words, page_starts)[page_indices]
    )
    return np.column_stack(
        [
            np.tanh(word_counts / 30),
            link_density,
            ends_sentence,
            container_weight,
            same_container,
            depth_delta,
        ]
    )


def compute_block_features(pages: list[list[Block]]) -> np.ndarray:
    """Return a feature matrix with one row per block. Every page must have at least one block."""
    blocks = list(chain.from_iterable(pages))
    words = Words.of(
        Texts.of(
            pc.ascii_lower(pa.array([block.text for block in blocks], pa.string()))
        )
    )
    path_features = _encode_tag_paths([block.place for block in blocks])
    shape_features = _compute_shape_features(
        blocks, words.lengths, list(map(len, pages))
    )
    return np.hstack(
        [path_features, _encode_hashed_words(words), shape_features], dtype=np.float32
    )
