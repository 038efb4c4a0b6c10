"""Find benchmark items in documents using SimHash candidates verified by weighted Jaccard similarity.

Every item-sized sliding window of each document is fingerprinted and looked up in a Hamming index,
which finds verbatim matches. No Hamming radius covers all edited copies, so for items without an
exact match, windows containing one of their prefix shingles are also verified (prefix filtering).
This leaves no false negatives at the similarity threshold. The corpus is never shuffled: items are
broadcast in blocks of bounded size, with one corpus scan per block.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.llm import arrays
from watchtide.llm.corpus import select_document_texts, coalesce_to_empty
from watchtide.llm.decontamination.simhash import (
    HammingIndex,
    fingerprint,
    sliding_fingerprints,
)
from watchtide.llm.text import Texts, Words, rolling_hashes
from watchtide.sources.scratch import Workspace, materialize

_PASSAGE_SCHEMA = "item_id long, wording long, passage long, width long, fingerprint long, shingles array<long>"
_MATCH_SCHEMA = "doc_id long, item_id long, similarity double"

# Non-ASCII punctuation and spaces from the Latin-1, General Punctuation and CJK blocks.
_UNICODE_SEPARATOR_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_WORD_BYTE_MASK = np.array(
    [
        re.match(rb"[0-9a-z\x80-\xff]", bytes([value])) is not None
        for value in range(256)
    ]
)
# Use word bigrams as SimHash features. Common unigrams would make all fingerprints similar.
_FEATURE_WORDS = 2
_WINDOWS_PER_CHUNK = 1 << 15
# Tolerance on weight-sum thresholds, so that floating-point error cannot prune a true match.
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class MatchConfig:
    """Matching parameters. Items longer than ``passage_words`` are split into passages of that length."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11
    passage_words: int = 64

    def __post_init__(self) -> None:
        if not _FEATURE_WORDS <= self.shingle_words <= self.passage_words:
            raise ValueError(
                "shingle_words must be at least 2 and at most passage_words"
            )


def _words(column: pa.Array) -> Words:
    """Tokenize text into lowercase alphanumeric words."""
    texts = Texts.of(
        pc.replace_substring_regex(
            pc.utf8_lower(column), _UNICODE_SEPARATOR_PATTERN, " "
        )
    )
    return Words.of(texts, _WORD_BYTE_MASK.take(texts.data))


def _split_into_passages(
    batches: arrays.Batches, matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    """Split items into sliding passages with a one-word stride, skipping items shorter than a shingle.

    To keep near-duplicates out of the index, passages are fingerprinted only at a stride of half
    their length. The rest are found through their prefix shingles.
    """
    for batch in arrays.split_batches_by_size(batches):
        words, rows = _words(batch["text"]), []
        for item_id, item_start, item_length in zip(
            batch["item_id"].to_pylist(), words.starts, words.lengths.tolist()
        ):
            passage_length = min(item_length, matching.passage_words)
            if passage_length < matching.shingle_words:
                continue
            item_hash = rolling_hashes(
                words.hashes[item_start : item_start + item_length], item_length
            ).view(np.int64)[0]
            for offset in range(item_length - passage_length + 1):
                word_hashes = words.hashes[
                    item_start + offset : item_start + offset + passage_length
                ]
                features = rolling_hashes(word_hashes, _FEATURE_WORDS)
                shingles = arrays.distinct(
                    rolling_hashes(word_hashes, matching.shingle_words).view(np.int64)
                )
                rows.append(
                    {
                        "item_id": item_id,
                        "wording": item_hash,
                        "passage": rolling_hashes(word_hashes, passage_length).view(
                            np.int64
                        )[0],
                        "width": len(features),
                        "fingerprint": (
                            None
                            if offset % (passage_length // 2)
                            else fingerprint(features).view(np.int64)
                        ),
                        "shingles": shingles,
                    }
                )
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _build_weighted_passages(
    benchmark: DataFrame, matching: MatchConfig, workspace: Workspace
) -> DataFrame:
    """Build passages with IDF-style ``weights``. Shingles shared across items (e.g. templates) weigh less than 1."""
    items = benchmark.where("item_id IS NOT NULL").select(
        "item_id", coalesce_to_empty("text").alias("text")
    )
    passages = items.mapInArrow(
        partial(_split_into_passages, matching=matching), _PASSAGE_SCHEMA
    )
    passage_shingles = workspace.keep(
        passages.withColumn("shingle", F.explode("shingles")).drop("shingles")
    )
    weights = workspace.keep(
        passage_shingles.groupBy("shingle").agg(
            (1 / (1 + F.log(F.count_distinct("wording")))).alias("weight")
        )
    )
    return (
        passage_shingles.join(weights, "shingle")
        .groupBy("item_id", "passage", "width", "fingerprint")
        .agg(
            F.sort_array(F.collect_set(F.struct("shingle", "weight"))).alias("weights")
        )
    )


def _select_prefix_shingles(
    shingles: np.ndarray, weights: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Select enough of the highest-weight shingles that the rest cannot reach ``min_similarity`` alone."""
    order = np.argsort(weights, kind="stable")
    return shingles[order][
        np.cumsum(weights[order]) >= min_similarity * weights.sum() - _TOLERANCE
    ]


class _PassageMatcher:
    """Matches documents against one block of passages."""

    def __init__(self, passages: pa.Table, matching: MatchConfig):
        self._matching = matching
        self._item_ids = passages["item_id"].to_numpy()
        weighted_shingles = passages["weights"].combine_chunks()
        shingles, weights = (
            arrays.flatten_struct_field(weighted_shingles, name)
            for name in ("shingle", "weight")
        )
        split_offsets = np.cumsum(arrays.list_lengths(weighted_shingles))[:-1]
        self._weights = list(
            zip(np.split(shingles, split_offsets), np.split(weights, split_offsets))
        )
        self._known, first_indices = np.unique(shingles, return_index=True)
        self._known_weights = weights[first_indices]
        prefix_shingles = [
            _select_prefix_shingles(*passage, matching.min_similarity)
            for passage in self._weights
        ]
        self._keys = np.concatenate(prefix_shingles)
        self._key_owners = arrays.counts_to_parent_indices(
            list(map(len, prefix_shingles))
        )
        self._widths = passages["width"].to_numpy()
        self._spans = self._widths + _FEATURE_WORDS - matching.shingle_words
        fingerprints = passages["fingerprint"].fill_null(0).to_numpy().view(np.uint64)
        indexed_passages = np.flatnonzero(passages["fingerprint"].is_valid().to_numpy())
        widths = self._widths[indexed_passages]
        self._numbers = {
            width: indexed_passages[widths == width] for width in set(widths.tolist())
        }
        self._indexes = {
            width: HammingIndex(fingerprints[passage_indices], matching.radius)
            for width, passage_indices in self._numbers.items()
        }

    def _candidates(self, words: Words) -> Iterator[tuple[int, int]]:
        """Yield (window start, passage index) pairs of equal width with fingerprints within the Hamming radius."""
        if not self._indexes:
            return
        features = rolling_hashes(words.hashes, _FEATURE_WORDS)
        for chunk_start in range(0, len(features), _WINDOWS_PER_CHUNK):
            chunk = features[
                chunk_start : chunk_start
                + _WINDOWS_PER_CHUNK
                + self._matching.passage_words
            ]
            for width, fingerprints in sliding_fingerprints(chunk, self._indexes):
                window_offsets, neighbor_indices = self._indexes[width].search(
                    fingerprints[:_WINDOWS_PER_CHUNK]
                )
                if len(window_offsets):
                    yield from set(
                        zip(
                            (chunk_start + window_offsets).tolist(),
                            self._numbers[width][neighbor_indices].tolist(),
                        )
                    )

    def _keyed_windows(
        self, words: Words, shingles: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Yield (window starts, passage index) pairs that pass the prefix filter.

        A window must contain one of the passage's prefix shingles, and its benchmark shingles must
        have enough total weight to reach the similarity threshold.
        """
        vocab_indices, in_vocab = arrays.lookup_sorted(self._known, shingles)
        cumulative_weights = np.concatenate(
            [[0], np.cumsum(self._known_weights[vocab_indices] * in_vocab)]
        )
        positions = np.flatnonzero(in_vocab)
        positions = positions[np.argsort(shingles[positions])]
        left, right = (
            np.searchsorted(shingles[positions], self._keys, side)
            for side in ("left", "right")
        )
        matched_prefixes = np.flatnonzero(left < right)
        for run_start, run_length in zip(
            *arrays.find_runs(self._key_owners[matched_prefixes])
        ):
            prefix_indices = matched_prefixes[run_start : run_start + run_length]
            passage_index = self._key_owners[prefix_indices[0]]
            hits = positions[
                arrays.concat_ranges(
                    left[prefix_indices], right[prefix_indices] - left[prefix_indices]
                )
            ]
            span = self._spans[passage_index]
            range_starts, range_ends = arrays.merge_intervals(
                np.maximum(hits - span + 1, 0), hits + 1
            )
            starts = arrays.concat_ranges(range_starts, range_ends - range_starts)
            starts = starts[self._in_one_text(words, starts, passage_index)]
            min_weight = (
                self._matching.min_similarity * self._weights[passage_index][1].sum()
                - _TOLERANCE
            )
            yield starts[
                cumulative_weights[starts + span] - cumulative_weights[starts]
                >= min_weight
            ], passage_index

    def _in_one_text(
        self, words: Words, starts: np.ndarray | int, passage_index: int
    ) -> np.ndarray:
        row_indices = words.rows_at(starts)
        return (
            starts + self._widths[passage_index] + _FEATURE_WORDS - 1
            <= words.starts[row_indices] + words.lengths[row_indices]
        )

    def _similarity(
        self, shingles: np.ndarray, starts: np.ndarray, passage_index: int
    ) -> float:
        """Return the maximum weighted Jaccard similarity between the passage and the windows at ``starts``.

        Shingles that appear only in a window have weight 1.
        """
        window_shingles = np.sort(
            shingles[starts[:, None] + np.arange(self._spans[passage_index])]
        )
        is_first = np.ones(window_shingles.shape, bool)
        is_first[:, 1:] = window_shingles[:, 1:] != window_shingles[:, :-1]
        passage_shingles, weights = self._weights[passage_index]
        indices, in_passage = arrays.lookup_sorted(passage_shingles, window_shingles)
        intersection_weights = np.zeros((len(window_shingles), len(passage_shingles)))
        intersection_weights[np.nonzero(in_passage)[0], indices[in_passage]] = weights[
            indices[in_passage]
        ]
        return (
            intersection_weights.sum(axis=1)
            / (weights.sum() + (is_first & ~in_passage).sum(axis=1))
        ).max()

    def matches(self, batch: pa.RecordBatch) -> list[dict]:
        words = _words(batch["text"])
        best_scores = defaultdict(float)
        shingles = rolling_hashes(words.hashes, self._matching.shingle_words).view(
            np.int64
        )

        def update_best_score(
            row_index: int, starts: np.ndarray, passage_index: int
        ) -> None:
            key = batch["doc_id"][row_index].as_py(), self._item_ids[passage_index]
            for chunk_start in range(0, len(starts), _WINDOWS_PER_CHUNK):
                if best_scores[key] < 1:
                    best_scores[key] = max(
                        best_scores[key],
                        self._similarity(
                            shingles,
                            starts[chunk_start : chunk_start + _WINDOWS_PER_CHUNK],
                            passage_index,
                        ),
                    )

        for start, passage_index in self._candidates(words):
            if self._in_one_text(words, start, passage_index):
                update_best_score(
                    words.rows_at(start), np.array([start]), passage_index
                )
        for starts, passage_index in self._keyed_windows(words, shingles):
            row_indices = words.rows_at(starts)
            for run_start, run_length in zip(*arrays.find_runs(row_indices)):
                update_best_score(
                    row_indices[run_start],
                    starts[run_start : run_start + run_length],
                    passage_index,
                )
        return [
            {"doc_id": doc_id, "item_id": item_id, "similarity": similarity}
            for (doc_id, item_id), similarity in best_scores.items()
            if similarity >= self._matching.min_similarity
        ]


def _scan_for_matches(
    texts: DataFrame, passages: pa.Table, matching: MatchConfig
) -> DataFrame:
    broadcast_passages = texts.sparkSession.sparkContext.broadcast(passages)

    def scan_partition(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
        matcher = _PassageMatcher(broadcast_passages.value, matching)
        for rows in filter(
            None, map(matcher.matches, arrays.split_batches_by_size(batches))
        ):
            yield pa.RecordBatch.from_pylist(rows)

    return texts.mapInArrow(scan_partition, _MATCH_SCHEMA)


def _blocks(passages: DataFrame, max_rows: int) -> Iterator[pa.Table]:
    """Hash-partition the passages into Arrow tables of at most ``max_rows`` rows."""
    num_blocks = -(-passages.count() // max_rows)
    while num_blocks:
        bucketed = passages.withColumn(
            "block", F.pmod(F.xxhash64("item_id", "passage"), num_blocks)
        )
        block_sizes = dict(bucketed.groupBy("block").count().collect())
        if max(block_sizes.values()) <= max_rows:
            return (
                bucketed.where(F.col("block") == block_id).toArrow()
                for block_id in block_sizes
            )
        num_blocks += 1
    return iter(())


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_passages: int = 10_000,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the matched ``item_ids`` and ``similarity`` for each document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores case, punctuation and
    whitespace. ``similarity`` is the score of the best match, or 0 if there is none. Null or empty
    texts never match, nor do texts shorter than the passage. Items with a null id or shorter than
    one shingle are skipped. Documents with a null id are dropped and the rest are deduplicated by
    id. At most ``block_passages`` passages (about 1 KB each) are broadcast at a time; this limit
    does not affect the result.
    """
    texts = select_document_texts(docs)
    with Workspace() as workspace:
        passages = workspace.keep(
            _build_weighted_passages(benchmark, matching, workspace)
        )
        block_matches = [
            workspace.keep(_scan_for_matches(texts, block, matching))
            for block in _blocks(passages, block_passages)
        ]
        empty_matches = texts.selectExpr(
            "doc_id", "0L AS item_id", "0D AS similarity"
        ).limit(0)
        contaminated_docs = materialize(
            reduce(DataFrame.union, block_matches, empty_matches)
            .groupBy("doc_id")
            .agg(
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
                F.max("similarity").alias("best"),
            )
        )
    return texts.join(contaminated_docs, "doc_id", "left").select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.zeroifnull("best").alias("similarity"),
    )
