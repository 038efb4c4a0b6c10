"""Shared pre- and post-processing for byte-level and word-level repeated window search.

A corpus has about as many windows as bytes or words, far too many to shuffle. Each window is instead
keyed by its *minimizer*, the minimum hash of the shorter n-grams in it. Equal windows have equal keys,
and adjacent windows usually share a key, so one key represents a whole *segment* of windows.
A segment with a unique key contains no repeats, which filters out most text with no false negatives.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchtide.llm import arrays
from watchtide.llm.corpus import left_shuffle_join
from watchtide.llm.text import Texts, Words, mix64
from watchtide.sources.scratch import Workspace, materialize_bucketed

SPANS_TYPE = "array<struct<start: long, end: long>>"

_KEYS_SCHEMA = "block long, doc_id long, keys array<long>"
_KEY_COUNTS_SCHEMA = "block long, key long, count long"
_REPEATED_SEGMENTS_SCHEMA = (
    "doc_id long, repeated array<struct<ordinal: int, count: long>>"
)

# Only periodic text has longer segments. Splitting them makes the segment count a usable cost estimate.
_MAX_SEGMENT_LENGTH = 64
# Shorter keys shuffle faster. A collision only adds a candidate segment to the exact search.
_KEY_BITS = 48
# Bytes of text whose keys are counted, and later looked up, as one block.
_BLOCK_BYTES = 1 << 22
_END_OF_TEXT = 1 << 31


class Stretches(NamedTuple):
    """Segments of consecutive windows with the same minimizer: text row, first window, window count and key."""

    rows: np.ndarray
    firsts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(
        cls, units: Texts | Words, gram_hashes: np.ndarray, gram_size: int, width: int
    ) -> "Stretches":
        """Build segments for windows of ``width`` units, given the hash of ``gram_size`` units at each position."""
        minimizers = _sliding_minimum(gram_hashes, width - gram_size + 1)
        ends = units.starts + units.lengths - width + 1
        has_windows = ends > units.starts
        is_boundary = np.ones(len(minimizers) + 1, bool)
        is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
        is_boundary[units.starts[has_windows]] = is_boundary[ends[has_windows]] = True
        boundaries = np.flatnonzero(is_boundary)
        for i in np.flatnonzero(np.diff(boundaries) > _MAX_SEGMENT_LENGTH):
            is_boundary[boundaries[i] : boundaries[i + 1] : _MAX_SEGMENT_LENGTH] = True
        boundaries = np.flatnonzero(is_boundary)
        rows = units.rows_at(boundaries[:-1])
        in_bounds = boundaries[:-1] < ends[rows]
        starts = boundaries[:-1][in_bounds]
        keys = (mix64(minimizers[starts]) >> (64 - _KEY_BITS)).view(np.int64)
        return cls(rows[in_bounds], starts, np.diff(boundaries)[in_bounds], keys)

    def listed_in(self, repeated: pa.ListArray) -> "Stretches":
        """Return the segments referenced by the ``repeated`` column of the same texts."""
        rows = arrays.counts_to_parent_indices(arrays.list_lengths(repeated))
        indices = np.searchsorted(self.rows, rows) + arrays.flatten_struct_field(
            repeated, "ordinal"
        )
        return Stretches(*(field[indices] for field in self))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def materialize_by_doc_id(texts: DataFrame) -> DataFrame:
    """Materialize ``texts`` bucketed by ``doc_id``, so that later joins on it do not reshuffle the text."""
    return materialize_bucketed(texts.repartition("doc_id"), "doc_id")


def find_duplicates_by_digest(df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the rows whose ``digest`` also occurs with a smaller ``doc_id``."""
    id_ranges = df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicate_digests = workspace.keep(id_ranges.where("first < last").drop("last"))
    return (
        df.join(duplicate_digests, "digest")
        .where("doc_id > first")
        .drop("digest", "first")
    )


def find_exact_duplicates(texts: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the ``doc_id`` of each exact duplicate of an earlier text. These can skip the search."""
    digests = workspace.keep(
        texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    )
    return workspace.keep(find_duplicates_by_digest(digests, workspace))


def _count_keys(block: pa.Table) -> pa.Table:
    """Count the occurrences of each key in one block."""
    keys, counts = np.unique(
        pc.list_flatten(block["keys"]).to_numpy(), return_counts=True
    )
    return pa.table(
        {"block": pa.repeat(block["block"][0], len(keys)), "key": keys, "count": counts}
    )


def _list_repeated_segments(block: pa.Table, repeated: pa.Table) -> pa.Table:
    """Return the texts in one block that contain a ``repeated`` key, each with its matching segments."""
    lengths = arrays.list_lengths(block["keys"])
    indices = pc.index_in(pc.list_flatten(block["keys"]), repeated["key"])
    is_repeated = indices.is_valid().to_numpy()
    ordinals = arrays.concat_ranges(0, lengths)[is_repeated].astype(np.int32)
    counts = repeated["count"].take(indices.drop_null()).to_numpy()
    segments = pa.StructArray.from_arrays([ordinals, counts], ["ordinal", "count"])
    rows, sizes = np.unique(
        arrays.counts_to_parent_indices(lengths)[is_repeated], return_counts=True
    )
    return pa.table(
        {
            "doc_id": block["doc_id"].take(rows),
            "repeated": arrays.to_list_array(segments, sizes),
        }
    )


def find_repeated_segments(
    texts: DataFrame,
    copies: DataFrame,
    build_segments: Callable[[Texts], Stretches],
    workspace: Workspace,
) -> DataFrame:
    """Return the ``texts`` that have ``repeated`` segments, each listed as its ``ordinal`` and its key's ``count``.

    The exact duplicates in ``copies`` are excluded. Keys are stored by *block*, a batch of texts
    identified by its first ``doc_id``. Only per-block key counts are shuffled, and totals above one are
    joined back to the block. This limits skew: even for a hot key, its task receives one row per block.
    """

    def emit_keys(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
        for block in arrays.split_batches_by_size(batches, size=_BLOCK_BYTES):
            for batch in arrays.split_batches_by_size([block], size=1 << 17):
                segments = build_segments(Texts.of(batch["text"]))
                keys = arrays.to_list_array(
                    segments.keys, np.bincount(segments.rows, minlength=len(batch))
                )
                block_id = pa.repeat(block["doc_id"][0], len(batch))
                yield pa.record_batch(
                    {"block": block_id, "doc_id": batch["doc_id"], "keys": keys}
                )

    with Workspace() as count_workspace:
        doc_keys = texts.join(copies.hint("shuffle_hash"), "doc_id", "anti").mapInArrow(
            emit_keys, _KEYS_SCHEMA
        )
        blocks = count_workspace.keep_bucketed(doc_keys, "block").groupBy("block")
        counts = blocks.applyInArrow(_count_keys, _KEY_COUNTS_SCHEMA)
        totals = counts.withColumn(
            "count", F.sum("count").over(Window.partitionBy("key"))
        ).where("count > 1")
        repeated_segments = workspace.keep(
            blocks.cogroup(totals.groupBy("block")).applyInArrow(
                _list_repeated_segments, _REPEATED_SEGMENTS_SCHEMA
            )
        )
    return left_shuffle_join(texts, repeated_segments, "doc_id").where(
        "repeated IS NOT NULL"
    )


def with_spans(texts: DataFrame, spans: DataFrame, copies: DataFrame) -> DataFrame:
    """Add a ``spans`` list to ``texts``. Each exact duplicate in ``copies`` gets a span covering its full text."""
    full_spans = copies.select(
        "doc_id", F.lit(0).alias("start"), F.lit(_END_OF_TEXT).alias("end")
    )
    span_list = F.collect_list(F.struct("start", "end")).alias("spans")
    spans_by_doc = spans.unionByName(full_spans).groupBy("doc_id").agg(span_list)
    return left_shuffle_join(
        texts, materialize_bucketed(spans_by_doc, "doc_id"), "doc_id"
    )


class Removal(NamedTuple):
    """The merged spans of units to remove from a batch, as offsets into that batch."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, units: Texts | Words, spans: pa.ListArray, width: int) -> "Removal":
        rows = arrays.counts_to_parent_indices(arrays.list_lengths(spans))
        starts = units.starts[rows] + arrays.flatten_struct_field(spans, "start")
        ends = units.starts[rows] + np.minimum(
            arrays.flatten_struct_field(spans, "end"), units.lengths[rows]
        )
        long_enough = ends - starts >= width
        # Insert a gap of one between texts so that spans from adjacent texts are not merged.
        starts, ends = arrays.merge_intervals(
            (starts + rows)[long_enough], (ends + rows)[long_enough]
        )
        rows = (
            np.searchsorted(units.starts + np.arange(len(spans)), starts, "right") - 1
        )
        return cls(rows, starts - rows, ends - rows)

    def listed(self, units: Texts | Words) -> pa.ListArray:
        """Return the spans of each text, as offsets into that text."""
        text_starts = units.starts[self.rows]
        spans = pa.StructArray.from_arrays(
            [self.starts - text_starts, self.ends - text_starts], ["start", "end"]
        )
        return arrays.to_list_array(
            spans, np.bincount(self.rows, minlength=len(units.starts))
        )

    def applied_to(self, texts: Texts) -> pa.BinaryArray:
        """Return each text with its spans removed. The spans must be byte offsets."""
        starts = np.sort(np.concatenate([texts.starts, self.ends]))
        ends = np.sort(np.concatenate([texts.starts + texts.lengths, self.starts]))
        remaining = np.concatenate(
            [texts.data[start:end] for start, end in zip(starts, ends)]
        )
        lengths = texts.lengths.copy()
        np.subtract.at(lengths, self.rows, self.ends - self.starts)
        return arrays.to_binary_array(remaining, lengths)
