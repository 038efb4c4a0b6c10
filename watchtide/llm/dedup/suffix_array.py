"""Exact substring deduplication with a partitioned suffix array.

Suffixes are bucketed by the minimizer of their prefix, so equal prefixes land in the same bucket and
consecutive suffixes are shuffled together as one short excerpt. Each task runs a deep-shallow suffix
sort on its buckets, which makes duplicates adjacent. Skewed buckets are salted: each sub-bucket is
sorted independently and emits only the first document containing each substring as a candidate, and
an aggregation over the candidates finds the globally first one.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.llm import arrays
from watchtide.llm.corpus import select_document_texts
from watchtide.llm.dedup import repeats
from watchtide.llm.dedup.deep_shallow import sort_suffixes
from watchtide.llm.text import (
    CELL_BYTES,
    GOLDEN_RATIO_64,
    Texts,
    mix64,
    rolling_polynomial_sums,
)
from watchtide.sources.scratch import Workspace

_EXCERPT_SCHEMA = "bucket long, doc_id long, start long, excerpt binary"
_MATCH_SCHEMA = "doc_id long, start long, end long, excerpt binary"
_EXCERPTS_PER_BATCH = 20_000


def _build_segments(texts: Texts, width: int) -> repeats.Stretches:
    gram_cells = max(1, width // (2 * CELL_BYTES))
    cells = texts.cells() * GOLDEN_RATIO_64
    cells ^= cells >> 32
    return repeats.Stretches.of(
        texts,
        rolling_polynomial_sums(cells, gram_cells, CELL_BYTES),
        gram_cells * CELL_BYTES,
        width,
    )


def _slice_excerpts(
    texts: Texts, starts: np.ndarray, lengths: np.ndarray
) -> pa.BinaryArray:
    return arrays.to_binary_array(
        texts.data[arrays.concat_ranges(starts, lengths)], lengths
    )


def _extract_bucketed_excerpts(
    batches: arrays.Batches, width: int, bucket_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes and bucket id of each repeated segment. Salted buckets get negative ids."""
    for batch in arrays.split_batches_by_size(batches, size=1 << 17):
        texts = Texts.of(batch["text"])
        segments = _build_segments(texts, width).listed_in(batch["repeated"])
        doc_ids = batch["doc_id"].to_numpy()[segments.rows]
        starts = segments.firsts - texts.starts[segments.rows]
        num_salts = (
            arrays.flatten_struct_field(batch["repeated"], "count") + bucket_size - 1
        ) // bucket_size
        salts = mix64(
            mix64(doc_ids.view(np.uint64)) + starts.view(np.uint64)
        ) % num_salts.view(np.uint64)
        salted_keys = ~((segments.keys.view(np.uint64) + mix64(salts)) >> 1).view(
            np.int64
        )
        buckets = np.where(num_salts > 1, salted_keys, segments.keys)
        for offset in range(0, len(buckets), _EXCERPTS_PER_BATCH):
            chunk = slice(offset, offset + _EXCERPTS_PER_BATCH)
            excerpts = _slice_excerpts(
                texts, segments.firsts[chunk], segments.windows[chunk] + width - 1
            )
            columns = [buckets[chunk], doc_ids[chunk], starts[chunk], excerpts]
            yield pa.record_batch(
                columns, names=["bucket", "doc_id", "start", "excerpt"]
            )


def _search_buckets(batch: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans, then the first-document candidates for each substring in a salted bucket."""
    texts = Texts.of(batch["excerpt"])
    buckets = batch["bucket"].to_numpy()
    doc_ids = batch["doc_id"].to_numpy()
    position_shifts = batch["start"].to_numpy() - texts.starts
    row_by_position = arrays.counts_to_parent_indices(texts.lengths + 1)

    def build_match_batch(
        starts: np.ndarray, ends: np.ndarray, excerpts: pa.Array
    ) -> pa.RecordBatch:
        rows = row_by_position[starts]
        columns = [
            doc_ids[rows],
            starts + position_shifts[rows],
            ends + position_shifts[rows],
            excerpts,
        ]
        return pa.record_batch(columns, names=["doc_id", "start", "end", "excerpt"])

    window_counts = texts.lengths - width + 1
    bucket_sizes = np.add.reduceat(window_counts, arrays.find_runs(buckets)[0])
    suffixes, group_starts = sort_suffixes(
        texts, arrays.concat_ranges(texts.starts, window_counts), bucket_sizes, width
    )
    suffix_doc_ids = doc_ids[row_by_position[suffixes]]
    group_ids = arrays.counts_to_parent_indices(
        np.diff(group_starts, append=len(suffixes))
    )
    is_duplicate = (
        suffix_doc_ids > np.minimum.reduceat(suffix_doc_ids, group_starts)[group_ids]
    )
    starts, ends = arrays.merge_intervals(
        suffixes[is_duplicate], suffixes[is_duplicate] + width
    )
    yield build_match_batch(starts, ends, pa.nulls(len(starts), pa.binary()))

    # Offset each distinct substring into its own position range so that only its own occurrences merge.
    candidates = np.flatnonzero(
        ~is_duplicate & (buckets[row_by_position[suffixes]] < 0)
    )
    starts = group_ids[candidates] * len(texts.data) + suffixes[candidates]
    starts, ends = np.mod(
        arrays.merge_intervals(starts, starts + width), len(texts.data)
    )
    yield build_match_batch(
        starts, ends, _slice_excerpts(texts, starts, np.full(len(starts), width))
    )


def _search_excerpts(excerpts_df: DataFrame, width: int) -> DataFrame:
    def search_partition(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.align_batches_by_key(batches, "bucket"):
            yield from _search_buckets(batch, width)

    return (
        excerpts_df.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(search_partition, _MATCH_SCHEMA)
    )


def _remove_spans(batches: arrays.Batches, width: int) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_size(batches):
        texts = Texts.of(batch["text"])
        removal = repeats.Removal.of(texts, batch["spans"], width)
        columns = [
            batch["doc_id"],
            texts.lengths,
            removal.listed(texts),
            removal.applied_to(texts),
        ]
        yield pa.record_batch(columns, names=["doc_id", "n_bytes", "spans", "kept"])


def remove_repeated_bytes(
    docs_df: DataFrame, min_bytes: int = 50, bucket_size: int = 2048
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller id.

    Returns one row per document with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as UTF-8
    byte ranges, the remaining bytes as ``kept``, and those bytes decoded as ``text``, where a partially
    removed character becomes U+FFFD. Nothing is removed from null or empty texts, texts shorter than
    ``min_bytes``, or texts that only repeat their own content. Rows with a null id are dropped, and
    rows with the same id count as one document. ``bucket_size`` is the excerpt count above which a
    bucket is salted; it does not affect the result.
    """
    if min_bytes < CELL_BYTES:
        raise ValueError(f"min_bytes must be at least {CELL_BYTES}")
    texts = repeats.materialize_by_doc_id(select_document_texts(docs_df))
    with Workspace() as workspace:
        exact_duplicates_df = repeats.find_exact_duplicates(texts, workspace)
        segments_df = repeats.find_repeated_segments(
            texts,
            exact_duplicates_df,
            partial(_build_segments, width=min_bytes),
            workspace,
        )
        extract_excerpts = partial(
            _extract_bucketed_excerpts, width=min_bytes, bucket_size=bucket_size
        )
        matches_df = workspace.keep(
            _search_excerpts(
                segments_df.mapInArrow(extract_excerpts, _EXCERPT_SCHEMA), min_bytes
            )
        )
        candidates_df = matches_df.where("excerpt IS NOT NULL").withColumnRenamed(
            "excerpt", "digest"
        )
        spans_df = (
            matches_df.where("excerpt IS NULL")
            .drop("excerpt")
            .unionByName(repeats.find_duplicates_by_digest(candidates_df, workspace))
        )
        annotated_df = repeats.with_spans(texts, spans_df, exact_duplicates_df)
    schema = f"doc_id long, n_bytes long, spans {repeats.SPANS_TYPE}, kept binary"
    deduplicated_df = annotated_df.mapInArrow(
        partial(_remove_spans, width=min_bytes), schema
    )
    return deduplicated_df.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )
