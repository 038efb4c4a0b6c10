"""Passage deduplication by compacting a word-level de Bruijn graph.

Each word k-gram is an edge from the node of its first k - 1 words to the node of its last k - 1,
so a document is a walk. Edges shared by multiple documents are joined to their predecessors, and
two consecutive edges belong to the same path if no walk branches, merges, starts or ends between
them. A repeated passage of any length then reduces to a few paths. Hashes only generate candidates:
the actual words in each walk's span determine whether it duplicates an earlier document.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtide.functions import bind_once
from watchtide.llm import arrays, corpus
from watchtide.llm.dedup import repeats
from watchtide.llm.text import Texts, Words, rolling_hashes
from watchtide.sources.scratch import Workspace

_STEP_SCHEMA = "doc_id long, position long, edge long, previous long"


def _build_segments(words: Words, k: int) -> repeats.Stretches:
    gram_size = (k + 1) // 2
    return repeats.Stretches.of(
        words, rolling_hashes(words.hashes, gram_size), gram_size, k
    )


def _emit_edge_steps(batches: arrays.Batches, k: int) -> Iterator[pa.RecordBatch]:
    """Yield one row per edge traversal in the repeated segments.

    A step with no predecessor uses the bitwise complement of its edge as a sentinel for ``previous``.
    """
    for batch in arrays.split_batches_by_size(batches):
        words = Words.of(Texts.of(batch["text"]))
        segments = _build_segments(words, k).listed_in(batch["repeated"])
        rows = np.repeat(segments.rows, segments.windows)
        positions = arrays.concat_ranges(segments.firsts, segments.windows)
        edges = rolling_hashes(words.hashes, k)[positions].view(np.int64)
        has_previous = np.diff(positions, prepend=-k) == 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].to_numpy()[rows],
                "position": positions - words.starts[rows],
                "edge": edges,
                "previous": np.where(has_previous, np.roll(edges, 1), ~edges),
            }
        )


def _find_repeated_edges(steps: DataFrame) -> DataFrame:
    """Return the edges shared by multiple documents, with their ``uses`` and their ``previous`` edge if unique."""
    unique_previous = F.when(F.min("previous") == F.max("previous"), F.min("previous"))
    edges = steps.groupBy("edge").agg(
        F.count("*").alias("uses"),
        F.coalesce(unique_previous, F.bitwise_not("edge")).alias("previous"),
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
    )
    return edges.where("shared").drop("shared")


def compact_paths(steps: DataFrame, k: int, workspace: Workspace) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` for each walk along a maximal repeated non-branching path."""
    edges = workspace.keep(_find_repeated_edges(steps))
    # An edge with a unique predecessor and the same use count is that predecessor's only successor.
    predecessors = edges.select(
        F.col("edge").alias("previous"), "uses", F.lit(True).alias("continues")
    )
    linked_edges = edges.join(predecessors, ["previous", "uses"], "left")
    flagged_edges = workspace.keep(
        linked_edges.select("edge", F.col("continues").isNull().alias("opens"))
    )
    path_id = F.count_if("opens").over(Window.partitionBy("doc_id").orderBy("position"))
    return (
        steps.join(flagged_edges, "edge")
        .withColumn("path", path_id)
        .groupBy("doc_id", "path")
        .agg(F.min("position").alias("start"), (F.max("position") + k).alias("end"))
        .drop("path")
    )


def _add_path_digests(paths: DataFrame, texts: DataFrame) -> DataFrame:
    """Add to each walk the SHA-256 ``digest`` of the words in its span."""

    def add_digest(words: Column, walk: Column) -> Column:
        passage = F.slice(
            words,
            (walk["start"] + 1).cast("int"),
            (walk["end"] - walk["start"]).cast("int"),
        )
        return walk.withField(
            "digest", F.unhex(F.sha2(F.array_join(passage, " "), 256))
        )

    walks = paths.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("walks")
    )
    digests = bind_once(
        corpus.words(F.col("text")),
        lambda words: F.transform("walks", lambda walk: add_digest(words, walk)),
    )
    return texts.join(walks, "doc_id").select("doc_id", F.inline(digests))


def _remove_spans(batches: arrays.Batches, k: int) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_size(batches):
        texts = Texts.of(batch["text"])
        words = Words.of(texts)
        removal = repeats.Removal.of(words, batch["spans"], k)
        positions = np.append(words.positions, len(texts.data))
        ends = np.minimum(
            positions[removal.ends], (texts.starts + texts.lengths)[removal.rows]
        )
        remaining = repeats.Removal(
            removal.rows, positions[removal.starts], ends
        ).applied_to(texts)
        columns = [
            batch["doc_id"],
            words.lengths,
            removal.listed(words),
            remaining.view(pa.string()),
        ]
        yield pa.record_batch(columns, names=["doc_id", "n_words", "spans", "text"])


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every run of ``min_words`` words that also occurs in a document with a smaller id.

    Returns one row per document with ``doc_id``, ``n_words``, the maximal removed ``spans`` as word
    offsets, and the remaining ``text``. Each word is removed along with its trailing whitespace.
    Nothing is removed from null, empty or shorter texts, or for repetition within a single text.
    Rows with a null id are dropped, and rows with the same id are treated as one document.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    texts = repeats.materialize_by_doc_id(corpus.select_document_texts(docs))
    with Workspace() as workspace:
        exact_duplicates = repeats.find_exact_duplicates(texts, workspace)
        candidates = workspace.keep(
            repeats.find_repeated_segments(
                texts,
                exact_duplicates,
                lambda batch: _build_segments(Words.of(batch), min_words),
                workspace,
            )
        )
        paths = compact_paths(
            candidates.mapInArrow(partial(_emit_edge_steps, k=min_words), _STEP_SCHEMA),
            min_words,
            workspace,
        )
        verified_spans = repeats.find_duplicates_by_digest(
            workspace.keep(_add_path_digests(paths, candidates)), workspace
        )
        texts_with_spans = repeats.with_spans(texts, verified_spans, exact_duplicates)
    schema = f"doc_id long, n_words long, spans {repeats.SPANS_TYPE}, text string"
    return texts_with_spans.mapInArrow(partial(_remove_spans, k=min_words), schema)
