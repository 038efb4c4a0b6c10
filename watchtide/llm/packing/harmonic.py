"""Harmonic bin packing (Lee and Lee, JACM 1985) of documents into token sequences.

A chunk has size class k if k chunks of its length fit in a sequence but k + 1 do not, and a class-k
sequence holds exactly k chunks. A chunk's rank within its class therefore determines its placement,
so workers need no coordination. Documents are split so that each chunk nearly fills its slot, which
is 1/k of a sequence.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchtide.llm import arrays
from watchtide.llm.corpus import left_shuffle_join, select_document_texts
from watchtide.llm.packing.tokens import Encoder, read_tokenizer
from watchtide.sources.scratch import materialize

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PLACEMENT_SCHEMA = "doc_id long, start long, sequence_id long, offset long"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence ``capacity`` in tokens, and settings that trade padding for fewer splits and more parallelism.

    Chunks with a size class above ``classes`` are packed into mixed sequences. A document's last chunk
    may leave up to ``slack`` times the document length unused in its slot. A lane is a hash partition
    that is packed independently, with a target size of ``lane_sequences`` sequences.
    """

    capacity: int = 2048
    classes: int = 16
    slack: float = 0.01
    lane_sequences: int = 1024

    def __post_init__(self) -> None:
        if min(self.capacity, self.classes, self.lane_sequences) < 1 or self.slack < 0:
            raise ValueError(
                "capacity, classes and lane_sequences must be positive, and slack not negative"
            )

    def piece_lengths(self, num_tokens: int) -> list[int]:
        """Return chunk lengths: full sequences, then full slots of increasing class until the remainder fits its slot."""
        lengths = [self.capacity] * (num_tokens // self.capacity)
        remainder = num_tokens % self.capacity
        while remainder:
            size_class = self.capacity // remainder
            fits = (
                size_class > self.classes
                or self.capacity // size_class - remainder <= self.slack * num_tokens
            )
            lengths.append(remainder if fits else self.capacity // (size_class + 1))
            remainder -= lengths[-1]
        return lengths


def chunk_documents(
    docs_df: DataFrame,
    tokenizer_path: str | None = None,
    eos_token_id: int = 1,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split the token ids into chunks.

    Returns one row per chunk with ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the token
    ``ids`` as little-endian 32-bit integers. A null or empty text produces only the EOS token. Rows
    with a null id are dropped, and rows with the same id count as one document.
    """
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def chunk_partition(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in arrays.split_batches_by_size(batches, size=1 << 21):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            token_ids, token_counts = encoder.encode(batch["text"])
            token_ids, token_counts = (
                np.insert(token_ids, np.cumsum(token_counts), eos_token_id),
                token_counts.astype(np.int64) + 1,
            )
            lengths_per_doc = [
                packing.piece_lengths(count) for count in token_counts.tolist()
            ]
            rows = arrays.counts_to_parent_indices(list(map(len, lengths_per_doc)))
            lengths = np.concatenate(lengths_per_doc)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": arrays.counts_to_offsets(lengths)[:-1]
                    - arrays.counts_to_offsets(token_counts)[rows],
                    "length": lengths,
                    "doc_tokens": token_counts[rows],
                    "ids": arrays.to_binary_array(
                        token_ids, lengths * token_ids.itemsize
                    ),
                }
            )

    return select_document_texts(docs_df).mapInArrow(chunk_partition, _CHUNK_SCHEMA)


def _pack_next_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack descending ``lengths`` with next-fit, filling each sequence's leftover space with the shortest chunks."""
    sequence_indices, offsets = np.zeros((2, len(lengths)), np.int64)
    longest = 0
    shortest = len(lengths) - 1
    sequence_index = 0
    used_tokens = 0
    while longest <= shortest:
        if used_tokens + lengths[shortest] > capacity:
            sequence_index = sequence_index + 1
            used_tokens = 0
        if used_tokens + lengths[longest] <= capacity:
            chunk_index, longest = longest, longest + 1
        else:
            chunk_index, shortest = shortest, shortest - 1
        sequence_indices[chunk_index], offsets[chunk_index] = (
            sequence_index,
            used_tokens,
        )
        used_tokens += lengths[chunk_index]
    return sequence_indices, offsets


def _compute_placements(chunks_df: DataFrame, packing: PackingConfig) -> DataFrame:
    total_tokens = chunks_df.agg(F.zeroifnull(F.sum("length"))).first()[0]
    num_lanes = max(
        1, round(total_tokens / (packing.capacity * packing.lane_sequences))
    )
    # A sequence id encodes the sequence index, the size class (0 for mixed) and the lane.
    id_stride = (packing.classes + 1) * num_lanes

    class_window = Window.partitionBy("lane", "size_class").orderBy(
        F.xxhash64("doc_id", "start"), "doc_id", "start"
    )
    class_count = F.count("*").over(
        class_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    size_class = F.col("size_class")
    sequence_index = F.col("number")
    ranked_df = (
        chunks_df.select("doc_id", "start", "length")
        .withColumn("lane", F.pmod(F.xxhash64("start", "doc_id"), num_lanes))
        .withColumn("size_class", F.floor(packing.capacity / F.col("length")))
        .repartition("lane")
        .withColumn(
            "number", F.floor((F.row_number().over(class_window) - 1) / size_class)
        )
        .withColumn(
            "full",
            (size_class <= packing.classes)
            & ((sequence_index + 1) * size_class <= class_count),
        )
    )
    sequence_window = Window.partitionBy("lane", "size_class", "number").orderBy(
        "doc_id", "start"
    )
    single_class_df = ranked_df.where("full").select(
        "doc_id",
        "start",
        (sequence_index * id_stride + size_class * num_lanes + F.col("lane")).alias(
            "sequence_id"
        ),
        (F.sum("length").over(sequence_window) - F.col("length")).alias("offset"),
    )

    def pack_leftovers(leftovers: pa.Table) -> pa.Table:
        leftovers = leftovers.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        sequence_indices, offsets = _pack_next_fit(
            leftovers["length"].to_pylist(), packing.capacity
        )
        columns = [
            leftovers["doc_id"],
            leftovers["start"],
            sequence_indices * id_stride + leftovers["lane"].to_numpy(),
            offsets,
        ]
        return pa.table(columns, names=["doc_id", "start", "sequence_id", "offset"])

    return single_class_df.union(
        ranked_df.where("NOT full")
        .groupBy("lane")
        .applyInArrow(pack_leftovers, _PLACEMENT_SCHEMA)
    )


def assign_sequences(
    chunks_df: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``chunk_documents``, preserving any extra columns.

    Chunks are hash-partitioned into lanes. Within a lane, short chunks and chunks that cannot complete
    a sequence of their size class are packed into mixed sequences. Sequence ids are unique but not
    consecutive, and do not depend on how the input is partitioned.
    """
    chunks_df = materialize(chunks_df.drop("sequence_id", "offset"))
    return left_shuffle_join(
        chunks_df, _compute_placements(chunks_df, packing), "doc_id", "start"
    )
