"""Stateful scans for recurrences, where each row depends on the previous row's result."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from watchtide.schemas import build_schema


@dataclass(frozen=True)
class Recurrence:
    """A stateful computation over the ordered rows of one key.

    ``step(state, *inputs)`` receives the next chunk of rows as NumPy arrays. It returns the new state
    and one array per field of ``outputs``, with NaN for null. The initial state is ``None``.
    """

    step: Callable[..., tuple[Any, Sequence[np.ndarray]]]
    inputs: Sequence[str]
    outputs: StructType


def _find_key_boundaries(batch: pa.RecordBatch, keys: Sequence[str]) -> list[int]:
    """Return the start index of each run of equal keys, followed by the batch length."""
    key_changed = np.zeros(batch.num_rows - 1, dtype=bool)
    for key in keys:
        key_changed |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return [0, *(np.flatnonzero(key_changed) + 1).tolist(), batch.num_rows]


def scan_in_order(
    df: DataFrame, keys: Sequence[str], recurrence: Recurrence
) -> DataFrame:
    """Apply ``recurrence`` to the rows of each non-null key, ordered by ``at``, and append its outputs.

    Intended for series of windows, whose length is bounded by the time range regardless of event
    volume. Spark sorts the rows, spilling if necessary, and streams them in Arrow batches.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, state = None, None
        for batch in filter(len, batches):
            input_arrays = [
                batch[name].to_numpy(zero_copy_only=False) for name in recurrence.inputs
            ]
            chunk_outputs = []
            for start, end in pairwise(_find_key_boundaries(batch, keys)):
                key = [batch[name][start] for name in keys]
                if key != current_key:
                    current_key, state = key, None
                state, outputs = recurrence.step(
                    state, *(array[start:end] for array in input_arrays)
                )
                chunk_outputs.append(outputs)
            for name, chunks in zip(recurrence.outputs.names, zip(*chunk_outputs)):
                batch = batch.append_column(
                    name, pa.array(np.concatenate(chunks), from_pandas=True)
                )
            yield batch

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, "at")
    return sorted_df.mapInArrow(
        scan_partition, build_schema(df.schema, recurrence.outputs)
    )
