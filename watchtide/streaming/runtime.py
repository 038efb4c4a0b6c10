"""Shared sink, trigger and state management utilities for the streaming jobs."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from watchtide.functions.time import (
    DAY,
    EPOCH,
    MILLISECOND,
    instant,
    to_interval_string,
    utc_date,
)
from watchtide.session import fallback_settings
from watchtide.sources.files import Location
from watchtide.sources.tables import DATE_PARTITION_COLUMN, Table, create_empty_df

# On a local filesystem, the default checkpoint file manager spawns shell processes for every rename.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

_MIN_EPOCH_OFFSET = timedelta(days=730_485)

_logger = logging.getLogger(__name__)


@contextmanager
def _stream_writer(
    rows: DataFrame, checkpoint: str, every: timedelta | None
) -> Iterator[DataStreamWriter]:
    """Yield an append-mode stream writer, which must be started inside the ``with`` block."""
    spark = rows.sparkSession
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": to_interval_string(every)}
    )
    with fallback_settings(
        spark, _LOCAL_CHECKPOINT_CONF if Location(spark, checkpoint).is_local() else {}
    ):
        writer = rows.writeStream.outputMode("append").option(
            "checkpointLocation", checkpoint
        )
        yield writer.trigger(**trigger)


def start_append_stream(
    rows: DataFrame,
    table: Table,
    checkpoint: str,
    every: timedelta | None = None,
    partition_time_col: str | None = None,
) -> StreamingQuery:
    """Start an exactly-once append, partitioned by the UTC date of ``partition_time_col`` if given."""
    if partition_time_col:
        rows = rows.withColumn(DATE_PARTITION_COLUMN, utc_date(partition_time_col))
    with _stream_writer(rows, checkpoint, every) as writer:
        return writer.start(
            table.path,
            table.format,
            partitionBy=DATE_PARTITION_COLUMN if partition_time_col else None,
        )


def start_foreach_batch_stream(
    rows: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler(batch_df, batch_id)`` for each micro-batch.

    After a failure, the handler is called again for the same batch.
    """
    with _stream_writer(rows, checkpoint, every) as writer:
        return writer.foreachBatch(batch_handler).start()


def catch_up(query: StreamingQuery) -> None:
    """Block until a running query has processed all data that arrived before this call."""
    # The first wait may return based on a source poll that started before this call.
    query.processAllAvailable()
    query.processAllAvailable()


def await_and_log_progress(
    query: StreamingQuery, poll_interval: timedelta = timedelta(seconds=5)
) -> None:
    """Block until ``query`` terminates, logging each batch's input rows, late rows, state size and watermark."""
    last_logged_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(poll_interval.total_seconds())
        for progress in query.recentProgress:
            # An idle query also reports progress, using the ID of the next batch.
            if (
                progress.batchId <= last_logged_batch_id
                or "addBatch" not in progress.durationMs
            ):
                continue
            last_logged_batch_id = progress.batchId
            _logger.info(
                "batch %d: read %d rows, dropped %d as late, remembers %d, watermark %s",
                progress.batchId,
                progress.numInputRows,
                sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                ),
                sum(operator.numRowsTotal for operator in progress.stateOperators),
                progress.eventTime.get("watermark", "none"),
            )


def clamp_above_epoch(time_col: str) -> Column:
    """Clamp ``time_col`` to at least one millisecond after the Unix epoch.

    The epoch is Spark's initial watermark. Without clamping, events from a device whose clock was
    reset would be dropped as late before the watermark has even advanced.
    """
    return F.greatest(time_col, instant(EPOCH + MILLISECOND))


def with_clamped_watermark(events: DataFrame, lateness: timedelta) -> DataFrame:
    """Add a watermarked ``clock`` column by applying :func:`clamp_above_epoch` to ``event_time``."""
    return events.withColumn("clock", clamp_above_epoch("event_time")).withWatermark(
        "clock", to_interval_string(lateness)
    )


def get_epoch_offset(step: timedelta = DAY) -> timedelta:
    """Return a multiple of ``step`` that shifts every parseable timestamp past the epoch.

    The epoch is Spark's initial watermark. Sliding and session windows cannot use
    :func:`with_clamped_watermark`, which collapses all earlier timestamps to one value. They are
    computed on timestamps shifted by this offset instead, then shifted back for output.
    """
    return step * (_MIN_EPOCH_OFFSET // step + 1)


class CheckpointedStateTable:
    """A state table that each micro-batch derives from the previous batch's state.

    State is double-buffered in two directories under the query's checkpoint. A batch never writes
    to the directory it reads, so a retry starts from the same state and nothing is double-counted.
    """

    def __init__(self, spark: SparkSession, checkpoint: str, schema: StructType):
        self._turns = [
            Table(spark, f"{checkpoint}/carried/{name}") for name in ("even", "odd")
        ]
        self._schema = schema
        self._spark = spark

    def before(self, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return create_empty_df(self._spark, self._schema)
        return self._turns[(batch_id - 1) % 2].read(self._schema)

    def store(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write the state produced by ``batch_id`` and return it as read back from storage."""
        self._turns[batch_id % 2].replace(rows.select(self._schema.names))
        return self.before(batch_id + 1)
