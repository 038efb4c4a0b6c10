"""Streaming ingestion of raw messages into the typed bronze table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchtide.operators.codec import decode_records
from watchtide.operators.quality import CHECKED_FIELDS_SCHEMA, rejection_reason
from watchtide.schemas import BRONZE, QUARANTINE_SCHEMA
from watchtide.sources.files import Location
from watchtide.sources.scratch import cached
from watchtide.sources.tables import Table
from watchtide.sources.topics import EARLIEST, LATEST, Topic
from watchtide.streaming.runtime import start_append_stream, start_foreach_batch_stream


def start_bronze(
    topic: Topic,
    bronze: Table,
    checkpoint: str,
    start: str = LATEST,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Decode every message and append it exactly once, with its topic partition and offset.

    Late, duplicate and malformed messages are all retained. ``start`` is ``earliest`` or ``latest``
    and only applies to the first run.
    """
    if start not in (EARLIEST, LATEST):
        raise ValueError(f"start must be {EARLIEST} or {LATEST}, not {start!r}")
    events_df = decode_records(topic.read_stream(start)).select(BRONZE.names)

    init_marker = Location(bronze.spark, f"{checkpoint}/positioned")
    if not topic.seeks_latest and not init_marker.exists():
        if start == LATEST:
            # A run that filters out every row checkpoints existing files as processed without reading them.
            start_append_stream(
                events_df.where(F.lit(False)), bronze, checkpoint
            ).awaitTermination()
        init_marker.touch()
    return start_append_stream(events_df, bronze, checkpoint, every)


def start_quarantine(
    topic: Topic,
    accepted: Table | None,
    quarantine: Table,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Split a topic into decoded valid events and quarantined messages with their payload and reason.

    When running alongside a bronze stream, ``accepted`` is None and only the validated fields are decoded.
    """

    def quarantine_invalid(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = decode_records(batch_df, CHECKED_FIELDS_SCHEMA).withColumn(
            "reason", rejection_reason()
        )
        rejected_df = validated_df.where(F.col("reason").isNotNull()).select(
            QUARANTINE_SCHEMA.names
        )
        quarantine.append_batch(rejected_df.hint("rebalance"), batch_id)

    def route_records(batch_df: DataFrame, batch_id: int) -> None:
        is_rejected = F.col("reason").isNotNull()
        validated_df = (
            decode_records(batch_df)
            .withColumn("reason", rejection_reason())
            .withColumn("record_value", F.when(is_rejected, F.col("record_value")))
        )
        with cached(validated_df):
            accepted.append_batch(
                validated_df.where(~is_rejected).select(BRONZE.names), batch_id
            )
            rejected_df = validated_df.where(is_rejected).select(
                QUARANTINE_SCHEMA.names
            )
            quarantine.append_batch(rejected_df.hint("rebalance"), batch_id)

    return start_foreach_batch_stream(
        topic.read_stream(EARLIEST),
        route_records if accepted else quarantine_invalid,
        checkpoint,
        every,
    )
