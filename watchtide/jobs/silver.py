"""Silver table maintenance: rebuilding, compacting, recovering and republishing events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.operators.codec import decode_records, encode_events
from watchtide.operators.quality import (
    deduplicate_by_first_arrival,
    is_repairable,
    is_valid,
    repair_quarantined_events,
    filter_valid_events,
)
from watchtide.schemas import (
    BRONZE,
    EVENT_SCHEMA,
    LONG,
    QUARANTINE_SCHEMA,
    RECORD_ID_COLUMNS,
    build_schema,
)
from watchtide.sources.scratch import Workspace, materialize
from watchtide.sources.tables import (
    BATCH_PARTITION_COLUMN,
    EVENT_ROW_KEY,
    DATE_PARTITION_COLUMN,
    Table,
)
from watchtide.sources.topics import Topic

REBUILT_SILVER_SCHEMA = build_schema(BRONZE, copies=LONG)
_QUARANTINE_BATCH_SCHEMA = build_schema(QUARANTINE_SCHEMA, batch_id=LONG)


def rebuild_silver(topic: Topic, silver: Table) -> None:
    """Rebuild silver from the topic's retained messages, deterministically keeping each id's first arrival.

    If the table is a streaming sink, it is corrected in place rather than overwritten so the stream
    can continue, and events recovered from quarantine are preserved.
    """
    decoded = decode_records(topic.read())
    events = filter_valid_events(decoded).select(BRONZE.names)
    if not silver.is_streamed():
        silver.replace(deduplicate_by_first_arrival(events))
        return
    existing = silver.read(BRONZE)
    recovered = existing.join(
        decoded.where(~is_valid()), list(RECORD_ID_COLUMNS), "semi"
    )
    with Workspace() as workspace:
        rebuilt = workspace.keep(
            deduplicate_by_first_arrival(events.unionByName(recovered)).drop("copies")
        )
        silver.correct(EVENT_ROW_KEY, rebuilt, existing)


def republish(silver: Table, topic: Topic) -> None:
    """Replay silver events to a topic, encoded in the client message format."""
    topic.publish(encode_events(silver.read(EVENT_SCHEMA)))


def compact_silver(silver: Table, compacted: Table) -> DataFrame:
    """Compact silver into a few files per date partition and return a manifest of the output."""
    compacted.replace(silver.read(EVENT_SCHEMA), dated_by="event_time")
    return (
        compacted.read_dated(EVENT_SCHEMA, "event_time")
        .groupBy(DATE_PARTITION_COLUMN)
        .agg(
            F.count("*").alias("events"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
            F.sum("metrics.latency_ms").alias("latency_sum"),
            F.count_if(F.isnull("product")).alias("null_products"),
            F.count_distinct("_metadata.file_path").alias("files"),
        )
    )


def find_repairable_messages(quarantine: Table) -> DataFrame:
    """Return quarantined messages whose only error is the latency data type, with their batch id."""
    return quarantine.read(_QUARANTINE_BATCH_SCHEMA, missing_ok=True).where(
        is_repairable()
    )


def remove_from_quarantine(quarantine: Table, repairable: DataFrame) -> None:
    """Remove the materialized ``repairable`` messages by rewriting the batch partitions they span."""
    min_batch_id, max_batch_id = repairable.agg(
        F.min(BATCH_PARTITION_COLUMN), F.max(BATCH_PARTITION_COLUMN)
    ).first()
    if min_batch_id is not None:
        remaining = quarantine.read(_QUARANTINE_BATCH_SCHEMA).where(
            F.col(BATCH_PARTITION_COLUMN).between(min_batch_id, max_batch_id)
            & ~is_repairable()
        )
        quarantine.replace_batches(remaining, range(min_batch_id, max_batch_id + 1))


def reprocess_quarantine(quarantine: Table, silver: Table) -> DataFrame:
    """Move messages whose only error is the latency data type from quarantine to silver.

    Returns the inserted events; ids already in silver are left unchanged. Silver is written first,
    so a failure between the two writes leaves the messages in quarantine for the next run.
    """
    with Workspace() as workspace:
        repairable = workspace.keep(find_repairable_messages(quarantine))
        # Semi-join silver against the small candidate set, not the reverse, to avoid shuffling silver.
        existing_ids = (
            silver.read(EVENT_SCHEMA)
            .select("event_id")
            .join(repairable, "event_id", "semi")
        )
        recovered = materialize(
            repair_quarantined_events(repairable).join(existing_ids, "event_id", "anti")
        )
        if silver.is_streamed():
            silver.correct(EVENT_ROW_KEY, recovered)
        else:
            silver.append(recovered, "event_time")
        remove_from_quarantine(quarantine, repairable)
    return recovered
