"""Live status table: the latest per-minute metrics for each feature, region and OS."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchtide.functions.events import is_event_type
from watchtide.functions.time import MINUTE
from watchtide.operators.metrics import assign_windows
from watchtide.schemas import (
    DOUBLE,
    EVENT_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from watchtide.sources.tables import BATCH_PARTITION_COLUMN, Table
from watchtide.streaming.gold import GOLD_INPUT_FIELDS
from watchtide.streaming.runtime import (
    CheckpointedStateTable,
    start_foreach_batch_stream,
)

# Silver fields required to compute the status table.
STATUS_INPUT_FIELDS = (*GOLD_INPUT_FIELDS, "event_type", "device.os")

_SEGMENT_KEY = ("feature", "region", "os")
_COUNTS_SCHEMA = build_schema(
    feature=STRING,
    region=STRING,
    os=STRING,
    window_start=TIMESTAMP,
    events_count=LONG,
    errors=LONG,
)
_PARTIAL_AGGREGATE_SCHEMA = build_schema(
    _COUNTS_SCHEMA, latency_sum=LONG, last_event_time=TIMESTAMP
)
LIVE_STATUS_SCHEMA = build_schema(
    _COUNTS_SCHEMA, avg_latency_ms=DOUBLE, last_event_time=TIMESTAMP
)


def _to_partial_aggregates(events: DataFrame) -> DataFrame:
    return assign_windows(events, MINUTE).select(
        *_SEGMENT_KEY,
        "window_start",
        F.lit(1).cast("long").alias("events_count"),
        is_event_type("error").cast("long").alias("errors"),
        F.col("latency_ms").cast("long").alias("latency_sum"),
        F.col("event_time").alias("last_event_time"),
    )


def _aggregate_latest_minutes(partial_aggregates_df: DataFrame) -> DataFrame:
    recency_window = Window.partitionBy(*_SEGMENT_KEY).orderBy(F.desc("window_start"))
    return (
        partial_aggregates_df.groupBy(*_SEGMENT_KEY, "window_start")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("events_count", "errors", "latency_sum")
            ],
            F.max("last_event_time").alias("last_event_time"),
        )
        .withColumn("recency", F.row_number().over(recency_window))
        .where(F.col("recency") == 1)
    )


def start_live_status(
    silver: Table, status: Table, checkpoint: str, every: timedelta | None = None
) -> StreamingQuery:
    """Start a query that maintains one row per segment for its latest one-minute window with events.

    Events in that window are merged into the row, a newer window replaces it, and events in older
    windows are ignored.
    """
    aggregate_state = CheckpointedStateTable(
        silver.spark, checkpoint, _PARTIAL_AGGREGATE_SCHEMA
    )

    def upsert_status(batch_df: DataFrame, batch_id: int) -> None:
        merged_df = _aggregate_latest_minutes(
            batch_df.unionByName(aggregate_state.before(batch_id))
        )
        current_state_df = aggregate_state.store(batch_id, merged_df)
        avg_latency = F.col("latency_sum") / F.col("events_count")
        status_df = current_state_df.withColumn("avg_latency_ms", avg_latency).select(
            LIVE_STATUS_SCHEMA.names
        )
        # Write a single partition so the previous status stays readable until the new one is complete.
        status.replace_batches(
            status_df.withColumn(BATCH_PARTITION_COLUMN, F.lit(0)), []
        )

    return start_foreach_batch_stream(
        _to_partial_aggregates(silver.read_stream(EVENT_SCHEMA)),
        upsert_status,
        checkpoint,
        every,
    )
