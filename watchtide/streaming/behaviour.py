"""Streaming user behaviour analytics: visit sessionization and abandoned checkout detection."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchtide.defaults import ALLOWED_LATENESS, PAYMENT_DEADLINE
from watchtide.functions.events import FLAT_EVENT_COLUMNS, is_event_type
from watchtide.functions.time import (
    MILLISECOND,
    floor_timestamp,
    to_interval_string,
    shift_timestamp,
)
from watchtide.operators.behaviour.conversion import with_conversion
from watchtide.schemas import (
    DOUBLE,
    EVENT_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from watchtide.session import setting
from watchtide.sources.scratch import cached
from watchtide.sources.tables import Table
from watchtide.streaming.runtime import (
    CheckpointedStateTable,
    start_append_stream,
    start_foreach_batch_stream,
    get_epoch_offset,
)

VISIT_SCHEMA = build_schema(
    user_id=STRING,
    started_at=TIMESTAMP,
    last_event_time=TIMESTAMP,
    events=LONG,
    errors=LONG,
    payments=LONG,
    avg_latency_ms=DOUBLE,
)
CHECKOUT_SCHEMA = build_schema(
    event_id=STRING,
    session_id=STRING,
    user_id=STRING,
    event_time=TIMESTAMP,
    region=STRING,
    os=STRING,
    value=DOUBLE,
)
_PURCHASE_STEP_SCHEMA = build_schema(CHECKOUT_SCHEMA, event_type=STRING)

_MERGE_SESSIONS_CONF_KEY = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def start_visits(
    silver: Table,
    visits: Table,
    checkpoint: str,
    pause: timedelta = timedelta(minutes=30),
    lateness: timedelta = ALLOWED_LATENESS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Sessionize each user's events into visits at gaps longer than ``pause``, ignoring session IDs.

    Each task merges its events into partial visits before the shuffle, so a hot key such as a shared
    account sends only a few rows to its state partition instead of all its events.
    """
    visits_df = (
        silver.read_stream(EVENT_SCHEMA)
        .where(F.col("user_id").isNotNull())
        .select("user_id", "event_time", "event_type", "metrics.latency_ms")
        .withColumn("clock", shift_timestamp("event_time", get_epoch_offset()))
        .withWatermark("clock", to_interval_string(lateness))
        .groupBy("user_id", F.session_window("clock", to_interval_string(pause)))
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("last_event_time"),
            F.count("*").alias("events"),
            F.count_if(is_event_type("error")).alias("errors"),
            F.count_if(is_event_type("payment")).alias("payments"),
            F.avg("latency_ms").alias("avg_latency_ms"),
        )
    )
    with setting(silver.spark, _MERGE_SESSIONS_CONF_KEY, "true"):
        return start_append_stream(
            visits_df.select(VISIT_SCHEMA.names), visits, checkpoint, every
        )


def _min_watermark(events_df: DataFrame, lateness: timedelta) -> Column:
    """Return the lower of the checkout and payment watermarks, or null until both event types are seen."""
    max_times_df = events_df.groupBy("event_type").agg(
        F.max("event_time").alias("newest")
    )
    watermark_micros = F.unix_micros(
        shift_timestamp(floor_timestamp("newest", MILLISECOND), -lateness)
    )
    watermarks = [row[0] for row in max_times_df.select(watermark_micros).collect()]
    return F.timestamp_micros(
        F.lit(min(watermarks) if len(watermarks) == 2 else None).cast("long")
    )


def start_abandoned_checkouts(
    silver: Table,
    abandoned: Table,
    checkpoint: str,
    deadline: timedelta = PAYMENT_DEADLINE,
    lateness: timedelta = ALLOWED_LATENESS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append each checkout once the watermark passes its deadline with no payment in its session.

    A stream-stream join would pair every checkout in a session with every payment in a single task,
    which causes skew because faulty clients share one session ID. Instead, unexpired events are kept
    as state between batches and matched by :func:`with_conversion`. Checkouts that arrive behind the
    watermark are dropped, since their payments may already have been evicted from state.
    """
    pending_state = CheckpointedStateTable(
        silver.spark, checkpoint, _PURCHASE_STEP_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pending_df = pending_state.before(batch_id)
        is_late_checkout = is_event_type("checkout") & (
            F.col("event_time") <= _min_watermark(pending_df, lateness)
        )
        with cached(
            batch_df.where(~is_late_checkout.eqNullSafe(True)).unionByName(pending_df)
        ) as events_df:
            is_past_deadline = shift_timestamp("event_time", deadline) < _min_watermark(
                events_df, lateness
            )
            is_expired = is_past_deadline.eqNullSafe(True)
            expired_checkouts_df = with_conversion(
                events_df.where(is_event_type("checkout") & is_expired),
                events_df,
                deadline,
            )
            abandoned_df = expired_checkouts_df.where(~F.col("converted"))
            abandoned.append_batch(abandoned_df.select(CHECKOUT_SCHEMA.names), batch_id)
            pending_state.store(batch_id, events_df.where(~is_expired))

    purchase_events_df = (
        silver.read_stream(EVENT_SCHEMA)
        .where(
            F.col("session_id").isNotNull()
            & F.col("event_type").isin("checkout", "payment")
        )
        .select(*FLAT_EVENT_COLUMNS)
    )
    return start_foreach_batch_stream(
        purchase_events_df.select(_PURCHASE_STEP_SCHEMA.names),
        process_batch,
        checkpoint,
        every,
    )
