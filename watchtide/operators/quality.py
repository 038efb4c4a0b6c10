"""Data quality rules and deduplication for events entering the silver table."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtide.functions.time import parse_iso_timestamp, shift_timestamp
from watchtide.operators.codec import decode_records, coerce_latency
from watchtide.schemas import (
    ARRIVAL_ORDER_COLUMNS,
    BRONZE,
    INT,
    RECORD_SCHEMA,
    STRING,
    build_schema,
)

BAD_LATENCY = "bad_latency"

# The subset of message fields required for validation.
CHECKED_FIELDS_SCHEMA = build_schema(
    event_id=STRING, event_ts=STRING, metrics=build_schema(latency_ms=INT)
)


def is_valid() -> Column:
    """Return whether an event has an id, an event time and a non-negative latency. Never null."""
    latency = F.col("metrics.latency_ms")
    has_id_and_time = F.col("event_id").isNotNull() & F.col("event_time").isNotNull()
    return has_id_and_time & latency.isNotNull() & (latency >= 0)


def get_rule_failure_conditions() -> dict[str, Column]:
    """Return the failure conditions of :func:`is_valid` by name. An event may match several."""
    latency = F.col("metrics.latency_ms")
    return {
        "missing_event_id": F.col("event_id").isNull(),
        "bad_event_time": F.col("event_time").isNull(),
        "missing_latency": latency.isNull(),
        "negative_latency": latency < 0,
    }


def rejection_reason() -> Column:
    """Return the first validation failure of a decoded message, or null if it is valid."""
    failure_conditions = get_rule_failure_conditions()
    return (
        F.when(~F.col("well_formed"), "malformed_json")
        .when(failure_conditions["missing_event_id"], "missing_event_id")
        .when(failure_conditions["bad_event_time"], "bad_event_time")
        .when(
            failure_conditions["missing_latency"]
            | failure_conditions["negative_latency"],
            BAD_LATENCY,
        )
    )


def filter_valid_events(
    events: DataFrame, max_clock_skew: timedelta | None = None
) -> DataFrame:
    """Return valid events, excluding those dated more than ``max_clock_skew`` (if set) after arrival.

    A single event from a clock that is a day ahead advances the watermark by a day, so streams drop
    other events as late. If ``ingest_ts`` is missing or unparseable, the current time is used instead.
    """
    valid_events = events.where(is_valid())
    if max_clock_skew is None:
        return valid_events
    arrival_time = F.least(parse_iso_timestamp("ingest_ts"), F.current_timestamp())
    return valid_events.where(
        F.col("event_time") <= shift_timestamp(arrival_time, max_clock_skew)
    )


def first_arrival_agg(columns: list[str]) -> Column:
    """Aggregate to a struct of ``columns`` from the earliest message, ignoring rows with no ``broker_time``."""
    arrival_order = F.when(
        F.col("broker_time").isNotNull(), F.struct(*ARRIVAL_ORDER_COLUMNS)
    )
    return F.min_by(F.struct(*columns), arrival_order)


def deduplicate_by_first_arrival(events: DataFrame) -> DataFrame:
    """Keep the first row to reach the topic per ``event_id``, and add the id's row count as ``copies``.

    Uses an aggregation so that duplicates are combined map-side, before the shuffle.
    """
    non_key_columns = [column for column in events.columns if column != "event_id"]
    return (
        events.groupBy("event_id")
        .agg(
            first_arrival_agg(non_key_columns).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("event_id", "first.*", "copies")
    )


def is_repairable() -> Column:
    """Return whether a quarantined message failed only on a latency that can be coerced to a valid value."""
    coerced_latency = coerce_latency(F.col("record_value"))
    return (F.col("reason") == BAD_LATENCY) & coerced_latency.isNotNull()


def repair_quarantined_events(quarantined: DataFrame) -> DataFrame:
    """Convert repairable messages to valid events, keeping the first arrival per ``event_id``."""
    decoded = decode_records(
        quarantined.where(is_repairable()).select(RECORD_SCHEMA.names)
    )
    repaired_metrics = F.col("metrics").withField(
        "latency_ms", coerce_latency(F.col("record_value"))
    )
    return deduplicate_by_first_arrival(
        decoded.withColumn("metrics", repaired_metrics).select(BRONZE.names)
    ).drop("copies")
