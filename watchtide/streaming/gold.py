"""Windowed metrics over the silver stream. Each window is appended once, when the watermark closes it."""

from datetime import timedelta

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchtide.defaults import ALLOWED_LATENESS
from watchtide.functions.events import is_slow, is_event_type
from watchtide.functions.time import (
    MINUTE,
    floor_timestamp,
    to_interval_string,
    shift_timestamp,
)
from watchtide.operators.metrics import gold_aggregates, with_window_end
from watchtide.schemas import (
    DOUBLE,
    EVENT_SCHEMA,
    GOLD,
    LONG,
    SERIES_KEY,
    STRING,
    TIMESTAMP,
    build_schema,
)
from watchtide.session import fallback_settings
from watchtide.sources.tables import Table
from watchtide.streaming.runtime import (
    start_append_stream,
    get_epoch_offset,
    with_clamped_watermark,
)

# The silver fields required to compute the per-minute metrics.
GOLD_INPUT_FIELDS = (
    "event_time",
    "product.feature",
    "geo.region",
    "metrics.latency_ms",
)

# By default, percentiles fall back to sort-based aggregation once a task sees more than 128 groups.
_HASH_AGGREGATE_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "50000"
}

ERROR_RATE_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    feature=STRING,
    events=LONG,
    errors=LONG,
    error_rate=DOUBLE,
    slow_events=LONG,
)


def start_gold(
    silver: Table,
    gold: Table,
    checkpoint: str,
    length: timedelta = MINUTE,
    lateness: timedelta = ALLOWED_LATENESS,
    exact_p95: bool = False,
    date_folders: bool = True,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Aggregate event count, mean latency and p95 latency per window, feature and region.

    The p95 is approximate unless ``exact_p95`` is set, which keeps a count per distinct latency in state.
    ``date_folders`` partitions the output by date, so backfills can prune other days.
    """
    events_df = silver.read_stream(EVENT_SCHEMA).select(*GOLD_INPUT_FIELDS)
    window_start = floor_timestamp("event_time", length).alias("window_start")
    windowed_df = (
        with_clamped_watermark(events_df, lateness)
        .groupBy(
            F.window("clock", to_interval_string(length)), window_start, *SERIES_KEY
        )
        .agg(*gold_aggregates(exact_p95))
    )
    gold_df = with_window_end(windowed_df, length).select(GOLD.names)
    with fallback_settings(silver.spark, _HASH_AGGREGATE_CONF):
        return start_append_stream(
            gold_df, gold, checkpoint, every, "window_start" if date_folders else None
        )


def start_error_rates(
    silver: Table,
    rates: Table,
    checkpoint: str,
    length: timedelta = timedelta(minutes=5),
    slide: timedelta = MINUTE,
    lateness: timedelta = ALLOWED_LATENESS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Compute the error rate and slow request count per feature over a sliding window."""
    error_count = F.count_if(is_event_type("error"))
    epoch_offset = get_epoch_offset(slide)
    windowed_df = (
        silver.read_stream(EVENT_SCHEMA)
        .select(
            shift_timestamp("event_time", epoch_offset).alias("clock"),
            "event_type",
            "product.feature",
            "metrics.latency_ms",
        )
        .withWatermark("clock", to_interval_string(lateness))
        .groupBy(
            F.window("clock", to_interval_string(length), to_interval_string(slide)),
            "feature",
        )
        .agg(
            F.count("*").alias("events"),
            error_count.alias("errors"),
            (error_count / F.count("*")).alias("error_rate"),
            F.count_if(is_slow()).alias("slow_events"),
        )
    )
    rates_df = windowed_df.withColumns(
        {
            f"window_{bound}": shift_timestamp(f"window.{bound}", -epoch_offset)
            for bound in ("start", "end")
        }
    )
    return start_append_stream(
        rates_df.select(ERROR_RATE_SCHEMA.names), rates, checkpoint, every
    )
