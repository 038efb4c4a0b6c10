"""Data freshness checks per table, region and series."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtide.defaults import FRESHNESS_THRESHOLD
from watchtide.functions import bind_once
from watchtide.functions.time import (
    MINUTE,
    elapsed_time,
    floor_timestamp,
    instant,
    to_micros,
    parse_iso_timestamp,
)
from watchtide.operators.primitives.joins import global_aggregate
from watchtide.schemas import SERIES_KEY
from watchtide.sources.scratch import materialize


def _freshness_columns(check_time: Column, limit: timedelta) -> list[Column]:
    """Derive ``age_minutes`` and ``status`` from ``max_event_time``. An age equal to ``limit`` is healthy."""
    age = elapsed_time("max_event_time", check_time, MINUTE)
    status = (
        F.when(age.isNull(), "empty")
        .when(age > limit / MINUTE, "stale")
        .otherwise("healthy")
    )
    return [age.alias("age_minutes"), status.alias("status")]


def table_freshness(
    rows: DataFrame,
    layer: str,
    time_column: str,
    check_time: datetime,
    limit: timedelta = FRESHNESS_THRESHOLD,
) -> DataFrame:
    """Return one row with the age of the latest record and the table's status: empty, stale or healthy."""
    return rows.agg(F.max(time_column).alias("max_event_time")).select(
        F.lit(layer).alias("layer"),
        "max_event_time",
        *_freshness_columns(instant(check_time), limit),
    )


def build_freshness_timeline(
    events: DataFrame,
    first_check: datetime,
    last_check: datetime,
    every: timedelta = timedelta(minutes=5),
    limit: timedelta = FRESHNESS_THRESHOLD,
) -> DataFrame:
    """Reconstruct the results of a periodic freshness check for each region, based on ``ingest_ts``.

    Events are pre-aggregated by the first check at which they are visible, so the running maximum
    processes one row per check and region.
    """
    last_check_index = (last_check - first_check) // every
    arrival_index = F.ceil(
        elapsed_time(instant(first_check), parse_iso_timestamp("ingest_ts"), every)
    )
    first_visible_check = bind_once(
        arrival_index,
        lambda index: F.when(index <= last_check_index, F.greatest(index, F.lit(0))),
    )
    arrivals = materialize(
        events.groupBy(
            F.col("geo.region").alias("region"), first_visible_check.alias("check")
        ).agg(F.max("event_time").alias("newest"))
    )
    scheduled_checks = (
        arrivals.select("region")
        .distinct()
        .withColumn(
            "check",
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last_check_index))),
        )
        .withColumn("scheduled", F.lit(True))
    )
    cumulative_window = Window.partitionBy("region").orderBy("check")
    check_time = F.timestamp_micros(
        F.unix_micros(instant(first_check)) + F.col("check") * to_micros(every)
    )
    return (
        arrivals.where(F.col("check").isNotNull())
        .unionByName(scheduled_checks, allowMissingColumns=True)
        .withColumn("max_event_time", F.max("newest").over(cumulative_window))
        .where("scheduled")
        .select(
            check_time.alias("check_time"),
            "region",
            "max_event_time",
            *_freshness_columns(check_time, limit),
        )
    )


def find_data_gaps(
    minute_metrics: DataFrame, limit: timedelta = FRESHNESS_THRESHOLD
) -> DataFrame:
    """Find gaps longer than ``limit`` in which a series has no rows, which anomaly scores cannot detect.

    Such a gap cannot fit inside a time bucket of length ``limit``, so each bucket is first
    aggregated to its earliest and latest timestamps.
    """
    buckets = minute_metrics.groupBy(
        *SERIES_KEY, floor_timestamp("window_start", limit).alias("slot")
    ).agg(
        F.min("window_start").alias("first_start"),
        F.max("window_end").alias("gap_start"),
        F.max_by("events_count", "window_start").alias("last_events_count"),
    )
    resumed_at = F.lead("first_start").over(
        Window.partitionBy(*SERIES_KEY).orderBy("slot")
    )
    gap_minutes = elapsed_time("gap_start", "gap_end", MINUTE)
    return (
        buckets.withColumn("resumed_at", resumed_at)
        .withColumn(
            "gap_end",
            F.coalesce(
                "resumed_at", global_aggregate(minute_metrics, F.max("window_end"))
            ),
        )
        .where(gap_minutes > limit / MINUTE)
        .select(
            *SERIES_KEY,
            "gap_start",
            "gap_end",
            gap_minutes.cast("long").alias("silent_minutes"),
            F.isnull("resumed_at").alias("ongoing"),
            "last_events_count",
        )
    )
