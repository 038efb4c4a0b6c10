"""Event count and latency metrics per time window, feature and region."""

from datetime import timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtide.defaults import ALLOWED_LATENESS
from watchtide.functions import ColumnOrName
from watchtide.functions.events import FLAT_EVENT_COLUMNS, is_event_type
from watchtide.functions.time import (
    HOUR,
    MINUTE,
    floor_timestamp,
    parse_iso_timestamp,
    shift_timestamp,
    utc_date,
)
from watchtide.operators.primitives.joins import join_null_safe
from watchtide.operators.primitives.quantiles import percentile, with_ranks
from watchtide.schemas import HOURLY, SERIES_KEY, WINDOW_KEY

CUBE_DIMENSIONS = ("feature", "region", "os")

# Relative rank error is at most 1 / accuracy, so windows with fewer than 10,000 events are exact.
_P95_ACCURACY = 20_000


def assign_windows(events: DataFrame, window_duration: timedelta) -> DataFrame:
    """Flatten events and add the ``window_start`` of each event's tumbling window."""
    return events.select(
        *FLAT_EVENT_COLUMNS,
        floor_timestamp("event_time", window_duration).alias("window_start"),
    )


def with_window_end(windows: DataFrame, window_duration: timedelta) -> DataFrame:
    """Add ``window_end``, placing ``window_start`` and ``window_end`` before the other columns."""
    other_columns = [column for column in windows.columns if column != "window_start"]
    window_end = shift_timestamp("window_start", window_duration).alias("window_end")
    return windows.select("window_start", window_end, *other_columns)


def gold_aggregates(exact_p95: bool = True) -> list[Column]:
    """Return aggregate expressions for the count, mean latency and p95 latency of flattened events.

    The p95 uses a count per distinct latency if ``exact_p95`` is true, and a fixed-size sketch
    otherwise. Both are partially aggregated before the shuffle, so a hot window does not cause skew.
    """
    if exact_p95:
        p95 = F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY latency_ms)").cast(
            "int"
        )
    else:
        p95 = F.percentile_approx("latency_ms", 0.95, _P95_ACCURACY)
    return [
        F.count("*").alias("events_count"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        p95.alias("p95_latency_ms"),
    ]


def summarise_windows(
    windowed_events: DataFrame, window_duration: timedelta
) -> DataFrame:
    """Aggregate the output of :func:`assign_windows` into gold rows with an exact p95."""
    return with_window_end(
        windowed_events.groupBy(*WINDOW_KEY).agg(*gold_aggregates()), window_duration
    )


def compute_window_metrics(
    events: DataFrame, window_duration: timedelta = MINUTE
) -> DataFrame:
    """Compute the gold table in batch: event count, mean and exact p95 latency per window and series."""
    return summarise_windows(assign_windows(events, window_duration), window_duration)


def is_late_arrival(lateness: timedelta = ALLOWED_LATENESS) -> Column:
    """Return whether an event was ingested more than ``lateness`` after its event time; false if unknown."""
    return F.coalesce(
        parse_iso_timestamp("ingest_ts") > shift_timestamp("event_time", lateness),
        F.lit(False),
    )


def compute_hourly_metrics(events: DataFrame, *extra_keys: ColumnOrName) -> DataFrame:
    """Compute event count and mean latency per hour, series and any ``extra_keys``."""
    hourly_metrics = (
        assign_windows(events, HOUR)
        .groupBy(*WINDOW_KEY, *extra_keys)
        .agg(
            F.count("*").alias("event_count"),
            F.avg("latency_ms").alias("avg_latency_ms"),
        )
    )
    return with_window_end(hourly_metrics, HOUR)


def roll_up_hourly(minute_metrics: DataFrame) -> DataFrame:
    """Roll up gold rows by hour.

    ``event_count`` and ``avg_latency_ms`` are event-weighted, matching :func:`compute_hourly_metrics`.
    ``minutes`` and ``mean_of_means`` are the count and unweighted mean latency of the gold rows.
    """
    event_count = F.sum("events_count")
    hourly_metrics = minute_metrics.groupBy(
        floor_timestamp("window_start", HOUR).alias("window_start"), *SERIES_KEY
    ).agg(
        event_count.alias("event_count"),
        (F.sum(F.col("avg_latency_ms") * F.col("events_count")) / event_count).alias(
            "avg_latency_ms"
        ),
        F.count("*").alias("minutes"),
        F.avg("avg_latency_ms").alias("mean_of_means"),
    )
    return with_window_end(hourly_metrics, HOUR)


def build_hourly_from_minutes(
    minute_metrics: DataFrame, weighted: bool = True
) -> DataFrame:
    """Build hourly table rows from gold rows. If ``weighted`` is false, each minute counts once."""
    hourly_metrics = roll_up_hourly(minute_metrics)
    if not weighted:
        unweighted_columns = {
            "event_count": F.col("minutes"),
            "avg_latency_ms": F.col("mean_of_means"),
        }
        hourly_metrics = hourly_metrics.withColumns(unweighted_columns)
    return hourly_metrics.select(HOURLY.names)


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row for every grouping set of the cube, setting excluded dimensions to null."""
    grouping_sets = [
        F.struct(
            F.lit(",".join(subset) or "all").alias("grouped_by"),
            *[
                F.when(F.lit(dim in subset), F.col(dim)).alias(dim)
                for dim in CUBE_DIMENSIONS
            ],
        )
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for subset in combinations(CUBE_DIMENSIONS, size)
    ]
    return df.select(
        *df.drop(*CUBE_DIMENSIONS).columns, F.inline(F.array(*grouping_sets))
    )


def build_daily_cube(events: DataFrame) -> DataFrame:
    """Compute daily events, users, errors and latency for every subset of feature, region and os.

    Events are pre-aggregated at the finest grain, so only those rows expand into the eight grouping sets.
    """
    flat_events = events.select(
        *FLAT_EVENT_COLUMNS, utc_date("event_time").alias("event_date")
    )
    base_keys = ["event_date", *CUBE_DIMENSIONS]
    cube_keys = ["event_date", "grouped_by", *CUBE_DIMENSIONS]

    base_histogram = flat_events.groupBy(*base_keys, "latency_ms").agg(
        F.count("*").alias("weight"), F.count_if(is_event_type("error")).alias("errors")
    )
    histogram = (
        _expand_grouping_sets(base_histogram)
        .groupBy(*cube_keys, "latency_ms")
        .agg(F.sum("weight").alias("weight"), F.sum("errors").alias("errors"))
    )
    event_metrics = (
        with_ranks(histogram, cube_keys, "latency_ms")
        .groupBy(*cube_keys)
        .agg(
            F.sum("weight").alias("events"),
            F.sum("errors").alias("errors"),
            (F.sum(F.col("latency_ms") * F.col("weight")) / F.sum("weight")).alias(
                "avg_latency_ms"
            ),
            percentile("latency_ms", 95).alias("p95_latency_ms"),
        )
    )
    # Partition by date and user so the rows can be deduplicated without a shuffle after the 8x expansion.
    user_dimensions = (
        flat_events.select(*base_keys, "user_id")
        .distinct()
        .repartition("event_date", "user_id")
    )
    user_counts = (
        _expand_grouping_sets(user_dimensions)
        .groupBy(*cube_keys)
        .agg(F.count_distinct("user_id").alias("users"))
    )
    return join_null_safe(event_metrics, user_counts, cube_keys, "inner").select(
        *cube_keys, "events", "users", "errors", "avg_latency_ms", "p95_latency_ms"
    )
