"""Detection of users with unusually high event volume."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchtide.defaults import ANOMALY_THRESHOLD
from watchtide.functions.statistics import aggregate_baseline, zscore
from watchtide.functions.time import HOUR, MINUTE, floor_timestamp, to_micros
from watchtide.operators.primitives.joins import global_aggregate
from watchtide.operators.primitives.timeline import assign_time_slices
from watchtide.sources.scratch import materialize


def compute_user_peaks(
    events: DataFrame, window_duration: timedelta = MINUTE
) -> DataFrame:
    """Return each user's peak event count in a trailing window, and when it was first reached.

    The trailing count is the difference of two running counts, which takes constant time per event
    regardless of how dense a burst is.
    """
    user_events = events.where(F.col("user_id").isNotNull()).select(
        "user_id", "event_time"
    )
    event_micros = F.unix_micros("event_time")
    slice_window = Window.partitionBy("user_id", "slice").orderBy("at")
    running_count = F.count("*").over(
        slice_window.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired_count = F.count("*").over(
        slice_window.rangeBetween(
            Window.unboundedPreceding, -to_micros(window_duration)
        )
    )
    return (
        assign_time_slices(
            user_events.withColumn("at", event_micros),
            "event_time",
            5 * window_duration,
            lookback=window_duration,
        )
        .withColumn("recent", running_count - expired_count)
        .where(~F.col("borrowed"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("events"),
            F.max("recent").alias("peak_events"),
            F.min_by("event_time", F.struct(-F.col("recent"), "at")).alias("peak_time"),
        )
    )


def detect_user_bursts(
    events: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return users whose peak events per minute is an outlier, such as bots and retry loops."""
    peaks = materialize(compute_user_peaks(events))
    return (
        peaks.withColumn(
            "all_users", global_aggregate(peaks, aggregate_baseline("peak_events"))
        )
        .withColumn("zscore", zscore("peak_events", "all_users"))
        .where(F.col("zscore") > threshold)
        .drop("all_users")
    )


def find_heavy_hitters(events: DataFrame, percent: int = 5) -> DataFrame:
    """Return users with at least ``percent`` of an hour's events, using a frequent-items sketch.

    Only the hourly sketches are shuffled, not per-user rows. The sketch never undercounts, so there
    are no false negatives. It overcounts by less than ``percent / 20``, regardless of row order.
    """
    max_heavy_hitters = math.ceil(100 / percent)
    top_users = F.call_function(
        "approx_top_k",
        F.col("user_id"),
        F.lit(2 * max_heavy_hitters),
        F.lit(60 * max_heavy_hitters),
    )
    return (
        events.where(F.col("user_id").isNotNull())
        .groupBy(floor_timestamp("event_time", HOUR).alias("window_start"))
        .agg(top_users.alias("top"), F.count("*").alias("hour_events"))
        .select(
            "window_start",
            F.inline("top").alias("user_id", "estimated_events"),
            "hour_events",
        )
        .where(F.col("estimated_events") * 100 >= F.col("hour_events") * percent)
    )
