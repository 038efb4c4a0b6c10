"""Join anomalous minutes back to their underlying events.

Anomalous minutes are a small fraction of the data. They are materialized first so that Spark knows
their size and, when they are small enough to broadcast, filters the events without a shuffle.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtide.defaults import ANOMALY_THRESHOLD, EPISODE_GAP
from watchtide.functions.events import is_event_type
from watchtide.functions.time import MINUTE, shift_timestamp, steps
from watchtide.operators.anomalies import (
    drop_null_series_keys,
    compute_signed_history_scores,
)
from watchtide.operators.metrics import assign_windows, summarise_windows
from watchtide.operators.primitives.timeline import group_by_episode
from watchtide.schemas import SERIES_KEY, WINDOW_KEY
from watchtide.sources.scratch import materialize


def find_slow_minutes(
    events: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return the minutes whose p95 latency is abnormally high relative to their series' history."""
    minute_metrics = materialize(
        summarise_windows(drop_null_series_keys(assign_windows(events, MINUTE)), MINUTE)
    )
    slow_minutes = compute_signed_history_scores(minute_metrics).where(
        F.col("latency_zscore") > threshold
    )
    return slow_minutes.select(
        *WINDOW_KEY, "window_end", "p95_latency_ms", "latency_zscore"
    )


def _merge_into_episodes(slow_minutes: DataFrame, gap: timedelta) -> DataFrame:
    """Merge the slow minutes of a series that start within ``gap`` of each other into episodes."""
    episodes = group_by_episode(slow_minutes, SERIES_KEY, gap).agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count("*").alias("slow_windows"),
    )
    return episodes.drop("session_window")


def join_episode_events(episodes: DataFrame, events: DataFrame) -> DataFrame:
    """Join episodes to their flattened events, including the minute in the join key to avoid skew."""
    window_starts = steps(
        "episode_start", shift_timestamp("episode_end", -MINUTE), MINUTE
    )
    episode_minutes = materialize(
        episodes.withColumn("window_start", F.explode(window_starts))
    )
    return assign_windows(events, MINUTE).join(episode_minutes, list(WINDOW_KEY))


def get_slowest_events(
    events: DataFrame, keys: tuple[str, ...], limit: int
) -> DataFrame:
    """Return the ``limit`` slowest events per ``keys``. Each task shuffles only its local top N."""
    latency_window = Window.partitionBy(*keys).orderBy(F.desc("latency_ms"), "event_id")
    ranked = events.withColumn("slow_rank", F.row_number().over(latency_window))
    return ranked.where(F.col("slow_rank") <= limit)


def get_exemplar_events(events: DataFrame, per_window: int = 3) -> DataFrame:
    """Return the slowest events of every minute whose p95 latency is abnormally high."""
    slow_minute_events = assign_windows(events, MINUTE).join(
        materialize(find_slow_minutes(events)), list(WINDOW_KEY)
    )
    return get_slowest_events(slow_minute_events, WINDOW_KEY, per_window).select(
        *WINDOW_KEY,
        "slow_rank",
        "p95_latency_ms",
        "latency_zscore",
        "event_id",
        "user_id",
        "os",
        "app_version",
        "latency_ms",
    )


def impact_aggregates() -> list[Column]:
    """Return aggregate expressions that measure an episode's impact from its flattened events."""
    return [
        F.count("*").alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(is_event_type("error")).alias("errors"),
        F.max("latency_ms").alias("max_latency_ms"),
    ]


def compute_blast_radius(events: DataFrame, gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Count the events, users and sessions affected by each episode of slow minutes."""
    episodes = _merge_into_episodes(find_slow_minutes(events), gap)
    return (
        join_episode_events(episodes, events)
        .groupBy(episodes.columns)
        .agg(*impact_aggregates())
    )
