"""Alert generation from anomalies, and alert deduplication, grouping and throttling for on-call."""

from datetime import datetime, timedelta
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtide.defaults import EPISODE_GAP, ESCALATION_THRESHOLD
from watchtide.functions.time import (
    MINUTE,
    elapsed_time,
    instant,
    to_micros,
    shift_timestamp,
)
from watchtide.operators.anomalies import SCORES
from watchtide.operators.metrics import with_window_end
from watchtide.operators.primitives.joins import join_null_safe
from watchtide.operators.primitives.scans import Recurrence, scan_in_order
from watchtide.operators.primitives.timeline import group_by_episode
from watchtide.schemas import (
    ALERT_TIMESTAMPS_SCHEMA,
    ANOMALY_SCHEMA,
    LONG,
    SERIES_KEY,
    WINDOW_KEY,
    build_schema,
)


def _to_alert_rows(
    anomalies: DataFrame, timestamp_col: str, run_time: datetime
) -> DataFrame:
    timestamps = [
        F.when(F.lit(name == timestamp_col), instant(run_time)).alias(name)
        for name in ALERT_TIMESTAMPS_SCHEMA.names
    ]
    return anomalies.select(*ANOMALY_SCHEMA.names, *timestamps)


def build_escalation_alerts(
    anomalies: DataFrame,
    alerts: DataFrame,
    run_time: datetime,
    threshold: float = ESCALATION_THRESHOLD,
) -> DataFrame:
    """Build alert rows for anomalies that reach ``threshold`` and have not been escalated yet."""
    is_traffic_severe, is_latency_severe = (
        F.col(score) >= threshold for score in SCORES
    )
    severe_anomalies = anomalies.where(
        F.col("is_anomaly") & (is_traffic_severe | is_latency_severe)
    )
    escalated_keys = (
        alerts.where(F.col("escalated_at").isNotNull()).select(*WINDOW_KEY).distinct()
    )
    return _to_alert_rows(
        severe_anomalies.join(escalated_keys, list(WINDOW_KEY), "anti"),
        "escalated_at",
        run_time,
    )


def build_replay_alerts(
    anomalies: DataFrame, alerts: DataFrame, run_time: datetime
) -> DataFrame:
    """Build replay alert rows for all given anomalies, including those already alerted on.

    Only replays already in ``alerts`` with identical scores are skipped. This makes replays
    idempotent while still recording a replay after the data has changed.
    """
    dedup_keys = [*WINDOW_KEY, *SCORES]
    replayed_keys = (
        alerts.where(F.col("replayed_at").isNotNull()).select(dedup_keys).distinct()
    )
    new_anomalies = join_null_safe(
        anomalies.where("is_anomaly"), replayed_keys, dedup_keys, "anti"
    )
    return _to_alert_rows(new_anomalies, "replayed_at", run_time)


def _max_score() -> Column:
    return F.greatest(*SCORES)


def _meets_threshold(score: Column, threshold: float) -> Column:
    """Check whether ``score`` reaches ``threshold``, returning false for nulls.

    The score is rounded so that floating-point noise does not raise or retract an alert.
    """
    return (F.round(score, 6) >= threshold).eqNullSafe(True)


def classify_revisions(
    previous: DataFrame, revised: DataFrame, threshold: float = ESCALATION_THRESHOLD
) -> DataFrame:
    """Classify windows that are severe in either scoring run as confirmed, retracted or raised."""
    previous_scores = previous.select(*WINDOW_KEY, _max_score().alias("previous_score"))
    revised_scores = revised.select(*WINDOW_KEY, _max_score().alias("revised_score"))
    was_severe, is_severe = (
        _meets_threshold(F.col(name), threshold)
        for name in ("previous_score", "revised_score")
    )
    revision = (
        F.when(was_severe & is_severe, "confirmed")
        .when(was_severe, "retracted")
        .otherwise("raised")
    )
    return (
        previous_scores.join(revised_scores, list(WINDOW_KEY), "full")
        .where(was_severe | is_severe)
        .withColumn("revision", revision)
    )


def compute_alert_changes(
    anomalies: DataFrame,
    alerts: DataFrame,
    run_time: datetime,
    threshold: float = ESCALATION_THRESHOLD,
) -> DataFrame:
    """Build rows that escalate severe windows with no active alert and retract stale alerts.

    An alert is active if its window's latest escalation is later than any retraction. An active
    alert is stale if its window is no longer severe.
    """
    is_active = F.max("escalated_at").isNotNull() & ~(
        F.max("retracted_at") >= F.max("escalated_at")
    ).eqNullSafe(True)
    alert_status = alerts.groupBy(*WINDOW_KEY).agg(is_active.alias("stands"))
    is_severe = _meets_threshold(_max_score(), threshold)
    run_timestamp = instant(run_time)
    changed = anomalies.join(alert_status, list(WINDOW_KEY), "left").where(
        is_severe != F.col("stands").eqNullSafe(True)
    )
    return changed.select(
        *ANOMALY_SCHEMA.names,
        F.when(is_severe, run_timestamp).alias("escalated_at"),
        F.when(~is_severe, run_timestamp).alias("retracted_at")
    )


def alert_source(
    escalated_at: str = "escalated_at", replayed_at: str = "replayed_at"
) -> Column:
    """Return the type of run that wrote an alert, or null if neither timestamp is set."""
    return F.when(F.isnotnull(escalated_at), "escalation").when(
        F.isnotnull(replayed_at), "replay"
    )


def alerted_windows(alerts: DataFrame) -> DataFrame:
    """Deduplicate the alert log to one row per alerted window."""
    windows = alerts.groupBy(*WINDOW_KEY).agg(
        F.min("escalated_at").alias("first_escalated_at"),
        F.max("escalated_at").alias("last_escalated_at"),
        F.min("replayed_at").alias("first_replayed_at"),
        F.count("*").alias("log_rows"),
    )
    has_both_sources = F.isnotnull("first_escalated_at") & F.isnotnull(
        "first_replayed_at"
    )
    source = F.when(has_both_sources, "both").otherwise(
        alert_source("first_escalated_at", "first_replayed_at")
    )
    return with_window_end(windows, MINUTE).withColumn("alert_source", source)


def escalated_windows(alerts: DataFrame) -> DataFrame:
    """Return one row per window that was ever escalated, with ``first_escalated_at``."""
    escalated = alerts.where(F.col("escalated_at").isNotNull())
    return alerted_windows(escalated).select(*WINDOW_KEY, "first_escalated_at")


def episodes(alerts: DataFrame, gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Sessionise each series' alerts, merging those within ``gap`` of each other into one episode.

    Every window lasts one minute. Stored window ends may be incorrect and are ignored.
    """
    start = F.min("window_start")
    end = shift_timestamp(F.max("window_start"), MINUTE)
    windows = alerts.groupBy(*WINDOW_KEY).agg(
        F.min("escalated_at").alias("escalated_at")
    )
    return (
        group_by_episode(windows, SERIES_KEY, gap)
        .agg(
            start.alias("episode_start"),
            end.alias("episode_end"),
            F.count("*").alias("windows"),
            elapsed_time(start, end, MINUTE).cast("long").alias("duration_minutes"),
            F.min("escalated_at").alias("first_escalated_at"),
        )
        .drop("session_window")
    )


def _assign_notifiers(quiet: int, notified: int | None, starts: np.ndarray):
    """Map each time in the ascending ``starts`` to the latest notification time at or before it.

    Uses binary search to skip from one notification to the next.
    """
    notification_times = np.empty_like(starts)
    start_index = 0
    while start_index < len(starts):
        if notified is None or starts[start_index] >= notified + quiet:
            notified = int(starts[start_index])
        end_index = np.searchsorted(starts, notified + quiet)
        notification_times[start_index:end_index] = notified
        start_index = end_index
    return notified, [notification_times]


def throttle_notifications(
    alerts: DataFrame, cooldown: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return at most one notification per series per ``cooldown``, with suppressed alert counts."""
    if cooldown <= timedelta(0):
        raise ValueError("the quiet time must be positive")
    windows = escalated_windows(alerts).select(
        *SERIES_KEY, F.unix_micros("window_start").alias("at")
    )
    throttle = Recurrence(
        partial(_assign_notifiers, to_micros(cooldown)),
        ["at"],
        build_schema(notifier=LONG),
    )
    suppressed_start = F.when(F.col("at") > F.col("notifier"), F.timestamp_micros("at"))
    return (
        scan_in_order(windows, SERIES_KEY, throttle)
        .groupBy(*SERIES_KEY, F.timestamp_micros("notifier").alias("window_start"))
        .agg(
            F.count(suppressed_start).alias("suppressed"),
            F.max(suppressed_start).alias("last_suppressed_start"),
        )
    )
