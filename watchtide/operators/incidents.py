"""Evaluate anomaly detection against manually labelled incidents.

A label covers the windows of its series that start in ``[started_at, ended_at)``. Labels are
joined to windows on series and hour, which avoids a range join over a series' full history.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtide.functions.time import (
    HOUR,
    MINUTE,
    elapsed_time,
    floor_timestamp,
    bucket_index_in_period,
)
from watchtide.operators.alerts import escalated_windows
from watchtide.operators.anomalies import SCORES, score_within_series
from watchtide.operators.primitives.timeline import by_hour, time_span
from watchtide.schemas import SERIES_KEY
from watchtide.sources.scratch import materialize

CANDIDATE_THRESHOLDS = (2.0, 2.5, 3.0, 3.5, 4.0, 5.0)

_SERIES_HOUR_KEY = [*SERIES_KEY, "hour"]


def is_valid_label() -> Column:
    """Return whether a label has a non-null series key and ends after it starts. Never null."""
    has_series_key = F.col("feature").isNotNull() & F.col("region").isNotNull()
    return (has_series_key & (F.col("ended_at") > F.col("started_at"))).eqNullSafe(True)


def _explode_label_hours(labels: DataFrame, span: Column) -> DataFrame:
    """Explode valid labels by hour. Materialized because input size is a poor estimate of output size."""
    return materialize(
        by_hour(labels.where(is_valid_label()), "started_at", "ended_at", span)
    )


def with_incident_flag(
    minute_windows: DataFrame, labels: DataFrame, span: Column
) -> DataFrame:
    """Add ``is_incident`` to minute windows, which must lie within the :func:`time_span` ``span``.

    The labelled minutes of each series and hour are aggregated into a bitmask, so the join matches
    at most one row per window even when labels overlap.
    """

    def minute_mask_before(bound_col: str) -> Column:
        num_minutes = F.least(
            F.greatest(F.ceil(elapsed_time("hour", bound_col, MINUTE)), F.lit(0)),
            F.lit(60),
        )
        return (
            F.call_function("shiftleft", F.lit(1).cast("long"), num_minutes.cast("int"))
            - 1
        )

    label_mask = minute_mask_before("ended_at") - minute_mask_before("started_at")
    hourly_masks = (
        _explode_label_hours(labels, span)
        .groupBy(_SERIES_HOUR_KEY)
        .agg(F.bit_or(label_mask).alias("bits"))
    )
    is_incident = F.bit_get(
        "bits", bucket_index_in_period("window_start", MINUTE, HOUR)
    ).eqNullSafe(1)
    return (
        minute_windows.withColumn("hour", floor_timestamp("window_start", HOUR))
        .join(hourly_masks, _SERIES_HOUR_KEY, "left")
        .select(*minute_windows.columns, is_incident.alias("is_incident"))
    )


def backtest_thresholds(
    minute_metrics: DataFrame,
    labels: DataFrame,
    thresholds: Sequence[float] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Compute precision and recall of the anomaly rule at each threshold in a single pass."""
    labelled = with_incident_flag(
        score_within_series(minute_metrics),
        labels,
        time_span(minute_metrics, "window_start"),
    )
    is_incident = F.col("is_incident")

    def evaluate_threshold(threshold: float) -> Column:
        is_flagged = F.greatest(*SCORES) > threshold
        true_positives = F.count_if(is_flagged & is_incident)
        return F.struct(
            F.lit(float(threshold)).alias("threshold"),
            true_positives.alias("true_positives"),
            (F.count_if(is_flagged) - true_positives).alias("false_positives"),
            (F.count_if(is_incident) - true_positives).alias("false_negatives"),
            F.try_divide(true_positives, F.count_if(is_flagged)).alias(
                "flag_precision"
            ),
            F.try_divide(true_positives, F.count_if(is_incident)).alias("flag_recall"),
        )

    threshold_metrics = F.array(
        *[evaluate_threshold(threshold) for threshold in thresholds]
    )
    return labelled.agg(threshold_metrics.alias("outcomes")).select(
        F.inline("outcomes")
    )


def join_windows_to_labels(
    windows: DataFrame, labels: DataFrame, span: Column
) -> DataFrame:
    """Return one row per window and label that covers it. ``windows`` must lie within ``span``."""
    window_start = F.col("window_start")
    return (
        _explode_label_hours(labels, span)
        .join(
            windows.withColumn("hour", floor_timestamp(window_start, HOUR)),
            _SERIES_HOUR_KEY,
        )
        .where(
            (window_start >= F.col("started_at")) & (window_start < F.col("ended_at"))
        )
    )


def compute_detection_delays(labels: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return each label's detection status and the delay from its start to the first escalation."""
    detections = (
        join_windows_to_labels(
            escalated_windows(alerts), labels, time_span(alerts, "window_start")
        )
        .groupBy("incident_id")
        .agg(
            F.count("*").alias("windows"),
            F.min("first_escalated_at").alias("first_escalated_at"),
        )
    )
    status = (
        F.when(~is_valid_label(), "invalid")
        .when(F.isnull("windows"), "missed")
        .otherwise("detected")
    )
    return labels.join(detections, "incident_id", "left").select(
        "incident_id",
        "kind",
        status.alias("status"),
        F.coalesce("windows", F.lit(0)).alias("alerted_windows"),
        "first_escalated_at",
        elapsed_time("started_at", "first_escalated_at", MINUTE).alias("delay_minutes"),
    )


def alert_precision(labels: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute, per series, the fraction of escalated windows that fall within a labelled incident."""
    windows = with_incident_flag(
        escalated_windows(alerts), labels, time_span(alerts, "window_start")
    )
    false_alarm_start = F.when(~F.col("is_incident"), F.col("window_start"))
    return windows.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("escalated_windows"),
        F.count(false_alarm_start).alias("false_alarms"),
        (F.count_if("is_incident") / F.count("*")).alias("alert_precision"),
        F.max(false_alarm_start).alias("last_false_alarm"),
    )
