"""Reconciliation of the stored hourly table against its source minute metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.operators.metrics import roll_up_hourly
from watchtide.operators.primitives.joins import join_null_safe
from watchtide.schemas import WINDOW_KEY


def reconcile_hourly(
    minute_metrics: DataFrame, hourly_metrics: DataFrame, tolerance_ms: float = 0.001
) -> DataFrame:
    """Label each hour of each series as ``equal``, ``differs``, ``missing`` or ``orphan``."""
    expected = roll_up_hourly(minute_metrics).select(
        *WINDOW_KEY, "minutes", "mean_of_means", "event_count", "avg_latency_ms"
    )
    stored = hourly_metrics.select(
        *WINDOW_KEY,
        F.col("event_count").alias("stored_count"),
        F.col("avg_latency_ms").alias("stored_latency_ms"),
    )
    count_matches = F.col("stored_count") == F.col("event_count")
    latency_matches = (
        F.abs(F.col("stored_latency_ms") - F.col("avg_latency_ms")) <= tolerance_ms
    )
    status = (
        F.when(F.isnull("stored_count"), "missing")
        .when(F.isnull("minutes"), "orphan")
        .when(count_matches & latency_matches, "equal")
        .otherwise("differs")
    )
    return join_null_safe(expected, stored, WINDOW_KEY, "full").withColumn(
        "status", status
    )
