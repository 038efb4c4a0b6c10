"""Fault injection drill: inject synthetic latency into events and measure the detection rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.defaults import ANOMALY_THRESHOLD, ESCALATION_THRESHOLD, SLOW_LATENCY_MS
from watchtide.functions.time import MINUTE, floor_timestamp
from watchtide.operators.anomalies import (
    drop_null_series_keys,
    compute_signed_history_scores,
)
from watchtide.operators.metrics import gold_aggregates
from watchtide.operators.primitives.ranking import with_row_number
from watchtide.schemas import SERIES_KEY
from watchtide.sources.scratch import materialize


def with_injected_latency(events: DataFrame, every: int, spread_ms: int) -> DataFrame:
    """Select event time, ID, series key and latency, injecting high latency into one in ``every`` events."""
    projected = events.select(
        "event_time", "event_id", "product.feature", "geo.region", "metrics.latency_ms"
    )
    row_index = F.col("number") - 1
    is_injected = (row_index > 0) & (row_index % every == 0)
    latency = F.when(
        is_injected, SLOW_LATENCY_MS + row_index % (spread_ms + 1)
    ).otherwise(F.col("latency_ms"))
    numbered = with_row_number(projected, [], ["event_time", "event_id"], "number")
    return numbered.withColumns(
        {"injected": is_injected, "latency_ms": latency.cast("int")}
    )


def run_injection_drill(
    events: DataFrame,
    every: int = 25,
    spread_ms: int = 3000,
    threshold: float = ANOMALY_THRESHOLD,
    escalation_threshold: float = ESCALATION_THRESHOLD,
) -> DataFrame:
    """Inject slow events and count the injected, detected, escalated and other flagged windows per series."""
    minute_metrics = materialize(
        drop_null_series_keys(with_injected_latency(events, every, spread_ms))
        .groupBy(
            floor_timestamp("event_time", MINUTE).alias("window_start"), *SERIES_KEY
        )
        .agg(*gold_aggregates(), F.count_if("injected").alias("injected"))
    )
    score = F.round(F.abs("latency_zscore"), 6)
    has_injection = F.col("injected") > 0
    return (
        compute_signed_history_scores(minute_metrics)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("windows"),
            F.sum("injected").alias("injected_events"),
            F.count_if(has_injection).alias("injected_windows"),
            F.count_if(has_injection & (score > threshold)).alias("detected_windows"),
            F.count_if(has_injection & (score >= escalation_threshold)).alias(
                "escalated_windows"
            ),
            F.count_if(~has_injection & (score > threshold)).alias(
                "other_flagged_windows"
            ),
        )
        .withColumn(
            "detection_rate", F.try_divide("detected_windows", "injected_windows")
        )
    )
