"""Anomaly scoring against rolling, seasonal and expanding baselines that use only past data."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchtide.defaults import ANOMALY_THRESHOLD, MIN_BASELINE_ROWS
from watchtide.functions import ColumnOrName
from watchtide.functions import statistics as stats
from watchtide.functions.time import (
    DAY,
    HOUR,
    floor_timestamp,
    to_micros,
    bucket_index_in_period,
)
from watchtide.operators import anomalies
from watchtide.operators.primitives.timeline import assign_time_slices
from watchtide.schemas import SERIES_KEY, WINDOW_KEY


def detect_traffic_changes(
    minute_metrics: DataFrame,
    lookback: timedelta = HOUR,
    min_rows: int = MIN_BASELINE_ROWS,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Return minutes whose event count spikes or drops relative to the preceding ``lookback``.

    Each series is partitioned into time slices of at least a day. The baseline is the difference of
    two cumulative sums, so its cost per row does not grow with the lookback.
    """
    counts = anomalies.drop_null_series_keys(minute_metrics).select(
        *WINDOW_KEY, "events_count", F.unix_micros("window_start").alias("at")
    )
    slice_window = Window.partitionBy(*SERIES_KEY, "slice").orderBy("at")
    prior_moments, expired_moments = (
        stats.sum_moments(
            stats.to_moments("events_count"),
            slice_window.rangeBetween(Window.unboundedPreceding, -offset),
        )
        for offset in (1, to_micros(lookback) + 1)
    )
    return (
        assign_time_slices(counts, "window_start", max(DAY, 4 * lookback), lookback)
        .withColumn(
            "baseline",
            stats.to_baseline(stats.subtract_moments(prior_moments, expired_moments)),
        )
        .where(~F.col("borrowed") & (F.col("baseline.n") >= min_rows))
        .select(
            *WINDOW_KEY,
            "events_count",
            F.col("baseline.n").alias("baseline_rows"),
            stats.mean("baseline").alias("baseline_mean"),
            stats.deviation("baseline").alias("baseline_std"),
            stats.zscore("events_count", "baseline").alias("zscore"),
        )
        .where(F.abs("zscore") > threshold)
        .withColumn("direction", F.when(F.col("zscore") > 0, "spike").otherwise("drop"))
    )


def _with_cumulative_moments(
    moments: DataFrame, keys: Sequence[ColumnOrName], order_by: str
) -> DataFrame:
    """Replace each row's moments with the sum over all preceding rows. Nulls sort first."""
    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return moments.withColumns(
        {name: stats.sum_moments(name, preceding_rows) for name in anomalies.MEASURES}
    )


def score_seasonal(
    minute_metrics: DataFrame,
    min_rows: int = MIN_BASELINE_ROWS,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Score each minute against the same hour of previous days, so daily seasonality is not flagged."""
    with_hour = minute_metrics.withColumn("hour", floor_timestamp("window_start", HOUR))
    hourly_moments = anomalies.compute_series_moments(with_hour, [*SERIES_KEY, "hour"])
    history = _with_cumulative_moments(
        hourly_moments, [*SERIES_KEY, bucket_index_in_period("hour", HOUR, DAY)], "hour"
    )
    baselines = anomalies.moments_to_baselines(history).where(
        F.col("traffic.n") >= min_rows
    )
    return anomalies.with_signed_scores(
        with_hour.join(baselines, [*SERIES_KEY, "hour"])
    ).select(
        *WINDOW_KEY,
        F.col("traffic.n").alias("baseline_rows"),
        stats.mean("traffic").alias("expected_events"),
        stats.mean("latency").alias("expected_latency"),
        *anomalies.SCORES,
        anomalies.is_anomaly(threshold).alias("is_anomaly"),
    )


def score_expanding_window(
    minute_metrics: DataFrame,
    prior_moments: DataFrame,
    min_rows: int = MIN_BASELINE_ROWS,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Score each minute against all earlier minutes of its series, including those in ``prior_moments``.

    ``prior_moments`` seeds the cumulative sums with one extra row per series. A task therefore sorts
    only the new ``minute_metrics``, at most 1,440 rows per series and day regardless of event volume.
    """
    new_moments = anomalies.with_moments(
        minute_metrics.select(*WINDOW_KEY, *anomalies.MEASURES.values())
    )
    history = _with_cumulative_moments(
        new_moments.unionByName(prior_moments, allowMissingColumns=True),
        SERIES_KEY,
        "window_start",
    )

    scored = anomalies.with_signed_scores(anomalies.moments_to_baselines(history))
    baseline_rows = F.coalesce("traffic.n", F.lit(0))
    valid_scores = [
        F.when(baseline_rows >= min_rows, F.abs(score)).alias(score)
        for score in anomalies.SCORES
    ]
    return (
        scored.where(F.col("window_start").isNotNull())
        .select(*WINDOW_KEY, baseline_rows.alias("baseline_rows"), *valid_scores)
        .withColumn("is_anomaly", anomalies.is_anomaly(threshold))
    )
