"""Z-score anomaly detection on minute metrics against per-series baselines.

Streaming jobs score a micro-batch every few seconds, and building these expressions takes about a
thousand JVM calls, so the functions that return them are cached.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtide.defaults import ANOMALY_THRESHOLD, ESCALATION_THRESHOLD
from watchtide.functions import statistics as stats
from watchtide.functions.time import utc_date
from watchtide.operators.primitives.ranking import with_row_number
from watchtide.schemas import (
    ANOMALY_SCHEMA,
    SERIES_KEY,
    STRING,
    WINDOW_KEY,
    build_schema,
)
from watchtide.sources.scratch import materialize

# Maps each monitored measure's baseline name to its column in the gold table.
MEASURES = {"traffic": "events_count", "latency": "p95_latency_ms"}
SCORES = ("event_count_zscore", "latency_zscore")

SERIES_MOMENTS_SCHEMA = build_schema(
    feature=STRING,
    region=STRING,
    traffic=stats.MOMENTS_SCHEMA,
    latency=stats.MOMENTS_SCHEMA,
)
SERIES_BASELINES_SCHEMA = build_schema(
    feature=STRING,
    region=STRING,
    traffic=stats.BASELINE_SCHEMA,
    latency=stats.BASELINE_SCHEMA,
)


def drop_null_series_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null feature or region, since alerts on them would not be actionable."""
    return df.where(F.col("feature").isNotNull() & F.col("region").isNotNull())


@cache
def _map_measures(expression: Callable[[str], Column]) -> dict[str, Column]:
    return {name: expression(name) for name in MEASURES}


@cache
def _row_moments() -> dict[str, Column]:
    return {name: stats.to_moments(column) for name, column in MEASURES.items()}


def with_moments(minute_metrics: DataFrame) -> DataFrame:
    """Add per-row moments for both measures, dropping rows with a null series key."""
    return drop_null_series_keys(minute_metrics).withColumns(_row_moments())


def _aggregate_moments(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    totals = _map_measures(stats.sum_moments)
    return moments.groupBy(*keys).agg(
        *[total.alias(name) for name, total in totals.items()]
    )


def compute_series_moments(
    minute_metrics: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Aggregate the moments of both measures by ``keys``. Results are additive across batches."""
    return _aggregate_moments(with_moments(minute_metrics), keys)


def update_series_moments(moments: DataFrame, minute_metrics: DataFrame) -> DataFrame:
    """Incrementally update the output of :func:`compute_series_moments` with new rows."""
    return _aggregate_moments(
        moments.unionByName(with_moments(minute_metrics).select(moments.columns)),
        SERIES_KEY,
    )


def moments_to_baselines(moments: DataFrame) -> DataFrame:
    return moments.withColumns(_map_measures(stats.to_baseline))


def compute_series_baselines(
    minute_metrics: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    return moments_to_baselines(compute_series_moments(minute_metrics, keys))


@cache
def _signed_scores() -> dict[str, Column]:
    return dict(
        zip(SCORES, [stats.zscore(column, name) for name, column in MEASURES.items()])
    )


def with_signed_scores(minute_metrics: DataFrame) -> DataFrame:
    """Add both signed z-scores to rows that already have baseline columns."""
    return minute_metrics.withColumns(_signed_scores())


def is_anomaly(threshold: float = ANOMALY_THRESHOLD) -> Column:
    """Return true if either absolute score exceeds ``threshold``.

    Otherwise, return false if both scores are non-null, and null if either is null.
    """
    is_traffic_anomaly, is_latency_anomaly = (
        F.abs(score) > threshold for score in SCORES
    )
    return is_traffic_anomaly | is_latency_anomaly


@cache
def _anomaly_columns(threshold: float) -> dict[str, Column]:
    return {
        "baseline_rows": F.coalesce("traffic.n", F.lit(0)),
        "mean_events": stats.mean("traffic"),
        "std_events": stats.deviation("traffic"),
        "mean_latency": stats.mean("latency"),
        "std_latency": stats.deviation("latency"),
        "is_anomaly": is_anomaly(threshold),
        **{score: F.abs(score) for score in SCORES},
    }


def with_anomaly_flags(
    minute_metrics: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Add the anomaly table columns and ``baseline_rows`` to rows that have baseline columns."""
    return with_signed_scores(minute_metrics).withColumns(_anomaly_columns(threshold))


def score_against_baselines(
    minute_metrics: DataFrame,
    baselines: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Score rows against the given baselines. A series with no baseline gets null scores.

    Baselines grow with the number of series, so Spark decides whether to broadcast them.
    """
    return with_anomaly_flags(
        drop_null_series_keys(minute_metrics).join(baselines, list(SERIES_KEY), "left"),
        threshold,
    )


def _with_series_baselines(
    minute_metrics: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Join each row to its series baselines.

    Materializing the baselines lets Spark know their size and broadcast them when they are small,
    which avoids shuffling the metrics.
    """
    return minute_metrics.join(
        materialize(compute_series_baselines(minute_metrics, keys)), list(keys)
    )


def score_within_series(
    minute_metrics: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each minute against all input rows of its series, including itself."""
    return with_anomaly_flags(_with_series_baselines(minute_metrics), threshold).select(
        ANOMALY_SCHEMA.names
    )


def _sum_moments_over_series(moments: str) -> Column:
    return stats.sum_moments(moments, Window.partitionBy(*SERIES_KEY))


def score_in_one_pass(
    minute_metrics: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score like :func:`score_within_series`, using window functions instead of a join.

    Intended for micro-batches, where one shuffle is cheaper than reading the input twice.
    """
    baselines = moments_to_baselines(
        with_moments(minute_metrics).withColumns(
            _map_measures(_sum_moments_over_series)
        )
    )
    return with_anomaly_flags(baselines, threshold).select(ANOMALY_SCHEMA.names)


def score_within_day(
    minute_metrics: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each minute against the rows of its series on the same UTC day, including itself."""
    with_day = minute_metrics.withColumn("day", utc_date("window_start"))
    return with_anomaly_flags(
        _with_series_baselines(with_day, [*SERIES_KEY, "day"]), threshold
    ).select(ANOMALY_SCHEMA.names)


def compute_signed_history_scores(minute_metrics: DataFrame) -> DataFrame:
    """Add baselines and signed z-scores computed over the full history of each series."""
    return with_signed_scores(_with_series_baselines(minute_metrics))


def classify_severity(
    score_col: str, escalation_threshold: float = ESCALATION_THRESHOLD
) -> Column:
    return F.when(F.col(score_col) >= escalation_threshold, "escalated").otherwise(
        "anomaly"
    )


def assign_severity_tiers(
    minute_metrics: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
    escalation_threshold: float = ESCALATION_THRESHOLD,
) -> DataFrame:
    """Return each anomaly with its severity, symptom and rank by score within its UTC day."""
    traffic_score, latency_score = (F.col(score) for score in SCORES)
    is_latency_dominant = traffic_score.isNull() | (
        F.abs(latency_score) >= F.abs(traffic_score)
    )
    symptom = (
        F.when(is_latency_dominant & (latency_score > 0), "latency_regression")
        .when(is_latency_dominant, "latency_drop")
        .when(traffic_score > 0, "traffic_spike")
        .otherwise("traffic_drop")
    )
    anomalies = (
        compute_signed_history_scores(minute_metrics)
        .withColumn("score", F.greatest(F.abs(traffic_score), F.abs(latency_score)))
        .where(F.col("score") > threshold)
        .select(
            *WINDOW_KEY,
            "score",
            classify_severity("score", escalation_threshold).alias("severity"),
            symptom.alias("symptom"),
            utc_date("window_start").alias("day"),
        )
    )
    order_by = [F.round("score", 6).desc(), *WINDOW_KEY]
    ranked = with_row_number(anomalies, ["day"], order_by, "day_rank")
    return ranked.withColumn("day_rank", F.col("day_rank").cast("int")).drop("day")
