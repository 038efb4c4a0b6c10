"""Classify the scope of an anomaly: one series, a whole region, one feature everywhere, or the fleet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtide.defaults import ANOMALY_THRESHOLD
from watchtide.operators.anomalies import (
    SCORES,
    drop_null_series_keys,
    compute_signed_history_scores,
)
from watchtide.schemas import WINDOW_KEY
from watchtide.sources.scratch import materialize

# Dimensions that, together with the minute, define an anomaly's peer groups.
_PEER_DIMENSIONS = ("region", "feature")


def classify_anomaly_scopes(
    minute_metrics: DataFrame,
    min_series: int = 3,
    min_percent: int = 50,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Return each anomaly with its scope and that minute's series counts for its region and feature.

    A region or feature is affected if at least ``min_series`` of its reporting series, and
    ``min_percent`` of them, are anomalous. ``scope`` names the affected dimension; it is ``fleet`` if
    both are affected and ``series`` if neither is. Series are aggregated, never joined pairwise.
    """
    max_abs_score = F.greatest(*[F.abs(column) for column in SCORES])
    anomalies = materialize(
        compute_signed_history_scores(minute_metrics)
        .where(max_abs_score > threshold)
        .select(*WINDOW_KEY, max_abs_score.alias("score"))
    )
    with_peer_counts = anomalies
    for dimension in _PEER_DIMENSIONS:
        join_keys = ["window_start", dimension]
        anomaly_counts = anomalies.groupBy(join_keys).agg(
            F.count("*").alias(f"{dimension}_anomalies")
        )
        peer_counts = (
            drop_null_series_keys(minute_metrics)
            .join(anomaly_counts, join_keys)
            .groupBy(anomaly_counts.columns)
            .agg(F.count("*").alias(f"{dimension}_series"))
        )
        with_peer_counts = with_peer_counts.join(peer_counts, join_keys)

    def is_affected(dimension: str) -> Column:
        anomaly_count = F.col(f"{dimension}_anomalies")
        return (anomaly_count >= min_series) & (
            anomaly_count * 100 >= F.col(f"{dimension}_series") * min_percent
        )

    scope = (
        F.when(is_affected("region") & is_affected("feature"), "fleet")
        .when(is_affected("region"), "region")
        .when(is_affected("feature"), "feature")
        .otherwise("series")
    )
    count_columns = [
        f"{dimension}_{suffix}"
        for dimension in _PEER_DIMENSIONS
        for suffix in ("anomalies", "series")
    ]
    return with_peer_counts.select(
        *WINDOW_KEY, "score", scope.alias("scope"), *count_columns
    )
