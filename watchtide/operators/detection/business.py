"""Detect anomalous error rates, payment totals and release regressions in silver events.

Events are aggregated first, so window functions only process one row per period or per version.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtide.defaults import ANOMALY_THRESHOLD
from watchtide.functions.events import FLAT_EVENT_COLUMNS, is_event_type
from watchtide.functions.statistics import binomial_zscore, stable_stddev
from watchtide.functions.time import DAY, HOUR
from watchtide.operators.metrics import assign_windows
from watchtide.operators.primitives.joins import join_null_safe, cross_join_periods
from watchtide.operators.primitives.quantiles import percentile, build_ranked_histogram
from watchtide.operators.primitives.timeline import trailing_total
from watchtide.sources.scratch import materialize

_RELEASE_VERSION_PATTERN = r"\A[0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9}\z"


def score_error_rates(
    events: DataFrame,
    window_duration: timedelta = timedelta(minutes=10),
    lookback: timedelta = DAY,
    min_errors: int = 3,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Score each window's error count against its feature's error rate over the preceding ``lookback``."""
    window_counts = (
        assign_windows(events, window_duration)
        .groupBy("window_start", "feature")
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_event_type("error")).alias("errors"),
        )
    )
    feature_window = Window.partitionBy("feature").orderBy(
        F.unix_micros("window_start")
    )
    baseline_events, baseline_errors = (
        trailing_total(F.sum(column), feature_window, lookback)
        for column in ("events", "errors")
    )
    is_anomaly = (F.col("zscore") > threshold) & (F.col("errors") >= min_errors)
    return (
        window_counts.select(
            "*",
            baseline_events.alias("baseline_events"),
            F.try_divide(baseline_errors, baseline_events).alias("baseline_rate"),
        )
        .withColumn("zscore", binomial_zscore("errors", "events", "baseline_rate"))
        .withColumn("is_anomaly", is_anomaly.eqNullSafe(True))
    )


def score_payment_totals(
    events: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each region's hourly payment total. An hour with traffic but no payments counts as zero."""
    amount = F.col("value")
    valid_amount = F.when(
        is_event_type("payment") & (amount > 0) & (amount < float("inf")), amount
    )
    hourly_totals = materialize(
        assign_windows(events, HOUR)
        .groupBy("window_start", "region")
        .agg(
            F.count(valid_amount).alias("payments"),
            F.sum(valid_amount).alias("total_value"),
        )
    )
    paying_regions = (
        hourly_totals.where(F.col("payments") > 0).select("region").distinct()
    )
    grid = cross_join_periods(
        paying_regions, hourly_totals.select("window_start").distinct()
    )
    region_window = Window.partitionBy("region")
    return (
        join_null_safe(grid, hourly_totals, ["window_start", "region"], "left")
        .fillna(0, ["payments", "total_value"])
        .withColumn("mean_value", F.avg("total_value").over(region_window))
        .withColumn("std_value", stable_stddev("total_value", region_window))
        .withColumn(
            "zscore",
            F.try_divide(F.col("total_value") - F.col("mean_value"), "std_value"),
        )
        .withColumn("is_anomaly", (F.abs("zscore") > threshold).eqNullSafe(True))
    )


def detect_release_regressions(
    events: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compare each release's log latency with the previous release on the same OS using Welch's test."""
    keys = ["os", "app_version"]
    release_events = events.select(*FLAT_EVENT_COLUMNS).where(
        F.col("os").isNotNull() & F.col("app_version").rlike(_RELEASE_VERSION_PATTERN)
    )
    log_latency = F.log1p("latency_ms")
    weight = F.col("weight")
    log_mean = F.sum(weight * log_latency).over(Window.partitionBy(keys)) / F.col(
        "group_size"
    )
    sum_sq_dev = F.when(
        F.count("*") > 1, F.sum(weight * (log_latency - F.col("log_mean")) ** 2)
    )
    n = F.sum(weight)
    release_stats = (
        build_ranked_histogram(release_events, keys, "latency_ms")
        .withColumn("log_mean", log_mean)
        .groupBy(*keys, "log_mean")
        .agg(
            n.alias("events"),
            percentile("latency_ms", 95).alias("p95_latency_ms"),
            F.try_divide(sum_sq_dev.otherwise(0.0) / n, n - 1).alias(
                "variance_of_mean"
            ),
        )
    )
    version_parts = F.split("app_version", r"\.").cast("array<int>")

    def previous(column: str) -> Column:
        return F.lag(column).over(
            Window.partitionBy("os").orderBy(version_parts, "app_version")
        )

    score = F.try_divide(
        F.col("log_mean") - previous("log_mean"),
        F.sqrt(F.col("variance_of_mean") + previous("variance_of_mean")),
    )
    return release_stats.select(
        *keys,
        previous("app_version").alias("previous_version"),
        "events",
        "p95_latency_ms",
        previous("p95_latency_ms").alias("previous_p95_ms"),
        score.alias("zscore"),
    ).withColumn("is_regression", (F.col("zscore") > threshold).eqNullSafe(True))


def score_release_canaries(
    events: DataFrame, min_errors: int = 3, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each version's error count against the versions running concurrently on the same OS.

    The comparison is stratified by hour and feature (Mantel and Haenszel, 1959), so an outage during
    a rollout is not attributed to the release. Strata with only one version are excluded.
    """
    stratum_keys = ("os", "window_start", "feature")
    stratum_window = Window.partitionBy(*stratum_keys)
    version_counts = (
        assign_windows(events, HOUR)
        .where(F.col("os").isNotNull() & F.col("app_version").isNotNull())
        .groupBy(*stratum_keys, "app_version")
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_event_type("error")).alias("errors"),
        )
        .withColumns(
            {f"all_{c}": F.sum(c).over(stratum_window) for c in ("events", "errors")}
        )
    )
    n_version = F.col("events")
    n_stratum = F.col("all_events")
    pooled_rate = F.col("all_errors") / n_stratum
    variance = (
        n_version
        * pooled_rate
        * (1 - pooled_rate)
        * (n_stratum - n_version)
        / (n_stratum - 1)
    )
    is_regression = (F.col("zscore") > threshold) & (F.col("errors") >= min_errors)
    return (
        version_counts.where(n_version < n_stratum)
        .groupBy("os", "app_version")
        .agg(
            F.sum(n_version).alias("compared_events"),
            F.sum("errors").alias("errors"),
            F.sum(n_version * pooled_rate).alias("expected_errors"),
            F.try_divide(
                F.sum("errors") - F.sum(n_version * pooled_rate),
                F.sqrt(F.sum(variance)),
            ).alias("zscore"),
        )
        .withColumn("is_regression", is_regression.eqNullSafe(True))
    )
