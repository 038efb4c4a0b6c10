"""Outlier-robust baselines (median/MAD and sigma clipping), computed from per-series histograms."""

from bisect import bisect_left, bisect_right
from fractions import Fraction
from itertools import accumulate, count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.defaults import ANOMALY_THRESHOLD
from watchtide.operators.anomalies import MEASURES, drop_null_series_keys
from watchtide.operators.primitives.quantiles import (
    median,
    build_ranked_histogram,
    with_ranks,
)
from watchtide.schemas import DOUBLE, INT, LONG, SERIES_KEY, WINDOW_KEY, build_schema
from watchtide.sources.scratch import materialize

# The median absolute deviation (MAD) of a standard normal distribution, and the threshold that
# Iglewicz and Hoaglin (1993) recommend for the modified z-scores scaled by it.
_MAD_SCALE_FACTOR = 0.6745
ROBUST_THRESHOLD = 3.5

_SERIES_METRIC_KEY = [*SERIES_KEY, "metric"]
_CLIPPED_STATS_SCHEMA = build_schema(
    kept_rows=LONG, removed_rows=LONG, rounds=INT, clean_mean=DOUBLE, clean_std=DOUBLE
)


def _unpivot_measures(minute_metrics: DataFrame) -> DataFrame:
    return drop_null_series_keys(minute_metrics).unpivot(
        WINDOW_KEY, list(MEASURES.values()), "metric", "observed"
    )


def detect_mad_outliers(
    minute_metrics: DataFrame, threshold: float = ROBUST_THRESHOLD
) -> DataFrame:
    """Return values whose absolute modified z-score, from the series median and MAD, exceeds ``threshold``."""
    abs_deviations = (
        build_ranked_histogram(
            _unpivot_measures(minute_metrics), _SERIES_METRIC_KEY, "observed"
        )
        .withColumn("median_value", median("observed", _SERIES_METRIC_KEY))
        .withColumn("distance", F.abs(F.col("observed") - F.col("median_value")))
    )
    metric_baseline = F.struct(
        "metric", "median_value", median("distance", _SERIES_METRIC_KEY).alias("mad")
    )
    # Aggregate to one row per series so the input is joined once rather than once per metric.
    baselines = materialize(
        with_ranks(abs_deviations, _SERIES_METRIC_KEY, "distance")
        .select(*SERIES_KEY, metric_baseline.alias("centre"))
        .groupBy(*SERIES_KEY)
        .agg(F.collect_set("centre").alias("centres"))
    )
    observed = F.coalesce(
        *[F.when(F.col("metric") == m, F.col(m)) for m in MEASURES.values()]
    )
    score = F.try_divide(_MAD_SCALE_FACTOR * (observed - F.col("median_value")), "mad")
    return (
        minute_metrics.join(baselines, list(SERIES_KEY))
        .select("*", F.inline("centres"))
        .where(F.abs(score) > threshold)
        .select(
            *WINDOW_KEY,
            "metric",
            observed.cast("double").alias("observed"),
            "median_value",
            "mad",
            score.alias("robust_score"),
        )
    )


def _sigma_clip(values: list[int], weights: list[int], threshold: Fraction) -> tuple:
    """Sigma-clip a histogram sorted in ascending order, using exact arithmetic.

    The retained values always form a contiguous range, so each iteration needs only prefix sum
    lookups and two binary searches.
    """
    prefix_sums = [
        [0, *accumulate(w * v**power for v, w in zip(values, weights))]
        for power in range(3)
    ]
    low, high = 0, len(values)
    for iteration in count():
        n, total, sum_squares = (sums[high] - sums[low] for sums in prefix_sums)
        scaled_variance = n * sum_squares - total**2
        cutoff = threshold**2 * n * scaled_variance

        def signed_squared_deviation(value: int) -> int:
            return (n * value - total) * abs(n * value - total) * (n - 1)

        new_bounds = (
            bisect_left(values, -cutoff, low, high, key=signed_squared_deviation),
            bisect_right(values, cutoff, low, high, key=signed_squared_deviation),
        )
        if new_bounds == (low, high):
            stddev = (scaled_variance / (n * (n - 1))) ** 0.5 if n > 1 else None
            return n, prefix_sums[0][-1] - n, iteration, total / n, stddev
        low, high = new_bounds


def compute_clipped_baselines(
    minute_metrics: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute the mean and standard deviation per series and metric, sigma-clipping until convergence.

    The table is scanned once. All iterations run on the histogram, which has one entry per distinct
    count or latency.
    """
    if threshold < 1:
        raise ValueError("a threshold below one deviation could remove every value")
    exact_threshold = Fraction(threshold)

    @F.pandas_udf(_CLIPPED_STATS_SCHEMA)
    def sigma_clip_udf(values: pd.Series, weights: pd.Series) -> pd.DataFrame:
        clipped_stats = [
            _sigma_clip(v.tolist(), w.tolist(), exact_threshold)
            for v, w in zip(values, weights)
        ]
        return pd.DataFrame(clipped_stats, columns=_CLIPPED_STATS_SCHEMA.names)

    return (
        _unpivot_measures(minute_metrics)
        .groupBy(*_SERIES_METRIC_KEY, "observed")
        .count()
        .groupBy(_SERIES_METRIC_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("observed", "count"))).alias(
                "histogram"
            )
        )
        .select(
            *_SERIES_METRIC_KEY,
            sigma_clip_udf("histogram.observed", "histogram.count").alias("clipped"),
        )
        .select(*_SERIES_METRIC_KEY, "clipped.*")
    )
