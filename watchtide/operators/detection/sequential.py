"""Stateful sequential detectors: EWMA and CUSUM control charts of per-minute p95 latency."""

from datetime import datetime
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.defaults import ANOMALY_THRESHOLD, MIN_BASELINE_ROWS
from watchtide.functions.statistics import zscore
from watchtide.functions.time import instant
from watchtide.operators.anomalies import (
    drop_null_series_keys,
    compute_series_baselines,
)
from watchtide.operators.primitives.scans import Recurrence, scan_in_order
from watchtide.schemas import DOUBLE, LONG, SERIES_KEY, build_schema
from watchtide.sources.scratch import materialize

# Below this standard deviation a baseline is effectively constant, and any change would inflate the z-score.
_MIN_DEVIATION_MS = 0.001


def _compute_ewma(start: float, values: np.ndarray, weight: float) -> np.ndarray:
    """Return the initial value ``start``, followed by the EWMA after each of ``values``."""
    return (
        pd.Series(np.append(start, values))
        .ewm(alpha=weight, adjust=False)
        .mean()
        .to_numpy()
    )


def _ewma_step(weight: float, enough: int, state: tuple | None, latencies: np.ndarray):
    """Return the new state and, for each row, the count, EWMA mean and variance of the preceding rows.

    The count stored in the state is capped at ``enough``, so counts are only exact up to that value.
    """
    row_count, mean, variance = state or (0, float(latencies[0]), 0.0)
    means = _compute_ewma(mean, latencies, weight)
    variances = _compute_ewma(
        variance, (1 - weight) * (latencies - means[:-1]) ** 2, weight
    )
    state = min(row_count + len(latencies), enough), means[-1], variances[-1]
    return state, [row_count + np.arange(len(latencies)), means[:-1], variances[:-1]]


def score_ewma(
    minute_metrics: DataFrame,
    weight: float = 0.1,
    min_rows: int = MIN_BASELINE_ROWS,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Score each p95 against an exponentially weighted mean and variance with smoothing factor ``weight``."""
    latencies = drop_null_series_keys(minute_metrics).select(
        *SERIES_KEY, F.unix_micros("window_start").alias("at"), "p95_latency_ms"
    )
    ewma_recurrence = Recurrence(
        partial(_ewma_step, weight, max(min_rows, 1)),
        inputs=["p95_latency_ms"],
        outputs=build_schema(seen=LONG, mean=DOUBLE, variance=DOUBLE),
    )
    baseline_rows = F.col("seen")
    mean = F.col("mean")
    stddev = F.sqrt("variance")
    has_valid_baseline = (baseline_rows >= min_rows) & (stddev >= _MIN_DEVIATION_MS)
    score = F.when(has_valid_baseline, (F.col("p95_latency_ms") - mean) / stddev)
    return scan_in_order(latencies, SERIES_KEY, ewma_recurrence).select(
        F.timestamp_micros("at").alias("window_start"),
        *SERIES_KEY,
        "p95_latency_ms",
        F.when(baseline_rows > 0, mean).alias("expected_latency"),
        F.when(baseline_rows > 0, stddev).alias("expected_std"),
        score.alias("zscore"),
        (score > threshold).eqNullSafe(True).alias("is_regression"),
    )


def _compute_candidate_runs(
    initial_sum: float, z: np.ndarray, slack: float, limit: float
):
    """Return the end index and final sum of the candidate CUSUM run starting at each row.

    The first run starts from ``initial_sum`` and all others from zero.
    """
    end_indices = np.arange(len(z))
    sums = np.zeros(len(z))
    sums[0], active = initial_sum, np.arange(len(z))
    while len(active):
        sums[active] = active_sums = sums[active] + z[end_indices[active]] - slack
        active = active[
            (active_sums > 0)
            & (active_sums <= limit)
            & (end_indices[active] + 1 < len(z))
        ]
        end_indices[active] += 1
    return end_indices, sums


def _trace_successor_path(successors: np.ndarray) -> np.ndarray:
    """Return the indices visited by following ``successors`` from row 0, using pointer doubling."""
    jumps = np.append(successors, len(successors))
    path = np.zeros(1, np.int64)
    while path[-1] < len(successors):
        jumps, path = jumps[jumps], np.concatenate([path, jumps[path]])
    return path[path < len(successors)]


def _cusum_step(
    slack: float, limit: float, state: tuple | None, at: np.ndarray, z: np.ndarray
):
    """Return the new state and the CUSUM at each alarm (NaN elsewhere), with its run's start and length.

    A run ends when the sum falls to zero or raises an alarm, and the next run starts from zero. All
    candidate runs can therefore be vectorized, and the actual sequence of runs is selected afterwards.
    """
    initial_sum, initial_start, initial_rows = state or (0.0, at[0], 0)
    end_indices, sums = _compute_candidate_runs(initial_sum, z, slack, limit)
    start_indices = _trace_successor_path(end_indices + 1)
    end_indices = end_indices[start_indices]
    sums = sums[start_indices]

    alarms = np.full(len(z), np.nan)
    start_times = np.zeros_like(at)
    lengths = np.zeros_like(at)
    alarms[end_indices] = np.where(sums > limit, sums, np.nan)
    start_times[end_indices], lengths[end_indices] = (
        np.append(initial_start, at[start_indices[1:]]),
        end_indices - start_indices + 1,
    )
    lengths[end_indices[0]] += initial_rows
    next_state = (
        (sums[-1], start_times[-1], lengths[-1]) if 0 < sums[-1] <= limit else None
    )
    return next_state, [alarms, start_times, lengths]


def detect_cusum_alarms(
    minute_metrics: DataFrame,
    baseline_until: datetime,
    slack: float = 0.5,
    limit: float = 5.0,
    min_rows: int = MIN_BASELINE_ROWS,
) -> DataFrame:
    """Detect sustained increases in p95 latency over the baseline before ``baseline_until`` (Page, 1954).

    Each later minute adds its z-score minus ``slack`` to a cumulative sum floored at zero. When the
    sum exceeds ``limit``, an alarm is raised and the sum resets.
    """
    is_baseline = F.col("window_start") < instant(baseline_until)
    has_valid_baseline = (F.col("latency.n") >= min_rows) & (
        F.col("latency.scatter") > 0
    )
    baselines = materialize(
        compute_series_baselines(minute_metrics.where(is_baseline))
        .where(has_valid_baseline)
        .drop("traffic")
    )
    scores = (
        minute_metrics.where(~is_baseline)
        .join(baselines, list(SERIES_KEY))
        .select(
            *SERIES_KEY,
            F.unix_micros("window_start").alias("at"),
            zscore("p95_latency_ms", "latency").alias("z"),
        )
    )
    cusum_recurrence = Recurrence(
        partial(_cusum_step, slack, limit),
        inputs=["at", "z"],
        outputs=build_schema(cusum=DOUBLE, run_start=LONG, run_rows=LONG),
    )
    return (
        scan_in_order(scores, SERIES_KEY, cusum_recurrence)
        .where(F.col("cusum").isNotNull())
        .select(
            *SERIES_KEY,
            F.timestamp_micros("at").alias("window_start"),
            F.timestamp_micros("run_start").alias("run_start"),
            "run_rows",
            "cusum",
        )
    )
