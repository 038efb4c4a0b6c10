"""Attribute each hour's errors or abandoned checkouts to dimension values.

Both are modelled as *failures* among *attempts*. Attempts are scanned once and pre-aggregated by hour
and dimension combination, so the window functions process one row per hour and dimension value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtide.defaults import ANOMALY_THRESHOLD
from watchtide.functions.events import (
    FLAT_EVENT_COLUMNS,
    explode_dimensions,
    is_event_type,
)
from watchtide.functions.statistics import binomial_zscore
from watchtide.functions.time import HOUR, floor_timestamp
from watchtide.operators.behaviour.conversion import get_first_checkouts
from watchtide.operators.primitives.joins import global_aggregate
from watchtide.sources.scratch import materialize

FAILURE_DIMENSIONS = ("feature", "region", "os", "app_version")

# Smooth each value's history with this many attempts at the global rate, so a new release has a baseline.
_PRIOR_ATTEMPTS = 20

_DIMENSION_VALUE_KEY = ("dimension", "dimension_value")


def rank_failure_causes(
    attempts: DataFrame,
    is_failure: Column,
    dimensions: Sequence[str] = FAILURE_DIMENSIONS,
    min_failures: int = 3,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Rank, per hour, the dimension values whose failure rate far exceeds their rate in other hours.

    A fault in one region also appears in every OS, diluted by the other regions. ``cause_rank``
    therefore orders by descending z-score across all dimensions rather than by excess failures.
    """
    cells = materialize(
        attempts.groupBy(
            floor_timestamp("event_time", HOUR).alias("window_start"), *dimensions
        ).agg(F.count("*").alias("attempts"), F.count_if(is_failure).alias("failures"))
    )
    value_counts = (
        cells.select(
            "window_start", explode_dimensions(dimensions), "attempts", "failures"
        )
        .groupBy("window_start", *_DIMENSION_VALUE_KEY)
        .agg(F.sum("attempts").alias("attempts"), F.sum("failures").alias("failures"))
    )

    def sum_other_hours(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy(*_DIMENSION_VALUE_KEY)) - F.col(
            column
        )

    prior_failures = _PRIOR_ATTEMPTS * global_aggregate(
        cells, F.sum("failures") / F.sum("attempts")
    )
    baseline_rate = (sum_other_hours("failures") + prior_failures) / (
        sum_other_hours("attempts") + _PRIOR_ATTEMPTS
    )
    rank_window = Window.partitionBy("window_start").orderBy(
        F.round("zscore", 6).desc()
    )
    return (
        value_counts.withColumn("usual_rate", baseline_rate)
        .withColumn(
            "excess_failures",
            F.col("failures") - F.col("attempts") * F.col("usual_rate"),
        )
        .withColumn("zscore", binomial_zscore("failures", "attempts", "usual_rate"))
        .where((F.col("zscore") > threshold) & (F.col("failures") >= min_failures))
        .withColumn("cause_rank", F.rank().over(rank_window))
    )


def rank_error_causes(
    events: DataFrame, dimensions: Sequence[str] = FAILURE_DIMENSIONS
) -> DataFrame:
    """Apply :func:`rank_failure_causes` to all events, treating error events as failures."""
    return rank_failure_causes(
        events.select(*FLAT_EVENT_COLUMNS), is_event_type("error"), dimensions
    )


def rank_abandoned_checkout_causes(
    events: DataFrame, dimensions: Sequence[str] = FAILURE_DIMENSIONS
) -> DataFrame:
    """Apply :func:`rank_failure_causes` to each session's first checkout, which fails if not paid in time."""
    return rank_failure_causes(
        get_first_checkouts(events, dimensions), ~F.col("converted"), dimensions
    )
