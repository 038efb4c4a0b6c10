"""Score every dimension value for five symptoms in 15-minute steps.

Each symptom is a ratio of ``total`` to ``weight``, such as errors to events, compared with the value's
baseline ratio (``usual``). Traffic has no natural denominator, so its weight is the value's event count
over the full history, which splits across cells in proportion to expected traffic. Events are
pre-aggregated, so the window functions process one row per step and dimension value.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtide.defaults import PAYMENT_DEADLINE
from watchtide.functions.events import explode_dimensions, is_event_type
from watchtide.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    floor_timestamp,
    shift_timestamp,
    bucket_index,
    bucket_index_in_period,
    steps,
)
from watchtide.operators.behaviour.conversion import get_first_checkouts
from watchtide.operators.metrics import assign_windows
from watchtide.operators.primitives.joins import global_aggregate

STEP = 15 * MINUTE
DIMENSION_VALUE_KEY = ("dimension", "dimension_value")

# Pseudo-dimension for incidents that affect all events equally. Its only value is null.
ALL_VALUES = "all"

ERRORS = "error_burst"
LATENCY = "latency_regression"
TRAFFIC = "traffic_spike"
OUTAGE = "traffic_drop"
CONVERSION = "conversion_drop"


class Symptom(NamedTuple):
    total: str
    weight: str
    falls: bool = False


SYMPTOMS = {
    ERRORS: Symptom("errors", "events"),
    LATENCY: Symptom("log_latency", "events"),
    TRAFFIC: Symptom("events", "history"),
    OUTAGE: Symptom("events", "history", falls=True),
    CONVERSION: Symptom("converted", "checkouts", falls=True),
}

_TOTAL_COLUMNS = (
    "events",
    "errors",
    "log_latency",
    "log_latency_squared",
    "checkouts",
    "converted",
)
# Values of these dimensions are short-lived by design, so they are excluded from traffic drop detection.
_TRANSIENT_DIMENSIONS = ("app_version",)
# Clock skew puts a few events beyond both ends of the data. Steps below this share of typical traffic are noise.
_NOISE_FLOOR_SHARE = 0.1
# 90th percentile of the chi-squared distribution with one degree of freedom.
_CHI_SQUARED_90 = 2.706


def aggregate_cells(events: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Aggregate totals per step and dimension combination, counting only each session's first checkout."""
    log_latency = F.log1p("latency_ms")
    request_totals = (
        assign_windows(events, STEP)
        .groupBy("window_start", *dimensions)
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_event_type("error")).alias("errors"),
            F.sum(log_latency).alias("log_latency"),
            F.sum(log_latency * log_latency).alias("log_latency_squared"),
        )
    )
    checkout_totals = (
        get_first_checkouts(events, dimensions)
        .groupBy(floor_timestamp("event_time", STEP).alias("window_start"), *dimensions)
        .agg(
            F.count("*").alias("checkouts"), F.count_if("converted").alias("converted")
        )
    )
    return request_totals.unionByName(checkout_totals, allowMissingColumns=True).fillna(
        0, list(_TOTAL_COLUMNS)
    )


def by_value(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Explode each row into one row per dimension, plus one for ``ALL_VALUES``."""
    with_global_dimension = df.withColumn(ALL_VALUES, F.lit(None).cast("string"))
    return with_global_dimension.select(
        "*", explode_dimensions([ALL_VALUES, *dimensions])
    )


def _find_interior_steps(traffic: DataFrame) -> DataFrame:
    """Return the steps that, along with both neighbours, reach the noise floor for their hour of day.

    Drops are evaluated only from the first to the last of these steps. This excludes one possibly
    incomplete step at each end of the data, regardless of the length of the history.
    """
    hour_window = Window.partitionBy(bucket_index_in_period("window_start", HOUR, DAY))
    neighbourhood = steps(
        shift_timestamp("window_start", -STEP),
        shift_timestamp("window_start", STEP),
        STEP,
    )
    return (
        traffic.withColumn(
            "usual", F.percentile("events", 0.5, F.col("events")).over(hour_window)
        )
        .where(F.col("events") >= _NOISE_FLOOR_SHARE * F.col("usual"))
        .select(F.explode(neighbourhood).alias("window_start"))
        .groupBy("window_start")
        .count()
        .where("count = 3")
    )


def compute_value_totals(cells: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Aggregate totals per step and dimension value, with the ``last`` step covered by the data.

    From a value's first event onward, covered steps with no events are zero-filled.
    """
    traffic = cells.groupBy("window_start").agg(F.sum("events").alias("events"))
    first_step, last_step = (
        global_aggregate(_find_interior_steps(traffic), agg_fn("window_start"))
        for agg_fn in (F.min, F.max)
    )
    observed = by_value(cells, dimensions).select(
        "window_start", *DIMENSION_VALUE_KEY, *_TOTAL_COLUMNS
    )
    time_spine = (
        observed.groupBy(*DIMENSION_VALUE_KEY)
        .agg(F.min("window_start").alias("since"))
        .withColumns({"since": F.greatest("since", first_step), "last": last_step})
        .where("since <= last")
        .withColumn("day", F.explode(steps(floor_timestamp("since", DAY), "last", DAY)))
        .join(
            traffic.select(floor_timestamp("window_start", DAY).alias("day")),
            "day",
            "semi",
        )
        .withColumn(
            "window_start",
            F.explode(steps("day", shift_timestamp("day", DAY - STEP), STEP)),
        )
        .where("window_start BETWEEN since AND last")
        .select("window_start", *DIMENSION_VALUE_KEY, "last")
    )
    return (
        observed.unionByName(time_spine, allowMissingColumns=True)
        .groupBy("window_start", *DIMENSION_VALUE_KEY)
        .agg(
            *[F.zeroifnull(F.sum(column)).alias(column) for column in _TOTAL_COLUMNS],
            F.max("last").alias("last")
        )
    )


def _with_traffic_baseline(totals: DataFrame, min_events: int) -> DataFrame:
    """Add the traffic baseline columns ``by_hour``, ``lively`` and ``dispersion``.

    ``by_hour`` is the median event count for the hour of day. ``lively``, the baseline for spikes, is
    the larger of the medians of non-empty steps for that hour of day and for the same day, so neither
    daily seasonality nor growth such as a rollout counts as a spike. Events cluster in sessions, so
    their variance is a multiple of their count. This ``dispersion`` is estimated from a quantile of
    the deviations, which is robust to incidents.
    """
    periods = bucket_index_in_period("window_start", HOUR, DAY), floor_timestamp(
        "window_start", DAY
    )
    hour_window, day_window = (
        Window.partitionBy(*DIMENSION_VALUE_KEY, period) for period in periods
    )
    nonzero_median = F.median(F.nullifzero("events"))
    with_medians = totals.withColumns(
        {
            "by_hour": F.median("events").over(hour_window),
            "lively": F.greatest(
                nonzero_median.over(hour_window), nonzero_median.over(day_window)
            ),
        }
    )
    high_volume_steps = with_medians.where(
        F.col("last").isNotNull() & (F.col("by_hour") >= min_events)
    )
    p90_deviation = F.percentile(
        (F.col("events") - F.col("by_hour")) ** 2 / F.col("by_hour"), 0.9
    )
    return with_medians.withColumn(
        "dispersion",
        global_aggregate(
            high_volume_steps, F.greatest(p90_deviation / _CHI_SQUARED_90, F.lit(1.0))
        ),
    )


def _build_symptom_readings(
    totals: DataFrame, min_factor: float, min_events: int
) -> DataFrame:
    """Build one row per step, value and symptom. ``usual``, ``bound`` and ``variance`` are per unit weight."""
    history_window = Window.partitionBy(*DIMENSION_VALUE_KEY)
    global_totals = totals.where(F.col("dimension") == ALL_VALUES)

    def compute_ratio_stats(symptom: str, squares_column: str) -> tuple[Column, Column]:
        total, weight, _ = SYMPTOMS[symptom]
        mean, mean_square = (
            F.try_divide(F.sum(column), F.sum(weight))
            for column in (total, squares_column)
        )
        baseline = F.try_divide(
            F.sum(total).over(history_window), F.sum(weight).over(history_window)
        )
        return baseline, global_aggregate(global_totals, mean_square - mean**2)

    def compute_traffic_stats(baseline: Column) -> tuple[Column, Column]:
        return baseline / F.col("history"), F.col("dispersion") * (
            baseline + 1
        ) / F.col("history")

    def build_reading(symptom: str, baseline: Column, variance: Column) -> Column:
        total, weight, is_drop = SYMPTOMS[symptom]
        factor = 1 / min_factor if is_drop else min_factor
        bound = (
            F.log1p(factor * F.expm1(baseline))
            if symptom == LATENCY
            else factor * baseline
        )
        measures = dict(
            total=F.col(total),
            weight=F.col(weight),
            usual=baseline,
            bound=bound,
            variance=variance,
        )
        fields = [
            measure.cast("double").alias(name) for name, measure in measures.items()
        ]
        return F.struct(
            F.lit(symptom).alias("symptom"), F.lit(is_drop).alias("falls"), *fields
        )

    readings = F.array(
        build_reading(ERRORS, *compute_ratio_stats(ERRORS, "errors")),
        build_reading(LATENCY, *compute_ratio_stats(LATENCY, "log_latency_squared")),
        build_reading(TRAFFIC, *compute_traffic_stats(F.col("lively"))),
        build_reading(OUTAGE, *compute_traffic_stats(F.col("by_hour"))),
        build_reading(CONVERSION, *compute_ratio_stats(CONVERSION, "converted")),
    )
    is_eligible = (
        F.when(
            F.col("symptom") == OUTAGE,
            F.col("last").isNotNull()
            & ~F.col("dimension").isin(*_TRANSIENT_DIMENSIONS),
        )
        .when(
            F.col("symptom") == CONVERSION,
            shift_timestamp("window_start", PAYMENT_DEADLINE) <= F.col("last"),
        )
        .otherwise(F.col("events") >= min_events)
    )
    return (
        _with_traffic_baseline(totals, min_events)
        .withColumn("history", F.sum("events").over(history_window))
        .withColumn("readings", readings)
        .select(
            "window_start", *DIMENSION_VALUE_KEY, "events", "last", F.inline("readings")
        )
        .where(is_eligible & (F.col("weight") > 0) & (F.col("variance") > 0))
        .drop("last")
    )


def detect_abnormal_steps(
    totals: DataFrame, threshold: float, min_factor: float, min_events: int
) -> DataFrame:
    """Return the readings of abnormal steps with ``score``, ``observed``, ``expected`` and ``evidence``.

    An increase is unbounded, so it is scored within its own step. A drop is bounded by zero and takes
    time to become significant, so a run of low steps is pooled and scored together; ``evidence`` is
    the run's total weight as a multiple of the step's weight.
    """
    total = F.col("total")
    weight = F.col("weight")
    is_drop = F.col("falls")
    series_key = ["symptom", *DIMENSION_VALUE_KEY]
    step_index = bucket_index("window_start", STEP)
    series_window = Window.partitionBy(series_key).orderBy(step_index)
    margin = F.col("bound") * weight - total
    is_low = (F.col("usual") > 0) & (
        (margin >= 0) | (F.sum(margin).over(series_window.rangeBetween(-2, 2)) >= 0)
    )
    run_id = F.when(
        is_drop, F.count_if(~F.col("is_low")).over(series_window)
    ).otherwise(step_index)

    def sum_over_run(measure: Column) -> Column:
        return F.sum(measure).over(Window.partitionBy(*series_key, "run"))

    def to_display_units(amount: Column) -> Column:
        """Convert a total to events per step, a typical latency or a rate, depending on the symptom."""
        per_step = F.when(
            F.col("symptom").isin(TRAFFIC, OUTAGE),
            sum_over_run(amount) / sum_over_run(F.lit(1)),
        )
        rate = sum_over_run(amount) / sum_over_run(weight)
        return per_step.when(F.col("symptom") == LATENCY, F.expm1(rate)).otherwise(rate)

    sign = F.when(is_drop, -1).otherwise(1)
    expected = F.col("usual") * weight
    score_columns = {
        "score": sign
        * sum_over_run(total - expected)
        / F.sqrt(sum_over_run(F.col("variance") * weight)),
        "is_beyond": sign * sum_over_run(margin) <= 0,
        "observed": to_display_units(total),
        "expected": to_display_units(expected),
        "evidence": sum_over_run(weight) / weight,
    }
    return (
        _build_symptom_readings(totals, min_factor, min_events)
        .withColumn("is_low", is_low)
        .withColumn("run", run_id)
        .where(~is_drop | F.col("is_low"))
        .withColumns(score_columns)
        .where((F.col("score") > threshold) & F.col("is_beyond"))
        .drop("is_low", "is_beyond")
    )
