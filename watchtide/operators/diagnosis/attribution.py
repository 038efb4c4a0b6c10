"""Attribute changes in overall traffic or latency to the values of each dimension.

Events are scanned once and aggregated into a small table of counts per period and combination of
dimension values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtide.defaults import ANOMALY_THRESHOLD
from watchtide.functions.events import FLAT_EVENT_COLUMNS, explode_dimensions
from watchtide.functions.statistics import (
    aggregate_baseline,
    exact,
    stable_stddev,
    sum_if,
    zscore,
)
from watchtide.functions.time import HOUR, utc_date
from watchtide.operators.metrics import assign_windows
from watchtide.operators.primitives.joins import (
    join_null_safe,
    global_aggregate,
    cross_join_periods,
)
from watchtide.sources.scratch import materialize

TRAFFIC_DIMENSIONS = ("region", "feature", "os")
LATENCY_DIMENSIONS = (*TRAFFIC_DIMENSIONS, "app_version")
MIX_DIMENSIONS = ("event_type", "feature", "os", "app_version", "country", "region")

_DIMENSION_VALUE_KEY = ["dimension", "dimension_value"]


def _sum_columns(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in ("events", "latency_sum")]


def _aggregate_hourly_cells(events: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    return materialize(
        assign_windows(events, HOUR)
        .groupBy("window_start", *dimensions)
        .agg(F.count("*").alias("events"), F.sum("latency_ms").alias("latency_sum"))
    )


def _compute_hourly_value_totals(
    cells: DataFrame, dimensions: Sequence[str], hours: DataFrame
) -> DataFrame:
    """Return each dimension value's zero-filled totals for each of ``hours``, plus its all-time totals."""
    exploded = cells.select(
        "window_start", explode_dimensions(dimensions), "events", "latency_sum"
    )
    grid = cross_join_periods(
        exploded.groupBy(_DIMENSION_VALUE_KEY).agg(*_sum_columns("base_")), hours
    )
    observed = exploded.groupBy("window_start", *_DIMENSION_VALUE_KEY).agg(
        *_sum_columns()
    )
    joined = join_null_safe(
        grid, observed, ["window_start", *_DIMENSION_VALUE_KEY], "left"
    )
    return joined.fillna(0, ["events", "latency_sum"])


def attribute_traffic_anomalies(
    events: DataFrame,
    dimensions: Sequence[str] = TRAFFIC_DIMENSIONS,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """For each hour of anomalous traffic, rank dimension values by deviation from their hourly mean."""
    cells = _aggregate_hourly_cells(events, dimensions)
    hourly_totals = cells.groupBy("window_start").agg(*_sum_columns())
    anomalous_hours = (
        hourly_totals.withColumn(
            "usual", global_aggregate(hourly_totals, aggregate_baseline("events"))
        )
        .where(F.abs(zscore("events", "usual")) > threshold)
        .select("window_start", F.col("usual.n").alias("hours"))
    )
    expected = F.col("base_events") / F.col("hours")
    # Use exact integer arithmetic so that values with equal deviations share a rank.
    scaled_deviation = F.abs(exact("events") * F.col("hours") - F.col("base_events"))
    dimension_window = Window.partitionBy("window_start", "dimension")
    return _compute_hourly_value_totals(cells, dimensions, anomalous_hours).select(
        "window_start",
        *_DIMENSION_VALUE_KEY,
        F.col("events").alias("observed"),
        expected.alias("expected"),
        (F.col("events") - expected).alias("deviation"),
        F.try_divide(
            scaled_deviation.cast("double"),
            F.sum(scaled_deviation).over(dimension_window).cast("double"),
        ).alias("share"),
        F.rank()
        .over(dimension_window.orderBy(scaled_deviation.desc()))
        .alias("cause_rank"),
    )


def attribute_excess_latency(
    events: DataFrame,
    dimensions: Sequence[str] = LATENCY_DIMENSIONS,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Decompose each slow hour's excess latency into slowdown and traffic mix effects per dimension value."""
    cells = _aggregate_hourly_cells(events, dimensions)
    hourly_means = cells.groupBy("window_start").agg(
        (F.sum("latency_sum") / F.sum("events")).alias("mean")
    )
    stddev = F.nullif(stable_stddev("mean"), F.lit(0.0))
    slow_hours = hourly_means.where(
        F.col("mean")
        > global_aggregate(hourly_means, F.avg("mean") + threshold * stddev)
    )

    def dimension_total(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("window_start", "dimension"))

    shares = _compute_hourly_value_totals(
        cells, dimensions, slow_hours.select("window_start")
    ).select(
        "window_start",
        *_DIMENSION_VALUE_KEY,
        (F.col("events") / dimension_total("events")).alias("hour_share"),
        F.try_divide("latency_sum", "events").alias("hour_latency"),
        (F.col("base_events") / dimension_total("base_events")).alias("base_share"),
        (F.col("base_latency_sum") / F.col("base_events")).alias("base_latency"),
        (dimension_total("base_latency_sum") / dimension_total("base_events")).alias(
            "grand_mean"
        ),
    )
    slowdown_effect = F.col("hour_share") * (
        F.col("hour_latency") - F.col("base_latency")
    )
    mix_effect = (F.col("hour_share") - F.col("base_share")) * (
        F.col("base_latency") - F.col("grand_mean")
    )
    effects = {
        "slowdown_ms": F.coalesce(slowdown_effect, F.lit(0.0)),
        "mix_ms": mix_effect,
    }
    return shares.withColumns(effects).drop("grand_mean")


def compute_distribution_drift(
    events: DataFrame, dimensions: Sequence[str] = MIX_DIMENSIONS
) -> DataFrame:
    """Compute each dimension's day-over-day Jensen-Shannon divergence and the value whose share changed most."""
    daily_counts = (
        events.select(*FLAT_EVENT_COLUMNS)
        .groupBy(utc_date("event_time").alias("date"), *dimensions)
        .count()
        .select("date", explode_dimensions(dimensions), "count")
    )
    dimension_window = Window.partitionBy("event_date", "dimension")
    paired_counts = (
        daily_counts.withColumn("days_later", F.explode(F.lit([0, 1])))
        .groupBy(
            F.date_add("date", "days_later").alias("event_date"), *_DIMENSION_VALUE_KEY
        )
        .agg(
            sum_if(F.col("days_later") == 1, "count").alias("before"),
            sum_if(F.col("days_later") == 0, "count").alias("after"),
        )
        .withColumns(
            {
                f"all_{period}": F.sum(period).over(dimension_window)
                for period in ("before", "after")
            }
        )
        .where((F.col("all_before") > 0) & (F.col("all_after") > 0))
    )
    share_before, share_after = (
        F.col(period) / F.col(f"all_{period}") for period in ("before", "after")
    )

    def kl_term(share: Column) -> Column:
        return F.when(
            share > 0, share * F.log2(2 * share / (share_before + share_after))
        ).otherwise(0.0)

    scaled_change = F.abs(
        exact("after") * F.col("all_before") - exact("before") * F.col("all_after")
    )
    value_shares = F.struct(
        F.col("dimension_value").alias("top_value"),
        share_before.alias("share_before"),
        share_after.alias("share_after"),
    )
    return (
        paired_counts.groupBy("event_date", "dimension")
        .agg(
            F.least(
                F.sum(kl_term(share_before) + kl_term(share_after)) / 2, F.lit(1.0)
            ).alias("divergence"),
            F.min_by(value_shares, F.struct(-scaled_change, "dimension_value")).alias(
                "mover"
            ),
            F.count_if(F.col("before") == 0).alias("new_values"),
        )
        .select("event_date", "dimension", "divergence", "mover.*", "new_values")
    )
