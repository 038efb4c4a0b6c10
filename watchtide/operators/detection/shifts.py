"""Change point detection for latency level shifts, without requiring a known baseline period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtide.defaults import MIN_BASELINE_ROWS
from watchtide.functions.time import HOUR, floor_timestamp
from watchtide.operators.anomalies import drop_null_series_keys
from watchtide.schemas import SERIES_KEY


def detect_level_shifts(
    minute_metrics: DataFrame,
    min_rows: int = 4 * MIN_BASELINE_ROWS,
    min_change: float = 0.1,
) -> DataFrame:
    """Find the hour that best splits each series' p95 latency into two levels.

    This is the least-squares change point of ln(1 + p95); the log transform dampens short spikes.
    Each side needs ``min_rows`` minutes. ``is_shift`` marks a relative change of at least
    ``min_change``. Minutes are pre-aggregated by hour, and all candidate splits are then evaluated
    from two cumulative sums.
    """
    hourly_totals = (
        drop_null_series_keys(minute_metrics)
        .groupBy(*SERIES_KEY, floor_timestamp("window_start", HOUR).alias("shifted_at"))
        .agg(
            F.count("*").alias("rows"), F.sum(F.log1p("p95_latency_ms")).alias("total")
        )
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("shifted_at")
    preceding_rows = series_window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def split_sums(column: str) -> tuple[Column, Column]:
        before = F.sum(column).over(preceding_rows)
        return before, F.sum(column).over(all_rows) - before

    (rows_before, rows_after), (total_before, total_after) = split_sums(
        "rows"
    ), split_sums("total")
    mean_before = total_before / rows_before
    mean_after = total_after / rows_after
    explained_sum_sq = (
        (mean_after - mean_before) ** 2
        * rows_before
        * rows_after
        / (rows_before + rows_after)
    )
    rank_window = Window.partitionBy(*SERIES_KEY).orderBy(
        F.desc("explained"), "shifted_at"
    )
    return (
        hourly_totals.select(
            *SERIES_KEY,
            "shifted_at",
            rows_before.alias("rows_before"),
            rows_after.alias("rows_after"),
            F.expm1(mean_before).alias("level_before_ms"),
            F.expm1(mean_after).alias("level_after_ms"),
            F.expm1(mean_after - mean_before).alias("relative_change"),
            F.round(explained_sum_sq, 6).alias("explained"),
        )
        .where((F.col("rows_before") >= min_rows) & (F.col("rows_after") >= min_rows))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") == 1)
        .withColumn("is_shift", F.abs("relative_change") >= min_change)
        .drop("explained", "place")
    )
