"""Time bucketing helpers for joining and sorting long histories and intervals in parallel."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from watchtide.functions.time import (
    HOUR,
    floor_timestamp,
    to_interval_string,
    to_micros,
    shift_timestamp,
    steps,
    utc_date,
)
from watchtide.operators.primitives.joins import global_aggregate


def assign_time_slices(
    df: DataFrame, time_col: str, slice_duration: timedelta, lookback: timedelta
) -> DataFrame:
    """Add a ``slice`` column so that a trailing window can be partitioned by key *and* time slice.

    Rows within ``lookback`` of the end of their slice are duplicated into the next one, so each row's
    full lookback is in its own partition. The duplicates are flagged ``borrowed``; drop them afterwards.
    """
    if lookback > slice_duration:
        raise ValueError("a slice must be at least as long as the lookback")
    own_slice = floor_timestamp(time_col, slice_duration)
    overlap_slice = floor_timestamp(shift_timestamp(time_col, lookback), slice_duration)
    slices = F.when(own_slice == overlap_slice, F.array(own_slice)).otherwise(
        F.array(own_slice, overlap_slice)
    )
    return df.withColumn("slice", F.explode(slices)).withColumn(
        "borrowed", F.col("slice") != own_slice
    )


def trailing_total(
    agg_expr: Column, window_spec: WindowSpec, lookback: timedelta
) -> Column:
    """Return a sum or count over the ``lookback`` before each row, for a window ordered by microseconds.

    Spark would recompute a sliding frame for every row. Subtracting two running totals takes
    constant time per row and is exact for integers.
    """
    preceding_total, expired_total = (
        F.coalesce(
            agg_expr.over(
                window_spec.rangeBetween(Window.unboundedPreceding, -offset_micros)
            ),
            F.lit(0),
        )
        for offset_micros in (1, to_micros(lookback) + 1)
    )
    return preceding_total - expired_total


def time_span(df: DataFrame, time_col: str) -> Column:
    """Return the minimum and maximum of ``time_col`` in ``df`` as a struct of ``first`` and ``last``."""
    return global_aggregate(
        df, F.struct(F.min(time_col).alias("first"), F.max(time_col).alias("last"))
    )


def collect_distinct_dates(df: DataFrame, time_col: str) -> list[date]:
    """Collect the sorted distinct UTC dates of ``time_col``, one per date partition a job must process."""
    return sorted(row[0] for row in df.select(utc_date(time_col)).distinct().collect())


def by_hour(intervals: DataFrame, start: str, end: str, span: Column) -> DataFrame:
    """Explode each interval into one row per ``hour`` it overlaps, turning a range join into an equi-join.

    Output is limited to ``span``, the :func:`time_span` of the other side of the join. Hours outside
    it cannot match, and a mistyped year would generate millions of them.
    """
    first_hour = floor_timestamp(F.greatest(F.col(start), F.col("span.first")), HOUR)
    clipped_end = F.least(F.col(end), F.col("span.last"))
    return (
        intervals.withColumn("span", span)
        .where(
            (F.col(start) <= F.col(end))
            & F.col("span.first").isNotNull()
            & (first_hour <= clipped_end)
        )
        .select(
            *intervals.columns,
            F.explode(steps(first_hour, clipped_end, HOUR)).alias("hour")
        )
    )


def group_by_episode(
    windows: DataFrame, keys: Sequence[str], gap: timedelta
) -> GroupedData:
    """Sessionize each key's windows into episodes whose consecutive starts are at most ``gap`` apart."""
    return windows.groupBy(
        *keys, F.session_window("window_start", to_interval_string(gap))
    )
