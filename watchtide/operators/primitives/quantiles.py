"""Exact quantiles from histograms.

Rows are first counted per group and value, which Spark partially aggregates before the shuffle.
Only the histogram is sorted: a few thousand rows per group for integer milliseconds, regardless
of the number of events in the group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtide.functions import ColumnOrName, as_column
from watchtide.operators.primitives.joins import join_null_safe
from watchtide.sources.scratch import materialize

# Adjacent bands differ by 0.2%, and 45,000 bands cover the full 64-bit range.
_BANDS_PER_LOG_UNIT = 512


def with_ranks(histogram: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``rank`` (cumulative ``weight`` in ascending value order) and ``group_size`` (total ``weight``)."""
    window_spec = Window.partitionBy(*keys).orderBy(value_col)
    running_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "rank": F.sum("weight").over(running_window),
            "group_size": F.sum("weight").over(group_window),
        }
    )


def build_ranked_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one ranked row per group and value, as input for :func:`percentile` and :func:`median`."""
    return with_ranks(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("weight")), keys, value_col
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a ranked histogram to the value at rank ceil(percent / 100 * n)."""
    return F.min(
        F.when(F.col("rank") * 100 >= F.col("group_size") * percent, F.col(value_col))
    )


def median(value_col: str, keys: Sequence[str]) -> Column:
    """Return a window expression over a ranked histogram: the mean of the one or two middle values per group."""
    group_window = Window.partitionBy(*keys)
    midpoint_offset = F.col("rank") * 2 - F.col("group_size")
    lower = F.min(F.when(midpoint_offset >= 0, F.col(value_col))).over(group_window)
    upper = F.min(F.when(midpoint_offset > 0, F.col(value_col))).over(group_window)
    return (lower + upper) / 2


def log_band(value: ColumnOrName) -> Column:
    """Return the log-scale band index of the integer ``value``. The mapping is monotonically non-decreasing."""
    value = as_column(value)
    return (
        F.signum(value) * F.floor(F.log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)
    ).cast("int")


def compute_banded_percentiles(
    df: DataFrame,
    band_histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
) -> DataFrame:
    """Compute exact percentiles of a high-cardinality column, returned as columns such as ``p50``.

    A histogram of the raw values would be as large as the data, so ``band_histogram`` counts them by
    :func:`log_band` instead (``keys``, ``band``, ``weight``). It identifies the band containing each
    target rank, and only the rows in those bands are shuffled and sorted.
    """
    target_rank = F.call_function(
        "div", F.col("group_size") * F.col("percent") + 99, F.lit(100)
    )
    target_bands = (
        with_ranks(band_histogram, keys, "band")
        .withColumn("percent", F.explode(F.lit(list(percents))))
        .withColumn("rank_in_band", target_rank - (F.col("rank") - F.col("weight")))
        .where(F.col("rank_in_band").between(1, F.col("weight")))
        .select(*keys, "band", "percent", "rank_in_band")
    )
    banded = df.select(*keys, value_col, log_band(value_col).alias("band"))
    candidates = join_null_safe(
        banded, materialize(target_bands), [*keys, "band"], "inner"
    )
    percentile_aggs = [
        F.min(F.when(F.col("percent") == p, F.col(value_col))).alias(f"p{p}")
        for p in percents
    ]
    return (
        build_ranked_histogram(
            candidates, [*keys, "percent", "rank_in_band"], value_col
        )
        .where(F.col("rank") >= F.col("rank_in_band"))
        .groupBy(*keys)
        .agg(*percentile_aggs)
    )
