"""Means, standard deviations and z-scores.

Counts and latencies are integers, so their *moments* (count, sum, sum of squares) are stored as
exact integers. This has three advantages over ``stddev``: moments can be merged across batches,
a constant series has a standard deviation of exactly zero regardless of partitioning, and a
retried task reproduces every score bit for bit.

A *baseline* holds the same information, precomputed for scoring many rows cheaply.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from watchtide.functions import ColumnOrName, as_column
from watchtide.schemas import DOUBLE, LONG, build_schema

EXACT_DECIMAL = DecimalType(38, 0)
MOMENTS_SCHEMA = build_schema(n=LONG, total=LONG, squares=EXACT_DECIMAL)
BASELINE_SCHEMA = build_schema(n=LONG, total=DOUBLE, scatter=DOUBLE)


def exact(value: ColumnOrName) -> Column:
    """Cast an integer to a decimal type that can be multiplied without overflow or precision loss."""
    return as_column(value).cast(EXACT_DECIMAL)


def to_moments(value: ColumnOrName) -> Column:
    """Return the moments struct for a single non-null integer."""
    return F.struct(
        F.lit(1).cast(LONG).alias("n"),
        as_column(value).cast(LONG).alias("total"),
        (exact(value) * exact(value)).alias("squares"),
    )


def sum_moments(moments: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Sum moments field by field, as an aggregate or ``over`` a window."""
    sums = {name: F.sum(as_column(moments)[name]) for name in MOMENTS_SCHEMA.names}
    return F.struct(
        *[(agg.over(over) if over else agg).alias(name) for name, agg in sums.items()]
    )


def subtract_moments(overall: ColumnOrName, subset: ColumnOrName) -> Column:
    """Subtract the moments of ``subset`` from ``overall``, treating an empty (null) subset as zero."""
    overall, subset = as_column(overall), as_column(subset)
    return F.struct(
        *[
            (overall[name] - F.coalesce(subset[name], F.lit(0))).alias(name)
            for name in MOMENTS_SCHEMA.names
        ]
    )


def to_baseline(moments: ColumnOrName) -> Column:
    """Convert moments to a baseline. ``scatter`` is n times the sum of squared deviations from the mean."""
    n, total, sum_of_squares = (
        as_column(moments)[name] for name in MOMENTS_SCHEMA.names
    )
    return F.struct(
        n.alias("n"),
        total.cast(DOUBLE).alias("total"),
        (n * sum_of_squares - exact(total) * exact(total))
        .cast(DOUBLE)
        .alias("scatter"),
    )


def aggregate_baseline(value: ColumnOrName) -> Column:
    """Aggregate a column of non-null integers into a baseline."""
    return to_baseline(sum_moments(to_moments(value)))


def mean(baseline: ColumnOrName) -> Column:
    baseline = as_column(baseline)
    return F.try_divide(baseline["total"], baseline["n"])


def deviation(baseline: ColumnOrName) -> Column:
    """Return the sample standard deviation, or null for a single value."""
    baseline = as_column(baseline)
    n = baseline["n"].cast(DOUBLE)
    return F.sqrt(F.try_divide(baseline["scatter"], n * (n - 1)))


def zscore(value: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Return the signed z-score of ``value``, or null if the standard deviation is null or zero.

    The only division is done last, inside the square root, so a value that lies exactly on a
    threshold scores exactly that threshold, without rounding error.
    """
    baseline = as_column(baseline)
    n = baseline["n"].cast(DOUBLE)
    scaled_diff = n * as_column(value) - baseline["total"]
    return F.signum(scaled_diff) * F.sqrt(
        F.try_divide(scaled_diff * scaled_diff * (n - 1), n * baseline["scatter"])
    )


def stable_stddev(value: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Return the sample standard deviation of doubles, exactly zero if they are all equal."""
    aggregates = F.stddev_samp(value), F.min(value), F.max(value)
    stddev, min_value, max_value = (
        agg.over(over) if over else agg for agg in aggregates
    )
    return F.when(stddev.isNotNull() & (min_value == max_value), 0.0).otherwise(stddev)


def binomial_zscore(
    successes: ColumnOrName, trials: ColumnOrName, rate: ColumnOrName
) -> Column:
    """Return the signed z-score of ``successes`` given an expected ``rate``; null if the rate is null, 0 or 1."""
    rate = as_column(rate)
    expected = as_column(trials) * rate
    return F.try_divide(as_column(successes) - expected, F.sqrt(expected * (1 - rate)))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, as_column(value))), F.lit(0))
