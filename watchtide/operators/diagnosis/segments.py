"""Find the minimal combinations of dimension values in which slow requests are concentrated."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtide.functions.events import is_slow
from watchtide.functions.statistics import exact
from watchtide.functions.time import HOUR
from watchtide.operators.metrics import assign_windows
from watchtide.sources.scratch import materialize

SEGMENT_DIMENSIONS = ("feature", "region", "os", "app_version")


def _enumerate_segments(
    values: Column, dimensions: Sequence[str], max_conditions: int
) -> Column:
    """Return every segment of up to ``max_conditions`` non-null fields of ``values``; null is a wildcard."""
    segments = [
        F.when(
            reduce(and_, [values[name].isNotNull() for name in grouping_set]),
            F.struct(
                *[
                    F.when(F.lit(d in grouping_set), values[d]).alias(d)
                    for d in dimensions
                ]
            ),
        )
        for size in range(1, max_conditions + 1)
        for grouping_set in combinations(dimensions, size)
    ]
    return F.array_compact(F.array(*segments))


def find_slow_segments(
    events: DataFrame,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
    max_conditions: int = 3,
    min_slow_events: int = 3,
    min_risk_ratio: int = 3,
) -> DataFrame:
    """Return, per hour, the segments that are slow far more often than the rest of the traffic.

    Subsegments of a qualifying segment are excluded. Events are pre-aggregated at the finest grain,
    so only the aggregated cells are exploded into segments.
    """
    cells = materialize(
        assign_windows(events, HOUR)
        .groupBy("window_start", *dimensions)
        .agg(F.count("*").alias("events"), F.count_if(is_slow()).alias("slow_events"))
    )
    count_columns = ("events", "slow_events")
    hourly_totals = cells.groupBy("window_start").agg(
        *[F.sum(c).alias(f"hour_{c}") for c in count_columns]
    )
    cell_segments = _enumerate_segments(
        F.struct(*dimensions), dimensions, max_conditions
    )
    risk_numerator = exact("slow_events") * F.col("other_events")
    risk_denominator = exact("other_slow_events") * F.col("events")
    slow_segments = materialize(
        cells.select(
            "window_start", F.explode(cell_segments).alias("segment"), *count_columns
        )
        .groupBy("window_start", "segment")
        .agg(*[F.sum(c).alias(c) for c in count_columns])
        .where(F.col("slow_events") >= min_slow_events)
        .join(hourly_totals, "window_start")
        .withColumns(
            {f"other_{c}": F.col(f"hour_{c}") - F.col(c) for c in count_columns}
        )
        .where(
            (F.col("other_events") > 0)
            & (risk_numerator >= min_risk_ratio * risk_denominator)
        )
    )

    ancestor_segments = _enumerate_segments(
        F.col("segment"), dimensions, max_conditions
    )
    redundant_segments = (
        slow_segments.select(
            "window_start", "segment", F.explode(ancestor_segments).alias("wider")
        )
        .where(F.col("wider") != F.col("segment"))
        .join(
            slow_segments.selectExpr("window_start", "segment AS wider"),
            ["window_start", "wider"],
        )
    )
    return slow_segments.join(
        redundant_segments, ["window_start", "segment"], "anti"
    ).select(
        "window_start",
        "segment.*",
        *count_columns,
        *[f"other_{c}" for c in count_columns],
        F.try_divide(
            risk_numerator.cast("double"), risk_denominator.cast("double")
        ).alias("risk_ratio"),
    )
