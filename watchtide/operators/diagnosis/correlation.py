"""Pairwise latency correlation between the features of a region.

To avoid a minute-level self-join, each day of a series is packed into one vector, and a region's
vectors are combined by tiled matrix multiplication. Each task emits one row of partial sums per
reported feature pair and day.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtide.defaults import MIN_BASELINE_ROWS
from watchtide.functions.statistics import EXACT_DECIMAL
from watchtide.functions.time import DAY, MINUTE, bucket_index_in_period, utc_date
from watchtide.operators.anomalies import drop_null_series_keys
from watchtide.operators.primitives.joins import get_shuffle_partitions
from watchtide.schemas import STRING, build_schema

_PAIR_SCHEMA = build_schema(region=STRING, feature_a=STRING, feature_b=STRING)
_TILE_PAIR_KEY = ("region", "day", "left", "right")
_SUM_COLUMNS = ("n", "a", "b", "aa", "bb", "ab")

# Latencies are split into two limbs of this many bits before multiplying, so daily sums stay exact in doubles.
_LIMB_BITS = 16


def _limbs_to_decimals(
    low: np.ndarray, middle: np.ndarray | int = 0, high: np.ndarray | int = 0
) -> pa.Array:
    """Combine limb sums with place values 1, 2 ** 16 and 2 ** 32 into exact decimals."""
    low, middle, high = np.array(np.broadcast_arrays(low, middle, high), np.int64)
    lower, upper = (
        pa.array(part).cast(pa.decimal128(19))
        for part in (low + (middle << _LIMB_BITS), high)
    )
    combined = pc.add(
        lower, pc.multiply(upper, pa.scalar(1 << 2 * _LIMB_BITS, pa.decimal128(10)))
    )
    return combined.cast(pa.decimal128(EXACT_DECIMAL.precision))


def _compute_tile_sums(vectors: pa.Table) -> pa.Table:
    """Compute exact sums over the common minutes of each feature pair from the left and right tiles."""
    vectors = vectors.sort_by("place").combine_chunks()
    minutes, latencies = (vectors[name].chunk(0) for name in ("minutes", "latencies"))
    indices = minutes.value_parent_indices().to_numpy(), minutes.flatten().to_numpy()
    present, high, low = matrices = np.zeros((3, len(vectors), DAY // MINUTE))
    present[indices], high[indices], low[indices] = 1, *np.divmod(
        latencies.flatten().to_numpy(), 1 << _LIMB_BITS
    )

    tiles = vectors["tile"].to_numpy()
    left, right = (
        np.flatnonzero(tiles == vectors[side][0].as_py()) for side in ("left", "right")
    )
    (has_a, a1, a0), (has_b, b1, b0) = matrices[:, left], matrices[:, right].transpose(
        0, 2, 1
    )
    limb_sums = [
        [has_a @ has_b],
        [a0 @ has_b, a1 @ has_b],
        [has_a @ b0, has_a @ b1],
        [square @ has_b for square in (a0 * a0, 2 * a0 * a1, a1 * a1)],
        [has_a @ square for square in (b0 * b0, 2 * b0 * b1, b1 * b1)],
        [a0 @ b0, a0 @ b1 + a1 @ b0, a1 @ b1],
    ]
    i, j = np.nonzero((left[:, None] < right) & (limb_sums[0][0] > 0))

    key_arrays = [
        vectors["region"].take(i),
        *(vectors["feature"].take(f) for f in (left[i], right[j])),
    ]
    sum_arrays = [
        _limbs_to_decimals(*(matrix[i, j] for matrix in limbs)) for limbs in limb_sums
    ]
    return pa.table(key_arrays + sum_arrays, names=[*_PAIR_SCHEMA.names, *_SUM_COLUMNS])


def compute_latency_correlations(
    minute_metrics: DataFrame,
    min_common_minutes: int = MIN_BASELINE_ROWS,
    tile_size: int = 256,
) -> DataFrame:
    """Compute the Pearson correlation of p95 latency for each feature pair in a region, over common minutes.

    A task holds at most two tiles of ``tile_size`` features for one day.
    """
    region_day_window = Window.partitionBy("region", "day")
    point = F.struct(
        bucket_index_in_period("window_start", MINUTE, DAY).alias("minute"),
        "p95_latency_ms",
    )
    vectors = (
        drop_null_series_keys(minute_metrics)
        .groupBy("region", utc_date("window_start").alias("day"), "feature")
        .agg(F.collect_list(point).alias("points"))
    )
    tile_assignments = (
        drop_null_series_keys(minute_metrics)
        .select("region", utc_date("window_start").alias("day"), "feature")
        .distinct()
        .withColumn(
            "place", F.row_number().over(region_day_window.orderBy("feature")) - 1
        )
        .withColumn("tile", F.floor(F.col("place") / tile_size))
        .withColumn("last_tile", F.max("tile").over(region_day_window))
    )
    daily_sums = (
        vectors.join(tile_assignments, ["region", "day", "feature"])
        .withColumn("partner", F.explode(F.sequence(F.lit(0), "last_tile")))
        .select(
            *tile_assignments.drop("last_tile").columns,
            F.least("tile", "partner").alias("left"),
            F.greatest("tile", "partner").alias("right"),
            F.col("points.minute").alias("minutes"),
            F.col("points.p95_latency_ms").alias("latencies"),
        )
        # Fix the partition count: AQE coalesces by data size, but compute cost here grows faster than size.
        .repartition(get_shuffle_partitions(minute_metrics), *_TILE_PAIR_KEY)
        .groupBy(*_TILE_PAIR_KEY)
        .applyInArrow(
            _compute_tile_sums,
            build_schema(_PAIR_SCHEMA, **dict.fromkeys(_SUM_COLUMNS, EXACT_DECIMAL)),
        )
    )

    def scaled_covariance(x: str, y: str) -> Column:
        return (F.sum("n") * F.sum(x + y) - F.sum(x) * F.sum(y)).cast("double")

    return (
        daily_sums.groupBy(_PAIR_SCHEMA.names)
        .agg(
            F.sum("n").cast("long").alias("common_minutes"),
            F.try_divide(
                scaled_covariance("a", "b"),
                F.sqrt(scaled_covariance("a", "a") * scaled_covariance("b", "b")),
            ).alias("r"),
        )
        .where(F.col("common_minutes") >= min_common_minutes)
        .withColumn(
            "correlation", F.when(F.abs("r") > 1, F.signum("r")).otherwise(F.col("r"))
        )
        .drop("r")
    )
