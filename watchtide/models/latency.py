"""Ridge regression of log latency on categorical event dimensions.

Every dimension value, or *level*, has a coefficient. Spark counts pairwise level co-occurrences,
which gives the normal equations as a sparse matrix. Only this matrix is collected to the driver,
and its size depends on the cardinality of the dimensions rather than the number of events.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.functions.events import FLAT_EVENT_COLUMNS

MODEL_DIMENSIONS = ("feature", "region", "os", "app_version")

_INTERCEPT = "intercept"
_LEVEL_KEY = ["dimension", "dimension_value"]

# The solver stops when the residual norm falls to this fraction of its initial value.
_TOLERANCE = 1e-15


def _aggregate_level_pairs(events: DataFrame, dimensions: Sequence[str]) -> pa.Table:
    """Sum ``events`` and ``target`` for each pair of co-occurring levels, including self-pairs."""
    levels = [
        F.struct(F.lit(name).alias("dimension"), F.col(name).alias("dimension_value"))
        for name in (_INTERCEPT, *dimensions)
    ]
    pairs = [
        F.struct(a.alias("row"), b.alias("column"))
        for a, b in combinations_with_replacement(levels, 2)
    ]
    return (
        events.select(*FLAT_EVENT_COLUMNS)
        .groupBy(*dimensions)
        .agg(F.count("*").alias("events"), F.sum(F.log1p("latency_ms")).alias("target"))
        .withColumn(_INTERCEPT, F.lit(None).cast("string"))
        .select(F.inline(F.array(*pairs)), "events", "target")
        .groupBy("row", "column")
        .agg(F.sum("events").alias("events"), F.sum("target").alias("target"))
        .toArrow()
    )


def _solve_conjugate_gradient(
    rows: np.ndarray,
    columns: np.ndarray,
    entries: np.ndarray,
    diagonal: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Solve a symmetric linear system with the Jacobi-preconditioned conjugate gradient method.

    ``rows``, ``columns`` and ``entries`` hold one off-diagonal triangle in COO format.
    """
    solution = np.zeros_like(targets)
    direction = np.zeros_like(targets)
    residual = targets
    sq_norm = initial_sq_norm = previous_sq_norm = residual @ (residual / diagonal)
    while sq_norm > initial_sq_norm * _TOLERANCE**2:
        direction = residual / diagonal + sq_norm / previous_sq_norm * direction
        matvec = diagonal * direction
        for row_indices, column_indices in ((rows, columns), (columns, rows)):
            matvec += np.bincount(
                row_indices, entries * direction[column_indices], len(targets)
            )
        step = sq_norm / (direction @ matvec)
        solution = solution + step * direction
        residual = residual - step * matvec
        previous_sq_norm = sq_norm
        sq_norm = residual @ (residual / diagonal)
    return solution


def _centre_coefficients(coefficients: np.ndarray, dimensions: pd.Series) -> np.ndarray:
    """Move the mean coefficient of each dimension into the intercept.

    These means are zero in the exact solution. Only the small ridge penalty constrains them, so
    they accumulate the floating-point error of very large sums.
    """
    means = pd.Series(coefficients).groupby(dimensions).mean()
    return np.where(
        dimensions == _INTERCEPT, means.sum(), coefficients - dimensions.map(means)
    )


def fit_latency_multipliers(
    events: DataFrame,
    dimensions: Sequence[str] = MODEL_DIMENSIONS,
    penalty: float = 1.0,
) -> DataFrame:
    """Estimate the latency multiplier of each dimension value, controlling for other dimensions.

    Minimises the squared error of ln(1 + latency) plus ``penalty`` times the squared coefficients.
    The intercept is not penalised.
    """
    pairs = _aggregate_level_pairs(events, dimensions)
    pair_levels = pa.concat_tables(
        pa.Table.from_struct_array(pairs[axis].combine_chunks())
        for axis in ("row", "column")
    )
    rows, columns = (
        pair_levels.to_pandas()
        .groupby(_LEVEL_KEY, dropna=False)
        .ngroup()
        .to_numpy()
        .reshape(2, -1)
    )
    diag_indices = np.flatnonzero(rows == columns)
    off_diag_mask = rows != columns
    diag_indices = diag_indices[np.argsort(rows[diag_indices])]
    levels = pair_levels.take(diag_indices)
    counts = pairs["events"].to_numpy()

    dimension_names = levels["dimension"].to_pandas()
    diagonal = (
        counts[diag_indices] + penalty * (dimension_names != _INTERCEPT).to_numpy()
    )
    solution = _solve_conjugate_gradient(
        rows[off_diag_mask],
        columns[off_diag_mask],
        counts[off_diag_mask],
        diagonal,
        pairs["target"].to_numpy()[diag_indices],
    )
    output_columns = [
        *levels.columns,
        counts[diag_indices],
        np.exp(_centre_coefficients(solution, dimension_names)),
    ]
    return events.sparkSession.createDataFrame(
        pa.table(output_columns, names=[*_LEVEL_KEY, "events", "multiplier"])
    )
