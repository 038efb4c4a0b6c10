"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of iterations grows logarithmically with path length, and the edge count never
exceeds that of the input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.sources.scratch import Workspace


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return edges.join(min_neighbours, F.col("low") == F.col("node"), "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        edges.join(min_neighbours, F.col("high") == F.col("node"))
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    is_unconverged = F.bool_or("points_down") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component."""
    edges = input_edges.where(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    checkpoints = Workspace()
    while not _is_star_forest(edges):
        # Materialize the minimum neighbours to get a plain join, where Spark can split skewed partitions.
        with Workspace() as workspace:
            large_star_edges = _large_star(
                edges, workspace.keep(_min_neighbours(edges))
            )
            edges = checkpoints.advance(
                _small_star(
                    large_star_edges, workspace.keep(_min_neighbours(large_star_edges))
                )
            )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
