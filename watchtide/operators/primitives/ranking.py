"""Distributed row numbering for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchtide.functions import ColumnOrName
from watchtide.operators.primitives.joins import join_null_safe
from watchtide.sources.scratch import materialize


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add ``row_number() OVER (PARTITION BY keys ORDER BY order_by)`` as column ``output_col``.

    Range partitioning splits each group into contiguous, evenly sized partitions. Rows are numbered
    within each partition, then offset by the group's row count in earlier partitions. ``order_by``
    must have no ties, so that numbering is deterministic across task retries.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )
    running_window = Window.partitionBy(*keys).orderBy("part")
    preceding_row_count = F.sum("size").over(running_window) - F.col("size")
    offsets = (
        partitioned.groupBy(*keys, "part")
        .agg(F.count("*").alias("size"), F.min("place").alias("first_place"))
        .select(
            *keys,
            "part",
            (preceding_row_count - F.col("first_place") + 1).alias("offset")
        )
    )
    return join_null_safe(partitioned, offsets, [*keys, "part"], "inner").select(
        *df.columns, (F.col("place") + F.col("offset")).alias(output_col)
    )
