"""Detection of inconsistently spelled dimension values, which split one series into several."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchtide.functions.events import FLAT_EVENT_COLUMNS, explode_dimensions

SPELLING_DIMENSIONS = ("event_type", "feature", "os", "country", "region")


def find_spelling_variants(
    events: DataFrame, dimensions: Sequence[str] = SPELLING_DIMENSIONS
) -> DataFrame:
    """Return each spelling variant with its most frequent spelling as ``usual_value``.

    Values are trimmed and compared under Spark's ``UNICODE_CI`` collation, which ignores case and
    Unicode normalisation form but is accent-sensitive. Only distinct values are collated.
    """
    value_counts = (
        events.select(*FLAT_EVENT_COLUMNS)
        .groupBy(*dimensions)
        .agg(F.count("*").alias("events"), F.min("event_time").alias("first_seen"))
        .select("events", "first_seen", explode_dimensions(dimensions))
        .where(F.col("dimension_value").isNotNull())
        .groupBy("dimension", "dimension_value")
        .agg(F.sum("events").alias("events"), F.min("first_seen").alias("first_seen"))
    )
    frequency_window = Window.partitionBy(
        "dimension", F.collate(F.trim("dimension_value"), "UNICODE_CI")
    ).orderBy(F.desc("events"), "dimension_value")
    canonical_cols = {"usual_value": "dimension_value", "usual_events": "events"}
    return value_counts.withColumns(
        {
            name: F.first(column).over(frequency_window)
            for name, column in canonical_cols.items()
        }
    ).where(F.col("dimension_value") != F.col("usual_value"))
