"""Jobs that maintain the date-partitioned hourly table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from watchtide.operators.metrics import compute_hourly_metrics
from watchtide.operators.primitives.joins import join_null_safe
from watchtide.operators.primitives.timeline import collect_distinct_dates
from watchtide.schemas import EVENT_SCHEMA, HOURLY, INT, WINDOW_SCHEMA, build_schema
from watchtide.sources.scratch import materialize
from watchtide.sources.tables import Table, date_partition_filter

MERGED_HOURLY_SCHEMA = build_schema(HOURLY, deliveries=ArrayType(INT))


def rebuild_hourly(silver: Table, hourly: Table) -> None:
    """Overwrite the hourly table, including its schema, with a rollup of all events."""
    hourly.replace(
        compute_hourly_metrics(silver.read(EVENT_SCHEMA)), dated_by="window_start"
    )


def merge_delivery(events: DataFrame, delivery_id: int, hourly: Table) -> None:
    """Merge one delivery of events into the hourly table, rewriting only the affected date partitions."""
    merge_hourly_metrics(
        materialize(compute_hourly_metrics(events)), delivery_id, hourly
    )


def merge_hourly_metrics(
    new_metrics: DataFrame, delivery_id: int, hourly: Table
) -> None:
    """Merge the :func:`compute_hourly_metrics` output for one delivery into the hourly table.

    The merge is idempotent: each row tracks the delivery ids it includes and skips any that are
    replayed, even out of order or after a partial failure.
    """
    dates = collect_distinct_dates(new_metrics, "window_start")
    existing = hourly.read_dated(MERGED_HOURLY_SCHEMA, "window_start", missing_ok=True)
    joined = join_null_safe(
        existing.where(date_partition_filter(dates)),
        new_metrics.withColumnsRenamed(
            {"event_count": "new_count", "avg_latency_ms": "new_mean"}
        ),
        WINDOW_SCHEMA.names,
        "full",
    ).fillna(0, ["event_count", "avg_latency_ms"])

    applied_deliveries = F.coalesce("deliveries", F.array())
    total_count = F.col("event_count") + F.col("new_count")
    total_latency = F.col("event_count") * F.col("avg_latency_ms") + F.col(
        "new_count"
    ) * F.col("new_mean")
    updates = {
        "event_count": total_count,
        "avg_latency_ms": total_latency / total_count,
        "deliveries": F.array_append(applied_deliveries, delivery_id),
    }
    should_update = F.col("new_count").isNotNull() & ~F.array_contains(
        applied_deliveries, delivery_id
    )
    merged_columns = [
        F.when(should_update, updated).otherwise(F.col(c)).alias(c)
        for c, updated in updates.items()
    ]
    hourly.replace_dates(
        joined.select(*WINDOW_SCHEMA.names, *merged_columns), "window_start"
    )
