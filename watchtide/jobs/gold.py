"""Repair the one-minute metrics stored in the gold table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.functions.time import MINUTE
from watchtide.operators.metrics import assign_windows, summarise_windows
from watchtide.operators.primitives.joins import join_null_safe
from watchtide.operators.primitives.timeline import collect_distinct_dates
from watchtide.schemas import EVENT_SCHEMA, GOLD, WINDOW_KEY
from watchtide.sources.scratch import materialize
from watchtide.sources.tables import WINDOW_ROW_KEY, Table, date_partition_filter


def repair_gold(late_events: DataFrame, silver: Table, gold: Table) -> DataFrame:
    """Recompute the windows affected by ``late_events`` from ``silver`` and upsert them into ``gold``.

    A p95 cannot be updated incrementally, so each window is recomputed from all its events, which
    also makes the repair idempotent. A table written by a stream receives corrections; otherwise the
    affected date partitions are overwritten. Returns the recomputed windows with their
    ``merge_action`` and ``previous_count``.
    """
    affected_keys = materialize(
        assign_windows(late_events, MINUTE).select(*WINDOW_KEY).distinct()
    )
    partition_filter = date_partition_filter(
        collect_distinct_dates(affected_keys, "window_start")
    )
    events = assign_windows(
        silver.read_dated(EVENT_SCHEMA, "event_time").where(partition_filter), MINUTE
    )
    existing = gold.read_dated(GOLD, "window_start", missing_ok=True).where(
        partition_filter
    )

    recomputed = summarise_windows(
        join_null_safe(events, affected_keys, WINDOW_KEY, "semi"), MINUTE
    )
    previous_counts = existing.select(
        *WINDOW_KEY, F.col("events_count").alias("previous_count")
    )
    changes = materialize(
        join_null_safe(recomputed, previous_counts, WINDOW_KEY, "left").select(
            *GOLD.names,
            F.when(F.isnull("previous_count"), "insert")
            .otherwise("update")
            .alias("merge_action"),
            F.coalesce("previous_count", F.lit(0)).alias("previous_count"),
        )
    )
    if gold.is_streamed():
        gold.correct(
            WINDOW_ROW_KEY,
            changes.select(GOLD.names),
            join_null_safe(existing, affected_keys, WINDOW_KEY, "semi"),
        )
    else:
        unchanged = join_null_safe(existing, affected_keys, WINDOW_KEY, "anti")
        gold.replace_dates(
            unchanged.select(GOLD.names).union(changes.select(GOLD.names)),
            "window_start",
        )
    return changes
