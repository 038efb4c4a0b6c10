"""Backfill a streaming chain's tables with events that its streams rejected or dropped as late."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from watchtide.functions.time import MINUTE, floor_timestamp, instant, shift_timestamp
from watchtide.jobs.chain import StreamConfig
from watchtide.jobs.silver import remove_from_quarantine, find_repairable_messages
from watchtide.operators.metrics import compute_window_metrics
from watchtide.operators.primitives.joins import global_aggregate
from watchtide.operators.quality import (
    is_valid,
    repair_quarantined_events,
    filter_valid_events,
)
from watchtide.schemas import (
    ARRIVAL_ORDER_COLUMNS,
    BRONZE,
    EVENT_SCHEMA,
    GOLD,
    RECORD_ID_COLUMNS,
)
from watchtide.sources.lakehouse import Lakehouse
from watchtide.sources.scratch import Workspace
from watchtide.sources.tables import EVENT_ROW_KEY, WINDOW_ROW_KEY, Table


def _find_unreconciled_first_arrivals(
    incoming: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return the position of each id's first arrival, unless it is already silver's only row for that id.

    ``is_offered`` is false if that arrival exists only in silver. ``is_stored`` is false if silver has
    no row for the id.
    """
    position = F.struct(*ARRIVAL_ORDER_COLUMNS)
    is_stored = F.col("is_stored")
    combined = incoming.withColumn("is_stored", F.lit(False)).unionByName(
        existing.withColumn("is_stored", F.lit(True))
    )
    first_incoming = F.min(F.when(~is_stored, position))
    first_existing = F.min(F.when(is_stored, position))
    first_arrival = F.least(first_incoming, first_existing)
    status_by_id = combined.groupBy("event_id").agg(
        first_arrival.alias("first"),
        first_incoming.eqNullSafe(first_arrival).alias("is_offered"),
        first_existing.isNotNull().alias("is_stored"),
        ((F.count_if(is_stored) == 1) & (first_existing == first_arrival)).alias(
            "is_right"
        ),
    )
    return status_by_id.where("NOT is_right").select(
        "event_id", "first.*", "is_offered", "is_stored"
    )


def _repair_silver(incoming: DataFrame, silver: Table, workspace: Workspace) -> int:
    existing = silver.read(BRONZE)
    unreconciled = workspace.keep(_find_unreconciled_first_arrivals(incoming, existing))
    candidates = (
        incoming
        if unreconciled.where("NOT is_offered").isEmpty()
        else incoming.unionByName(existing)
    )
    first_arrivals = candidates.join(
        unreconciled, list(RECORD_ID_COLUMNS), "semi"
    ).dropDuplicates(["event_id"])
    # Silver's rows for these ids are known to be wrong, so id-only placeholder rows are enough.
    outdated = (
        unreconciled.where("is_stored")
        .select("event_id")
        .unionByName(existing.limit(0), allowMissingColumns=True)
    )
    return silver.correct(EVENT_ROW_KEY, workspace.keep(first_arrivals), outdated)


def _compute_closed_windows(
    events: DataFrame, lateness: timedelta, workspace: Workspace
) -> DataFrame:
    """Compute gold rows for the windows that end at least ``lateness`` before the latest event."""
    observation = Observation()
    windows = workspace.keep(
        compute_window_metrics(events).observe(
            observation, F.max(F.unix_micros("window_start")).alias("last")
        )
    )
    last_window_start = F.timestamp_micros(F.lit(observation.get["last"]).cast("long"))
    # If lateness is a whole number of minutes, any timestamp in the last window closes the same windows.
    latest_time = (
        global_aggregate(events, F.max("event_time"))
        if lateness % MINUTE
        else last_window_start
    )
    return windows.where(F.col("window_end") <= shift_timestamp(latest_time, -lateness))


def repair_chain(
    lake: Lakehouse,
    config: StreamConfig = StreamConfig(),
    since: datetime | None = None,
) -> tuple[int, int]:
    """Correct silver and gold in place and return the number of events and windows changed.

    Afterwards, silver contains the first valid or repairable message for every id, and gold contains
    every window closed by silver's latest event. Corrections are not visible to the streams, so
    nothing is double-counted. A window still open in a stream is corrected by the first repair after
    it closes. Frequent runs should pass ``since`` to skip earlier messages and windows.
    """
    arrival_filter = F.col("broker_time") >= instant(since) if since else F.lit(True)
    first_window_start = floor_timestamp(instant(since), MINUTE) if since else None
    with Workspace() as workspace:
        repairable = workspace.keep(find_repairable_messages(lake.quarantine))
        incoming = (
            lake.bronze.read(BRONZE)
            .where(arrival_filter)
            .unionByName(workspace.keep(repair_quarantined_events(repairable)))
        )
        changed_event_count = _repair_silver(
            filter_valid_events(incoming, config.max_lead), lake.silver, workspace
        )
        remove_from_quarantine(lake.quarantine, repairable)

        silver, gold = lake.silver.read(EVENT_SCHEMA), lake.gold.read(GOLD)
        if since:
            silver = silver.where(F.col("event_time") >= first_window_start)
            gold = gold.where(F.col("window_start") >= first_window_start)
        return changed_event_count, lake.gold.correct(
            WINDOW_ROW_KEY,
            _compute_closed_windows(silver, config.lateness, workspace),
            gold,
        )


def recovered_events(lake: Lakehouse) -> DataFrame:
    """Return the silver events recovered from quarantine, i.e. those whose bronze row fails validation."""
    rejected = lake.bronze.read(BRONZE).where(~is_valid())
    return lake.silver.read(BRONZE).join(rejected, list(RECORD_ID_COLUMNS), "semi")
