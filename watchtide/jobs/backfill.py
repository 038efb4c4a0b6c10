"""Backfill the hourly table from one-minute metrics.

Hours are always recomputed in full, and only the affected date partitions are overwritten.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.functions.time import HOUR, floor_timestamp, instant, read_iso
from watchtide.jobs.alerts import replay_alerts
from watchtide.operators.anomalies import score_within_day
from watchtide.operators.backfill import (
    rejected_requests,
    get_requested_date_range,
    get_requested_hours,
)
from watchtide.operators.metrics import build_hourly_from_minutes
from watchtide.operators.primitives.timeline import collect_distinct_dates, time_span
from watchtide.schemas import ANOMALY_SCHEMA, BACKFILL_REQUEST_SCHEMA, GOLD, HOURLY
from watchtide.sources.scratch import cached, materialize
from watchtide.sources.tables import DATE_PARTITION_COLUMN, Table, date_partition_filter


def parse_time_range(start_text: str, end_text: str) -> tuple[datetime, datetime]:
    """Parse an inclusive time range into UTC bounds; raise ``ValueError`` if invalid or reversed."""
    start = read_iso(start_text)
    end = read_iso(end_text)
    if start > end:
        raise ValueError(
            f"the range starts at {start_text}, after its end at {end_text}"
        )
    return start, end


def backfill(
    gold: Table,
    hourly: Table,
    alerts: Table,
    start_text: str,
    end_text: str,
    run_time: datetime,
    anomalies: Table | None = None,
    weighted: bool = True,
) -> None:
    """Recompute the hourly metrics for an inclusive time range and replay its anomalies as alerts.

    Anomalies are read from the ``anomalies`` table if given; otherwise the days in the range are
    rescored. Both writes are idempotent, so the job is safe to rerun after a failure.
    """
    start, end = parse_time_range(start_text, end_text)
    start_date, end_date = start.date(), end.date()
    minute_metrics = gold.read_dates(GOLD, "window_start", start_date, end_date)
    existing = hourly.read_dates(
        HOURLY, "window_start", start_date, end_date, missing_ok=True
    )

    is_affected = F.col("window_start").between(
        floor_timestamp(instant(start), HOUR), instant(end)
    )
    partition_dates = [
        day
        for day in hourly.folders(DATE_PARTITION_COLUMN)
        if str(start_date) <= day <= str(end_date)
    ]
    unchanged = existing.where(~is_affected).drop(DATE_PARTITION_COLUMN)
    with cached(minute_metrics):
        recomputed = build_hourly_from_minutes(minute_metrics, weighted).where(
            is_affected
        )
        hourly.replace_dates(
            unchanged.unionByName(recomputed), "window_start", partition_dates
        )
        scored = (
            anomalies.read(ANOMALY_SCHEMA)
            if anomalies
            else score_within_day(minute_metrics)
        )
        replay_alerts(scored, alerts, start, end, run_time)


def process_backfill_requests(
    requests: Table, gold: Table, hourly: Table, rejected: Table
) -> DataFrame:
    """Recompute every hour that overlaps a valid request, and write invalid requests to ``rejected``.

    Returns the recomputed hours with their ``requests`` count and ``first_request_id``.
    """
    requests_df = requests.read(BACKFILL_REQUEST_SCHEMA)
    rejected.replace(rejected_requests(requests_df))

    date_range = get_requested_date_range(requests_df)
    minute_metrics = gold.read_dates(GOLD, "window_start", *date_range)
    existing = hourly.read_dates(HOURLY, "window_start", *date_range, missing_ok=True)
    window_starts = minute_metrics.select("window_start").union(
        existing.select("window_start")
    )
    hours = materialize(
        get_requested_hours(requests_df, time_span(window_starts, "window_start"))
    )
    partition_dates = collect_distinct_dates(hours, "window_start")

    partition_filter = date_partition_filter(partition_dates)
    unchanged = (
        existing.where(partition_filter)
        .drop(DATE_PARTITION_COLUMN)
        .join(hours, "window_start", "anti")
    )
    recomputed = build_hourly_from_minutes(minute_metrics.where(partition_filter)).join(
        hours, "window_start", "semi"
    )
    hourly.replace_dates(
        unchanged.unionByName(recomputed), "window_start", partition_dates
    )
    return hours
