"""Jobs that write the alerts table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.defaults import ESCALATION_THRESHOLD
from watchtide.functions.time import instant
from watchtide.operators.alerts import (
    compute_alert_changes,
    alerted_windows,
    build_escalation_alerts,
    build_replay_alerts,
    classify_revisions,
)
from watchtide.operators.anomalies import score_within_series
from watchtide.operators.metrics import compute_window_metrics
from watchtide.schemas import (
    ALERT_SCHEMA,
    ALERT_LOG_SCHEMA,
    ANOMALY_SCHEMA,
    REVISED_ALERT_SCHEMA,
)
from watchtide.sources.scratch import Workspace, materialize
from watchtide.sources.tables import WINDOW_ROW_KEY, Table


def escalate(
    anomalies: Table,
    alerts: Table,
    run_time: datetime,
    threshold: float = ESCALATION_THRESHOLD,
    since: datetime | None = None,
) -> None:
    """Append alerts for severe anomalies that have not been escalated yet.

    Frequently scheduled runs should pass ``since`` to skip older windows in both tables.
    """
    is_recent = F.col("window_start") >= instant(since) if since else F.lit(True)
    scored = anomalies.read(ANOMALY_SCHEMA).where(is_recent)
    existing_alerts = alerts.read(ALERT_SCHEMA, missing_ok=True).where(is_recent)
    alerts.append(
        build_escalation_alerts(scored, existing_alerts, run_time, threshold),
        "window_start",
    )


def replay_alerts(
    anomalies: DataFrame,
    alerts: Table,
    start: datetime,
    end: datetime,
    run_time: datetime,
) -> None:
    """Append replay alerts for anomalies whose window starts between ``start`` and ``end`` inclusive."""
    in_range = F.col("window_start").between(instant(start), instant(end))
    existing_alerts = alerts.read(ALERT_SCHEMA, missing_ok=True).where(in_range)
    alerts.append(
        build_replay_alerts(anomalies.where(in_range), existing_alerts, run_time),
        "window_start",
    )


def revise_alerts(
    events: DataFrame,
    anomalies: Table,
    alerts: Table,
    run_time: datetime,
    threshold: float = ESCALATION_THRESHOLD,
) -> DataFrame:
    """Rescore all ``events``, including late ones, and update the anomaly and alerts tables.

    A late event shifts the baseline of its entire series, so every window is rescored. Retractions
    are appended; no alerts are deleted. Alerts are written first, so the job is safe to rerun after
    a failure. Returns the result of :func:`classify_revisions` against the previous anomaly table.
    """
    previous = anomalies.read(ANOMALY_SCHEMA, missing_ok=True)
    with Workspace() as workspace:
        revised = workspace.keep(
            score_within_series(workspace.keep(compute_window_metrics(events)))
        )
        revisions = materialize(classify_revisions(previous, revised, threshold))
        existing_alerts = alerts.read(REVISED_ALERT_SCHEMA, missing_ok=True)
        alerts.append(
            compute_alert_changes(revised, existing_alerts, run_time, threshold),
            "window_start",
        )
        if anomalies.is_streamed():
            anomalies.correct(WINDOW_ROW_KEY, revised, previous)
        elif (
            previous.count() != revised.count()
            or not revised.exceptAll(previous).isEmpty()
        ):
            anomalies.replace(revised)
    return revisions


def collapse_alerts(alerts: Table, target: Table) -> DataFrame:
    """Overwrite ``target`` with one row per alerted window and return the result."""
    windows = alerted_windows(alerts.read(ALERT_LOG_SCHEMA))
    target.replace(windows)
    return target.read(windows.schema)
