"""Streaming alert escalation that processes each scored window once."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchtide.defaults import ESCALATION_THRESHOLD
from watchtide.operators.alerts import build_escalation_alerts
from watchtide.operators.primitives.joins import global_aggregate
from watchtide.schemas import ALERT_SCHEMA, ANOMALY_SCHEMA
from watchtide.sources.tables import Table
from watchtide.streaming.runtime import start_foreach_batch_stream


def start_escalation_stream(
    anomalies: Table,
    alerts: Table,
    checkpoint: str,
    threshold: float = ESCALATION_THRESHOLD,
    run_time: datetime | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append alerts for severe anomalies as they arrive, timestamped with ``run_time`` or the current time.

    Unlike the scheduled job, this never rereads old anomalies. Windows already escalated in the
    alerts table are skipped, which also makes batch retries idempotent.
    """

    def escalate_batch(scored_df: DataFrame, batch_id: int) -> None:
        min_window_start = global_aggregate(scored_df, F.min("window_start"))
        existing_alerts_df = alerts.read(ALERT_SCHEMA, missing_ok=True).where(
            F.col("window_start") >= min_window_start
        )
        alert_time = run_time or datetime.now(timezone.utc)
        alerts.append(
            build_escalation_alerts(
                scored_df, existing_alerts_df, alert_time, threshold
            ),
            "window_start",
        )

    return start_foreach_batch_stream(
        anomalies.read_stream(ANOMALY_SCHEMA), escalate_batch, checkpoint, every
    )
