"""Queries that generate and summarise alerts from an extract."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtide.functions.time import MILLISECOND, SECOND
from watchtide.jobs.alerts import (
    collapse_alerts,
    escalate,
    replay_alerts,
    revise_alerts,
)
from watchtide.jobs.backfill import parse_time_range
from watchtide.jobs.chain import TriggerIntervals, StreamConfig, RunningChain, run_chain
from watchtide.operators import alerts, incidents
from watchtide.operators.anomalies import SCORES, score_within_day
from watchtide.operators.metrics import is_late_arrival
from watchtide.plans import calendar
from watchtide.schemas import (
    ALERT_SCHEMA,
    ALERT_TIMESTAMPS_SCHEMA,
    ANOMALY_SCHEMA,
    GOLD,
    WINDOW_SCHEMA,
    WINDOW_KEY,
)
from watchtide.sources.extract import Extract
from watchtide.sources.lakehouse import Lakehouse
from watchtide.sources.topics import FileTopic
from watchtide.streaming.anomalies import BATCH_BASELINE
from watchtide.streaming.replay import StreamReplayer, StreamRunLog, delivery_number

# Trigger intervals are scaled down for replay: one second represents one minute.
_REPLAY_INTERVALS = TriggerIntervals(
    100 * MILLISECOND, 10 * SECOND, 60 * SECOND, 5 * SECOND
)


def _read_scored_alerts(lake: Lakehouse) -> DataFrame:
    """Read the alerts written by this run, excluding unscored rows copied from the extract's alert log."""
    scored_alerts = lake.alerts.read(ALERT_SCHEMA, missing_ok=True).where(
        F.col("is_anomaly")
    )
    return scored_alerts.select(*GOLD.names, *SCORES, "escalated_at")


def topic_to_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from raw messages to escalated alerts."""
    lake = Lakehouse.scratch(spark)
    run_chain(Extract(spark, data_dir).topic(), lake, calendar.RUN_TIME)
    return _read_scored_alerts(lake)


def continuous_chain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline and its scheduled jobs continuously over three input batches."""
    lake = Lakehouse.scratch(spark)
    records = Extract(spark, data_dir).read("topic_records")
    replayer = StreamReplayer(
        records, delivery_number(F.col("broker_time"), calendar.DELIVERY_CUTOFFS)
    )
    config = StreamConfig(forget_ids=False, scope=BATCH_BASELINE)
    run_log = StreamRunLog(lake.anomalies, ANOMALY_SCHEMA)
    topic = FileTopic(replayer.inbox)
    with RunningChain(
        topic, lake, config, _REPLAY_INTERVALS, lambda: calendar.RUN_TIME
    ) as pipeline:
        for batch_number in replayer.deliveries:
            replayer.deliver(batch_number)
            pipeline.catch_up()
            run_log.note(batch_number)
        for job_name in ("escalation", "hourly"):
            pipeline.run_now(job_name)

    escalated = alerts.escalated_windows(
        lake.alerts.read(ALERT_SCHEMA, missing_ok=True)
    )
    scored = run_log.rows("closed_by").join(escalated, list(WINDOW_KEY), "left")
    output_columns = "closed_by", "events_count", "p95_latency_ms", *SCORES
    return scored.select(
        *WINDOW_KEY,
        *output_columns,
        F.isnotnull("first_escalated_at").alias("escalated")
    )


def alert_escalation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escalate severe anomalies that are not already escalated in the alerts table."""
    extract = Extract(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    lake.anomalies.replace(score_within_day(extract.read("gold_metrics")))
    lake.alerts.replace(extract.read("alert_log"))
    escalate(lake.anomalies, lake.alerts, calendar.RUN_TIME)
    return _read_scored_alerts(lake)


def alert_replay_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay one day's anomalies into the alerts table and return both existing and new rows."""
    extract = Extract(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    start, end = parse_time_range(*calendar.BACKFILL_RANGE)
    minute_metrics = extract.table("gold_metrics").read_dates(
        GOLD, "window_start", start.date(), end.date()
    )
    lake.alerts.replace(extract.read("alert_log"))
    replay_alerts(
        score_within_day(minute_metrics), lake.alerts, start, end, calendar.RUN_TIME
    )
    return lake.alerts.read(ALERT_SCHEMA).select(
        *WINDOW_SCHEMA.names,
        *SCORES,
        *ALERT_TIMESTAMPS_SCHEMA.names,
        alerts.alert_source().alias("alert_source")
    )


def overlapping_alert_writers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an escalation and a replay concurrently against the same alerts table."""
    extract = Extract(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    lake.anomalies.replace(score_within_day(extract.read("gold_metrics")))
    lake.alerts.replace(extract.read("alert_log"))
    scored = lake.anomalies.read(ANOMALY_SCHEMA)
    replay_range = parse_time_range(*calendar.BACKFILL_RANGE)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(escalate, lake.anomalies, lake.alerts, calendar.RUN_TIME),
            pool.submit(
                replay_alerts, scored, lake.alerts, *replay_range, calendar.RUN_TIME
            ),
        ]
    for future in futures:
        future.result()
    return lake.alerts.read(ALERT_SCHEMA).select(
        *WINDOW_SCHEMA.names, *SCORES, *ALERT_TIMESTAMPS_SCHEMA.names
    )


def late_data_alert_revision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on on-time events, then reprocess with late events to confirm, retract or raise alerts."""
    lake = Lakehouse.scratch(spark)
    events = Extract(spark, data_dir).read("silver_events")
    revise_alerts(
        events.where(~is_late_arrival()),
        lake.anomalies,
        lake.alerts,
        calendar.CHECK_TIME,
    )
    return revise_alerts(events, lake.anomalies, lake.alerts, calendar.RUN_TIME)


def alert_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the alert log to one row per alerted window."""
    alert_log = Extract(spark, data_dir).table("alert_log")
    return collapse_alerts(alert_log, Lakehouse.scratch(spark).alerts)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group closely spaced alerts into episodes so that each problem is reported once."""
    return alerts.episodes(Extract(spark, data_dir).read("alert_log"))


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle notifications to one per series per 30 minutes, reporting the alerts each suppresses."""
    return alerts.throttle_notifications(Extract(spark, data_dir).read("alert_log"))


def incident_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each labelled incident was escalated, and its detection delay."""
    read_table = Extract(spark, data_dir).read
    return incidents.compute_detection_delays(
        read_table("incident_labels"), read_table("alert_log")
    )


def alert_precision_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision and false alarms (escalations outside any labelled incident) per series."""
    read_table = Extract(spark, data_dir).read
    return incidents.alert_precision(
        read_table("incident_labels"), read_table("alert_log")
    )
