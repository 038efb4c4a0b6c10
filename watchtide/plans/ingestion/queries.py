"""Ingestion and cleaning queries over an extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtide.functions.events import FLAT_EVENT_COLUMNS
from watchtide.jobs import silver as silver_jobs
from watchtide.operators.quality import deduplicate_by_first_arrival
from watchtide.plans import calendar
from watchtide.schemas import (
    BRONZE,
    BINARY,
    EVENT_SCHEMA,
    QUARANTINE_SCHEMA,
    RECORD_ID_COLUMNS,
    STRING,
    build_schema,
)
from watchtide.sources.extract import Extract
from watchtide.sources.lakehouse import Lakehouse
from watchtide.sources.topics import EARLIEST, LATEST, FileTopic
from watchtide.streaming.bronze import start_bronze, start_quarantine
from watchtide.streaming.replay import StreamReplayer, StreamRunLog, delivery_number
from watchtide.streaming.silver import start_silver


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every raw message into the typed bronze table."""
    lake = Lakehouse.scratch(spark)
    topic = Extract(spark, data_dir).topic()
    start_bronze(
        topic, lake.bronze, lake.checkpoint("bronze"), EARLIEST
    ).awaitTermination()
    return lake.bronze.read(EVENT_SCHEMA).select(*FLAT_EVENT_COLUMNS)


def bronze_restart_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start ingestion at the latest offsets, stop it, and resume from the checkpoint without data loss."""
    lake = Lakehouse.scratch(spark)
    records_df = Extract(spark, data_dir).read("topic_records")
    replayer = StreamReplayer(
        records_df,
        delivery_number(F.col("broker_time"), calendar.INGESTION_EVENT_TIMES),
    )
    topic = FileTopic(replayer.inbox)
    run_log = StreamRunLog(lake.bronze, BRONZE)

    for run, (backlog_batch, live_batch) in enumerate([(1, 2), (3, 4)], start=1):
        replayer.deliver(backlog_batch)
        stream = start_bronze(
            topic,
            lake.bronze,
            lake.checkpoint("bronze"),
            LATEST,
            StreamReplayer.POLLING,
        )
        replayer.deliver_to_running(stream, live_batch)
        run_log.note(run)
    return run_log.rows("run").select(
        *RECORD_ID_COLUMNS, "run", "event_id", "event_time", "metrics.latency_ms"
    )


def _ingest_with_quarantine(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = Lakehouse.scratch(spark)
    topic = Extract(spark, data_dir).topic()
    accepted = lake.table("accepted")
    start_quarantine(
        topic, accepted, lake.quarantine, lake.checkpoint("split")
    ).awaitTermination()
    return lake


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that fail decoding or validation, recording the reason for each."""
    quarantined_df = _ingest_with_quarantine(spark, data_dir).quarantine.read(
        QUARANTINE_SCHEMA, missing_ok=True
    )
    value_bytes = F.length("record_value").alias("value_bytes")
    return quarantined_df.select(
        *RECORD_ID_COLUMNS, "broker_time", "reason", "event_id", value_bytes
    )


def quarantine_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined events into silver if their only defect is the JSON type of the latency."""
    lake = _ingest_with_quarantine(spark, data_dir)
    accepted_df = lake.table("accepted").read(BRONZE, missing_ok=True)
    lake.silver.replace(deduplicate_by_first_arrival(accepted_df).select(BRONZE.names))
    return silver_jobs.reprocess_quarantine(lake.quarantine, lake.silver).select(
        "event_id",
        "event_time",
        "product.feature",
        "geo.region",
        "metrics.latency_ms",
        *RECORD_ID_COLUMNS
    )


def silver_clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into silver, applying the data quality rules and deduplicating by event ID."""
    lake = Lakehouse.scratch(spark)
    bronze = Extract(spark, data_dir).table("bronze_events")
    start_silver(bronze, lake.silver, lake.checkpoint("silver")).awaitTermination()
    return lake.silver.read(EVENT_SCHEMA).select(*FLAT_EVENT_COLUMNS)


def _replay_into_silver(
    spark: SparkSession, data_dir: str, forget_ids: bool
) -> DataFrame:
    lake = Lakehouse.scratch(spark)
    checkpoint = lake.checkpoint("silver")
    run_log = StreamRunLog(lake.silver, EVENT_SCHEMA)
    replayer = StreamReplayer(
        Extract(spark, data_dir).read("bronze_events"), calendar.event_delivery_number()
    )
    replayer.run_with_restarts(
        lambda bronze: start_silver(
            bronze, lake.silver, checkpoint, forget_ids=forget_ids
        ),
        run_log.note,
    )
    return run_log.rows("delivery").select(
        "event_id", "delivery", "event_time", "metrics.latency_ms"
    )


def silver_restart_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean three batches with restarts in between, preserving deduplication state and the watermark."""
    return _replay_into_silver(spark, data_dir, forget_ids=False)


def silver_dedup_bounded_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean three batches with deduplication state bounded by the watermark."""
    return _replay_into_silver(spark, data_dir, forget_ids=True)


def silver_rebuild_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from the retained messages in one batch, keeping the first arrival per event ID."""
    silver = Lakehouse.scratch(spark).silver
    silver_jobs.rebuild_silver(Extract(spark, data_dir).topic(), silver)
    return silver.read(silver_jobs.REBUILT_SILVER_SCHEMA).select(
        *FLAT_EVENT_COLUMNS, *RECORD_ID_COLUMNS, "copies"
    )


def silver_compaction_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact silver into one partition per event date and return a summary of each partition."""
    silver = Extract(spark, data_dir).table("silver_events")
    return silver_jobs.compact_silver(silver, Lakehouse.scratch(spark).silver)


def event_republish_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize stored events as keyed JSON messages and publish them to a topic that ingestion can read."""
    outbox = Lakehouse.scratch(spark).table("outbox")
    silver_jobs.republish(
        Extract(spark, data_dir).table("silver_events"), FileTopic(outbox)
    )
    return outbox.read(
        build_schema(event_id=STRING, record_key=BINARY, record_value=BINARY)
    )
