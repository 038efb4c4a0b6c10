"""Queries that audit the table health and data quality of an extract."""

from pyspark.sql import DataFrame, SparkSession

from watchtide.jobs.health import compute_layer_freshness
from watchtide.operators import freshness
from watchtide.operators.audits import (
    events,
    hourly,
    lateness,
    payloads,
    spelling,
    topic,
)
from watchtide.plans import calendar
from watchtide.sources.extract import Extract

_LAYER_TABLES = {
    "BRONZE": "bronze_events",
    "SILVER": "silver_events",
    "GOLD": "gold_metrics",
}


def freshness_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the bronze, silver and gold tables are empty, stale or healthy."""
    extract = Extract(spark, data_dir)
    tables_by_layer = {
        layer: extract.table(table_name) for layer, table_name in _LAYER_TABLES.items()
    }
    return compute_layer_freshness(tables_by_layer, calendar.CHECK_TIME)


def freshness_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the five-minute freshness check for each region over the full week."""
    silver_events = Extract(spark, data_dir).read("silver_events")
    return freshness.build_freshness_timeline(
        silver_events, calendar.FIRST_CHECK_TIME, calendar.LAST_CHECK_TIME
    )


def hourly_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the hourly table with the minute metrics to find hours that need a backfill."""
    read_table = Extract(spark, data_dir).read
    return hourly.reconcile_hourly(
        read_table("gold_metrics"), read_table("hourly_store")
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payload fields that are missing from the event schema or have a different type."""
    return payloads.detect_schema_drift(Extract(spark, data_dir).read("topic_records"))


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, out-of-order timestamps and the most frequent key per topic partition."""
    return topic.audit_partitions(Extract(spark, data_dir).read("topic_records"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts for every message: rejected, repeated, in an open window or counted in gold."""
    return topic.reconcile_layers(Extract(spark, data_dir).read("topic_records"))


def bronze_quality_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each data quality rule fails per os and app version."""
    return events.audit_quality_by_version(
        Extract(spark, data_dir).read("bronze_events")
    )


def bronze_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and longest value of every event field."""
    return events.profile_fields(Extract(spark, data_dir).read("bronze_events"))


def duplicate_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish harmless retries from id collisions between different events."""
    return events.audit_duplicates(Extract(spark, data_dir).read("bronze_events"))


def dimension_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension values that differ from a more common one only in case, whitespace or Unicode form."""
    return spelling.find_spelling_variants(
        Extract(spark, data_dir).read("silver_events")
    )


def client_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client versions whose clocks run ahead and advance the watermark past other events."""
    return lateness.detect_clock_skew(Extract(spark, data_dir).read("silver_events"))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event arrival delays per day and os."""
    return lateness.profile_arrival_delays(
        Extract(spark, data_dir).read("silver_events")
    )


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many late events the minute metrics would drop under each of seven watermark delays."""
    return lateness.estimate_late_data_loss(
        Extract(spark, data_dir).read("silver_events")
    )
