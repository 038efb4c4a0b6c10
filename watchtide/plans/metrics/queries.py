"""Queries that build and maintain the metric tables over an extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtide.functions.time import HOUR, MINUTE, floor_timestamp, instant
from watchtide.jobs.backfill import (
    backfill,
    parse_time_range,
    process_backfill_requests,
)
from watchtide.jobs.chain import run_streams
from watchtide.jobs.gold import repair_gold
from watchtide.jobs.hourly import (
    MERGED_HOURLY_SCHEMA,
    merge_hourly_metrics,
    rebuild_hourly,
)
from watchtide.jobs.repair import recovered_events, repair_chain
from watchtide.operators import metrics, sketches
from watchtide.operators.backfill import find_unfulfilled_requests
from watchtide.operators.primitives.joins import join_null_safe
from watchtide.plans import calendar
from watchtide.schemas import (
    ALERT_SCHEMA,
    EVENT_SCHEMA,
    GOLD,
    HOURLY,
    SERIES_KEY,
    WINDOW_KEY,
)
from watchtide.sources.extract import Extract
from watchtide.sources.lakehouse import Lakehouse
from watchtide.sources.scratch import materialize
from watchtide.sources.topics import FileTopic
from watchtide.streaming.gold import (
    ERROR_RATE_SCHEMA,
    GOLD_INPUT_FIELDS,
    start_error_rates,
    start_gold,
)
from watchtide.streaming.replay import StreamReplayer, StreamRunLog, delivery_number
from watchtide.streaming.status import (
    LIVE_STATUS_SCHEMA,
    STATUS_INPUT_FIELDS,
    start_live_status,
)


def gold_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver into finalized one-minute windows of event count, mean and p95 latency per series."""
    lake = Lakehouse.scratch(spark)
    silver = Extract(spark, data_dir).table("silver_events")
    start_gold(silver, lake.gold, lake.checkpoint("gold")).awaitTermination()
    return lake.gold.read(GOLD)


def gold_metrics_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all one-minute windows, including open ones, in a single batch with an exact p95."""
    return metrics.compute_window_metrics(
        Extract(spark, data_dir).read("silver_events")
    )


def gold_restart_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate three batches with restarts in between. Finalized windows are never updated."""
    lake = Lakehouse.scratch(spark)
    events_df = Extract(spark, data_dir).read("silver_events")
    run_log = StreamRunLog(lake.gold, GOLD)
    StreamReplayer(
        events_df, calendar.event_delivery_number(), GOLD_INPUT_FIELDS
    ).run_with_restarts(
        lambda silver: start_gold(silver, lake.gold, lake.checkpoint("gold")),
        run_log.note,
    )
    return run_log.rows("closed_by").drop("p95_latency_ms")


def gold_late_repair_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late events into stored minute metrics, recomputing only the affected windows."""
    gold = Lakehouse.scratch(spark).gold
    silver = Extract(spark, data_dir).table("silver_events")
    events_df = silver.read(EVENT_SCHEMA)
    is_late = metrics.is_late_arrival()
    gold.replace(
        metrics.compute_window_metrics(events_df.where(~is_late)),
        dated_by="window_start",
    )
    return repair_gold(events_df.where(is_late), silver, gold)


def live_tables_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream two batches through to gold, recovering dropped events into the live tables after each."""
    lake = Lakehouse.scratch(spark)
    records_df = Extract(spark, data_dir).read("topic_records")
    replayer = StreamReplayer(
        records_df,
        delivery_number(F.col("broker_time"), calendar.DELIVERY_CUTOFFS[-1:]),
    )
    for batch_number in (1, 2):
        replayer.deliver(batch_number)
        run_streams(FileTopic(replayer.inbox), lake, up_to="gold")
        repair_chain(lake)
    recovered_counts_df = (
        metrics.assign_windows(recovered_events(lake), MINUTE)
        .groupBy(*WINDOW_KEY)
        .count()
    )
    windows_df = join_null_safe(
        lake.gold.read(GOLD), recovered_counts_df, WINDOW_KEY, "left"
    )
    return windows_df.select(
        *GOLD.names, F.zeroifnull("count").alias("recovered_events")
    ).drop("window_end")


def sliding_error_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each feature's error rate and slow requests over five-minute windows sliding every minute."""
    lake = Lakehouse.scratch(spark)
    silver = Extract(spark, data_dir).table("silver_events")
    error_rates = lake.table("error_rates")
    start_error_rates(
        silver, error_rates, lake.checkpoint("error_rates")
    ).awaitTermination()
    return error_rates.read(ERROR_RATE_SCHEMA)


def live_status_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest minute of metrics per feature, region and OS across three batches."""
    lake = Lakehouse.scratch(spark)
    events_df = Extract(spark, data_dir).read("silver_events")
    status = lake.table("status")
    StreamReplayer(
        events_df, calendar.event_delivery_number(), STATUS_INPUT_FIELDS
    ).run_with_restarts(
        lambda silver: start_live_status(silver, status, lake.checkpoint("status"))
    )
    return status.read(LIVE_STATUS_SCHEMA, missing_ok=True)


def hourly_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the hourly table of event count and mean latency per series."""
    hourly = Lakehouse.scratch(spark).hourly
    rebuild_hourly(Extract(spark, data_dir).table("silver_events"), hourly)
    return hourly.read(HOURLY)


def hourly_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly table by upserting three batches, including late events for earlier hours."""
    hourly = Lakehouse.scratch(spark).hourly
    events_df = Extract(spark, data_dir).read("silver_events")
    updates_df = materialize(
        metrics.compute_hourly_metrics(
            events_df, calendar.event_delivery_number().alias("delivery")
        )
    )
    for batch_number in range(1, len(calendar.DELIVERY_CUTOFFS) + 2):
        merge_hourly_metrics(
            updates_df.where(F.col("delivery") == batch_number), batch_number, hourly
        )
    return hourly.read(MERGED_HOURLY_SCHEMA).select(
        *HOURLY.names,
        F.array_min("deliveries").alias("first_delivery"),
        F.array_max("deliveries").alias("last_delivery"),
    )


def hourly_unweighted_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up minute metrics into an hourly count of minutes and an unweighted mean of their means."""
    return metrics.build_hourly_from_minutes(
        Extract(spark, data_dir).read("gold_metrics"), weighted=False
    )


def _create_lakehouse_with_hourly_table(extract: Extract) -> Lakehouse:
    hourly_df = extract.read("hourly_store")
    lake = Lakehouse.scratch(hourly_df.sparkSession)
    lake.hourly.replace(hourly_df, dated_by="window_start")
    return lake


def backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute one day of the hourly table from minute metrics and replay its anomalies."""
    extract = Extract(spark, data_dir)
    lake = _create_lakehouse_with_hourly_table(extract)
    gold = extract.table("gold_metrics")
    backfill(
        gold, lake.hourly, lake.alerts, *calendar.BACKFILL_RANGE, calendar.RUN_TIME
    )

    alert_counts_df = (
        lake.alerts.read(ALERT_SCHEMA, missing_ok=True)
        .groupBy(
            floor_timestamp("window_start", HOUR).alias("window_start"), *SERIES_KEY
        )
        .count()
    )
    in_range = F.col("window_start").between(
        *map(instant, parse_time_range(*calendar.BACKFILL_RANGE))
    )
    hourly_df = lake.hourly.read(HOURLY).join(alert_counts_df, list(WINDOW_KEY), "left")
    return hourly_df.select(
        *HOURLY.names,
        in_range.alias("recomputed"),
        F.coalesce("count", F.lit(0)).alias("replayed_alerts"),
    )


def backfill_request_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a queue of backfill requests, recomputing each affected hour once."""
    extract = Extract(spark, data_dir)
    lake = _create_lakehouse_with_hourly_table(extract)
    requests = extract.table("backfill_requests")
    gold = extract.table("gold_metrics")
    affected_hours_df = process_backfill_requests(
        requests, gold, lake.hourly, lake.table("rejected_requests")
    )
    return lake.hourly.read(HOURLY).join(affected_hours_df, "window_start")


def backfill_rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backfill requests that are invalid or match no minute metrics, with the rejection reason."""
    read = Extract(spark, data_dir).read
    return find_unfulfilled_requests(read("backfill_requests"), read("gold_metrics"))


def dimension_cube_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily cube of events, users, errors and latency over feature, region and OS."""
    return metrics.build_daily_cube(Extract(spark, data_dir).read("silver_events"))


def _write_and_read_back(sketches_df: DataFrame) -> DataFrame:
    table = Lakehouse.scratch(sketches_df.sparkSession).table("sketches")
    table.replace(sketches_df)
    return table.read(sketches_df.schema)


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly, daily and overall latency percentiles by merging stored hourly sketches."""
    events_df = Extract(spark, data_dir).read("silver_events")
    return sketches.estimate_latency_percentiles(
        _write_and_read_back(sketches.build_hourly_latency_sketches(events_df))
    )


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly distinct users per region from stored daily sketches."""
    events_df = Extract(spark, data_dir).read("silver_events")
    return sketches.estimate_active_users(
        _write_and_read_back(sketches.build_daily_user_sketches(events_df))
    )
