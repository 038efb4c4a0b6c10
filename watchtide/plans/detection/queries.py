"""Anomaly detection queries over an extract."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtide.functions.time import instant
from watchtide.operators import anomalies, freshness, incidents
from watchtide.operators.detection import (
    budget,
    business,
    comparison,
    robust,
    rolling,
    sequential,
)
from watchtide.operators.detection.drill import run_injection_drill
from watchtide.operators.detection.shifts import detect_level_shifts
from watchtide.plans import calendar
from watchtide.schemas import ANOMALY_SCHEMA, GOLD
from watchtide.sources.extract import Extract
from watchtide.sources.lakehouse import Lakehouse
from watchtide.sources.tables import Table
from watchtide.streaming import anomalies as streams
from watchtide.streaming.replay import StreamReplayer


def _run_daily_scoring_stream(
    spark: SparkSession, data_dir: str, start: Callable
) -> Table:
    """Replay daily gold batches into a running stream, restarting it before the last batch."""
    lake = Lakehouse.scratch(spark)
    replayer = StreamReplayer(
        Extract(spark, data_dir).read("gold_metrics"), calendar.daily_delivery_number()
    )
    for days in filter(None, (replayer.deliveries[:-1], replayer.deliveries[-1:])):
        stream = start(
            replayer.inbox,
            lake.anomalies,
            lake.checkpoint("scores"),
            every=StreamReplayer.POLLING,
        )
        replayer.deliver_to_running(stream, *days)
    return lake.anomalies


def anomaly_detection_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream gold one day at a time, scoring each micro-batch against its own statistics."""
    scores = _run_daily_scoring_stream(spark, data_dir, streams.start_anomalies)
    return scores.read(ANOMALY_SCHEMA, missing_ok=True)


def baseline_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a baseline per series, then score later minutes against it as they arrive."""
    lake = Lakehouse.scratch(spark)
    gold = Extract(spark, data_dir).table("gold_metrics")
    baselines = lake.table("baselines")
    is_training = F.col("window_start") < instant(calendar.TRAINING_END)
    baselines.replace(
        anomalies.compute_series_baselines(gold.read(GOLD).where(is_training))
    )
    streams.start_stored_baseline_scoring(
        gold.read_stream(GOLD).where(~is_training),
        baselines,
        lake.anomalies,
        lake.checkpoint("scores"),
    ).awaitTermination()
    return lake.anomalies.read(streams.SCORED_MINUTE_SCHEMA)


def running_baseline_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming minute against a running baseline of all prior data in its series."""
    scores = _run_daily_scoring_stream(
        spark, data_dir, streams.start_running_baseline_scoring
    )
    return scores.read(streams.SCORED_MINUTE_SCHEMA, missing_ok=True)


def anomaly_history_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every minute against its series' full history and write the anomaly table."""
    table = Lakehouse.scratch(spark).anomalies
    table.replace(
        anomalies.score_within_series(Extract(spark, data_dir).read("gold_metrics"))
    )
    return table.read(ANOMALY_SCHEMA)


def anomaly_severity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each anomaly a severity, a symptom and a rank within its day."""
    return anomalies.assign_severity_tiers(
        Extract(spark, data_dir).read("gold_metrics")
    )


def traffic_spike_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes in which traffic spikes or drops relative to the trailing hour."""
    return rolling.detect_traffic_changes(Extract(spark, data_dir).read("gold_metrics"))


def seasonal_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each minute against the same hour on previous days."""
    return rolling.score_seasonal(Extract(spark, data_dir).read("gold_metrics"))


def robust_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers by median absolute deviation (MAD), so large incidents cannot mask them."""
    return robust.detect_mad_outliers(Extract(spark, data_dir).read("gold_metrics"))


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incident-free baselines by iteratively removing outliers until none remain."""
    return robust.compute_clipped_baselines(
        Extract(spark, data_dir).read("gold_metrics")
    )


def ewma_latency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score p95 latency against an EWMA baseline that adapts to gradual drift."""
    return sequential.score_ewma(Extract(spark, data_dir).read("gold_metrics"))


def cusum_latency_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use CUSUM to detect sustained latency increases too small to flag in any single minute."""
    gold_df = Extract(spark, data_dir).read("gold_metrics")
    return sequential.detect_cusum_alarms(gold_df, calendar.CUSUM_BASELINE_END)


def latency_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hour and magnitude of the strongest latency level shift in each series."""
    return detect_level_shifts(Extract(spark, data_dir).read("gold_metrics"))


def series_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages during which a series produced no metrics."""
    return freshness.find_data_gaps(Extract(spark, data_dir).read("gold_metrics"))


def error_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ten-minute windows in which a feature's error rate far exceeds that of the preceding day."""
    return business.score_error_rates(Extract(spark, data_dir).read("silver_events"))


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when errors and slow requests burn a series' 1% error budget fast enough to page on-call."""
    return budget.detect_budget_burns(Extract(spark, data_dir).read("silver_events"))


def payment_value_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect abnormal hourly payment totals per region, including hours with no payments."""
    return business.score_payment_totals(Extract(spark, data_dir).read("silver_events"))


def release_latency_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each app version's latency against the previous version on the same OS."""
    return business.detect_release_regressions(
        Extract(spark, data_dir).read("silver_events")
    )


def release_error_canary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each app version's error rate against concurrently running versions."""
    return business.score_release_canaries(
        Extract(spark, data_dir).read("silver_events")
    )


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the anomaly rule's precision and recall at several thresholds against labelled incidents."""
    read = Extract(spark, data_dir).read
    return incidents.backtest_thresholds(read("gold_metrics"), read("incident_labels"))


def anomaly_injection_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject latency into every 25th event and report detected and missed anomalies per series."""
    return run_injection_drill(Extract(spark, data_dir).read("silver_events"))


def detector_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate six detectors over the same period: precision, plus recall and delay per incident type."""
    read = Extract(spark, data_dir).read
    flags_df = comparison.run_detectors(
        read("gold_metrics"), calendar.CUSUM_BASELINE_END
    )
    return comparison.evaluate_detectors(
        flags_df, read("incident_labels"), calendar.CUSUM_BASELINE_END
    )
