"""Anomaly diagnosis queries over an extract."""

from pyspark.sql import DataFrame, SparkSession

from watchtide.operators.diagnosis import attribution, evidence, failures
from watchtide.operators.diagnosis.correlation import compute_latency_correlations
from watchtide.operators.diagnosis.failure_domains import find_failure_domains
from watchtide.operators.diagnosis.report import build_incident_reports
from watchtide.operators.diagnosis.scope import classify_anomaly_scopes
from watchtide.operators.diagnosis.segments import find_slow_segments
from watchtide.sources.extract import Extract


def root_cause_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each hourly traffic anomaly to regions, features and operating systems."""
    return attribution.attribute_traffic_anomalies(
        Extract(spark, data_dir).read("silver_events")
    )


def root_cause_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each slow hour's excess latency into per-segment slowdowns and traffic mix shifts."""
    return attribution.attribute_excess_latency(
        Extract(spark, data_dir).read("silver_events")
    )


def root_cause_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features, regions, operating systems and versions by hourly excess errors."""
    return failures.rank_error_causes(Extract(spark, data_dir).read("silver_events"))


def root_cause_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features, regions, operating systems and versions by hourly excess abandoned checkouts."""
    return failures.rank_abandoned_checkout_causes(
        Extract(spark, data_dir).read("silver_events")
    )


def root_cause_segment_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the simplest segments with a high concentration of slow requests in each hour."""
    return find_slow_segments(Extract(spark, data_dir).read("silver_events"))


def dimension_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dimension's day-over-day distribution drift and the value that shifted most."""
    return attribution.compute_distribution_drift(
        Extract(spark, data_dir).read("silver_events")
    )


def anomaly_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each anomaly as isolated to its series or shared across its region, feature or both."""
    return classify_anomaly_scopes(Extract(spark, data_dir).read("gold_metrics"))


def anomaly_exemplar_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three slowest events for each latency anomaly."""
    return evidence.get_exemplar_events(Extract(spark, data_dir).read("silver_events"))


def anomaly_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events, users and sessions affected by each latency episode."""
    return evidence.compute_blast_radius(Extract(spark, data_dir).read("silver_events"))


def incident_explanation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a human-readable report per incident with symptoms, severity, cause and example events."""
    return build_incident_reports(Extract(spark, data_dir).read("silver_events"))


def series_latency_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find features with correlated latency within a region, which suggests a shared cause."""
    return compute_latency_correlations(Extract(spark, data_dir).read("gold_metrics"))


def failure_domain_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group series that are linked, directly or transitively, by anomalies in the same minutes."""
    return find_failure_domains(Extract(spark, data_dir).read("gold_metrics"))
