"""User behaviour queries over an extract."""

from pyspark.sql import DataFrame, SparkSession

from watchtide.operators.behaviour import conversion, sessions, users
from watchtide.sources.extract import Extract
from watchtide.sources.lakehouse import Lakehouse
from watchtide.streaming.behaviour import (
    CHECKOUT_SCHEMA,
    VISIT_SCHEMA,
    start_abandoned_checkouts,
    start_visits,
)


def session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each session's duration, entry and exit points, errors, latency and payment status."""
    return sessions.summarise_sessions(Extract(spark, data_dir).read("silver_events"))


def session_path_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each session by the surprisal of its transitions between features."""
    return sessions.score_path_surprisal(Extract(spark, data_dir).read("silver_events"))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions at the view, checkout and payment stages per day, region and OS."""
    return conversion.compute_funnel(Extract(spark, data_dir).read("silver_events"))


def conversion_drop_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours with an unusually low checkout-to-payment conversion rate in a region."""
    return conversion.detect_conversion_drops(
        Extract(spark, data_dir).read("silver_events")
    )


def latency_conversion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payment conversion rate by pre-checkout latency."""
    return conversion.compute_conversion_by_latency(
        Extract(spark, data_dir).read("silver_events")
    )


def abnormal_user_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect users with abnormal peak events per minute, such as bots and clients in retry loops."""
    return users.detect_user_bursts(Extract(spark, data_dir).read("silver_events"))


def heavy_hitter_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who generate at least 5% of an hour's traffic."""
    return users.find_heavy_hitters(Extract(spark, data_dir).read("silver_events"))


def user_activity_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's event stream into visits with a 30-minute inactivity gap."""
    lake = Lakehouse.scratch(spark)
    silver = Extract(spark, data_dir).table("silver_events")
    visits = lake.table("visits")
    start_visits(silver, visits, lake.checkpoint("visits")).awaitTermination()
    return visits.read(VISIT_SCHEMA)


def abandoned_checkout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream checkouts that are not followed by a payment within 30 minutes."""
    lake = Lakehouse.scratch(spark)
    silver = Extract(spark, data_dir).table("silver_events")
    abandoned = lake.table("abandoned")
    start_abandoned_checkouts(
        silver, abandoned, lake.checkpoint("abandoned")
    ).awaitTermination()
    return abandoned.read(CHECKOUT_SCHEMA, missing_ok=True)
