"""Queries that train a model on an extract and return its predictions or parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtide.functions.time import HOUR, instant
from watchtide.models import clusters, forecast, rules
from watchtide.models.incidents import IncidentModel
from watchtide.models.latency import fit_latency_multipliers
from watchtide.operators.incidents import with_incident_flag
from watchtide.operators.primitives.timeline import time_span
from watchtide.plans.calendar import TRAINING_END
from watchtide.schemas import WINDOW_KEY
from watchtide.sources.extract import Extract
from watchtide.sources.lakehouse import Lakehouse
from watchtide.sources.scratch import create_scratch_dir


def _is_training_period() -> Column:
    return F.col("window_start") < instant(TRAINING_END)


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a daily traffic profile per series, then forecast the days after the training period."""
    gold_df = (
        Extract(spark, data_dir)
        .read("gold_metrics")
        .select(*WINDOW_KEY, "events_count")
    )
    profiles_table = Lakehouse.scratch(spark).table("traffic_profiles")
    profiles_table.replace(
        forecast.fit_traffic_profiles(gold_df.where(_is_training_period()))
    )
    profiles_df = profiles_table.read(forecast.TRAFFIC_PROFILE_SCHEMA)
    return forecast.predict_traffic(gold_df.where(~_is_training_period()), profiles_df)


def _train_incident_model(extract: Extract) -> IncidentModel:
    training_df = extract.read("gold_metrics").where(_is_training_period())
    model_dir = create_scratch_dir(training_df.sparkSession)
    return IncidentModel.train(training_df, extract.read("incident_labels"), model_dir)


def incident_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the incident probability for each minute after the training period."""
    extract = Extract(spark, data_dir)
    gold_df = extract.read("gold_metrics").where(
        F.col("window_start") >= instant(TRAINING_END - HOUR)
    )
    predictions_df = (
        _train_incident_model(extract).predict(gold_df).where(~_is_training_period())
    )
    labels_df = extract.read("incident_labels")
    span = time_span(gold_df, "window_start")
    return with_incident_flag(predictions_df, labels_df, span).select(
        *WINDOW_KEY, "is_incident", "probability"
    )


def incident_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident classifier's feature weights."""
    return _train_incident_model(Extract(spark, data_dir)).weights


def latency_driver_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the latency multiplier of each feature, region, OS and version, controlling for the others."""
    return fit_latency_multipliers(Extract(spark, data_dir).read("silver_events"))


def slow_request_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit up to 16 human-readable decision rules that separate slow requests from normal ones."""
    return rules.fit_slow_request_rules(Extract(spark, data_dir).read("silver_events"))


def user_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's behaviour cluster and distance from its centroid."""
    clustered_df = clusters.cluster_users(
        Extract(spark, data_dir).read("silver_events")
    )
    return clustered_df.drop(*clusters.PROFILE_EVENT_TYPES)


def user_cluster_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and centroid of each behaviour cluster."""
    clustered_df = clusters.cluster_users(
        Extract(spark, data_dir).read("silver_events")
    )
    return clusters.summarise_clusters(clustered_df)
