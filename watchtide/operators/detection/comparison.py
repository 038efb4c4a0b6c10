"""Run all detectors on minute metrics and evaluate them against labelled incidents."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.functions.time import MINUTE, elapsed_time, instant
from watchtide.operators import incidents
from watchtide.operators.anomalies import score_within_series
from watchtide.operators.detection import robust, rolling, sequential
from watchtide.operators.primitives.timeline import time_span
from watchtide.schemas import WINDOW_KEY
from watchtide.sources.scratch import materialize


def run_detectors(
    minute_metrics: DataFrame, baseline_until: datetime
) -> dict[str, DataFrame]:
    """Run each detector with its default settings and return the flagged minutes by detector name."""
    return {
        "history": score_within_series(minute_metrics).where("is_anomaly"),
        "trailing": rolling.detect_traffic_changes(minute_metrics),
        "seasonal": rolling.score_seasonal(minute_metrics).where("is_anomaly"),
        "median": robust.detect_mad_outliers(minute_metrics),
        "ewma": sequential.score_ewma(minute_metrics).where("is_regression"),
        "cusum": sequential.detect_cusum_alarms(minute_metrics, baseline_until),
    }


def evaluate_detectors(
    flags: dict[str, DataFrame], labels: DataFrame, since: datetime
) -> DataFrame:
    """Compute recall, mean detection delay and precision per detector and incident kind.

    Only flags and incidents from ``since`` onward are evaluated, so every detector must have its
    baseline by then. Results are split by kind because some detectors monitor only traffic or only
    latency; ``all`` aggregates across kinds. A flag within an incident of any kind is a true
    positive, so precision is the same in all rows of a detector.
    """
    flag_dfs = [
        df.select(F.lit(name).alias("detector"), *WINDOW_KEY)
        for name, df in flags.items()
    ]
    eval_flags = reduce(DataFrame.union, flag_dfs).where(
        F.col("window_start") >= instant(since)
    )
    distinct_flags = materialize(eval_flags.distinct())
    span = time_span(distinct_flags, "window_start")
    flag_counts = (
        incidents.with_incident_flag(distinct_flags, labels, span)
        .groupBy("detector")
        .agg(F.count("*").alias("flags"), F.count_if("is_incident").alias("true_flags"))
    )
    eval_labels = labels.where(
        incidents.is_valid_label() & (F.col("started_at") >= instant(since))
    )
    kinds = F.explode(F.array(F.lit("all"), F.coalesce("kind", F.lit("unknown"))))
    detection_delays = (
        incidents.join_windows_to_labels(distinct_flags, eval_labels, span)
        .groupBy("detector", "incident_id")
        .agg(F.min(elapsed_time("started_at", "window_start", MINUTE)).alias("delay"))
    )
    return (
        eval_labels.select(
            "incident_id", "kind", F.explode(F.lit(list(flags))).alias("detector")
        )
        .join(detection_delays, ["detector", "incident_id"], "left")
        .withColumn("kind", kinds)
        .groupBy("detector", "kind")
        .agg(
            F.count("*").alias("incidents"),
            F.count("delay").alias("incidents_caught"),
            (F.count("delay") / F.count("*")).alias("incident_recall"),
            F.avg("delay").alias("mean_delay_minutes"),
        )
        .join(flag_counts, "detector", "left")
        .fillna(0, ["flags", "true_flags"])
        .withColumn("flag_precision", F.try_divide("true_flags", "flags"))
    )
