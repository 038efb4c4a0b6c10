"""Precomputed sketches for querying longer periods without rescanning events.

Percentiles and distinct counts are not additive, but their sketches can be merged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.functions.statistics import sum_if
from watchtide.functions.time import DAY, HOUR, floor_timestamp, utc_date

# A KLL sketch of this size has a rank error of about 0.07% and retains at most about 12,000 values.
_KLL_K = 4000

# 2**14 HyperLogLog registers give a standard error of 0.8% in 16 KB.
_HLL_LG_CONFIG_K = 14


def build_hourly_latency_sketches(events: DataFrame) -> DataFrame:
    """Compute the exact event count and a KLL latency sketch per hour and feature."""
    return events.groupBy(
        floor_timestamp("event_time", HOUR).alias("hour"), "product.feature"
    ).agg(
        F.count("*").alias("events"),
        F.kll_sketch_agg_bigint("metrics.latency_ms", _KLL_K).alias("sketch"),
    )


def estimate_latency_percentiles(sketches: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 latency per feature at hourly, daily and all-time grain."""
    period_start_by_grain = F.create_map(
        *(F.lit("hour"), F.col("hour")),
        *(F.lit("day"), floor_timestamp("hour", DAY)),
        *(F.lit("all"), F.lit(None)),
    )
    percentile_columns = {
        f"p{p}_ms": F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100)).cast(
            "double"
        )
        for p in (50, 95, 99)
    }
    return (
        sketches.select(
            F.explode(period_start_by_grain).alias("grain", "period_start"), "*"
        )
        .groupBy("grain", "period_start", "feature")
        .agg(
            F.sum("events").alias("events"),
            F.kll_merge_agg_bigint("sketch", _KLL_K).alias("sketch"),
        )
        .withColumns(percentile_columns)
        .drop("sketch")
    )


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Compute the exact event count and a HyperLogLog sketch of user ids per day and region."""
    # Prefix the id because the sketch ignores empty strings, which are valid user ids here.
    prefixed_user_id = F.concat(F.lit("#"), F.col("user_id"))
    return events.groupBy(utc_date("event_time").alias("event_date"), "geo.region").agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg(prefixed_user_id, _HLL_LG_CONFIG_K).alias("sketch"),
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct users per day and region."""
    is_same_day = F.col("days_later") == 0
    return (
        sketches.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("event_date", "days_later").alias("event_date"), "region")
        .agg(
            sum_if(is_same_day, "events").alias("events"),
            sum_if(is_same_day, F.hll_sketch_estimate("sketch")).alias("daily_users"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("weekly_users"),
        )
        .where(F.col("events") > 0)
    )
