"""Traffic forecasts for each series by time of day."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from watchtide.defaults import MIN_BASELINE_ROWS
from watchtide.functions.time import DAY, HOUR, bucket_index_in_period
from watchtide.operators.anomalies import drop_null_series_keys
from watchtide.operators.primitives.quantiles import median, build_ranked_histogram
from watchtide.schemas import DOUBLE, SERIES_KEY, STRING, build_schema

# ``profile`` holds the expected events per minute for each half hour of the UTC day.
TRAFFIC_PROFILE_SCHEMA = build_schema(
    feature=STRING, region=STRING, profile=ArrayType(DOUBLE)
)

_SLOT_DURATION = timedelta(minutes=30)


def _enclosing_periods(slot: Column) -> list[Column]:
    """Return the keys of the half-hour, hour and day periods that contain ``slot``."""
    widths = [duration // _SLOT_DURATION for duration in (_SLOT_DURATION, HOUR, DAY)]
    return [
        F.struct(F.lit(w).alias("width"), F.floor(slot / w).alias("number"))
        for w in widths
    ]


def fit_traffic_profiles(
    minute_metrics: DataFrame, min_rows: int = MIN_BASELINE_ROWS
) -> DataFrame:
    """Fit a daily profile of median event counts for each series with at least ``min_rows`` rows.

    The median minimises absolute error and is robust to past incidents. A half hour with fewer than
    ``min_rows`` rows falls back to its hour, and an hour with no rows to the whole series.
    """
    keys = [*SERIES_KEY, "period"]
    periods = F.array(
        *_enclosing_periods(bucket_index_in_period("window_start", _SLOT_DURATION, DAY))
    )
    counts = drop_null_series_keys(minute_metrics).withColumn(
        "period", F.explode(periods)
    )
    has_enough_rows = (F.col("group_size") >= min_rows) | (
        F.col("period.width") == HOUR // _SLOT_DURATION
    )
    medians = (
        build_ranked_histogram(counts, keys, "events_count")
        .where(has_enough_rows)
        .select(*keys, median("events_count", keys).alias("median"))
        .distinct()
        .groupBy(*SERIES_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("period", "median"))).alias(
                "medians"
            )
        )
    )

    def lookup_medians(slot: Column) -> list[Column]:
        return [
            F.try_element_at("medians", period) for period in _enclosing_periods(slot)
        ]

    slots = F.sequence(F.lit(0), F.lit(DAY // _SLOT_DURATION - 1))
    profile = F.transform(slots, lambda slot: F.coalesce(*lookup_medians(slot)))
    series_median = lookup_medians(F.lit(0))[-1]
    return medians.where(series_median.isNotNull()).select(
        *SERIES_KEY, profile.alias("profile")
    )


def predict_traffic(minute_metrics: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``predicted_events`` based only on time of day, dropping series without a profile."""
    prediction = F.get(
        "profile", bucket_index_in_period("window_start", _SLOT_DURATION, DAY)
    )
    return minute_metrics.join(profiles, list(SERIES_KEY)).select(
        *minute_metrics.columns, prediction.alias("predicted_events")
    )
