"""Audits of arrival delays, clock skew and the data lost under a given allowed lateness."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchtide.defaults import ALLOWED_LATENESS
from watchtide.functions import prevent_inlining
from watchtide.functions.statistics import sum_if
from watchtide.functions.time import (
    MINUTE,
    SECOND,
    elapsed_time,
    floor_timestamp,
    to_micros,
    parse_iso_timestamp,
    shift_timestamp,
    utc_date,
)
from watchtide.operators.metrics import assign_windows
from watchtide.operators.primitives.joins import join_null_safe
from watchtide.operators.primitives.quantiles import (
    log_band,
    compute_banded_percentiles,
)
from watchtide.schemas import WINDOW_KEY
from watchtide.sources.scratch import materialize

LATENESS_CANDIDATES_MINUTES = (1, 5, 10, 30, 60, 360, 1440)
_DELAY_PERCENTILES = (50, 95, 99)


def profile_arrival_delays(
    events: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Count early, late and unknown arrivals per day and OS, with exact delay percentiles."""
    keys = ["event_date", "os"]
    delay_micros = F.unix_micros(parse_iso_timestamp("ingest_ts")) - F.unix_micros(
        "event_time"
    )
    delays = events.select(
        utc_date("event_time").alias("event_date"),
        "device.os",
        prevent_inlining(delay_micros).alias("delay"),
    )
    delay = F.col("delay")
    bands = materialize(
        delays.groupBy(*keys, log_band(delay).alias("band")).agg(
            F.count("*").alias("weight"),
            F.count_if(delay < 0).alias("early"),
            F.count_if(delay > to_micros(lateness)).alias("late"),
            F.max(delay).alias("longest"),
        )
    )
    counts = bands.groupBy(*keys).agg(
        F.sum("weight").alias("events"),
        sum_if(F.isnull("band"), "weight").alias("unknown_events"),
        F.sum("early").alias("early_events"),
        F.sum("late").alias("late_events"),
        F.max("longest").alias("max"),
    )
    non_null_bands = bands.where(F.col("band").isNotNull())
    percentiles = compute_banded_percentiles(
        delays, non_null_bands, keys, "delay", _DELAY_PERCENTILES
    )
    stat_names = [*(f"p{percent}" for percent in _DELAY_PERCENTILES), "max"]
    return join_null_safe(counts, percentiles, keys, "left").select(
        *counts.drop("max").columns,
        *[
            (F.col(name) / to_micros(SECOND)).alias(f"{name}_delay_s")
            for name in stat_names
        ],
    )


def _compute_high_watermarks(batches: DataFrame) -> DataFrame:
    """Return the max ``newest`` before each ``batch``, computed within each day and across days."""
    daily_batches = batches.withColumn("day", utc_date("batch"))
    prior_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily_max = daily_batches.groupBy("day").agg(F.max("newest").alias("newest"))
    prior_days_max = daily_max.select(
        "day", F.max("newest").over(prior_days).alias("before")
    )
    prior_batches = (
        Window.partitionBy("day")
        .orderBy("batch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    high_watermark = F.greatest(F.max("newest").over(prior_batches), "before")
    return daily_batches.join(prior_days_max, "day").select(
        "batch", high_watermark.alias("high_mark")
    )


def estimate_late_data_loss(
    events: DataFrame, candidates_minutes: Sequence[int] = LATENESS_CANDIDATES_MINUTES
) -> DataFrame:
    """Estimate the events dropped and minute windows affected under each allowed lateness.

    Events that arrive in the same minute are treated as one batch. All candidates are compared with
    the same lag: how far a window's end was behind the high watermark when a batch added rows to it.
    """
    batch_windows = materialize(
        assign_windows(events, MINUTE)
        .groupBy(
            floor_timestamp(parse_iso_timestamp("ingest_ts"), MINUTE).alias("batch"),
            *WINDOW_KEY,
        )
        .agg(F.count("*").alias("events"), F.max("event_time").alias("newest"))
    ).where(F.col("batch").isNotNull())
    watermarks = _compute_high_watermarks(
        batch_windows.groupBy("batch").agg(F.max("newest").alias("newest"))
    )

    lag_minutes = elapsed_time(
        shift_timestamp("window_start", MINUTE), "high_mark", MINUTE
    )
    loss_cols = {minutes: f"lost_{minutes}" for minutes in candidates_minutes}
    window_losses = (
        batch_windows.join(watermarks, "batch")
        .groupBy(*WINDOW_KEY)
        .agg(
            F.sum("events").alias("events"),
            *[
                sum_if(lag_minutes >= minutes, "events").alias(loss_col)
                for minutes, loss_col in loss_cols.items()
            ],
        )
    )
    estimates = [
        F.struct(
            F.lit(minutes).alias("lateness_minutes"),
            F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
            F.coalesce(F.sum(loss_col), F.lit(0)).alias("lost_events"),
            F.try_divide(F.sum(loss_col), F.sum("events")).alias("lost_share"),
            F.count_if(F.col(loss_col) > 0).alias("damaged_windows"),
        )
        for minutes, loss_col in loss_cols.items()
    ]
    return window_losses.agg(F.array(*estimates).alias("outcomes")).select(
        F.inline("outcomes")
    )


def detect_clock_skew(events: DataFrame, tolerance: timedelta = MINUTE) -> DataFrame:
    """Summarise events timestamped after their arrival, per arrival date and client version.

    A future-dated event advances every stream's watermark by its skew, which reduces the effective
    allowed lateness for all other events. Only clients with skew above ``tolerance`` are returned.
    """
    skew_seconds = elapsed_time("arrived_at", "event_time", SECOND)
    is_ahead = skew_seconds > tolerance / SECOND
    return (
        events.where(F.col("event_time").isNotNull())
        .withColumn("arrived_at", prevent_inlining(parse_iso_timestamp("ingest_ts")))
        .where(F.col("arrived_at").isNotNull())
        .groupBy(
            utc_date("arrived_at").alias("arrival_date"),
            "device.os",
            "device.app_version",
        )
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_ahead).alias("events_ahead"),
            F.count_distinct(F.when(is_ahead, F.col("user_id"))).alias("users_ahead"),
            F.avg(F.when(is_ahead, skew_seconds)).alias("mean_lead_s"),
            F.max(skew_seconds).alias("max_lead_s"),
        )
        .where(F.col("events_ahead") > 0)
    )
