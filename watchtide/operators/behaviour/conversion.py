"""Session conversion analysis for the page view, checkout and payment funnel."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtide.defaults import ANOMALY_THRESHOLD, PAYMENT_DEADLINE
from watchtide.functions.events import is_event_type
from watchtide.functions.statistics import binomial_zscore
from watchtide.functions.time import (
    HOUR,
    floor_timestamp,
    shift_timestamp,
    bucket_index,
    utc_date,
)
from watchtide.operators.behaviour.sessions import first_event_value, get_session_events
from watchtide.operators.primitives.joins import join_salted, join_skewed
from watchtide.sources.scratch import materialize

LATENCY_BANDS_MS = (0, 100, 200, 300, 500, 1000, 2000)


def _event_time_if_type(event_type: str) -> Column:
    return F.when(is_event_type(event_type), F.col("event_time"))


def with_conversion(
    checkouts: DataFrame, events: DataFrame, deadline: timedelta = PAYMENT_DEADLINE
) -> DataFrame:
    """Add ``converted``: whether the session has a payment within ``deadline`` after ``event_time``.

    Time is split into buckets of length ``deadline``. A checkout converts if the last payment in its
    bucket is at or after it, or the first payment in the next bucket is within the deadline. Each
    checkout therefore joins to at most one row, regardless of how many payments its session has.
    """
    event_time = F.col("event_time")
    bucket = bucket_index("event_time", deadline)
    payments = (
        events.where(is_event_type("payment"))
        .select(
            "session_id",
            event_time,
            F.posexplode(F.array(bucket, bucket - 1)).alias("ahead", "slot"),
        )
        .groupBy("session_id", "slot")
        .agg(
            F.max(F.when(F.col("ahead") == 0, event_time)).alias("last_in_slot"),
            F.min(F.when(F.col("ahead") == 1, event_time)).alias("first_in_next"),
        )
    )
    is_converted = (F.col("last_in_slot") >= event_time) | (
        F.col("first_in_next") <= shift_timestamp(event_time, deadline)
    )
    return (
        checkouts.withColumn("slot", bucket)
        .join(payments, ["session_id", "slot"], "left")
        .select(*checkouts.columns, is_converted.eqNullSafe(True).alias("converted"))
    )


def compute_funnel(events: DataFrame) -> DataFrame:
    """Count sessions that view, check out and pay in order, by their first view's day, region and OS."""
    funnel_events = get_session_events(events).where(
        F.col("event_type").isin("page_view", "checkout", "payment")
    )
    first_view = first_event_value(
        F.struct("event_time", "region", "os"), among=is_event_type("page_view")
    )
    sessions = materialize(
        funnel_events.groupBy("session_id")
        .agg(
            first_view.alias("entry"),
            F.min(_event_time_if_type("checkout")).alias("checkout_at"),
            F.max(_event_time_if_type("checkout")).alias("last_checkout"),
            F.max(_event_time_if_type("payment")).alias("last_payment"),
        )
        .where(F.col("entry").isNotNull())
    )
    entered_at = F.col("entry.event_time")
    checked_out = F.col("checkout_at") >= entered_at

    # Only the few sessions with checkouts both before and after their first view need a lookup.
    needs_lookup = (~checked_out & (F.col("last_checkout") >= entered_at)).eqNullSafe(
        True
    )
    checkouts = funnel_events.where(is_event_type("checkout")).select(
        "session_id", "event_time"
    )
    resolved_sessions = (
        join_salted(
            checkouts,
            sessions.where(needs_lookup),
            "session_id",
            spread_by="event_time",
        )
        .where(F.col("event_time") >= entered_at)
        .groupBy("session_id", "entry", "last_payment")
        .agg(F.min("event_time").alias("checkout_at"))
    )
    return (
        sessions.where(~needs_lookup)
        .unionByName(resolved_sessions, allowMissingColumns=True)
        .groupBy(utc_date(entered_at).alias("event_date"), "entry.region", "entry.os")
        .agg(
            F.count("*").alias("viewed"),
            F.count_if(checked_out).alias("checked_out"),
            F.count_if(
                checked_out & (F.col("last_payment") >= F.col("checkout_at"))
            ).alias("paid"),
        )
        .withColumn("checkout_rate", F.col("checked_out") / F.col("viewed"))
        .withColumn("payment_rate", F.try_divide("paid", "checked_out"))
    )


def get_first_checkouts(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``event_time``, ``columns`` and ``converted`` for each session's first checkout."""
    session_events = get_session_events(events)
    first_checkouts = (
        session_events.where(is_event_type("checkout"))
        .groupBy("session_id")
        .agg(first_event_value(F.struct("event_time", *columns)).alias("first"))
    )
    return with_conversion(
        first_checkouts.select("session_id", "first.*"), session_events
    )


def detect_conversion_drops(
    events: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Flag hours whose first-checkout conversion rate is well below their region's other hours."""
    hourly_counts = (
        get_first_checkouts(events, ["region"])
        .groupBy(floor_timestamp("event_time", HOUR).alias("window_start"), "region")
        .agg(
            F.count("*").alias("checkouts"), F.count_if("converted").alias("converted")
        )
    )

    def sum_other_hours(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("region")) - F.col(column)

    baseline_rate = F.try_divide(
        sum_other_hours("converted"), sum_other_hours("checkouts")
    )
    return (
        hourly_counts.withColumn("baseline_rate", baseline_rate)
        .withColumn(
            "zscore", binomial_zscore("converted", "checkouts", "baseline_rate")
        )
        .withColumn("is_drop", (F.col("zscore") < -threshold).eqNullSafe(True))
    )


def compute_conversion_by_latency(
    events: DataFrame,
    bands: Sequence[int] = LATENCY_BANDS_MS,
    deadline: timedelta = PAYMENT_DEADLINE,
) -> DataFrame:
    """Compute the conversion rate of sessions, banded by mean latency up to their first checkout.

    One pass finds the first checkouts, and a second aggregates the events of only those sessions.
    """
    session_events = get_session_events(events)
    event_time = F.col("event_time")
    checkout_at = F.col("checkout_at")
    first_checkouts = materialize(
        session_events.groupBy("session_id")
        .agg(
            F.min(_event_time_if_type("checkout")).alias("checkout_at"),
            F.count("*").alias("rows"),
        )
        .where(checkout_at.isNotNull())
    )
    prior_latency = F.when(event_time <= checkout_at, F.col("latency_ms"))
    paid_in_time = is_event_type("payment") & event_time.between(
        checkout_at, shift_timestamp(checkout_at, deadline)
    )
    lower_bounds = F.filter(
        F.lit(list(bands)),
        lambda bound: bound * F.col("events") <= F.col("latency_sum"),
    )
    band_counts = (
        join_skewed(
            session_events, first_checkouts, "session_id", spread_by="event_time"
        )
        .groupBy("session_id")
        .agg(
            F.count(prior_latency).alias("events"),
            F.sum(prior_latency).alias("latency_sum"),
            F.bool_or(paid_in_time).alias("paid"),
        )
        .groupBy(F.array_max(lower_bounds).alias("band_start_ms"))
        .agg(F.count("*").alias("sessions"), F.count_if("paid").alias("converted"))
    )
    global_window = Window.partitionBy()
    overall_rate = F.sum("converted").over(global_window) / F.sum("sessions").over(
        global_window
    )
    rate = F.col("converted") / F.col("sessions")
    return band_counts.withColumns(
        {"conversion_rate": rate, "lift": F.try_divide(rate, overall_rate)}
    )
