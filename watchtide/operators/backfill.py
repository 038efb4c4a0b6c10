"""Parsing and validation of manually entered backfill requests."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtide.functions.time import (
    HOUR,
    date_literal,
    floor_timestamp,
    parse_iso_timestamp,
    utc_date,
)
from watchtide.operators.primitives.timeline import by_hour, time_span
from watchtide.sources.scratch import materialize


def _validate_requests(requests: DataFrame) -> DataFrame:
    start = parse_iso_timestamp("start_ts")
    end = parse_iso_timestamp("end_ts")
    reason = (
        F.when(start.isNull(), "unreadable_start")
        .when(end.isNull(), "unreadable_end")
        .when(start > end, "reversed_range")
    )
    return requests.withColumns({"start": start, "end": end, "reason": reason})


def _filter_valid_requests(requests: DataFrame) -> DataFrame:
    return _validate_requests(requests).where(F.col("reason").isNull())


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the invalid requests, each with its rejection ``reason``."""
    return (
        _validate_requests(requests)
        .where(F.col("reason").isNotNull())
        .drop("start", "end")
    )


def get_requested_date_range(requests: DataFrame) -> tuple[date, date]:
    """Return the first and last date of the valid requests, or an empty range if there are none."""
    first_date = F.min(utc_date("start"))
    last_date = F.max(utc_date("end"))
    min_date = date_literal(date.min)
    max_date = date_literal(date.max)
    bounds = F.greatest(F.least(first_date, max_date), min_date), F.least(
        F.greatest(last_date, min_date), max_date
    )
    return tuple(_filter_valid_requests(requests).agg(*bounds).first())


def get_requested_hours(requests: DataFrame, span: Column) -> DataFrame:
    """Return one row per hour in ``span`` that overlaps at least one valid request."""
    return (
        by_hour(_filter_valid_requests(requests), "start", "end", span)
        .groupBy(F.col("hour").alias("window_start"))
        .agg(
            F.count("*").alias("requests"),
            F.min("request_id").alias("first_request_id"),
        )
    )


def find_unfulfilled_requests(
    requests: DataFrame, minute_metrics: DataFrame
) -> DataFrame:
    """Return :func:`rejected_requests`, plus valid ones whose hours have no metrics as ``no_data``."""
    hours = materialize(
        minute_metrics.select(
            floor_timestamp("window_start", HOUR).alias("hour")
        ).distinct()
    )
    fulfilled = by_hour(
        _filter_valid_requests(requests), "start", "end", time_span(hours, "hour")
    ).join(hours, "hour")
    unfulfilled = _validate_requests(requests).join(
        fulfilled.select("request_id").distinct(), "request_id", "anti"
    )
    return unfulfilled.select(
        *requests.columns, F.coalesce("reason", F.lit("no_data")).alias("reason")
    )
