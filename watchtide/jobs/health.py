"""Table freshness check, run by a scheduler every few minutes."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from watchtide.defaults import FRESHNESS_THRESHOLD
from watchtide.functions.time import instant, utc_date
from watchtide.operators.freshness import table_freshness
from watchtide.schemas import TIMESTAMP, build_schema
from watchtide.sources.tables import DATE_PARTITION_COLUMN, Table

# Timestamp column used to measure each layer's freshness. Unlisted layers use event_time.
_PROGRESS_COLUMNS = {
    "GOLD": "window_end",
    "ANOMALIES": "window_end",
    "HOURLY": "window_end",
}


class UnhealthyLayerError(RuntimeError):
    """Raised when at least one layer is empty or stale."""


def compute_layer_freshness(
    layers: Mapping[str, Table],
    check_time: datetime,
    limit: timedelta = FRESHNESS_THRESHOLD,
    since: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return one freshness report row per layer. A missing table is reported as empty.

    If a table has rows within ``limit``, its latest row is among them, so old partitions and row
    groups can be pruned. Only unhealthy tables need a full scan. If ``since`` maps a layer to a
    timestamp (epoch microseconds), only that layer's rows at or after the timestamp are considered.
    """
    since, reports = since or {}, []
    for layer, table in layers.items():
        cutoff = (
            F.timestamp_micros(F.lit(since[layer]))
            if layer in since
            else instant(check_time - limit)
        )
        time_column = _PROGRESS_COLUMNS.get(layer.upper(), "event_time")
        timestamps = table.read_dated(
            build_schema(**{time_column: TIMESTAMP}), time_column, missing_ok=True
        )
        recent = timestamps.where(
            (F.col(DATE_PARTITION_COLUMN) >= utc_date(cutoff))
            & (F.col(time_column) >= cutoff)
        )
        candidates = timestamps if layer not in since and recent.isEmpty() else recent
        reports.append(
            table_freshness(candidates, layer, time_column, check_time, limit)
        )
    return reduce(DataFrame.unionByName, reports)


def _format_layer_status(report: Row) -> str:
    if report.status == "empty":
        return f"{report.layer} is empty"
    return f"{report.layer} is {report.status}: newest row is {report.age_minutes:.1f} minutes old"


def assert_layers_fresh(
    layers: Mapping[str, Table],
    check_time: datetime,
    limit: timedelta = FRESHNESS_THRESHOLD,
    reached: dict[str, int] | None = None,
) -> list[str]:
    """Return a status line per layer, or raise an error listing every unhealthy layer and its age.

    Recurring checks should reuse the same ``reached`` dict. It is updated in place with each layer's
    high-water mark, so older rows are not rescanned, even while the layer is stale.
    """
    reached = {} if reached is None else reached
    latest_micros = F.unix_micros("max_event_time")
    reports = (
        compute_layer_freshness(layers, check_time, limit, reached)
        .withColumn("newest", latest_micros)
        .collect()
    )
    if any(report.status == "empty" and report.layer in reached for report in reports):
        # A correction deleted the row at the high-water mark, so reset the marks and check again.
        reached.clear()
        return assert_layers_fresh(layers, check_time, limit, reached)
    reached.update(
        {report.layer: report.newest for report in reports if report.status != "empty"}
    )
    failures = [
        _format_layer_status(report) for report in reports if report.status != "healthy"
    ]
    if failures:
        raise UnhealthyLayerError("; ".join(failures))
    return [_format_layer_status(report) for report in reports]
