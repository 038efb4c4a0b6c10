"""Data quality audits of decoded events, before any quality rule has filtered them."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from watchtide.defaults import ALLOWED_LATENESS
from watchtide.functions.events import FLAT_EVENT_COLUMNS
from watchtide.functions.statistics import sum_if
from watchtide.functions.time import shift_timestamp
from watchtide.operators.quality import is_valid, get_rule_failure_conditions
from watchtide.schemas import (
    DOUBLE,
    EVENT_SCHEMA,
    STRING,
    TIMESTAMP,
    get_leaf_field_types,
)


def _to_canonical_string(path: str, data_type: DataType) -> Column:
    """Cast a field to a string that preserves equality; 0.0 equals -0.0, and all NaNs are equal."""
    if data_type == TIMESTAMP:
        return F.unix_micros(path).cast("string")
    if data_type == DOUBLE:
        return F.when(F.col(path) == 0, "0").otherwise(F.col(path).cast("string"))
    return F.col(path).cast("string")


def audit_quality_by_version(events: DataFrame) -> DataFrame:
    """Count failures of each quality rule per OS and app version, to identify faulty clients."""
    return events.groupBy("device.os", "device.app_version").agg(
        F.count("*").alias("total_rows"),
        *[
            F.count_if(failed).alias(rule)
            for rule, failed in get_rule_failure_conditions().items()
        ],
        F.count_if(is_valid()).alias("valid_rows"),
        (F.count_if(is_valid()) / F.count("*")).alias("valid_share"),
        F.count_distinct(F.when(is_valid(), F.col("event_id"))).alias("valid_ids"),
    )


def profile_fields(events: DataFrame) -> DataFrame:
    """Profile the completeness, exact cardinality and max length of every leaf field in one scan."""
    field_types = get_leaf_field_types(EVENT_SCHEMA)
    field_values = [
        F.struct(
            F.lit(path).alias("field"),
            _to_canonical_string(path, data_type).alias("value"),
        )
        for path, data_type in field_types.items()
    ]
    value_counts = (
        events.select(F.inline(F.array(*field_values)))
        .groupBy("field", "value")
        .count()
    )
    # Emit a row for every field even when the input is empty.
    schema_fields = events.sparkSession.range(1).select(
        F.explode(F.lit(list(field_types))).alias("field")
    )

    is_string = F.col("field").isin(
        [path for path, data_type in field_types.items() if data_type == STRING]
    )
    return (
        value_counts.unionByName(schema_fields, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("total_rows"),
            sum_if(F.isnull("value"), "count").alias("null_rows"),
            F.count("value").alias("distinct_values"),
            F.when(is_string, sum_if(F.trim("value") == "", "count")).alias(
                "blank_rows"
            ),
            F.when(is_string, F.max(F.length("value"))).alias("max_length"),
        )
    )


def audit_duplicates(
    events: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Classify each duplicated event ID as ``exact``, ``resent`` or ``conflicting``.

    Rows are compared by a SHA-256 hash of their contents to avoid shuffling long strings.
    """
    field_types = get_leaf_field_types(EVENT_SCHEMA)
    content_cols = [
        _to_canonical_string(path, field_types[path])
        for path in FLAT_EVENT_COLUMNS
        if path != "ingest_ts"
    ]
    content_hash = F.unhex(F.sha2(F.to_json(F.array(*content_cols)), 256))
    variants = (
        events.where(F.col("event_id").isNotNull())
        .groupBy("event_id", "event_time", "ingest_ts", content_hash.alias("content"))
        .count()
    )
    first_time = F.min("event_time")
    last_time = F.max("event_time")
    duplicate_type = (
        F.when(F.count("*") == 1, "exact")
        .when(F.min("content") == F.max("content"), "resent")
        .otherwise("conflicting")
    )
    return (
        variants.groupBy("event_id")
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("variants"),
            duplicate_type.alias("kind"),
            first_time.alias("first_event_time"),
            last_time.alias("last_event_time"),
            (last_time > shift_timestamp(first_time, lateness))
            .eqNullSafe(True)
            .alias("beyond_lateness"),
        )
        .where(F.col("copies") > 1)
    )
