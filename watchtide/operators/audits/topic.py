"""Topic completeness audits and record count reconciliation across bronze, silver and gold."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from watchtide.defaults import ALLOWED_LATENESS
from watchtide.functions.statistics import sum_if
from watchtide.functions.time import MINUTE, floor_timestamp, shift_timestamp, utc_date
from watchtide.operators.codec import decode_records
from watchtide.operators.primitives.joins import global_aggregate
from watchtide.operators.quality import (
    CHECKED_FIELDS_SCHEMA,
    first_arrival_agg,
    is_valid,
)
from watchtide.sources.scratch import materialize

_OFFSETS_PER_BLOCK = 100_000


def _merge_offset_ranges(offset_ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Merge offset ranges per ``keys``, counting gaps and time reversals at their boundaries."""
    offset_window: WindowSpec = Window.partitionBy(*keys).orderBy("first_offset")

    def increment_if(count_col: str, condition: Column) -> Column:
        return F.col(count_col) + condition.eqNullSafe(True).cast("long")

    has_gap = F.col("first_offset") - F.lag("last_offset").over(offset_window) > 1
    has_time_reversal = F.col("first_time") < F.lag("last_time").over(offset_window)
    checks = {"gaps": has_gap, "time_reversals": has_time_reversal}
    return (
        offset_ranges.withColumns(
            {name: increment_if(name, condition) for name, condition in checks.items()}
        )
        .groupBy(*keys)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.min_by("first_time", "first_offset").alias("first_time"),
            F.max_by("last_time", "last_offset").alias("last_time"),
            *[F.sum(name).alias(name) for name in ("records", "value_bytes", *checks)],
        )
    )


def audit_partitions(
    records: DataFrame, block_size: int = _OFFSETS_PER_BLOCK
) -> DataFrame:
    """Report missing offsets, out-of-order timestamps and the most frequent key per topic partition.

    A partition is too large to sort in one task, so blocks of ``block_size`` offsets are checked
    in parallel, followed by only the boundaries between blocks.
    """
    record_ranges = records.select(
        "partition_id",
        F.call_function("div", F.col("record_offset"), F.lit(block_size)).alias(
            "block"
        ),
        *[
            F.col("record_offset").alias(name)
            for name in ("first_offset", "last_offset")
        ],
        *[F.col("broker_time").alias(name) for name in ("first_time", "last_time")],
        F.lit(1).alias("records"),
        F.coalesce(F.length("record_value"), F.lit(0)).alias("value_bytes"),
        F.lit(0).alias("gaps"),
        F.lit(0).alias("time_reversals"),
    )
    partitions = _merge_offset_ranges(
        _merge_offset_ranges(record_ranges, ["partition_id", "block"]), ["partition_id"]
    )
    top_keys = (
        records.where(F.col("record_key").isNotNull())
        .groupBy("partition_id", "record_key")
        .count()
        .groupBy("partition_id")
        .agg(
            F.min_by("record_key", F.struct(-F.col("count"), "record_key")).alias(
                "top_key"
            ),
            F.max("count").alias("top_key_records"),
        )
    )
    missing_offsets = (
        F.col("last_offset") - F.col("first_offset") - F.col("records") + 1
    )
    return partitions.join(top_keys, "partition_id", "left").select(
        "partition_id",
        "records",
        "first_offset",
        "last_offset",
        "gaps",
        missing_offsets.alias("missing_offsets"),
        "time_reversals",
        "value_bytes",
        "top_key",
        F.coalesce("top_key_records", F.lit(0)).alias("top_key_records"),
    )


def reconcile_layers(
    records: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Count the messages per arrival date that are rejected, duplicated, pending or in gold.

    The topic is decoded once. Rejected messages are grouped under a null ID and, like the
    duplicates of any other ID, are partially aggregated before the shuffle.
    """
    valid_id = F.when(is_valid(), F.col("event_id")).alias("valid_id")
    ids_by_date = (
        decode_records(records, CHECKED_FIELDS_SCHEMA)
        .groupBy(valid_id, utc_date("broker_time").alias("arrival_date"))
        .agg(
            F.count("*").alias("records"),
            first_arrival_agg(["event_time"]).alias("first"),
        )
    )
    is_accepted = F.col("valid_id").isNotNull()
    first_date = F.min("arrival_date").over(Window.partitionBy("valid_id"))
    silver_time = F.when(
        is_accepted & (F.col("arrival_date") == first_date), F.col("first.event_time")
    )
    window_end = shift_timestamp(floor_timestamp("silver_time", MINUTE), MINUTE)
    window_counts = materialize(
        ids_by_date.withColumn("silver_time", silver_time)
        .groupBy("arrival_date", window_end.alias("window_end"))
        .agg(
            F.sum("records").alias("records"),
            sum_if(~is_accepted, "records").alias("rejected"),
            F.count("silver_time").alias("kept"),
            F.max("silver_time").alias("newest"),
        )
    )
    watermark = shift_timestamp(
        global_aggregate(window_counts, F.max("newest")), -lateness
    )
    return (
        window_counts.withColumn("closed", F.col("window_end") <= watermark)
        .groupBy("arrival_date")
        .agg(
            F.sum("records").alias("bronze_rows"),
            F.sum("rejected").alias("rejected"),
            F.sum(F.col("records") - F.col("rejected") - F.col("kept")).alias(
                "repeats"
            ),
            F.sum("kept").alias("silver_rows"),
            sum_if(~F.col("closed"), "kept").alias("pending"),
            sum_if(F.col("closed"), "kept").alias("gold_events"),
        )
    )
