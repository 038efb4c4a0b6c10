"""Silver layer: validate bronze events and deduplicate them by event ID."""

from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchtide.defaults import ALLOWED_LATENESS
from watchtide.functions.time import MILLISECOND, floor_timestamp, shift_timestamp
from watchtide.operators.primitives.joins import global_aggregate
from watchtide.operators.quality import filter_valid_events
from watchtide.schemas import (
    ARRIVAL_ORDER_COLUMNS,
    BOOLEAN,
    BRONZE,
    EVENT_SCHEMA,
    RECORD_ID_COLUMNS,
    TIMESTAMP,
    build_schema,
)
from watchtide.sources.scratch import Workspace, cached
from watchtide.sources.tables import Table
from watchtide.streaming.runtime import (
    CheckpointedStateTable,
    start_append_stream,
    clamp_above_epoch,
    start_foreach_batch_stream,
    with_clamped_watermark,
)


def _latest_per_id_mask(ids: pa.Array, times: pa.Array) -> pa.Array:
    """Return a boolean mask selecting the latest row per ID in an Arrow batch.

    The latest row is late only if all rows with that ID are late.
    """
    desc_order = pc.array_sort_indices(times, order="descending").to_numpy()
    id_codes = ids.dictionary_encode().indices.to_numpy()
    _, first_indices = np.unique(id_codes[desc_order], return_index=True)
    mask = np.zeros(len(ids), dtype=bool)
    mask[desc_order[first_indices]] = True
    return pa.array(mask)


def deduplicate_stream(
    events: DataFrame, lateness: timedelta, forget_ids: bool
) -> DataFrame:
    """Drop late rows and deduplicate by ``event_id``.

    With ``forget_ids``, an ID expires from state after ``lateness``. This bounds state size on an
    unbounded stream, but lets through a duplicate with a much later event time.

    Spark's streaming deduplication has no map-side step before its shuffle, so an ID that a client
    resends indefinitely would skew a single task. Rows are therefore deduplicated within each
    Arrow batch first, which sends only IDs and timestamps out of the JVM.
    """
    # The result for a row depends on the rest of its Arrow batch, so the optimizer must not move the UDF.
    is_latest_udf = F.arrow_udf(_latest_per_id_mask, BOOLEAN).asNondeterministic()
    watermarked_df = with_clamped_watermark(
        events.where(is_latest_udf("event_id", F.unix_micros("event_time"))), lateness
    )
    drop_duplicates = (
        watermarked_df.dropDuplicatesWithinWatermark
        if forget_ids
        else watermarked_df.dropDuplicates
    )
    # `clock` is never earlier than `event_time`, so this changes no values. It prevents column
    # pruning from removing `clock`, which the deduplication needs to detect late rows.
    event_time = F.least("event_time", "clock")
    return (
        drop_duplicates(["event_id"]).withColumn("event_time", event_time).drop("clock")
    )


def start_silver(
    bronze: Table,
    silver: Table,
    checkpoint: str,
    lateness: timedelta = ALLOWED_LATENESS,
    forget_ids: bool = False,
    max_lead: timedelta | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that appends one valid row per event ID to the silver table.

    Validation runs before deduplication, so an invalid duplicate cannot displace a valid row.
    Events timestamped more than ``max_lead`` after their arrival stay in bronze and do not advance
    the watermark.
    """
    events = deduplicate_stream(
        filter_valid_events(bronze.read_stream(EVENT_SCHEMA), max_lead),
        lateness,
        forget_ids,
    )
    return start_append_stream(events, silver, checkpoint, every)


def _find_duplicate_positions(batch_df: DataFrame, watermark: Column) -> DataFrame:
    """Return the positions of all event rows except the first on-time row of each new ID."""
    is_event_row = F.col("is_new").isNull()
    is_late = (clamp_above_epoch("event_time") <= F.col("watermark")).eqNullSafe(True)
    first_arrival = F.min(
        F.when(is_event_row, F.struct(is_late, *ARRIVAL_ORDER_COLUMNS))
    ).alias("first")
    grouped_by_id = batch_df.withColumn("watermark", watermark).groupBy("event_id")
    first_arrivals_df = (
        grouped_by_id.agg(first_arrival, F.bool_or("is_new").alias("is_new"))
        .where("is_new")
        .select("first.*")
    )
    return (
        batch_df.where(is_event_row)
        .select(*RECORD_ID_COLUMNS)
        .join(first_arrivals_df, list(RECORD_ID_COLUMNS), "anti")
    )


def start_silver_by_arrival(
    bronze: Table,
    silver: Table,
    checkpoint: str,
    lateness: timedelta = ALLOWED_LATENESS,
    forget_ids: bool = False,
    max_lead: timedelta | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Like :func:`start_silver`, but keep the first on-time row in the topic when duplicates conflict.

    The state store identifies the new IDs in each batch, and duplicates are found from IDs and
    positions alone. As long as the duplicates are few enough to broadcast, full event rows are not
    shuffled. Rows retain their position so that a repair can check for an earlier duplicate.
    """
    valid_df = filter_valid_events(bronze.read_stream(BRONZE), max_lead)
    new_ids_df = deduplicate_stream(
        valid_df.select("event_id", "event_time"), lateness, forget_ids
    )
    combined_df = valid_df.unionByName(
        new_ids_df.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )
    max_event_time_state = CheckpointedStateTable(
        bronze.spark, checkpoint, build_schema(event_time=TIMESTAMP)
    )

    def append_first_arrivals(batch_df: DataFrame, batch_id: int) -> None:
        previous_state_df = max_event_time_state.before(batch_id)
        watermark = global_aggregate(
            previous_state_df,
            shift_timestamp(
                floor_timestamp(F.max("event_time"), MILLISECOND), -lateness
            ),
        )
        with cached(batch_df), Workspace() as workspace:
            batch_max_micros = batch_df.agg(F.unix_micros(F.max("event_time"))).first()[
                0
            ]
            if batch_max_micros is not None:
                duplicates_df = workspace.keep(
                    _find_duplicate_positions(batch_df, watermark)
                )
                deduplicated_df = batch_df.where(F.col("is_new").isNull()).join(
                    duplicates_df, list(RECORD_ID_COLUMNS), "anti"
                )
                silver.append_batch(deduplicated_df.select(BRONZE.names), batch_id)
        max_event_time = F.greatest(
            F.max("event_time"),
            F.timestamp_micros(F.lit(batch_max_micros).cast("long")),
        )
        max_event_time_state.store(
            batch_id,
            previous_state_df.coalesce(1).agg(max_event_time.alias("event_time")),
        )

    return start_foreach_batch_stream(
        combined_df, append_first_arrivals, checkpoint, every
    )
