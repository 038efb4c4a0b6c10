"""Anomaly scoring jobs for the gold stream, each using a different baseline source."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from watchtide.defaults import ANOMALY_THRESHOLD, MIN_BASELINE_ROWS
from watchtide.operators import anomalies as scoring
from watchtide.operators.detection.rolling import score_expanding_window
from watchtide.schemas import (
    ANOMALY_SCHEMA,
    BOOLEAN,
    DOUBLE,
    GOLD,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from watchtide.sources.scratch import cached
from watchtide.sources.tables import Table
from watchtide.streaming.runtime import (
    CheckpointedStateTable,
    start_append_stream,
    start_foreach_batch_stream,
)

BATCH_BASELINE = "batch"
HISTORY_BASELINE = "history"

SCORED_MINUTE_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    feature=STRING,
    region=STRING,
    baseline_rows=LONG,
    event_count_zscore=DOUBLE,
    latency_zscore=DOUBLE,
    is_anomaly=BOOLEAN,
)


def start_anomalies(
    gold: Table,
    anomalies: Table,
    checkpoint: str,
    scope: str = BATCH_BASELINE,
    threshold: float = ANOMALY_THRESHOLD,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Score each micro-batch and append all its rows, flagged or not, exactly once.

    In ``batch`` scope the baseline is the micro-batch itself, so nothing is flagged unless it holds
    at least eleven minutes of a series. In ``history`` scope the baseline also includes all earlier
    batches; their moments are kept as state, so the gold table is never rescanned.
    """
    if scope not in (BATCH_BASELINE, HISTORY_BASELINE):
        raise ValueError(
            f"scope must be {BATCH_BASELINE} or {HISTORY_BASELINE}, not {scope!r}"
        )
    moments_state = CheckpointedStateTable(
        gold.spark, checkpoint, scoring.SERIES_MOMENTS_SCHEMA
    )

    def score_within_batch(batch_df: DataFrame, batch_id: int) -> None:
        anomalies.append_batch(scoring.score_in_one_pass(batch_df, threshold), batch_id)

    def score_with_history(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            moments_df = moments_state.store(
                batch_id,
                scoring.update_series_moments(moments_state.before(batch_id), batch_df),
            )
            scored_df = scoring.score_against_baselines(
                batch_df, scoring.moments_to_baselines(moments_df), threshold
            )
            anomalies.append_batch(scored_df.select(ANOMALY_SCHEMA.names), batch_id)

    score_batch = (
        score_with_history if scope == HISTORY_BASELINE else score_within_batch
    )
    return start_foreach_batch_stream(
        gold.read_stream(GOLD), score_batch, checkpoint, every
    )


def start_stored_baseline_scoring(
    gold_df: DataFrame,
    baselines: Table,
    anomalies: Table,
    checkpoint: str,
    threshold: float = ANOMALY_THRESHOLD,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Score a stream of gold rows against precomputed baselines, so even a single row can be flagged."""
    scored_df = scoring.score_against_baselines(
        gold_df, baselines.read(scoring.SERIES_BASELINES_SCHEMA), threshold
    )
    return start_append_stream(
        scored_df.select(SCORED_MINUTE_SCHEMA.names), anomalies, checkpoint, every
    )


def start_running_baseline_scoring(
    gold: Table,
    anomalies: Table,
    checkpoint: str,
    min_rows: int = MIN_BASELINE_ROWS,
    threshold: float = ANOMALY_THRESHOLD,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Score each minute against all earlier minutes of its series, keeping six state values per series.

    Batches must arrive in event-time order, which is how the gold stream writes them.
    """
    moments_state = CheckpointedStateTable(
        gold.spark, checkpoint, scoring.SERIES_MOMENTS_SCHEMA
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_moments_df = moments_state.before(batch_id)
        with cached(batch_df):
            scored_df = score_expanding_window(
                batch_df, previous_moments_df, min_rows, threshold
            )
            anomalies.append_batch(
                scored_df.select(SCORED_MINUTE_SCHEMA.names), batch_id
            )
            moments_state.store(
                batch_id, scoring.update_series_moments(previous_moments_df, batch_df)
            )

    return start_foreach_batch_stream(
        gold.read_stream(GOLD), score_batch, checkpoint, every
    )
