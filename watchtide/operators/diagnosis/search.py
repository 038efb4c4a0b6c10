"""Detect incidents and identify their root causes.

A fault in one region also makes every feature and OS look somewhat anomalous. To separate these side
effects from root causes, a greedy search selects the dimension value that explains the most, removes
its events and rescores the rest until nothing is anomalous. A step can have any number of causes.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtide.functions.statistics import sum_if
from watchtide.functions.time import shift_timestamp, bucket_index
from watchtide.operators.diagnosis import symptoms
from watchtide.operators.diagnosis.symptoms import (
    ALL_VALUES,
    STEP,
    SYMPTOMS,
    DIMENSION_VALUE_KEY,
)
from watchtide.operators.primitives.joins import join_null_safe
from watchtide.sources.scratch import Workspace, materialize

CAUSE_DIMENSIONS = ("feature", "region", "os", "app_version")
INCIDENT_KEY = ("symptom", "cause_dimension", "cause_value", "episode_start")

_CASE_KEY = ("step", "symptom")
# A remainder that looks healthy is accepted as healthy if it has at least this share of all events.
_MIN_SIGNIFICANT_SHARE = 0.1


def _aggregate_overlaps(
    cells: DataFrame, candidates: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Sum ``total`` and ``weight`` per step, symptom and set of candidates (``members``) matching a cell."""

    def select_measure(field: str, source: DataFrame) -> Column:
        columns = {name: getattr(symptom, field) for name, symptom in SYMPTOMS.items()}
        branches = [
            F.when(F.col("symptom") == name, F.col(c))
            for name, c in columns.items()
            if c in source.columns
        ]
        return F.coalesce(*branches, F.lit(0.0)).alias(field)

    def collect_members(
        source: DataFrame, candidate_rows: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        return (
            join_null_safe(
                symptoms.by_value(source, dimensions),
                candidate_rows.select(*join_keys, *_CASE_KEY, "suspect"),
                join_keys,
                "inner",
            )
            .groupBy(*_CASE_KEY, *source.columns)
            .agg(F.sort_array(F.collect_list("suspect")).alias("members"))
            .select(
                *_CASE_KEY,
                "members",
                select_measure("total", source),
                select_measure("weight", source)
            )
        )

    history = cells.groupBy(*dimensions).agg(F.sum("events").alias("history"))
    traffic_candidates = candidates.where(
        F.col("symptom").isin(symptoms.TRAFFIC, symptoms.OUTAGE)
    )
    overlaps = collect_members(
        cells, candidates, ["window_start", *DIMENSION_VALUE_KEY]
    ).union(collect_members(history, traffic_candidates, DIMENSION_VALUE_KEY))
    return overlaps.groupBy(*_CASE_KEY, "members").agg(
        F.sum("total").alias("total"), F.sum("weight").alias("weight")
    )


def _select_root_causes(
    candidates: pd.DataFrame, overlaps: pd.DataFrame, threshold: float, min_events: int
) -> pd.DataFrame:
    """Greedily select the root causes among the candidates of one step and symptom."""
    candidates = candidates.sort_values("suspect", ignore_index=True)
    symptom = SYMPTOMS[candidates.symptom[0]]
    sign = -1 if symptom.falls else 1
    min_weight = min_events if symptom.weight == "events" else 1
    baseline, bound, variance = candidates[["usual", "bound", "variance"]].to_numpy().T
    is_global = (candidates.dimension == ALL_VALUES).to_numpy()
    measures = overlaps[["total", "weight"]].to_numpy()
    membership = np.zeros((len(candidates), len(overlaps)), bool)
    membership[
        np.concatenate(overlaps.members),
        np.repeat(np.arange(len(overlaps)), overlaps.members.map(len)),
    ] = True

    def is_remainder_healthy(selected: np.ndarray) -> bool:
        global_idx = is_global.argmax()
        in_selection = membership[selected].any(axis=0)
        total, weight = (
            np.array([in_selection, membership[global_idx] & ~in_selection]) @ measures
        ).T
        effect = sign * (total / np.maximum(weight, 1) - baseline[global_idx])
        is_detectable = (
            effect[0] * np.sqrt(weight[1] / variance[global_idx]) > threshold
        )
        return effect[1] < effect[0] / 2 and (
            is_detectable or weight[1] >= _MIN_SIGNIFICANT_SHARE * weight.sum()
        )

    cause_indices = []
    while True:
        total, weight = (membership @ measures).T
        score = (
            sign
            * (total - baseline * weight)
            / np.sqrt(variance * np.maximum(weight, 1))
        )
        is_abnormal = (
            (score > threshold)
            & (sign * (total - bound * weight) >= 0)
            & (weight >= min_weight)
        )
        if not is_abnormal.any():
            return candidates.loc[cause_indices, [*_CASE_KEY, "suspect"]]
        squared_scores = pd.Series(
            np.where(is_abnormal & ~is_global, score**2, 0)
        ).round(6)
        in_top_dimension = (squared_scores > 0) & (
            candidates.dimension
            == squared_scores.groupby(candidates.dimension).sum().idxmax()
        )
        is_global_incident = is_abnormal[is_global].any() and not (
            in_top_dimension.any() and is_remainder_healthy(in_top_dimension.to_numpy())
        )
        cause_indices.append(
            is_global.argmax()
            if is_global_incident
            else squared_scores[in_top_dimension].idxmax()
        )
        membership = membership & ~membership[cause_indices[-1]]


def _assign_episodes(candidates: DataFrame) -> DataFrame:
    """Add an ``episode`` ID that groups the steps of one drop, or increases at most two steps apart."""
    series_window = Window.partitionBy("symptom", *DIMENSION_VALUE_KEY).orderBy("step")
    is_new_episode = F.col("step") - F.lag("step").over(series_window) > 2
    episode_id = F.when(F.col("falls"), F.col("run")).otherwise(
        F.count_if("opens").over(series_window)
    )
    return candidates.withColumn("opens", is_new_episode).withColumn(
        "episode", episode_id
    )


def find_incidents(
    events: DataFrame,
    dimensions: Sequence[str] = CAUSE_DIMENSIONS,
    threshold: float = 6.0,
    min_factor: float = 2.0,
    min_events: int = 5,
) -> DataFrame:
    """Find runs of steps in which a dimension value has abnormal errors, latency, traffic or conversion.

    ``threshold`` is high because thousands of statistical tests run each day. With enough events any
    difference is significant, so the metric must also be ``min_factor`` times above or below its
    baseline. A run is discarded as a side effect unless most of its score comes from steps where its
    value is a root cause. ``traffic_share`` is the value's share of all events in the abnormal steps,
    including events lost to an outage.
    """
    with Workspace() as workspace:
        cells = workspace.keep(symptoms.aggregate_cells(events, dimensions))
        totals = workspace.keep(symptoms.compute_value_totals(cells, dimensions))
        candidates = workspace.keep(
            symptoms.detect_abnormal_steps(totals, threshold, min_factor, min_events)
            .withColumn("step", bucket_index("window_start", STEP))
            .withColumn(
                "suspect",
                F.row_number().over(
                    Window.partitionBy(*_CASE_KEY).orderBy(*DIMENSION_VALUE_KEY)
                )
                - 1,
            )
        )
        variance = (F.col("variance") / F.col("evidence")).alias("variance")
        causes = (
            candidates.select(
                *_CASE_KEY, "suspect", "dimension", "usual", "bound", variance
            )
            .groupBy(*_CASE_KEY)
            .cogroup(
                workspace.keep(
                    _aggregate_overlaps(cells, candidates, dimensions)
                ).groupBy(*_CASE_KEY)
            )
            .applyInPandas(
                lambda candidates_pdf, overlaps_pdf: _select_root_causes(
                    candidates_pdf, overlaps_pdf, threshold, min_events
                ),
                "step long, symptom string, suspect int",
            )
            .withColumn("is_cause", F.lit(True))
        )
        total_traffic = totals.where(F.col("dimension") == ALL_VALUES).selectExpr(
            "window_start", "events AS all_events"
        )
        missing_events = sum_if(
            F.col("symptom") == symptoms.OUTAGE, F.col("expected") - F.col("observed")
        )
        return materialize(
            _assign_episodes(
                candidates.join(causes, [*_CASE_KEY, "suspect"], "left").join(
                    total_traffic, "window_start"
                )
            )
            .groupBy("symptom", *DIMENSION_VALUE_KEY, "episode")
            .agg(
                F.min("window_start").alias("episode_start"),
                shift_timestamp(F.max("window_start"), STEP).alias("episode_end"),
                F.max(F.struct("score", "observed", "expected")).alias("worst"),
                (
                    (F.sum("events") + missing_events)
                    / (F.sum("all_events") + missing_events)
                ).alias("traffic_share"),
                (2 * sum_if(F.col("is_cause"), "score") <= F.sum("score")).alias(
                    "is_echo"
                ),
            )
            .where(~F.col("is_echo"))
            .withColumnsRenamed(
                {"dimension": "cause_dimension", "dimension_value": "cause_value"}
            )
            .select(*INCIDENT_KEY, "episode_end", "worst.*", "traffic_share")
        )
