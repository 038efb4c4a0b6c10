"""A logistic regression model that predicts whether a minute belongs to a real incident."""

import logging
import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchtide.functions.time import DAY, HOUR, MINUTE, to_micros
from watchtide.operators import anomalies
from watchtide.operators.incidents import with_incident_flag
from watchtide.operators.primitives.timeline import (
    assign_time_slices,
    time_span,
    trailing_total,
)
from watchtide.schemas import DOUBLE, SERIES_KEY, STRING, WINDOW_KEY, build_schema
from watchtide.sources.scratch import materialize
from watchtide.sources.tables import Table

# Every input is 0 for a normal minute and increases as the minute becomes more anomalous.
MODEL_INPUTS = {
    "strongest_deviation": "the greater of the two absolute z-scores",
    "traffic_excess": "how far the event count is above the series' mean",
    "traffic_shortfall": "how far the event count is below it",
    "latency_excess": "how far the p95 is above the series' mean",
    "recent_deviation": "the strongest deviation, averaged over the last three minutes",
    "traffic_jump": "the relative change of the event count from the hour before",
    "latency_jump": "the relative rise of the p95 over the hour before",
}
WEIGHTS_SCHEMA = build_schema(input=STRING, coefficient=DOUBLE, importance=DOUBLE)

_INTERCEPT = "intercept"

# Log values are summed as fixed-point integers, so a constant series has a change of exactly 0.
_LEVEL_SCALE = 1_000_000

_log = logging.getLogger(__name__)


def build_minute_inputs(minute_metrics: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute ``MODEL_INPUTS`` for each minute from its metrics, baselines and preceding hour."""
    scored = anomalies.with_signed_scores(
        anomalies.drop_null_series_keys(minute_metrics).join(
            baselines, list(SERIES_KEY), "left"
        )
    )
    traffic_score, latency_score = (F.col(score) for score in anomalies.SCORES)

    def log_scaled_max(*scores: Column) -> Column:
        return F.log1p(F.greatest(*scores, F.lit(0.0)))

    row_inputs = scored.select(
        *WINDOW_KEY,
        F.unix_micros("window_start").alias("at"),
        log_scaled_max(F.abs(traffic_score), F.abs(latency_score)).alias(
            "strongest_deviation"
        ),
        log_scaled_max(traffic_score).alias("traffic_excess"),
        log_scaled_max(-traffic_score).alias("traffic_shortfall"),
        log_scaled_max(latency_score).alias("latency_excess"),
        *[
            F.floor(F.log1p(c) * _LEVEL_SCALE).alias(name)
            for name, c in anomalies.MEASURES.items()
        ],
    )
    series_window = Window.partitionBy(*SERIES_KEY, "slice").orderBy("at")
    recent_window = series_window.rangeBetween(-to_micros(2 * MINUTE), 0)

    def change_from_trailing_mean(measure: str) -> Column:
        total, row_count = (
            trailing_total(aggregate, series_window, HOUR)
            for aggregate in (F.sum(measure), F.count("*"))
        )
        return (F.col(measure) - F.try_divide(total, row_count)) / _LEVEL_SCALE

    trailing_inputs = {
        "recent_deviation": F.avg("strongest_deviation").over(recent_window),
        "traffic_jump": F.greatest(
            F.abs(change_from_trailing_mean("traffic")), F.lit(0.0)
        ),
        "latency_jump": F.greatest(change_from_trailing_mean("latency"), F.lit(0.0)),
    }
    return (
        assign_time_slices(row_inputs, "window_start", DAY, lookback=HOUR)
        .withColumns(trailing_inputs)
        .where(~F.col("borrowed"))
        .select(*WINDOW_KEY, *MODEL_INPUTS)
    )


def _fit_weights(training_data: DataFrame, penalty: float) -> list[dict]:
    """Fit the model and return rows matching ``WEIGHTS_SCHEMA``.

    An input's importance is its coefficient times its standard deviation, as a share of the total.
    """
    row_count, positive_count, *stddevs = training_data.agg(
        F.count("*"),
        F.count_if("is_incident"),
        *[F.stddev_pop(name) for name in MODEL_INPUTS],
    ).first()
    if 0 < positive_count < row_count:
        # Keep coefficients non-negative so label noise cannot make anomalous minutes score lower.
        lower_bounds = Matrices.dense(1, len(MODEL_INPUTS), [0.0] * len(MODEL_INPUTS))
        model = LogisticRegression(
            regParam=penalty, lowerBoundsOnCoefficients=lower_bounds
        ).fit(
            training_data.select(
                array_to_vector(F.array(*MODEL_INPUTS)).alias("features"),
                F.col("is_incident").cast("double").alias("label"),
            )
        )
        intercept, coefficients = model.intercept, model.coefficients.toArray().tolist()
    else:
        intercept = math.log((positive_count + 1) / (row_count - positive_count + 1))
        coefficients = [0.0] * len(MODEL_INPUTS)

    effects = [c * (stddev or 0.0) for c, stddev in zip(coefficients, stddevs)]
    importances = [effect / (sum(effects) or 1.0) for effect in effects]
    for description, importance in zip(MODEL_INPUTS.values(), importances):
        _log.info("%3.0f%% of the incident model: %s", 100 * importance, description)
    weights = [
        (_INTERCEPT, intercept, None),
        *zip(MODEL_INPUTS, coefficients, importances),
    ]
    return [dict(zip(WEIGHTS_SCHEMA.names, weight)) for weight in weights]


@dataclass(frozen=True)
class IncidentModel:
    """An incident classifier with per-series baselines and weights shared across all series."""

    baselines: DataFrame
    weights: DataFrame

    @classmethod
    def train(
        cls,
        minute_metrics: DataFrame,
        labels: DataFrame,
        folder: str,
        penalty: float = 0.01,
    ) -> "IncidentModel":
        """Train on ``minute_metrics`` and ``labels``, and save the model to ``folder``."""
        spark = minute_metrics.sparkSession
        baselines_table, weights_table = cls._tables(spark, folder)
        baselines_table.replace(anomalies.compute_series_baselines(minute_metrics))
        inputs = build_minute_inputs(
            minute_metrics, baselines_table.read(anomalies.SERIES_BASELINES_SCHEMA)
        )
        training_data = with_incident_flag(
            inputs, labels, time_span(minute_metrics, "window_start")
        )
        weight_rows = _fit_weights(
            materialize(training_data.drop(*WINDOW_KEY)), penalty
        )
        weights_table.replace(spark.createDataFrame(pa.Table.from_pylist(weight_rows)))
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "IncidentModel":
        baselines_table, weights_table = cls._tables(spark, folder)
        return cls(
            baselines_table.read(anomalies.SERIES_BASELINES_SCHEMA),
            weights_table.read(WEIGHTS_SCHEMA),
        )

    def predict(self, minute_metrics: DataFrame) -> DataFrame:
        """Predict each minute's incident ``probability``. Include a one-hour lookback in the input."""
        coefficients = {row.input: row.coefficient for row in self.weights.collect()}
        log_odds = sum(
            (F.col(name) * coefficients[name] for name in MODEL_INPUTS),
            F.lit(coefficients[_INTERCEPT]),
        )
        probability = 1 / (1 + F.exp(-log_odds))
        inputs = build_minute_inputs(minute_metrics, self.baselines)
        return inputs.select(*WINDOW_KEY, probability.alias("probability"))

    @staticmethod
    def _tables(spark: SparkSession, folder: str) -> tuple[Table, Table]:
        return Table(spark, f"{folder}/baselines"), Table(spark, f"{folder}/weights")
