"""Session summaries and detection of anomalous navigation paths."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtide.defaults import ANOMALY_THRESHOLD
from watchtide.functions import ColumnOrName
from watchtide.functions.events import FLAT_EVENT_COLUMNS, is_event_type
from watchtide.functions.statistics import stable_stddev
from watchtide.functions.time import MINUTE, bucket_index
from watchtide.operators.primitives.joins import global_aggregate
from watchtide.sources.scratch import materialize

EVENT_ORDER = ("event_time", "event_id")

_PATH_SLICE_DURATION = 10 * MINUTE


def get_session_events(events: DataFrame) -> DataFrame:
    """Return the events that have a session ID, with nested fields flattened."""
    return events.where(F.col("session_id").isNotNull()).select(*FLAT_EVENT_COLUMNS)


def first_event_value(value: ColumnOrName, among: Column | None = None) -> Column:
    """Aggregate to the earliest event's ``value``, considering only rows matching ``among`` if given."""
    sort_key = F.struct(*EVENT_ORDER)
    return F.min_by(value, sort_key if among is None else F.when(among, sort_key))


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Summarise each session's user, length, entry and exit features, errors, latency and payment."""
    sessions = get_session_events(events).groupBy("session_id")
    return sessions.agg(
        first_event_value("user_id", among=F.isnotnull("user_id")).alias("user_id"),
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        first_event_value("feature").alias("entry_feature"),
        F.max_by("feature", F.struct(*EVENT_ORDER)).alias("exit_feature"),
        F.count("*").alias("events"),
        # A distinct count would shuffle all the other aggregates once per feature.
        F.size(F.collect_set("feature")).cast("long").alias("features"),
        F.count_if(is_event_type("error")).alias("errors"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
        F.bool_or(is_event_type("payment")).alias("has_payment"),
    )


def count_feature_transitions(events: DataFrame) -> DataFrame:
    """Count each session's direct transitions from ``previous`` to ``feature`` as ``times``.

    Transitions are counted within time slices of a session. Only these counts are then sorted per
    session, to link the first event of each slice to the last event of the previous slice.
    """
    slice_window = Window.partitionBy("session_id", "slice").orderBy(*EVENT_ORDER)
    slice_counts = (
        get_session_events(events)
        .where(F.col("feature").isNotNull())
        .withColumn("slice", bucket_index("event_time", _PATH_SLICE_DURATION))
        .withColumns(
            {
                "previous": F.lag("feature").over(slice_window),
                "next": F.lead("feature").over(slice_window),
            }
        )
        .groupBy("session_id", "slice", "previous", "feature")
        .agg(
            F.count("*").alias("times"), F.bool_or(F.isnull("next")).alias("ends_slice")
        )
    )
    prior_slices = (
        Window.partitionBy("session_id")
        .orderBy("slice")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    last_feature = F.last(
        F.when(F.col("ends_slice"), F.col("feature")), ignorenulls=True
    )
    return (
        slice_counts.withColumn(
            "previous", F.coalesce("previous", last_feature.over(prior_slices))
        )
        .where(F.col("previous").isNotNull())
        .groupBy("session_id", "previous", "feature")
        .agg(F.sum("times").alias("times"))
    )


def score_path_surprisal(
    events: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each session by mean surprisal, using transition probabilities from all sessions."""
    transitions = materialize(count_feature_transitions(events))
    outgoing_total = F.sum("total").over(Window.partitionBy("previous"))
    probabilities = materialize(
        transitions.groupBy("previous", "feature")
        .agg(F.sum("times").alias("total"))
        .select(
            "previous", "feature", (F.col("total") / outgoing_total).alias("chance")
        )
    )
    sessions = (
        transitions.join(probabilities, ["previous", "feature"])
        .groupBy("session_id")
        .agg(
            F.sum("times").alias("transitions"),
            (F.sum(-F.log("chance") * F.col("times")) / F.sum("times")).alias(
                "surprise"
            ),
            F.min("chance").alias("rarest_probability"),
        )
    )
    stddev = F.nullif(stable_stddev("surprise"), F.lit(0.0))
    upper_bound = global_aggregate(sessions, F.avg("surprise") + threshold * stddev)
    return sessions.withColumn(
        "is_abnormal", (F.col("surprise") > upper_bound).eqNullSafe(True)
    )
