"""Build a human-readable report per incident with its symptom, cause, impact and example events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtide.functions.events import is_event_type
from watchtide.functions.time import MINUTE, shift_timestamp, steps, format_utc_minute
from watchtide.operators.diagnosis import evidence, search, symptoms
from watchtide.operators.diagnosis.search import CAUSE_DIMENSIONS, INCIDENT_KEY
from watchtide.operators.diagnosis.symptoms import STEP
from watchtide.operators.metrics import assign_windows
from watchtide.operators.primitives.joins import join_null_safe
from watchtide.sources.scratch import materialize

# Message template for each symptom, and the scale factor that converts its values to the display unit.
_SYMPTOM_TEMPLATES = {
    symptoms.ERRORS: ("errors reached %.0f%% of events against a usual %.1f%%", 100),
    symptoms.LATENCY: ("typical latency reached %.0f ms against a usual %.0f ms", 1),
    symptoms.TRAFFIC: (
        "traffic reached %.1f events a minute against a usual %.1f",
        MINUTE / STEP,
    ),
    symptoms.OUTAGE: (
        "traffic fell to %.1f events a minute against a usual %.1f",
        MINUTE / STEP,
    ),
    symptoms.CONVERSION: ("%.0f%% of checkouts were paid against a usual %.0f%%", 100),
}

# Minimum traffic share and user count for each severity. The user count matters because one client
# stuck in a retry loop can generate much of the traffic without affecting anyone else. Outages skip
# that check, since users who cannot connect cannot be counted.
_SEVERITY_THRESHOLDS = {"critical": (0.25, 25), "major": (0.05, 10), "minor": (0.0, 0)}


def _classify_severity() -> Column:
    is_outage = F.col("symptom") == symptoms.OUTAGE
    severity_cases = [
        F.when(
            (F.col("traffic_share") >= min_share)
            & (is_outage | (F.col("users") >= min_users)),
            severity,
        )
        for severity, (min_share, min_users) in _SEVERITY_THRESHOLDS.items()
    ]
    return F.coalesce(*severity_cases)


def _join_incident_events(
    incidents: DataFrame, events: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Join incidents to their events on minute, dimension and dimension value."""
    window_starts = steps(
        "episode_start", shift_timestamp("episode_end", -MINUTE), MINUTE
    )
    incident_minutes = materialize(
        incidents.select(*INCIDENT_KEY, F.explode(window_starts).alias("window_start"))
    )
    candidates = symptoms.by_value(
        assign_windows(events, MINUTE), dimensions
    ).withColumnsRenamed(
        {"dimension": "cause_dimension", "dimension_value": "cause_value"}
    )
    incident_events = join_null_safe(
        candidates,
        incident_minutes,
        ["window_start", "cause_dimension", "cause_value"],
        "inner",
    )
    return incident_events.select(
        *INCIDENT_KEY, "event_id", "event_type", "user_id", "session_id", "latency_ms"
    )


def _select_example_events(incident_events: DataFrame, limit: int) -> DataFrame:
    """Collect each incident's slowest events: errors for an error burst, checkouts for a conversion drop."""
    relevant_events = incident_events.where(
        F.when(F.col("symptom") == symptoms.ERRORS, is_event_type("error"))
        .when(F.col("symptom") == symptoms.CONVERSION, is_event_type("checkout"))
        .otherwise(True)
    )
    sorted_examples = F.sort_array(
        F.collect_list(F.struct("slow_rank", "event_id", "latency_ms"))
    )
    slowest_events = evidence.get_slowest_events(relevant_events, INCIDENT_KEY, limit)
    return slowest_events.groupBy(*INCIDENT_KEY).agg(sorted_examples.alias("examples"))


def _format_report() -> Column:
    def format_symptom(template: str, scale: float) -> Column:
        return F.format_string(
            template, F.col("observed") * scale, F.col("expected") * scale
        )

    description = F.coalesce(
        *[
            F.when(F.col("symptom") == s, format_symptom(*spec))
            for s, spec in _SYMPTOM_TEMPLATES.items()
        ]
    )
    cause = F.when(
        F.col("cause_dimension") == symptoms.ALL_VALUES, "none stands out"
    ).otherwise(
        F.concat_ws(
            "=", "cause_dimension", F.coalesce("cause_value", F.lit("(missing)"))
        )
    )
    examples = F.transform(
        "examples", lambda e: F.format_string("%s (%d ms)", e.event_id, e.latency_ms)
    )
    return F.concat_ws(
        "\n",
        F.format_string(
            "%s from %s to %s UTC",
            F.replace(F.initcap("symptom"), F.lit("_"), F.lit(" ")),
            format_utc_minute("episode_start"),
            format_utc_minute("episode_end"),
        ),
        F.format_string("What: %s (%.0f deviations).", description, "score"),
        F.format_string("Cause: %s.", cause),
        F.format_string(
            "Severity: %s, %.0f%% of all traffic; %d event(s) of %d user(s), %d error(s).",
            "severity",
            F.col("traffic_share") * 100,
            "events",
            "users",
            "errors",
        ),
        F.format_string(
            "Examples: %s.", F.coalesce(F.array_join(examples, ", "), F.lit("none"))
        ),
    )


def build_incident_reports(
    events: DataFrame,
    dimensions: Sequence[str] = CAUSE_DIMENSIONS,
    max_examples: int = 3,
) -> DataFrame:
    """Enrich :func:`search.find_incidents` with impact, severity, example events and a text report."""
    incidents = search.find_incidents(events, dimensions)
    incident_events = materialize(_join_incident_events(incidents, events, dimensions))
    impact = incident_events.groupBy(*INCIDENT_KEY).agg(*evidence.impact_aggregates())
    with_impact = join_null_safe(incidents, impact, INCIDENT_KEY, "left")
    with_severity = with_impact.fillna(
        0, ["events", "users", "sessions", "errors"]
    ).withColumn("severity", _classify_severity())
    return join_null_safe(
        with_severity,
        _select_example_events(incident_events, max_examples),
        INCIDENT_KEY,
        "left",
    ).select(
        *with_severity.columns,
        F.coalesce("examples.event_id", F.array()).alias("example_event_ids"),
        _format_report().alias("report"),
    )
