"""Tests for incident reports on three days of synthetic traffic, with and without injected faults."""

import random
from collections.abc import Callable

import pytest

from tests.compare import assert_rows, collect_sorted_rows
from tests.rows import at, event, frame
from watchtide.operators.diagnosis.report import build_incident_reports
from watchtide.operators.diagnosis.search import find_incidents
from watchtide.operators.diagnosis.symptoms import (
    detect_abnormal_steps,
    compute_value_totals,
)
from watchtide.schemas import EVENT_SCHEMA
from watchtide.sources.scratch import materialize

MINUTES_PER_DAY = 1440


def generate_normal_traffic() -> list[dict]:
    """Generate fault-free traffic with 3x volume after noon and an app version rollout on the second day."""
    rng = random.Random(9)
    return [
        {
            "offset": offset,
            "feature": rng.choice(["search", "cart", "help"]),
            "region": rng.choice(["north", "south", "east", None]),
            "os": rng.choice(["ios", "web"]),
            "app_version": (
                "2.0.0" if offset > MINUTES_PER_DAY * (1 + rng.random()) else "1.0.0"
            ),
            "user_id": f"user{rng.randrange(5000)}",
            "event_type": "error" if rng.random() < 0.03 else "page_view",
            "latency_ms": rng.randrange(80, 160),
        }
        for offset in range(3 * MINUTES_PER_DAY)
        for _ in range(12 if offset % MINUTES_PER_DAY >= 720 else 4)
    ]


def make_events_df(spark, rows: list[dict]):
    return frame(
        spark,
        [event(f"e{n}", at(row["offset"]), **row) for n, row in enumerate(rows)],
        EVENT_SCHEMA,
    )


def make_row_filter(start: int, end: int, **field_values) -> Callable[[dict], bool]:
    return (
        lambda row: start <= row["offset"] < end and field_values.items() <= row.items()
    )


@pytest.fixture(scope="module")
def reports(spark):
    rows = generate_normal_traffic()
    faults = [
        (make_row_filter(3660, 3720, region="south"), {"latency_ms": 3000}),
        (make_row_filter(3675, 3705, os="ios"), {"event_type": "error"}),
        (make_row_filter(900, 930, region=None), {"event_type": "error"}),
        (make_row_filter(60, 90), {"latency_ms": 1000}),
    ]
    for is_affected, overrides in faults:
        for row in filter(is_affected, rows):
            row.update(overrides)
    rows += list(filter(make_row_filter(2220, 2250, feature="cart"), rows)) * 8
    stuck_client_row = {
        **rows[0],
        "offset": 300,
        "feature": "help",
        "user_id": "stuck",
        "event_type": "error",
    }
    rows += [{**stuck_client_row, "os": "tv"}] * 30 + [
        {**row, "os": "tv"} for row in rows[2000:2400]
    ]
    return build_incident_reports(make_events_df(spark, rows))


def test_daily_seasonality_and_version_rollout_are_not_incidents(spark):
    assert find_incidents(make_events_df(spark, generate_normal_traffic())).isEmpty()


def test_each_fault_is_reported_once_with_root_cause(reports):
    expected = [
        ("latency_regression", "region", "south", at(3660), at(3720)),
        ("error_burst", "os", "ios", at(3675), at(3705)),
        ("error_burst", "region", None, at(900), at(930)),
        ("latency_regression", "all", None, at(60), at(90)),
        ("traffic_spike", "feature", "cart", at(2220), at(2250)),
        ("error_burst", "os", "tv", at(300), at(315)),
    ]
    assert_rows(reports, expected, *reports.columns[:5])


def test_single_user_incident_is_minor_despite_high_traffic_share(reports):
    stuck_client_df = reports.where("cause_value = 'tv'")
    assert_rows(
        stuck_client_df, [(1 / 3, 1, "minor")], "traffic_share", "users", "severity"
    )


def test_report_is_formatted_as_plain_text(reports):
    ((text,),) = collect_sorted_rows(reports.where("cause_dimension = 'all'"), "report")
    title, summary, *details = text.splitlines()
    assert title == "Latency regression from 2025-01-20 01:00 to 2025-01-20 01:30 UTC"
    assert summary.startswith(
        "What: typical latency reached 1000 ms against a usual 120 ms ("
    )
    assert details == [
        "Cause: none stands out.",
        "Severity: critical, 100% of all traffic; 120 event(s) of 118 user(s), 3 error(s).",
        "Examples: e240 (1000 ms), e241 (1000 ms), e242 (1000 ms).",
    ]


@pytest.fixture(scope="module")
def crowded(spark):
    """Build incident reports for traffic with concurrent latency faults, an outage and a conversion drop."""
    rng, rows = random.Random(3), generate_normal_traffic()
    latency_faults = [
        (make_row_filter(780, 840, region="east"), 1000),
        (make_row_filter(780, 840, region="south"), 9000),
        *(
            (make_row_filter(1080, 1140, region=region), 3000)
            for region in ("north", "south")
        ),
        *(
            (make_row_filter(2400, 2460, region=region), 3000)
            for region in ("north", "south", "east")
        ),
        (make_row_filter(2700, 2760, region="east"), 3000),
        (make_row_filter(2700, 2760, feature="help"), 2000),
    ]
    for is_affected, latency in latency_faults:
        for row in filter(is_affected, rows):
            row["latency_ms"] = latency
    for n, row in enumerate(rows[::6]):
        is_abandoned = make_row_filter(3720, 3840, os="web")(row) or rng.random() < 0.2
        event_types = ["checkout"] if is_abandoned else ["checkout", "payment"]
        rows += [
            {**row, "session_id": f"buyer{n}", "event_type": event_type}
            for event_type in event_types
        ]
    return build_incident_reports(
        make_events_df(
            spark,
            [
                row
                for row in rows
                if not make_row_filter(1500, 1800, region="north")(row)
            ],
        )
    )


def test_concurrent_faults_are_all_reported(crowded):
    regions_by_start = {
        780: ["east", "south"],
        1080: ["north", "south"],
        2400: ["north", "south", "east"],
    }
    expected = [
        ("region", region, at(start), at(start + 60))
        for start in regions_by_start
        for region in regions_by_start[start]
    ]
    expected += [
        ("region", "east", at(2700), at(2760)),
        ("feature", "help", at(2700), at(2760)),
    ]
    assert_rows(
        crowded.where("symptom NOT LIKE '%drop'"), expected, *crowded.columns[1:5]
    )


def test_outage_and_conversion_drop_each_produce_one_report(crowded):
    expected = [
        ("traffic_drop", "region", "north", at(1500), at(1800)),
        ("conversion_drop", "os", "web", at(3720), at(3840)),
    ]
    assert_rows(crowded.where("symptom LIKE '%drop'"), expected, *crowded.columns[:5])
    outage_df = crowded.where("symptom = 'traffic_drop' AND severity != 'minor'")
    assert_rows(outage_df, [(0.0, 0, [])], "observed", "events", "example_event_ids")


def test_detects_outage_in_latest_hours_of_year_long_history(spark):
    end = 365 * MINUTES_PER_DAY
    counts = {
        (offset, region): 200
        for offset in range(0, end, 15)
        for region in ("north", "south")
    }
    for offset in range(end - 180, end, 15):
        del counts[offset, "north"]
    # Add an incomplete window, future-dated events from clock skew, and a high-volume client with a wrong clock.
    counts |= {
        (end, "south"): 60,
        (end + 15, "north"): 2,
        (end + 30, "south"): 1,
        (end + 600, "south"): 200,
    }
    rows = [
        (at(offset), region, count, 0, 0.0, 0.0, 0, 0)
        for (offset, region), count in counts.items()
    ]
    aggregates_df = spark.createDataFrame(
        rows,
        "window_start timestamp, region string, events long, errors long,"
        " log_latency double, log_latency_squared double, checkouts long, converted long",
    )
    drops_df = detect_abnormal_steps(
        materialize(compute_value_totals(aggregates_df, ["region"])),
        threshold=6,
        min_factor=3,
        min_events=20,
    )
    expected = [
        ("traffic_drop", "north", at(offset)) for offset in range(end - 180, end, 15)
    ]
    assert_rows(drops_df, expected, "symptom", "dimension_value", "window_start")
