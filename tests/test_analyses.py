"""Operator tests on small inputs whose expected results are known by construction."""

import math
import random

import numpy as np
import pytest

from tests.compare import assert_rows, collect_sorted_rows
from tests.rows import at, event, frame, minute, record, window
from watchtide.operators import alerts, anomalies
from watchtide.operators.audits.lateness import estimate_late_data_loss
from watchtide.operators.audits.spelling import find_spelling_variants
from watchtide.operators.audits.topic import audit_partitions
from watchtide.operators.behaviour.conversion import (
    compute_conversion_by_latency,
    compute_funnel,
)
from watchtide.operators.behaviour.users import find_heavy_hitters, compute_user_peaks
from watchtide.operators.detection import robust, sequential
from watchtide.operators.detection.budget import detect_budget_burns
from watchtide.operators.detection.business import score_release_canaries
from watchtide.operators.detection.comparison import evaluate_detectors
from watchtide.operators.detection.shifts import detect_level_shifts
from watchtide.operators.diagnosis.attribution import compute_distribution_drift
from watchtide.operators.diagnosis.correlation import compute_latency_correlations
from watchtide.operators.diagnosis.failure_domains import find_failure_domains
from watchtide.operators.diagnosis.failures import (
    rank_error_causes,
    rank_abandoned_checkout_causes,
)
from watchtide.operators.diagnosis.scope import classify_anomaly_scopes
from watchtide.operators.diagnosis.segments import find_slow_segments
from watchtide.operators.freshness import find_data_gaps
from watchtide.operators.metrics import compute_window_metrics
from watchtide.schemas import (
    ALERT_LOG_SCHEMA,
    EVENT_SCHEMA,
    GOLD,
    INCIDENT_LABEL_SCHEMA,
    RECORD_SCHEMA,
)
from watchtide.session import setting


def test_window_p95_uses_exact_rank_for_every_sample_size(spark):
    sizes = range(1, 130)
    rows = [
        event(f"{n}-{x}", at(n), latency_ms=x) for n in sizes for x in range(1, n + 1)
    ]
    expected = [(n, math.ceil(n * 95 / 100)) for n in sizes]
    assert_rows(
        compute_window_metrics(frame(spark, rows, EVENT_SCHEMA)),
        expected,
        "events_count",
        "p95_latency_ms",
    )


def test_anomaly_flag_is_nullable_and_needs_eleven_rows_to_trigger(spark):
    rows = [minute(0, feature="single"), minute(0, region=None)]
    for size in (10, 11):
        rows += [
            minute(n, 10 if n else 99, feature=f"flat latency {size}")
            for n in range(size)
        ]
        rows += [
            minute(n, 10 if n else 99, n, feature=f"both vary {size}")
            for n in range(size)
        ]
    scored_df = anomalies.score_within_series(frame(spark, rows, GOLD))
    expected_flags = {
        "single": None,
        "flat latency 10": None,
        "flat latency 11": True,
        "both vary 10": False,
        "both vary 11": True,
    }
    assert_rows(
        scored_df.where(scored_df.window_start == at(0)),
        expected_flags.items(),
        "feature",
        "is_anomaly",
    )


def test_latency_symptom_takes_precedence_when_scores_tie(spark):
    rows = [minute(n, 10 if n else 99, 500 if n else 1) for n in range(14)]
    tiers_df = anomalies.assign_severity_tiers(frame(spark, rows, GOLD))
    assert_rows(
        tiers_df, [("anomaly", "latency_drop", 1)], "severity", "symptom", "day_rank"
    )


def test_sigma_clipping_iterates_until_convergence(spark):
    rows = [minute(n, 4 ** max(0, n - 39)) for n in range(60)]
    baselines_df = robust.compute_clipped_baselines(frame(spark, rows, GOLD)).drop(
        "feature", "region"
    )
    expected = [
        ("events_count", 40, 20, 20, 1.0, 0.0),
        ("p95_latency_ms", 60, 0, 0, 100.0, 0.0),
    ]
    assert_rows(baselines_df, expected)


def test_sequential_operators_are_independent_of_arrow_batch_size(spark):
    rng = random.Random(4)
    midnight_offsets = [day * 1440 + n for day in range(3) for n in range(-20, 20)]
    rising_latency_rows = [
        minute(offset, p95=rng.randrange(50) + n)
        for n, offset in enumerate(midnight_offsets)
    ]
    metrics_df = frame(spark, rising_latency_rows, GOLD)
    escalated_rows = [
        window(offset, escalated_at=at()) for offset in rng.sample(midnight_offsets, 99)
    ]
    alert_log_df = frame(spark, escalated_rows, ALERT_LOG_SCHEMA)

    def run_operators():
        yield sequential.score_ewma(metrics_df)
        yield sequential.detect_cusum_alarms(metrics_df, at(0))
        yield alerts.throttle_notifications(alert_log_df)

    expected = [collect_sorted_rows(result) for result in run_operators()]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "3"):
        assert (
            all(expected)
            and [collect_sorted_rows(result) for result in run_operators()] == expected
        )


def test_suppressed_alerts_do_not_extend_cooldown(spark):
    rows = [window(n, escalated_at=at()) for n in (0, 0, 20, 29, 30, 70)] + [
        window(65, replayed_at=at())
    ]
    notifications_df = alerts.throttle_notifications(
        frame(spark, rows, ALERT_LOG_SCHEMA)
    ).drop("feature", "region")
    assert_rows(
        notifications_df, [(at(0), 2, at(29)), (at(30), 0, None), (at(70), 0, None)]
    )


def test_gap_equal_to_threshold_is_not_reported(spark):
    rows = [minute(0), minute(16, 7), minute(33), minute(3, 2, region=None)]
    gaps_df = find_data_gaps(frame(spark, rows, GOLD)).drop("feature")
    assert_rows(
        gaps_df,
        [("north", at(17), at(33), 16, False, 7), (None, at(4), at(34), 30, True, 2)],
    )


@pytest.mark.parametrize("block_size", [1, 4, 1000])
def test_partition_audit_counts_faults_at_block_boundaries_once(spark, block_size):
    time_by_offset = {2: 0, 3: 5, 4: 4, 7: 4, 8: 3, 20: 9}
    rows = [
        record(offset, b"ab", broker_time=at(time))
        for offset, time in time_by_offset.items()
    ]
    audit_df = audit_partitions(frame(spark, rows, RECORD_SCHEMA), block_size)
    assert_rows(audit_df, [(0, 6, 2, 20, 2, 13, 2, 12, None, 0)])


def test_funnel_steps_count_only_in_order(spark):
    event_types = {"v": "page_view", "c": "checkout", "p": "payment"}
    expected_steps = {
        "vcp": (1, 1),
        "cvp": (0, 0),
        "vpc": (1, 0),
        "cvcpc": (1, 1),
        "cvpc": (1, 0),
    }
    rows = [
        event(
            f"{path}{n}",
            at(n),
            event_type=event_types[step],
            session_id=path,
            region=path,
        )
        for path in [*expected_steps, "cp"]
        for n, step in enumerate(path)
    ]
    expected = [(path, 1, *steps) for path, steps in expected_steps.items()]
    assert_rows(
        compute_funnel(frame(spark, rows, EVENT_SCHEMA)),
        expected,
        "region",
        "viewed",
        "checked_out",
        "paid",
    )


def test_user_peak_is_independent_of_window_alignment(spark):
    starts = range(0, 600, 17)
    rows = [
        event(f"{start}-{n}", at(seconds=start + second), user_id=str(start))
        for start in starts
        for n, second in enumerate([0, 30, 30, 59, 60, 200])
    ]
    expected = [(str(start), 6, 4, at(seconds=start + 59)) for start in starts]
    assert_rows(compute_user_peaks(frame(spark, rows, EVENT_SCHEMA)), expected)


def test_finds_heavy_hitters_when_users_exceed_sketch_capacity(spark):
    user_expr = """CASE WHEN id < 10000 THEN 'first' WHEN id >= 190000 THEN 'last'
                   WHEN id % 30 = 0 THEN 'small' ELSE string(id) END"""
    events_df = spark.range(200_000).selectExpr(
        f"{user_expr} AS user_id", "timestamp_seconds(0) AS event_time"
    )
    estimates = dict(
        collect_sorted_rows(
            find_heavy_hitters(events_df), "user_id", "estimated_events"
        )
    )
    assert estimates == pytest.approx({"first": 10_000, "last": 10_000}, abs=500)


@pytest.mark.parametrize(("tile_size", "level"), [(2, 0), (256, 2_000_000_000)])
def test_correlations_match_numpy_across_tiles_days_and_large_values(
    spark, tile_size, level
):
    rng = random.Random(5)
    series = {
        f: {n: rng.randrange(9) for n in rng.sample(range(-20, 20), 30)}
        for f in "abcde"
    }
    rows = [
        minute(n, p95=level + x, feature=f)
        for f in series
        for n, x in series[f].items()
    ]
    expected = []
    for a, b in [(a, b) for a in series for b in series if a < b]:
        paired_values = [
            (series[a][n], series[b][n]) for n in series[a].keys() & series[b].keys()
        ]
        expected.append(
            (
                "north",
                a,
                b,
                len(paired_values),
                float(np.corrcoef(np.transpose(paired_values))[0, 1]),
            )
        )
    assert_rows(
        compute_latency_correlations(frame(spark, rows, GOLD), tile_size=tile_size),
        expected,
    )


def test_failure_domains_are_transitive_and_ignore_single_shared_outage(spark):
    failures = {
        "a": [0, 1, 2],
        "twin of a": [0, 1, 2],
        "b": [0, 2, 3],
        "c": [0, 3],
        "outage and noise": [0, 9],
        "outage only": [0],
        "outage only too": [0],
    }
    rows = [
        minute(n, p95=900 if n in failures[f] else 1, feature=f)
        for f in failures
        for n in range(60)
    ]
    link_counts = {"a": 2, "twin of a": 2, "b": 3, "c": 1}
    expected = [
        (f, link_counts[f], 4, "a") if f in link_counts else (f, 0, 1, f)
        for f in failures
    ]
    domains_df = find_failure_domains(frame(spark, rows, GOLD))
    assert_rows(domains_df, expected, "feature", "links", "group_size", "group_feature")


@pytest.mark.parametrize("min_percent", [5, 30])
def test_failure_domains_find_all_links_among_overlapping_outages(spark, min_percent):
    rng = random.Random(8)
    failures = {
        f"f{n}": set(rng.sample(range(45), rng.randint(1, 25))) for n in range(40)
    }
    rows = [
        minute(n, p95=900 if n in failures[f] else 1, feature=f)
        for f in failures
        for n in range(300)
    ]

    def is_linked(a: set, b: set) -> bool:
        return len(a & b) >= 2 and 100 * len(a & b) >= min_percent * len(a | b)

    expected = [
        (f, sum(is_linked(failures[f], failures[g]) for g in failures if g != f))
        for f in failures
    ]
    domains_df = find_failure_domains(frame(spark, rows, GOLD), min_percent=min_percent)
    assert_rows(domains_df, expected, "feature", "links")


def test_anomaly_scope_is_classified_by_concurrent_anomalies(spark):
    def is_anomalous(offset: int, feature: str, region: str) -> bool:
        is_target_series = (feature, region) == ("a", "w")
        return {0: is_target_series, 1: region == "w", 2: feature == "a", 3: True}.get(
            offset, False
        )

    series_keys = [
        {"feature": feature, "region": region}
        for feature in "abcd"
        for region in "wxyz"
    ]
    rows = [
        minute(n, p95=900 if is_anomalous(n, **key) else 1, **key)
        for key in series_keys
        for n in range(60)
    ]
    scopes_df = (
        classify_anomaly_scopes(frame(spark, rows, GOLD))
        .groupBy("window_start", "scope")
        .count()
    )
    expected = [
        (at(0), "series", 1),
        (at(1), "region", 4),
        (at(2), "feature", 4),
        (at(3), "fleet", 16),
    ]
    assert_rows(scopes_df, expected)


def test_burn_rate_alert_requires_both_windows_and_clears_after_outage(spark):
    rows = [
        event(str(n), at(n), event_type="error" if 300 <= n < 315 else None)
        for n in range(480)
    ]
    burns_df = detect_budget_burns(frame(spark, rows, EVENT_SCHEMA))
    expected = [
        (at(310), "fast_burn", 60, 10, 100.0),
        (at(315), "fast_burn", 60, 15, 100.0),
    ]
    assert_rows(
        burns_df,
        expected,
        "check_time",
        "rule",
        "events",
        "bad_events",
        "recent_burn_rate",
    )


def test_spelling_variants_normalize_case_whitespace_and_unicode_but_not_accents(spark):
    counts = {"caf\u00e9": 3, "cafe\u0301": 2, " CAF\u00c9": 1, "cafe": 1, None: 1}
    rows = [
        event(f"{name}{n}", at(), feature=name)
        for name in counts
        for n in range(counts[name])
    ]
    variants_df = find_spelling_variants(frame(spark, rows, EVENT_SCHEMA))
    expected = [("cafe\u0301", 2, "caf\u00e9"), (" CAF\u00c9", 1, "caf\u00e9")]
    assert_rows(variants_df, expected, "dimension_value", "events", "usual_value")


def test_root_cause_ranks_above_overlapping_segments(spark):
    def make_request(n: int) -> dict:
        os, region = ("ios", "web")[n % 2], "abcde"[n % 5]
        failed = n % 97 == 0 or (region == "c" and 600 <= n < 720)
        return event(
            str(n),
            at(n / 2),
            os=os,
            region=region,
            event_type="error" if failed else None,
        )

    causes_df = rank_error_causes(
        frame(spark, [make_request(n) for n in range(1200)], EVENT_SCHEMA)
    )
    columns = "window_start", "dimension", "dimension_value", "failures"
    assert_rows(
        causes_df.where("cause_rank = 1"), [(at(300), "region", "c", 24)], *columns
    )
    assert causes_df.where("dimension = 'os'").count() == 2


def test_abandoned_checkouts_can_be_attributed_to_release_without_history(spark):
    def make_funnel_event(event_type: str, n: int, **fields) -> dict:
        return event(
            f"{event_type}{n}",
            at(n % 200),
            event_type=event_type,
            session_id=str(n),
            **fields,
        )

    rows = [
        make_funnel_event(event_type, n)
        for n in range(200)
        for event_type in ("checkout", "payment")
    ]
    rows += [
        make_funnel_event("checkout", n, app_version="2.0.0") for n in range(200, 205)
    ]
    causes_df = rank_abandoned_checkout_causes(
        frame(spark, rows, EVENT_SCHEMA), ["app_version"]
    )
    columns = "window_start", "dimension_value", "attempts", "failures"
    assert_rows(causes_df, [(at(0), "2.0.0", 5, 5)], *columns)


def test_level_shift_detection_finds_change_point_and_ignores_short_spike(spark):
    rows = [
        minute(n, p95=149 if n >= 240 else 99, feature="shifted") for n in range(600)
    ]
    rows += [
        minute(n, p95=9000 if n == 300 else 99, feature="spiky") for n in range(600)
    ]
    rows += [minute(n, feature="too short") for n in range(119)]
    shifts_df = detect_level_shifts(frame(spark, rows, GOLD))
    assert_rows(shifts_df, [("shifted", True), ("spiky", False)], "feature", "is_shift")
    assert_rows(
        shifts_df.where("is_shift"),
        [("shifted", "north", at(240), 240, 360, 99, 149, 0.5, True)],
    )


def test_canary_is_not_flagged_for_unrelated_outage_during_rollout(spark):
    def make_requests(
        version: str, hour: int, count: int, errors: int, os: str
    ) -> list[dict]:
        event_types = ["error"] * errors + ["page_view"] * (count - errors)
        return [
            event("e", at(60 * hour), event_type=t, os=os, app_version=version)
            for t in event_types
        ]

    rows = make_requests("old", 0, 900, 9, "ios") + make_requests(
        "new", 0, 100, 1, "ios"
    )
    rows += make_requests("old", 1, 100, 50, "ios") + make_requests(
        "new", 1, 900, 450, "ios"
    )
    rows += make_requests("old", 0, 900, 9, "web") + make_requests(
        "new", 0, 100, 11, "web"
    )
    expected = [
        ("ios", "old", 59, 59.0, False),
        ("ios", "new", 451, 451.0, False),
        ("web", "old", 9, 18.0, False),
        ("web", "new", 11, 2.0, True),
    ]
    assert_rows(
        score_release_canaries(frame(spark, rows, EVENT_SCHEMA)).drop(
            "compared_events", "zscore"
        ),
        expected,
    )


def test_detectors_are_evaluated_over_same_period_and_per_incident_kind(spark):
    incidents = [
        (-50, -40, "slow"),
        (-5, 5, "slow"),
        (10, 20, "slow"),
        (30, 40, "slow"),
        (50, 60, "spike"),
    ]
    labels = [
        window(0, incident_id=n, started_at=at(start), ended_at=at(end), kind=kind)
        for n, (start, end, kind) in enumerate(incidents)
    ]
    flagged_offsets = {"latency": [-45, 2, 13, 14, 99], "silent": []}
    flag_dfs = {
        name: frame(spark, list(map(minute, offsets)), GOLD)
        for name, offsets in flagged_offsets.items()
    }
    expected = [
        ("latency", "all", 3, 1, 1 / 3, 3.0, 4, 3, 0.75),
        ("latency", "slow", 2, 1, 0.5, 3.0, 4, 3, 0.75),
        ("latency", "spike", 1, 0, 0.0, None, 4, 3, 0.75),
        *(
            ("silent", *kind_count, 0, 0.0, None, 0, 0, None)
            for kind_count in (("all", 3), ("slow", 2), ("spike", 1))
        ),
    ]
    assert_rows(
        evaluate_detectors(
            flag_dfs, frame(spark, labels, INCIDENT_LABEL_SCHEMA), since=at(0)
        ),
        expected,
    )


def test_episode_ends_one_minute_after_last_window_start_regardless_of_window_end(
    spark,
):
    alert_log_df = frame(
        spark,
        [window(0, 45), window(10, 7), window(10), window(21, -3)],
        ALERT_LOG_SCHEMA,
    )
    expected = [(at(0), at(11), 2, 11), (at(21), at(22), 1, 1)]
    assert_rows(
        alerts.episodes(alert_log_df),
        expected,
        "episode_start",
        "episode_end",
        "windows",
        "duration_minutes",
    )


def test_sessions_are_bucketed_by_latency_up_to_first_checkout(spark):
    sessions = {
        "quick": [
            (0, "page_view", 50),
            (1, "checkout", 149),
            (2, "checkout", 9000),
            (31, "payment", 9000),
        ],
        "too late": [(1, "page_view", 50), (1, "checkout", 150), (31.1, "payment", 1)],
        "browses": [(0, "page_view", 5000)],
    }
    rows = [
        event(
            "e",
            at(offset),
            session_id=session_id,
            event_type=event_type,
            latency_ms=latency,
        )
        for session_id, steps in sessions.items()
        for offset, event_type, latency in steps
    ]
    assert_rows(
        compute_conversion_by_latency(frame(spark, rows, EVENT_SCHEMA)),
        [(0, 1, 1, 1.0, 2.0), (100, 1, 0, 0.0, 0.0)],
    )


def test_event_is_dropped_once_watermark_reaches_its_window_end(spark):
    """The first batch arrives before midnight and sets the max event time to minute -2."""
    times = [(-2, -1), (-500, -1), (-7.5, 3), (-7.2, 3), (-7, 3)]
    rows = [
        event("e", at(event_time), ingest_ts=at(ingest_time).isoformat())
        for event_time, ingest_time in times
    ]
    losses_df = estimate_late_data_loss(
        frame(spark, [*rows, event("e", at(), ingest_ts=None)], EVENT_SCHEMA),
        [1, 5, 10],
    )
    assert_rows(losses_df, [(1, 5, 3, 0.6, 2), (5, 5, 2, 0.4, 1), (10, 5, 0, 0.0, 0)])


def test_drift_is_half_a_bit_when_half_the_distribution_changes(spark):
    os_by_day = {0: ["ios", "web"], 1: ["ios", None], 3: ["tv"]}
    rows = [
        event("e", at(days=day), os=os)
        for day, os_values in os_by_day.items()
        for os in os_values
    ]
    drift_df = compute_distribution_drift(frame(spark, rows, EVENT_SCHEMA)).where(
        "dimension IN ('os', 'region')"
    )
    day = at(days=1).date()
    assert_rows(
        drift_df,
        [
            (day, "os", 0.5, None, 0.0, 0.5, 1),
            (day, "region", 0.0, "north", 1.0, 1.0, 0),
        ],
    )


def test_slow_segment_is_a_dimension_pair_when_neither_value_qualifies_alone(spark):
    slow_counts = {("ios", "a"): 7, ("ios", "b"): 2, ("web", "a"): 2, ("web", "b"): 2}
    rows = [
        event("e", at(), os=os, region=region, latency_ms=1999 + (n < count))
        for (os, region), count in slow_counts.items()
        for n in range(10)
    ]
    assert_rows(
        find_slow_segments(frame(spark, rows, EVENT_SCHEMA)),
        [(at(), None, "a", "ios", None, 10, 7, 30, 6, 3.5)],
    )
