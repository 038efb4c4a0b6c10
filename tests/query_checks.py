"""Plain Python checks for queries whose results cannot be expressed exactly in SQL."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from fractions import Fraction
from statistics import fmean, stdev, variance

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows, run_sql
from watchtide.functions.time import read_iso
from watchtide.models.clusters import PROFILE_EVENT_TYPES
from watchtide.models.incidents import MODEL_INPUTS
from watchtide.plans.catalog import get_all_queries, load_query_sql

CHECKS = {}

TEN_MINUTES = timedelta(minutes=10)


def check(function):
    CHECKS[function.__name__] = function
    return function


def january_date(day: int) -> datetime:
    return datetime(2025, 1, day, tzinfo=timezone.utc)


def read(folder: str, table: str) -> list[dict]:
    """Read a table's rows, flattening nested fields to their leaf names."""
    flattened = pq.read_table(f"{folder}/{table}.parquet").flatten()
    return flattened.rename_columns(
        [name.rpartition(".")[2] for name in flattened.column_names]
    ).to_pylist()


def grouped(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def series_of(row: dict) -> tuple:
    return row["feature"], row["region"]


def read_gold_by_series(folder: str) -> dict[tuple, list[dict]]:
    rows = sorted(read(folder, "gold_metrics"), key=lambda row: row["window_start"])
    return grouped((row for row in rows if None not in series_of(row)), series_of)


def hour_of(row: dict) -> datetime:
    return row["event_time"].replace(minute=0, second=0, microsecond=0)


def read_valid_bronze(folder: str) -> list[dict]:
    rows = read(folder, "bronze_events")
    complete_rows = [
        r for r in rows if None not in (r["event_id"], r["event_time"], r["latency_ms"])
    ]
    return [row for row in complete_rows if row["latency_ms"] >= 0]


def get_on_time_events_by_id(folder: str) -> dict[str, list[tuple]]:
    """Return (delivery, event_time, latency_ms) for each valid, on-time row, grouped by event ID."""

    def get_delivery_number(row: dict) -> int:
        try:
            return 1 + sum(
                read_iso(row["ingest_ts"]) >= january_date(day) for day in (18, 20)
            )
        except ValueError:
            return 3

    events_by_id = defaultdict(list)
    max_event_time = None
    for delivery, rows in sorted(
        grouped(read_valid_bronze(folder), get_delivery_number).items()
    ):
        for row in rows:
            if (
                max_event_time is None
                or row["event_time"] > max_event_time - TEN_MINUTES
            ):
                events_by_id[row["event_id"]].append(
                    (delivery, row["event_time"], row["latency_ms"])
                )
        max_event_time = max(
            [row["event_time"] for row in rows]
            + ([max_event_time] if max_event_time else [])
        )
        max_event_time -= timedelta(microseconds=max_event_time.microsecond % 1000)
    return events_by_id


def group_result_by_event_id(result: pa.Table) -> dict[str, list[tuple]]:
    by_id = grouped(result.sort_by("delivery").to_pylist(), lambda row: row["event_id"])
    return {
        key: [tuple(row.values())[1:] for row in rows] for key, rows in by_id.items()
    }


@check
def silver_clean_stream(result, folder):
    def serialize_row(row: dict) -> str:
        return repr({**row, "event_time": row["event_time"].timestamp()})

    valid_rows = read_valid_bronze(folder)
    assert sorted(result["event_id"].to_pylist()) == sorted(
        {row["event_id"] for row in valid_rows}
    )
    assert set(map(serialize_row, result.to_pylist())) <= set(
        map(serialize_row, valid_rows)
    )


@check
def silver_dedup_bounded_state(result, folder):
    on_time_by_id = get_on_time_events_by_id(folder)
    actual_by_id = group_result_by_event_id(result)
    assert actual_by_id.keys() == on_time_by_id.keys()
    for event_id, rows in actual_by_id.items():
        assert set(rows) <= set(on_time_by_id[event_id])
        assert rows[0][0] == on_time_by_id[event_id][0][0]
        for earlier, later in zip(rows, rows[1:]):
            assert later[0] > earlier[0] and later[1] > earlier[1] + TEN_MINUTES


@check
def silver_restart_late_rows(result, folder):
    silver_dedup_bounded_state(result, folder)
    assert result.num_rows == len(group_result_by_event_id(result))


@check
def silver_compaction_by_date(result, folder):
    rows = pq.read_table(f"{folder}/silver_events.parquet").to_pylist()
    expected_manifest = [
        (
            day,
            len(events),
            min(row["event_time"] for row in events),
            max(row["event_time"] for row in events),
            sum(row["metrics"]["latency_ms"] for row in events),
            sum(row["product"] is None for row in events),
        )
        for day, events in grouped(rows, lambda row: row["event_time"].date()).items()
    ]
    assert_rows(result.drop_columns("files"), expected_manifest)
    assert all(file_count >= 1 for file_count in result["files"].to_pylist())


@check
def event_republish_encode(result, folder):
    def to_expected_payload(value):
        if isinstance(value, dict):
            return {
                key: to_expected_payload(field)
                for key, field in value.items()
                if field is not None
            }
        return (
            json.dumps(value)
            if isinstance(value, float) and not math.isfinite(value)
            else value
        )

    events = pq.read_table(f"{folder}/silver_events.parquet").drop_columns("event_time")
    messages = {row["event_id"]: row for row in result.to_pylist()}
    assert result.num_rows == events.num_rows
    for row in events.to_pylist():
        message = messages[row["event_id"]]
        assert message["record_key"] == (
            None if row["user_id"] is None else row["user_id"].encode()
        )
        assert json.loads(message["record_value"]) == to_expected_payload(row)


@check
def latency_quantiles_approx(result, folder):
    groups = defaultdict(list)
    for row in read(folder, "silver_events"):
        for period in (
            ("hour", hour_of(row)),
            ("day", hour_of(row).replace(hour=0)),
            ("all", None),
        ):
            groups[*period, row["feature"]].append(row["latency_ms"])
    assert result.num_rows == len(groups)
    for row in result.to_pylist():
        latencies = sorted(groups[row["grain"], row["period_start"], row["feature"]])
        n = len(latencies)
        assert row["events"] == n
        for percentile in (50, 95, 99):
            min_rank = max(1, math.ceil((percentile - 0.5) * n / 100) - 1)
            max_rank = min(n, math.ceil((percentile + 0.5) * n / 100) + 1)
            assert (
                latencies[min_rank - 1]
                <= row[f"p{percentile}_ms"]
                <= latencies[max_rank - 1]
            )


@check
def active_users_approx(result, folder):
    daily_events = grouped(
        read(folder, "silver_events"), lambda r: (r["event_time"].date(), r["region"])
    )
    assert result.num_rows == len(daily_events)
    for row in result.to_pylist():
        assert row["events"] == len(daily_events[row["event_date"], row["region"]])
        for column, num_days in ("daily_users", 1), ("weekly_users", 7):
            window_events = [
                daily_events[row["event_date"] - timedelta(n), row["region"]]
                for n in range(num_days)
            ]
            exact_count = len(
                {event["user_id"] for events in window_events for event in events}
                - {None}
            )
            assert abs(row[column] - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


@check
def heavy_hitter_users(result, folder):
    events = [
        row for row in read(folder, "silver_events") if row["user_id"] is not None
    ]
    hourly_totals = Counter(map(hour_of, events))
    user_counts = Counter((hour_of(row), row["user_id"]) for row in events)
    reported = {
        (row["window_start"], row["user_id"]): row for row in result.to_pylist()
    }
    assert {
        key for key, n in user_counts.items() if n * 20 >= hourly_totals[key[0]]
    } <= reported.keys()
    for key, row in reported.items():
        assert row["hour_events"] == hourly_totals[key[0]] <= user_counts[key] * 25
        assert (
            abs(row["estimated_events"] - user_counts[key]) * 100 <= row["hour_events"]
        )


@check
def clipped_baselines(result, folder):
    expected = []
    for series, rows in read_gold_by_series(folder).items():
        for metric in ("events_count", "p95_latency_ms"):
            values, iterations = [Fraction(row[metric]) for row in rows], 0
            while len(values) > 1:
                mean, max_squared_deviation = sum(values) / len(values), 9 * variance(
                    values
                )
                inliers = [
                    value
                    for value in values
                    if (value - mean) ** 2 <= max_squared_deviation
                ]
                if inliers == values:
                    break
                values, iterations = inliers, iterations + 1
            stats = len(values), len(rows) - len(values), iterations, fmean(values)
            expected.append(
                (*series, metric, *stats, stdev(values) if len(values) > 1 else None)
            )
    assert_rows(result, expected)


def compute_expected_ewma(folder: str) -> list[tuple]:
    expected = []
    for series, rows in read_gold_by_series(folder).items():
        mean, std = rows[0]["p95_latency_ms"], 0.0
        for prior_count, row in enumerate(rows):
            deviation = row["p95_latency_ms"] - mean
            score = deviation / std if prior_count >= 15 and std >= 0.001 else None
            baseline = (float(mean), std) if prior_count else (None, None)
            score_and_flag = score, score is not None and score > 3
            expected.append(
                (
                    row["window_start"],
                    *series,
                    row["p95_latency_ms"],
                    *baseline,
                    *score_and_flag,
                )
            )
            mean = mean + 0.1 * deviation
            std = math.sqrt(0.9 * (std**2 + 0.1 * deviation * deviation))
    return expected


@check
def ewma_latency_scores(result, folder):
    assert_rows(result, compute_expected_ewma(folder))


def compute_expected_cusum(folder: str) -> list[tuple]:
    expected = []
    for series, rows in read_gold_by_series(folder).items():
        history = [
            row["p95_latency_ms"]
            for row in rows
            if row["window_start"] < january_date(18)
        ]
        if len(history) < 15 or len(set(history)) == 1:
            continue
        mean = fmean(history)
        std = stdev(history)
        cusum = 0.0
        run_windows = []
        for row in rows[len(history) :]:
            cusum = max(0.0, cusum + (row["p95_latency_ms"] - mean) / std - 0.5)
            run_windows = [*run_windows, row["window_start"]] if cusum else []
            if cusum > 5:
                expected.append(
                    (*series, run_windows[-1], run_windows[0], len(run_windows), cusum)
                )
                cusum, run_windows = 0.0, []
    return expected


@check
def cusum_latency_shifts(result, folder):
    assert_rows(result, compute_expected_cusum(folder))


@check
def detector_scorecard(result, folder):
    def get_flagged_windows(query_name: str) -> set[tuple]:
        rows = run_sql(
            load_query_sql(get_all_queries()[query_name]), folder
        ).to_pylist()
        return {
            (series_of(row), row["window_start"])
            for row in rows
            if row.get("is_anomaly", True)
        }

    def safe_divide(numerator: int, denominator: int) -> float | None:
        return numerator / denominator if denominator else None

    flags_by_detector = {
        "history": get_flagged_windows("anomaly_history_scores"),
        "trailing": get_flagged_windows("traffic_spike_trailing"),
        "seasonal": get_flagged_windows("seasonal_anomaly_scores"),
        "median": get_flagged_windows("robust_anomaly_scores"),
        "ewma": {
            (row[1:3], row[0]) for row in compute_expected_ewma(folder) if row[-1]
        },
        "cusum": {(row[:2], row[2]) for row in compute_expected_cusum(folder)},
    }
    since = datetime(2025, 1, 18, tzinfo=timezone.utc)
    labels = [
        (series_of(r), r["started_at"], r["ended_at"], r["kind"])
        for r in read(folder, "incident_labels")
    ]
    valid_labels = [
        label
        for label in labels
        if None not in (*label[0], label[2]) and label[2] > label[1]
    ]
    expected = []
    for detector, flags in flags_by_detector.items():
        flags, true_positives, delays = (
            {flag for flag in flags if flag[1] >= since},
            set(),
            defaultdict(list),
        )
        for series, start, end, kind in valid_labels:
            matches = {
                (s, time) for s, time in flags if s == series and start <= time < end
            }
            true_positives |= matches
            for name in ("all", kind or "unknown") if start >= since else ():
                delays[name].append(
                    (min(matches)[1] - start) / timedelta(minutes=1)
                    if matches
                    else None
                )
        precision_stats = (
            len(flags),
            len(true_positives),
            safe_divide(len(true_positives), len(flags)),
        )
        for kind, outcomes in delays.items():
            detected = [delay for delay in outcomes if delay is not None]
            recall_stats = (
                len(outcomes),
                len(detected),
                len(detected) / len(outcomes),
                safe_divide(sum(detected), len(detected)),
            )
            expected.append((detector, kind, *recall_stats, *precision_stats))
    assert_rows(result, expected)


@check
def incident_explanation_report(result, folder):
    def is_error(event: dict) -> bool:
        return event["event_type"] == "error"

    metric_fns = {
        "error_burst": lambda events: fmean(map(is_error, events)),
        "latency_regression": lambda events: np.expm1(
            fmean(np.log1p(e["latency_ms"]) for e in events)
        ),
        "traffic_spike": len,
    }
    example_event_types = {"error_burst": "error", "conversion_drop": "checkout"}
    events = read(folder, "silver_events")
    for row in result.to_pylist():
        start, end, symptom = row["episode_start"], row["episode_end"], row["symptom"]
        segment_events = [
            event
            for event in events
            if event.get(row["cause_dimension"]) == row["cause_value"]
        ]
        episode_events = [
            event for event in segment_events if start <= event["event_time"] < end
        ]
        assert row["events"] == len(episode_events)
        assert row["users"] == len(
            {event["user_id"] for event in episode_events} - {None}
        )
        assert row["errors"] == sum(map(is_error, episode_events))

        buckets = grouped(
            episode_events,
            lambda event: (event["event_time"] - start) // timedelta(minutes=15),
        )
        if metric_fn := metric_fns.get(symptom):
            assert pytest.approx(row["observed"]) in [
                metric_fn(bucket) for bucket in buckets.values()
            ]
            assert metric_fn is len or row["expected"] == pytest.approx(
                metric_fn(segment_events)
            )
            assert row["score"] > 6 and row["observed"] >= 2 * row["expected"]
        else:
            assert row["score"] > 6 and 2 * row["observed"] <= row["expected"]
        if is_outage := symptom == "traffic_drop":
            assert row["observed"] == pytest.approx(
                len(episode_events) / ((end - start) / timedelta(minutes=15))
            )
        thresholds_met = [
            row["traffic_share"] >= s and (is_outage or row["users"] >= n)
            for s, n in ((0.05, 10), (0.25, 25))
        ]
        assert row["severity"] == ("minor", "major", "critical")[sum(thresholds_met)]

        candidates = [
            event
            for event in episode_events
            if example_event_types.get(symptom) in (None, event["event_type"])
        ]
        slowest = sorted(
            candidates, key=lambda event: (-event["latency_ms"], event["event_id"])
        )[:3]
        assert row["example_event_ids"] == [event["event_id"] for event in slowest]
        for substring in (
            row["cause_value"] or "",
            f"{start:%Y-%m-%d %H:%M}",
            *row["example_event_ids"],
        ):
            assert substring in row["report"]


@check
def traffic_forecast(result, folder):
    predictions = {
        (*series_of(r), r["window_start"]): r["predicted_events"]
        for r in result.to_pylist()
    }
    model_error = baseline_error = 0.0
    for series, rows in read_gold_by_series(folder).items():
        train_rows = [row for row in rows if row["window_start"] < january_date(20)]
        by_hour = grouped(train_rows, lambda row: row["window_start"].hour)
        for row in rows[len(train_rows) :] if len(train_rows) >= 15 else []:
            baseline_rows = by_hour.get(row["window_start"].hour, train_rows)
            model_error += abs(
                predictions.pop((*series, row["window_start"])) - row["events_count"]
            )
            baseline_error += abs(
                fmean(r["events_count"] for r in baseline_rows) - row["events_count"]
            )
    assert not predictions
    assert model_error <= 1.05 * baseline_error


def compute_roc_auc(labels: list[bool], scores: list[float]) -> float:
    positives = sum(labels)
    rank_sum = pd.Series(scores).rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def make_zscore_scorer(history: list[dict]):
    """Return a function giving a row's largest absolute z-score against ``history``, or 0 if undefined."""
    columns = ("events_count", "p95_latency_ms") if len(history) > 1 else ()
    baselines = {
        c: (fmean(row[c] for row in history), stdev(row[c] for row in history))
        for c in columns
    }
    return lambda row: max(
        [0, *(abs(row[c] - mean) / std for c, (mean, std) in baselines.items() if std)]
    )


@check
def incident_classifier(result, folder):
    incidents = grouped(
        (r for r in read(folder, "incident_labels") if r["ended_at"]), series_of
    )
    predictions = {
        (*series_of(row), row["window_start"]): row for row in result.to_pylist()
    }
    train_labels, test_labels, probabilities, baseline_scores = [], [], [], []
    for series, rows in read_gold_by_series(folder).items():
        train_rows = [row for row in rows if row["window_start"] < january_date(20)]
        intervals = [
            (label["started_at"], label["ended_at"]) for label in incidents[series]
        ]
        series_labels = [
            any(start <= row["window_start"] < end for start, end in intervals)
            for row in rows
        ]
        train_labels += series_labels[: len(train_rows)]
        test_labels += series_labels[len(train_rows) :]
        baseline_scores += map(make_zscore_scorer(train_rows), rows[len(train_rows) :])
        for row, label in zip(
            rows[len(train_rows) :], series_labels[len(train_rows) :]
        ):
            prediction = predictions.pop((*series, row["window_start"]))
            assert (
                prediction["is_incident"] == label
                and 0 <= prediction["probability"] <= 1
            )
            probabilities.append(prediction["probability"])
    assert not predictions
    if (
        min(
            split.count(label)
            for split in (train_labels, test_labels)
            for label in (True, False)
        )
        >= 20
    ):
        assert (
            compute_roc_auc(test_labels, probabilities)
            >= compute_roc_auc(test_labels, baseline_scores) - 0.02
        )


@check
def incident_model_weights(result, folder):
    weights = {row["input"]: row for row in result.to_pylist()}
    assert weights.keys() == {"intercept", *MODEL_INPUTS}
    assert all(weights[name]["coefficient"] >= 0 for name in MODEL_INPUTS)
    has_nonzero_weight = any(weights[name]["coefficient"] for name in MODEL_INPUTS)
    assert sum(weights[name]["importance"] for name in MODEL_INPUTS) == pytest.approx(
        float(has_nonzero_weight)
    )


def compute_ridge_multipliers(events: list[dict], dimensions) -> list[tuple]:
    """Solve the ridge regression on the full design matrix, with one row per event."""
    levels = list({(name, row[name]) for row in events for name in dimensions})
    design = np.array(
        [[1.0, *(row[name] == value for name, value in levels)] for row in events]
    )
    target = np.log1p([row["latency_ms"] for row in events])
    penalty = np.diag([0.0] + [1.0] * len(levels))
    augmented_system = np.vstack([design, penalty]), np.append(
        target, np.zeros(len(penalty))
    )
    multipliers = np.exp(np.linalg.lstsq(*augmented_system)[0])
    level_stats = zip(
        [("intercept", None), *levels], design.sum(axis=0), multipliers.tolist()
    )
    return [
        (*level, int(count), multiplier) for level, count, multiplier in level_stats
    ]


@check
def latency_driver_model(result, folder):
    events = read(folder, "silver_events")
    dimensions = ("feature", "region", "os", "app_version")
    assert_rows(result, compute_ridge_multipliers(events, dimensions) if events else [])


@check
def slow_request_rules(result, folder):
    def impurity(slow_count: int, total: int) -> float:
        return slow_count * (total - slow_count) / total if total else 0.0

    def matches_condition(condition: str, row: dict) -> bool:
        name, operator, value = re.fullmatch(
            r"(\w+)(!?=)(.*)", condition, re.DOTALL
        ).groups()
        return (row[name] == value) == (operator == "=")

    events = read(folder, "silver_events")
    for row in events:
        row.update(
            event_date=str(row["event_time"].date()), slow=row["latency_ms"] >= 2000
        )
    rules = result.sort_by("rule_id").to_pylist()
    assert [rule["rule_id"] for rule in rules] == list(
        range(1, len(rules) + 1)
    ) and len(rules) <= 16

    match_counts = Counter()
    for rule in rules:
        matched_events = [
            row
            for row in events
            if all(matches_condition(c, row) for c in rule["conditions"])
        ]
        match_counts.update(row["event_id"] for row in matched_events)
        assert (
            len(rule["conditions"]) <= 4 and rule["events"] == len(matched_events) > 0
        )
        assert rule["slow_events"] == sum(row["slow"] for row in matched_events)
    assert match_counts == Counter(row["event_id"] for row in events)

    tree_impurity = sum(impurity(rule["slow_events"], rule["events"]) for rule in rules)
    total_slow = sum(row["slow"] for row in events)
    for name in ("feature", "region", "os", "app_version", "country", "event_date"):
        for value, group in grouped(events, lambda row: row[name]).items():
            slow_count = sum(row["slow"] for row in group)
            split_impurity = impurity(slow_count, len(group)) + impurity(
                total_slow - slow_count, len(events) - len(group)
            )
            assert value is None or tree_impurity <= split_impurity + 1e-9


def build_user_profiles(folder: str) -> dict[str, list[float]]:
    events_by_user = grouped(read(folder, "silver_events"), lambda row: row["user_id"])
    return {
        user: [
            fmean(row["event_type"] == event_type for row in events)
            for event_type in PROFILE_EVENT_TYPES
        ]
        for user, events in events_by_user.items()
        if user is not None
    }


@check
def user_behavior_clusters(result, folder):
    profiles = build_user_profiles(folder)
    assert sorted(result["user_id"].to_pylist()) == sorted(profiles)
    if not profiles:
        return
    points = np.array([profiles[user] for user in result["user_id"].to_pylist()])
    cluster_ids = result["cluster_id"].to_numpy()
    num_clusters = min(5, len(np.unique(points, axis=0)))
    assert set(cluster_ids) == set(range(num_clusters))
    centroids = np.array(
        [
            points[cluster_ids == cluster_id].mean(axis=0)
            for cluster_id in range(num_clusters)
        ]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), cluster_ids]
    assert result["distance"].to_numpy() == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 0.01) >= 0.99


@check
def user_cluster_centres(result, folder):
    profiles = np.array(list(build_user_profiles(folder).values())).reshape(
        -1, len(PROFILE_EVENT_TYPES)
    )
    sizes = result["users"].to_numpy()
    totals = [
        sizes @ result[f"{event_type}_share"].to_numpy()
        for event_type in PROFILE_EVENT_TYPES
    ]
    assert sizes.sum() == len(profiles) and totals == pytest.approx(
        profiles.sum(axis=0)
    )
