import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, collect_sorted_rows
from tests.query_checks import compute_roc_auc, compute_ridge_multipliers
from tests.rows import at, event, frame, minute, window
from watchtide.models.clusters import (
    PROFILE_EVENT_TYPES,
    summarise_clusters,
    cluster_users,
)
from watchtide.models.forecast import fit_traffic_profiles, predict_traffic
from watchtide.models.incidents import IncidentModel
from watchtide.models.latency import fit_latency_multipliers
from watchtide.models.rules import fit_slow_request_rules
from watchtide.operators.anomalies import (
    SCORES,
    score_against_baselines,
    compute_series_baselines,
)
from watchtide.plans.models.queries import incident_classifier
from watchtide.schemas import EVENT_SCHEMA, GOLD, INCIDENT_LABEL_SCHEMA, WINDOW_KEY
from watchtide.sources.extract import Extract


def test_forecast_ignores_outliers_and_falls_back_on_sparse_data(spark):
    train_rows = [minute(n, 10 if n else 9999) for n in range(20)] + [
        minute(120 + n, 50) for n in range(3)
    ]
    train_rows += [minute(n, feature="too new") for n in range(14)]
    test_rows = [minute(1440 + n) for n in (5, 45, 170, 600)] + [
        minute(1440, feature="too new")
    ]
    forecast_df = predict_traffic(
        frame(spark, test_rows, GOLD),
        fit_traffic_profiles(frame(spark, train_rows, GOLD)),
    )
    expected = [
        (at(1440 + n), count)
        for n, count in [(5, 10.0), (45, 10.0), (170, 50.0), (600, 10.0)]
    ]
    assert_rows(forecast_df, expected, "window_start", "predicted_events")


def test_classifier_outperforms_anomaly_score_on_holdout_days(spark, samples):
    sample_dir = str(samples / "sf0.1")
    gold_df = Extract(spark, sample_dir).read("gold_metrics")
    scored_df = score_against_baselines(
        gold_df, compute_series_baselines(gold_df.where(gold_df.window_start < at()))
    )
    joined_df = incident_classifier(spark, sample_dir).join(scored_df, list(WINDOW_KEY))
    rows = collect_sorted_rows(
        joined_df.select("is_incident", "probability", F.greatest(*SCORES, F.lit(0.0)))
    )
    labels, probabilities, scores = map(list, zip(*rows))
    assert compute_roc_auc(labels, probabilities) > compute_roc_auc(labels, scores)


def test_saved_classifier_predicts_without_lookahead(spark, tmp_path):
    rows = [
        minute(n, 10 + n % 3, 900 if n % 100 in (50, 51) else 100) for n in range(300)
    ]
    incidents = [window(n, started_at=at(n), ended_at=at(n + 2)) for n in (50, 150)]
    labels_df = frame(spark, incidents, INCIDENT_LABEL_SCHEMA)
    IncidentModel.train(frame(spark, rows[:200], GOLD), labels_df, str(tmp_path))

    model = IncidentModel.load(spark, str(tmp_path))
    full_probs, truncated_probs = (
        dict(
            collect_sorted_rows(
                model.predict(frame(spark, input_rows, GOLD)),
                "window_start",
                "probability",
            )
        )
        for input_rows in (rows, rows[:251])
    )
    assert truncated_probs == {start: full_probs[start] for start in truncated_probs}
    assert full_probs[at(250)] > 0.5 > full_probs[at(249)]


@pytest.mark.parametrize(("regions", "count"), [(2, 50), (1200, 3500)])
def test_solver_matches_ridge_solution_at_low_and_high_cardinality(
    spark, regions, count
):
    rng = random.Random(6)
    event_fields = [
        {
            "os": rng.choice(["web", None]),
            "region": str(n % regions),
            "latency_ms": rng.randrange(900),
        }
        for n in range(count)
    ]
    events_df = frame(
        spark,
        [event(str(n), at(), **row) for n, row in enumerate(event_fields)],
        EVENT_SCHEMA,
    )
    multipliers_df = fit_latency_multipliers(events_df, ["os", "region"])
    assert_rows(
        multipliers_df, compute_ridge_multipliers(event_fields, ["os", "region"])
    )


def test_feature_importance_reflects_labelled_incidents(spark, tmp_path):
    """High-latency minutes are labelled as incidents; equally anomalous traffic spikes and drops are not."""
    rows = [
        minute(
            n,
            {20: 900, 70: 1}.get(n % 100, 100 + n % 3),
            900 if n % 100 == 50 else 100 + n % 5,
        )
        for n in range(1000)
    ]
    incidents = [
        window(n, started_at=at(n), ended_at=at(n + 1)) for n in range(50, 1000, 100)
    ]
    labels_df = frame(spark, incidents, INCIDENT_LABEL_SCHEMA)
    model = IncidentModel.train(frame(spark, rows, GOLD), labels_df, str(tmp_path))
    importance = dict(
        collect_sorted_rows(
            model.weights.where("input != 'intercept'"), "input", "importance"
        )
    )
    assert set(sorted(importance, key=importance.get)[-2:]) == {
        "latency_excess",
        "latency_jump",
    }
    assert importance["traffic_excess"] == importance["traffic_jump"] == 0


def test_rules_isolate_injected_slow_segment(spark):
    segments = [
        (os, region) for os in ("ios", "web", None) for region in ("a", "b", "c", None)
    ] * 3
    rows = [
        event(
            str(n),
            at(),
            os=os,
            region=region,
            latency_ms=1999 + ((os, region) == ("ios", "b")),
        )
        for n, (os, region) in enumerate(segments)
    ]
    expected = [
        (1, ["region=b", "os=ios"], 3, 3),
        (2, ["region=b", "os!=ios"], 6, 0),
        (3, ["region!=b"], 27, 0),
    ]
    assert_rows(fit_slow_request_rules(frame(spark, rows, EVENT_SCHEMA)), expected)


def test_no_slow_events_yields_single_catch_all_rule(spark):
    assert_rows(
        fit_slow_request_rules(frame(spark, [event("a", at())], EVENT_SCHEMA)),
        [(1, [], 1, 0)],
    )


def make_user_events_df(spark, histories: list[list[str]]):
    rows = [
        event("e", at(), user_id=str(n), event_type=event_type)
        for n, event_types in enumerate(histories)
        for event_type in event_types
    ]
    return frame(spark, rows, EVENT_SCHEMA)


@pytest.mark.parametrize("profiles", [1, 3, 5, 8])
def test_no_empty_clusters_for_near_identical_profiles(spark, profiles):
    histories = [["error"] + ["page_view"] * (100 + n) for n in range(profiles)] * 3
    clustered_df = cluster_users(make_user_events_df(spark, histories))
    assert_rows(
        clustered_df.select("cluster_id").distinct(),
        [(n,) for n in range(min(5, profiles))],
    )
    assert clustered_df.select("error", "cluster_id").distinct().count() == profiles


def test_centroids_match_synthetic_profiles(spark):
    """Each event type has two users: one sends only that type, the other sends 10% of the next type."""
    type_pairs = list(
        zip(PROFILE_EVENT_TYPES, [*PROFILE_EVENT_TYPES[1:], PROFILE_EVENT_TYPES[0]])
    )
    histories = [
        [primary] * 9 + [last]
        for primary, secondary in type_pairs
        for last in (primary, secondary)
    ]
    expected = [
        (
            2,
            *(
                {primary: 0.95, secondary: 0.05}.get(name, 0.0)
                for name in PROFILE_EVENT_TYPES
            ),
            0.05 * 2**0.5,
        )
        for primary, secondary in type_pairs
    ]
    assert_rows(
        summarise_clusters(cluster_users(make_user_events_df(spark, histories))).drop(
            "cluster_id"
        ),
        expected,
    )


def test_clustering_is_independent_of_row_order(spark):
    rng = random.Random(7)
    df = make_user_events_df(
        spark,
        [rng.choices(PROFILE_EVENT_TYPES, k=rng.randint(1, 12)) for _ in range(300)],
    )
    assert collect_sorted_rows(cluster_users(df)) == collect_sorted_rows(
        cluster_users(df.repartition(7))
    )
