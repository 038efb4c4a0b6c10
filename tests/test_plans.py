"""Physical plan checks that keep the jobs efficient on large tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.operators.anomalies import score_within_series
from watchtide.operators.codec import decode_records
from watchtide.operators.quality import filter_valid_events
from watchtide.plans.catalog import get_all_queries
from watchtide.session import fallback_settings, setting
from watchtide.sources.extract import Extract


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("gold_metrics_batch", 1),
        ("hourly_unweighted_rollup", 1),
        ("heavy_hitter_users", 1),
        ("traffic_spike_trailing", 1),
        ("session_metrics", 1),
        ("ewma_latency_scores", 1),
        ("error_rate_anomalies", 2),
        ("latency_level_shifts", 2),
    ],
)
def test_query_has_single_scan_and_no_extra_shuffles(
    spark, extract_dir, plan_of, name, shuffles
):
    operators = parse_plan_operators(
        plan_of(get_all_queries()[name](spark, extract_dir))
    )
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, shuffles)


@pytest.mark.parametrize(
    ("name", "table", "scans", "shuffles"),
    [
        ("cusum_latency_shifts", "gold_metrics", 1, 1),
        ("latency_conversion_impact", "silver_events", 1, 3),
        ("conversion_funnel", "silver_events", 1, 2),
        ("failure_domain_groups", "gold_metrics", 0, 2),
    ],
)
def test_large_table_is_rescanned_at_most_once_after_materializing_small_tables(
    spark, extract_dir, plan_of, name, table, scans, shuffles
):
    plan = plan_of(get_all_queries()[name](spark, extract_dir))
    assert (
        plan.count(f"{table}.parquet"),
        parse_plan_operators(plan).count("Exchange"),
    ) == (scans, shuffles)


@pytest.mark.parametrize(
    "name",
    [
        "gold_metrics_batch",
        "session_metrics",
        "conversion_funnel",
        "dimension_cube_metrics",
    ],
)
def test_nested_schema_pruning_skips_long_string_fields(
    spark, extract_dir, plan_of, name
):
    read_schemas = re.findall(
        r"ReadSchema: (.*)", plan_of(get_all_queries()[name](spark, extract_dir))
    )
    assert read_schemas and not any(
        "action" in schema or "event_ts" in schema for schema in read_schemas
    )


def test_quality_filters_are_pushed_down_to_scan(spark, extract_dir, plan_of):
    plan = plan_of(
        filter_valid_events(Extract(spark, extract_dir).read("bronze_events"))
    )
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan)
    assert (
        "IsNotNull(event_id)" in pushed_filters
        and "GreaterThanOrEqual(metrics.latency_ms,0)" in pushed_filters
    )


def test_filters_on_decoded_fields_do_not_reparse_json(spark, extract_dir, plan_of):
    decoded_df = decode_records(Extract(spark, extract_dir).read("topic_records"))
    filtered_df = filter_valid_events(decoded_df).where(F.col("geo.region") == "north")
    assert plan_of(filtered_df).count("from_json") == plan_of(decoded_df).count(
        "from_json"
    )


def test_baselines_are_broadcast_only_below_threshold(spark, extract_dir, plan_of):
    gold_df = Extract(spark, extract_dir).read("gold_metrics")
    assert "Exchange" not in parse_plan_operators(plan_of(score_within_series(gold_df)))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "10"):
        assert "BroadcastExchange" not in parse_plan_operators(
            plan_of(score_within_series(gold_df))
        )


def test_fallback_settings_apply_only_to_unset_keys_and_are_reverted(spark):
    with setting(spark, "watchtide.chosen", "by the user"):
        with fallback_settings(
            spark, {"watchtide.chosen": "tuned", "watchtide.open": "tuned"}
        ):
            assert spark.conf.get("watchtide.chosen") == "by the user"
            assert spark.conf.get("watchtide.open") == "tuned"
        assert spark.conf.get("watchtide.open", None) is None
