"""Tests for the batch jobs: their output, the data they leave untouched, and idempotency."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, collect_sorted_rows
from tests.rows import (
    at,
    list_data_files,
    event,
    frame,
    append_data_file,
    minute,
    record,
    window,
)
from watchtide.jobs import backfill as backfill_jobs
from watchtide.jobs.alerts import escalate, replay_alerts
from watchtide.jobs.backfill import backfill, process_backfill_requests
from watchtide.jobs.chain import run_chain
from watchtide.jobs.gold import repair_gold
from watchtide.jobs.health import (
    UnhealthyLayerError,
    compute_layer_freshness,
    assert_layers_fresh,
)
from watchtide.jobs.hourly import MERGED_HOURLY_SCHEMA, merge_delivery, rebuild_hourly
from watchtide.jobs.silver import (
    compact_silver,
    rebuild_silver,
    reprocess_quarantine,
    republish,
)
from watchtide.operators.anomalies import score_within_series
from watchtide.operators.metrics import is_late_arrival, compute_window_metrics
from watchtide.schemas import (
    ALERT_SCHEMA,
    ALERT_LOG_SCHEMA,
    BACKFILL_REQUEST_SCHEMA,
    EVENT_SCHEMA,
    GOLD,
    HOURLY,
    QUARANTINE_SCHEMA,
    RECORD_SCHEMA,
    STRING,
    build_schema,
)
from watchtide.sources.extract import Extract
from watchtide.sources.tables import EVENT_ROW_KEY
from watchtide.sources.topics import FileTopic
from watchtide.streaming.bronze import start_quarantine

MINUTES_PER_DAY = 1440
FIRST_HOURS_RANGE = ("2025-01-20T00:00:00", "2025-01-20T01:59:59")


def make_series_with_spike(num_rows: int, **series_keys) -> list[dict]:
    """Build a series whose only outlier is the first minute, which is flagged with 11+ rows and severe with 15+."""
    return [minute(n, 10 if n else 1000, **series_keys) for n in range(num_rows)]


def make_hourly_row(offset: int, **series_keys) -> dict:
    return window(offset, 60, event_count=1, avg_latency_ms=1.0, **series_keys)


@pytest.fixture
def stale_hours(spark, lake):
    hourly_rows = [
        make_hourly_row(0),
        make_hourly_row(60, feature=None),
        make_hourly_row(120),
        make_hourly_row(MINUTES_PER_DAY),
    ]
    lake.hourly.replace(frame(spark, hourly_rows, HOURLY), dated_by="window_start")
    append_data_file(lake.gold, make_series_with_spike(11), GOLD)
    return lake


def assert_hourly_counts(lake, counts: dict[int, int]):
    expected = [(at(offset), count) for offset, count in counts.items()]
    assert_rows(lake.hourly.read(HOURLY), expected, "window_start", "event_count")


def test_window_is_escalated_only_once(spark, lake):
    series_lengths = {"new": 15, "escalated": 15, "replayed": 15, "mild": 14}
    gold_rows = [
        row
        for feature, num_rows in series_lengths.items()
        for row in make_series_with_spike(num_rows, feature=feature)
    ]
    lake.anomalies.replace(score_within_series(frame(spark, gold_rows, GOLD)))
    existing_alerts = [
        window(0, feature="escalated", escalated_at=at(1)),
        window(0, feature="replayed", replayed_at=at(1)),
    ]
    append_data_file(lake.alerts, existing_alerts, ALERT_LOG_SCHEMA)

    escalate(lake.anomalies, lake.alerts, at(20), since=at(1))
    escalate(lake.anomalies, lake.alerts, at(30))
    escalate(lake.anomalies, lake.alerts, at(40))
    expected = [
        ("escalated", at(1), None),
        ("replayed", None, None),
        ("replayed", at(30), 1000),
        ("new", at(30), 1000),
    ]
    assert_rows(
        lake.alerts.read(ALERT_SCHEMA),
        expected,
        "feature",
        "escalated_at",
        "events_count",
    )


def test_repeated_replay_appends_only_when_scores_change(spark, lake):
    for run_index, num_rows in enumerate([11, 11, 12]):
        anomalies_df = score_within_series(
            frame(spark, make_series_with_spike(num_rows), GOLD)
        )
        replay_alerts(anomalies_df, lake.alerts, at(0), at(0), run_time=at(run_index))
    assert_rows(lake.alerts.read(ALERT_SCHEMA), [(at(0),), (at(2),)], "replayed_at")


def test_backfill_overwrites_hours_in_range_and_is_safe_to_retry(
    stale_hours, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    tables = stale_hours.gold, stale_hours.hourly, stale_hours.alerts
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(backfill_jobs, "replay_alerts", raise_connection_error)
        backfill(*tables, *FIRST_HOURS_RANGE, at(500))
    for run_time in (at(600), at(700)):
        backfill(*tables, *FIRST_HOURS_RANGE, run_time)
        assert_hourly_counts(stale_hours, {0: 1100, 120: 1, MINUTES_PER_DAY: 1})
        assert_rows(
            stale_hours.alerts.read(ALERT_SCHEMA),
            [(at(0), at(600))],
            "window_start",
            "replayed_at",
        )


def test_backfill_recomputes_full_hours_but_replays_only_requested_range(stale_hours):
    tables = stale_hours.gold, stale_hours.hourly, stale_hours.alerts
    backfill(
        *tables, "2025-01-20T00:05:00", "2025-01-20T00:06:00", at(), weighted=False
    )
    assert_hourly_counts(stale_hours, {0: 11, 60: 1, 120: 1, MINUTES_PER_DAY: 1})
    assert not stale_hours.alerts.location.exists()


def test_backfill_clears_partition_without_gold_rows_and_replays_stored_anomalies(
    spark, stale_hours
):
    lake = stale_hours
    next_day_rows = [minute(MINUTES_PER_DAY + n, 10 if n else 1000) for n in range(11)]
    lake.anomalies.replace(score_within_series(frame(spark, next_day_rows, GOLD)))
    day_range = "2025-01-21T00:00:00", "2025-01-21T23:59:59"
    backfill(lake.gold, lake.hourly, lake.alerts, *day_range, at(), lake.anomalies)
    assert_hourly_counts(lake, {0: 1, 60: 1, 120: 1})
    assert_rows(
        lake.alerts.read(ALERT_SCHEMA), [(at(MINUTES_PER_DAY),)], "window_start"
    )


@pytest.mark.parametrize(
    "bounds",
    [("last night", FIRST_HOURS_RANGE[1]), FIRST_HOURS_RANGE[::-1], ("", None)],
)
def test_backfill_rejects_invalid_bounds_before_writing(lake, tmp_path, bounds):
    with pytest.raises(ValueError):
        backfill(lake.gold, lake.hourly, lake.alerts, *bounds, at())
    assert not list(tmp_path.iterdir())


def test_backfill_queue_overwrites_affected_hours_and_records_rejected_requests(
    stale_hours,
):
    ranges = [
        FIRST_HOURS_RANGE,
        FIRST_HOURS_RANGE,
        FIRST_HOURS_RANGE[::-1],
        ("2025-01-21 00:59:59",) * 2,
    ]
    rows = [
        {"request_id": n, "start_ts": start, "end_ts": end}
        for n, (start, end) in enumerate(ranges)
    ]
    requests_table = append_data_file(
        stale_hours.table("requests"), rows, BACKFILL_REQUEST_SCHEMA
    )
    rejected_table = stale_hours.table("rejected")
    process_backfill_requests(
        requests_table, stale_hours.gold, stale_hours.hourly, rejected_table
    )
    assert_hourly_counts(stale_hours, {0: 1100, 120: 1})
    rejected_df = rejected_table.read(
        build_schema(BACKFILL_REQUEST_SCHEMA, reason=STRING)
    )
    assert_rows(rejected_df, [(2, "reversed_range")], "request_id", "reason")


def test_rebuild_overwrites_hourly_table_with_different_schema(spark, lake):
    lake.hourly.replace(spark.range(5))
    append_data_file(
        lake.silver,
        [event("a", at(0)), event("b", at(59.9), latency_ms=0)],
        EVENT_SCHEMA,
    )
    for _ in range(2):
        rebuild_hourly(lake.silver, lake.hourly)
        assert_rows(
            lake.hourly.read(HOURLY), [(at(0), at(60), "search", "north", 2, 50.0)]
        )


def test_merge_is_idempotent_in_any_order_and_preserves_other_partitions(spark, lake):
    deliveries = {
        1: [event("a", at(0), geo=None), event("b", at(MINUTES_PER_DAY))],
        2: [event("c", at(1), geo=None, latency_ms=400)],
        3: [event("d", at(2), geo=None, latency_ms=400)],
    }
    merge_delivery(frame(spark, deliveries[1], EVENT_SCHEMA), 1, lake.hourly)
    next_day_files = list_data_files(f"{lake.hourly.path}/event_date=2025-01-21")
    for delivery_id in (3, 2, 3):
        merge_delivery(
            frame(spark, deliveries[delivery_id], EVENT_SCHEMA),
            delivery_id,
            lake.hourly,
        )

    expected = [(None, 3, 300.0, [1, 3, 2]), ("north", 1, 100.0, [1])]
    assert_rows(
        lake.hourly.read(MERGED_HOURLY_SCHEMA),
        expected,
        *MERGED_HOURLY_SCHEMA.names[3:],
    )
    assert next_day_files < list_data_files(lake.hourly.path)


def test_merge_handles_first_century_date_partition(spark, lake):
    first_century_ts = at().replace(year=70)
    for delivery_id in (1, 2):
        merge_delivery(
            frame(spark, [event(str(delivery_id), first_century_ts)], EVENT_SCHEMA),
            delivery_id,
            lake.hourly,
        )
    assert_rows(
        lake.hourly.read(HOURLY), [(first_century_ts, 2)], "window_start", "event_count"
    )


def test_repaired_gold_matches_full_recomputation(spark, lake, extract_dir):
    silver = Extract(spark, extract_dir).table("silver_events")
    events_df = silver.read(EVENT_SCHEMA)
    lake.gold.replace(
        compute_window_metrics(events_df.where(~is_late_arrival())),
        dated_by="window_start",
    )
    for _ in range(2):
        repair_gold(events_df.where(is_late_arrival()), silver, lake.gold)
        assert_rows(
            lake.gold.read(GOLD), collect_sorted_rows(compute_window_metrics(events_df))
        )


def test_compaction_preserves_all_rows(spark, lake, extract_dir):
    silver = Extract(spark, extract_dir).table("silver_events")
    compact_silver(silver, lake.silver)
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    compacted, original = (
        collect_sorted_rows(table.read(EVENT_SCHEMA).select(row_json))
        for table in (lake.silver, silver)
    )
    assert compacted == original


def test_silver_rebuilt_from_republished_events_matches_original(lake):
    append_data_file(
        lake.silver, [event("a", at(0)), event("b", at(1), device=None)], EVENT_SCHEMA
    )
    topic = FileTopic(lake.table("topic"))
    rebuilt_table = lake.table("rebuilt")
    for _ in range(2):
        republish(lake.silver, topic)
    rebuild_silver(topic, rebuilt_table)
    assert collect_sorted_rows(rebuilt_table.read(EVENT_SCHEMA)) == collect_sorted_rows(
        lake.silver.read(EVENT_SCHEMA)
    )
    assert topic.read().select("partition_id", "record_offset").distinct().count() == 4


def test_repairable_messages_move_from_quarantine_to_silver_once(lake):
    event_latencies = [
        ("known", 5),
        ("known", "6"),
        ("text", "12"),
        ("text", 99.5),
        ("hopeless", "fast"),
    ]
    records = [
        record(n, event(event_id, at(), latency_ms=latency))
        for n, (event_id, latency) in enumerate(event_latencies)
    ]
    topic = FileTopic(append_data_file(lake.table("topic"), records, RECORD_SCHEMA))
    start_quarantine(
        topic, lake.silver, lake.quarantine, lake.checkpoint("split")
    ).awaitTermination()

    assert [
        reprocess_quarantine(lake.quarantine, lake.silver).count() for _ in range(2)
    ] == [1, 0]
    assert_rows(
        lake.silver.read(EVENT_SCHEMA),
        [("known", 5), ("text", 12)],
        "event_id",
        "metrics.latency_ms",
    )
    assert_rows(lake.quarantine.read(QUARANTINE_SCHEMA), [("hopeless",)], "event_id")


def test_freshness_check_reports_every_unhealthy_layer(lake):
    layers = {
        "BRONZE": append_data_file(
            lake.bronze, [event(None, at(0)), event("a", None)], EVENT_SCHEMA
        ),
        "SILVER": lake.silver,
        "GOLD": append_data_file(lake.gold, [minute(-2)], GOLD),
    }
    expected = [
        ("BRONZE", at(0), 15.0, "healthy"),
        ("SILVER", None, None, "empty"),
        ("GOLD", at(-1), 16.0, "stale"),
    ]
    assert_rows(compute_layer_freshness(layers, at(15)), expected)
    with pytest.raises(
        UnhealthyLayerError, match="SILVER is empty; GOLD is stale.* 16.0 minutes"
    ):
        assert_layers_fresh(layers, at(15))


def test_incremental_freshness_check_handles_null_timestamps_and_late_duplicate_or_deleted_rows(
    lake,
):
    high_water_marks = {}

    def append_and_assert_unhealthy(error_pattern: str, *new_rows: dict) -> None:
        with pytest.raises(UnhealthyLayerError, match=error_pattern):
            assert_layers_fresh(
                {"SILVER": append_data_file(lake.silver, list(new_rows), EVENT_SCHEMA)},
                at(100),
                reached=high_water_marks,
            )

    append_and_assert_unhealthy("is empty", event("timeless", None))
    append_and_assert_unhealthy(" 90.0 minutes", event(None, at(10)))
    append_and_assert_unhealthy(" 90.0 minutes", event("late", at(5)))
    append_and_assert_unhealthy(
        " 60.0 minutes", event("twice", at(40)), event("twice", at(40))
    )
    silver_df = lake.silver.read(EVENT_SCHEMA)
    lake.silver.correct(
        EVENT_ROW_KEY, silver_df.limit(0), silver_df.where("event_id = 'twice'")
    )
    append_and_assert_unhealthy(" 90.0 minutes")


def test_chain_processes_only_new_records(lake, tmp_path):
    def send(offsets, **fields):
        records = [record(n, event(str(n), at(n), **fields)) for n in offsets]
        return FileTopic(append_data_file(lake.table("topic"), records, RECORD_SCHEMA))

    topic = send(range(30))
    run_chain(topic, lake, at(100))
    assert not lake.alerts.location.exists()

    send([30], latency_ms=5000)
    run_chain(send([45]), lake, at(200))
    files_before = list_data_files(tmp_path)
    run_chain(topic, lake, at(300))
    assert list_data_files(tmp_path) == files_before
    assert_rows(
        lake.alerts.read(ALERT_SCHEMA),
        [(at(30), at(200))],
        "window_start",
        "escalated_at",
    )
