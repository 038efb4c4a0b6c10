"""Tests for the continuously running pipeline and the jobs that repair and revise its tables."""

import re
import time

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows, collect_sorted_rows
from tests.rows import at, list_data_files, event, frame, append_data_file, record
from watchtide.functions.time import HOUR, MILLISECOND, SECOND
from watchtide.jobs import health
from watchtide.jobs.alerts import revise_alerts
from watchtide.jobs.chain import (
    TriggerIntervals,
    StreamConfig,
    RunningChain,
    StageError,
    run_chain,
    run_streams,
)
from watchtide.jobs.gold import repair_gold
from watchtide.jobs.repair import recovered_events, repair_chain
from watchtide.jobs.silver import rebuild_silver, reprocess_quarantine
from watchtide.schemas import (
    ALERT_SCHEMA,
    ANOMALY_SCHEMA,
    BRONZE,
    EVENT_SCHEMA,
    GOLD,
    QUARANTINE_SCHEMA,
    RECORD_SCHEMA,
    REVISED_ALERT_SCHEMA,
)
from watchtide.session import setting
from watchtide.sources.topics import FileTopic
from watchtide.streaming.silver import start_silver

FAST_INTERVALS = TriggerIntervals(100 * MILLISECOND, 2 * SECOND, 3 * SECOND, 3 * SECOND)


@pytest.fixture
def send(lake):
    """Return a function that appends events to the topic at increasing offsets and returns the topic."""
    offsets = iter(range(1000))
    return lambda *events: FileTopic(
        append_data_file(
            lake.table("topic"),
            [record(next(offsets), e) for e in events],
            RECORD_SCHEMA,
        )
    )


def assert_gold_counts(lake, counts: dict[int, int]) -> None:
    assert_rows(
        lake.gold.read(GOLD),
        [(at(n), count) for n, count in counts.items()],
        "window_start",
        "events_count",
    )


def wait_until(condition) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_running_chain_ingests_new_messages_runs_scheduled_jobs_and_resumes(
    lake, send, caplog
):
    topic = send(*(event(str(n), at(n)) for n in range(30)))
    with RunningChain(
        topic, lake, intervals=FAST_INTERVALS, clock=lambda: at(100)
    ) as chain:
        chain.catch_up()
        send(event("slow", at(30), latency_ms=5000), event("closes it", at(45)))
        wait_until(
            lambda: lake.alerts.location.count("part-*")
            and lake.hourly.folders("event_date")
        )
        wait_until(lambda: "GOLD is stale" in caplog.text)

    with RunningChain(
        send(event("closes it", at(45)), event("next", at(60))),
        lake,
        intervals=FAST_INTERVALS,
    ) as chain:
        chain.catch_up()
        chain.run_now("escalation")
    assert_rows(
        lake.anomalies.read(ANOMALY_SCHEMA),
        [(at(n), 1) for n in (*range(31), 45)],
        "window_start",
        "events_count",
    )
    assert_rows(
        lake.alerts.read(ALERT_SCHEMA),
        [(at(30), at(100))],
        "window_start",
        "escalated_at",
    )
    assert not lake.gold.spark.streams.active


def test_running_chain_does_not_rescan_stale_layer(
    spark, lake, send, monkeypatch, caplog
):
    original_freshness = health.table_freshness
    row_counts = {}
    timestamp_type_key = "spark.sql.parquet.outputTimestampType"

    def freshness_spy(df, layer, *args):
        row_counts[layer] = df.count()
        return original_freshness(df, layer, *args)

    monkeypatch.setattr(health, "table_freshness", freshness_spy)
    topic = send(*(event(str(n), at(n)) for n in range(30)))
    hourly_job_intervals = TriggerIntervals(FAST_INTERVALS.streams, HOUR, HOUR, HOUR)
    with setting(spark, timestamp_type_key, "INT96"):
        spark.conf.unset(timestamp_type_key)
        with RunningChain(
            topic, lake, intervals=hourly_job_intervals, clock=lambda: at(100)
        ) as chain:
            chain.catch_up()
            chain.run_now("freshness")
            chain.run_now("freshness")
        assert spark.conf.get(timestamp_type_key, None) is None
    assert row_counts == {"BRONZE": 1, "SILVER": 1, "GOLD": 1}
    assert caplog.text.count("SILVER is stale: newest row is 71.0 minutes old") == 2
    files = [
        path
        for layer in (lake.bronze, lake.silver, lake.gold)
        for path in list_data_files(layer.path)
    ]
    assert "INT96" not in {
        column.physical_type for path in files for column in pq.ParquetFile(path).schema
    }


@pytest.mark.parametrize("stage", ["silver", "hourly"])
def test_stage_error_includes_stage_name(lake, send, tmp_path, stage):
    (tmp_path / stage / "a folder that belongs to someone else").mkdir(parents=True)
    intervals = TriggerIntervals(
        100 * MILLISECOND, HOUR, SECOND if stage == "hourly" else HOUR, HOUR
    )
    with pytest.raises(StageError, match=f"stage {stage} failed"):
        with RunningChain(send(event("a", at())), lake, intervals=intervals) as chain:
            chain.wait()


def test_repaired_events_are_counted_once_across_stream_runs(lake, send, tmp_path):
    def stream_and_repair(*events) -> tuple[int, int]:
        run_streams(send(*events), lake, up_to="gold")
        return repair_chain(lake)

    first_batch = [
        event("moved", at(1), latency_ms="7"),
        event("moved", at(2)),
        event("in an open window", at(55), latency_ms=1.5),
        event("hopeless", at(3), latency_ms="fast"),
        event("newest", at(60)),
    ]
    assert stream_and_repair(*first_batch) == (2, 2)
    assert_gold_counts(lake, {1: 1})

    second_batch = [
        event("in an open window", at(55)),
        event("beside it", at(55)),
        event("late", at(1)),
    ]
    stream_and_repair(*second_batch, event("closes them", at(80)))
    assert_gold_counts(lake, {1: 2, 55: 2, 60: 1})
    assert_rows(
        recovered_events(lake),
        [("moved", 7), ("in an open window", 1)],
        "event_id",
        "metrics.latency_ms",
    )
    assert_rows(
        lake.quarantine.read(QUARANTINE_SCHEMA),
        [("hopeless", "bad_latency")],
        "event_id",
        "reason",
    )

    files_before = list_data_files(tmp_path)
    run_streams(FileTopic(lake.table("topic")), lake, up_to="gold")
    assert repair_chain(lake) == repair_chain(lake, since=at(0)) == (0, 0)
    assert list_data_files(tmp_path) == files_before


def arrival(offset: int, event_id: str | None, minute: float, **record_fields) -> dict:
    return record(offset, None, **record_fields) | event(event_id, at(minute))


def test_repair_scans_silver_once_for_ids_and_once_for_windows(
    spark, lake, monkeypatch, capsys
):
    streamed_rows = [arrival(0, "a", 0), arrival(1, "newest", 30)]
    append_data_file(lake.bronze, [*streamed_rows, arrival(2, "late", 0)], BRONZE)
    append_data_file(lake.silver, streamed_rows, BRONZE)
    append_data_file(lake.gold, [], GOLD)
    dataframe_cls = type(spark.range(0))
    original_write_getter = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: df.explain("formatted") or original_write_getter(df)),
    )
    assert repair_chain(lake) == (1, 1)
    assert len(re.findall(r"Location: .*/silver\]", capsys.readouterr().out)) == 2
    assert_gold_counts(lake, {0: 2})


def test_repair_handles_silver_only_duplicates_and_nulls(lake):
    shared_rows = [
        arrival(5, "newest", 30),
        *[arrival(6, "unplaced", 3, partition_id=None)] * 2,
    ]
    append_data_file(
        lake.bronze,
        [*shared_rows, arrival(7, None, 0), arrival(8, "untimed", 2, broker_time=None)],
        BRONZE,
    )
    append_data_file(
        lake.silver,
        [*shared_rows, arrival(0, "expired", 0), arrival(1, "expired", 1)],
        BRONZE,
    )
    append_data_file(lake.gold, [], GOLD)
    assert repair_chain(lake) == (3, 2)
    assert_rows(
        lake.silver.read(BRONZE),
        [("expired", 0), ("newest", 5), ("untimed", 8)],
        "event_id",
        "record_offset",
    )
    assert_gold_counts(lake, {0: 1, 2: 1})
    assert repair_chain(lake) == (0, 0)


@pytest.mark.parametrize(
    ("minutes", "lateness", "closed"),
    [
        ([], 600, 0),
        ([0, 10.9], 600, 0),
        ([0, 11], 600, 1),
        ([0, 1.4], 30, 0),
        ([0, 1.5], 30, 1),
    ],
)
def test_repair_closes_window_exactly_when_watermark_reaches_window_end(
    lake, minutes, lateness, closed
):
    for table in (lake.bronze, lake.silver):
        append_data_file(
            table,
            [arrival(n, str(n), minute) for n, minute in enumerate(minutes)],
            BRONZE,
        )
    append_data_file(lake.gold, [], GOLD)
    assert repair_chain(lake, StreamConfig(lateness=lateness * SECOND)) == (0, closed)


def test_standalone_repair_jobs_accept_chain_tables(spark, lake, send):
    run_chain(
        send(
            event("a", at(0)), event("text", at(0), latency_ms="12"), event("b", at(30))
        ),
        lake,
        at(99),
    )
    assert lake.gold.folders("event_date") == ["2025-01-20"]
    repair_gold(
        reprocess_quarantine(lake.quarantine, lake.silver), lake.silver, lake.gold
    )
    topic = send(event("late", at(0)), event("c", at(60)))
    run_chain(topic, lake, at(99))
    assert_gold_counts(lake, {0: 2, 30: 1})

    rebuild_silver(topic, lake.silver)
    assert_rows(
        lake.silver.read(EVENT_SCHEMA),
        [(name,) for name in ("a", "b", "c", "late", "text")],
        "event_id",
    )


def test_table_with_file_sink_metadata_log_can_be_rebuilt(lake, send):
    append_data_file(lake.bronze, [event("gone from the topic", at())], EVENT_SCHEMA)
    start_silver(lake.bronze, lake.silver, lake.checkpoint("silver")).awaitTermination()
    rebuild_silver(send(event("a", at())), lake.silver)
    assert_rows(lake.silver.read(EVENT_SCHEMA), [("a",)], "event_id")


def test_revision_confirms_retracts_and_raises_alerts_idempotently(
    spark, lake, tmp_path
):
    def revise(rows: list[dict], minute: int) -> list[tuple]:
        revisions_df = revise_alerts(
            frame(spark, rows, EVENT_SCHEMA), lake.anomalies, lake.alerts, at(minute)
        )
        return collect_sorted_rows(revisions_df, "feature", "revision")

    on_time_events = [
        event(
            "e",
            at(n),
            feature=feature,
            latency_ms=900 if n == 0 and feature != "hidden" else 100,
        )
        for feature in ("real", "false", "hidden")
        for n in range(20)
    ]
    late_events = [
        event("e", at(25), feature=feature, latency_ms=900)
        for feature in ("false", "hidden")
    ]
    revise(on_time_events, 100)
    assert revise(on_time_events + late_events, 200) == [
        ("false", "retracted"),
        ("hidden", "raised"),
        ("real", "confirmed"),
    ]
    expected_alerts = [
        ("real", at(100), None),
        ("false", at(100), None),
        ("false", None, at(200)),
        ("hidden", at(200), None),
    ]
    assert_rows(
        lake.alerts.read(REVISED_ALERT_SCHEMA),
        expected_alerts,
        "feature",
        "escalated_at",
        "retracted_at",
    )

    files_before = list_data_files(tmp_path)
    assert revise(on_time_events + late_events, 300) == [
        ("hidden", "confirmed"),
        ("real", "confirmed"),
    ]
    assert list_data_files(tmp_path) == files_before
