"""Tests for the streaming jobs across restarts, retries and late data."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, collect_sorted_rows
from tests.rows import (
    at,
    list_data_files,
    event,
    delete_last_commit,
    frame,
    append_data_file,
    minute,
    record,
)
from watchtide.functions.time import EPOCH, MINUTE
from watchtide.operators.anomalies import score_within_series, compute_series_baselines
from watchtide.schemas import (
    ALERT_SCHEMA,
    ANOMALY_SCHEMA,
    BRONZE,
    EVENT_SCHEMA,
    GOLD,
    QUARANTINE_SCHEMA,
    RECORD_SCHEMA,
)
from watchtide.sources.topics import EARLIEST, LATEST, FileTopic
from watchtide.streaming import anomalies as scoring
from watchtide.streaming.alerts import start_escalation_stream
from watchtide.streaming.behaviour import (
    CHECKOUT_SCHEMA,
    VISIT_SCHEMA,
    start_abandoned_checkouts,
    start_visits,
)
from watchtide.streaming.bronze import start_bronze, start_quarantine
from watchtide.streaming.gold import ERROR_RATE_SCHEMA, start_error_rates, start_gold
from watchtide.streaming.replay import StreamReplayer, StreamRunLog
from watchtide.streaming.silver import start_silver, start_silver_by_arrival
from watchtide.streaming.status import LIVE_STATUS_SCHEMA, start_live_status


@pytest.fixture
def feed(lake):
    """Return a helper that runs ``start(source, sink, checkpoint)`` once per input batch and returns the sink.

    With ``crash``, the last commit of each run is deleted so that its micro-batch is reprocessed.
    """

    def run_stream(start, schema, *batches, crash=False, **options):
        source = lake.table("source")
        sink = lake.table("sink")
        checkpoint = lake.checkpoint("job")
        for rows in batches:
            append_data_file(source, rows, schema)
            start(source, sink, checkpoint, **options).awaitTermination()
            if crash:
                delete_last_commit(checkpoint)
                start(source, sink, checkpoint, **options).awaitTermination()
        return sink

    return run_stream


def read_event_ids(table, schema=EVENT_SCHEMA) -> list[str]:
    return [
        event_id
        for (event_id,) in collect_sorted_rows(
            table.read(schema, missing_ok=True), "event_id"
        )
    ]


def make_bronze_starter(starting_offsets):
    return lambda source, sink, checkpoint: start_bronze(
        FileTopic(source), sink, checkpoint, starting_offsets
    )


def test_bronze_ingests_late_duplicate_and_malformed_messages_exactly_once(feed):
    first_batch = [record(0, event("a", at(600))), record(1, b"{cut off")]
    second_batch = [record(2, event("a", at(600))), record(3, event("late", at(0)))]
    bronze = feed(
        make_bronze_starter(EARLIEST),
        RECORD_SCHEMA,
        first_batch,
        second_batch,
        crash=True,
    )
    expected = [(0, "a"), (1, None), (2, "a"), (3, "late")]
    assert_rows(bronze.read(BRONZE), expected, "record_offset", "event_id")


def test_latest_starting_offsets_apply_only_to_first_start(feed):
    batches = [[record(n, event(event_id, at()))] for n, event_id in enumerate("abc")]
    assert read_event_ids(
        feed(make_bronze_starter(LATEST), RECORD_SCHEMA, *batches)
    ) == ["b", "c"]


def test_first_start_on_empty_topic_fixes_starting_offsets(lake):
    source = lake.table("source")
    source.location.make_folder()
    make_bronze_starter(LATEST)(
        source, lake.bronze, lake.checkpoint("bronze")
    ).awaitTermination()
    append_data_file(source, [record(0, event("a", at()))], RECORD_SCHEMA)
    make_bronze_starter(LATEST)(
        source, lake.bronze, lake.checkpoint("bronze")
    ).awaitTermination()
    assert read_event_ids(lake.bronze) == ["a"]


def test_each_message_is_accepted_or_quarantined_exactly_once(feed, lake):
    def start_stream(source, accepted_sink, checkpoint):
        return start_quarantine(
            FileTopic(source), accepted_sink, lake.quarantine, checkpoint
        )

    first_batch = [record(0, event("a", at())), record(1, b"\xff")]
    second_batch = [record(2, b"{}")]
    assert read_event_ids(
        feed(start_stream, RECORD_SCHEMA, first_batch, second_batch, crash=True)
    ) == ["a"]
    expected = [(b"\xff", "malformed_json"), (b"{}", "missing_event_id")]
    assert_rows(
        lake.quarantine.read(QUARANTINE_SCHEMA), expected, "record_value", "reason"
    )


@pytest.mark.parametrize("forget_ids", [False, True])
@pytest.mark.parametrize("start", [start_silver, start_silver_by_arrival])
def test_silver_drops_late_and_duplicate_rows_across_restarts(feed, start, forget_ids):
    def make_bronze_rows(*events):
        return [{**record(n, None), **row} for n, row in enumerate(events)]

    first_batch = make_bronze_rows(
        event("old", at(0)),
        event("reset clock", EPOCH - MINUTE),
        event("recent", at(60), latency_ms=-1),
        event("recent", at(60)),
    )
    second_batch = make_bronze_rows(
        event("recent", at(61)),
        event("old", at(62)),
        event("on the watermark", at(50)),
        event("just in time", at(1)),
        event("just in time", at(50, microseconds=1)),
    )
    silver = feed(start, BRONZE, first_batch, second_batch, forget_ids=forget_ids)
    assert read_event_ids(silver) == [
        "just in time",
        *["old"] * (1 + forget_ids),
        "recent",
        "reset clock",
    ]


@pytest.mark.parametrize("start", [start_silver, start_silver_by_arrival])
def test_max_lead_prevents_future_timestamps_from_advancing_watermark(feed, start):
    first_batch = [
        event("a little ahead", at(5), ingest_ts=at(0).isoformat()),
        event("a day ahead", at(days=1), ingest_ts=at(0).isoformat()),
        event("arrival unknown", at(0), ingest_ts=None),
        event("both times far ahead", at(days=400_000)),
    ]
    batches = [
        [record(0, None) | row for row in rows]
        for rows in (first_batch, [event("next", at(1))])
    ]
    silver = feed(start, BRONZE, *batches, max_lead=5 * MINUTE)
    assert read_event_ids(silver) == ["a little ahead", "arrival unknown", "next"]


def test_hot_id_is_pre_deduplicated_before_state_store(lake):
    append_data_file(
        lake.bronze,
        [event("hot", at(seconds=n % 60)) for n in range(5000)],
        EVENT_SCHEMA,
    )
    stream = start_silver(lake.bronze, lake.silver, lake.checkpoint("silver"))
    stream.awaitTermination()
    state_operator = stream.recentProgress[0].stateOperators[0]
    assert read_event_ids(lake.silver) == ["hot"]
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10


def test_expired_ids_are_evicted_from_state(lake):
    append_data_file(
        lake.bronze, [event(str(n), at(n)) for n in range(100)], EVENT_SCHEMA
    )
    stream = start_silver(
        lake.bronze, lake.silver, lake.checkpoint("silver"), forget_ids=True
    )
    stream.awaitTermination()
    # An ID expires ten minutes after its event time, and the watermark lags by another ten minutes.
    assert stream.lastProgress.stateOperators[0].numRowsTotal == 20


def test_deduplication_keeps_first_record_in_topic_order(feed):
    duplicates = [
        record(offset, None, broker_time=at(time), partition_id=partition)
        | event("a", at(), latency_ms=n)
        for n, (time, partition, offset) in enumerate(
            [(2, 0, 0), (1, 1, 0), (1, 0, 9), (1, 0, 8)]
        )
    ]
    silver = feed(start_silver_by_arrival, BRONZE, duplicates, crash=True)
    assert_rows(silver.read(EVENT_SCHEMA), [(3,)], "metrics.latency_ms")


def test_run_log_attributes_files_to_runs_without_reading_them(spark, lake):
    run_log = StreamRunLog(lake.silver, EVENT_SCHEMA)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "noting")
    run_log.note(1)
    for run, rows in {
        2: [event("a", at()), event(None, None)],
        3: [],
        4: [event("a", at())] * 2,
    }.items():
        append_data_file(lake.silver, rows, EVENT_SCHEMA)
        run_log.note(run)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert not sc.statusTracker().getJobIdsForGroup("noting")
    assert_rows(
        run_log.rows("run"),
        [("a", 2), (None, 2), ("a", 4), ("a", 4)],
        "event_id",
        "run",
    )


def test_late_duplicate_does_not_suppress_subsequent_on_time_record(feed):
    duplicates = [
        record(n, None) | event("a", at(time)) for n, time in enumerate([50, 51, 52], 1)
    ]
    silver = feed(
        start_silver_by_arrival,
        BRONZE,
        [record(0, None) | event("b", at(60))],
        duplicates,
        crash=True,
    )
    assert_rows(
        silver.read(EVENT_SCHEMA),
        [("a", at(51)), ("b", at(60))],
        "event_id",
        "event_time",
    )


@pytest.mark.parametrize("exact_p95", [False, True])
def test_gold_counts_late_events_only_while_window_is_open(feed, exact_p95):
    first_batch = [
        event("a", at(0)),
        event("b", at(50)),
        event("c", at(60.5)),
        event("r", EPOCH - MINUTE),
    ]
    second_batch = [
        event("closed", at(49.9)),
        event("open", at(50.1), latency_ms=300),
        event("d", at(61)),
    ]
    gold = feed(
        start_gold,
        EVENT_SCHEMA,
        first_batch,
        second_batch,
        crash=True,
        exact_p95=exact_p95,
    )
    expected = [
        (EPOCH - MINUTE, 1, 100.0, 100),
        (at(0), 1, 100.0, 100),
        (at(50), 2, 200.0, 300),
    ]
    assert_rows(gold.read(GOLD).drop("window_end", "feature", "region"), expected)


def test_approximate_p95_of_large_window_is_within_rank_tolerance(feed):
    count = 60_000
    events = [
        event(str(n), at(0), latency_ms=n * 7919 % count + 1) for n in range(count)
    ]
    batches = [events[i::3] for i in range(3)]
    gold = feed(start_gold, EVENT_SCHEMA, *batches, [event("closes it", at(30))])
    ((p95,),) = collect_sorted_rows(gold.read(GOLD), "p95_latency_ms")
    assert abs(p95 - 0.95 * count) <= count // 10_000


def test_chained_streams_propagate_data_while_running(lake):
    append_data_file(lake.bronze, [event("first", at(0))], EVENT_SCHEMA)
    trigger_interval = timedelta(milliseconds=50)
    streams = [
        start_silver(
            lake.bronze, lake.silver, lake.checkpoint("silver"), every=trigger_interval
        ),
        start_gold(
            lake.silver, lake.gold, lake.checkpoint("gold"), every=trigger_interval
        ),
        scoring.start_anomalies(
            lake.gold, lake.anomalies, lake.checkpoint("scores"), every=trigger_interval
        ),
    ]
    try:
        append_data_file(lake.bronze, [event("second", at(30))], EVENT_SCHEMA)
        for stream in streams * 2:
            stream.processAllAvailable()
    finally:
        for stream in streams:
            stream.stop()
    assert_rows(
        lake.anomalies.read(ANOMALY_SCHEMA),
        [(at(0), 1)],
        "window_start",
        "events_count",
    )


def test_stream_started_on_empty_table_discovers_new_partitions(spark, lake):
    lake.silver.location.make_folder()
    stream = start_gold(
        lake.silver, lake.gold, lake.checkpoint("gold"), every=StreamReplayer.POLLING
    )
    try:
        lake.silver.append_batch(
            frame(spark, [event("a", at(0)), event("b", at(30))], EVENT_SCHEMA), 0
        )
        for _ in range(2):
            stream.processAllAvailable()
    finally:
        stream.stop()
    assert_rows(lake.gold.read(GOLD), [(at(0), 1)], "window_start", "events_count")


def test_replay_can_start_with_empty_source(spark, lake):
    replayer = StreamReplayer(
        frame(spark, [record(0, event("a", at()))], RECORD_SCHEMA), F.lit(2)
    )
    topic = FileTopic(replayer.inbox)
    stream = start_bronze(
        topic, lake.bronze, lake.checkpoint("bronze"), LATEST, StreamReplayer.POLLING
    )
    replayer.deliver_to_running(stream, 2)
    assert read_event_ids(lake.bronze) == ["a"]


def test_replay_of_selected_fields_preserves_struct_nesting(spark):
    events_df = frame(
        spark, [event("a", at()), event("b", at(), geo=None)], EVENT_SCHEMA
    )
    replayer = StreamReplayer(events_df, F.lit(1), ["event_id", "geo.region"])
    replayer.deliver(1)
    expected = [("a", "north", None), ("b", None, None)]
    assert_rows(
        replayer.inbox.read(EVENT_SCHEMA),
        expected,
        "event_id",
        "geo.region",
        "geo.country",
    )


def test_sliding_windows_stay_open_across_restart(feed):
    first_batch = [event("a", at(0), event_type="error")]
    second_batch = [
        event("b", at(4), event_type=None, latency_ms=2000),
        event("c", at(16)),
    ]
    rates_df = feed(start_error_rates, EVENT_SCHEMA, first_batch, second_batch).read(
        ERROR_RATE_SCHEMA
    )
    expected = [(at(n), 1.0, 0) for n in range(-4, 0)] + [
        (at(0), 0.5, 1),
        (at(1), 0.0, 1),
    ]
    assert_rows(rates_df, expected, "window_start", "error_rate", "slow_events")


@pytest.mark.parametrize(
    ("scope", "flag"),
    [(scoring.BATCH_BASELINE, None), (scoring.HISTORY_BASELINE, True)],
)
def test_only_history_baseline_flags_single_row_batch(feed, lake, scope, flag):
    normal_rows = [minute(n, 10 + n % 2) for n in range(20)]
    spike_rows = [minute(20, 500)]
    sink = feed(
        scoring.start_anomalies,
        GOLD,
        normal_rows,
        [],
        spike_rows,
        crash=True,
        scope=scope,
    )
    *earlier_rows, last_row = sorted(collect_sorted_rows(sink.read(ANOMALY_SCHEMA)))
    assert len(earlier_rows) == 20 and last_row[-1] is flag
    if scope == scoring.HISTORY_BASELINE:
        assert last_row == max(
            collect_sorted_rows(score_within_series(lake.table("source").read(GOLD)))
        )


def test_empty_batch_writes_no_files(feed):
    sink = feed(scoring.start_anomalies, GOLD, [], [minute(0, region=None)])
    assert not list_data_files(sink.path)


def test_escalations_are_idempotent_across_alert_and_scoring_retries(spark, lake):
    def score_and_escalate(batch_id: int) -> None:
        spike_rows = [minute(100 * batch_id + n, 10 if n else 1000) for n in range(15)]
        lake.anomalies.append_batch(
            score_within_series(frame(spark, spike_rows, GOLD)), batch_id
        )
        start_escalation_stream(
            lake.anomalies, lake.alerts, lake.checkpoint("alerts")
        ).awaitTermination()

    score_and_escalate(0)
    delete_last_commit(lake.checkpoint("alerts"))
    score_and_escalate(0)
    score_and_escalate(1)
    assert_rows(lake.alerts.read(ALERT_SCHEMA), [(at(0),), (at(100),)], "window_start")


def test_stored_baseline_scoring_handles_single_rows_and_new_series(feed, lake):
    baselines = lake.table("baselines")
    history = append_data_file(lake.gold, [minute(n, 9 + n) for n in range(3)], GOLD)
    baselines.replace(compute_series_baselines(history.read(GOLD)))

    def start_scoring(source, sink, checkpoint):
        gold_df = source.read_stream(GOLD)
        return scoring.start_stored_baseline_scoring(
            gold_df, baselines, sink, checkpoint
        )

    sink = feed(
        start_scoring, GOLD, [minute(5, 14)], [minute(6, feature="new")], crash=True
    )
    expected = [
        (at(5), "search", "north", 3, 4.0, None, True),
        (at(6), "new", "north", 0, None, None, None),
    ]
    assert_rows(sink.read(scoring.SCORED_MINUTE_SCHEMA), expected)


def test_running_baselines_persist_across_restarts_and_retries(feed):
    first_batch = [minute(2, 11), minute(0, 9), minute(1, 10)]
    second_batch = [minute(3, 14)]
    sink = feed(
        scoring.start_running_baseline_scoring,
        GOLD,
        first_batch,
        second_batch,
        crash=True,
        min_rows=3,
    )
    expected = [(at(n), n, None) for n in range(3)] + [(at(3), 3, 4.0)]
    scores_df = sink.read(scoring.SCORED_MINUTE_SCHEMA)
    assert_rows(
        scores_df, expected, "window_start", "baseline_rows", "event_count_zscore"
    )


def test_live_status_upserts_latest_minute_without_double_counting_retries(feed):
    first_batch = [
        event("a", at(5), os=None),
        event("b", at(5), os="ios"),
        event("c", at(5)),
    ]
    second_batch = [
        event("same minute", at(5.5), os=None, latency_ms=300, event_type="error"),
        event("newer", at(6), os="ios", latency_ms=7),
        event("older", at(4)),
    ]
    status_df = feed(
        start_live_status, EVENT_SCHEMA, first_batch, second_batch, crash=True
    ).read(LIVE_STATUS_SCHEMA)
    expected = [
        (None, at(5), 2, 1, 200.0, at(5.5)),
        ("ios", at(6), 1, 0, 7.0, at(6)),
        ("web", at(5), 1, 0, 100.0, at(5)),
    ]
    assert_rows(status_df.drop("feature", "region"), expected)


def test_visit_continues_across_restart_and_gap_equal_to_timeout(feed):
    second_batch = [
        event("b", at(30)),
        event("c", at(60, microseconds=1)),
        event("d", at(101), user_id="bo"),
    ]
    visits_df = feed(
        start_visits, EVENT_SCHEMA, [event("a", at(0))], second_batch
    ).read(VISIT_SCHEMA)
    assert_rows(
        visits_df, [(at(0), 2), (at(60, microseconds=1), 1)], "started_at", "events"
    )


def test_pre_epoch_sliding_windows_are_retained_across_restart(feed):
    batches = (
        [event("a", EPOCH - 2 * MINUTE)],
        [event("b", EPOCH)],
        [event("closes them", at())],
    )
    rates_df = feed(start_error_rates, EVENT_SCHEMA, *batches).read(ERROR_RATE_SCHEMA)
    expected = [
        (EPOCH + n * MINUTE, EPOCH + (n + 5) * MINUTE, 1 + (-4 <= n <= -2))
        for n in range(-6, 1)
    ]
    assert_rows(rates_df, expected, "window_start", "window_end", "events")


def test_pre_epoch_visits_are_retained_and_not_merged(feed):
    times = [EPOCH + n * MINUTE for n in (-200, -20, 0)]
    visits_df = feed(
        start_visits, EVENT_SCHEMA, *([event("e", time)] for time in [*times, at()])
    ).read(VISIT_SCHEMA)
    assert_rows(visits_df, [(times[0], 1), (times[1], 2)], "started_at", "events")


def test_checkouts_are_resolved_once_and_evicted_from_state(feed, lake):
    def make_session_event(event_type: str, session_id: str, offset: float) -> dict:
        return event(
            session_id, at(offset), event_type=event_type, session_id=session_id
        )

    sink = feed(
        start_abandoned_checkouts,
        EVENT_SCHEMA,
        [
            make_session_event("checkout", session_id, 0)
            for session_id in ("pays", "slow", "leaves")
        ],
        [
            make_session_event("payment", "pays", 30),
            make_session_event("payment", "slow", 30.1),
            make_session_event("checkout", "waits", 99),
        ],
        [make_session_event("payment", "someone else", 100)],
        [
            make_session_event("checkout", "behind the watermark", 1),
            make_session_event("payment", "waits", 101),
        ],
        crash=True,
    )
    assert read_event_ids(sink, CHECKOUT_SCHEMA) == ["leaves", "slow"]
    state_table = lake.table("checkpoints/job/carried/odd")
    assert read_event_ids(state_table, CHECKOUT_SCHEMA) == [
        "someone else",
        "waits",
        "waits",
    ]
