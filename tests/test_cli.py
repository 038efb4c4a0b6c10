import pytest

from tests.compare import assert_rows
from tests.rows import at, list_data_files, event, append_data_file, record
from watchtide.cli import main
from watchtide.plans.catalog import get_all_queries
from watchtide.schemas import (
    ALERT_SCHEMA,
    BACKFILL_REQUEST_SCHEMA,
    EVENT_SCHEMA,
    RECORD_SCHEMA,
)

FULL_DAY_RANGE = "2025-01-20T00:00:00 2025-01-20T23:59:59"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding ``@`` to the temporary directory."""
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


@pytest.fixture
def topic(lake):
    events = [event(str(n), at(n), latency_ms=100 if n else 5000) for n in range(40)]
    events += [
        event("late", at(3), ingest_ts=at(39).isoformat()),
        event("repairable", at(4), latency_ms="12"),
        event("left", at(5), event_type="checkout", user_id="bo", session_id="s2"),
        *[
            event(event_type, at(60), event_type=event_type)
            for event_type in ("checkout", "payment")
        ],
    ]
    return append_data_file(
        lake.table("topic"),
        [record(n, row) for n, row in enumerate(events)],
        RECORD_SCHEMA,
    )


def test_pipeline_stages_run_in_sequence(run, lake, topic, capsys):
    for command in (
        "bronze @topic @bronze @checkpoints/bronze --position earliest",
        "silver @bronze @silver @checkpoints/silver --forget-ids --max-lead 5",
        "gold @silver @gold @checkpoints/gold --lateness 5",
        "anomalies @gold @anomalies @checkpoints/anomalies --scope history",
        "escalate @anomalies @alerts --at-least 6 --time 2025-01-20T02:00:00",
        "hourly @silver @hourly",
        "freshness SILVER=@silver GOLD=@gold --limit 30 --time 2025-01-20T01:05:00",
    ):
        assert run(command) == 0
    assert_rows(
        lake.alerts.read(ALERT_SCHEMA),
        [(at(0), at(120))],
        "window_start",
        "escalated_at",
    )
    assert "GOLD is healthy: newest row is 25.0 minutes old" in capsys.readouterr().out


def test_stream_logs_rows_dropped_by_watermark(run, lake, caplog):
    for rows in [event("a", at(60))], [event("b", at(61)), event("late", at(0))]:
        append_data_file(lake.bronze, rows, EVENT_SCHEMA)
        assert run("silver @bronze @silver @checkpoint") == 0
    assert (
        "read 2 rows, dropped 1 as late, remembers 2, watermark 2025-01-20T00:50"
        in caplog.text
    )


def test_remaining_commands_write_their_output_tables(run, lake, topic, tmp_path):
    append_data_file(
        lake.table("requests"),
        [{"request_id": 1, "start_ts": "yesterday"}],
        BACKFILL_REQUEST_SCHEMA,
    )
    output_table_by_command = {
        "chain @topic @lake": "lake/alerts",
        "repair @lake": "lake/silver/_corrections_by_event",
        "revise-alerts @lake/silver @lake/anomalies @revised": "revised",
        "alerts @lake/anomalies @streamed @checkpoints/h": "streamed",
        "query incident_explanation_report @lake --output @reports": "reports",
        "rebuild-silver @topic @silver": "silver",
        "quarantine @topic @accepted @held @checkpoints/a": "held",
        "reprocess @held @silver": "silver",
        "compact @silver @compacted": "compacted",
        "compact-gold @lake/gold @tidy": "tidy",
        "republish @silver @outbox": "outbox",
        "rebuild-gold @compacted @gold": "gold",
        "repair-gold @compacted @repaired --since 2025-01-20T00:30:00": "repaired",
        "merge-hourly @silver 1 @merged": "merged",
        f"backfill @gold @hourly @alerts {FULL_DAY_RANGE} --anomalies @lake/anomalies": "hourly",
        "backfill-queue @requests @gold @hourly @rejected": "rejected",
        f"replay-alerts @lake/anomalies @replayed {FULL_DAY_RANGE}": "replayed",
        "collapse-alerts @alerts @collapsed": "collapsed",
        f"baselines @gold @baselines {FULL_DAY_RANGE}": "baselines",
        "score-stored @gold @baselines @stored @checkpoints/b": "stored",
        "score-running @gold @running @checkpoints/c": "running",
        "error-rates @silver @rates @checkpoints/d": "rates",
        "live-status @silver @status @checkpoints/e": "status",
        "visits @silver @visits @checkpoints/f": "visits",
        "abandoned @silver @abandoned @checkpoints/g": "abandoned",
    }
    for command, table in output_table_by_command.items():
        assert run(command) == 0 and list_data_files(tmp_path / table), command


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("freshness BRONZE=@bronze", "BRONZE is empty"),
        (
            "backfill @gold @hourly @alerts 2025-02-30T00:00:00 2025-03-01T00:00:00",
            "2025-02-30",
        ),
    ],
)
def test_failed_command_prints_error_and_returns_nonzero_exit_code(
    run, capsys, line, complaint
):
    assert run(line) == 1
    assert complaint in capsys.readouterr().err


def test_queries_can_be_listed_and_run(run, extract_dir, tmp_path, capsys):
    assert run("queries") == 0
    listing = capsys.readouterr().out
    assert all(
        f"  {name}: " in listing and query.__doc__
        for name, query in get_all_queries().items()
    )
    assert run(f"query alert_episodes {extract_dir} --output @episodes") == 0
    assert list_data_files(tmp_path / "episodes")
