"""Command-line interface with one subcommand per job, for use by a scheduler or ``spark-submit``."""

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchtide import defaults
from watchtide.functions.time import instant, parse_iso_timestamp, read_iso
from watchtide.jobs import alerts, backfill, chain, gold, health, hourly, repair, silver
from watchtide.operators.anomalies import compute_series_baselines
from watchtide.operators.metrics import is_late_arrival, compute_window_metrics
from watchtide.plans.catalog import QUERY_PACKAGES, get_all_queries, discover_queries
from watchtide.schemas import ANOMALY_SCHEMA, EVENT_SCHEMA, GOLD
from watchtide.session import build_session
from watchtide.sources.lakehouse import Lakehouse
from watchtide.sources.tables import Table
from watchtide.sources.topics import EARLIEST, LATEST, FileTopic, KafkaTopic, Topic
from watchtide.streaming import anomalies as scoring
from watchtide.streaming.alerts import start_escalation_stream
from watchtide.streaming.behaviour import start_abandoned_checkouts, start_visits
from watchtide.streaming.bronze import start_bronze, start_quarantine
from watchtide.streaming.gold import start_error_rates, start_gold
from watchtide.streaming.runtime import await_and_log_progress
from watchtide.streaming.silver import start_silver
from watchtide.streaming.status import start_live_status

_KAFKA_PREFIX = "kafka://"


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


# Argument definitions shared by the subcommands. Any argument not listed here is a table location.
_ARGUMENT_SPECS = {
    "topic": {"help": f"{_KAFKA_PREFIX}HOST:PORT/NAME, or a folder of messages"},
    "checkpoint": {"help": "the folder in which this stream remembers its progress"},
    "root": {"help": "the folder under which all tables and checkpoints are kept"},
    "start": {"help": "ISO time, included"},
    "end": {"help": "ISO time, included"},
    "layers": {"type": pair, "nargs": "+", "metavar": "LAYER=LOCATION"},
    "delivery": {"type": int, "help": "a number that no other delivery has"},
    "name": {
        "choices": get_all_queries(),
        "metavar": "name",
        "help": "see the command 'queries'",
    },
    "extract": {
        "help": "a folder that holds each table as NAME.parquet, or the root of a chain"
    },
    "--output": {
        "help": "write the result to this table instead of showing its first rows"
    },
    "--anomalies": {"help": "replay from this anomaly table instead of scoring afresh"},
    "--every": {
        "type": seconds,
        "metavar": "SECONDS",
        "help": "keep running at this interval",
    },
    "--position": {
        "choices": (EARLIEST, LATEST),
        "default": LATEST,
        "help": "for the first start",
    },
    "--lateness": {
        "type": minutes,
        "metavar": "MINUTES",
        "default": defaults.ALLOWED_LATENESS,
    },
    "--max-lead": {
        "type": minutes,
        "metavar": "MINUTES",
        "help": "how far a clock may run ahead",
    },
    "--limit": {
        "type": minutes,
        "metavar": "MINUTES",
        "default": defaults.FRESHNESS_THRESHOLD,
    },
    "--scope": {
        "choices": (scoring.BATCH_BASELINE, scoring.HISTORY_BASELINE),
        "default": scoring.BATCH_BASELINE,
    },
    "--above": {"type": float, "metavar": "Z", "default": defaults.ANOMALY_THRESHOLD},
    "--at-least": {
        "type": float,
        "metavar": "Z",
        "default": defaults.ESCALATION_THRESHOLD,
    },
    "--time": {"type": read_iso, "help": "the time to run as; by default now"},
    "--since": {"type": read_iso, "help": "leave out everything before this ISO time"},
    "--forget-ids": {
        "action": "store_true",
        "help": "remember ids only for the allowed lateness",
    },
    "--remember-ids": {"action": "store_true", "help": "remember every id for ever"},
    "--escalate-every": {
        "type": minutes,
        "metavar": "MINUTES",
        "default": chain.TriggerIntervals.escalation,
    },
    "--hourly-every": {
        "type": minutes,
        "metavar": "MINUTES",
        "default": chain.TriggerIntervals.hourly,
    },
    "--check-every": {
        "type": minutes,
        "metavar": "MINUTES",
        "default": chain.TriggerIntervals.freshness,
    },
    "--exact-p95": {
        "action": "store_true",
        "help": "count latencies instead of sketching them",
    },
    "--unweighted": {
        "action": "store_true",
        "help": "count each minute once, not per event",
    },
}


class CommandContext(Namespace):
    """Parsed command-line arguments, with accessors for the Spark session and the referenced tables."""

    @cached_property
    def spark(self) -> SparkSession:
        return build_session(f"watchtide-{self.command}", self.master, dict(self.conf))

    @cached_property
    def now(self) -> datetime:
        return self.time or datetime.now(timezone.utc)

    def tables(self, *arg_names: str) -> list[Table]:
        options = dict(self.source_option)
        return [
            Table(self.spark, getattr(self, name), self.format, options)
            for name in arg_names
        ]

    def lake(self) -> Lakehouse:
        return Lakehouse(self.spark, self.root, self.format, dict(self.source_option))

    def open_topic(self) -> Topic:
        options = dict(self.source_option)
        if not self.topic.startswith(_KAFKA_PREFIX):
            return FileTopic(Table(self.spark, self.topic, stream_options=options))
        servers, topic_name = self.topic.removeprefix(_KAFKA_PREFIX).split("/", 1)
        return KafkaTopic(self.spark, servers, topic_name, options)


Handler = Callable[[CommandContext], StreamingQuery | None]
_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def command(usage: str) -> Callable[[Handler], Handler]:
    """Register a subcommand handler. ``usage`` is the command name followed by its argument names."""

    def register(handler: Handler) -> Handler:
        name, *arg_names = usage.split()
        _COMMANDS[name] = handler, arg_names
        return handler

    return register


@command(
    "chain topic root --time --remember-ids --max-lead --every --escalate-every --hourly-every --check-every"
)
def _chain(call: CommandContext) -> None:
    """Run every pipeline stage from the topic to the alerts, once or continuously."""
    config = chain.StreamConfig(
        forget_ids=not call.remember_ids, max_lead=call.max_lead
    )
    if call.every is None:
        chain.run_chain(call.open_topic(), call.lake(), call.now, config)
        return
    intervals = chain.TriggerIntervals(
        call.every, call.escalate_every, call.hourly_every, call.check_every
    )
    with chain.RunningChain(
        call.open_topic(), call.lake(), config, intervals
    ) as pipeline:
        pipeline.wait()


@command("repair root --max-lead --since")
def _repair(call: CommandContext) -> None:
    """Correct the pipeline's silver and gold tables with late and repairable events."""
    event_count, window_count = repair.repair_chain(
        call.lake(), chain.StreamConfig(max_lead=call.max_lead), call.since
    )
    print(f"corrected {event_count} events and {window_count} windows")


@command("bronze topic bronze checkpoint --position --every")
def _bronze(call: CommandContext) -> StreamingQuery:
    """Stream raw messages into the bronze table."""
    source, (target,) = call.open_topic(), call.tables("bronze")
    return start_bronze(source, target, call.checkpoint, call.position, call.every)


@command("quarantine topic accepted quarantine checkpoint --every")
def _quarantine(call: CommandContext) -> StreamingQuery:
    """Route raw messages to the accepted events table or the quarantine table."""
    targets = call.tables("accepted", "quarantine")
    return start_quarantine(call.open_topic(), *targets, call.checkpoint, call.every)


@command("silver bronze silver checkpoint --lateness --forget-ids --max-lead --every")
def _silver(call: CommandContext) -> StreamingQuery:
    """Stream valid events into the silver table, deduplicated by event ID."""
    cleaning_args = call.lateness, call.forget_ids, call.max_lead
    return start_silver(
        *call.tables("bronze", "silver"), call.checkpoint, *cleaning_args, call.every
    )


@command("gold silver gold checkpoint --lateness --exact-p95 --every")
def _gold(call: CommandContext) -> StreamingQuery:
    """Stream one-minute metrics into the gold table."""
    options = {
        "lateness": call.lateness,
        "exact_p95": call.exact_p95,
        "every": call.every,
    }
    return start_gold(*call.tables("silver", "gold"), call.checkpoint, **options)


@command("anomalies gold anomalies checkpoint --scope --above --every")
def _anomalies(call: CommandContext) -> StreamingQuery:
    """Stream z-scores of the gold rows into the anomaly table."""
    tables = call.tables("gold", "anomalies")
    return scoring.start_anomalies(
        *tables, call.checkpoint, call.scope, call.above, call.every
    )


@command("alerts anomalies alerts checkpoint --at-least --every")
def _alerts(call: CommandContext) -> StreamingQuery:
    """Stream severe anomalies into the alerts table as they are scored."""
    tables = call.tables("anomalies", "alerts")
    return start_escalation_stream(
        *tables, call.checkpoint, call.at_least, every=call.every
    )


@command("baselines gold baselines start end")
def _baselines(call: CommandContext) -> None:
    """Compute and store per-series baselines from the gold rows in a time range."""
    bounds = backfill.parse_time_range(call.start, call.end)
    source, target = call.tables("gold", "baselines")
    in_range = F.col("window_start").between(*map(instant, bounds))
    target.replace(compute_series_baselines(source.read(GOLD).where(in_range)))


@command("score-stored gold baselines scores checkpoint --above --every")
def _score_stored(call: CommandContext) -> StreamingQuery:
    """Stream scores of the gold rows against stored baselines."""
    source, *tables = call.tables("gold", "baselines", "scores")
    return scoring.start_stored_baseline_scoring(
        source.read_stream(GOLD), *tables, call.checkpoint, call.above, call.every
    )


@command("score-running gold scores checkpoint --above --every")
def _score_running(call: CommandContext) -> StreamingQuery:
    """Stream scores of the gold rows against a running baseline of all earlier rows."""
    return scoring.start_running_baseline_scoring(
        *call.tables("gold", "scores"),
        call.checkpoint,
        threshold=call.above,
        every=call.every,
    )


@command("error-rates silver rates checkpoint --lateness --every")
def _error_rates(call: CommandContext) -> StreamingQuery:
    """Stream sliding five-minute error rates per feature."""
    tables = call.tables("silver", "rates")
    return start_error_rates(
        *tables, call.checkpoint, lateness=call.lateness, every=call.every
    )


@command("live-status silver status checkpoint --every")
def _live_status(call: CommandContext) -> StreamingQuery:
    """Maintain a status table with the latest minute of each segment."""
    return start_live_status(
        *call.tables("silver", "status"), call.checkpoint, call.every
    )


@command("visits silver visits checkpoint --lateness --every")
def _visits(call: CommandContext) -> StreamingQuery:
    """Stream each user's completed visits."""
    tables = call.tables("silver", "visits")
    return start_visits(
        *tables, call.checkpoint, lateness=call.lateness, every=call.every
    )


@command("abandoned silver checkouts checkpoint --lateness --every")
def _abandoned(call: CommandContext) -> StreamingQuery:
    """Stream checkouts that have no subsequent payment."""
    options = {"lateness": call.lateness, "every": call.every}
    return start_abandoned_checkouts(
        *call.tables("silver", "checkouts"), call.checkpoint, **options
    )


@command("escalate anomalies alerts --time --at-least --since")
def _escalate(call: CommandContext) -> None:
    """Append alerts for severe anomalies that have not been escalated yet."""
    alerts.escalate(
        *call.tables("anomalies", "alerts"), call.now, call.at_least, call.since
    )


@command("replay-alerts anomalies alerts start end --time")
def _replay_alerts(call: CommandContext) -> None:
    """Append the anomalies in a time range as replayed alerts."""
    bounds = backfill.parse_time_range(call.start, call.end)
    source, target = call.tables("anomalies", "alerts")
    alerts.replay_alerts(source.read(ANOMALY_SCHEMA), target, *bounds, call.now)


@command("revise-alerts silver anomalies alerts --time --at-least")
def _revise_alerts(call: CommandContext) -> None:
    """Rescore all events and raise or retract alerts accordingly."""
    source, *tables = call.tables("silver", "anomalies", "alerts")
    alerts.revise_alerts(
        source.read(EVENT_SCHEMA), *tables, call.now, call.at_least
    ).groupBy("revision").count().show()


@command("collapse-alerts alerts collapsed")
def _collapse_alerts(call: CommandContext) -> None:
    """Collapse the alerts to one row per alerted window."""
    alerts.collapse_alerts(*call.tables("alerts", "collapsed"))


@command("hourly silver hourly")
def _hourly(call: CommandContext) -> None:
    """Rebuild the hourly table from all events."""
    hourly.rebuild_hourly(*call.tables("silver", "hourly"))


@command("merge-hourly events delivery hourly")
def _merge_hourly(call: CommandContext) -> None:
    """Merge one delivery of events into the hourly table."""
    events, target = call.tables("events", "hourly")
    hourly.merge_delivery(events.read(EVENT_SCHEMA), call.delivery, target)


@command("backfill gold hourly alerts start end --anomalies --unweighted --time")
def _backfill(call: CommandContext) -> None:
    """Recompute the hourly metrics for a time range and replay its anomalies."""
    tables = call.tables("gold", "hourly", "alerts")
    anomaly_table = call.tables("anomalies")[0] if call.anomalies else None
    backfill.backfill(
        *tables, call.start, call.end, call.now, anomaly_table, not call.unweighted
    )


@command("backfill-queue requests gold hourly rejected")
def _backfill_queue(call: CommandContext) -> None:
    """Process a table of backfill requests and record the invalid ones."""
    backfill.process_backfill_requests(
        *call.tables("requests", "gold", "hourly", "rejected")
    )


@command("rebuild-gold silver gold")
def _rebuild_gold(call: CommandContext) -> None:
    """Overwrite the gold table with exact metrics computed from all events."""
    source, target = call.tables("silver", "gold")
    target.replace(
        compute_window_metrics(source.read(EVENT_SCHEMA)), dated_by="window_start"
    )


@command("repair-gold silver gold --lateness --since")
def _repair_gold(call: CommandContext) -> None:
    """Recompute the one-minute windows affected by late-arriving events."""
    source, target = call.tables("silver", "gold")
    late_events = source.read(EVENT_SCHEMA).where(is_late_arrival(call.lateness))
    if call.since:
        late_events = late_events.where(
            parse_iso_timestamp("ingest_ts") >= instant(call.since)
        )
    gold.repair_gold(late_events, source, target)


@command("rebuild-silver topic silver")
def _rebuild_silver(call: CommandContext) -> None:
    """Rebuild the silver table from the messages retained in the topic."""
    silver.rebuild_silver(call.open_topic(), *call.tables("silver"))


@command("compact silver compacted")
def _compact(call: CommandContext) -> None:
    """Compact the silver table into a few files per event date."""
    silver.compact_silver(*call.tables("silver", "compacted")).orderBy(
        F.desc("event_date")
    ).show()


@command("compact-gold gold compacted")
def _compact_gold(call: CommandContext) -> None:
    """Compact the gold table, with corrections applied, into a few files per date."""
    source, target = call.tables("gold", "compacted")
    target.replace(source.read(GOLD), dated_by="window_start")


@command("reprocess quarantine silver")
def _reprocess(call: CommandContext) -> None:
    """Reprocess repairable quarantined messages into the silver table."""
    recovered = silver.reprocess_quarantine(*call.tables("quarantine", "silver"))
    print(f"recovered {recovered.count()} events")


@command("republish silver topic")
def _republish(call: CommandContext) -> None:
    """Republish stored events to a topic."""
    silver.republish(*call.tables("silver"), call.open_topic())


@command("freshness layers --limit --time")
def _freshness(call: CommandContext) -> None:
    """Fail if a layer is empty or stale."""
    layers = {
        name: Table(call.spark, location, call.format) for name, location in call.layers
    }
    print("\n".join(health.assert_layers_fresh(layers, call.now, call.limit)))


@command("queries")
def _queries(call: CommandContext) -> None:
    """List the built-in queries."""
    for package in QUERY_PACKAGES:
        print(package)
        for name, query in discover_queries(package).items():
            print(f"  {name}: {inspect.getdoc(query)}")


@command("query name extract --output")
def _query(call: CommandContext) -> None:
    """Run a built-in query against an extract."""
    result = get_all_queries()[call.name](call.spark, call.extract)
    if call.output:
        call.tables("output")[0].replace(result)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "watchtide", description="Product telemetry jobs on Spark."
    )
    key_value_spec = {
        "type": pair,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument("--format", default="parquet", help="the format of all tables")
    parser.add_argument("--conf", help="a Spark setting", **key_value_spec)
    parser.add_argument(
        "--source-option",
        help="an option of the Kafka or file source",
        **key_value_spec,
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name in arg_names:
            subparser.add_argument(
                arg_name, **_ARGUMENT_SPECS.get(arg_name, {"help": "table location"})
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 on invalid input, an unhealthy layer or a failed stage."""
    call = build_parser().parse_args(argv, CommandContext())
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    handler, _ = _COMMANDS[call.command]
    try:
        if query := handler(call):
            await_and_log_progress(query)
    except (ValueError, health.UnhealthyLayerError, chain.StageError) as error:
        print(f"watchtide {call.command}: {error}", file=sys.stderr)
        return 1
    return 0
