"""The end-to-end pipeline from a topic to alerts, run as an incremental job or continuously."""

import logging
import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from watchtide.defaults import ALLOWED_LATENESS
from watchtide.functions.time import HOUR, MINUTE, SECOND
from watchtide.jobs.health import UnhealthyLayerError, assert_layers_fresh
from watchtide.jobs.hourly import rebuild_hourly
from watchtide.session import PARQUET_TIMESTAMP_CONF, fallback_settings
from watchtide.sources.lakehouse import Lakehouse
from watchtide.sources.topics import EARLIEST, Topic
from watchtide.streaming.alerts import start_escalation_stream
from watchtide.streaming.anomalies import HISTORY_BASELINE, start_anomalies
from watchtide.streaming.bronze import start_bronze, start_quarantine
from watchtide.streaming.gold import start_gold
from watchtide.streaming.runtime import catch_up
from watchtide.streaming.silver import start_silver_by_arrival

_log = logging.getLogger(__name__)


class StageError(RuntimeError):
    """Raised when a pipeline stage fails."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage


@dataclass(frozen=True)
class StreamConfig:
    """Cleaning and scoring settings. By default, IDs expire from the deduplication state to keep it bounded."""

    lateness: timedelta = ALLOWED_LATENESS
    forget_ids: bool = True
    max_lead: timedelta | None = None
    scope: str = HISTORY_BASELINE


@dataclass(frozen=True)
class TriggerIntervals:
    """The stream trigger interval and batch job intervals of a continuously running pipeline."""

    streams: timedelta = 10 * SECOND
    escalation: timedelta = 10 * MINUTE
    hourly: timedelta = HOUR
    freshness: timedelta = 5 * MINUTE


@contextmanager
def _wrap_stage_errors(name: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise StageError(name, error) from error


def _build_stream_starters(
    topic: Topic, lake: Lakehouse, rules: StreamConfig, every: timedelta | None = None
) -> dict[str, Callable[[], StreamingQuery]]:
    """Return a start function for each stream, keyed by stage name in pipeline order."""
    cleaning_options = {
        "lateness": rules.lateness,
        "forget_ids": rules.forget_ids,
        "max_lead": rules.max_lead,
    }
    starters = {
        "quarantine": partial(start_quarantine, topic, None, lake.quarantine),
        "bronze": partial(start_bronze, topic, lake.bronze, start=EARLIEST),
        "silver": partial(
            start_silver_by_arrival, lake.bronze, lake.silver, **cleaning_options
        ),
        "gold": partial(
            start_gold, lake.silver, lake.gold, lateness=rules.lateness, exact_p95=True
        ),
        "anomalies": partial(
            start_anomalies, lake.gold, lake.anomalies, scope=rules.scope
        ),
    }
    # Create these directories up front: they are read before the first written row would create them.
    for table in (lake.silver, lake.anomalies):
        table.location.make_folder()
    return {
        name: partial(starter, lake.checkpoint(name), every=every)
        for name, starter in starters.items()
    }


def _run_escalations(lake: Lakehouse, run_time: datetime) -> None:
    checkpoint = lake.checkpoint("alerts")
    start_escalation_stream(
        lake.anomalies, lake.alerts, checkpoint, run_time=run_time
    ).awaitTermination()


def run_streams(
    topic: Topic,
    lake: Lakehouse,
    rules: StreamConfig = StreamConfig(),
    up_to: str = "anomalies",
) -> None:
    """Run the streams sequentially on the available data through ``up_to``, with the quarantine stream in parallel."""
    starters = _build_stream_starters(topic, lake, rules)
    with _wrap_stage_errors("quarantine"):
        quarantine_query = starters.pop("quarantine")()
    try:
        for name in list(starters)[: list(starters).index(up_to) + 1]:
            with _wrap_stage_errors(name):
                starters[name]().awaitTermination()
        with _wrap_stage_errors("quarantine"):
            quarantine_query.awaitTermination()
    finally:
        quarantine_query.stop()


def run_chain(
    topic: Topic,
    lake: Lakehouse,
    run_time: datetime,
    rules: StreamConfig = StreamConfig(),
) -> None:
    """Process all available data through bronze, silver, gold, anomalies and alerts in order.

    Each stage has its own checkpoint and processes only new data, so the job can be scheduled,
    or restarted after a failure at any point.
    """
    run_streams(topic, lake, rules)
    with _wrap_stage_errors("escalation"):
        _run_escalations(lake, run_time)


def _log_freshness(
    lake: Lakehouse, check_time: datetime, high_water_marks: dict[str, int]
) -> None:
    """Log layer freshness. A stale layer only logs a warning, so the streams that refresh it keep running."""
    layers = {"BRONZE": lake.bronze, "SILVER": lake.silver, "GOLD": lake.gold}
    try:
        _log.info(
            "; ".join(assert_layers_fresh(layers, check_time, reached=high_water_marks))
        )
    except UnhealthyLayerError as error:
        _log.warning(error)


class RunningChain:
    """Context manager that runs all streams concurrently, alongside the periodic batch jobs.

    It shares its checkpoints with :func:`run_chain`, so either can resume where the other stopped.
    """

    def __init__(
        self,
        topic: Topic,
        lake: Lakehouse,
        rules: StreamConfig = StreamConfig(),
        intervals: TriggerIntervals = TriggerIntervals(),
        clock: Callable[[], datetime] = partial(datetime.now, timezone.utc),
    ):
        self._spark = lake.bronze.spark
        self._starts = _build_stream_starters(topic, lake, rules, intervals.streams)
        high_water_marks: dict[str, int] = {}
        self._jobs = {
            "escalation": lambda: _run_escalations(lake, clock()),
            "hourly": lambda: rebuild_hourly(lake.silver, lake.hourly),
            "freshness": lambda: _log_freshness(lake, clock(), high_water_marks),
        }
        self._turns = {name: threading.Lock() for name in self._jobs}
        self._timers = [
            threading.Thread(
                target=self._recur, args=(name, getattr(intervals, name)), daemon=True
            )
            for name in self._jobs
        ]
        self._running: dict[str, StreamingQuery] = {}
        self._failures: list[StageError] = []
        self._stopped = threading.Event()
        self._settings = ExitStack()

    def __enter__(self) -> "RunningChain":
        # File sinks read the session config on every micro-batch, so it must stay set while they run.
        self._settings.enter_context(
            fallback_settings(self._spark, PARQUET_TIMESTAMP_CONF)
        )
        try:
            for name, starter in self._starts.items():
                with _wrap_stage_errors(name):
                    self._running[name] = starter()
        except StageError:
            self.stop()
            raise
        for timer in self._timers:
            timer.start()
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop()

    def run_now(self, job_name: str) -> None:
        """Run ``escalation``, ``hourly`` or ``freshness``, first waiting for any in-progress run of that job."""
        with self._turns[job_name], _wrap_stage_errors(job_name):
            self._jobs[job_name]()

    def catch_up(self) -> None:
        """Block until every stream has processed all messages received so far."""
        for name, query in self._running.items():
            with _wrap_stage_errors(name):
                catch_up(query)
        self._raise_failure()

    def wait(self) -> None:
        """Block until :meth:`stop` is called, or raise ``StageError`` if any stage fails."""
        while not self._stopped.wait(0.5):
            self._raise_failure()

    def stop(self) -> None:
        """Stop the streams and wait for in-progress batch jobs to finish."""
        self._stopped.set()
        for query in self._running.values():
            query.stop()
        for timer in filter(threading.Thread.is_alive, self._timers):
            timer.join()
        self._settings.close()

    def _recur(self, job_name: str, interval: timedelta) -> None:
        try:
            while not self._stopped.wait(interval.total_seconds()):
                self.run_now(job_name)
        except StageError as error:
            self._failures.append(error)

    def _raise_failure(self) -> None:
        for name, query in self._running.items():
            if error := query.exception():
                raise StageError(name, error) from error
        if self._failures:
            raise self._failures[0]
