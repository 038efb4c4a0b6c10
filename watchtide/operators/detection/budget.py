"""SLO-based alerting on the rate at which a series consumes its error budget.

Implements the multiwindow burn-rate alerts of Beyer et al., "The Site Reliability Workbook"
(2018), chapter 5. The long window checks that a significant share of the budget has been consumed,
and the short window checks that the burn is still ongoing.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtide.functions.events import is_slow, is_event_type
from watchtide.functions.time import DAY, HOUR, MINUTE, shift_timestamp
from watchtide.operators.anomalies import drop_null_series_keys
from watchtide.operators.metrics import assign_windows
from watchtide.operators.primitives.timeline import assign_time_slices, trailing_total
from watchtide.schemas import SERIES_KEY, WINDOW_KEY


@dataclass(frozen=True)
class BurnRateRule:
    """Alert rule that fires when the burn rate is at least ``rate`` over both windows."""

    name: str
    long: timedelta
    short: timedelta
    rate: float


# These rules fire once 2% and 5% of a 30-day error budget have been consumed, respectively.
BURN_RATE_RULES = (
    BurnRateRule("fast_burn", HOUR, 5 * MINUTE, 14.4),
    BurnRateRule("slow_burn", 6 * HOUR, 30 * MINUTE, 6.0),
)

_CHECK_INTERVAL = 5 * MINUTE


def detect_budget_burns(
    events: DataFrame,
    budget: float = 0.01,
    rules: Sequence[BurnRateRule] = BURN_RATE_RULES,
    min_bad_events: int = 3,
) -> DataFrame:
    """Return event counts and burn rates for each five-minute check where a rule fires for a series.

    An event is bad if it is an error or slow, and ``budget`` is the allowed fraction of bad events.
    A series is checked at the end of every interval in which it has events.
    """
    interval_counts = (
        drop_null_series_keys(assign_windows(events, _CHECK_INTERVAL))
        .groupBy(*WINDOW_KEY)
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_event_type("error") | is_slow()).alias("bad"),
        )
    )
    slice_window = Window.partitionBy(*SERIES_KEY, "slice").orderBy(
        F.unix_micros("window_start")
    )

    def rolling_sum(duration: timedelta, column: str) -> Column:
        return F.col(column) + trailing_total(
            F.sum(column), slice_window, duration - _CHECK_INTERVAL
        )

    def burn_rate(duration: timedelta) -> Column:
        return rolling_sum(duration, "bad") / rolling_sum(duration, "events") / budget

    rule_results = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(rule.rate).alias("limit"),
            rolling_sum(rule.long, "events").alias("events"),
            rolling_sum(rule.long, "bad").alias("bad_events"),
            burn_rate(rule.long).alias("burn_rate"),
            burn_rate(rule.short).alias("recent_burn_rate"),
        )
        for rule in rules
    ]
    max_lookback = max(rule.long for rule in rules)
    is_over_limit = F.round(F.least("burn_rate", "recent_burn_rate"), 9) >= F.col(
        "limit"
    )
    return (
        assign_time_slices(
            interval_counts,
            "window_start",
            max(7 * DAY, 4 * max_lookback),
            max_lookback,
        )
        .withColumn("verdicts", F.array(*rule_results))
        .where(~F.col("borrowed"))
        .select(
            shift_timestamp("window_start", _CHECK_INTERVAL).alias("check_time"),
            *SERIES_KEY,
            F.inline("verdicts")
        )
        .where(is_over_limit & (F.col("bad_events") >= min_bad_events))
        .drop("limit")
    )
