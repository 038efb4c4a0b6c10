from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, collect_sorted_rows
from tests.rows import at, frame
from watchtide.functions import statistics as stats
from watchtide.functions import time
from watchtide.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema

ISO_TIMESTAMP_CASES = {
    "2025-01-20T00:00:00": at(),
    "2025-01-20 00:00:00.25": at(seconds=0.25),
    "2025-01-20T00:00:00.123456789Z": at(microseconds=123456),
    "2025-01-20T05:30:00+05:30": at(),
    "2025-01-19T16:00:00-0800": at(),
    "2025-02-30T00:00:00": None,
    "2025-01-20T25:00:00": None,
    "2025-01-20": None,
    "2025": None,
    " 2025-01-20T00:00:00": None,
    "2025-01-20T00:00:00\n": None,
    "2025-01-20T00:00:00 Europe/Oslo": None,
    "２０２５-01-20T00:00:00": None,
    "1737280000000": None,
    "": None,
    None: None,
}


def test_iso_timestamps_are_parsed_strictly(spark):
    df = frame(
        spark,
        [{"text": text} for text in ISO_TIMESTAMP_CASES],
        build_schema(text=STRING),
    )
    assert_rows(
        df.select("text", time.parse_iso_timestamp("text")), ISO_TIMESTAMP_CASES.items()
    )


@pytest.mark.parametrize("text", ISO_TIMESTAMP_CASES)
def test_job_argument_parsing_matches_column_parsing(text):
    if ISO_TIMESTAMP_CASES[text]:
        assert time.read_iso(text) == ISO_TIMESTAMP_CASES[text]
    else:
        with pytest.raises(ValueError):
            time.read_iso(text)


def test_windows_and_dates_use_utc_including_before_epoch(spark):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999, timezone.utc)
    df = frame(spark, [{"t": at(-1)}, {"t": pre_epoch}], build_schema(t=TIMESTAMP))
    assert_rows(
        df.select(
            time.floor_timestamp("t", time.HOUR),
            time.utc_date("t"),
            time.format_utc_minute("t"),
        ),
        [
            (at(-60), date(2025, 1, 19), "2025-01-19 23:59"),
            (time.EPOCH - time.HOUR, date(1969, 12, 31), "1969-12-31 23:59"),
        ],
    )


def compute_baseline_stats(spark, values: list[int], observed_value: int) -> tuple:
    df = frame(spark, [{"x": x} for x in values], build_schema(x=LONG)).repartition(7)
    baseline_df = df.agg(stats.aggregate_baseline("x").alias("b"))
    stat_columns = (
        stats.mean("b"),
        stats.deviation("b"),
        stats.zscore(F.lit(observed_value), "b"),
    )
    return collect_sorted_rows(baseline_df.select(*stat_columns))[0]


@pytest.mark.parametrize(
    ("values", "probe", "expected"),
    [
        pytest.param([7], 9, (7.0, None, None), id="one value"),
        pytest.param([123456789] * 500, 9, (123456789.0, 0.0, None), id="constant"),
        pytest.param(
            [1, 3] + [2] * 17, 3, (2.0, 1 / 3, 3.0), id="exactly on the threshold"
        ),
        pytest.param(
            [10**12 + n for n in (-1, 0, 1)], 10**12 - 2, (1e12, 1.0, -2.0), id="huge"
        ),
    ],
)
def test_baselines_are_exact(spark, values, probe, expected):
    assert compute_baseline_stats(spark, values, probe) == expected


def test_stddev_of_identical_doubles_is_zero_across_partitions(spark):
    df = frame(spark, [{"x": 0.1}] * 1000, build_schema(x=DOUBLE)).repartition(7)
    assert collect_sorted_rows(df.agg(stats.stable_stddev("x"))) == [(0.0,)]
