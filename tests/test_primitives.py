import math
import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.rows import at, frame
from watchtide.functions.time import HOUR, MICROSECOND, MINUTE, to_micros
from watchtide.operators.primitives import quantiles
from watchtide.operators.primitives.components import connected_components
from watchtide.operators.primitives.joins import (
    join_null_safe,
    join_salted,
    join_skewed,
)
from watchtide.operators.primitives.ranking import with_row_number
from watchtide.operators.primitives.scans import Recurrence, scan_in_order
from watchtide.operators.primitives.timeline import (
    by_hour,
    assign_time_slices,
    time_span,
    trailing_total,
)
from watchtide.schemas import LONG, STRING, TIMESTAMP, build_schema
from watchtide.session import setting

KEYED_SCHEMA = build_schema(key=STRING, x=LONG)


def make_keyed_df(spark, pairs):
    return frame(spark, [{"key": key, "x": x} for key, x in pairs], KEYED_SCHEMA)


def test_null_safe_join_matches_null_only_to_null(spark):
    left_df = make_keyed_df(spark, [(None, 1), ("", 2)])
    right_df = make_keyed_df(spark, [(None, 3), ("b", 4)]).withColumnRenamed("x", "y")
    joined_df = join_null_safe(left_df, right_df, ["key"], "full")
    assert_rows(joined_df, [(None, 1, 3), ("", 2, None), ("b", None, 4)])


def test_salted_join_returns_each_match_once(spark):
    skewed_rows = [("hot", x) for x in range(300)] + [("cold", 1), ("lonely", 1)]
    lookup_df = make_keyed_df(spark, [("hot", 7), ("cold", 8)]).withColumnRenamed(
        "x", "y"
    )
    expected = [("hot", x, 7) for x in range(300)] + [("cold", 1, 8)]
    assert_rows(
        join_salted(make_keyed_df(spark, skewed_rows), lookup_df, "key", "x"), expected
    )


def test_percentiles_are_exact_for_every_group_size(spark):
    df = make_keyed_df(
        spark, [(str(n), x) for n in range(1, 130) for x in range(1, n + 1)]
    )
    histogram_df = quantiles.build_ranked_histogram(df, ["key"], "x")
    percentiles_df = (
        histogram_df.withColumn("median", quantiles.median("x", ["key"]))
        .groupBy("key", "median")
        .agg(quantiles.percentile("x", 95))
    )
    assert_rows(
        percentiles_df,
        [(str(n), (n + 1) / 2, math.ceil(n * 95 / 100)) for n in range(1, 130)],
    )


def test_banded_percentiles_cover_full_value_range(spark):
    rng = random.Random(2)
    groups = {
        "wide": [
            rng.choice([-1, 1]) * rng.randrange(10 ** rng.randint(1, 18))
            for _ in range(999)
        ],
        "dense": [10**9 + rng.randrange(5000) for _ in range(2000)],
        None: [0] * 50,
    }
    df = make_keyed_df(
        spark, [(key, x) for key, values in groups.items() for x in values]
    )
    bands_df = df.groupBy("key", quantiles.log_band("x").alias("band")).agg(
        F.count("*").alias("weight")
    )
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in (1, 50, 100)
            ),
        )
        for key, values in groups.items()
    ]
    assert_rows(
        quantiles.compute_banded_percentiles(df, bands_df, ["key"], "x", (1, 50, 100)),
        expected,
    )


def test_row_numbers_are_contiguous_across_partitions_of_large_group(spark):
    sizes = {"hot": 2000, "cold": 3, None: 40}
    df = make_keyed_df(
        spark, [(key, x) for key, size in sizes.items() for x in range(size)]
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        numbered_df = with_row_number(
            df.repartition(5), ["key"], [F.desc("x")], "number"
        )
    assert len(numbered_df.inputFiles()) > 4
    assert_rows(
        numbered_df,
        [(key, x, size - x) for key, size in sizes.items() for x in range(size)],
    )


def test_skewed_join_returns_each_match_once(spark):
    skewed_df = make_keyed_df(
        spark, [("hot", x) for x in range(100)] + [("cold", 1), ("unmatched", 2)]
    )
    counts_df = (
        skewed_df.where("key != 'unmatched'")
        .groupBy("key")
        .agg(F.count("*").alias("rows"))
    )
    joined_df = join_skewed(skewed_df, counts_df, "key", "x", rows_per_salt=7)
    assert_rows(joined_df, [("hot", x, 100) for x in range(100)] + [("cold", 1, 1)])


def test_scan_keeps_state_across_batches_and_resets_per_key(spark):
    def running_total(total, values):
        sums = np.cumsum(values) + (total or 0)
        return int(sums[-1]), [sums]

    sizes = {"a": 100, "b": 1, "c": 14, "": 7}
    df = make_keyed_df(
        spark, [(key, x) for key, size in sizes.items() for x in reversed(range(size))]
    )
    timestamped_df = df.withColumn("at", F.col("x") * to_micros(5 * HOUR))
    recurrence = Recurrence(running_total, ["x"], build_schema(total=LONG))
    expected = [
        (key, *pair)
        for key, n in sizes.items()
        for pair in enumerate(accumulate(range(n)))
    ]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        assert_rows(
            scan_in_order(timestamped_df, ["key"], recurrence).drop("at"), expected
        )


def test_scan_processes_hot_key_one_arrow_batch_at_a_time(spark):
    def emit_batch_size(_, values):
        return 0, [np.full(len(values), len(values))]

    df = spark.range(2400).select(
        F.lit("hot").alias("key"), (F.col("id") * to_micros(HOUR)).alias("at")
    )
    scanned_df = scan_in_order(
        df, ["key"], Recurrence(emit_batch_size, ["at"], build_schema(walked=LONG))
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "100"):
        assert_rows(scanned_df.agg(F.count("*"), F.max("walked")), [(2400, 100)])


def test_trailing_total_covers_lookback_and_excludes_current_row(spark):
    df = make_keyed_df(spark, [("a", x) for x in (0, 1, 10, 11, 30)])
    total = trailing_total(
        F.sum("x"), Window.partitionBy("key").orderBy("x"), 10 * MICROSECOND
    )
    assert_rows(df.select("x", total), [(0, 0), (1, 0), (10, 1), (11, 11), (30, 0)])


def test_time_slices_replicate_only_rows_within_lookback(spark):
    times_df = frame(
        spark,
        [{"t": at(offset)} for offset in (0, 49, 50, 59)],
        build_schema(t=TIMESTAMP),
    )
    sliced_df = assign_time_slices(times_df, "t", HOUR, 10 * MINUTE)
    assert_rows(
        sliced_df.where("borrowed"), [(at(50), at(60)), (at(59), at(60))], "t", "slice"
    )
    assert sliced_df.where(~F.col("borrowed")).count() == 4
    with pytest.raises(ValueError):
        assign_time_slices(times_df, "t", MINUTE, HOUR)


def test_intervals_explode_only_to_hours_within_span(spark):
    bounds = [(-9e8, 9e8), (70, 70), (80, 70), (500, 600)]
    rows = [{"n": n, "a": at(a), "b": at(b)} for n, (a, b) in enumerate(bounds)]
    span = time_span(
        frame(spark, [{"t": at(30)}, {"t": at(120)}], build_schema(t=TIMESTAMP)), "t"
    )
    hours_df = by_hour(
        frame(spark, rows, build_schema(n=LONG, a=TIMESTAMP, b=TIMESTAMP)),
        "a",
        "b",
        span,
    )
    assert_rows(
        hours_df, [(0, at(0)), (0, at(60)), (0, at(120)), (1, at(60))], "n", "hour"
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 800))]
    edges += [(301, 302), (302, 303), (303, 301), (301, 303), (400, 400)]
    edges_df = frame(
        spark, [{"a": a, "b": b} for a, b in edges], build_schema(a=LONG, b=LONG)
    )
    nodes_by_root = {0: range(1, 200), 500: [*range(501, 800), 999], 301: [302, 303]}
    expected = [(node, root) for root, nodes in nodes_by_root.items() for node in nodes]
    assert_rows(connected_components(edges_df, "a", "b"), expected)
