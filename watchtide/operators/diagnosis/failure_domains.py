"""Find series that fail together, using an exact set-similarity join on their anomalous minutes.

A fleet-wide outage must not turn the join into an all-pairs comparison. Series with identical
anomalous minutes are therefore deduplicated into one *pattern*, and patterns are joined only on
their less frequent minutes, using the prefix filter of Chaudhuri, Ganti and Kaushik (ICDE 2006).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtide.operators.anomalies import score_within_series
from watchtide.operators.primitives.components import connected_components
from watchtide.operators.primitives.joins import get_shuffle_partitions
from watchtide.schemas import SERIES_KEY
from watchtide.sources.scratch import Workspace, materialize

# Each minute's patterns are salted into tiles of about this size to spread comparisons across tasks.
_TILE_SIZE = 1000


def _deduplicate_patterns(series: DataFrame) -> DataFrame:
    """Return each distinct set of minutes with an ID, its count of ``members`` and its first series."""
    return (
        series.groupBy("digest")
        .agg(
            F.any_value("minutes").alias("minutes"),
            F.count("*").alias("members"),
            F.min(F.struct("region", "feature")).alias("first"),
        )
        .sortWithinPartitions("first")
        .withColumn("pattern", F.monotonically_increasing_id())
    )


def _min_required_overlap(min_shared: int, min_percent: int) -> Column:
    """Return the overlap a pair needs to meet both ``min_shared`` and the Jaccard threshold.

    Solves shared / (size_a + size_b - shared) >= min_percent / 100 for shared.
    """
    combined_size = F.col("size_a") + F.col("size_b")
    return F.greatest(
        F.lit(min_shared), F.ceil(combined_size * min_percent / (100 + min_percent))
    )


def _suffix_length(size: Column, min_shared: int, min_percent: int) -> Column:
    """Return how many of a pattern's minutes the join can skip: its minimum overlap minus one."""
    return F.greatest(F.lit(min_shared), F.ceil(size * min_percent / 100)) - 1


def _postings(patterns: DataFrame, min_shared: int, min_percent: int) -> DataFrame:
    """Build an inverted index of shared minutes. All but a pattern's most frequent are ``probed``."""
    postings = patterns.select(
        "pattern",
        F.array_size("minutes").alias("size"),
        F.explode("minutes").alias("minute"),
    )
    minute_frequencies = (
        postings.groupBy("minute")
        .agg(F.count("*").alias("crowd"))
        .where(F.col("crowd") > 1)
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("pattern").orderBy(F.desc("crowd"), "minute")
    )
    in_prefix = frequency_rank > _suffix_length(F.col("size"), min_shared, min_percent)
    return postings.join(minute_frequencies, "minute").withColumn("probed", in_prefix)


def _candidates(postings: DataFrame, min_shared: int, min_percent: int) -> DataFrame:
    """Return candidate pairs ``a < b`` with their sizes and the ``count`` of shared prefix minutes.

    If two patterns must share k minutes, the least frequent of those is not among the k - 1 most
    frequent of either, so there are no false negatives. A count filter then prunes pairs that would
    fall short of the required overlap even if they shared every suffix minute.
    """
    prefix_postings = postings.where("probed")

    def build_join_side(side: str, tile: Column) -> DataFrame:
        side_columns = F.col("pattern").alias(side), F.col("size").alias(f"size_{side}")
        return prefix_postings.select("minute", tile.alias("tile"), *side_columns)

    num_tiles = F.ceil(F.col("crowd") / _TILE_SIZE)
    # Few input rows produce many pairs, so set the partition count explicitly instead of by input size.
    salted = build_join_side("a", F.pmod(F.xxhash64("pattern"), num_tiles)).repartition(
        get_shuffle_partitions(postings), "minute", "tile"
    )
    replicated = build_join_side("b", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
    max_overlap = F.col("count") + _suffix_length(
        F.greatest("size_a", "size_b"), min_shared, min_percent
    )
    return (
        salted.join(replicated, ["minute", "tile"])
        .where(F.col("a") < F.col("b"))
        .groupBy("a", "b", "size_a", "size_b")
        .count()
        .where(max_overlap >= _min_required_overlap(min_shared, min_percent))
    )


def _links(patterns: DataFrame, min_shared: int, min_percent: int) -> DataFrame:
    """Return the linked pairs. Suffix minutes are checked only if the prefix overlap is insufficient."""
    required_overlap = _min_required_overlap(min_shared, min_percent)
    with Workspace() as workspace:
        postings = workspace.keep(_postings(patterns, min_shared, min_percent))
        candidate_pairs = workspace.keep(_candidates(postings, min_shared, min_percent))
        suffix_overlaps = (
            candidate_pairs.where(F.col("count") < required_overlap)
            .selectExpr("a", "b", "stack(2, a, b, b, a) AS (pattern, other)")
            .join(postings.where("NOT probed"), "pattern")
            .join(
                postings.selectExpr("pattern AS other", "minute"),
                ["other", "minute"],
                "semi",
            )
            .groupBy("a", "b")
            .agg(F.count_distinct("minute").alias("more"))
        )
        links = candidate_pairs.join(suffix_overlaps, ["a", "b"], "left").where(
            F.col("count") + F.zeroifnull("more") >= required_overlap
        )
        for side in "ab":
            links = links.join(
                patterns.selectExpr(f"pattern AS {side}", f"members AS members_{side}"),
                side,
            )
        return materialize(links.select("a", "b", "members_a", "members_b"))


def find_failure_domains(
    minute_metrics: DataFrame, min_shared: int = 2, min_percent: int = 5
) -> DataFrame:
    """Group directly or transitively linked series into connected components.

    Two series are linked if they share at least ``min_shared`` anomalous minutes and the Jaccard
    similarity of their anomalous minutes is at least ``min_percent`` percent.
    """
    if min_shared < 1:
        raise ValueError("linked series must share at least one minute")
    series = materialize(
        score_within_series(minute_metrics)
        .where("is_anomaly")
        .groupBy(*SERIES_KEY)
        .agg(
            F.sort_array(F.collect_list(F.unix_seconds("window_start"))).alias(
                "minutes"
            )
        )
        .withColumn("digest", F.sha2(F.to_json("minutes"), 256))
    )
    patterns = materialize(
        _deduplicate_patterns(series.where(F.array_size("minutes") >= min_shared))
    )
    links = _links(patterns, min_shared, min_percent)

    neighbour_counts = (
        links.selectExpr("stack(2, a, members_b, b, members_a) AS (pattern, others)")
        .groupBy("pattern")
        .agg(F.sum("others").alias("others"))
    )
    components = connected_components(links, "a", "b").withColumnRenamed(
        "node", "pattern"
    )
    patterns_with_root = patterns.join(components, "pattern", "left").withColumn(
        "root", F.coalesce("root", "pattern")
    )
    groups = patterns_with_root.groupBy("root").agg(
        F.sum("members").alias("size"), F.min("first").alias("name")
    )
    pattern_stats = patterns_with_root.join(neighbour_counts, "pattern", "left").join(
        groups, "root"
    )
    return series.join(pattern_stats.drop("minutes"), "digest", "left").select(
        *SERIES_KEY,
        F.array_size("minutes").cast("long").alias("anomalous_minutes"),
        (F.coalesce("members", F.lit(1)) - 1 + F.coalesce("others", F.lit(0))).alias(
            "links"
        ),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        F.coalesce("name.region", "region").alias("group_region"),
        F.coalesce("name.feature", "feature").alias("group_feature"),
    )
