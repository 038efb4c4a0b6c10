"""Exact Jaccard self-join on word shingles, using a token-group matrix.

The index follows Li, Yu and Koudas, "LES3" (VLDB 2021). Similar sets are partitioned into groups of
bounded size, and the matrix records which tokens occur in each group's union. A set's overlap with
the union is an upper bound on its overlap with any member, so groups below the threshold are pruned.

Identical sets are deduplicated before the join, and sets that share too few tokens with the rest of
the corpus are not indexed. Comparing a group emits a link count and a representative per set, never
the individual pairs. If a family (the sets with the same blocking token) spans multiple groups, the
sets in its hub cluster skip pairwise comparison with each other.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtide.functions import bind_once
from watchtide.llm import arrays
from watchtide.llm.corpus import select_document_texts
from watchtide.llm.dedup import hubs, shingles
from watchtide.llm.dedup.shingles import Sets
from watchtide.operators.primitives.components import connected_components
from watchtide.sources.scratch import Workspace, materialize

_PROFILE_SCHEMA = "doc_id long, n_shingles long, digest binary, prefix array<long>"
_PARTITIONED_SET_SCHEMA = "set_id long, copies long, family long, hub long, parts long, part long, tokens array<long>"
_LINK_SCHEMA = "set_id long, reaches long, links long"

# Extend a prefix by one token per this many set tokens. Each extension raises the required prefix overlap by one.
_TOKENS_PER_WITNESS = 20
# Fixed per-member overhead added to its token count, so that groups of short texts stay small.
_MEMBER_COST = 256


def _max_missing_tokens(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the maximum number of a set's tokens that can be missing from a matching set."""
    return sizes * (100 - percent) // 100


def _compute_profiles(
    batches: arrays.Batches, width: int, percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_size(batches):
        sets = shingles.compute_shingle_sets(batch["text"], width)
        sizes = np.array([len(tokens) for tokens in sets])
        prefix_lengths = (
            _max_missing_tokens(sizes, percent) + sizes // _TOKENS_PER_WITNESS + 1
        )
        prefixes = shingles.sets_to_list_array(
            [tokens[:length] for tokens, length in zip(sets, prefix_lengths)]
        )
        columns = [batch["doc_id"], sizes, shingles.compute_set_digests(sets), prefixes]
        yield pa.record_batch(
            columns, names=["doc_id", "n_shingles", "digest", "prefix"]
        )


def _select_blocking_token(shared_tokens: Column) -> Column:
    """Return a set's smallest shared token whose frequency is within a factor of four of the median.

    Near-duplicates tend to select the same token: their own edits are rarer, and boilerplate is more frequent.
    """

    def min_near_median(median: Column) -> Column:
        return F.array_min(
            F.filter(
                shared_tokens,
                lambda entry: entry["count"].between(median / 4, median * 4),
            )
        )

    return bind_once(
        F.sort_array(shared_tokens["count"])[F.shiftright(F.size(shared_tokens), 1)],
        min_near_median,
    )["token"]


def _group_identical_sets(profiles: DataFrame, work: Workspace) -> DataFrame:
    """Return each document's ``n_shingles``, ``set_id`` (minimum id with the same set) and number of ``copies``."""
    digest_stats = profiles.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("holders")
    )
    duplicate_digests = work.keep(digest_stats.where("holders > 1"))
    has_duplicate = F.col("first").isNotNull() & (F.col("n_shingles") > 0)
    return profiles.join(duplicate_digests, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.when(has_duplicate, F.col("first"))
        .otherwise(F.col("doc_id"))
        .alias("set_id"),
        F.when(has_duplicate, F.col("holders")).otherwise(1).alias("copies"),
    )


def _find_candidate_sets(
    profiles: DataFrame, sets: DataFrame, percent: int, work: Workspace
) -> DataFrame:
    """Return the sets that share enough prefix tokens with others to have a link, each with its ``family``."""
    representatives = profiles.join(
        work.keep(sets.where("doc_id != set_id").select("doc_id")), "doc_id", "anti"
    )
    tokens = representatives.select("doc_id", F.explode("prefix").alias("token"))
    counts = work.keep(tokens.groupBy("token").count().where("count > 1"))
    shared_tokens = F.collect_list(F.struct("token", "count")).alias("shared")
    min_match_size = F.floor(F.col("n_shingles") * percent / 100)
    return (
        tokens.join(counts, "token")
        .groupBy("doc_id")
        .agg(shared_tokens)
        .join(sets, "doc_id")
        .where(F.size("shared") > F.floor(min_match_size / _TOKENS_PER_WITNESS))
        .select(
            "set_id",
            "copies",
            "n_shingles",
            _select_blocking_token(F.col("shared")).alias("family"),
        )
    )


def _assign_partitions(
    sets: DataFrame, contents: DataFrame, size: int, work: Workspace
) -> DataFrame:
    """Hash each set to one ``part`` of the ``parts`` that its family needs, and join it to its ``contents``."""
    num_parts = F.ceil(F.sum(F.col("n_shingles") + _MEMBER_COST) / size).alias("parts")
    assignments = sets.join(
        work.keep(sets.groupBy("family").agg(num_parts)), "family"
    ).select(
        "set_id",
        "copies",
        "family",
        "hub",
        "parts",
        F.pmod(F.xxhash64("set_id"), F.col("parts")).alias("part"),
    )
    # Assignments grow with the corpus. A shuffle hash join builds them per task and avoids sorting the contents.
    return assignments.hint("shuffle_hash").join(contents, "set_id")


def _aggregate_groups(partitioned_sets: DataFrame) -> DataFrame:
    """Return one row per group, with its ``members``, the ``smallest`` member size and their token ``union``."""
    members = F.collect_list(F.struct("set_id", "copies", "tokens")).alias("members")
    return (
        partitioned_sets.groupBy("family", "hub", "parts", "part")
        .agg(
            F.min("set_id").alias("group_id"),
            F.min(F.size("tokens").cast("long")).alias("smallest"),
            members,
        )
        .withColumn(
            "union", F.sort_array(F.array_distinct(F.flatten("members.tokens")))
        )
    )


def _build_groups(
    candidates: DataFrame, texts: DataFrame, width: int, size: int, work: Workspace
) -> DataFrame:
    """Group the candidate sets by family, with a null ``hub``. Large families are split into multiple groups."""

    def tokenize(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_size(batches):
            tokens = shingles.sets_to_list_array(
                shingles.compute_shingle_sets(batch["text"], width)
            )
            yield batch.drop_columns("text").append_column("tokens", tokens)

    sets = candidates.withColumn("hub", F.lit(None).cast("long"))
    partitioned_sets = _assign_partitions(
        sets, texts.withColumnRenamed("doc_id", "set_id"), size, work
    )
    return _aggregate_groups(
        partitioned_sets.mapInArrow(tokenize, _PARTITIONED_SET_SCHEMA)
    )


def _regroup_by_hub(
    split_groups: DataFrame, hub_clusters: DataFrame, size: int, work: Workspace
) -> DataFrame:
    """Regroup the members of ``split_groups``, separating each hub cluster from the rest of its family."""
    members = split_groups.select("family", F.inline("members"))
    sets = members.select(
        "set_id", "copies", "family", F.size("tokens").alias("n_shingles")
    )
    sets = sets.join(hub_clusters.drop("copies"), "set_id", "left").withColumn(
        "family", F.xxhash64("family", "hub")
    )
    return _aggregate_groups(
        _assign_partitions(
            work.keep(sets), members.select("set_id", "tokens"), size, work
        )
    )


def _emit_probe_tokens(
    batches: arrays.Batches, percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield each group's probe tokens.

    Takes one more token from each member than a match can be missing, starting with those in the
    fewest groups, and keeps the ones that are shared with other groups.
    """
    for batch in batches:
        probes = []
        for members, cells in zip(Sets.of_each(batch["members"]), batch["cells"]):
            indices, is_shared = arrays.lookup_sorted(
                cells.values.field("token").to_numpy(), members.tokens
            )
            group_counts = np.where(
                is_shared, cells.values.field("count").to_numpy()[indices], 1
            )
            order = np.lexsort(
                (group_counts, arrays.counts_to_parent_indices(members.sizes))
            )
            starts = arrays.counts_to_offsets(members.sizes)[:-1]
            rarest = order[
                arrays.concat_ranges(
                    starts, _max_missing_tokens(members.sizes, percent) + 1
                )
            ]
            probes.append(arrays.distinct(members.tokens[rarest[is_shared[rarest]]]))
        yield pa.record_batch(
            {
                "asker": batch["group_id"],
                "own_hub": batch["hub"],
                "tokens": shingles.sets_to_list_array(probes),
            }
        )


def _find_shared_cells(groups: DataFrame, work: Workspace) -> DataFrame:
    """Return the matrix cells whose token occurs in multiple groups and is not confined to one hub cluster."""
    matrix = groups.select("group_id", "hub", F.explode("union").alias("token"))
    in_single_cluster = (F.count("hub") == F.count("*")) & (
        F.min("hub") == F.max("hub")
    )
    tokens = matrix.groupBy("token").agg(
        F.count("*").alias("count"), in_single_cluster.alias("settled")
    )
    counts = work.keep(tokens.where("count > 1 AND NOT settled").drop("settled"))
    return matrix.join(counts, "token")


def _find_cross_group_candidates(
    groups: DataFrame, cells: DataFrame, percent: int
) -> DataFrame:
    """Return the ids of groups that share enough tokens for their smallest member to have a cross-group link."""
    return (
        groups.select("group_id", "smallest")
        .join(cells.groupBy("group_id").count(), "group_id")
        .where(100 * F.col("count") >= percent * F.col("smallest"))
        .select("group_id")
    )


def _visits(groups: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Return candidate group pairs, with the ``queries`` of one and the ``members`` and ``union`` of the other."""
    cells = work.keep(_find_shared_cells(groups, work))
    candidate_ids = work.keep(_find_cross_group_candidates(groups, cells, percent))
    groups, cells = (
        work.keep(df.join(candidate_ids, "group_id")) for df in (groups, cells)
    )
    sorted_cells = F.sort_array(F.collect_list(F.struct("token", "count"))).alias(
        "cells"
    )
    probes = (
        groups.drop("union")
        .join(cells.groupBy("group_id").agg(sorted_cells), "group_id")
        .mapInArrow(
            partial(_emit_probe_tokens, percent=percent),
            "asker long, own_hub long, tokens array<long>",
        )
        .select("asker", "own_hub", F.explode("tokens").alias("token"))
    )
    # Join probes to hub clusters first, so that a probe never fans out to the groups of its own cluster.
    external_probes = (
        probes.join(work.keep(cells.select("token", "hub").distinct()), "token")
        .where("hub IS NULL OR own_hub IS NULL OR hub != own_hub")
        .selectExpr("asker", "token AS asked", "hub AS circle")
    )
    is_forward = F.col("asker") < F.col("group_id")
    # Links are symmetric, so keep a pair only if each group's probes hit the other group.
    pairs = (
        external_probes.join(cells, F.expr("asked = token AND circle <=> hub"))
        .where("asker != group_id")
        .groupBy(
            F.least("asker", "group_id").alias("low"),
            F.greatest("asker", "group_id").alias("high"),
        )
        .agg(
            F.collect_set(F.when(is_forward, F.col("token"))).alias("hits"),
            F.bool_or(~is_forward).alias("mutual"),
        )
        .where("mutual AND size(hits) > 0")
    )
    queries = F.filter(
        "members", lambda member: F.arrays_overlap(member["tokens"], "hits")
    )
    return (
        pairs.join(groups, F.col("low") == F.col("group_id"))
        .select(F.col("high").alias("group_id"), queries.alias("queries"))
        .join(groups, "group_id")
        .select("queries", "members", "union")
    )


def _to_link_batch(results: list[np.ndarray]) -> pa.RecordBatch:
    columns = np.concatenate([np.empty((3, 0), np.int64), *results], axis=1)
    return pa.record_batch(
        [column[columns[2] > 0] for column in columns],
        names=["set_id", "reaches", "links"],
    )


def _link_within_groups(
    batches: arrays.Batches, percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = []
        for members in Sets.of_each(batch["members"]):
            adjacency, component_ids = shingles.find_links_within(members, percent)
            results.append(
                np.stack([members.ids, component_ids, adjacency @ members.copies])
            )
        yield _to_link_batch(results)


def _link_across_groups(
    batches: arrays.Batches, percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = []
        group_pairs = zip(
            Sets.of_each(batch["queries"]),
            Sets.of_each(batch["members"]),
            batch["union"],
        )
        for queries, members, union_list in group_pairs:
            union = union_list.values.to_numpy()
            queries = queries.where(
                100 * queries.overlaps(union) >= percent * queries.sizes
            )
            if len(queries.ids):
                query_tokens = arrays.distinct(queries.tokens)
                shared_tokens = query_tokens[
                    arrays.lookup_sorted(union, query_tokens)[1]
                ]
                adjacency = shingles.find_links_between(
                    queries, members, shared_tokens, percent
                )
                component_ids = shingles.min_reachable_ids(
                    adjacency, queries.ids, members.ids
                )
                results.append(
                    np.stack(
                        [queries.ids, component_ids[0], adjacency @ members.copies]
                    )
                )
                results.append(
                    np.stack(
                        [members.ids, component_ids[1], queries.copies @ adjacency]
                    )
                )
        yield _to_link_batch(results)


def similarity_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    group_tokens: int = 1 << 17,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least ``percent``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
    its connected component) and ``n_links`` (the number of documents it is directly linked to).
    ASCII letters are lowercased, and shingles are compared by 64-bit hash. A text with fewer than
    ``shingle_words`` words has one shingle; a null or blank text has none and is never linked. Rows
    with a null id are dropped, and rows with the same id are treated as one document.
    ``group_tokens`` is the target group size and does not affect the result.

    If ``count_links`` is false, ``n_links`` is omitted. The clusters are the same, but near-duplicates
    already known to be connected are not compared, which speeds up large, loosely connected families.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and percent between 1 and 100"
        )
    texts = select_document_texts(docs)
    with Workspace() as work:
        with Workspace() as prefilter_work:
            profile_fn = partial(
                _compute_profiles, width=shingle_words, percent=percent
            )
            profiles = prefilter_work.keep(
                texts.mapInArrow(profile_fn, _PROFILE_SCHEMA)
            )
            sets = work.keep(_group_identical_sets(profiles, prefilter_work))
            candidates = work.keep(
                _find_candidate_sets(profiles, sets, percent, prefilter_work)
            )
        groups = work.keep(
            _build_groups(candidates, texts, shingle_words, group_tokens, work)
        )

        split_groups = work.keep(groups.where("parts > 1").select("family", "members"))
        hub_clusters = work.keep(
            hubs.find_hub_clusters(split_groups, percent, count_links, work)
        )
        groups = groups.where("parts = 1").union(
            work.keep(_regroup_by_hub(split_groups, hub_clusters, group_tokens, work))
        )

        non_hub_groups = groups.where("hub IS NULL AND size(members) > 1").select(
            "members"
        )
        within_links = non_hub_groups.mapInArrow(
            partial(_link_within_groups, percent=percent), _LINK_SCHEMA
        )
        cross_links = _visits(groups, percent, work).mapInArrow(
            partial(_link_across_groups, percent=percent), _LINK_SCHEMA
        )
        components = _assign_components(
            sets,
            work.keep(
                within_links.union(cross_links).union(
                    hubs.compute_hub_cluster_links(hub_clusters, work)
                )
            ),
            work,
        )
        return materialize(components if count_links else components.drop("n_links"))


def _assign_components(sets: DataFrame, links: DataFrame, work: Workspace) -> DataFrame:
    edges = work.keep(links.select("set_id", "reaches").distinct())
    roots = connected_components(edges, "set_id", "reaches").withColumnRenamed(
        "node", "set_id"
    )
    degrees = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    return sets.join(
        work.keep(degrees.join(roots, "set_id", "left")), "set_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "set_id").alias("component_id"),
        (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
    )
