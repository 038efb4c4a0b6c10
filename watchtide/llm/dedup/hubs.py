"""Link inference within a large family of near-duplicates, using each member's distance to a hub member.

Let the hub have p tokens. At a threshold of t percent, a set that is missing m of them and has e
extra tokens is at distance 100 m + t e. Two sets have an intersection of at least p - m - m' tokens
and a union of at most p + e + e', so they are linked whenever their distances sum to at most
(100 - t) p. Sets within that bound are linked to the hub, and sets within half of it are all linked
to each other.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.llm import arrays
from watchtide.llm.dedup import shingles
from watchtide.llm.dedup.shingles import Sets
from watchtide.sources.scratch import Workspace


def _distance_from_center(
    members: Sets, center: np.ndarray, percent: int
) -> np.ndarray:
    overlap = members.overlaps(center)
    return 100 * (len(center) - overlap) + percent * (members.sizes - overlap)


def _select_hub_candidates(
    batches: arrays.Batches, percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield each group's member closest to the majority tokens: those in most members, and in at least two."""
    for batch in batches:
        rows = []
        for family, members in zip(
            batch["family"].to_pylist(), Sets.of_each(batch["members"])
        ):
            tokens, counts = np.unique(members.tokens, return_counts=True)
            majority_tokens = tokens[counts > max(1, len(members.ids) // 2)]
            if len(majority_tokens):
                distance, hub = min(
                    zip(
                        _distance_from_center(members, majority_tokens, percent)
                        / len(majority_tokens),
                        members.ids,
                    )
                )
                hub_tokens = members.where(members.ids == hub).tokens
                rows.append(
                    {
                        "family": family,
                        "distance": distance,
                        "hub": hub,
                        "tokens": hub_tokens,
                    }
                )
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _assign_to_hubs(
    batches: arrays.Batches, percent: int, all_linked: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for members, hub, hub_tokens in zip(
            Sets.of_each(batch["members"]), batch["hub"].to_numpy(), batch["tokens"]
        ):
            distances = _distance_from_center(
                members, hub_tokens.values.to_numpy(), percent
            )
            max_distance = (100 - percent) * len(hub_tokens)
            in_cluster = distances * (2 if all_linked else 1) <= max_distance
            if not all_linked and in_cluster.any() and not in_cluster.all():
                _, component_ids = shingles.find_links_within(members, percent)
                in_cluster = np.isin(component_ids, component_ids[in_cluster])
            columns = [
                members.ids[in_cluster],
                members.copies[in_cluster],
                np.full(in_cluster.sum(), hub),
            ]
            yield pa.record_batch(columns, names=["set_id", "copies", "hub"])


def find_hub_clusters(
    groups: DataFrame, percent: int, all_linked: bool, workspace: Workspace
) -> DataFrame:
    """Return ``set_id``, ``copies`` and ``hub`` for the sets in each family's hub cluster, including the hub.

    ``groups`` must have ``family`` and ``members`` columns. All sets in a cluster are transitively
    connected. With ``all_linked``, clusters are tighter and every pair of their sets is directly linked.
    """
    candidates = groups.mapInArrow(
        partial(_select_hub_candidates, percent=percent),
        "family long, distance double, hub long, tokens array<long>",
    )
    nearest = F.min_by(F.struct("hub", "tokens"), F.struct("distance", "hub")).alias(
        "nearest"
    )
    hubs = workspace.keep(
        candidates.groupBy("family").agg(nearest).select("family", "nearest.*")
    )
    assign_members = partial(_assign_to_hubs, percent=percent, all_linked=all_linked)
    return groups.join(hubs, "family").mapInArrow(
        assign_members, "set_id long, copies long, hub long"
    )


def compute_hub_cluster_links(clusters: DataFrame, workspace: Workspace) -> DataFrame:
    """Return, for each set, its cluster's minimum set id and the document count of the cluster's other sets."""
    totals = clusters.groupBy("hub").agg(
        F.min("set_id").alias("reaches"), F.sum("copies").alias("documents")
    )
    return clusters.join(workspace.keep(totals), "hub").selectExpr(
        "set_id", "reaches", "documents - copies AS links"
    )
