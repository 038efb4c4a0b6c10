"""Deterministic k-means clustering of user behaviour, independent of row order and partitioning.

MLlib's random initialisation depends on partitioning and may leave a cluster empty. This module
initialises centroids from a coarse histogram of the profiles and uses fixed-point integer sums.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtide.functions.events import is_event_type
from watchtide.functions.statistics import exact
from watchtide.sources.scratch import materialize

# A user's profile is the fraction of their events that has each of these types.
PROFILE_EVENT_TYPES = ("page_view", "api_call", "checkout", "payment", "error")

# The fractions sum to at most 1, so profiles occupy at most 53,130 cells of this grid.
_GRID_STEPS = 20

_FIXED_POINT_SCALE = 10**15

# Training converges when at most this share of users is closer to another centroid by this margin.
_CONVERGENCE_SHARE = 0.005
_CONVERGENCE_MARGIN = 0.005

_log = logging.getLogger(__name__)


def build_user_profiles(events: DataFrame) -> DataFrame:
    shares = [
        (F.count_if(is_event_type(event_type)) / F.count("*")).alias(event_type)
        for event_type in PROFILE_EVENT_TYPES
    ]
    events_by_user = events.where(F.col("user_id").isNotNull()).groupBy("user_id")
    return events_by_user.agg(F.count("*").alias("events"), *shares)


def _centroid_distances(centroids: np.ndarray) -> Column:
    squared_distances = [
        sum((F.col(t) - c) ** 2 for t, c in zip(PROFILE_EVENT_TYPES, centroid))
        for centroid in centroids.tolist()
    ]
    return F.array(*map(F.sqrt, squared_distances))


def _assign_clusters(profiles: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centroid and the ``distance`` to it."""
    cluster_id = F.array_position("distances", F.array_min("distances")).cast("int") - 1
    return profiles.withColumn("distances", _centroid_distances(centroids)).select(
        *profiles.columns,
        cluster_id.alias("cluster_id"),
        F.array_min("distances").alias("distance"),
    )


def _compute_centroids(
    profiles: DataFrame, group_key: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid and size of each group, sorted by group key."""
    sums = [
        F.sum(exact(F.floor(F.col(event_type) * _FIXED_POINT_SCALE)))
        for event_type in PROFILE_EVENT_TYPES
    ]
    groups = sorted(profiles.groupBy(group_key).agg(F.count("*"), *sums).collect())
    totals = np.array([row[1:] for row in groups], dtype=float).reshape(
        -1, 1 + len(PROFILE_EVENT_TYPES)
    )
    return totals[:, 1:] / totals[:, :1] / _FIXED_POINT_SCALE, totals[:, 0]


def _init_centroids(profiles: DataFrame, k: int) -> np.ndarray:
    """Fit up to ``k`` centroids to the grid histogram, seeding greedily by weighted squared error."""
    grid_cell = F.array(
        *[
            F.floor(F.col(event_type) * _GRID_STEPS)
            for event_type in PROFILE_EVENT_TYPES
        ]
    )
    points, weights = _compute_centroids(profiles, grid_cell)
    if len(points) <= k:
        return points

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids = points[[weights.argmax()]]
    while len(centroids) < k:
        errors = weights * squared_distances(centroids).min(axis=1)
        centroids = np.vstack([centroids, points[errors.argmax()]])
    previous_labels = None
    while not np.array_equal(
        labels := squared_distances(centroids).argmin(axis=1), previous_labels
    ):
        cluster_masks = [labels == cluster_id for cluster_id in np.unique(labels)]
        centroids = np.array(
            [
                np.average(points[mask], axis=0, weights=weights[mask])
                for mask in cluster_masks
            ]
        )
        previous_labels = labels
    return centroids


def _add_farthest_centroids(
    profiles: DataFrame, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Add the farthest profile as a centroid until there are ``k`` or no distinct profile remains."""
    while len(centroids) < k:
        farthest = F.max(F.struct("distance", *PROFILE_EVENT_TYPES))
        distance, *profile = (
            _assign_clusters(profiles, centroids).agg(farthest).first()[0]
        )
        if distance * _FIXED_POINT_SCALE < 10:
            break
        centroids = np.vstack([centroids, profile])
    return centroids


def cluster_users(events: DataFrame, k: int = 5) -> DataFrame:
    """Return each user's profile, ``cluster_id`` and ``distance`` to that cluster's centroid."""
    profiles = materialize(build_user_profiles(events))
    centroids = _init_centroids(profiles, k)
    if not len(centroids):
        return _assign_clusters(profiles, np.zeros((1, len(PROFILE_EVENT_TYPES))))
    while True:
        candidate_centroids = _add_farthest_centroids(profiles, centroids, k)
        assigned = _assign_clusters(profiles, candidate_centroids)
        centroids, sizes = _compute_centroids(assigned, F.col("cluster_id"))
        if len(centroids) < len(candidate_centroids):
            continue
        with_distances = assigned.withColumn(
            "distances", _centroid_distances(centroids)
        ).withColumn("distance", F.get("distances", "cluster_id"))
        is_misassigned = (
            F.col("distance") - F.array_min("distances") > _CONVERGENCE_MARGIN
        )
        if (
            with_distances.agg(F.count_if(is_misassigned) / F.count("*")).first()[0]
            <= _CONVERGENCE_SHARE
        ):
            for cluster_id, (centroid, size) in enumerate(
                zip(centroids.round(3).tolist(), sizes)
            ):
                _log.info(
                    "cluster %d: %d users, %s",
                    cluster_id,
                    size,
                    dict(zip(PROFILE_EVENT_TYPES, centroid)),
                )
            return with_distances.drop("distances")


def summarise_clusters(clustered: DataFrame) -> DataFrame:
    """Return the size, centroid and mean distance of each cluster from :func:`cluster_users`."""
    return clustered.groupBy("cluster_id").agg(
        F.count("*").alias("users"),
        *[
            F.avg(event_type).alias(f"{event_type}_share")
            for event_type in PROFILE_EVENT_TYPES
        ],
        F.avg("distance").alias("mean_distance"),
    )
