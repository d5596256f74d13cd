"""k-means clustering that is independent of partitioning and never returns empty clusters.

Spark's `KMeans` guarantees neither: it seeds per partition and may return fewer clusters.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import array_literal

_DRAWS, _DRAWN_PER_CLUSTER = 4, 4
_SEED_TRIALS, _SEED_STEPS = 32, 25
_MAX_PASSES = 300

# Distances below this threshold are treated as floating-point noise.
_DISTANCE_EPSILON = 1e-9


def k_means(points_df: DataFrame, k: int, tolerance: float = 0.005) -> DataFrame:
    """Cluster points (`id`, `vector`), adding `cluster_id` and the `distance` to the centroid.

    Initial centres are sampled from all points. Lloyd's algorithm then iterates until the fraction
    of reassigned points is at most `tolerance`, and raises if it does not converge. Fewer than `k`
    clusters are returned only if there are fewer than `k` distinct points. `points_df` should be
    materialized.
    """
    candidates = _sample_candidate_centres(points_df, k * _DRAWN_PER_CLUSTER)
    if not candidates:
        return points_df.withColumns({"cluster_id": F.lit(0), "distance": F.lit(0.0)})
    candidate_stats = _compute_cluster_stats(points_df, candidates, candidates[:1])
    means, sizes = (
        np.array([row[name] for row in candidate_stats]) for name in ("mean", "size")
    )
    centres = _choose_initial_centres(means, sizes, k)
    prev_centres = None
    for _ in range(_MAX_PASSES):
        clusters = _compute_cluster_stats(points_df, centres, prev_centres or centres)
        max_distance, farthest_point = max(cluster.farthest for cluster in clusters)
        num_reassigned, num_points = (
            sum(cluster[name] for cluster in clusters) for name in ("moved", "size")
        )
        needs_new_centre = len(clusters) < k and max_distance > _DISTANCE_EPSILON
        if (
            prev_centres
            and not needs_new_centre
            and num_reassigned <= tolerance * num_points
        ):
            break
        prev_centres = [centres[cluster.cluster_id] for cluster in clusters]
        centres = [cluster.mean for cluster in clusters]
        if needs_new_centre:
            prev_centres, centres = None, [*centres, farthest_point]
    else:
        raise RuntimeError(f"k-means has not settled after {_MAX_PASSES} passes")
    assigned_df = points_df.withColumn(
        "cluster_id",
        _nearest_centre_index(_distances_to_centres(prev_centres or centres)),
    )
    return assigned_df.withColumn(
        "distance", F.get(_distances_to_centres(centres), "cluster_id")
    )


def _sample_candidate_centres(
    points_df: DataFrame, samples_per_round: int
) -> list[list[float]]:
    """Sample points in rounds, weighted by squared distance to the nearest earlier candidate.

    This almost always covers small, isolated clusters (Bahmani et al., "Scalable k-means++").
    """
    candidates: list[list[float]] = []
    for round_index in range(_DRAWS):
        distance = (
            F.array_min(_distances_to_centres(candidates)) if candidates else F.lit(1.0)
        )
        uniform = (
            F.pmod(F.xxhash64("id", F.lit(round_index)), F.lit(2**40)) + 0.5
        ) / 2**40
        weighted_df = points_df.withColumn(
            "priority", F.pow(distance, 2) / -F.log(uniform)
        )
        sample_df = weighted_df.orderBy(F.desc("priority"), "id").limit(
            samples_per_round
        )
        candidates += [point.vector for point in sample_df.collect()]
    return candidates


def _distances_to_centres(centres: list[list[float]]) -> Column:
    def euclidean_distance(centre: Column) -> Column:
        squared_diffs = F.zip_with("vector", centre, lambda a, b: (a - b) * (a - b))
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    return F.transform(array_literal(centres, "array<double>"), euclidean_distance)


def _nearest_centre_index(distances: Column) -> Column:
    indexed = F.transform(
        distances, lambda distance, i: F.struct(distance, i.alias("no"))
    )
    return F.array_min(indexed)["no"]


def _compute_cluster_stats(
    points_df: DataFrame, centres: list[list[float]], prev_centres: list[list[float]]
) -> list:
    """Collect each non-empty cluster's size, mean, newly assigned count and farthest point."""
    mean = F.array(*(F.avg(F.col("vector")[axis]) for axis in range(len(centres[0]))))
    return sorted(
        points_df.withColumn("distances", _distances_to_centres(centres))
        .withColumn("cluster_id", _nearest_centre_index(F.col("distances")))
        .withColumn(
            "has_moved",
            F.col("cluster_id")
            != _nearest_centre_index(_distances_to_centres(prev_centres)),
        )
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("size"),
            mean.alias("mean"),
            F.count_if("has_moved").alias("moved"),
            F.max(F.struct(F.array_min("distances"), "vector")).alias("farthest"),
        )
        .collect()
    )


def _choose_initial_centres(
    points: np.ndarray, weights: np.ndarray, k: int
) -> list[list[float]]:
    """Return the centres of the best weighted k-means++ trial, coldest (lowest sum) first."""
    rng = np.random.default_rng(0)

    def squared_distances(centres) -> np.ndarray:
        return ((points[:, None] - np.asarray(centres)) ** 2).sum(axis=2)

    def run_trial() -> list[np.ndarray]:
        centres = [rng.choice(points, p=weights / weights.sum())]
        while (
            len(centres) < k
            and (costs := squared_distances(centres).min(axis=1)).max()
            > _DISTANCE_EPSILON**2
        ):
            centres.append(rng.choice(points, p=costs * weights / (costs @ weights)))
        for _ in range(_SEED_STEPS):
            labels = squared_distances(centres).argmin(axis=1)
            centres = [
                np.average(points, 0, weights * (labels == i))
                for i in np.unique(labels)
            ]
        return centres

    trials = [run_trial() for _ in range(_SEED_TRIALS)]
    best_centres = min(
        trials, key=lambda centres: squared_distances(centres).min(axis=1) @ weights
    )
    return sorted((centre.tolist() for centre in best_centres), key=sum)
