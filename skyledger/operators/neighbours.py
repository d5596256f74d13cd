"""Approximate nearest neighbour search using a forest of random projection trees.

Each tree splits the space at quantiles along its own random directions, into cells of roughly equal
size (Dasgupta and Freund, 2008). A point is compared only with points in the same cells, so the
search cost per point is independent of the dataset size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import array_literal
from skyledger.sources.scratch import Scratch

_MAX_SLABS = 4

# Maximum relative jitter added to projections, so duplicate points can be split across cells.
_EPSILON = 1e-9

_PAIR_SCHEMA = pa.schema(
    {"id": pa.int64(), "other": pa.int64(), "distance": pa.float64()}
)


def nearest_neighbours(
    points_df: DataFrame,
    k: int,
    scratch: Scratch,
    num_trees: int = 16,
    cell_size: int = 192,
) -> DataFrame:
    """Find `k` approximate neighbours (`rank`, `other`, `distance`) per point (`id`, `vector`).

    A neighbour is missed only if every tree separates it from the point. In 12 dimensions with the
    defaults, well over 90% of results are within 1.1 times the distance of the true neighbour of
    the same rank. `points_df` should be materialized.
    """
    num_points, num_dims = points_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_dims = num_dims or 1
    rng = np.random.default_rng(0)
    rotations, _ = np.linalg.qr(rng.normal(size=(num_trees, num_dims, num_dims)))
    assignments_df = points_df.select(
        "id", "vector", F.explode(F.lit(list(range(num_trees)))).alias("tree")
    )
    assignments_df = assignments_df.withColumn("cell", F.col("tree").cast("bigint"))
    for level, num_splits in enumerate(
        splits_per_level(num_points, max(cell_size, 4 * k))
    ):
        directions = array_literal(
            rotations[:, level % num_dims].tolist(), "array<double>"
        )
        assignments_df = scratch.materialize(
            assignments_df.withColumn("x", _projection(directions[F.col("tree")]))
        )
        assignments_df = _split_cells_by_quantile(assignments_df, num_splits, scratch)

    # A point has at most `k` candidates from each tree.
    candidates = F.sort_array(F.collect_set(F.struct("distance", "other")))
    return (
        _nearest_in_cells(assignments_df, k)
        .groupBy("id")
        .agg(F.slice(candidates, 1, k).alias("best"))
        .select("id", F.posexplode("best").alias("place", "neighbour"))
        .select(
            "id",
            (F.col("place") + 1).alias("rank"),
            "neighbour.other",
            "neighbour.distance",
        )
    )


def splits_per_level(num_points: int, cell_size: int) -> list[int]:
    """Return each tree level's branching factor, so leaves hold just under `cell_size` points."""
    num_cells = max(1, num_points / cell_size)
    splits = []
    for levels_left in range(max(1, math.ceil(math.log(num_cells, _MAX_SLABS))), 0, -1):
        splits.append(math.ceil((num_cells / math.prod(splits)) ** (1 / levels_left)))
    return splits


def _projection(direction: Column) -> Column:
    jitter = F.xxhash64("id", "cell") * (_EPSILON / 2**63)
    products = F.zip_with("vector", direction, lambda a, b: a * b)
    return F.aggregate(
        products,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda x: x + (1 + F.abs(x)) * jitter,
    )


def _split_cells_by_quantile(
    assignments_df: DataFrame, num_splits: int, scratch: Scratch
) -> DataFrame:
    """Split each cell at the quantiles of `x`. While cells are large, there are few of them."""
    quantiles = [i / num_splits for i in range(1, num_splits)] or [1.0]
    boundaries_df = assignments_df.groupBy("cell").agg(
        F.percentile_approx("x", quantiles, 200).alias("cuts")
    )
    child_index = F.size(F.filter("cuts", lambda boundary: boundary < F.col("x")))
    joined_df = assignments_df.join(scratch.materialize(boundaries_df), "cell")
    return joined_df.withColumn("cell", F.col("cell") * num_splits + child_index).drop(
        "x", "cuts"
    )


def _nearest_in_cells(assignments_df: DataFrame, k: int) -> DataFrame:
    # Nested so that it is pickled by value and executors don't need this package installed.
    def search_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("id")
        ids = cell["id"].to_numpy()
        vectors = (
            cell["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        )
        centred = vectors - np.median(vectors, axis=0)
        # Squared distances without the query point's squared norm, which doesn't affect ranking.
        distance_scores = (centred**2).sum(axis=1) - 2 * centred @ centred.T
        np.fill_diagonal(distance_scores, np.inf)
        num_neighbours = min(k, len(ids) - 1)
        nearest = np.argpartition(distance_scores, num_neighbours, axis=1)[
            :, :num_neighbours
        ]
        distances = np.linalg.norm(vectors[:, None] - vectors[nearest], axis=2)
        return pa.table(
            [ids.repeat(num_neighbours), ids[nearest].ravel(), distances.ravel()],
            schema=_PAIR_SCHEMA,
        )

    cells = assignments_df.select("cell", "id", "vector").groupBy("cell")
    return cells.applyInArrow(search_cell, "id bigint, other bigint, distance double")
