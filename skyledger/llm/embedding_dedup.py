"""Find near-duplicate vectors with random-hyperplane LSH (Charikar, 2002) and exact cosines."""

from __future__ import annotations

from functools import partial
from math import acos, ceil, log, log1p, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import mix64
from skyledger.llm.buckets import Batches, Tiles, compare_in_tiles, find_shared_buckets
from skyledger.llm.components import connected_components, union_find, with_components
from skyledger.llm.corpus import Workspace, deduplicate_by_id
from skyledger.operators.joins import skew_aware_left_join

# Hash bits beyond those needed for one bucket per vector, to reduce false-positive collisions.
_EXTRA_BITS = 4


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    miss_probability: float = 1e-6,
    tile_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster `embedding`s with the same `label` and a cosine similarity of at least `min_cosine`.

    Identical vectors are deduplicated first. Each LSH table hashes a vector by the signs of its
    random projections. The bits per table grow with the number of vectors, and there are enough
    tables that a pair at the threshold is missed with probability at most `miss_probability`.
    Buckets of any size are compared by tiled matrix multiplication in double precision, which emits
    link counts and a spanning forest instead of all matching pairs.

    Returns one row per vector with `vec_id`, `n_links` (number of other directly linked vectors),
    `component_id` (smallest id in its connected component) and `kept` (whether that is its own id).
    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or
    has a null or non-finite element. Vectors of different dimensions are never linked. For
    duplicate ids, the greatest vector is used. Other columns are ignored, and empty input gives
    empty output.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    spark = embeddings.sparkSession
    vectors = embeddings.select(F.col("vec_id").cast("long"), "embedding", "label")
    vectors = deduplicate_by_id(vectors, "vec_id", "embedding").withColumn(
        "digest", _vector_digest()
    )
    with Workspace(spark) as workspace:
        unique_vectors = workspace.materialize(
            vectors.filter("digest IS NOT NULL")
            .groupBy(
                "digest",
                F.xxhash64("label", F.size("embedding")).alias("space"),
                "embedding",
            )
            .agg(F.min("vec_id").alias("item"), F.count("*").alias("copies"))
        )
        n_vectors = unique_vectors.count()
        n_bits = n_vectors.bit_length() + _EXTRA_BITS
        n_tables = ceil(
            log(miss_probability) / log1p(-((1 - acos(min_cosine) / pi) ** n_bits))
        )
        buckets = _lsh_buckets(n_tables, n_bits, seed)
        hashed = workspace.materialize(
            unique_vectors.drop("digest").withColumn("buckets", buckets)
        )

        members = find_shared_buckets(
            hashed.select("item", "buckets"),
            _build_postings,
            n_vectors * n_tables,
            workspace,
            table=pa.int32(),
        )
        all_probes = members.withColumns(
            {"probe": F.lit(True), "n_probes": F.col("size")}
        )
        links = workspace.materialize(
            compare_in_tiles(
                all_probes.drop("head").join(hashed, "item"),
                partial(_find_links_in_tiles, min_cosine=min_cosine),
                "item long, other long, n_links long",
                tile_size,
            )
        )
        components = connected_components(links.filter("item != other"), workspace)

        degrees = links.groupBy("item").agg(F.sum("n_links").alias("n_links"))
        n_links = F.coalesce("n_links", F.lit(0))
        digest_components = workspace.materialize(
            with_components(unique_vectors, components)
            .join(degrees, "item", "left")
            .select(
                "digest", "component", (n_links + F.col("copies") - 1).alias("n_links")
            )
        )
        component = F.coalesce("component", "vec_id")
        return Workspace(spark).materialize(
            skew_aware_left_join(
                vectors.select("vec_id", "digest"),
                digest_components,
                "digest",
                "vec_id",
            ).select(
                "vec_id",
                n_links.alias("n_links"),
                component.alias("component_id"),
                component.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )


def _vector_digest() -> Column:
    """Return a 128-bit hash of a row's label and vector, or null if the row cannot be linked."""
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    is_valid_vector = is_finite & F.exists("embedding", lambda x: x != 0)
    hashes = (
        F.xxhash64(F.lit(half), "label", "embedding").alias(half)
        for half in ("high", "low")
    )
    has_id_and_label = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    return F.when(has_id_and_label & is_valid_vector, F.struct(*hashes))


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize equal-dimension vectors into matrix rows, rescaling first to avoid overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _lsh_buckets(n_tables: int, n_bits: int, seed: int) -> Column:
    """Compute a vector's bucket in each table by hashing the table index, `space` and sign bits."""

    @F.arrow_udf("array<long>")
    def compute_buckets(vectors: pa.Array, spaces: pa.Array) -> pa.Array:
        signatures = np.zeros((len(vectors), n_tables), np.int64)
        dims = pc.list_value_length(vectors).to_numpy()
        for dim in np.unique(dims).tolist():
            rows = np.flatnonzero(dims == dim)
            unit_vectors = _normalize_vectors(vectors.take(rows))
            planes = np.random.default_rng([seed, dim]).standard_normal(
                (n_tables, dim, n_bits)
            )
            for table, normals in enumerate(planes):
                signatures[rows, table] = (unit_vectors @ normals > 0) @ (
                    1 << np.arange(n_bits)
                )
        salts = mix64(spaces.to_numpy()[:, None] + np.arange(n_tables))
        bucket_ids = mix64(salts + signatures.view(np.uint64)).view(np.int64)
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * n_tables, bucket_ids.ravel()
        )

    return compute_buckets("embedding", "space")


def _build_postings(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        buckets = batch["buckets"].flatten()
        row, table = np.divmod(
            np.arange(len(buckets), dtype=np.int32), len(buckets) // len(batch)
        )
        yield pa.record_batch(
            {"bucket": buckets, "item": batch["item"].take(row), "table": table}
        )


def _find_links_in_tiles(
    batch: pa.RecordBatch, tiles: Tiles, min_cosine: float
) -> Batches:
    """Yield, per tile, each linked item's smallest connected item and new link count as a probe.

    A pair is counted only in the first table where it shares a bucket.
    """
    items, copies, tables, spaces = (
        batch[name].to_numpy() for name in ("item", "copies", "table", "space")
    )
    buckets = batch["buckets"].flatten().to_numpy().reshape(len(batch), -1)
    dims = pc.list_value_length(batch["embedding"]).to_numpy()
    unit_vectors = np.zeros((len(batch), dims.max()))
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        unit_vectors[rows, :dim] = _normalize_vectors(batch["embedding"].take(rows))

    for probes, members in tiles:
        src, dst = np.nonzero(
            unit_vectors[probes] @ unit_vectors[members].T >= min_cosine
        )
        src, dst = probes[src], members[dst]
        is_new = (src != dst) & (spaces[src] == spaces[dst])
        table = 0
        while len(src := src[is_new]) and table < tables[src[0]]:
            dst = dst[is_new]
            is_new = buckets[src, table] != buckets[dst, table]
            table += 1
        if len(src):
            dst = dst[is_new]
            nodes, roots = union_find(items[src], items[dst])
            n_links = np.zeros(len(nodes), np.int64)
            np.add.at(n_links, np.searchsorted(nodes, items[src]), copies[dst])
            yield pa.record_batch({"item": nodes, "other": roots, "n_links": n_links})
