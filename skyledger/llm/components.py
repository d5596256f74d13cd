"""Distributed connected components using per-task union-find and pointer jumping."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import coalesce_batches, rebatch_by_group
from skyledger.llm.corpus import Workspace

_EDGE_BATCH_BYTES = 2**24


def connected_components(links_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Label each `item` in the (item, other) links with its smallest reachable node as `component`.

    Component roots have no output row. In each iteration, tasks contract their local edges into
    stars, then pointer jumping redirects each edge to its grandparent. Edges are partitioned by
    child, so a giant component is spread across all tasks, and the edge count never grows. Each
    iteration is materialized in `workspace`; the number of iterations is roughly logarithmic in the
    length of the longest path.
    """
    endpoints = F.greatest("item", "other").alias("item"), F.least(
        "item", "other"
    ).alias("component")
    edges_df = links_df.select(*endpoints)
    while True:
        edges_df = workspace.materialize(
            edges_df.mapInArrow(_contract_to_stars, "item long, component long")
        )
        unconverged_df = workspace.materialize(_find_unconverged_nodes(edges_df))
        if unconverged_df.isEmpty():
            return edges_df
        edges_df = (
            edges_df.join(unconverged_df, "component", "left")
            .select(
                "item", F.coalesce("smallest_parent", "component").alias("component")
            )
            .repartition("item")
            .sortWithinPartitions("item")
        )


def with_components(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add the `component` of each `item`, defaulting to the item itself for component roots."""
    labeled_df = df.join(components_df, "item", "left")
    return labeled_df.withColumn("component", F.coalesce("component", "item"))


def union_find(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find in memory, returning the sorted nodes and each one's smallest reachable node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
    return nodes, nodes[parent]


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(rebatch_by_group(batches, "item"), _EDGE_BATCH_BYTES):
        nodes, roots = union_find(
            edges["item"].to_numpy(), edges["component"].to_numpy()
        )
        yield pa.record_batch({"item": nodes, "component": roots}).filter(
            nodes != roots
        )


def _find_unconverged_nodes(edges_df: DataFrame) -> DataFrame:
    """Return the nodes that have multiple parents, or both a parent and a child."""
    endpoints = F.array(
        F.struct(F.col("item").alias("node"), F.col("component").alias("parent")),
        F.struct(
            F.col("component").alias("node"), F.lit(None).cast("long").alias("parent")
        ),
    )
    return (
        edges_df.select(F.inline(endpoints))
        .groupBy(F.col("node").alias("component"))
        .agg(F.min("parent").alias("smallest_parent"), F.count("*").alias("degree"))
        .filter(F.col("smallest_parent").isNotNull() & (F.col("degree") > 1))
        .drop("degree")
    )
