"""Tests for connected components and the bucketing and tiling shared by near-duplicate operators."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from skyledger.llm.buckets import compare_in_tiles, find_shared_buckets
from skyledger.llm.components import connected_components
from skyledger.llm.corpus import Workspace, deduplicate_by_id
from tests.support import collect_sorted_rows


def test_long_path_and_star_graphs_each_form_one_component(spark, as_if_large):
    path = random.Random(0).sample(range(-50, 250), 300)
    star = [(2000, leaf) for leaf in range(1000, 1400)]
    edges = [*zip(path, path[1:]), *star, *star[:5], (7000, 7000)]
    edges_df = spark.createDataFrame(edges, "item long, other long").repartition(8)
    with Workspace(spark) as workspace:
        actual = collect_sorted_rows(connected_components(edges_df, workspace))
    expected = [(n, -50) for n in range(-49, 250)] + [
        (n, 1000) for n in [*range(1001, 1400), 2000]
    ]
    assert actual == expected


def test_drops_singleton_buckets_and_counts_hot_buckets_across_partitions(
    spark, easily_hot
):
    # Bucket 0 is a hot key in the first task and has a single posting in each of the others.
    bucket_expr = "CASE WHEN id < 100 OR id % 100 = 0 THEN 0 WHEN id % 100 = 1 THEN -1 ELSE id END"
    postings_df = spark.range(0, 400, 1, 4).selectExpr(
        f"{bucket_expr} AS bucket", "-id AS item"
    )
    with Workspace(spark) as workspace:
        actual = collect_sorted_rows(
            find_shared_buckets(postings_df, iter, 400, workspace),
            "bucket",
            "size",
            "head",
        )
    assert Counter(actual) == {(0, 103, -300): 103, (-1, 3, -301): 3}


def test_compares_each_probe_member_pair_once_in_bounded_tiles(spark):
    def emit_pairs(batch, tiles):
        items = batch["item"].to_numpy()
        for probes, members in tiles:
            assert len(probes) <= 25 and len(members) <= 25
            probe_ids, member_ids = np.meshgrid(items[probes], items[members])
            yield pa.record_batch(
                {"item": probe_ids.ravel(), "other": member_ids.ravel()}
            )

    members_df = spark.range(90).selectExpr(
        "1L AS bucket", "id AS item", "id < 30 AS probe", "90 AS size", "30 AS n_probes"
    )
    pairs = collect_sorted_rows(
        compare_in_tiles(members_df, emit_pairs, "item long, other long", tile_size=10)
    )
    assert pairs == [(probe, member) for probe in range(30) for member in range(90)]


def test_deduplicates_by_id_and_keeps_null_ids(spark):
    rows = [
        (1, "a", 1),
        (1, "b", 2),
        (1, "b", 3),
        (1, None, 4),
        (None, "c", 5),
        (None, "c", 5),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, chosen int")
    assert collect_sorted_rows(deduplicate_by_id(docs_df, "doc_id", "text")) == [
        rows[2],
        *rows[4:],
    ]
