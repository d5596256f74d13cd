"""Tests that skew-aware operators match simple reference implementations."""

import math
from collections import Counter
from itertools import groupby
from random import Random
from statistics import median
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.operators.clustering import k_means
from skyledger.operators.groups import (
    ROWS_PER_TASK,
    detect_skewed_keys,
    get_latest_per_key,
    with_group_values,
)
from skyledger.operators.joins import skew_aware_left_join
from skyledger.operators.medians import compute_group_medians
from skyledger.operators.neighbours import nearest_neighbours, splits_per_level
from skyledger.operators.numbering import (
    range_partition_and_sort,
    number_rows,
    rank_descending,
)
from skyledger.operators.versions import build_version_history
from skyledger.plans.staging import deduplicate_staging
from skyledger.sources.scratch import Scratch
from tests.support import changed_settings, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as tables:
        yield tables


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def make_points_df(spark, vectors):
    return make_df(spark, id=range(len(vectors)), vector=vectors.tolist())


def test_row_numbers_are_consecutive_across_partitions(spark, scratch):
    values = Random(1).sample(range(10**6), 2000)
    numbered_df = number_rows(
        range_partition_and_sort(make_df(spark, value=values), "value"),
        scratch,
        "no",
        start=-5,
    )
    assert collect_sorted_rows(numbered_df, "no", "value") == list(
        enumerate(sorted(values), -5)
    )


def test_ties_share_rank_across_partitions(spark, scratch):
    scores = [2.0] * 3 + [1.0] * 500 + [0.5] + [None] * 4
    ranked_df = rank_descending(
        make_df(spark, id=range(508), score=scores), scratch, "score", "id"
    )
    assert set(collect_sorted_rows(ranked_df, "score", "rank")) == {
        (2.0, 1),
        (1.0, 4),
        (0.5, 504),
        (None, 505),
    }


def test_group_aggregates_cover_all_salts_and_null_key(spark):
    df = make_df(spark, id=range(3001), group=["hot"] * 2999 + [None] * 2)
    totals_df = with_group_values(
        df, ["group"], "id", total=(F.sum, "id"), last=(F.max, "id")
    )
    assert collect_sorted_rows(totals_df.groupBy("group", "total", "last").count()) == [
        ("hot", sum(range(2999)), 2998, 2999),
        (None, 5999, 3000, 2),
    ]


def test_skew_detection_flags_only_keys_above_threshold(spark):
    df = make_df(spark, key=[0] * 100 + list(range(1, 200)))
    assert collect_sorted_rows(
        df.filter(detect_skewed_keys(df, ["key"], max_rows=50)).distinct()
    ) == [(0,)]
    assert detect_skewed_keys(df, ["key"]) is None


def test_deduplication_splits_large_partition_before_sorting(spark):
    num_cities = 2 * ROWS_PER_TASK
    staging_df = spark.range(2 * num_cities, numPartitions=1).selectExpr(
        "id",
        f"string(id % {num_cities}) AS city",
        "date_add(DATE'2025-03-01', int(id % 2)) AS date",
        "'Fair' AS conditions",
    )
    with changed_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        latest_df = deduplicate_staging(staging_df)
        partition_stats_df = latest_df.groupBy(F.spark_partition_id()).agg(
            F.sum("version_count"), F.min("id")
        )
        _, partition_sizes, min_ids = zip(*collect_sorted_rows(partition_stats_df))
    plan = latest_df._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan.rpartition("Exchange")[2]
    assert max(partition_sizes) < 1.1 * ROWS_PER_TASK
    assert (sum(partition_sizes), min(min_ids)) == (2 * num_cities, num_cities)


@pytest.mark.parametrize("hot_key, other_keys", [("hot", 200), (None, 200), ("hot", 0)])
def test_latest_per_key_distributes_hot_key_across_tasks(spark, hot_key, other_keys):
    keys = [hot_key] * 2000 + [str(i) for i in range(other_keys)] * 2
    Random(7).shuffle(keys)
    notes = [None if i % 2 else f"note {i}" for i in range(len(keys))]
    df = make_df(spark, key=keys, id=range(len(keys)), note=notes)
    counts = Counter(keys)
    with patch.object(
        type(df), "groupBy", autospec=True, side_effect=type(df).groupBy
    ) as spy:
        latest_df = get_latest_per_key(
            df, ["key"], ["id"], F.count("*"), rows_per_task=100
        )
    expected = {key: (key, i, notes[i], counts[key]) for i, key in enumerate(keys)}
    assert Counter(collect_sorted_rows(latest_df)) == Counter(expected.values())
    input_dfs = [
        call.args[0] for call in spy.call_args_list if isinstance(call.args[1], str)
    ]
    partition_sizes = [
        n
        for input_df in input_dfs
        for n in Counter(collect_sorted_rows(input_df, F.spark_partition_id())).values()
    ]
    assert sum(partition_sizes) == len(keys)
    assert max(partition_sizes) < 200


def test_skew_aware_join_distributes_hot_key_across_tasks(spark, scratch):
    keys = [0] * 2000 + [1, 2, None]
    lookup_table = scratch.materialize(
        make_df(spark, key=[0, 1, 9], name=["hot", "cold", "unused"])
    )
    joined_df = skew_aware_left_join(
        make_df(spark, id=range(2003), key=keys),
        lookup_table,
        "key",
        "id",
        rows_per_task=100,
    )
    assert collect_sorted_rows(joined_df, "id", "name") == list(
        enumerate(["hot"] * 2000 + ["cold", None, None])
    )
    partition_sizes = Counter(collect_sorted_rows(joined_df, F.spark_partition_id()))
    assert max(partition_sizes.values()) < 400


@pytest.mark.parametrize("rows_per_task, parts", [(1, 100), (7, 8), (10**6, 8)])
def test_version_history_is_independent_of_partitioning(spark, rows_per_task, parts):
    rng = Random(2)
    ids = sorted(rng.sample(range(-300, 300), 400))
    temps = [1.0] * 100 + [rng.choice([1.0, 1.0, 2.0, math.nan]) for _ in range(300)]
    runs = [list(rows) for _, rows in groupby(zip(ids, temps), lambda row: str(row[1]))]
    start_ids = [run[0][0] for run in runs]
    expected = list(
        zip(range(1, 401), start_ids, [*start_ids[1:], None], map(len, runs))
    )
    df = make_df(spark, key=["hot"] * 400, id=ids, temp=temps)
    with changed_settings(spark, {"spark.sql.shuffle.partitions": parts}):
        versions_df = build_version_history(df, ["key"], ["temp"], rows_per_task)
    assert (
        collect_sorted_rows(
            versions_df, "version_no", "from_id", "next_id", "row_count"
        )
        == expected
    )


def test_medians_are_exact_for_closely_spaced_values(spark, scratch):
    rng = Random(3)
    groups = {
        "single": [4.0],
        "apart": [-5.0, 5.5],
        "equal": [0.1] * 40,
        "dense even": [rng.uniform(0, 1e-7) for _ in range(3000)] + [0.9, -1e300],
        "dense odd": [rng.gauss(0, 3) for _ in range(2001)],
        "at the top": [0.1, 0.2, 0.3, 7.0, 8.0],
    }
    names, values = zip(*((name, value) for name in groups for value in groups[name]))
    df = make_df(spark, group=names, value=values)
    medians_df = compute_group_medians(
        df, ["group"], "value", F.floor("value"), scratch
    )
    assert collect_sorted_rows(medians_df) == sorted(
        (name, median(values)) for name, values in groups.items()
    )


@pytest.mark.parametrize(
    "size, share", [(1, 1), (4, 1), (12, 1), (600, 0.99), (3000, 0.97)]
)
def test_approximate_neighbours_are_within_tolerance(spark, scratch, size, share):
    vectors = np.random.default_rng(4).normal(size=(size, 12))
    vectors[: size // 3], vectors[-1] = 0.5, 1000
    distances = np.array(
        [np.linalg.norm(vector - vectors, axis=1) for vector in vectors]
    )
    sorted_distances = np.sort(distances, axis=1)
    neighbours = nearest_neighbours(
        make_points_df(spark, vectors), 5, scratch
    ).collect()
    assert (
        len({(row.id, row.other) for row in neighbours})
        == len(neighbours)
        == size * min(5, size - 1)
    )
    for row in neighbours:
        assert row.id != row.other
        assert row.distance == pytest.approx(distances[row.id, row.other])
    within_tolerance = [
        row.distance <= 1.1 * sorted_distances[row.id, row.rank] for row in neighbours
    ]
    assert sum(within_tolerance) >= share * len(neighbours)


@pytest.mark.parametrize("size", [500, 8000, 128_000, 10**7, 10**9])
def test_cell_size_is_bounded_regardless_of_point_count(size):
    assert 96 < size / math.prod(splits_per_level(size, 192)) <= 192


def test_k_means_converges_to_cluster_centroids(spark):
    vectors = np.random.default_rng(5).uniform(size=(3000, 2)) * [20, 1]
    assignments = collect_sorted_rows(
        k_means(make_points_df(spark, vectors), 6), "id", "cluster_id", "distance"
    )
    _, clusters, distances = map(np.array, zip(*assignments))
    centroids = [vectors[clusters == cluster].mean(axis=0) for cluster in range(6)]
    centroid_distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert distances == pytest.approx(centroid_distances[range(3000), clusters])
    assert (centroid_distances.argmin(axis=1) == clusters).mean() >= 0.99
    reclustered_df = k_means(make_points_df(spark, vectors).repartition(7), 6)
    assert collect_sorted_rows(reclustered_df, "id", "cluster_id") == list(
        enumerate(clusters)
    )


@pytest.mark.parametrize("different, expected", [(1, 1), (4, 4), (9, 6)])
def test_k_means_finds_rare_points_among_duplicates(spark, different, expected):
    vectors = np.full((5000, 2), 0.1)
    vectors[:different, 0] += np.arange(different) ** 2
    clusters_df = (
        k_means(make_points_df(spark, vectors), 6).select("cluster_id").distinct()
    )
    assert collect_sorted_rows(clusters_df) == [
        (cluster,) for cluster in range(expected)
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_k_means_assigns_outlier_groups_to_separate_clusters(spark, partitions):
    vectors = np.random.default_rng(6).normal(25, 0.3, size=(20_010, 12))
    for pair in range(5):
        vectors[2 * pair : 2 * pair + 2, 2 * pair : 2 * pair + 2] -= 125
    clustered_df = k_means(make_points_df(spark, vectors).repartition(partitions), 6)
    (inertia,) = clustered_df.agg(F.sum(F.pow("distance", 2))).first()
    assert inertia < 0.07 * np.square(vectors - vectors.mean(axis=0)).sum()


def test_k_means_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr("skyledger.operators.clustering._MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        k_means(make_points_df(spark, np.arange(40.0).reshape(20, 2)), 3)
