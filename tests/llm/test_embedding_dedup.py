"""Tests for embedding deduplication, checked against brute-force pairwise cosine similarity."""

import numpy as np

from skyledger.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.support import brute_force_components
from tests.support import collect_sorted_rows


def make_embeddings_df(spark, rows, element_type="float"):
    df = spark.createDataFrame(
        rows, f"vec_id long, embedding array<{element_type}>, label int"
    )
    return df.coalesce(3).selectExpr("*", "1 AS item", "2 AS digest", "3 AS n_links")


def test_link_counts_and_components_match_brute_force(spark, easily_hot):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((12, 24))[np.minimum(np.arange(500) // 30, 11)]
    clusters = centroids + rng.standard_normal((500, 24)) * rng.uniform(
        0.02, 0.22, (500, 1)
    )
    random_walk = np.cumsum(rng.standard_normal((40, 24)) * 0.15, axis=0) + 1
    vectors = np.vstack(
        [clusters, random_walk, clusters[:20], 2 * clusters[:5]]
    ).astype(np.float32)
    labels = rng.integers(0, 2, len(vectors))
    ids = rng.permutation(len(vectors)) - 100

    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = brute_force_components(
        dict(zip(ids, range(len(ids)))), lambda i, j: adjacency[i, j]
    )
    expected = [
        (n, count - 1, components[n], n == components[n])
        for n, count in zip(ids, adjacency.sum(1))
    ]

    embeddings_df = make_embeddings_df(
        spark, list(zip(ids.tolist(), vectors.tolist(), labels.tolist()))
    )
    assert collect_sorted_rows(
        find_near_duplicate_vectors(embeddings_df, tile_size=16)
    ) == sorted(expected)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)] + [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 1),
        (22, [1.0, 2.0], 1),
        (23, [1e300, 2e300], 1),
        (24, [1e-300, 2e-300], 1),
        (25, [1.0, 2.0, 0.0], 1),
        (26, [1.0, 2.0], 2),
        (None, [1.0, 2.0], 1),
    ]
    actual = collect_sorted_rows(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows, "double"))
    )
    singletons = [(n, 0, n, True) for n in [*range(12), 20, 21, 25, 26]]
    duplicates = [(n, 2, 22, n == 22) for n in (22, 23, 24)]
    assert actual == [*sorted(singletons + duplicates), (None, 0, None, True)]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).count() == 0
