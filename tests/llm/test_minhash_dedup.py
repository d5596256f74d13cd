"""Tests for MinHash document deduplication, checked against brute-force pairwise comparison."""

import random
from unittest.mock import patch

import pytest

from skyledger.llm.corpus import Workspace
from skyledger.llm.minhash_dedup import (
    drop_near_duplicates,
    match_threshold,
    find_near_duplicate_documents,
)
from tests.llm.support import (
    EDGE_CASE_DOCS,
    are_near,
    brute_force_components,
    make_documents_df,
    replace_words,
    make_sentence,
)
from tests.support import collect_sorted_rows


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def make_near_duplicates():
    """Generate near-duplicate texts keyed by document ID.

    Includes copies above and below the similarity threshold, a chain of cumulative edits, and
    texts that share a passage.
    """
    texts = [replace_words(make_sentence(n % 6, 120), n % 11, n) for n in range(90)]
    texts.append(make_sentence(50, 200))
    for step in range(20):
        texts.append(replace_words(texts[-1], 3, step))
    texts += [
        f"{make_sentence(60, 100)} {make_sentence(n, n - 99)}" for n in range(100, 140)
    ]
    texts += ["Two Words", "two\twords", "ÜBER", "über", "a b a b a", "a b a"]
    return dict(zip(random.Random(1).sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("size", [2, 5])
def test_components_match_brute_force(spark, easily_hot, size):
    texts = make_near_duplicates()
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    expected = brute_force_components(shingle_sets, are_near)
    result_df = find_near_duplicate_documents(
        make_documents_df(spark, texts.items()), size, tile_size=8
    )
    assert collect_sorted_rows(result_df) == sorted(
        (n, len(shingle_sets[n]), c, n == c) for n, c in expected.items()
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(200)]
    word_lists = [words[:100], words[:80], words[100:], words[100:179]]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, word_lists)))
    result_df = find_near_duplicate_documents(docs_df, shingle_words=1)
    assert collect_sorted_rows(result_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_pair_count_is_bounded_for_large_component_with_false_positive_candidates(
    spark,
):
    original_materialize = Workspace.materialize
    pair_counts = []

    def materialize_and_count_pairs(workspace, df):
        materialized_df = original_materialize(workspace, df)
        pair_counts.append(materialized_df.count() if "other" in df.columns else 0)
        return materialized_df

    # The last 100 copies are heavily edited: they are still candidates for all the others, but fall
    # below the similarity threshold.
    texts = [
        replace_words(make_sentence(0, 300), 2 if n < 500 else 24, n)
        for n in range(600)
    ]
    with patch.object(Workspace, "materialize", materialize_and_count_pairs):
        result_df = find_near_duplicate_documents(
            make_documents_df(spark, enumerate(texts)), shingle_words=2
        )
    expected = brute_force_components(
        {n: shingles(text, 2) for n, text in enumerate(texts)}, are_near
    )
    assert dict(collect_sorted_rows(result_df, "doc_id", "component_id")) == expected
    assert sum(pair_counts) < 8 * 600


def test_handles_edge_case_rows(spark):
    docs_df = make_documents_df(spark, [*EDGE_CASE_DOCS, (9, "ONE"), (10, None)])
    assert collect_sorted_rows(find_near_duplicate_documents(docs_df)) == [
        (-5, 2, -5, True),
        *[(n, 0, n, True) for n in (1, 2, 3)],
        *[(n, count, n, True) for n, count in [(4, 1), (7, 2), (8, 1)]],
        (9, 1, 4, False),
        (10, 0, 10, True),
        (2**62, 59_996, 2**62, True),
        *[(None, count, None, True) for count in (0, 1, 1)],
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and deduplicated_df.count() == 0


def test_match_threshold_follows_binomial_tail():
    assert match_threshold(4, 0.5, 5 / 16) == 2
    assert match_threshold(128, 0.8, 1e-6) < match_threshold(128, 0.8, 1e-2) < 0.8 * 128
