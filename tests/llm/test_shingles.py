"""Tests for shingle set similarity and its prefilter, checked against built-in Python sets."""

from itertools import combinations

import numpy as np
import pytest

from skyledger.llm.arrays import lengths_to_offsets
from skyledger.llm.shingles import ShingleSets
from tests.llm.support import are_near


@pytest.mark.parametrize(("size", "spacing"), [(1, 1), (2, 1), (3, 1), (5, 2**28)])
def test_prefilter_and_similarity_check_match_brute_force(size, spacing):
    rng = np.random.default_rng(size)
    source = rng.integers(1, 9, 40) * spacing
    texts = [source[start:end] for start in range(8) for end in range(start, 40)]
    reference_sets = [
        {
            tuple(text[n : n + size])
            for n in range(max(len(text) - size + 1, len(text) > 0))
        }
        for text in texts
    ]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if reference_sets[a] or reference_sets[b]
    ]

    shingle_sets = ShingleSets(
        np.concatenate(texts), lengths_to_offsets(list(map(len, texts))), size, 80
    )
    actual = [
        (a, b)
        for a, b in shingle_sets.plausible(np.array(pairs)).tolist()
        if shingle_sets.similar(a, b)
    ]
    assert actual == [
        (a, b) for a, b in pairs if are_near(reference_sets[a], reference_sets[b])
    ]


def test_duplicate_shingle_does_not_cause_false_negative_at_threshold():
    shingle_sets = ShingleSets(
        np.array([1, 2, 3, 4, 4, 1, 2, 3, 4, 5]), np.array([0, 5, 10]), 1, 80
    )
    assert shingle_sets.plausible(np.array([[0, 1]])).tolist() == [
        [0, 1]
    ] and shingle_sets.similar(0, 1)
