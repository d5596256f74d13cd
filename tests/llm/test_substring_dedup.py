"""Tests for substring deduplication, checked against a brute-force index of sliding windows."""

import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.bwt import find_repeated_intervals, compute_bwt
from skyledger.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    replace_words,
    make_sentence,
)
from tests.support import collect_sorted_rows


def without_repeats(texts, length):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        windows = [data[n : n + length] for n in range(len(data) - length + 1)]
        starts = [n for n, window in enumerate(windows) if window in seen]
        removed_offsets = {n + k for n in starts for k in range(length)}
        seen.update(windows)
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(data)), removed_offsets.__contains__
            )
            if is_removed
        ]
        spans = [(run[0], run[-1] + 1) for run in runs]
        yield doc_id, len(data), spans, bytes(
            b for n, b in enumerate(data) if n not in removed_offsets
        )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=1, max_size=60), min_size=1, max_size=4),
    st.integers(1, 20),
)
def test_merged_bwts_group_equal_rotations(shards, depth):
    rotations = [
        (shard * 21)[n : n + depth] for shard in shards for n in range(len(shard))
    ]
    groups = defaultdict(list)
    for position, rotation in enumerate(rotations):
        groups[rotation].append(position)
    transforms = [
        compute_bwt(np.frombuffer(shard.encode(), np.uint8), depth) for shard in shards
    ]
    positions, offsets = find_repeated_intervals(transforms, depth)
    actual = [sorted(positions[start:end]) for start, end in zip(offsets, offsets[1:])]
    assert actual == [group for _, group in sorted(groups.items()) if len(group) > 1]


@pytest.mark.parametrize(
    ("length", "group_bytes"), [(50, 2**21), (50, 400), (9, 2**21)]
)
def test_substring_deduplication_matches_brute_force(
    spark, easily_hot, length, group_bytes
):
    passage = "".join(f"{n:03}," for n in range(40))
    long_text = make_sentence(7, 30_000)
    texts = [replace_words(make_sentence(n % 3, 150), n % 7, n) for n in range(40)]
    texts += [
        f"{make_sentence(n, 9)}<{passage[n - 45 : 2 * n - 45]}>{make_sentence(-n, 9)}"
        for n in range(45, 60)
    ]
    texts += [passage, passage[:49], passage[:50]]
    texts += ["a" * 300, "a" * 70, "ab" * 90, "é" * 40, "è" * 40]
    texts += [
        long_text,
        replace_words(long_text, 20, 0),
        make_sentence(90, 30) * 3,
        passage[:30],
        passage[30:70],
    ]
    texts = dict(zip(random.Random(2).sample(range(-99, 99), len(texts)), texts))
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, texts.items()), length, group_bytes
    )
    assert collect_sorted_rows(result_df.drop("text")) == list(
        without_repeats(texts, length)
    )


def test_handles_edge_case_rows(spark):
    prefix = "x123456789" * 5
    rows = [
        *EDGE_CASE_DOCS,
        (None, prefix),
        (20, prefix + "é"),
        (20, prefix + "é"),
        (21, prefix + "è"),
    ]
    result_df = remove_duplicate_substrings(make_documents_df(spark, rows))
    assert collect_sorted_rows(result_df.filter("size(spans) > 0")) == [
        (21, 52, [(0, 51)], b"\xa8", "�")
    ]
    assert collect_sorted_rows(result_df.filter("doc_id IN (1, 8)"), "text") == [
        ("",),
        ("the other of two texts",),
    ]
    assert result_df.count() == len(rows) - 3


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).count() == 0
