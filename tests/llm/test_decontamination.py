"""Tests for benchmark decontamination, checked against brute-force n-gram matching."""

import random

import pytest

from skyledger.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import EDGE_CASE_DOCS, make_documents_df, make_sentence
from tests.support import collect_sorted_rows


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string").coalesce(1)


def expected_contamination(words, items, window):
    matched_positions, matched_item_ids = set(), set()
    for item_id, item in items.items():
        size = min(window, len(item))
        ngrams = {tuple(item[n : n + size]) for n in range(len(item) - size + 1)}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(str(item_id))
    return (
        len(words),
        len(matched_positions),
        sorted(matched_item_ids),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize(
    ("window", "automaton_bytes"), [(13, 2**21), (13, 300), (8, 2**21)]
)
def test_contamination_matches_brute_force(spark, window, automaton_bytes):
    rng = random.Random(window)
    items = {n: rng.choices(["a", "aa", "é"], k=5 + 2 * n) for n in range(14)}
    texts = [rng.choices(["a", "aa", "é"], k=rng.randrange(400)) for _ in range(120)]
    for words in texts:
        start = rng.randrange(12)
        words[20:20] = rng.choice(list(items.values()))[
            start : start + rng.randrange(10, 16)
        ]
    result_df = find_contamination(
        make_documents_df(spark, enumerate(map(" ".join, texts))),
        make_benchmark_df(
            spark, ((n, ", ".join(item).replace("a", "A")) for n, item in items.items())
        ),
        window=window,
        max_automaton_bytes=automaton_bytes,
    ).select("doc_id", "contamination.*")
    expected = [
        (n, *expected_contamination(words, items, window))
        for n, words in enumerate(texts)
    ]
    assert collect_sorted_rows(result_df.drop("spans")) == expected


def test_spans_locate_questions_and_answers_in_original_text(spark):
    # The benchmark item is synthetic.
    benchmark_df = spark.createDataFrame(
        [("q1", "Which ünit?", "Forty two")], ["item_id", "q", "a"]
    )
    text = "😀 So...  WHICH\n(ünit)? Not forty twofold, but forty_two!"
    row = find_contamination(
        make_documents_df(spark, [(1, text)]), benchmark_df, ("q", "a")
    ).first()
    spans = row.contamination.spans
    assert [text[span.start : span.end] for span in spans] == [
        "WHICH\n(ünit",
        "forty_two",
    ]
    assert row.contamination["items"] == ["q1"]


def test_drops_documents_at_five_percent_contamination(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, f"{make_sentence(1, 38)} x y"),
            (2, f"{make_sentence(1, 39)} x y"),
            (3, None),
        ],
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, [(1, "x y")]))
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        docs_df.filter("doc_id > 1")
    )


@pytest.mark.parametrize("automaton_bytes", [2**21, 4])
def test_handles_edge_case_rows(spark, automaton_bytes):
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "One"),
        (5, "w59999"),
        (5, "w59999"),
        (5, "w0"),
    ]
    docs_df = make_documents_df(spark, EDGE_CASE_DOCS)
    result_df = find_contamination(
        docs_df, make_benchmark_df(spark, items), max_automaton_bytes=automaton_bytes
    )
    assert result_df.columns == [*docs_df.columns, "contamination"]
    result_df = result_df.select("doc_id", "contamination.*").drop("spans")
    assert len(result_df.collect()) == len(EDGE_CASE_DOCS)
    assert collect_sorted_rows(
        result_df.filter("n_hit > 0 OR doc_id IN (1, 2, 3)")
    ) == [
        *[(doc_id, 0, 0, [], False) for doc_id in (1, 2, 3)],
        (4, 1, 1, [], True),
        (2**62, 60_000, 2, ["5"], False),
    ]


def test_sharded_benchmark_distinguishes_rows_with_duplicate_ids(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCS).selectExpr(
        "*", "0 AS found", "0 AS contamination"
    )
    benchmark_df = make_benchmark_df(
        spark, enumerate(["twice", "lesser", "the other", "an id", "a row"])
    )
    sharded_df = find_contamination(docs_df, benchmark_df, max_automaton_bytes=10)
    assert collect_sorted_rows(sharded_df) == collect_sorted_rows(
        find_contamination(docs_df, benchmark_df)
    )


def test_handles_empty_benchmark_and_empty_corpus(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, EDGE_CASE_DOCS), make_benchmark_df(spark, [])
        ).count()
        == 13
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "x")])
        ).count()
        == 0
    )
