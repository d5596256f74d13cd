"""Tests for fuzzy line deduplication, checked against brute-force pairwise comparison."""

import random

from skyledger.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.llm.support import (
    EDGE_CASE_DOCS,
    are_near,
    brute_force_components,
    make_documents_df,
    replace_words,
    make_sentence,
)
from tests.support import collect_sorted_rows


def remove_duplicate_lines(texts):
    lines = {
        (doc_id, line_number): line.strip(" \t\r")
        for doc_id, text in texts.items()
        for line_number, line in enumerate(text.split("\n"))
    }
    shingle_sets = {
        line_key: {line[n : n + 5] for n in range(max(len(line) - 4, bool(line)))}
        for line_key, line in lines.items()
    }
    first_occurrences = set(brute_force_components(shingle_sets, are_near).values())
    return sorted(
        (
            doc_id,
            "\n".join(
                line
                for n, line in enumerate(text.split("\n"))
                if (doc_id, n) in first_occurrences
            ),
        )
        for doc_id, text in texts.items()
    )


def test_keeps_first_line_of_each_near_duplicate_component(spark, easily_hot):
    lines = [
        replace_words(make_sentence(n % 8, 12 + 8 * (n % 8)), n % 5, n)
        for n in range(320)
    ]
    lines.append(make_sentence(99, 60))
    for step in range(25):
        lines.append(replace_words(lines[-1], 2, step))
    lines += [make_sentence(n, 20) for n in range(100, 140)] + [
        "",
        " ",
        "ab",
        "ab\r",
        "abc",
        "日本語です。",
    ] * 3
    random.Random(0).shuffle(lines)
    texts = {50 - n: "\n".join(lines[n::80]) for n in range(80)}
    result_df = dedup_lines(make_documents_df(spark, texts.items()), tile_size=6)
    assert collect_sorted_rows(result_df, "doc_id", "text") == remove_duplicate_lines(
        texts
    )


def test_handles_edge_case_rows(spark):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_DOCS, (9, "new\n one \n\nnew"), (10, "a row without an id")]
    )
    result_df = dedup_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "line_counts"]
    unchanged_rows = [row for n, row in enumerate(EDGE_CASE_DOCS) if n not in (6, 8)]
    expected_df = make_documents_df(
        spark, [*unchanged_rows, (9, "new\n"), (10, "a row without an id")]
    )
    assert collect_sorted_rows(result_df.drop("line_counts")) == collect_sorted_rows(
        expected_df
    )
    counts = collect_sorted_rows(
        result_df.filter("doc_id IN (1, 2, 9)"), "doc_id", "line_counts.*"
    )
    assert counts == [(1, 0, 0), (2, 1, 0), (9, 4, 2)]


def test_drops_document_when_all_lines_are_duplicates(spark):
    docs_df = make_documents_df(
        spark, [(1, "first\n\nsecond"), (2, "first\n\nsecond"), (3, ""), (4, None)]
    )
    assert collect_sorted_rows(drop_repeated_lines(docs_df), "doc_id") == [
        (1,),
        (3,),
        (4,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_df(spark, [])).count() == 0


def test_downstream_filter_does_not_resplit_text_per_line(spark):
    text = "\n".join(str(line_number) for line_number in range(3000))
    deduplicated_df = drop_repeated_lines(make_documents_df(spark, [(1, text)]))
    assert (
        deduplicated_df._jdf.queryExecution().executedPlan().toString().count("split(")
        == 1
    )
    assert collect_sorted_rows(deduplicated_df, "text") == [(text,)]
