"""Tests for license scanning, checked against hand-computed results."""

from skyledger.llm.license_templates import NOTICES, Template
from skyledger.llm.licenses import scan_licenses
from tests.llm.support import EDGE_CASE_DOCS, make_documents_df, make_sentence
from tests.support import collect_sorted_rows

BSD = next(notice.text for notice in NOTICES if notice.label == "bsd")


def matches(spark, *texts, **options):
    result_df = scan_licenses(make_documents_df(spark, enumerate(texts)), **options)
    return [row[1] for row in collect_sorted_rows(result_df, "doc_id", "matches")]


def test_license_names_match_consecutive_words(spark):
    actual = matches(
        spark,
        "MIT-License, mit\nLICENSE and the General Public License",
        "license mit; apache licenses; general public; MİT license; mit éa license",
    )
    assert actual == [
        [("mit", True, 0, 1.0), ("mit", True, 2, 1.0), ("gpl", True, 6, 1.0)],
        [],
    ]


def test_each_notice_matches_once_with_correct_label(spark):
    actual = matches(
        spark,
        *(
            f"{make_sentence(1, 30)} {notice.text} {make_sentence(2, 30)}"
            for notice in NOTICES
        ),
    )
    notice_matches = [[match for match in row if not match.is_name] for row in actual]
    assert [[(m.label, m.start, m.score) for m in row] for row in notice_matches] == [
        [(notice.label, 30, 1.0)] for notice in NOTICES
    ]


def test_fuzzy_notice_match_requires_key_phrases_and_word_order(spark):
    reworded, negated, reordered = matches(
        spark,
        BSD.replace("binary forms", "all compiled forms").replace(
            "following", "next three"
        ),
        BSD.replace("are permitted", "are not permitted"),
        f"Redistribution and use are permitted {' filler filler '.join(BSD.split()[::-1])}",
    )
    assert [match.label for match in reworded] == ["bsd"] and 0.6 < reworded[
        0
    ].score < 1
    assert negated == reordered == []


def test_custom_templates_allow_overlapping_matches(spark):
    actual = matches(spark, "la la la", templates=[Template("song", "la la")])
    assert actual == [[("song", True, 0, 1.0), ("song", True, 1, 1.0)]]


def test_handles_edge_case_rows(spark):
    result_df = scan_licenses(
        make_documents_df(
            spark, [*EDGE_CASE_DOCS, (9, "x " * 200_000 + "Apache License")]
        )
    )
    assert result_df.count() == len(EDGE_CASE_DOCS) + 1
    assert collect_sorted_rows(
        result_df.filter("doc_id IN (1, 2, 3) OR size(matches) > 0")
    ) == [
        *[(doc_id, 0, []) for doc_id in (1, 2, 3)],
        (9, 200_002, [("apache", True, 200_000, 1.0)]),
    ]
    assert scan_licenses(make_documents_df(spark, [])).count() == 0


def test_scan_tokenizes_once_without_python_udfs_or_shuffle(spark, sample_dir):
    result_df = scan_licenses(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    plan = (
        result_df.filter("size(matches) > 0")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("translate(") == 1
    assert not [
        node for node in ("Python", "Arrow", "Exchange", "from_json") if node in plan
    ]
