"""Tests for the corpus pipeline, using synthetic documents that exercise every stage."""

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from skyledger.llm.tokens import get_tokenizer_path
from tests.llm.support import EDGE_CASE_DOCS, make_documents_df, make_sentence
from tests.support import collect_sorted_rows

QUESTION = make_sentence(900, 25)
FOOTER = make_sentence(901, 12)
CLEAN_DOCS = {
    n: f"{make_sentence(n, 60)}\n{make_sentence(500 + n, 40)}" for n in range(40)
}
# Deliberately corrupted for the test.
LOW_QUALITY_DOCS = {n: make_sentence(n, 80).replace(" ", "$$$ ") for n in range(40, 60)}
INJECTED_DOCS = {
    60: CLEAN_DOCS[0],
    61: f"{make_sentence(61, 50)}\n{FOOTER}",
    62: f"{make_sentence(62, 50)}\n{FOOTER}",
    # Same words with different line breaks, which only document-level deduplication can detect.
    63: CLEAN_DOCS[1].replace("\n", " "),
    64: f"{make_sentence(64, 50)} {QUESTION}",
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs_pdf = pd.DataFrame(
        (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(),
        columns=["doc_id", "text"],
    )
    tables = {
        "documents": docs_pdf.assign(n_chars=docs_pdf.text.str.len()),
        "labels": pd.DataFrame({"doc_id": range(55), "quality": [1] * 40 + [0] * 15}),
        "benchmark": pd.DataFrame({"item_id": [1], "text": [QUESTION]}),
    }
    for name, table_pdf in tables.items():
        table_pdf.to_parquet(data_dir / f"{name}.parquet")
    return str(data_dir)


def test_only_clean_text_is_packed(spark, corpus_dir):
    expected_docs = CLEAN_DOCS | {61: INJECTED_DOCS[61], 62: make_sentence(62, 50)}
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    chunks = collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir), "doc_id", "ids"
    )
    assert [(doc_id, np.frombuffer(ids, "<u4").tolist()) for doc_id, ids in chunks] == [
        (doc_id, [*tokenizer.encode(text).ids, 2])
        for doc_id, text in expected_docs.items()
    ]


def test_recomputes_character_count_after_line_deduplication(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    deduplicated_df = corpus_pipeline.remove_repeated_lines(
        spark, docs_df, corpus_dir
    ).where("doc_id = 62")
    assert collect_sorted_rows(deduplicated_df) == [
        (62, make_sentence(62, 50), len(make_sentence(62, 50)))
    ]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, stage):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCS)
    result_df = stage(spark, docs_df, corpus_dir)
    dropped_ids = set(collect_sorted_rows(docs_df, "doc_id")) - set(
        collect_sorted_rows(result_df, "doc_id")
    )
    assert dropped_ids == (
        {(1,), (2,), (3,)} if stage is corpus_pipeline.filter_quality else set()
    )
    assert stage is corpus_pipeline.pack or result_df.dtypes == docs_df.dtypes
    assert stage(spark, make_documents_df(spark, []), corpus_dir).collect() == []
