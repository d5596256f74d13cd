"""Tests for the sample corpus reports, checked against reference SQL, held-out labels and article text."""

import html
import re
import shutil
import zlib

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

from skyledger.definitions import get_sql_definition
from skyledger.llm import queries
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.license_report,
        queries.document_groups,
        queries.removed_repeats,
        queries.contamination_report,
    ],
)
def test_report_matches_sql_definition(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        sql = get_sql_definition(query) or get_sql_definition(query, partial=True)
        expected = pa.table(connection.sql(sql))
    assert_same_rows(query(spark, sample_dir).toArrow(), expected)


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    pages_pdf = pd.read_parquet(f"{sample_dir}/pages.parquet")
    articles = (
        re.search("(?s)<article>(.*)</article>", page)[1] for page in pages_pdf.html
    )
    texts = (
        " ".join(html.unescape(re.sub("<.*?>", " ", body)).split()) for body in articles
    )
    actual = collect_sorted_rows(
        queries.page_texts(spark, sample_dir), "page_id", "text"
    )
    assert actual == sorted(zip(pages_pdf.page_id, texts))


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels_pdf = pd.read_parquet(f"{sample_dir}/labels.parquet")
    scores = queries.quality_scores(spark, sample_dir).toArrow()
    held_out_pdf = scores.to_pandas().merge(labels_pdf).query("held_out")
    assert (
        len(held_out_pdf) > 50
        and (held_out_pdf.predicted == held_out_pdf.quality).mean() >= 0.97
    )

    is_held_out = labels_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels_pdf.loc[is_held_out, "quality"] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)).toArrow(), scores)
