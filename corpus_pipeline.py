"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the directory containing the
`labels` and `benchmark` tables. All stages except the last preserve their input columns.
Each documents its handling of nulls, empty texts and duplicates. Empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.corpus import Workspace, read_corpus
from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.line_dedup import drop_repeated_lines
from skyledger.llm.minhash_dedup import drop_near_duplicates
from skyledger.llm.packing import pack_documents
from skyledger.llm.quality import drop_low_quality, train_quality_model
from skyledger.llm.queries import (
    MIN_QUALITY,
    PACKING_END_ID,
    PACKING_TOKENIZER,
    training_labels,
)
from skyledger.llm.tokens import get_tokenizer_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a line classifier trained on the labelled documents.

    Null and blank texts are dropped. Duplicate rows are kept or dropped together. If there are no
    labels, all non-blank documents are kept.
    """
    model = train_quality_model(docs, training_labels(spark, sf_dir))
    return drop_low_quality(docs, model, MIN_QUALITY)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and recompute `n_chars` if present.

    Documents that lose all their lines are dropped. Rows with a null text or id pass through
    unchanged, and rows sharing an id are deduplicated.
    """
    docs = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Texts with no words and rows with a null id are kept. Rows sharing an id are deduplicated.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose overlap with benchmark items reaches 5%.

    Texts with no words are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning token id chunks and their positions.

    Every row is packed. A null or empty text produces only the end-of-document token.
    """
    return pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output."""
    docs = read_corpus(spark, sf_dir, "documents")
    workspace = Workspace(spark)
    for _, stage in STAGES:
        docs = workspace.materialize(stage(spark, docs, sf_dir))
    return docs
