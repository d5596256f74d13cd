"""Report queries that run each operator on a full corpus table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.corpus import read_corpus
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.embedding_dedup import find_near_duplicate_vectors
from skyledger.llm.html_text import extract_main_text
from skyledger.llm.licenses import scan_licenses
from skyledger.llm.line_dedup import dedup_lines
from skyledger.llm.minhash_dedup import find_near_duplicate_documents
from skyledger.llm.packing import pack_documents
from skyledger.llm.quality import score_quality, train_quality_model
from skyledger.llm.substring_dedup import remove_duplicate_substrings
from skyledger.llm.token_files import read_token_store, write_token_store
from skyledger.llm.tokens import get_tokenizer_path
from skyledger.sources.scratch import new_output_path

MIN_QUALITY = 0.3
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 2
STORE_TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 0


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from quality model training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that are not in the holdout set."""
    return read_corpus(spark, data_dir, "labels").filter(~is_held_out())


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and group within its label, at 0.98 cosine similarity."""
    return find_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 80% Jaccard similarity on word bigrams."""
    return find_near_duplicate_documents(
        read_corpus(spark, data_dir, "documents"), shingle_words=2
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with near-duplicate lines removed, plus total and removed line counts."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "text", "line_counts.*")


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in earlier documents."""
    return remove_duplicate_substrings(
        read_corpus(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license name positions and the licenses matched by name or notice."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches.label)), ",")

    matches = F.col("matches")
    name_matches = F.col("names")
    return (
        scan_licenses(read_corpus(spark, data_dir, "documents"))
        .withColumn("names", F.filter(matches, lambda match: match.is_name))
        .select(
            "doc_id",
            "n_words",
            F.size(name_matches).cast("long").alias("n_base"),
            F.array_min(name_matches.start).alias("first_word"),
            F.array_max(name_matches.start).alias("last_word"),
            format_labels(name_matches).alias("base_labels"),
            format_labels(matches).alias("labels"),
            F.coalesce(F.array_max(matches.score), F.lit(0.0)).alias("score"),
        )
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 4,096-token sequences and report the position of each piece."""
    docs = read_corpus(spark, data_dir, "documents")
    pieces = pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), PACKING_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to a token store, then read it back and summarize each document."""
    store_dir = store_dir or new_output_path(spark, "tokens")
    tokenizer_path = get_tokenizer_path(STORE_TOKENIZER, tokenizer_dir)
    write_token_store(
        read_corpus(spark, data_dir, "documents"),
        store_dir,
        tokenizer_path,
        STORE_END_ID,
    )
    stored_docs = read_token_store(spark, store_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the holdout labels."""
    docs = read_corpus(spark, data_dir, "documents")
    model = train_quality_model(docs, training_labels(spark, data_dir))
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "quality.score",
        (F.col("quality.score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's word 13-gram overlap with the benchmark and the matching items."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    items = F.col("contamination.items")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        "contamination.contaminated",
    )
