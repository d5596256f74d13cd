"""Document quality scoring with a conditional random field that labels each line good or bad."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    to_binary_array,
    list_parent_indices,
    run_starts,
    split_text_batches,
    iter_text_slices,
    get_utf8_buffers,
)
from skyledger.llm.corpus import unique_column_name
from skyledger.llm.crf import ChainModel, fit_chain_model
from skyledger.llm.line_features import N_FEATURES, extract_line_features

_SLICE_BYTES = 2**19
_LINES_PER_RUN = 8
_LINES_PER_CHAIN = 32


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 100_000,
    penalty: float = 0.1,
) -> ChainModel:
    """Train a line quality model on documents whose `labels.quality` is 1 (good) or 0 (bad).

    Lines inherit their document's label. Runs of lines from different documents are concatenated
    into training chains so the model learns label transitions within a text. The sample is selected
    by hash and capped at `max_lines` lines from at most `max_documents` labelled documents.

    Labels with a null id, no matching document, or a value other than 0 or 1 are ignored. If a
    document has conflicting labels, the lower one is used. With no labels, the model assigns every
    line a probability of 0.5.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("long").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    line_runs = (
        docs.select("doc_id", F.col("text").cast("string"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .mapInArrow(_build_labelled_runs, "quality long, features binary")
        .orderBy(F.xxhash64("features"), "quality")
        .limit(max_lines // _LINES_PER_RUN)
        .toArrow()
    )
    data, offsets = get_utf8_buffers(line_runs["features"].combine_chunks())
    features = data.view(np.float32).reshape(-1, N_FEATURES).astype(np.float64)
    line_labels = line_runs["quality"].to_numpy()[
        list_parent_indices(offsets // (4 * N_FEATURES))
    ]
    chain_offsets = np.append(
        np.arange(0, len(features), _LINES_PER_CHAIN), len(features)
    )
    return fit_chain_model(features, line_labels, chain_offsets, penalty)


def score_quality(
    docs: DataFrame, model: ChainModel, output: str = "quality"
) -> DataFrame:
    """Add a quality score to each document, based only on its `text`.

    The `output` struct replaces any column of that name. Its `lines` field holds each line's
    marginal probability of being good, and `score` is their length-weighted mean. Null, empty and
    blank texts score 0, long texts are not truncated, and identical texts get identical scores.
    Other columns pass through. Empty input produces an empty result. No shuffle is required.
    """

    @F.arrow_udf("score double, lines array<double>")
    def score_udf(texts: pa.Array) -> pa.Array:
        slices = iter_text_slices(texts, _SLICE_BYTES)
        return pa.concat_arrays([_score_texts(model, texts[rows]) for rows in slices])

    return docs.withColumn(output, score_udf(F.col("text").cast("string")))


def drop_low_quality(docs: DataFrame, model: ChainModel, min_score: float) -> DataFrame:
    """Keep documents with a `score_quality` score of at least `min_score`, preserving all columns."""
    quality_col = unique_column_name(docs, "quality")
    return (
        score_quality(docs, model, quality_col)
        .filter(F.col(quality_col).score >= min_score)
        .drop(quality_col)
    )


def _build_labelled_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _SLICE_BYTES):
        features, _, offsets = extract_line_features(batch["text"])
        doc_indices = list_parent_indices(offsets)
        starts = run_starts(
            doc_indices,
            (np.arange(len(doc_indices)) - offsets[doc_indices]) // _LINES_PER_RUN,
        )
        feature_offsets = np.append(starts, len(doc_indices)) * N_FEATURES
        yield pa.record_batch(
            {
                "quality": batch["quality"].take(doc_indices[starts]),
                "features": to_binary_array(
                    features.astype(np.float32).ravel(), feature_offsets
                ),
            }
        )


def _score_texts(model: ChainModel, texts: pa.Array) -> pa.StructArray:
    features, lengths, offsets = extract_line_features(texts)
    marginals = model.marginals(features, offsets)
    weighted_sums, total_lengths = (
        np.add.reduceat(terms, offsets[:-1]) for terms in (marginals * lengths, lengths)
    )
    # Round off floating-point noise that depends on the other rows in the batch.
    scores = np.round(weighted_sums / np.maximum(total_lengths, 1), 9)
    line_scores = pa.ListArray.from_arrays(offsets, marginals)
    return pa.StructArray.from_arrays([scores, line_scores], ["score", "lines"])
