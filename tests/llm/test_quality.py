"""Tests for the line quality classifier.

The CRF is checked against brute-force enumeration of label sequences, and the quality scores are
evaluated on held-out documents.
"""

from itertools import product

import numpy as np
import pytest
from numpy.testing import assert_allclose

from skyledger.llm.crf import ChainModel, negative_log_likelihood
from skyledger.llm.quality import drop_low_quality, score_quality, train_quality_model
from tests.llm.support import EDGE_CASE_DOCS, make_documents_df, make_sentence
from tests.support import collect_sorted_rows

LABEL_SCHEMA = "doc_id long, quality int"


def make_corrupted_line(seed):
    """Generate a deliberately corrupted line: symbol noise, all caps or one repeated word."""
    words = make_sentence(seed, 30).split()
    return ["### ".join(words), "!! ".join(words).upper(), f"{words[0]} " * 30][
        seed % 3
    ]


def make_document_text(doc_id):
    seeds = range(9 * doc_id, 9 * doc_id + 1 + doc_id % 5)
    return "\n".join(
        make_sentence(seed, 5 + seed % 50) if doc_id % 4 else make_corrupted_line(seed)
        for seed in seeds
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (None, 0),
        (1, None),
        (1, 1),
        (999, 0),
    ]
    docs_df = make_documents_df(spark, ((n, make_document_text(n)) for n in range(200)))
    return train_quality_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    features = rng.standard_normal((6, 2))
    labels = np.array([1, 0, 0, 1, 1, 0])
    offsets = np.array([0, 4, 5, 6])
    edges = [(0, 1), (1, 2), (2, 3)]
    label_sequences = np.array(list(product([0, 1], repeat=6)))

    def compute_probabilities(parameters):
        prev_scores, current_scores, next_scores = (
            parameters[:6].reshape(3, 2) @ features.T
        )
        scores = label_sequences @ current_scores
        for left, right in edges:
            scores += (
                label_sequences[:, right] * prev_scores[left]
                + label_sequences[:, left] * next_scores[right]
            )
            scores += parameters[6] * (
                label_sequences[:, left] == label_sequences[:, right]
            )
        return np.exp(scores) / np.exp(scores).sum()

    def compute_loss(parameters):
        return -np.log(
            compute_probabilities(parameters)[(label_sequences == labels).all(axis=1)][
                0
            ]
        )

    weights = rng.standard_normal(7)
    crf = ChainModel(weights[:6].reshape(3, 2), weights[6])
    assert_allclose(
        crf.marginals(features, offsets),
        compute_probabilities(weights) @ label_sequences,
    )
    loss, gradient = negative_log_likelihood(crf, features, labels, offsets)
    assert_allclose(loss, compute_loss(weights))
    numerical_gradient = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    assert_allclose(gradient, numerical_gradient, atol=1e-6)


def test_classifies_held_out_documents_correctly(spark, model):
    docs_df = make_documents_df(
        spark, ((n, make_document_text(n)) for n in range(200, 300))
    )
    filtered_df = drop_low_quality(docs_df, model, 0.3)
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs_df.filter("doc_id % 4 > 0")
    )


def test_scores_lines_individually_and_weights_by_length(spark, model):
    lines = [
        make_sentence(1, 80),
        make_sentence(2, 90),
        make_corrupted_line(3),
        make_corrupted_line(4),
        make_corrupted_line(6),
        make_sentence(5, 70),
        make_sentence(6, 60),
    ]
    quality = (
        score_quality(make_documents_df(spark, [(1, "\n".join(lines))]), model)
        .first()
        .quality
    )
    assert [line_score > 0.5 for line_score in quality.lines] == [
        True,
        True,
        False,
        False,
        False,
        True,
        True,
    ]
    lengths = [len(line.strip().encode()) for line in lines]
    assert quality.score == pytest.approx(np.average(quality.lines, weights=lengths))


def test_handles_edge_case_rows(spark, model):
    rows = [*EDGE_CASE_DOCS, (9, "line\n" * 20_000)]
    scores = collect_sorted_rows(
        score_quality(make_documents_df(spark, rows), model), "doc_id", "quality.score"
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert scores[1:4] == [(1, 0), (2, 0), (3, 0)] and scores[5] == scores[6]


def test_untrained_model_returns_neutral_score_and_handles_empty_input(spark):
    untrained_model = train_quality_model(
        make_documents_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert (
        score_quality(make_documents_df(spark, [(1, "text")]), untrained_model)
        .first()
        .quality.score
        == 0.5
    )
    assert score_quality(make_documents_df(spark, []), untrained_model).collect() == []
