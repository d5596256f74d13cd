"""Per-line character, word and repetition features for the quality model."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import (
    list_parent_indices,
    run_starts,
    mix64,
    get_utf8_buffers,
)

# ASCII character classes. All other bytes, including lowercase and non-ASCII letters, are class 0.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_CHAR_CLASS_BY_BYTE = np.array(
    [
        next((n for n, chars in enumerate(_CHAR_CLASSES, 1) if chr(code) in chars), 0)
        for code in range(256)
    ]
)

# Line length in bytes at which the length-weighted features reach full weight.
_LENGTH_CAP = 200

N_FEATURES = 30


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-line features, line lengths in bytes, and the text offsets into those arrays.

    A blank line has length 0 and all-zero features. A null or empty text counts as one blank line.
    """
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = pc.ascii_trim_whitespace(lines_by_text.flatten())
    text_offsets = lines_by_text.offsets.to_numpy()
    text_indices = list_parent_indices(text_offsets)
    data, offsets = get_utf8_buffers(lines)
    lengths = np.diff(offsets)

    n_classes = len(_CHAR_CLASSES) + 1
    flat_indices = list_parent_indices(offsets) * n_classes + _CHAR_CLASS_BY_BYTE[data]
    class_counts = np.bincount(flat_indices, minlength=len(lines) * n_classes).reshape(
        -1, n_classes
    )
    occurrences = _count_occurrences(
        text_indices << 32 | lines.dictionary_encode().indices.to_numpy()
    )
    base_features = np.column_stack(
        [
            np.ones(len(lines)),
            np.log1p(lengths) / 8,
            np.sqrt(class_counts[:, 1:] / np.maximum(lengths, 1)[:, None]),
            pc.ends_with(lines, ".").to_numpy(False),
            np.minimum(np.log(occurrences) / 3, 1),
            _extract_word_features(lines, text_indices),
        ]
    )
    length_weights = np.sqrt(np.minimum(lengths / _LENGTH_CAP, 1))[:, None]
    return (
        np.hstack(
            [base_features * (length_weights > 0), base_features * length_weights]
        ),
        lengths,
        text_offsets,
    )


def _extract_word_features(lines: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    """Return the fractions of short, long and repeated words in each line.

    Repetition is measured three ways: a word equals the next word, already occurred in the line,
    or starts a trigram that occurs more than twice in the text.
    """
    words_by_line = pc.ascii_split_whitespace(lines)
    offsets = words_by_line.offsets.to_numpy()
    words = words_by_line.flatten()
    line_indices = list_parent_indices(offsets)
    word_lengths = pc.binary_length(words).to_numpy()
    word_ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)

    def get_next_word_ids(distance: int) -> np.ndarray:
        in_line = np.arange(len(word_ids)) + distance < offsets[line_indices + 1]
        return np.where(in_line, np.roll(word_ids, -distance), -1)

    sorted_keys = np.sort(line_indices << 32 | word_ids)
    seen_in_line = np.ones(len(word_ids))
    seen_in_line[run_starts(sorted_keys)] = 0
    trigram_hashes = mix64(text_indices[line_indices] << 32 | word_ids)
    for distance in (1, 2):
        trigram_hashes = mix64(
            trigram_hashes + get_next_word_ids(distance).astype(np.uint64)
        )
    flags = [
        word_lengths <= 3,
        word_lengths > 15,
        word_ids == get_next_word_ids(1),
        seen_in_line,
        _count_occurrences(trigram_hashes) > 2,
    ]
    totals = [np.bincount(line_indices, flag, len(lines)) for flag in flags]
    return np.column_stack(totals) / np.maximum(np.diff(offsets), 1)[:, None]


def _count_occurrences(keys: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse]
