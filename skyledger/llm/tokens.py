"""Tokenize text with the `tokenizers` library, caching the token ids of each distinct word."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from skyledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    iter_text_slices,
    get_utf8_buffers,
)

# Target number of text bytes per `Encoder.encode` call.
ENCODE_BYTES = 2**23

_CACHE_BYTES = 2**26
_LIBRARY_CALL_BYTES = 2**18

# Sample used to check whether word-by-word and whole-text tokenization produce the same ids.
_PROBE_TEXT = "It's a  test, isn't it?\nYes.\n\n 1234 5.6\tÉé e\u0301 日本 Σ!\nA\n.\nb \nc\u00a0 d\r\ne "

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[], Encoder]:
    """Return a function that lazily creates one encoder per worker and reuses it across tasks.

    The tokenizer file is read only on the driver and broadcast; the vocabulary bounds its size.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text("utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"], end_id)
        return broadcast.value["encoder"]

    return get_encoder


class Encoder:
    """Encodes texts exactly as `tokenizers` does without special tokens, then appends `end_id`.

    Most tokenizers never merge across the whitespace after a word, so texts are split there and only
    words missing from a bounded cache are tokenized. If splitting would change a tokenizer's ids,
    the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, definition: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._dtype = np.min_scalar_type(
            max(end_id, *self._tokenizer.get_vocab().values())
        )
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.large_list(pa.from_numpy_dtype(self._dtype)))

        data, offsets = get_utf8_buffers(pa.array([_PROBE_TEXT]))
        whole_text_ids = self._ask_library(to_binary_array(data, offsets))
        per_word_ids = self._ask_library(
            to_binary_array(data, _word_offsets(data, offsets))
        )
        self._by_word = (
            next(whole_text_ids).flatten().equals(next(per_word_ids).flatten())
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids, in the narrowest dtype for the vocabulary, and per-text offsets."""
        data, offsets = get_utf8_buffers(texts)
        split_offsets = _word_offsets(data, offsets) if self._by_word else offsets
        words = to_binary_array(data, split_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        token_offsets = ids.offsets.to_numpy()[np.searchsorted(split_offsets, offsets)]
        terminated_ids = np.insert(
            ids.flatten().to_numpy(), token_offsets[1:], self._end_id
        )
        return terminated_ids, token_offsets + np.arange(len(token_offsets))

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        cache_idx = np.full(len(words), -1)
        word_idx = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        cache_misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(cache_misses))
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._ids = pa.concat_arrays([self._ids, *self._ask_library(cache_misses)])
        return self._ids.take(cache_idx)

    def _ask_library(self, words: pa.Array) -> Iterator[pa.Array]:
        for rows in iter_text_slices(words, _LIBRARY_CALL_BYTES):
            texts = [
                word.decode(errors="replace") for word in words[rows].to_numpy(False)
            ]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            flat_ids = np.fromiter(chain.from_iterable(ids), self._dtype)
            yield pa.LargeListArray.from_arrays(
                lengths_to_offsets(list(map(len, ids))), flat_ids
            )


def _word_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Splits between texts, before a space or newline that follows a word, and after a lone newline.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    separators = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    follows_word = ~is_boundary[separators] & (data[separators - 1] > ord(" "))
    for lookback in (2, 3):
        follows_word &= ~np.isin(
            data.take(separators - lookback, mode="clip"), _WHITESPACE_LEAD_BYTES
        )
    separators = separators[follows_word]
    newlines = separators[data[separators] == ord("\n")]
    next_bytes = data.take(newlines + 1, mode="clip")
    is_boundary[separators] = True
    is_boundary[
        newlines[(next_bytes > ord(" ")) & ~np.isin(next_bytes, _WHITESPACE_LEAD_BYTES)]
        + 1
    ] = True
    return np.flatnonzero(is_boundary)
