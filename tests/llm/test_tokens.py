"""Tests for encoding, sequence packing and the token store.

Expected token IDs come from encoding the full texts with the `tokenizers` library.
"""

import json
import random
from collections import defaultdict
from functools import cache
from pathlib import Path
from unittest.mock import Mock, patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import tokens
from skyledger.llm.direct_codes import CodeReader, encode_ids
from skyledger.llm.packing import FirstFitPacker, assemble_sequences, pack_documents
from skyledger.llm.token_files import (
    read_token_spans,
    read_token_store,
    write_token_store,
)
from skyledger.llm.tokens import Encoder, get_tokenizer_path
from tests.llm.support import EDGE_CASE_DOCS, make_documents_df, make_sentence
from tests.support import collect_sorted_rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
FUZZ_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　aB1.'Σé́日😀",
    "'s",
    "<|endoftext|>",
    " ",
    "\n",
]
CORPUS = [
    *EDGE_CASE_DOCS,
    *((100 + n, make_sentence(n, n * 7 % 150)) for n in range(200)),
]


@cache
def library(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def encoder(name):
    return Encoder(Path(get_tokenizer_path(name)).read_text("utf-8"), 2)


def expected_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids + [2]


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FUZZ_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    with patch.object(tokens, "_CACHE_BYTES", 2000):
        ids, offsets = encoder(name).encode(pa.array(texts, pa.string()))
    actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == [expected_token_ids(name, text) for text in texts]


def test_falls_back_to_full_text_when_splitting_would_change_tokens():
    config = json.loads(Path(get_tokenizer_path(BYTES)).read_text("utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    ids, _ = Encoder(json.dumps(config), 2).encode(pa.array(["one\ntwo"]))
    assert ids.tolist() == expected_token_ids(BYTES, " one\ntwo")


def test_first_fit_packer_matches_linear_scan():
    packer, bins = FirstFitPacker(100), [0] * 500
    for size in random.Random(0).choices(range(1, 101), k=500):
        expected_bin = next(
            index for index, used in enumerate(bins) if used + size <= 100
        )
        assert packer.place(size) == (expected_bin, bins[expected_bin])
        bins[expected_bin] += size


def test_packing_preserves_all_tokens_with_high_utilization(spark):
    docs_df = make_documents_df(spark, CORPUS)
    options = {"capacity": 256, "docs_per_group": 100}
    chunks_df = pack_documents(docs_df, get_tokenizer_path(WORDS), 2, **options)
    rows = sorted(chunks_df.collect(), key=lambda chunk: chunk.offset)

    expected = [
        (doc_id, start, len(ids), ids[start : start + 256])
        for doc_id, ids in (
            (doc_id, expected_token_ids(WORDS, text)) for doc_id, text in CORPUS
        )
        for start in range(0, len(ids), 256)
    ]
    actual = [
        (chunk.doc_id, chunk.start, chunk.doc_tokens, unpack_token_ids(chunk.ids))
        for chunk in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

    sequences = defaultdict(list)
    for chunk in rows:
        assert chunk.offset == len(sequences[chunk.sequence_id])
        assert chunk.length == len(unpack_token_ids(chunk.ids))
        sequences[chunk.sequence_id] += unpack_token_ids(chunk.ids)
    assert max(map(len, sequences.values())) == 256
    assert sum(map(len, sequences.values())) > 0.99 * 256 * len(sequences)

    repacked_df = pack_documents(
        docs_df.repartition(5), get_tokenizer_path(WORDS), 2, **options
    )
    assert collect_sorted_rows(repacked_df) == collect_sorted_rows(chunks_df)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    docs_df = make_documents_df(spark, [(1, "a b c d"), (2, ""), (3, "e f g")])
    chunks_df = pack_documents(docs_df, get_tokenizer_path(WORDS), 2, capacity=8)
    actual = collect_sorted_rows(assemble_sequences(chunks_df, 8, pad_id=300))
    assert [(*row[:3], unpack_token_ids(row[3])) for row in actual] == [
        (
            0,
            6,
            [(0, 5, 1), (5, 1, 2)],
            [*expected_token_ids(WORDS, "a b c d"), 2, 300, 300],
        ),
        (1, 4, [(0, 4, 3)], expected_token_ids(WORDS, "e f g")),
    ]


@pytest.mark.parametrize("bits", [1, 8, 12, 16, 32])
def test_encoded_ids_round_trip_for_any_range(bits):
    rng = np.random.default_rng(bits)
    ids = rng.integers(0, 2 ** rng.integers(1, bits + 1, 2049)).astype(np.uint32)
    reader = CodeReader(pa.BufferReader(encode_ids(ids)))
    assert [reader.read(position)[0] for position in range(len(ids))] == ids.tolist()
    for start, end in [(0, 2049), (511, 513), (1, 1024), (2049, 2049)]:
        assert reader.read(start, end - start).tolist() == ids[start:end].tolist()
    with pytest.raises(IndexError):
        reader.read(2049)


def test_random_access_to_single_id_reads_few_bytes():
    file = Mock(wraps=pa.BufferReader(encode_ids(np.arange(10**6, dtype=np.uint32))))
    assert CodeReader(file).read(987_654).tolist() == [987_654]
    assert sum(call.args[0] for call in file.read_at.call_args_list) < 300


def test_token_store_round_trips_in_document_order(spark, as_if_large, tmp_path):
    store_path = str(tmp_path / "a store")
    write_token_store(
        make_documents_df(spark, CORPUS[::-1]), store_path, get_tokenizer_path(BYTES), 2
    )
    # Simulate a partial file left behind by a failed task.
    (tmp_path / "a store" / "codes" / "000000-unfinished.dac").write_bytes(b"SKY")
    rows = sorted(
        read_token_store(spark, store_path).collect(), key=lambda row: row.start
    )
    non_null_doc_ids = sorted(doc_id for doc_id, _ in CORPUS if doc_id is not None)
    assert [row.doc_id for row in rows] == [None] * 3 + non_null_doc_ids
    assert [row.start for row in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[
        :-1
    ].tolist()
    expected = [(doc_id, expected_token_ids(BYTES, text)) for doc_id, text in CORPUS]
    actual = [(row.doc_id, unpack_token_ids(row.ids)) for row in rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

    requested_spans = [
        (2**62, 70_001, 3),
        (4, 1, 9),
        (4, 2, 1),
        (4, None, 1),
        (99, 0, 1),
    ]
    requests_df = spark.createDataFrame(
        requested_spans, "doc_id long, position long, length int"
    )
    spans_df = read_token_spans(requests_df, store_path)
    assert [
        (doc_id, unpack_token_ids(ids))
        for doc_id, ids in collect_sorted_rows(spans_df, "doc_id", "ids")
    ] == [
        (4, [2]),
        (2**62, dict(expected)[2**62][70_001:70_004]),
    ]
    with pytest.raises(FileExistsError):
        write_token_store(
            make_documents_df(spark, []), store_path, get_tokenizer_path(BYTES), 2
        )


def test_empty_input_produces_no_chunks_and_empty_store(spark, tmp_path):
    empty_df = make_documents_df(spark, [])
    assert pack_documents(empty_df, get_tokenizer_path(WORDS), 2).count() == 0
    write_token_store(empty_df, str(tmp_path), get_tokenizer_path(BYTES), 0)
    assert read_token_store(spark, str(tmp_path)).count() == 0
