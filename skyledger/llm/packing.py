"""Pack documents into training sequences using first-fit decreasing bin packing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    to_binary_array,
    concat_ranges,
    split_text_batches,
    get_utf8_buffers,
)
from skyledger.llm.tokens import ENCODE_BYTES, Encoder, broadcast_encoder

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    docs_per_group: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and pack into sequences of at most `capacity` tokens.

    Only documents longer than `capacity` are split, into full-length pieces and a remainder. Pieces
    are hashed into groups that are packed independently: Spark sorts each group by descending
    length, and each piece goes into the first sequence it fits. The only packing state a task holds
    is the remaining capacity of each sequence.

    Returns one row per piece with `doc_id`, `start` (token offset in the document), `length`,
    `doc_tokens`, `ids` (little-endian uint32), `sequence_id` and `offset` (contiguous from 0). A
    null or empty text encodes to just `end_id`. All rows are packed, including those with a null or
    duplicate `doc_id`. Ties in length are broken by `doc_id`, `start` and `ids`, so the result is
    independent of partitioning. Other columns are ignored. Empty input produces an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    n_groups = max(1, ceil(texts.count() / docs_per_group))
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)
    group = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "start", "ids"), F.lit(n_groups))
    return (
        texts.mapInArrow(
            partial(_split_into_pieces, encoder=encoder, capacity=capacity),
            _PIECES_SCHEMA,
        )
        .withColumn("group", group)
        .repartition("group")
        .sortWithinPartitions("group", F.desc("length"), "doc_id", "start", "ids")
        .mapInArrow(
            partial(_pack_pieces, capacity=capacity, n_groups=n_groups),
            f"{_PIECES_SCHEMA}, sequence_id long, offset long",
        )
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into training sequences.

    Returns `sequence_id`, `n_tokens`, `segments` (each piece's `offset`, `length` and `doc_id`, for
    attention masks) and `ids`, padded to `capacity` unless `n_tokens` is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("segments"),
        F.rpad(
            ids, (4 * padded_length).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
        ).alias("ids"),
    )


class FirstFitPacker:
    """First-fit packer for bins of equal capacity, backed by a tournament tree.

    Each node stores the maximum remaining capacity of the bins in its subtree.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._room = [0, capacity]

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin it fits and return the bin index and the item's offset."""
        if self._room[1] < size:
            self._double()
        remaining = self._room
        n_bins = len(self._room) // 2
        leaf = 1
        while leaf < n_bins:
            leaf = 2 * leaf + (remaining[2 * leaf] < size)
        offset = self._capacity - remaining[leaf]
        remaining[leaf] -= size
        node = leaf
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return leaf - n_bins, offset

    def _double(self) -> None:
        n_bins = len(self._room) // 2
        self._room = remaining = (
            [0] * 2 * n_bins + self._room[n_bins:] + [self._capacity] * n_bins
        )
        for node in range(2 * n_bins - 1, 0, -1):
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], encoder: Callable[[], Encoder], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    Token ids use the narrowest dtype that fits the vocabulary to reduce shuffle size.
    """
    for batch in split_text_batches(batches, ENCODE_BYTES):
        ids, offsets = encoder().encode(batch["text"])
        doc_lengths = np.diff(offsets)
        n_pieces = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
        starts = concat_ranges(0, n_pieces) * capacity
        piece_offsets = np.append(offsets[doc_indices] + starts, len(ids))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": np.diff(piece_offsets),
                "doc_tokens": doc_lengths[doc_indices],
                "ids": to_binary_array(ids, piece_offsets),
            }
        )


def _pack_pieces(
    batches: Iterator[pa.RecordBatch], capacity: int, n_groups: int
) -> Iterator[pa.RecordBatch]:
    """Assign each piece a `sequence_id` and `offset`, and widen its token ids to uint32.

    The input must be sorted by group and descending length.
    """
    current_group, packer = None, None
    for batch in split_text_batches(batches, ENCODE_BYTES, "ids"):
        lengths = batch["length"].to_pylist()
        sequence_ids = []
        offsets = []
        for group, length in zip(batch["group"].to_pylist(), lengths):
            if group != current_group:
                current_group = group
                packer = FirstFitPacker(capacity)
            bin_index, offset = packer.place(length)
            sequence_ids.append(bin_index * n_groups + group)
            offsets.append(offset)
        data, byte_offsets = get_utf8_buffers(batch["ids"])
        byte_width = len(data) // sum(lengths)
        yield (
            batch.drop_columns(["ids", "group"])
            .append_column(
                "ids",
                to_binary_array(
                    data.view(f"u{byte_width}").astype("<u4"),
                    byte_offsets // byte_width,
                ),
            )
            .append_column("sequence_id", pa.array(sequence_ids))
            .append_column("offset", pa.array(offsets))
        )
