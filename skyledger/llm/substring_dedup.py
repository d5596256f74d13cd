"""Exact substring deduplication: remove long byte sequences that occur in an earlier document."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    to_binary_array,
    merge_spans,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    run_starts,
    iter_runs,
    mix64,
    split_text_batches,
    get_utf8_buffers,
    rebatch_by_group,
)
from skyledger.llm.buckets import Batches, find_shared_buckets
from skyledger.llm.bwt import MAX_SHARD_BYTES, find_repeated_intervals, compute_bwt
from skyledger.llm.corpus import Workspace, deduplicate_by_id
from skyledger.operators.groups import with_group_values

# Long texts are split into overlapping slices. A passage never crosses a slice boundary.
_SLICE_BYTES = 2**17
_MERGE_BYTES = 2**17

# Target half the maximum shard size so that one more passage always fits.
_SHARD_BYTES = MAX_SHARD_BYTES // 2
_PASSAGE_WINDOWS = _MAX_LENGTH = MAX_SHARD_BYTES // 8

_VERDICTS_SCHEMA = "doc_id long, start int, n_windows int, undecided binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 50, group_bytes: int = 2**21
) -> DataFrame:
    """Remove from `text` every `length`-byte substring that also occurs under a smaller `doc_id`.

    A window is the `length`-byte substring at a given position. Each window selects an anchor
    (minimizer) from its content. The first text slice containing that anchor is the window's `home`
    key, so identical windows share a key. Runs of consecutive windows (passages) are shuffled by
    that key, except those whose anchor occurs nowhere else. Within each group, the Burrows-Wheeler
    transforms of the passage shards are merged to find intervals of identical windows (see `bwt`).
    Groups larger than `group_bytes` are salted, and windows not found to be duplicates within their
    subgroup go through a second merge, partitioned by content. Hashes are used only for routing;
    duplicates are confirmed on the actual bytes.

    Returns one row per document with `doc_id`, `n_bytes`, `spans` (maximal half-open removed
    ranges), `kept` (the remaining bytes) and `text` (`kept` decoded, with U+FFFD for partial
    characters). Repeats within a single document are retained. Null text is treated as empty, and
    texts are never truncated. If rows share an id, the one with the greatest text is used. Rows with
    a null id are excluded from matching and have nothing removed. Other columns are ignored, and
    empty input produces empty output.
    """
    if not 8 <= length <= _MAX_LENGTH:
        raise ValueError(f"length must be from 8 to {_MAX_LENGTH}")
    spark = docs.sparkSession
    text_bytes = F.coalesce(F.col("text").cast("string").cast("binary"), F.lit(b""))
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes.alias("text"))
    texts = deduplicate_by_id(texts, "doc_id", "text")
    eligible_texts = texts.filter(
        F.col("doc_id").isNotNull() & (F.length("text") >= length)
    )
    with Workspace(spark) as workspace:
        passages = _find_candidate_passages(
            eligible_texts, length, group_bytes, workspace
        )
        classified_runs = workspace.materialize(_find_duplicate_runs(passages, length))
        windows = _explode_windows(
            classified_runs.filter("undecided IS NOT NULL"), length
        )
        duplicates = classified_runs.filter("undecided IS NULL").union(
            _find_duplicate_runs(windows, length)
        )
        span = F.array("start", F.col("start") + F.col("n_windows") + length - 1)
        covered_spans = duplicates.groupBy("doc_id").agg(
            F.sort_array(F.collect_list(span)).alias("covered")
        )
        covered_spans = Workspace(spark).materialize(covered_spans)
    result = texts.join(covered_spans, "doc_id", "left").mapInArrow(
        _remove_covered_spans, _RESULT_SCHEMA
    )
    return result.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


def _slice_windows(
    text: str, start: Column, n_windows: Column | int, length: int
) -> Column:
    """Return the bytes covered by `n_windows` consecutive windows beginning at `start`."""
    return F.substring(text, start + 1, F.lit(n_windows) + length - 1)


def _anchor_bytes(length: int) -> int:
    """Return the anchor size in bytes: about two thirds of a window, in whole 64-bit words."""
    return 8 * max(1, length // 12)


def _find_candidate_passages(
    texts: DataFrame, length: int, group_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return runs of potentially duplicated windows, each with its bytes and group key."""
    slice_starts = F.sequence(F.lit(0), F.length("text") - length, F.lit(_SLICE_BYTES))
    slices = texts.withColumn("start", F.explode(slice_starts))
    slices = slices.withColumn(
        "text", _slice_windows("text", F.col("start"), _SLICE_BYTES, length)
    )
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    shared_postings = find_shared_buckets(
        slices,
        partial(_build_anchor_postings, length=length),
        2 * n_bytes // (length - _anchor_bytes(length) + 2),
        workspace,
        start=pa.int32(),
        n_windows=pa.int16(),
    )
    passages = workspace.materialize(
        shared_postings.select("item", "start", "n_windows", "head")
        .repartition("item")
        .sortWithinPartitions("item", "start")
        .mapInArrow(
            _merge_adjacent_runs, "doc_id long, start int, n_windows int, home long"
        )
    )

    passage_bytes = F.col("n_windows") + length - 1
    aggs = {
        "home_bytes": (F.sum, passage_bytes),
        "first": (F.min, "doc_id"),
        "last": (F.max, "doc_id"),
    }
    candidates = with_group_values(passages, ["home"], "doc_id", **aggs).filter(
        "first < last"
    )
    n_salts = F.ceil(F.col("home_bytes") / group_bytes)
    group_key = F.xxhash64("home", F.pmod(F.xxhash64("doc_id", "start"), n_salts))
    passage = F.struct(
        "start", "n_windows", group_key.alias("group"), (n_salts > 1).alias("split")
    )
    offset_in_slice = F.col("start") % _SLICE_BYTES
    by_slice = candidates.groupBy(
        "doc_id", (F.col("start") - offset_in_slice).alias("start")
    )
    return (
        slices.join(
            by_slice.agg(F.collect_list(passage).alias("places")), ["doc_id", "start"]
        )
        .select("doc_id", "text", F.inline("places"))
        .withColumn(
            "text", _slice_windows("text", offset_in_slice, F.col("n_windows"), length)
        )
        .drop("n_windows")
    )


def _slice_ids(doc_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the slice id for each position. Self-inverse: slice ids map back to document ids."""
    return doc_ids ^ mix64(positions // _SLICE_BYTES).view(np.int64)


def _build_anchor_postings(batches: Batches, length: int) -> Batches:
    """Yield a posting per run of windows, keyed by the anchor at the minimum 8-byte hash."""
    n_candidates = length - _anchor_bytes(length) + 1
    for batch in split_text_batches(batches, _SLICE_BYTES):
        data, offsets = get_utf8_buffers(batch["text"])
        words = np.ndarray(len(data) - 7, np.uint64, data, strides=1).copy()
        minimizers = (words * 0x9E3779B97F4A7C15) >> 32 << 32 | np.arange(
            len(words), dtype=np.uint64
        )
        width = 1
        while step := min(width, n_candidates - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step

        windows = concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
        anchors = minimizers.astype(np.uint32)[windows]
        run_offsets = run_starts(anchors)
        anchors = anchors[run_offsets].astype(np.int64)
        bucket = np.zeros(len(run_offsets), np.uint64)
        for shift in range(0, _anchor_bytes(length), 8):
            bucket = mix64(bucket + words[anchors + shift])
        row = np.searchsorted(offsets, windows[run_offsets], "right") - 1
        start = batch["start"].to_numpy()[row] + windows[run_offsets] - offsets[row]
        # Periodic text repeats the same anchor, so collapse those runs into a single posting.
        posting_idx = run_starts(bucket, row, start // _PASSAGE_WINDOWS)
        yield pa.record_batch(
            {
                "bucket": bucket[posting_idx].view(np.int64),
                "item": _slice_ids(batch["doc_id"].to_numpy()[row], start)[posting_idx],
                "start": start[posting_idx].astype(np.int32),
                "n_windows": np.diff(
                    run_offsets[posting_idx], append=len(windows)
                ).astype(np.int16),
            }
        )


def _merge_adjacent_runs(batches: Batches) -> Batches:
    """Merge adjacent runs of windows with the same document and `home` key into passages."""
    for batch in filter(len, batches):
        slice_ids, start, n_windows, home = (
            column.to_numpy() for column in batch.columns
        )
        doc_ids = _slice_ids(slice_ids, start)
        window_offsets = lengths_to_offsets(n_windows)
        run_offsets = run_starts(
            doc_ids, home, start - window_offsets[:-1], start // _PASSAGE_WINDOWS
        )
        window_counts = np.diff(
            window_offsets[run_offsets], append=window_offsets[-1]
        ).astype(np.int32)
        columns = [
            doc_ids[run_offsets],
            start[run_offsets],
            window_counts,
            home[run_offsets],
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_windows", "home"])


def _explode_windows(undecided_runs: DataFrame, length: int) -> DataFrame:
    """Explode undecided runs into single-window passages keyed by content hash."""
    windows = undecided_runs.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.col("n_windows") - 1))
    )
    return windows.withColumn(
        "text", _slice_windows("undecided", F.col("shift"), 1, length)
    ).select(
        "doc_id",
        "text",
        (F.col("start") + F.col("shift")).alias("start"),
        F.xxhash64("text").alias("group"),
        F.lit(False).alias("split"),
    )


def _find_duplicate_runs(passages: DataFrame, length: int) -> DataFrame:
    """Return runs of duplicate windows, plus the other runs of salted groups with their bytes."""

    def classify_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_group(
            split_text_batches(batches, 16 * _MERGE_BYTES), "group"
        ):
            # Small groups can share a merge because cross-group matches are still true duplicates.
            bounds = np.append(run_starts(batch["group"].to_numpy()), len(batch))
            group_offsets = get_utf8_buffers(batch["text"])[1][bounds[:-1]]
            for rows in iter_runs(
                np.repeat(group_offsets // _MERGE_BYTES, np.diff(bounds))
            ):
                yield from _classify_windows(batch[rows], length)

    partitioned = passages.repartition("group").sortWithinPartitions(
        "group", "doc_id", "start"
    )
    return partitioned.mapInArrow(classify_partition, _VERDICTS_SCHEMA)


def _classify_windows(passages: pa.RecordBatch, length: int) -> Batches:
    """Yield one merge's duplicate and undecided runs. Identical passages are transformed once."""
    doc_ids = passages["doc_id"].to_numpy()
    start = passages["start"].to_numpy()
    encoded = passages["text"].dictionary_encode()
    (data, offsets), dict_idx = (
        get_utf8_buffers(encoded.dictionary),
        encoded.indices.to_numpy(),
    )
    min_doc_ids = np.full(len(offsets) - 1, doc_ids.max())
    np.minimum.at(min_doc_ids, dict_idx, doc_ids)
    n_windows = (np.diff(offsets) - length + 1)[dict_idx]

    def build_batch(
        rows: np.ndarray, shifts, counts: np.ndarray, undecided=None
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": doc_ids[rows],
                "start": (start[rows] + shifts).astype(np.int32),
                "n_windows": counts.astype(np.int32),
                "undecided": (
                    pa.nulls(len(rows), pa.binary()) if undecided is None else undecided
                ),
            }
        )

    duplicate_rows = np.flatnonzero(doc_ids > min_doc_ids[dict_idx])
    yield build_batch(duplicate_rows, 0, n_windows[duplicate_rows])

    original_rows = np.flatnonzero(doc_ids == min_doc_ids[dict_idx])
    row = np.repeat(original_rows, n_windows[original_rows])
    position = concat_ranges(offsets[dict_idx[original_rows]], n_windows[original_rows])
    is_duplicate = _is_duplicate_window(data, offsets, min_doc_ids, length)[position]
    run_offsets = run_starts(row, is_duplicate)
    counts = np.diff(run_offsets, append=len(row))
    row = row[run_offsets]
    position = position[run_offsets]
    is_duplicate = is_duplicate[run_offsets]
    shift = position - offsets[dict_idx[row]]
    yield build_batch(row[is_duplicate], shift[is_duplicate], counts[is_duplicate])

    is_undecided = ~is_duplicate & passages["split"].to_numpy(False)[row]
    sizes = counts[is_undecided] + length - 1
    undecided = to_binary_array(
        data[concat_ranges(position[is_undecided], sizes)], lengths_to_offsets(sizes)
    )
    yield build_batch(
        row[is_undecided], shift[is_undecided], counts[is_undecided], undecided
    )


def _is_duplicate_window(
    data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions whose window also occurs in a document with a smaller id."""
    shards = np.split(data, offsets[run_starts(offsets[:-1] // _SHARD_BYTES)][1:])
    positions, intervals = find_repeated_intervals(
        [compute_bwt(s, length) for s in shards], length
    )

    passage_idx = list_parent_indices(offsets)[positions]
    is_full_window = positions + length <= offsets[passage_idx + 1]
    window_doc_ids = np.where(is_full_window, doc_ids[passage_idx], doc_ids.max())
    min_doc_ids = np.repeat(
        np.minimum.reduceat(window_doc_ids, intervals[:-1]), np.diff(intervals)
    )
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[positions] = is_full_window & (window_doc_ids > min_doc_ids)
    return is_duplicate


def _remove_covered_spans(batches: Batches) -> Batches:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in split_text_batches(batches, 16 * _SLICE_BYTES):
        texts = batch["text"].to_pylist()
        spans = [merge_spans(covered or ()) for covered in batch["covered"].to_pylist()]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": list(map(len, texts)),
                "spans": pa.array(spans, spans_type),
                "kept": list(map(_bytes_outside_spans, texts, spans)),
            }
        )


def _bytes_outside_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
