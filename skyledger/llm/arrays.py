"""NumPy and Arrow helpers for executor-side code.

Variable-length lists are stored as a flat array plus `offsets`, which has n + 1 entries for
n lists.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_BYTES = 64


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def iter_runs(*keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of equal keys."""
    return (
        slice(*bounds)
        for bounds in pairwise([*run_starts(*keys).tolist(), len(keys[0])])
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer and its standard constants."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of about `max_bytes` to bound task memory. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    return iter_runs(lengths_to_offsets(sizes)[:-1] // max_bytes)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `max_bytes` of text."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch[column], max_bytes)
    )


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the raw bytes of each list into a single binary value."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [
        None,
        byte_offsets,
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that no group spans two batches. Input must be sorted by the numeric `keys`."""
    carryover = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*carryover, batch])
        last_group_start = run_starts(*(combined[key].to_numpy() for key in keys))[-1]
        if last_group_start:
            yield combined[:last_group_start]
        carryover = [combined[last_group_start:]]
    yield from carryover


def coalesce_batches(
    batches: Iterable, min_bytes: int, concat_fn: Callable = pa.concat_batches
) -> Iterator:
    """Concatenate consecutive batches or arrays until they reach `min_bytes` or the input ends."""
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            combined = concat_fn(buffered)
            buffered = []
            buffered_bytes = 0
            yield combined
    if buffered:
        yield concat_fn(buffered)
