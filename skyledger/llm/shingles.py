"""Word and character shingling, and exact Jaccard comparison of shingle sets."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from skyledger.llm.arrays import (
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    run_starts,
)

_BITMAP_BITS = 12

# Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def compute_shingle_keys(
    symbols: np.ndarray,
    offsets: np.ndarray,
    size: int,
    extend_keys: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a key for each shingle of `size` symbols, and the text offsets into the keys.

    `extend_keys` appends one symbol to each key. Symbols must be nonzero, because 0 pads the single
    shingle of a text shorter than `size`.
    """
    padded = np.insert(symbols, np.repeat(offsets[1:], size - 1), 0)
    keys = np.zeros(len(padded) - size + 1, symbols.dtype)
    for shift in range(size):
        keys = extend_keys(keys, padded[shift : shift + len(keys)])
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - size + 1, lengths > 0)
    starts = offsets[:-1] + np.arange(len(lengths)) * (size - 1)
    return keys.take(concat_ranges(starts, counts)), lengths_to_offsets(counts)


def as_set(keys: np.ndarray) -> np.ndarray:
    """Return the distinct keys in sorted order."""
    keys = np.sort(keys)
    return keys[run_starts(keys)]


class ShingleSets:
    """Shingle sets for a batch of texts whose symbol ids start at 1.

    Shingle keys are collision-free, so similarities are exact.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, size: int, min_percent: int
    ):
        base = int(symbols.max(initial=0)) + 1

        def extend_keys(keys: np.ndarray, next_symbols: np.ndarray) -> np.ndarray:
            if int(keys.max(initial=0)) * base >= 2**63:
                keys = np.unique(keys, return_inverse=True)[1].view(np.uint64)
            keys *= base
            keys += next_symbols
            return keys

        self._keys, self._offsets = compute_shingle_keys(
            symbols.astype(np.uint64), offsets, size, extend_keys
        )
        self._min_percent, self._sets = min_percent, {}
        # Sets are built lazily, so sizes start as upper bounds: shingle counts including duplicates.
        self._sizes = np.diff(self._offsets)
        bits = np.zeros((len(self._sizes), 2**_BITMAP_BITS), bool)
        bit_indices = (self._keys * _GOLDEN_RATIO_64 >> 64 - _BITMAP_BITS).view(
            np.int64
        )
        bits.ravel()[
            list_parent_indices(self._offsets) << _BITMAP_BITS | bit_indices
        ] = True
        self._bitmaps = np.packbits(bits, axis=1).view(np.uint64)

    def plausible(self, pairs: np.ndarray) -> np.ndarray:
        """Return the row pairs that pass a fast bitmap filter, which has no false negatives.

        Each shingle sets one bit in its text's bitmap. The Hamming distance between two bitmaps is
        a lower bound on the size of their sets' symmetric difference (Sandes et al., 2020).
        """
        left_bitmaps, right_bitmaps = self._bitmaps[pairs.T]
        hamming_distances = np.bitwise_count(left_bitmaps ^ right_bitmaps).sum(
            axis=1, dtype=np.int64
        )

        def passes_filter() -> np.ndarray:
            total_sizes = self._sizes[pairs].sum(axis=1)
            return self._reaches_threshold(
                (total_sizes - hamming_distances) / 2, total_sizes
            )

        for row in set(pairs[passes_filter()].ravel().tolist()):
            self._sizes[row] = len(self._set(row))
        return pairs[passes_filter()]

    def similar(self, left_row: int, right_row: int) -> bool:
        """Return whether the Jaccard similarity of two rows meets the threshold."""
        merged_keys = np.sort(
            np.concatenate([self._set(left_row), self._set(right_row)])
        )
        return self._reaches_threshold(
            np.count_nonzero(merged_keys[1:] == merged_keys[:-1]), len(merged_keys)
        )

    def _reaches_threshold(self, intersection_size, total_size):
        return 100 * intersection_size >= self._min_percent * (
            total_size - intersection_size
        )

    def _set(self, row: int) -> np.ndarray:
        if row not in self._sets:
            self._sets[row] = as_set(
                self._keys[self._offsets[row] : self._offsets[row + 1]]
            )
        return self._sets[row]
