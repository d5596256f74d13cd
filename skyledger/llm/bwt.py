"""Find repeated substrings by merging Burrows-Wheeler transforms (Holt and McMillan, 2014).

Each shard is treated as a cyclic string and sorted independently. The merge uses only the shards'
transforms, without comparing suffixes, and prunes unique substrings (Egidi and Manzini, 2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from skyledger.llm.arrays import lengths_to_offsets

# Three ranks and a position within the shard must fit in one 64-bit sort key.
MAX_SHARD_BYTES = 2**16

_PASSES_PER_SKIP = 4


class BurrowsWheelerTransform(NamedTuple):
    """A shard's suffix array and the byte preceding each suffix."""

    suffixes: np.ndarray
    preceding: np.ndarray


def compute_bwt(shard: np.ndarray, depth: int) -> BurrowsWheelerTransform:
    """Compute a shard's BWT, sorting suffixes by at least their first `depth` bytes."""
    positions = np.arange(len(shard), dtype=np.uint64)
    ranks = shard.astype(np.uint64) << 8 | np.roll(shard, -1)
    prefix_length = 2
    while True:
        keys = (
            ranks << 48
            | np.roll(ranks, -prefix_length) << 32
            | np.roll(ranks, -2 * prefix_length) << 16
        )
        keys = np.sort(keys | positions)
        suffixes = (keys & 0xFFFF).view(np.int64)
        prefix_length *= 3
        if prefix_length >= depth:
            return BurrowsWheelerTransform(suffixes, shard[suffixes - 1])
        ranks[suffixes] = lengths_to_offsets((keys[1:] ^ keys[:-1]) > 0xFFFF)


def find_repeated_intervals(
    shards: Sequence[BurrowsWheelerTransform], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and interval offsets of suffixes that share a `depth`-byte prefix.

    Positions index the concatenated shards. The interleave lists the rows of all shards in merged
    order. Each pass stably sorts it by the preceding byte and applies the LF mapping, extending the
    sorted prefix by one byte. Adjacent rows first separated in pass h have a longest common prefix
    of h - 1, so rows still in the same interval at the end share `depth` bytes.
    """
    starts = lengths_to_offsets([len(shard.suffixes) for shard in shards])
    preceding = np.concatenate([shard.preceding for shard in shards])
    lf_mapping = np.empty(len(preceding), np.int64)
    for start, shard in zip(starts, shards):
        symbol_order = np.argsort(shard.preceding, kind="stable")
        lf_mapping[start + symbol_order] = start + np.arange(len(symbol_order))

    interleave = np.arange(len(preceding))
    interval = np.zeros(len(preceding), np.int32)
    for remaining in reversed(range(depth)):
        symbols = preceding.take(interleave)
        order = np.argsort(symbols, kind="stable")
        interleave = lf_mapping.take(interleave).take(order)
        symbols = symbols.take(order)
        interval = interval.take(order)
        is_boundary = np.ones(len(order) + 1, bool)
        is_boundary[1:-1] = (symbols[1:] != symbols[:-1]) | (
            interval[1:] != interval[:-1]
        )
        if remaining % _PASSES_PER_SKIP == 0:
            # Prune singleton intervals: a unique substring stays unique when extended to the left.
            repeated_rows = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
            interleave = interleave.take(repeated_rows)
            is_boundary = np.append(is_boundary[repeated_rows], True)
        interval = np.cumsum(is_boundary[:-1], dtype=np.int32)

    positions = np.concatenate(
        [start + shard.suffixes for start, shard in zip(starts, shards)]
    )
    return positions[interleave], np.flatnonzero(is_boundary)
