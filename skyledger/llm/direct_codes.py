"""Directly addressable codes (DACs): a file format for 32-bit ids with random access.

Each id is split into chunks, low bits first. Level 0 stores the first chunk of every id, and each
later level stores the next chunk of the ids that need one. A level's continuation bitmap marks the
ids with more chunks. An id's rank (the number of set bits before it) is its position in the next
level. The rank directory samples it every 512 positions. (Brisaboa, Ladra and Navarro, 2013.)

Layout (little-endian): `SKYDAC01`, five 64-bit chunk counts, then each level's chunks, followed by
its bitmap and 32-bit ranks if the next level is non-empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_MAGIC = b"SKYDAC01"
_CHUNK_BITS = (8, 4, 4, 8, 8)
_HEADER_BYTES = len(_MAGIC) + 8 * len(_CHUNK_BITS)
_RANK_STEP = 512


def encode_ids(ids: np.ndarray) -> bytes:
    """Encode unsigned ids as the contents of a DAC file."""
    counts = np.zeros(len(_CHUNK_BITS), "<u8")
    sections = []
    for level, bits in enumerate(_CHUNK_BITS):
        counts[level] = len(ids)
        chunks = ids.astype(np.uint8)
        if bits == 4:
            nibbles = np.pad(chunks & 15, (0, len(chunks) % 2))
            chunks = nibbles[::2] | nibbles[1::2] << 4
        sections.append(chunks)
        ids = ids >> bits
        has_next_chunk = ids > 0
        ids = ids.compress(has_next_chunk)
        if not len(ids):
            break
        bitmap = np.packbits(
            np.pad(has_next_chunk, (0, -len(has_next_chunk) % _RANK_STEP))
        )
        popcounts = (
            np.bitwise_count(bitmap.view("u8"))
            .reshape(-1, _RANK_STEP // 64)
            .sum(axis=1)
        )
        sections += [bitmap, (np.cumsum(popcounts) - popcounts).astype("<u4")]
    return b"".join([_MAGIC, counts, *sections])


class _Level(NamedTuple):
    """A level's chunk width and the byte offsets of its sections. The last level has only chunks."""

    bits: int
    chunks_at: int
    bitmap_at: int | None = None
    ranks_at: int | None = None


class CodeReader:
    """Random-access reader for an open DAC file, using at most three small reads per level."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        header = file.read_at(_HEADER_BYTES, 0)
        if not header.startswith(_MAGIC):
            raise ValueError("not a file of directly addressable codes")
        counts = np.frombuffer(header, "<u8", offset=len(_MAGIC)).tolist()
        self.n_ids = counts[0]
        self._levels = list(_levels(counts))

    def read(self, start: int, count: int = 1) -> np.ndarray:
        """Read `count` ids starting at position `start`."""
        if not 0 <= start <= start + count <= self.n_ids:
            raise IndexError(
                f"no {count} ids from position {start} on among {self.n_ids}"
            )
        return self._read(0, start, count)

    def _read(self, depth: int, start: int, count: int) -> np.ndarray:
        level = self._levels[depth]
        if level.bits == 8:
            ids = self._bytes(level.chunks_at + start, count).astype("<u4")
        else:
            packed = self._bytes(
                level.chunks_at + start // 2, (start % 2 + count + 1) // 2
            )
            chunks = np.stack([packed & 15, packed >> 4], axis=1).ravel()
            ids = chunks[start % 2 :][:count].astype("<u4")
        if count and level.bitmap_at is not None:
            block, offset = divmod(start, _RANK_STEP)
            bitmap = self._bytes(
                level.bitmap_at + block * _RANK_STEP // 8, (offset + count + 7) // 8
            )
            flags = np.unpackbits(bitmap).view(bool)
            rank = (
                self._bytes(level.ranks_at + 4 * block, 4).view("<u4")[0]
                + flags[:offset].sum()
            )
            continued = np.flatnonzero(flags[offset : offset + count])
            ids[continued] |= (
                self._read(depth + 1, int(rank), len(continued)) << level.bits
            )
        return ids

    def _bytes(self, offset: int, size: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(size, offset), np.uint8, count=size)


def _levels(counts: list[int]) -> Iterator[_Level]:
    offset = _HEADER_BYTES
    for bits, count, next_count in zip(_CHUNK_BITS, counts, [*counts[1:], 0]):
        if not next_count:
            yield _Level(bits, offset)
            return
        n_blocks = -(-count // _RANK_STEP)
        bitmap_offset = offset + (count * bits + 7) // 8
        ranks_offset = bitmap_offset + n_blocks * _RANK_STEP // 8
        yield _Level(bits, offset, bitmap_offset, ranks_offset)
        offset = ranks_offset + 4 * n_blocks
