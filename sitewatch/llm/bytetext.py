"""Whole texts as flat byte arrays: words, shingles and hashes for many documents at once.

An Arrow text column already stores its rows end to end in one buffer. These
helpers work on that buffer with numpy, a few megabytes at a time, so the memory
of a task does not depend on the number or length of the documents beyond the
longest single one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; one longer document is handled alone.
CHUNK_BYTES = 2 << 20

U64 = np.uint64
_BYTES = np.arange(256)
#: A-Z to a-z, every other byte as it is.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of words made of digits, a-z and everything beyond ASCII.
ALNUM = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
#: Bytes of words parted by white space.
GRAPHIC = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))

_RANDOM = np.random.default_rng(20240301)
_OF_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = U64(0x9E3779B97F4A7C15)
_BACK = U64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_POWERS = {1: (np.ones(1, U64), np.ones(1, U64))}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that equal ones stay equal and others look random."""
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, row offsets) of runs of rows; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    n = len(column)
    if not n:
        return
    buffers = column.buffers()
    ends = np.frombuffer(buffers[1], np.int64 if wide else np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield first, last, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


@dataclass
class Words:
    """Words of a run of documents: hashes, byte spans, and each document's range of words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash step and of its inverse modulo 2**64, at least n of them."""
    if len(_POWERS[1][0]) < n:
        size = max(n, CHUNK_BYTES) + 1
        up, down = np.full(size, _STEP), np.full(size, _BACK)
        up[0] = down[0] = 1
        _POWERS[1] = np.cumprod(up), np.cumprod(down)
    return _POWERS[1]


def words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = ALNUM) -> Words:
    """Words of lower-cased text; ``kind`` says which bytes belong to words."""
    low = LOWER[data]
    inside = np.zeros(len(low) + 2, bool)
    inside[1:-1] = kind[low]
    edge = inside[1:] != inside[:-1]
    # A word also ends where its document ends.
    cut = offsets[1:-1]
    cut = cut[(cut > 0) & (cut < len(low))]
    cut = np.unique(cut[inside[cut] & inside[cut + 1]])
    marks = np.flatnonzero(edge)
    starts, ends = marks[0::2], marks[1::2]
    if len(cut):
        starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
    up, down = _powers(len(low) + 1)
    total = np.zeros(len(low) + 1, U64)
    np.cumsum(_OF_BYTE[low] * up[: len(low)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(U64))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, one for each start that has so many words after it."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, U64)
    out = np.full(n, U64(size))
    for i in range(size):
        out = (out ^ hashes[i : i + n]) * _STEP
        out ^= out >> U64(29)
    return mix(out)


def within(bounds: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of the first n starts of ``size`` words stay inside one document; bounds as in Words."""
    ok = np.ones(n + size, bool)
    for back in range(1, size):
        at = bounds[1:] - back
        ok[at[(at >= bounds[:-1]) & (at < n)]] = False
    return ok[:n]


def lists(flat: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from flat values and the number that each row has."""
    ends = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=ends[1:])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, kind))
