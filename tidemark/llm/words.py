"""Hashes of words and of word windows, for many documents at once.

A word is a longest run of bytes other than space and ``\\x09`` to ``\\x0d``.  Words are hashed straight from
the text column's buffer with a polynomial prefix sum modulo 2**64, so no Python object is made per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD = "[^\\x20\\x09-\\x0D]+"

_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
# Bytes hashed together; arrays of a few times eight bytes each stay in the CPU's cache.
_PIECE = 1 << 18
# Text bytes that one call of a map function works on.
BLOCK_BYTES = 1 << 22


class Words(NamedTuple):
    """Word hashes of all documents in order, and where each document's words begin in them."""

    hashes: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(_BASE)
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = [_powers(_BASE, _PIECE), _powers(_INVERSE, _PIECE)]


def _hash_piece(data: np.ndarray, starts: np.ndarray, fold: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first bytes of the words in ``data``; a word also ends where a document starts."""
    inside = _IS_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[starts] = inside[starts]
    begin = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    end = np.flatnonzero(last)
    n = len(data)
    up, down = _POWERS if n <= _PIECE else (_powers(_BASE, n), _powers(_INVERSE, n))
    sums = np.cumsum((_FOLDED if fold else _BYTES)[data] * up[:n])
    before = sums[begin - 1]
    before[begin == 0] = 0
    return mix((sums[end] - before) * down[begin]), begin


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each text's bounds in them (null: empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def _cut(data: np.ndarray, bounds: np.ndarray, at: int) -> int:
    """Where the piece that begins at ``at`` ends: never inside a word of one document."""
    end = at + _PIECE
    if end >= len(data):
        return len(data)
    gaps = np.flatnonzero(~_IS_WORD[data[at:end]])
    last = max(int(bounds[np.searchsorted(bounds, end, "right") - 1]), at + int(gaps[-1]) + 1 if len(gaps) else at)
    if last > at:
        return last
    document = int(bounds[np.searchsorted(bounds, end)])
    while end < document:  # one long word
        gaps = np.flatnonzero(~_IS_WORD[data[end:min(end + _PIECE, document)]])
        if len(gaps):
            return end + int(gaps[0])
        end += _PIECE
    return document


def words(texts: pa.Array, fold: bool = False) -> Words:
    """Hash every word of ``texts``; ``fold`` takes A to Z as a to z."""
    data, bounds = buffer_of(texts)
    hashes, begins, at = [], [], 0
    while at < len(data):
        end = _cut(data, bounds, at)
        inner = bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, end)]
        h, b = _hash_piece(data[at:end], inner - at, fold)
        hashes.append(h)
        begins.append(b + at)
        at = end
    if not hashes:
        return Words(np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(begins), bounds))


def windows(found: Words, size: int) -> Words:
    """Hashes of all runs of ``size`` consecutive words of one document, in order of their first word."""
    counts = np.diff(found.offsets)
    kept = np.maximum(counts - size + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(kept)])
    n = len(found.hashes) - size + 1
    if n <= 0 or not offsets[-1]:
        return Words(np.zeros(0, np.uint64), np.zeros(len(found.offsets), np.int64))
    total = found.hashes[:n].copy()
    for i in range(1, size):
        total *= _STEP
        total += found.hashes[i:n + i]
    starts = np.repeat(found.offsets[:-1] - offsets[:-1], kept) + np.arange(offsets[-1])
    return Words(mix(total[starts]), offsets)


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
           most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of one hold at most ``most`` bytes, or are one document."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = buffer_of(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = max(int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1, at + 1)
            yield batch.slice(at, end - at)
            at = end


def frugal(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``work``, a map over record batches, after which its worker gives back the memory that it holds in reserve.

    Spark keeps workers for later tasks, and several may wait beside those at work.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
        if trim:
            trim(0)

    return run
