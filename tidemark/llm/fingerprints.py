"""Fingerprints from prefix polynomial hashes.

The prefix hashes of a text answer whether any two spans are equal, in constant time, and find the longest common
extension of two places by binary search.  A fingerprint keeps the hash of the whole text, those of evenly spaced
prefixes and suffixes, and a sample of short spans.  Spans lie between *cuts*: places chosen by the few characters after
them, so that an equal passage is cut alike wherever it lies.  The sample holds the spans with the smallest hashes, so two
texts sample the same ones.  Two fingerprints alone tell how much of their texts' beginnings and ends is equal, and which
part of their spans both texts hold.  Both are as exact for a long text as for a short one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.tables import shuffle_partitions

PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 1_812_433_253)
# A fingerprint holds from this many prefixes to twice as many, if the text is that long.
MARKS = 16
# A cut is chosen by the hash of WINDOW characters, the smallest of the 2**REACH places before and after it, so that spans
# are longer than that.  A fingerprint samples this many different spans.
WINDOW, REACH, SAMPLE = 8, 4, 256
# Powers for texts of up to this many characters are kept; results are passed on once their texts hold as many.
_KEPT = 1 << 20


class _Powers:
    """Powers of a base and of its inverse modulo the prime, extended as longer texts come."""

    def __init__(self, base: int):
        self.bases = base, pow(base, -1, PRIME)
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def upto(self, n: int) -> list[np.ndarray]:
        tables = self.tables
        while len(tables[0]) <= n:
            size = len(tables[0])
            tables = [np.concatenate([t, t * np.uint64(pow(b, size, PRIME)) % np.uint64(PRIME)])
                      for t, b in zip(tables, self.bases, strict=True)]
            if size < _KEPT:
                self.tables = tables
        return tables


_POWERS = [_Powers(b) for b in BASES]


class PrefixHashes:
    """Hashes of all prefixes of a text, in code points."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self.n = len(codes)
        self.sums, self.inverse = [], []
        for powers in _POWERS:
            up, down = powers.upto(self.n)
            terms = codes * up[:self.n]
            terms = (terms & np.uint64(PRIME)) + (terms >> np.uint64(31))
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)]))
            self.inverse.append(down)

    def spans(self, begin: np.ndarray | int, end: np.ndarray | int) -> np.ndarray:
        """Hashes of the spans from ``begin`` to before ``end``; equal spans have equal hashes wherever they lie."""
        begin, p = np.asarray(begin), np.uint64(PRIME)
        a, b = ((s[end] - s[begin]) % p * d[begin] % p for s, d in zip(self.sums, self.inverse, strict=True))
        return a << np.uint64(31) | b

    def common(self, i: int, other: PrefixHashes, j: int) -> int:
        """Length of the longest common extension of place ``i`` here and place ``j`` in ``other``."""
        low, high = 0, min(self.n - i, other.n - j)
        while low < high:
            half = (low + high + 1) // 2
            if self.spans(i, i + half) == other.spans(j, j + half):
                low = half
            else:
                high = half - 1
        return low

    def cuts(self) -> np.ndarray:
        """Places that the characters after them choose."""
        p, sums, places = np.uint64(PRIME), self.sums[0], max(self.n - WINDOW + 1, 0)
        keys = ((sums[WINDOW:] - sums[:places]) % p * self.inverse[0][:places] % p).astype(np.uint32)
        around = np.pad(keys, 1 << REACH, constant_values=PRIME)
        for step in range(REACH):
            around = np.minimum(around[:-1 << step], around[1 << step:])
        # Of equal keys, as in a ruled line, only the first is chosen.
        return np.flatnonzero((keys < around[:places]) & (keys <= around[(1 << REACH) + 1:][:places]) & (np.arange(places) > 0))

    def sample(self) -> np.ndarray:
        """Rows of a span's hash and the characters that it holds in all its places, for the smallest hashes."""
        at = np.concatenate([[0], self.cuts(), [self.n]])
        hashes, which = np.unique(self.spans(at[:-1], at[1:]) & np.uint64(0xFFFFFFFF), return_inverse=True)
        held = np.bincount(which, np.diff(at), len(hashes))
        return np.stack([hashes[:SAMPLE], np.minimum(held[:SAMPLE], 0xFFFFFFFF)], axis=1).astype(">u4")


def fingerprint(text: str | None) -> str:
    """Length, whole hash, marks and sampled spans in hexadecimal digits: equal texts have equal ones (null as empty)."""
    hashes = PrefixHashes(text or "")
    n, step = hashes.n, 1
    while n // step >= 2 * MARKS:
        step *= 2
    at = np.arange(step, n + 1, step)
    marks = np.concatenate([hashes.spans(np.zeros_like(at), at), hashes.spans(n - at, np.full_like(at, n))])
    short = (marks & np.uint64(0xFFFFFFFF)).astype(">u4").tobytes().hex()
    return f"{n:x}-{int(hashes.spans(0, n)):016x}-{short}-{hashes.sample().tobytes().hex()}"


def _parts(mark: str) -> tuple[int, int, str, dict[int, int]]:
    n, _, marks, spans = mark.split("-")
    n, step = int(n, 16), 1
    while n // step >= 2 * MARKS:
        step *= 2
    return n, step, marks, dict(np.frombuffer(bytes.fromhex(spans), ">u4").reshape(-1, 2).tolist())


def likeness(a: str, b: str) -> float:
    """Share of the longer text, 0 to 1, that both texts hold, from two fingerprints; only equal texts reach 1.

    It is what equal spans hold, wherever they lie and each as often as both texts have it, or the common beginning and
    end, if that is more.
    """
    if a == b:
        return 1.0
    (n, s, x, own), (m, t, y, other) = _parts(a), _parts(b)
    # Beyond the largest hash of a full sample, a span may be missing from it.
    limit = min(max(spans) if len(spans) == SAMPLE else 1 << 32 for spans in (own, other))
    shared = sum(min(size, other.get(span, 0)) for span, size in own.items() if span <= limit)
    of = [sum(size for span, size in spans.items() if span <= limit) for spans in (own, other)]
    step, ends = max(s, t), []
    for half in (0, 1):
        halves = [v[half * len(v) // 2:(half + 1) * len(v) // 2] for v in (x, y)]
        mark = [lambda k, v=v, by=by: v[8 * (k * step // by - 1):8 * (k * step // by)] for v, by in zip(halves, (s, t), strict=True)]
        low, high = 0, min(n, m) // step
        while low < high:
            mid = (low + high + 1) // 2
            low, high = (mid, high) if mark[0](mid) == mark[1](mid) else (low, mid - 1)
        ends.append(low * step)
    longest = max(n, m)
    part = max(shared / max(*of, 1), min(sum(ends), n, m) / longest)
    return min(part, (longest - 1) / longest)


def with_next(docs: DataFrame, work, schema: str) -> DataFrame:
    """Run ``work(doc_id, text, next text)`` over all documents in ascending ``doc_id`` order; the last one's next is
    the first.  ``work`` returns a tuple for ``schema``.

    Documents are dealt into ranges that begin at existing ids, and the first document of a range is also sent to the
    range before it, so no task needs more than its own range.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = shuffle_partitions(spark)
    bounds = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(parts)], 10_000), F.min("doc_id")).first()
    starts = np.array(sorted({*(bounds[0] or []), *([bounds[1]] if bounds[1] is not None else [])}), np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            part = np.searchsorted(starts, ids, "right") - 1
            also = np.flatnonzero(starts[part] == ids) if len(ids) else np.zeros(0, int)
            for rows, to, beyond in ((np.arange(len(ids)), part, False), (also, (part[also] - 1) % max(len(starts), 1), True)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(to, pa.int32()), pa.array(np.full(len(rows), beyond)), *batch.take(pa.array(rows)).columns],
                    ["part", "beyond", "doc_id", "text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, names, out, size = None, [x.split()[0] for x in schema.split(", ")], [], 0
        for batch in batches:
            for doc, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                now = doc.as_py(), text.as_py()
                if last:
                    out.append(work(*last, now[1]))
                last, size = now, size + len(now[1] or "")
                if len(out) == 1000 or size > _KEPT:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in out])
                    out, size = [], 0
        if out:
            yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in out])

    return (docs.mapInArrow(deal, "part int, beyond boolean, doc_id long, text string")
            .repartitionById(max(len(starts), 1), F.col("part")).sortWithinPartitions("beyond", "doc_id")
            .select("doc_id", "text").mapInArrow(run, schema))


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, and the same document with its second half overwritten by the next one.

    ``docs`` has ``doc_id`` (whole number, unique) and ``text`` (null: empty).  The last ``floor(n / 2)`` code points
    are replaced by the first as many, or all, of the next document.  Returns ``doc_id, n_chars, edited_text,
    fingerprint, edited_fingerprint, near_edited, near_next``.  A single document is its own next one; an empty table
    gives an empty result.
    """
    def work(doc_id: int, text: str | None, after: str | None) -> tuple:
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        own, changed = fingerprint(text), fingerprint(edited)
        return doc_id, len(text), edited, own, changed, likeness(own, changed), likeness(own, fingerprint(after))

    return with_next(docs, work, "doc_id long, n_chars long, edited_text string, fingerprint string, "
                                 "edited_fingerprint string, near_edited double, near_next double")
