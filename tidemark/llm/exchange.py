"""Move packed numpy columns through a Spark shuffle.

One row stands for all values that a task sends to one partition, so a hundred million small values cross the
shuffle as a few thousand binary rows.  Spark still partitions, moves and retries the work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.words import Words, frugal


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed differences: small when they ascend."""
    return zstandard.ZstdCompressor(level=1).compress(np.diff(values.astype(np.int64), prepend=0).tobytes())


def unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.int64))


def split(part: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts by ``part`` and keeps ties in place, and the bounds of each part in it."""
    order = np.argsort(part.astype(np.uint16) if parts <= 1 << 16 else part, kind="stable")
    return order, np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])


ROUTED = "part int, docs binary, counts binary, places binary, hashes binary"
ROUTED_SCHEMA = pa.schema([("part", pa.int32())] + [(c, pa.binary()) for c in ("docs", "counts", "places", "hashes")])


def route(found: Words, places: np.ndarray, docs: np.ndarray, parts: int, bits: int) -> pa.RecordBatch:
    """Packed hashes by hash range, each with its document and its place there.

    ``bits`` of each hash are sent; the range that it is sent to holds a few more.
    """
    owner = np.repeat(np.arange(len(docs)), np.diff(found.offsets))
    part = ((found.hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    order, bounds = split(part, parts)
    rows = []
    for p in np.flatnonzero(np.diff(bounds)):
        at = order[bounds[p]:bounds[p + 1]]
        counts = np.bincount(owner[at], minlength=len(docs))
        own = np.flatnonzero(counts)
        rows.append({"part": int(p), "docs": pack(docs[own]), "counts": pack(counts[own]), "places": pack(places[at]),
                     "hashes": found.hashes[at].astype(f"u{bits // 8}").tobytes()})
    return pa.RecordBatch.from_pylist(rows, schema=ROUTED_SCHEMA)


def received(rows: list[dict], bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, documents and places of all rows sent to one range; empties ``rows``, to hold no value twice."""
    kind = np.dtype(f"u{bits // 8}")
    end = sum(len(r["hashes"]) for r in rows) // kind.itemsize
    hashes, docs, places = np.empty(end, kind), np.empty(end, np.int64), np.empty(end, np.int64)
    while rows:
        row = rows.pop()
        begin = end - len(row["hashes"]) // kind.itemsize
        hashes[begin:end] = np.frombuffer(row["hashes"], kind)
        docs[begin:end] = np.repeat(unpack(row["docs"]), unpack(row["counts"]))
        places[begin:end] = unpack(row["places"])
        end = begin
    return hashes, docs, places


def exchange(rows: DataFrame, parts: int, work: Callable[[list[dict]], Iterator[pa.RecordBatch]],
             schema: str) -> DataFrame:
    """Send each row to partition ``part`` and call ``work`` once with all rows of a partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [row for batch in batches for row in batch.to_pylist()]
        if got:
            yield from work(got)

    return rows.repartitionById(parts, F.col("part")).mapInArrow(frugal(run), schema)
