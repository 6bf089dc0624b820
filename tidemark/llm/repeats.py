"""Remove passages that an earlier document already holds.

Fixed-block anchors: a window of ``2 * b - 1`` words always holds one of the blocks that lie at multiples of ``b``
words.  So the blocks of every document are the index, every rolling run of ``b`` words probes it, and a hit
marks the at most ``b`` windows around it, on both sides, as possible repeats.  Only those windows are then hashed
whole and compared, each with the smallest document that holds it; overlapping repeats join into maximal ones.

Both comparisons are one exchange of packed hashes by hash range.  The texts are shuffled once, by bucket of
document; both later steps read that same exchange.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.exchange import ROUTED, ROUTED_SCHEMA, exchange, pack, received, route, unpack
from tidemark.llm.tables import shuffle_partitions
from tidemark.llm.words import Words, blocks, frugal, windows, words

WINDOW_WORDS = 13
# Documents whose texts meet their marks in one call.
BUCKET_DOCUMENTS = 256

_MARKS = "bucket long, docs binary, counts binary, places binary"


def _marked(repeated, buckets: int, bits: int):
    """A function that finds repeats among the hashes of one range and sends their places to the documents."""
    def work(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        hashes, docs, places = received(rows, bits)
        order = np.argsort(hashes)
        first = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
        hits = order[repeated(docs[order], places[order], first, np.diff(np.append(first, len(order))))]
        del hashes, order
        docs, places = docs[hits], places[hits]
        bucket = _bucket(docs, buckets)
        order = np.lexsort((places, docs, bucket))
        docs, places, bucket = docs[order], places[order], bucket[order]
        edges = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
        out = []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            own, counts = np.unique(docs[a:b], return_counts=True)
            out.append({"bucket": int(bucket[a]), "docs": pack(own), "counts": pack(counts), "places": pack(places[a:b])})
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([("bucket", pa.int64())] + [
                (c, pa.binary()) for c in ("docs", "counts", "places")]))

    return work


def _bucket(docs: np.ndarray, buckets: int) -> np.ndarray:
    """The document's bucket; the same as :func:`_bucket_column`."""
    return ((docs & 0xFFFFFFFF) * 0x1E3779B1 >> 12) % buckets


def _bucket_column(doc_id: str, buckets: int) -> F.Column:
    return F.expr(f"shiftright(({doc_id} & {0xFFFFFFFF}L) * {0x1E3779B1}L, 12) % {buckets}L")


def _marks_of(table: pa.Table) -> dict[int, np.ndarray]:
    """Marked places by document, from all rows of a bucket."""
    if not table.num_rows:
        return {}
    rows = table.to_pylist()
    docs = np.concatenate([np.repeat(unpack(r["docs"]), unpack(r["counts"])) for r in rows])
    places = np.concatenate([unpack(r["places"]) for r in rows])
    order = np.argsort(docs, kind="stable")
    own, first = np.unique(docs[order], return_index=True)
    return dict(zip(own.tolist(), np.split(places[order], first[1:]), strict=True))


def _spread(marks: np.ndarray, before: int, after: int, n: int) -> np.ndarray:
    """Whether each of ``n`` places lies from ``before`` places before a mark to ``after`` places behind it."""
    steps = np.zeros(n + 1, np.int32)
    np.add.at(steps, np.maximum(marks - before, 0), 1)
    np.add.at(steps, np.minimum(marks + after + 1, n), -1)
    return np.cumsum(steps[:n]) > 0


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, carry: Sequence[str] = ()) -> DataFrame:
    """Remove each word that lies in a window of ``window`` words which also starts in a smaller ``doc_id``.

    ``docs`` has ``doc_id`` (whole number, unique) and ``text``; other columns are ignored.  Windows are judged on
    the given texts, not on what is left of them.  Returns ``doc_id, n_words, n_removed, kept_text``: the kept
    words joined by one space.  A null, empty or blank text has no words and an empty kept text; a text shorter
    than the window stays whole; repeats within one document stay.  An empty table gives an empty result.

    With columns to ``carry``, these come along in a struct ``row``, and a text that loses nothing stays as it is.
    """
    spark = docs.sparkSession
    parts = min(shuffle_partitions(spark), 1 << 16)
    own = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")]
    whole_rows = docs.select(*own, *([F.struct(*carry).alias("row")] if carry else []))
    docs = whole_rows.select("doc_id", "text")
    buckets = max(parts, docs.count() // BUCKET_DOCUMENTS)
    size = (window + 1) // 2

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = windows(words(batch.column("text")), size)
            places = np.arange(len(found.hashes)) - np.repeat(found.offsets[:-1], np.diff(found.offsets))
            yield route(found, places, batch.column("doc_id").to_numpy(), parts, 32)

    def hit(doc: np.ndarray, place: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Runs of one hash that hold an indexed block and come from two documents."""
        shared = np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first)
        return np.repeat(shared & np.logical_or.reduceat(place % size == 0, first), counts)

    def later(doc: np.ndarray, place: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return doc > np.repeat(np.minimum.reduceat(doc, first), counts)

    def extend(_: tuple, texts: pa.Table, marks: pa.Table) -> pa.Table:
        """Hash the whole windows around the hits."""
        hits, out = _marks_of(marks), []
        held = pa.array([d in hits for d in texts.column("doc_id").to_pylist()], pa.bool_())
        for batch in blocks(iter(texts.filter(held).combine_chunks().to_batches())) if hits else ():
            ids = batch.column("doc_id").to_numpy()
            found = windows(words(batch.column("text")), window)
            counts = np.diff(found.offsets)
            near = [_spread(hits[d], window - size, 0, n) for d, n in zip(ids.tolist(), counts.tolist(), strict=True)]
            keep = np.concatenate(near)
            places = np.concatenate([np.flatnonzero(x) for x in near])
            offsets = np.concatenate([[0], np.cumsum([int(x.sum()) for x in near])])
            out.append(route(Words(found.hashes[keep], offsets), places, ids, parts, 64))
        return pa.Table.from_batches(out, schema=ROUTED_SCHEMA)

    def cut(_: tuple, texts: pa.Table, marks: pa.Table) -> pa.Table:
        repeats, out = _marks_of(marks), []
        for d, text in zip(texts.column("doc_id").to_pylist(), texts.column("text"), strict=True):
            own = (text.as_py() or "").encode().split()
            kept = own
            if d in repeats:
                kept = list(compress(own, ~_spread(repeats[d], 0, window - 1, len(own))))
            same = carry and len(own) == len(kept)
            out.append((d, len(own), len(own) - len(kept), text.as_py() if same else b" ".join(kept).decode()))
        found = pa.table([pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [()] * 4, (
            pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)],
            ["doc_id", "n_words", "n_removed", "kept_text"])
        return found.append_column("row", texts.column("row")) if carry else found

    texts = whole_rows.withColumn("bucket", _bucket_column("doc_id", buckets)).groupBy("bucket")
    hits = exchange(docs.mapInArrow(frugal(probe), ROUTED), parts, _marked(hit, buckets, 32), _MARKS)
    whole = texts.cogroup(hits.groupBy("bucket")).applyInArrow(extend, ROUTED)
    repeats = exchange(whole, parts, _marked(later, buckets, 64), _MARKS)
    return texts.cogroup(repeats.groupBy("bucket")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string"
        + (f", row {whole_rows.schema['row'].dataType.simpleString()}" if carry else ""))
