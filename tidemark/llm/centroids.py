"""Exact centroid clustering of whole-number vectors that rarely compares a vector with all centroids.

A vector keeps the gap between a lower bound of its distance to any other centroid and an upper bound of the distance
to its own.  When centroids move, the gaps of a cluster shrink by at most its centroid's drift plus the largest drift of
the others.  So a cluster adds drifts up in one number and orders its vectors' gaps, offset by that number at the time
of entry, in a heap: vectors whose gap has expired lie on top.  Only those are popped, compared with all centroids and
pushed again; nothing else is touched.

Vectors lie in blocks with their heaps.  Each round is one pass over the blocks; what crosses to the driver are the
centroids and, for each, the sums and counts by which it changes.  Blocks are written to the shared folder each round,
so a lost executor costs only its own blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.tables import stored

# A squared distance of larger components need not fit into 64 bits.
LARGEST = 1 << 27
# Part of the distances by which a gap may be off through rounding.
_SLACK = 1e-9
BLOCK = "ids binary, vectors binary, heaps array<binary>, clusters binary, moved array<struct<cluster int, n long, total array<long>>>"
_GAP = np.dtype([("key", "<f8"), ("at", "<i4")])


def whole_vectors(rows: DataFrame, size: int, scale: float) -> DataFrame:
    """``vec_id, vector``: components as ``floor(scale * x)``.

    Left out are rows without an id and vectors that are null, of another size, or hold a component that is null, not finite or beyond 2**27
    once scaled.
    """
    scaled = F.transform("embedding", lambda x: F.lit(scale) * x.cast("double"))
    fits = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return rows.filter(F.col("vec_id").isNotNull() & (F.size("embedding") == size) & fits).select(
        "vec_id", F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest digests, in that order; fewer if there are fewer vectors."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.select(digest.alias("digest"), "vector").orderBy("digest", "vector").limit(k).collect()
    return np.array([r.vector for r in chosen], np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances to all centroids, and the nearest one (of equally near ones the first)."""
    found = np.stack([np.square(vectors - c).sum(1) for c in centroids], 1)
    return found, found.argmin(1)


class Block:
    """Some vectors, their clusters, and a heap of gaps for each cluster."""

    def __init__(self, row: dict, k: int):
        self.ids, self.packed = row["ids"], row["vectors"]
        n = len(self.ids) // 8
        self.vectors = np.frombuffer(self.packed, "<i4").reshape(n, -1)
        if row["heaps"]:
            self.clusters = np.frombuffer(row["clusters"], "<i4").copy()
            self.heaps = [np.frombuffer(h, _GAP).tolist() for h in row["heaps"]]
        else:  # every gap has expired
            self.clusters = np.full(n, -1, np.int32)
            self.heaps = [[(-np.inf, i) for i in range(n)]] + [[] for _ in range(k - 1)]

    def expired(self, drifted: np.ndarray) -> list[int]:
        """Pop the vectors whose gap no longer covers what their cluster has drifted."""
        popped = []
        for heap, by in zip(self.heaps, drifted):
            while heap and heap[0][0] <= by:
                popped.append(heappop(heap)[1])
        return popped

    def assign(self, centroids: np.ndarray, drifted: np.ndarray) -> dict[int, list]:
        """Rescan expired vectors; return by how much each cluster's count and sum change."""
        at = np.array(self.expired(drifted), np.int64)
        change = {}
        if not len(at):
            return change
        squares, to = nearest(self.vectors[at].astype(np.int64), centroids)
        far = np.sqrt(np.partition(squares, 1, 1)[:, :2]) if len(centroids) > 1 else np.tile([0, np.inf], (len(at), 1))
        gaps = far[:, 1] - far[:, 0] - _SLACK * (1 + far[:, 0] + np.where(np.isinf(far[:, 1]), 0, far[:, 1]))
        for i, cluster, key in zip(at.tolist(), to.tolist(), (gaps + drifted[to]).tolist()):
            heappush(self.heaps[cluster], (key, i))
        before, self.clusters[at] = self.clusters[at], to
        changed = before != to
        for sign, side in ((-1, before), (1, to)):
            for cluster in np.unique(side[changed & (side >= 0)]).tolist():
                moved = at[changed & (side == cluster)]
                n, total = change.get(cluster, (0, 0))
                change[cluster] = n + sign * len(moved), total + sign * self.vectors[moved].sum(0, np.int64)
        return change

    def row(self, change: dict[int, list]) -> dict:
        return {"ids": self.ids, "vectors": self.packed, "clusters": self.clusters.tobytes(),
                "heaps": [np.array(h, _GAP).tobytes() for h in self.heaps],
                "moved": [{"cluster": c, "n": n, "total": t.tolist()} for c, (n, t) in change.items()]}


_SCHEMA = pa.schema([
    ("ids", pa.binary()), ("vectors", pa.binary()), ("heaps", pa.list_(pa.binary())), ("clusters", pa.binary()),
    ("moved", pa.list_(pa.struct([("cluster", pa.int32()), ("n", pa.int64()), ("total", pa.list_(pa.int64()))])))])


def into_blocks(vectors: DataFrame) -> DataFrame:
    """One row for each Arrow batch of ``vec_id, vector``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = np.asarray(batch["vec_id"].cast(pa.int64()), "<i8")
                flat = np.asarray(batch["vector"].flatten(), "<i4")
                yield pa.RecordBatch.from_pylist([{"ids": ids.tobytes(), "vectors": flat.tobytes(), "heaps": [],
                                                   "clusters": b"", "moved": []}], _SCHEMA)

    return vectors.mapInArrow(pack, BLOCK)


def assign(blocks: DataFrame, centroids: np.ndarray, drifted: np.ndarray) -> DataFrame:
    """The blocks after one assignment, each vector in the cluster of its nearest centroid."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = Block(batch.slice(i, 1).to_pylist()[0], len(centroids))
                yield pa.RecordBatch.from_pylist([block.row(block.assign(centroids, drifted))], _SCHEMA)

    return stored(blocks.mapInArrow(run, BLOCK), "clusters")


def changes(blocks: DataFrame) -> list:
    """By how much each cluster's count and sum changed, over all blocks: one row for each cluster."""
    parts = blocks.select(F.explode("moved").alias("m")).select("m.cluster", "m.n", F.posexplode("m.total"))
    sums = parts.groupBy("cluster", "pos").agg(F.sum("n").alias("n"), F.sum(F.col("col").cast("decimal(38, 0)")).alias("total"))
    return sums.groupBy("cluster").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("pos", "total"))).alias("totals")).collect()


def members(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance`` of every vector in the blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, packed, clusters in zip(*(batch[c].to_pylist() for c in ("ids", "vectors", "clusters"))):
                ids, clusters = np.frombuffer(ids, "<i8"), np.frombuffer(clusters, "<i4")
                own = np.frombuffer(packed, "<i4").reshape(len(ids), -1) - centroids[clusters]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(clusters), pa.array(np.square(own).sum(1))],
                                                 ["vec_id", "cluster", "distance"])

    return blocks.select("ids", "vectors", "clusters").mapInArrow(run, "vec_id long, cluster int, distance long")


def cluster(rows: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: float = 64.0,
            seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vec_id, embedding`` rows; return ``vec_id, cluster, distance`` and the centroids.

    A round assigns every vector to its nearest centroid (ties: the smaller number) and moves each centroid to the
    floor of its vectors' mean; one without vectors stays.  A last assignment follows.  All arithmetic is exact.
    Repeated rows count as often as they occur; :func:`whole_vectors` says which rows are left out.  Without any vector
    left the result is empty.
    """
    vectors = whole_vectors(rows, size, scale)
    centroids = first_centroids(vectors, k, seed)
    if not len(centroids):
        return vectors.selectExpr("vec_id", "0 as cluster", "0L as distance").limit(0), centroids
    blocks, drifted = into_blocks(vectors), np.zeros(len(centroids))
    counts, totals = [0] * len(centroids), [[0] * size for _ in centroids]
    for _ in range(rounds):
        blocks = assign(blocks, centroids, drifted)
        for row in changes(blocks):
            counts[row.cluster] += row.n
            totals[row.cluster] = [a + int(b.total) for a, b in zip(totals[row.cluster], row.totals)]
        moved = np.array([[t // n for t in total] if n else old for n, total, old in
                          zip(counts, totals, centroids.tolist())], np.int64)
        drift = np.sqrt(np.square(moved - centroids).sum(1)) * (1 + _SLACK)
        others = [max(np.delete(drift, c), default=0.0) for c in range(len(drift))]
        centroids, drifted = moved, drifted + drift + others
    return members(assign(blocks, centroids, drifted), centroids), centroids
