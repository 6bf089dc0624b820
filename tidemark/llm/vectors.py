"""Find near-duplicate embeddings exactly, by tiles compared along principal components.

Only vectors with equal labels are compared.  Their directions are turned to the principal components of all
vectors, so the leading dimensions hold most of every product.  Two tiles are multiplied a few dimensions at a time;
what the remaining dimensions can still add is bounded by the norms of the suffixes, and pairs that can no longer
reach the threshold are given up.  Pairs that stay are decided by their cosine in double precision.

Equal vectors are compared once.  A tile pair returns counts and a forest of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.graph import components
from tidemark.llm.tables import stored

THRESHOLD = 0.93
TILE_ROWS = 1024
_STEP = 16
# Slack of the bound for rounding; the decision itself has none.
_SLACK = 1e-9


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Orthogonal axes by number of dimensions, those of most variance first, over all rows of ``dims, vector``."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for d in np.unique(dims).tolist():
                x = _matrix(batch.column("vector").filter(pa.array(dims == d)))
                x /= np.linalg.norm(x / np.abs(x).max(1, keepdims=True), axis=1, keepdims=True) * np.abs(x).max(1, keepdims=True)
                sums[d] = sums.get(d, 0) + x.T @ x
        yield pa.RecordBatch.from_pylist([{"dims": d, "products": s.tobytes()} for d, s in sums.items()],
                                         schema=pa.schema([("dims", pa.int32()), ("products", pa.binary())]))

    def add(key: tuple, table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer()) for x in table.column("products"))
        return pa.table({"dims": pa.array([key[0].as_py()], pa.int32()), "products": pa.array([total.tobytes()], pa.binary())})

    schema = "dims int, products binary"
    rows = vectors.select("dims", "vector").mapInArrow(products, schema).groupBy("dims").applyInArrow(add, schema)
    return {r["dims"]: np.linalg.eigh(np.frombuffer(r["products"]).reshape(r["dims"], -1))[1][:, ::-1]
            for r in rows.collect()}


def near_pairs(x: np.ndarray, y: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of rows of ``x`` and ``y`` whose cosine is at least ``threshold``."""
    (x, y), turned = [v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, y)], []
    for v in (x, y):
        t = v @ axes
        turned.append((t, np.sqrt(np.maximum(np.cumsum(t[:, ::-1] ** 2, axis=1)[:, ::-1], 0))))
    (a, rest_a), (b, rest_b) = turned
    n, at = a.shape[1], min(_STEP, a.shape[1])
    product = a[:, :at] @ b[:, :at].T
    if at < n:
        i, j = np.nonzero(product + np.outer(rest_a[:, at], rest_b[:, at]) >= threshold - _SLACK)
    else:
        i, j = np.nonzero(product >= threshold - _SLACK)
    product = product[i, j]
    while at < n and len(i):
        to = min(at + _STEP, n)
        for k in range(0, len(i), 1 << 16):
            part = slice(k, k + (1 << 16))
            product[part] += np.einsum("ij,ij->i", a[i[part], at:to], b[j[part], at:to])
        beyond = rest_a[i, to] * rest_b[j, to] if to < n else 0.0
        keep = product + beyond >= threshold - _SLACK
        i, j, product, at = i[keep], j[keep], product[keep], to
    exact = np.concatenate([np.einsum("ij,ij->i", x[i[k:k + (1 << 16)]], y[j[k:k + (1 << 16)]])
                            for k in range(0, len(i), 1 << 16)] or [np.zeros(0)])
    return i[exact >= threshold], j[exact >= threshold]


def forest(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that it is joined with through the pairs ``i, j``."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[i], root[j])
        if (root[i] == least).all() and (root[j] == least).all():
            return root
        for side in (i, j):
            np.minimum.at(root, root[side], least)
            np.minimum.at(root, side, least)
        root = root[root]


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Link vectors of equal label with a cosine of at least ``threshold``.

    ``vectors`` has ``vec_id`` (whole number), ``embedding`` (array) and ``label``; other columns are ignored.
    Returns one row for each of its rows, also repeated ones: ``vec_id, n_links, component_id, kept``.  Vectors that are null, empty or zero, that
    hold null or a component that isn't finite, or whose label is null link with nothing, and so do vectors of
    different lengths.  An empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                          F.col("embedding").cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.expr("label is not null and size(vector) > 0") & F.forall("vector", finite)
                        & F.exists("vector", lambda x: x != 0), F.lit(False))
    hashed = rows.filter(usable).withColumn("same", F.xxhash64("vector"))
    nodes = stored(hashed.groupBy("label", "same", "vector").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")).withColumn("dims", F.size("vector")), "nodes")
    axes = vectors.sparkSession.sparkContext.broadcast(principal_axes(nodes))

    counts = nodes.groupBy("label", "dims").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles"))
    tiled = nodes.join(counts, ["label", "dims"]).withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))

    def tile(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table({
            "label": table.column("label")[:1], "dims": table.column("dims")[:1], "tiles": table.column("tiles")[:1],
            "tile": table.column("tile")[:1],
            **{c: pa.array([table.column(c).to_numpy().tobytes()], pa.binary()) for c in ("node", "copies")},
            "vectors": pa.array([_matrix(table.column("vector").combine_chunks()).tobytes()], pa.binary())})

    label = vectors.schema["label"].dataType.simpleString()
    tiles = stored(tiled.groupBy("label", "dims", "tile").applyInArrow(
        tile, f"label {label}, dims int, tiles int, tile int, node binary, copies binary, vectors binary"), "tiles")

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        own = sorted(table.to_pylist(), key=lambda r: r["tile"])
        sides = [(np.frombuffer(r["node"], np.int64), np.frombuffer(r["copies"], np.int64),
                  np.frombuffer(r["vectors"]).reshape(-1, r["dims"])) for r in own]
        (a, m, x), (b, k, y) = sides[0], sides[-1]
        i, j = near_pairs(x, y, axes.value[own[0]["dims"]], threshold)
        if len(own) == 1:
            i, j = i[i != j], j[i != j]
            found = np.bincount(i, k[j], len(a)).astype(np.int64)
            ids = a
        else:
            found = np.concatenate([np.bincount(i, k[j], len(a)), np.bincount(j, m[i], len(b))]).astype(np.int64)
            ids, j = np.concatenate([a, b]), j + len(a)
        linked = found > 0
        return pa.table({"node": ids[linked], "found": found[linked], "root": ids[forest(len(ids), i, j)][linked]})

    pairs = tiles.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).withColumns(
        {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}).drop("other")
    links = stored(pairs.groupBy("label", "dims", "low", "high").applyInArrow(
        compare, "node long, found long, root long"), "links")
    joined = components(links.select("node", "root"))
    found = (nodes.select("label", "same", "vector", "node", "copies")
             .join(links.groupBy("node").agg(F.sum("found").alias("found")), "node", "left")
             .join(joined, "node", "left")
             .select("label", "same", "vector", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    named = hashed.join(found, ["label", "same", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.filter(~usable).select("vec_id", F.lit(0), "vec_id")
    return named.union(alone).select("vec_id", F.col("n_links").cast("long").alias("n_links"), "component_id",
                                     (F.col("component_id") == F.col("vec_id")).alias("kept"))
