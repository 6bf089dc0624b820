"""Link documents whose sets of word shingles are alike, with a token-group matrix.

Documents with equal sets are one node.  A pair of alike sets always shares one of each set's *leading* shingles:
the rarest quarter of it, in an order that is the same for all documents.  Shingles are counted over all documents
first, so a document with a quarter of shingles of its own has no leading one that another document shares.

1. The centre of a shingle's documents is the one that shares the largest part of its own set: among many edited
   copies, the least edited one.  Every document is compared with the centre that it shares most with.  The links
   found partition alike documents into groups, also very large ones, with one comparison for each document.
2. The matrix of leading shingles by group says where in a document's order the first shingle lies that a group
   holds at all.  What comes before it cannot be shared, which bounds the overlap and so the size of a partner.  Of two
   alike sets the smaller one accepts partners of at least its own size at their first common shingle, so two groups
   meet on a shingle only if one of them holds such a place.  Documents of the smaller group then query the larger one.
   A group whose members are all too large by that bound stays closed; the others are opened, and the document is
   compared with their members whose sizes, and counts of shingles in a few parts, allow a link.

Every comparison is exact, on whole sets.  Nothing is sampled or capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.exchange import ROUTED, ROUTED_SCHEMA, exchange, pack, received, route
from tidemark.llm.graph import components
from tidemark.llm.tables import shuffle_partitions, stored
from tidemark.llm.words import Words, blocks, frugal, mix, windows, words

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# Shingles known to be frequent: at most this many, as each holds at least this share of all shingles.
MAX_FREQUENT = 1 << 20
# Parts that a set's shingles are counted in, to bound its overlap with another set without comparing them.
_SPREAD = 128
# Marks places that are known when a set is sent; others follow from the counts over all documents.
_PLACED = 1 << 31
# Shingles that a task counts at once, and different ones whose counts it holds.
_COUNTED, _HELD = 1 << 17, 1 << 19
# Portions in which a task looks for the shingles that several sets have.
_PORTIONS = 8


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, ascending; with fewer words than ``size``, that of all its words."""
    found = words(texts, fold=True)
    lengths = np.diff(found.offsets)
    runs = windows(found, size)
    out = [np.unique(runs.hashes[a:b]) for a, b in zip(runs.offsets[:-1], runs.offsets[1:], strict=True)]
    for n in range(1, size):
        if len(few := np.flatnonzero(lengths == n)):
            runs = windows(found, n)
            for i in few:
                out[i] = mix(runs.hashes[runs.offsets[i]:runs.offsets[i] + 1] + np.uint64(n))
    return out


def _added(values: np.ndarray, times: np.ndarray, held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of different values after those in ``held`` are counted too."""
    every, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
    merged, at = np.unique(np.concatenate([values, every]), return_inverse=True)
    return merged, np.bincount(at, np.concatenate([times, counts]), len(merged)).astype(np.int64)


def _describe(size: int):
    """Per document its set's size and hash; beside them, counts of shingles that a task saw again."""
    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "n_shingles", "node", "shingle", "times")]
                       + [("spread", pa.list_(pa.int32()))])

    def passed_on(values: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        values, times = values[times > 1], times[times > 1]
        none = pa.nulls(len(values), pa.int64())
        return pa.RecordBatch.from_arrays([none, none, none, pa.array(values.view(np.int64)), pa.array(times),
                                           pa.nulls(len(values), schema.field("spread").type)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, values, times = [], np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in blocks(batches, most=1 << 20):
            sets = shingle_sets(batch.column("text"), size)
            nodes = [int(mix(x).sum().view(np.int64)) if len(x) else None for x in sets]
            none = pa.nulls(len(sets), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), pa.array(nodes, pa.int64()),
                 none, none, pa.array([np.bincount(x % np.uint64(_SPREAD), minlength=_SPREAD) for x in sets],
                                      schema.field("spread").type)], schema=schema)
            held += sets
            if sum(map(len, held)) >= _COUNTED:
                values, times = _added(values, times, held)
                held = []
                if len(values) > _HELD:  # most were seen once
                    values, times = values[times > 1], times[times > 1]
                if len(values) > _HELD:
                    yield passed_on(values, times)
                    values, times = values[:0], times[:0]
        yield passed_on(*_added(values, times, held))

    return run


def _lead(n: np.ndarray | F.Column, percent: int) -> np.ndarray | F.Column:
    """Smallest overlap that a set of ``n`` can have with an alike one, a whole number."""
    return (n * percent + 99) // 100 if isinstance(n, int) else F.ceil(n * percent / 100)


def _routed(size: int, percent: int, parts: int, frequent):
    """Send every set's shingles to their hash ranges, so that they are counted over all documents.

    Of the shingles known to be frequent, which come last in the order, only leading ones are sent, each with the
    number of leading ones from its place on.  With the others goes by how many they exceed the leading ones.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times = frequent.value
        for batch in blocks(batches, most=1 << 21):
            sets, nodes, spare, seen = [], [], [], set()
            for x in shingle_sets(batch.column("text"), size):
                node = int(mix(x).sum().view(np.int64))
                if not len(x) or node in seen:
                    continue
                seen.add(node)
                leading, rare = len(x) - _lead(len(x), percent) + 1, len(x)
                if len(known):
                    at = np.minimum(np.searchsorted(known, x), len(known) - 1)
                    held = np.where(known[at] == x, times[at], 0)
                    x, rare = x[np.argsort(held, kind="stable")], int((held == 0).sum())
                sets.append(x[:max(leading, rare)])
                spare.append(np.full(rare, rare - leading))
                spare.append(np.arange(leading - rare, 0, -1) - _PLACED)
                nodes.append(node)
            if sets:
                sizes = [len(x) for x in sets]
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                yield route(Words(np.concatenate(sets), offsets), np.concatenate(spare), np.array(nodes), parts, 32)

    return run


def _several(hashes: np.ndarray, nodes: np.ndarray, spare: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes that several different sets have, their sets, and in one number ``spare`` and how many sets there are."""
    order = np.lexsort((nodes, hashes))
    hashes, nodes, spare = hashes[order], nodes[order], spare[order]
    once = np.ones(len(hashes), bool)
    once[1:] = (hashes[1:] != hashes[:-1]) | (nodes[1:] != nodes[:-1])
    hashes, nodes, spare = hashes[once], nodes[once], spare[once]
    first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    counts = np.diff(np.append(first, len(hashes)))
    holders = np.repeat(counts, counts)
    several = holders > 1
    return hashes[several], nodes[several], (spare[several] << 32) | holders[several]


def _shared(parts: int):
    """Send the shingles that several different sets have back to these sets, with the number of sets."""
    def work(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        part = rows[0]["part"]
        hashes, nodes, spare = received(rows, 32)
        # Sorted in portions, as sorting takes several times the memory of what it sorts.
        portion = (hashes % _PORTIONS).astype(np.uint8)
        found = [_several(hashes[at], nodes[at], spare[at]) for at in (portion == p for p in range(_PORTIONS))]
        hashes, nodes, places = (np.concatenate(x) for x in zip(*found, strict=True))
        found.clear()
        shingles = hashes.astype(np.int64) | (part << 32)
        home = ((nodes.view(np.uint64) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        order = np.lexsort((nodes, home))
        bounds = np.concatenate([[0], np.cumsum(np.bincount(home, minlength=parts))])
        out = []
        for p in np.flatnonzero(np.diff(bounds)):
            at = order[bounds[p]:bounds[p + 1]]
            own, counts = np.unique(nodes[at], return_counts=True)
            out.append({"part": int(p), "docs": pack(own), "counts": pack(counts), "places": pack(places[at]),
                        "hashes": shingles[at].tobytes()})
        yield pa.RecordBatch.from_pylist(out, schema=ROUTED_SCHEMA)

    return work


def _leading(rows: list[dict]) -> Iterator[pa.RecordBatch]:
    """Each set's leading shingles that others have, with the number of leading ones from their place on."""
    shingles, nodes, places = received(rows, 64)
    spare = places >> 32
    placed = spare < -(_PLACED >> 1)
    order = np.lexsort((shingles, -(places & 0xFFFFFFFF), placed, nodes))
    nodes, spare, placed = nodes[order], spare[order], placed[order]
    first = np.flatnonzero(np.diff(nodes, prepend=~nodes[:1]))
    rank = np.arange(len(nodes)) - np.repeat(first, np.diff(np.append(first, len(nodes))))
    tail = np.where(placed, spare + _PLACED, rank + 1 - spare)
    keep = tail > 0
    yield pa.RecordBatch.from_arrays(
        [pa.array(shingles[order][keep].view(np.int64)), pa.array(nodes[keep]), pa.array(tail[keep])],
        ["shingle", "node", "tail"])


def _compared(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of nodes whose whole sets are alike."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array([x.tobytes() for x in shingle_sets(batch.column("text"), size)],
                                                pa.binary())], ["node", "shingles"])

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = stored(pairs, "pairs")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node")
                    .select("node", "doc_id"), "wanted")
    found = stored(docs.join(wanted, "doc_id").select("node", "text")
                   .mapInArrow(frugal(sets), "node long, shingles binary"), "sets")
    return (pairs.join(found.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(found.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(frugal(alike), "a long, b long"))


def link_documents(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group documents that are linked, directly or through others, by alike shingle sets.

    ``docs`` has ``doc_id`` (whole number, unique) and ``text``; other columns are ignored.  Words are lower-cased
    from A to Z.  Two documents link when their sets' intersection is at least ``percent`` percent of their union.
    Returns ``doc_id, n_shingles, component_id``; the last is the smallest ``doc_id`` reached, itself included.
    A null or blank text has an empty set and links with nothing; a text of fewer than ``size`` words is one
    shingle.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    parts = min(shuffle_partitions(spark), 1 << 16)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    seen = stored(docs.mapInArrow(frugal(_describe(size)), "doc_id long, n_shingles long, node long, shingle long, "
                                                           "times long, spread array<int>"), "described")
    described = seen.filter("doc_id is not null").select("doc_id", "n_shingles", "node")
    nodes = stored(seen.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("spread").alias("spread")), "nodes")

    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    often = (seen.filter("shingle is not null").groupBy("shingle").agg(F.sum("times").alias("times"))
             .filter(F.col("times") >= max(4, total / MAX_FREQUENT)).toArrow())
    known, times = (often.column(c).to_numpy() for c in ("shingle", "times"))
    order = np.argsort(known.view(np.uint64))
    frequent = spark.sparkContext.broadcast((known.view(np.uint64)[order], times[order]))

    sent = docs.mapInArrow(frugal(_routed(size, percent, parts, frequent)), ROUTED)
    counted = exchange(sent, parts, _shared(parts), ROUTED)
    shared = stored(exchange(counted, parts, _leading, "shingle long, node long, tail long"), "shared")
    sizes = nodes.select("node", "n")

    # What a pair's overlap must be at least, less what sets of these sizes can share beyond their leading shingles.
    def needed(n: F.Column, m: F.Column) -> F.Column:
        return F.ceil((n + m) * percent / (100 + percent)) - F.greatest(_lead(n, percent), _lead(m, percent)) + 1

    def allowed(n: F.Column, m: F.Column) -> F.Column:
        return F.least(n, m) * 100 >= F.greatest(n, m) * percent

    n, m = F.col("n"), F.col("m")
    part_shared = shared.groupBy("node").agg(F.count("*").alias("held")).join(sizes, "node").select(
        "node", "n", (F.col("held") / n).alias("share"))
    centres = shared.join(part_shared, "node").groupBy("shingle").agg(
        F.max(F.struct("share", "node")).getField("node").alias("centre"))
    star = (shared.join(centres, "shingle").filter("node != centre").groupBy("node", "centre")
            .agg(F.count("*").alias("both")).join(sizes, "node").join(sizes.toDF("centre", "m"), "centre")
            .filter(allowed(n, m) & (F.col("both") >= needed(n, m)))
            .groupBy(F.col("node").alias("a")).agg(F.max_by("centre", F.struct("both", "centre")).alias("b")))
    links = stored(_compared(star, docs, nodes, size, percent), "links")

    group = components(links)
    grouped = sizes.join(group, "node", "left").select("node", "n", F.coalesce("component", "node").alias("grp"))
    members = grouped.groupBy("grp").agg(F.count("*").alias("members"))
    grouped = stored(grouped.join(members, "grp").select("node", "n", F.struct("members", "grp").alias("grp")), "groups")
    # The largest set that can be alike if this is the first shingle in common.
    top = F.floor((_lead(n, percent) - 1 + F.col("tail")) * (100 + percent) / percent) - n
    placed = shared.join(grouped, "node").select("shingle", "node", "n", "grp", top.alias("top"))
    several = placed.groupBy("shingle").agg(F.min("grp").alias("x"), F.max("grp").alias("y")).filter("x != y")
    rows = stored(placed.join(several.select("shingle"), "shingle"), "placed")
    matrix = stored(rows.groupBy("shingle", "grp").agg(
        F.min("n").alias("low"), F.max("top").alias("top"), F.max(F.expr("top >= n")).alias("wide")), "matrix")
    held = matrix.toDF("shingle", "held_grp", "held_low", "held_top", "held_wide")
    met = (matrix.filter("wide").join(held, "shingle")
           .filter("grp != held_grp and (grp < held_grp or not held_wide) and low <= held_top and held_low <= top")
           .select("shingle", F.least("grp", "held_grp").alias("grp"), F.greatest("grp", "held_grp").alias("other"),
                   F.when(F.expr("grp < held_grp"), F.col("held_low")).otherwise(F.col("low")).alias("low"),
                   F.when(F.expr("grp < held_grp"), F.col("held_top")).otherwise(F.col("top")).alias("most")))
    opened = (rows.join(met, ["shingle", "grp"]).filter("low <= top and n <= most")
              .groupBy("node", "n", "other").agg(F.max("top").alias("top")))
    # No two sets share more than their smaller counts in each part.
    common = F.aggregate(F.zip_with("spread", "other_spread", lambda a, b: F.least(a, b)), F.lit(0), lambda a, b: a + b)
    spreads = nodes.select("node", "spread")
    # What a member's own first shared shingle allows.
    reach = rows.groupBy("node").agg(F.max("top").alias("most"))
    members = grouped.join(reach, "node").join(spreads, "node").select(
        F.col("node").alias("b"), F.col("n").alias("m"), F.col("grp").alias("other"), "most", F.col("spread").alias("other_spread"))
    more = (opened.join(spreads, "node").join(members, "other")
            .filter(allowed(n, m) & (m <= F.col("top")) & (n <= F.col("most"))
                    & (common >= F.ceil((n + m) * percent / (100 + percent))))
            .select(F.greatest("node", "b").alias("a"), F.least("node", "b").alias("b")).distinct())
    links = links.union(_compared(more, docs, nodes, size, percent))

    member = nodes.join(components(links), "node", "left").select(
        "node", "doc_id", F.coalesce("component", "node").alias("component"))
    member = stored(member, "members")
    least = member.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = member.join(least, "component").select("node", "component_id")
    return described.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
