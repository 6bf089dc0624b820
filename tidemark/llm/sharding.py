"""Deal documents into shards of near equal bytes by a histogram sort.

The key of a document is a hash of its text, so equal texts share a shard and every shard is a random part of the
corpus.  Splitters between shards are found without sorting: each round counts the exact bytes in candidate key
ranges over all partitions, and narrows only the ranges that hold a wanted splitter.  Then the rows move once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.llm.tables import shuffle_partitions, stored

SHARDS = 8
# A splitter is good enough when it misses its place by this share of a shard.
TOLERANCE = 0.001
_PROBE_BITS = 9


def splitters(sized: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """The smallest key of every shard but the first, from rows of ``key`` (long) and ``size``.

    Rows of one key stay together, so a shard can miss its size by the rows of one key.  Each round returns at most
    ``shards * 2**9`` counts to the driver.
    """
    shift, below, total = 64, {0: 0}, None
    found: dict[int, int] = {}
    while len(found) < shards - 1:
        step = min(_PROBE_BITS, shift)
        bucket = F.shiftright("key", shift - step) if shift > step else F.col("key")
        rows = sized if shift == 64 else sized.filter(F.shiftright("key", shift).isin([int(x) for x in below]))
        counts = rows.groupBy(bucket.alias("at")).agg(
            F.sum("size").alias("n"), F.min("key").alias("a"), F.max("key").alias("b")).orderBy("at").collect()
        total = total or sum(r["n"] for r in counts)
        if not total:
            return []
        wide, next_below, last, reached = shift - step, {}, None, 0
        for r in counts:
            above = 0 if shift == 64 else r["at"] >> step
            reached = below[above] if above != last else reached
            last = above
            for i in range(1, shards):
                want = total * i / shards
                if i not in found and reached < want <= reached + r["n"]:
                    if r["n"] <= tolerance * total / shards or r["a"] == r["b"]:
                        found[i] = r["a"] if want - reached <= reached + r["n"] - want else r["b"] + 1
                    else:
                        next_below[r["at"]] = reached
            reached += r["n"]
        shift, below = wide, next_below
    return [found[i] for i in sorted(found)]


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``size, text_crc32, shard, slot`` to ``docs``, which has ``doc_id`` (unique) and ``text``.

    ``size`` is the text's UTF-8 bytes plus one (null: 1); ``slot`` numbers a shard's rows from 0 without gaps.
    Columns of these names are replaced, others stay.  Equal texts, also all null and empty ones, share a shard; a
    text whose copies outweigh a whole shard makes that shard larger.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Other columns travel as one, so that no name of theirs clashes.
    kept = [c for c in docs.columns if c not in ("size", "text_crc32", "shard", "slot")]
    keyed = docs.select("doc_id", F.struct(*kept).alias("row"), (F.octet_length(text).cast("long") + 1).alias("size"),
                        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("_key"))
    sized = stored(keyed.select("doc_id", "size", F.col("_key").alias("key")), "sized")
    bounds = splitters(sized, shards)
    bins = max(1, 4 * shuffle_partitions(spark) // shards)

    def placed(df: DataFrame, key: str) -> DataFrame:
        above = [F.when(F.col(key) >= F.lit(b), 1).otherwise(0) for b in bounds]
        return df.withColumns({"shard": sum(above, F.lit(0)).cast("int"),
                               "_bin": F.pmod(F.xxhash64("doc_id"), F.lit(bins))})

    before = Window.partitionBy("shard").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed(sized, "key").groupBy("shard", "_bin").agg(F.count("*").alias("n"))
               .select("shard", "_bin", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_offset")))
    rank = F.row_number().over(Window.partitionBy("shard", "_bin").orderBy("doc_id"))
    return (placed(keyed, "_key").withColumn("_rank", rank).join(offsets, ["shard", "_bin"])
            .withColumn("slot", F.col("_offset") + F.col("_rank") - 1)
            .select(*[F.col("row")[c].alias(c) for c in kept], "size", "text_crc32", "shard", "slot"))
