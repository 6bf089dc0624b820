"""Mix sources to target weights, with DataFrame operations only.

Each source's documents are laid end to end and cut into blocks of ``block_words`` words.  The mix is a sequence of
slots, dealt to output shards.  Which source fills a slot comes from one pseudorandom permutation of all slots, so
the counts of sources in a shard are a multinomial draw, given that every source meets its total exactly.  The k-th
slot of a source takes the k-th block of that source's own pseudorandom permutation, a new one for every pass over
the source.  Blocks join their documents by source and block number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.llm.tables import shuffle_partitions, stored
from tidemark.llm.words import WORD

BLOCK_WORDS = 128
OUTPUT_SHARDS = 64
# A source is taken at most this many times over.
MOST_PASSES = 3
_ROUNDS = 12
_CHUNK = 10_000


def targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to ``source, source_size``: words that the mix takes of each source.

    Sources in order of code points, null last, weigh 1, 2, 3, repeating, and share the words of all.  A target stops
    at three times its source's words; what is over goes to the others by weight until no target is above that.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sources.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1).withColumn(
        "most", F.col("source_size") * MOST_PASSES)
    # Sources that fill up first come first; each sees what is left for it and those after it.
    w = Window.orderBy(F.col("most") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    every = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = (F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(
        w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    rate = left / F.sum("weight").over(w.rowsBetween(0, Window.unboundedFollowing))
    rated = ranked.withColumns({"rate": rate, "place": F.row_number().over(w)}).withColumn(
        "full", F.col("most") <= F.col("rate") * F.col("weight"))
    common = F.min_by("rate", F.when(~F.col("full"), F.col("place"))).over(
        Window.partitionBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rated.select("source", "source_size", F.when(F.col("full"), F.col("most").cast("double")).otherwise(
        common * F.col("weight")).alias("target"))


def permuted(index: str, n: str, *seed: Column) -> Column:
    """Where a pseudorandom permutation of 0 to ``n - 1`` takes ``index``.

    A swap-or-not shuffle: each round pairs every place with another one and a hash of the pair says whether they
    swap.  It works for any ``n`` and needs no table.
    """
    def swap(place: Column, turn: Column) -> Column:
        pair = F.pmod(F.pmod(F.xxhash64(*seed, turn), F.col(n)) - place, F.col(n))
        return F.when(F.xxhash64(*seed, -turn, F.greatest(pair, place)) % 2 == 0, pair).otherwise(place)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), F.col(index).cast("long"), swap)


def mix(docs: DataFrame, block_words: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and targets, and the mix itself.

    ``docs`` has ``doc_id`` (unique), ``text`` and ``source``; other columns are ignored.  The first table is
    ``doc_id, source, size, source_size, target``, one row per document.  The second is ``shard, slot, pass, doc_id,
    first_word, words``: the part of a document (from ``first_word`` on, 0 is its first) that a slot takes.  A null or
    blank text has size 0 and is never taken; null is a source of its own; an empty table gives empty tables.
    """
    spark = docs.sparkSession
    sized = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                               .cast("long").alias("size")), "sized")
    aims = stored(targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    same = sized.alias("d").join(aims.alias("a"), F.expr("d.source <=> a.source"))
    rows = same.select("doc_id", "d.source", "size", "source_size", "target")

    # Where each document begins in its source: by hashed bucket first, so no task orders a whole source.
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(4 * shuffle_partitions(spark)))
    before = (Window.unboundedPreceding, -1)
    laid = sized.filter("size > 0").withColumn("bucket", bucket)
    bases = laid.groupBy("source", "bucket").agg(F.sum("size").alias("n")).select(
        F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), F.coalesce(F.sum("n").over(
            Window.partitionBy("source").orderBy("bucket").rowsBetween(*before)), F.lit(0)).alias("base"))
    within = F.coalesce(F.sum("size").over(
        Window.partitionBy("source", "bucket").orderBy("doc_id").rowsBetween(*before)), F.lit(0))
    laid = (laid.withColumn("within", within)
            .join(bases, F.expr("bucket = _bucket and source <=> _source"))
            .select("source", "doc_id", "size", (F.col("base") + F.col("within")).alias("start")))
    first = F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0))
    pieces = laid.withColumn("block", F.explode(F.expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"))).select(
        F.xxhash64("source").alias("origin"), F.coalesce("source", F.lit("")).alias("name"), "block", "doc_id",
        first.alias("first_word"),
        (F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size")) - first).alias("words"))

    # Whole passes take every block of a source once; the last pass takes as many as the rest of the target needs.
    plan = aims.filter("source_size > 0").select(
        "source", F.expr(f"(source_size + {block_words - 1}) div {block_words}").alias("blocks"),
        F.floor(F.col("target") / F.col("source_size")).alias("whole"), "source_size", "target")
    rest = F.least(F.round((F.col("target") - F.col("whole") * F.col("source_size")) / block_words), F.col("blocks"))
    plan = plan.withColumn("draws", (F.col("whole") * F.col("blocks") + rest).cast("long"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    plan = plan.withColumns({
        "base": F.coalesce(F.sum("draws").over(order.rowsBetween(*before)), F.lit(0)),
        "slots": F.sum("draws").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))})
    chunks = plan.filter("draws > 0").withColumn("chunk", F.explode(F.expr(f"sequence(0L, (draws - 1) div {_CHUNK})")))
    draws = (chunks.repartition(shuffle_partitions(spark), "source", "chunk")
             .withColumn("k", F.explode(F.expr(
                 f"sequence(chunk * {_CHUNK}, least(draws, (chunk + 1) * {_CHUNK}) - 1)")))
             .select(F.xxhash64("source").alias("origin"), F.coalesce("source", F.lit("")).alias("name"), "blocks",
                     "slots", (F.col("base") + F.col("k")).alias("q"), F.expr("k div blocks").alias("pass"),
                     F.expr("k % blocks").alias("i")))
    draws = draws.withColumns({"slot": permuted("q", "slots", F.lit("slots")),
                               "block": permuted("i", "blocks", F.col("origin"), F.col("pass"))})
    taken = draws.join(pieces.hint("merge"), ["origin", "name", "block"]).select(
        F.expr(f"int(slot * {shards} div slots)").alias("shard"), "slot", "pass", "doc_id", "first_word", "words")
    return rows, taken


def mixed_documents(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The texts that the mix takes: one row for each document and pass, with the columns of ``docs``.

    A text that a pass takes whole stays as it is; otherwise it is the taken words joined by one space.
    """
    sizes, taken = mix(docs, block_words)
    per_pass = taken.groupBy("doc_id", "pass").agg(
        F.sum("words").alias("_taken"), F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias("_spans"))
    whole = F.col("row")["text"]
    every = F.regexp_extract_all(whole, F.lit(WORD), F.lit(0))
    part = F.array_join(F.flatten(F.transform("_spans", lambda s: F.slice(every, s.first_word + 1, s.words))), " ")
    # As one column, so that no name of ``docs`` clashes.
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row"))
    text = F.when(F.col("_taken") == F.col("size"), whole).otherwise(part)
    return (rows.join(per_pass, "doc_id").join(sizes.select("doc_id", "size"), "doc_id")
            .select(*[(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns]))
