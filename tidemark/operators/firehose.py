"""Decoded repository commits from a social firehose: classify operations,
extract new posts, and find the position to resume from.

A commit is ``(seq, repo, time, ops[], blocks{cid -> record})``; redelivered
commits repeat a whole row, so each seq counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Record collections that are classified, and the kind each one names.
COLLECTION_KINDS = {
    "app.bsky.feed.post": "post",
    "app.bsky.feed.repost": "repost",
    "app.bsky.feed.like": "like",
    "app.bsky.graph.follow": "follow",
}

POSTS = "app.bsky.feed.post"

# Every RESUME_EVERY sequence numbers the firehose position is recorded.
RESUME_EVERY = 20


def classify_repo_ops(commits: DataFrame) -> DataFrame:
    """Label each usable operation of each commit as a created or deleted post,
    repost, like or follow.

    Commits with null or empty blocks give nothing.  Updates give nothing.  A
    create counts when its cid names a block whose record type equals the
    collection; a delete always counts.  Identical ops in one commit stay
    separate rows.  Output: seq, repo, uri, kind, action, cid, text, langs.
    """
    kinds = F.create_map(*[x for k, v in COLLECTION_KINDS.items() for x in (F.lit(k), F.lit(v))])
    # Redelivered commits are identical, so copies are dropped after
    # classification, on the narrow op rows, instead of shuffling whole commits.
    ops = (commits.filter(F.col("blocks").isNotNull() & (F.size("blocks") > 0))
           .select("seq", "repo", "blocks", F.posexplode("ops").alias("_pos", "op")))
    collection = F.split_part(F.col("op.path"), F.lit("/"), F.lit(1))
    block = F.try_element_at(F.col("blocks"), F.col("op.cid"))
    d = ops.select("seq", "_pos", "repo", "op", collection.alias("collection"),
                   F.when(F.col("op.cid").isNotNull(), block).alias("block"))
    created = ((F.col("op.action") == "create") & F.col("op.cid").isNotNull()
               & F.col("block").isNotNull() & (F.col("block.record_type") == F.col("collection")))
    action = (F.when(created, F.lit("created"))
              .when(F.col("op.action") == "delete", F.lit("deleted")))
    is_post_create = created & (F.col("collection") == "app.bsky.feed.post")
    out = d.select(
        "seq", "_pos", "repo",
        F.concat(F.lit("at://"), F.col("repo"), F.lit("/"), F.col("op.path")).alias("uri"),
        F.element_at(kinds, F.col("collection")).alias("kind"), action.alias("action"),
        F.when(created, F.col("op.cid")).alias("cid"),
        F.when(is_post_create, F.col("block.text")).alias("text"),
        F.when(is_post_create, F.col("block.langs")).alias("langs"))
    return (out.filter(F.col("kind").isNotNull() & F.col("action").isNotNull())
            .dropDuplicates(["seq", "_pos"]).drop("_pos"))


def created_posts(classified: DataFrame) -> DataFrame:
    """Text and languages of each newly created post: seq, uri, author, text, langs."""
    return (classified.filter((F.col("kind") == "post") & (F.col("action") == "created"))
            .select("seq", "uri", F.col("repo").alias("author"), "text", "langs"))


def resume_cursor(commits: DataFrame, every: int = RESUME_EVERY) -> DataFrame:
    """The latest seq divisible by ``every`` over all commits (blocks or not);
    null when there is none.  One row."""
    return commits.agg(F.max(F.when(F.col("seq") % every == 0, F.col("seq"))).alias("cursor"))


def post_changes(commits: DataFrame) -> DataFrame:
    """Creations and deletions of posts, in order of ``seq, position``: also uri, author, deleted, text and langs.

    Creations are those of :func:`created_posts`.  A deletion counts in any commit, as it brings no block.
    """
    ops = commits.select("seq", "repo", "blocks", F.posexplode("ops").alias("position", "op"))
    ops = ops.filter(F.split_part(F.col("op.path"), F.lit("/"), F.lit(1)) == POSTS)
    block = F.when(F.col("op.cid").isNotNull(), F.try_element_at(F.col("blocks"), F.col("op.cid")))
    found = ops.withColumn("block", block).withColumn("deleted", F.col("op.action") == "delete")
    created = (F.col("op.action") == "create") & (F.col("block.record_type") == POSTS)
    return found.filter(F.col("deleted") | created).select(
        "seq", "position", F.concat(F.lit("at://"), "repo", F.lit("/"), "op.path").alias("uri"),
        F.col("repo").alias("author"), "deleted", *[F.when(~F.col("deleted"), F.col(f"block.{c}")).alias(c) for c in ("text", "langs")])


def last_changes(changes: DataFrame) -> DataFrame:
    """The last change of each post."""
    return changes.groupBy("uri").agg(F.max_by(F.struct(*changes.columns), F.struct("seq", "position")).alias("r")).select("r.*")


def live_posts(changes: DataFrame) -> DataFrame:
    """Posts whose last change is a creation: uri, author, seq, text, langs."""
    return last_changes(changes).filter(~F.col("deleted")).select("uri", "author", "seq", "text", "langs")
