"""Social-feed jobs over landed statuses."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators import posts as po
from tidemark.sources.buckets import BucketedTable
from tidemark.sources.tables import read_table


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_posts", ["fetch_id", "server", "fetched_at", "status"])


def _valid(spark: SparkSession, root: str, texts: bool = False) -> DataFrame:
    return po.valid_posts(po.normalize(_landed(spark, root), texts=texts))


def _flat(spark: SparkSession, root: str, keep: Sequence[str] = ()) -> DataFrame:
    return po.flat_posts(_valid(spark, root, texts=True), keep)


def _ranked(spark: SparkSession, root: str, keep: Sequence[str] = ()) -> DataFrame:
    return po.ranking_rows(_valid(spark, root), keep)


def normalize_posts(spark: SparkSession, root: str, as_of: datetime | str | None = None,
                    quarantine_dir: str | None = None, publish_to: str | None = None,
                    topic: str = "posts") -> DataFrame:
    """Validate every fetched status and encode the valid ones as normalized JSON.

    With ``quarantine_dir``, invalid rows (fetch_id, server, status) are written
    there as Parquet; with ``publish_to`` valid statuses go to the posts topic.
    """
    landed = _landed(spark, root)
    norm = po.normalize(landed, None if as_of is None else F.lit(as_of).cast("timestamp"))
    out = po.normalized_rows(norm)
    if quarantine_dir:
        rejects = norm.filter(~F.col("valid")).select("fetch_id").join(landed, "fetch_id")
        rejects.write.mode("append").parquet(quarantine_dir)
    if publish_to:
        from tidemark.sources.topics import write_topic
        write_topic(out.filter("valid").select(F.col("id").alias("key"), "value"), publish_to, topic)
    return out


def _appended(rows: DataFrame, table_dir: str | None) -> DataFrame:
    if table_dir:
        rows.write.mode("append").parquet(table_dir)
    return rows


def project_posts(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Each valid status as a 27-column post row, no dedup; with ``table_dir`` the
    rows are appended to that table."""
    return _appended(_flat(spark, root), table_dir)


def project_accounts(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """The author of each valid status as a 23-column account row, no dedup; with
    ``table_dir`` the rows are appended to that table."""
    return _appended(po.flat_accounts(_valid(spark, root, texts=True)), table_dir)


def warehouse_rows(spark: SparkSession, root: str, accounts_dir: str | None = None) -> DataFrame:
    """Posts with 0/1 flags, no nulls and integer milliseconds; with
    ``accounts_dir`` the matching account rows are written there too."""
    valid = _valid(spark, root)
    if accounts_dir:
        po.warehouse_accounts(valid).write.mode("append").parquet(accounts_dir)
    return po.warehouse_posts(valid)


def warehouse_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Author rows for the warehouse: 0/1 flags, empty text for nulls, integer ms."""
    return po.warehouse_accounts(_valid(spark, root))


def search_documents(spark: SparkSession, root: str, index_dir: str | None = None) -> DataFrame:
    """Index documents with text creation times; with ``index_dir`` written as JSON."""
    docs = po.search_documents(_flat(spark, root))
    if index_dir:
        docs.write.mode("append").json(index_dir)
    return docs


def window_distinct_posts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (id, content, favourites_count) per 30-second creation window."""
    return po.window_distinct_posts(_ranked(spark, root))


def top_posts_per_window(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten most favourited statuses per 30-second window, copies included."""
    return po.top_posts_per_window(_ranked(spark, root, keep=["fetch_id"]), n)


def rank_posts(spark: SparkSession, root: str) -> DataFrame:
    """All windowed distinct posts ranked by favourites across windows."""
    return po.rank_posts(window_distinct_posts(spark, root))


def top_posts(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten most favourited windowed distinct posts overall."""
    return po.top_posts(window_distinct_posts(spark, root), n)


def recent_posts(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The last 50 fetched valid statuses, oldest first."""
    return po.recent_posts(_valid(spark, root), n)


def merge_feeds(spark: SparkSession, root: str, publish_to: str | None = None,
                topic: str = "posts") -> DataFrame:
    """Every fetched status from every server, unchanged, duplicates kept; with
    ``publish_to`` all go to one posts topic."""
    out = _landed(spark, root).select("fetch_id", "server", F.col("status").alias("value"))
    if publish_to:
        from tidemark.sources.topics import write_topic
        write_topic(out.select("value"), publish_to, topic)
    return out


def unify_posts(spark: SparkSession, root: str) -> DataFrame:
    """One row per post of all servers, with its latest content and counts."""
    return po.unify_posts(_valid(spark, root))


def incremental_posts(spark: SparkSession, root: str, cursor_dir: str | None = None) -> DataFrame:
    """Statuses past each server's stored cursor; with ``cursor_dir`` the advanced
    cursor table is written there."""
    cursors = read_table(spark, root, "poll_cursors", ["server", "last_id", "updated_at"])
    taken, new_cursors = po.incremental_posts(_valid(spark, root), cursors)
    if cursor_dir:
        new_cursors.write.mode("overwrite").parquet(cursor_dir)
    return taken


def backfill_posts(spark: SparkSession, root: str, as_of: datetime | str | None = None,
                   hours: float = 1.0) -> DataFrame:
    """Valid statuses created within the hour before ``as_of``, newest first."""
    return po.backfill_posts(_valid(spark, root),
                             None if as_of is None else F.lit(as_of).cast("timestamp"), hours)


def upsert_posts(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """The post table after merging every fetched status (last write wins).

    With ``table_dir`` the merge goes into that stored table, as a new version."""
    rows = _flat(spark, root, keep=["fetched_at", "fetch_id"])
    if table_dir:
        table = BucketedTable(spark, table_dir, po.POST_KEY)
        table.merge(rows, po.upsert_posts, sort_by=[F.col("created_at").desc()])
        return table.current().drop("fetched_at")
    return po.upsert_posts(rows).drop("fetched_at")


def upsert_accounts(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """The account table after merging every fetched status's author.

    With ``table_dir`` the merge goes into that stored table, as a new version."""
    rows = po.flat_accounts(_valid(spark, root, texts=True), keep=["fetched_at", "fetch_id"])
    if table_dir:
        table = BucketedTable(spark, table_dir, po.ACCOUNT_KEY)
        table.merge(rows, po.upsert_accounts)
        return table.current().drop("fetched_at")
    return po.upsert_accounts(rows).drop("fetched_at")


def lookup_posts(spark: SparkSession, root: str, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Stored posts by (account_id, id)."""
    return po.lookup_posts(upsert_posts(spark, root), pairs)


def lookup_accounts(spark: SparkSession, root: str, ids: Sequence[str] = (),
                    usernames: Sequence[str] = ()) -> DataFrame:
    """Stored accounts by id or username."""
    return po.lookup_accounts(upsert_accounts(spark, root), ids, usernames)

