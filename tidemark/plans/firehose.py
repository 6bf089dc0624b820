"""Firehose and code-hosting event jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import events as ev
from tidemark.operators import firehose as fh
from tidemark.sources.tables import read_table


def _commits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "repo_commits", ["seq", "repo", "ops", "blocks"])


def classify_repo_ops(spark: SparkSession, root: str) -> DataFrame:
    """Each usable repository operation labelled by kind and action."""
    return fh.classify_repo_ops(_commits(spark, root))


def created_posts(spark: SparkSession, root: str) -> DataFrame:
    """Text and languages of every newly created post."""
    return fh.created_posts(classify_repo_ops(spark, root))


def live_posts(spark: SparkSession, root: str) -> DataFrame:
    """The posts that exist after all commits: created, and not deleted since."""
    return fh.live_posts(fh.post_changes(_commits(spark, root)))


def resume_cursor(spark: SparkSession, root: str) -> DataFrame:
    """The firehose position to resume from."""
    return fh.resume_cursor(read_table(spark, root, "repo_commits", ["seq"]))


def key_github_events(spark: SparkSession, root: str, publish_to: str | None = None,
                      kafka_options: dict | None = None, topic: str = "github_events") -> DataFrame:
    """Each landed code-hosting event keyed by its id; with ``publish_to`` (or
    ``kafka_options``) sent gzip-compressed to the events topic."""
    out = ev.key_events(read_table(spark, root, "github_events", ["landing_id", "payload"]))
    if publish_to or kafka_options:
        from tidemark.sources.topics import write_topic
        write_topic(out.select("key", "value"), publish_to, topic, kafka_options, compression="gzip")
    return out
