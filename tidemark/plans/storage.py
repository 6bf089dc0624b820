"""Archive and replay jobs over the flat ticker archive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.session import checkpoint_root
from tidemark.sources import archives as ar
from tidemark.sources.daily import DailyArchive
from tidemark.sources.tables import read_table
from tidemark.sources.topics import write_topic


def replay_archive_parquet(spark: SparkSession, root: str, publish_to: str | None = None,
                           topic: str = "ticker", kafka_options: dict | None = None) -> DataFrame:
    """Every archived row as a flat JSON message; with ``publish_to`` (or
    ``kafka_options``) all are sent to the ticker topic."""
    out = ar.flat_messages(read_table(spark, root, "ticker_archive"))
    if publish_to or kafka_options:
        write_topic(out.select(F.col("product_id").alias("key"), "value"), publish_to, topic, kafka_options)
    return out


def replay_archive_jsonl(spark: SparkSession, folder: str, publish_to: str | None = None,
                         topic: str = "ticker", kafka_options: dict | None = None) -> DataFrame:
    """Every non-blank line of the JSON-lines archive in ``folder``, unparsed; with
    ``publish_to`` (or ``kafka_options``) all are sent to the ticker topic."""
    out = ar.jsonl_lines(spark, folder)
    if publish_to or kafka_options:
        write_topic(out, publish_to, topic, kafka_options)
    return out


def preview_archive(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The first 100 archive rows as JSON lines with the total row count."""
    return ar.preview(read_table(spark, root, "ticker_archive"), n)


def compact_archive(spark: SparkSession, root: str, archive_dir: str | None = None) -> DataFrame:
    """The landed archive rows merged into the daily archive in ``archive_dir``, each distinct row once.

    Without ``archive_dir`` a new archive is written to the session's shared folder.
    """
    landed = read_table(spark, root, "ticker_archive", ar.ARCHIVE_COLUMNS, spread=False)
    archive = DailyArchive(spark, archive_dir or f"{checkpoint_root(spark)}/archive-{uuid.uuid4().hex}")
    archive.compact(landed)
    rows = archive.current()
    return landed.withColumn("day", F.lit(None).cast("date")) if rows is None else rows
