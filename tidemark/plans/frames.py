"""Jobs over whole landed frames: archive rows, routing, enrichment, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import frames as fr
from tidemark.sources.tables import frames


def archive_rows(spark: SparkSession, root: str) -> DataFrame:
    """Validated, flattened 18-column ticker rows of the landed frames."""
    rows, _ = fr.archive_rows(frames(spark, root))
    return rows.select(*fr.ARCHIVE_COLUMNS)


def frame_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per connection: archived, tickless, rejected and unreadable frames and copies."""
    return fr.quality_report(frames(spark, root, with_source=True))


def route_frames_by_symbol(spark: SparkSession, root: str, publish_to: str | None = None,
                           kafka_options: dict | None = None) -> DataFrame:
    """Each distinct frame with its symbol topic; with ``publish_to`` (or
    ``kafka_options``) each frame is sent, unchanged, to that topic."""
    out = fr.route_by_symbol(frames(spark, root).dropDuplicates(["frame_id"]))
    if publish_to or kafka_options:
        from tidemark.sources.topics import write_topic
        write_topic(out.select("value", "topic"), publish_to, kafka_options=kafka_options)
    return out


def relay_frames(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct frame's text, byte for byte."""
    return frames(spark, root).dropDuplicates(["frame_id"]).selectExpr("frame_id", "frame AS value")


def enrich_frame_epoch(spark: SparkSession, root: str, publish_to: str | None = None,
                       topic: str = "ticker-epoch") -> DataFrame:
    """Frames with epoch milliseconds added from their top-level time; with
    ``publish_to`` the values are written to the output topic."""
    out = fr.enrich_epoch(frames(spark, root).dropDuplicates(["frame_id"]))
    if publish_to:
        from tidemark.sources.topics import write_topic
        write_topic(out.select("value"), publish_to, topic)
    return out
