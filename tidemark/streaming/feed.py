"""One stream of raw ticker frames into everything that is fed by them.

Every frame is parsed and validated once, whatever the number of outputs, and one checkpoint covers them all.  Each
output of a micro-batch lies under the batch's id; a batch that is run again after a stop replaces what it had written,
so every output gets every frame once, also if the stop came between two outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators import frames as fr
from tidemark.operators import indicators as ind
from tidemark.operators import ticks as tk
from tidemark.sources import topics
from tidemark.sources.versioned import VersionedTable
from tidemark.streaming import jobs
from tidemark.streaming.landing import FRAMES_SCHEMA, landing_stream
from tidemark.streaming.seen import each_once


def run_routing(spark: SparkSession, landing: str, checkpoint: str, publish_to: str | None = None,
                kafka_options: dict | None = None, trigger: str | None = None, max_files: int | None = None):
    """Send each landed frame once, unchanged, to the topic of its first ticker's product id; the key is the frame_id.

    In folder topics a stop at any point neither loses nor repeats a frame; Kafka gets each at least once.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        topics.write_routed_batch(_routed(batch), checkpoint, batch_id, publish_to, kafka_options)

    stream = landing_stream(spark, landing, FRAMES_SCHEMA, max_files)
    return jobs.start(stream.writeStream.foreachBatch(each_once(spark, "frame_id", checkpoint, each)), checkpoint, trigger)


def _routed(frames: DataFrame) -> DataFrame:
    return fr.route_by_symbol(frames).select(F.col("frame_id").cast("string").alias("key"), "value", "topic")


def run_ticker_feed(spark: SparkSession, landing: str, out_dir: str, checkpoint: str, trigger: str | None = None,
                    max_files: int | None = None):
    """Archive, quarantine, symbol topics, RSI readings and trading signals of landed frames, restartable.

    Below ``out_dir``: ``archive`` (18-column rows), ``quarantine`` (rejected frames), ``rsi`` and ``signals`` (rows),
    and ``topics``, with one topic for each symbol and the topics ``rsi`` and ``signals`` of JSON messages below
    ``topics/indicators``.  A symbol's readings number its ticks in the order in which frames arrive.
    """
    place = {name: os.path.join(out_dir, name) for name in ("archive", "quarantine", "rsi", "signals", "topics")}
    rsi, signals = (VersionedTable(spark, os.path.join(checkpoint, name), keep=jobs.STATE_VERSIONS)
                    for name in ("rsi-ticks", "signal-ticks"))

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = fr.judge_frames(batch, keep=("received_at", "frame")).persist()
        topics.write_routed_batch(_routed(parsed), checkpoint, batch_id, os.path.join(place["topics"], "symbols"))
        validated = fr.validate_frames(parsed, keep=("frame",))
        jobs.write_batch(fr.flatten_tickers(validated).select(*fr.ARCHIVE_COLUMNS), place["archive"], batch_id)
        jobs.write_batch(validated.filter(~F.col("valid")).select("frame_id", "frame"), place["quarantine"], batch_id)
        for name, state, ticks, compute, tail, messages in (
                ("rsi", rsi, tk.any_ticks(parsed), ind.rsi, 100, topics.rsi_messages),
                ("signals", signals, tk.channel_ticks(parsed).filter("price is not null"), ind.trading_signals, 19,
                 topics.signal_messages)):
            jobs.continue_ticks(state, ticks, compute, tail, batch_id,
                                lambda rows, name=name: jobs.write_batch(rows, place[name], batch_id))
            written = spark.read.parquet(jobs.batch_path(place[name], batch_id))
            topics.write_topic_batch(messages(written), name, checkpoint, batch_id,
                                     os.path.join(place["topics"], "indicators"))
        parsed.unpersist()

    stream = landing_stream(spark, landing, FRAMES_SCHEMA, max_files)
    return jobs.start(stream.writeStream.foreachBatch(each_once(spark, "frame_id", checkpoint, each)), checkpoint, trigger)


def deliveries(spark: SparkSession, out_dir: str) -> DataFrame:
    """``product_id, frames, archived, rsi_readings, signals``: what :func:`run_ticker_feed` has delivered, by symbol."""
    sent = topics.read_topics(spark, os.path.join(out_dir, "topics", "symbols")).select(F.col("topic").alias("product_id"))
    counted = [("frames", sent)] + [
        (count, jobs.read_output(spark, os.path.join(out_dir, name)).select("product_id"))
        for count, name in (("archived", "archive"), ("rsi_readings", "rsi"), ("signals", "signals"))]
    names = [count for count, _ in counted]
    rows = None
    for count, of in counted:
        part = of.groupBy("product_id").count().select(
            "product_id", *[(F.col("count") if n == count else F.lit(0)).cast("long").alias(n) for n in names])
        rows = part if rows is None else rows.union(part)
    return rows.groupBy("product_id").agg(*[F.sum(n).alias(n) for n in names])
