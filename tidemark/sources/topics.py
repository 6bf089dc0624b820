"""Topics: Kafka when a broker is configured, otherwise folders of files.

A folder topic holds one subfolder per topic name (``topic=<name>``) of Parquet
files with ``key`` and ``value`` columns, appended per write; streams read it
with ``spark.readStream``.  The same message frames go to Kafka through
``kafka_options`` (``kafka.bootstrap.servers`` and any producer settings, for
example ``kafka.compression.type``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.sources.versioned import VersionedTable


def topic_folder(target: str, topic: str) -> str:
    """Where folder topics keep ``topic``: named as Spark names the folder of a partition value."""
    name = "".join(f"%{ord(c):02X}" if c in "\"#%'*/:=?\\{[]^\x7f" or c < " " else c for c in topic)
    return f"{target.rstrip('/')}/topic={name}"


def compact_json(df: DataFrame, cols) -> F.Column:
    """Compact JSON text of the given columns (nulls kept)."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def write_topic(messages: DataFrame, target: str | None = None, topic: str | None = None,
                kafka_options: dict | None = None, compression: str | None = None) -> None:
    """Send ``value`` (with ``key`` and ``topic`` when present) to topics.

    ``topic`` names one topic for every row; otherwise each row's ``topic``
    column routes it.  ``compression`` (e.g. ``gzip``) compresses the stored
    messages, or sets the producer's compression on Kafka.
    """
    out = messages if topic is None else messages.withColumn("topic", F.lit(topic))
    cols = [c for c in ("key", "value", "topic") if c in out.columns]
    if kafka_options:
        w = out.select(*cols).write.format("kafka")
        opts = dict(kafka_options)
        if compression:
            opts.setdefault("kafka.compression.type", compression)
        for k, v in opts.items():
            w = w.option(k, v)
        w.save()
        return
    if target is None:
        raise ValueError("a folder target or kafka_options is required")
    w = out.select(*cols).write.mode("append").partitionBy("topic")
    if compression:
        w = w.option("compression", compression)
    w.parquet(target)


def _stream_name(checkpoint: str) -> str:
    return hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:12]


def write_topic_batch(messages: DataFrame, topic: str, checkpoint: str, batch_id: int,
                      target: str | None = None, kafka_options: dict | None = None) -> None:
    """Send a micro-batch's messages to ``topic``.

    In a folder topic a retried batch of the same checkpoint replaces its own
    messages, so each arrives once; Kafka gets them at least once.
    """
    if kafka_options:
        write_topic(messages, topic=topic, kafka_options=kafka_options)
        return
    messages.select(*[c for c in ("key", "value") if c in messages.columns]).write.mode("overwrite").parquet(
        f"{topic_folder(target, topic)}/{_stream_name(checkpoint)}-{batch_id:012d}")


def write_routed_batch(messages: DataFrame, checkpoint: str, batch_id: int, target: str | None = None,
                       kafka_options: dict | None = None) -> None:
    """Send a micro-batch's ``key, value`` rows to the topics that their ``topic`` column names.

    In folder topics a retried batch of the same checkpoint replaces its own messages, in all topics that it writes to.
    A topic's messages are brought together first, so the number of files follows their size and not the number of
    tasks times topics; a large topic is still written by several tasks.
    """
    if kafka_options:
        write_topic(messages, kafka_options=kafka_options)
        return
    batch = f"{_stream_name(checkpoint)}-{batch_id:012d}"
    (messages.select("key", "value", "topic", F.lit(batch).alias("batch")).hint("rebalance", "topic")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("topic", "batch").parquet(target))


def read_topics(spark: SparkSession, target: str) -> DataFrame:
    """``key, value, topic`` of all messages that :func:`write_routed_batch` sent to folder topics."""
    return (spark.read.schema("key STRING, value STRING, topic STRING, batch STRING").parquet(target)
            .select("key", "value", "topic"))


def read_topic(spark: SparkSession, target: str, topic: str) -> DataFrame:
    """All messages (``key``, ``value``) of one folder topic."""
    return (spark.read.schema("key STRING, value STRING").option("recursiveFileLookup", "true")
            .parquet(topic_folder(target, topic)))


# --------------------------------------------------------------------------- message builders

def moving_average_messages(ma: DataFrame) -> DataFrame:
    """Moving averages as compact JSON routed to ``<product_id>-ma5s``."""
    return ma.select(compact_json(ma, ["product_id", "window_end", "ma5s"]).alias("value"), "topic")


def rsi_messages(rsi: DataFrame) -> DataFrame:
    """RSI rows as compact JSON for the RSI topic."""
    return rsi.select(compact_json(rsi, ["product_id", "price", "rsi14"]).alias("value"))


def signal_messages(signals: DataFrame) -> DataFrame:
    """Signals as JSON: timestamp as ISO text, confidence and band metadata nested."""
    ts = F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("timestamp")
    return signals.select(F.col("product_id").alias("key"), compact_json(
        signals, ["product_id", "signal_type", "price", ts, "confidence", "metadata"]).alias("value"))


def prediction_messages(preds: DataFrame) -> DataFrame:
    """Perceptron predictions as compact JSON."""
    return preds.select(compact_json(preds, ["pred", "actual", "price", "ts_ms"]).alias("value"))


def post_messages(posts: DataFrame) -> DataFrame:
    """Created posts as compact JSON, keyed by their URI."""
    return posts.select(F.col("uri").alias("key"), compact_json(posts, posts.columns).alias("value"))


# --------------------------------------------------------------------------- relay

def relay(frames: DataFrame, target: str, progress_dir: str, topic: str = "ticker",
          kafka_options: dict | None = None) -> int | None:
    """Forward landed frames byte for byte in frame_id order, once each.

    The last frame_id sent is stored in ``progress_dir`` (a versioned table), and
    a rerun sends only later frames, so a stopped relay resumes where it ended.
    Returns the new last frame_id.
    """
    spark = frames.sparkSession
    progress = VersionedTable(spark, progress_dir)
    done = progress.current()
    last = done.first()["last_frame_id"] if done is not None else None
    todo = frames if last is None else frames.filter(F.col("frame_id") > last)
    todo = todo.dropDuplicates(["frame_id"]).select("frame_id", F.col("frame").alias("value"))
    top = todo.agg(F.max("frame_id")).first()[0]
    if top is None:
        return last
    ordered = todo.repartitionByRange("frame_id").sortWithinPartitions("frame_id")
    write_topic(ordered.select(F.col("frame_id").cast("string").alias("key"), "value"), target,
                topic, kafka_options)
    progress.commit(spark.createDataFrame([(int(top),)], "last_frame_id bigint"))
    return int(top)


# --------------------------------------------------------------------------- streams

def topic_stream(spark: SparkSession, topic: str, target: str | None = None,
                 kafka_options: dict | None = None, starting: str = "earliest",
                 max_per_trigger: int | None = None) -> DataFrame:
    """Stream one topic as ``(key, value, topic, partition, offset, timestamp)``
    with UTF-8 text values.

    With ``kafka_options`` (``kafka.bootstrap.servers``, TLS settings such as
    ``kafka.security.protocol``) it reads Kafka from ``starting`` offsets;
    otherwise it reads the folder topic under ``target``.
    """
    if kafka_options:
        r = (spark.readStream.format("kafka").option("subscribe", topic)
             .option("startingOffsets", starting))
        if max_per_trigger:
            r = r.option("maxOffsetsPerTrigger", str(max_per_trigger))
        for k, v in kafka_options.items():
            r = r.option(k, v)
        return r.load().select(F.col("key").cast("string"), F.col("value").cast("string"),
                               "topic", "partition", "offset", "timestamp")
    r = spark.readStream.schema("key STRING, value STRING").option("recursiveFileLookup", "true")
    if max_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_per_trigger))
    return (r.parquet(topic_folder(target, topic))
            .select("key", "value", F.lit(topic).alias("topic"),
                    F.lit(0).alias("partition"), F.lit(None).cast("bigint").alias("offset"),
                    F.current_timestamp().alias("timestamp")))


def json_topic_table(messages: DataFrame, schema: str, view: str | None = None) -> DataFrame:
    """Expose a JSON topic as a typed table (``from_json`` with ``schema``), and as
    SQL view ``view`` when given.  Text that is not JSON gives all-null fields."""
    table = messages.select(F.from_json("value", schema).alias("_r"), "timestamp") \
        .select("_r.*", F.col("timestamp").alias("_received_at"))
    if view:
        table.createOrReplaceTempView(view)
    return table


def stream_to_topic(messages: DataFrame, checkpoint: str, target: str | None = None,
                    topic: str | None = None, kafka_options: dict | None = None,
                    trigger: str | None = None):
    """Continuously send a streaming ``value`` (``key``, ``topic``) column to topics,
    at least once, resuming from ``checkpoint``."""
    out = messages if topic is None else messages.withColumn("topic", F.lit(topic))
    cols = [c for c in ("key", "value", "topic") if c in out.columns]
    if kafka_options:
        w = out.select(*cols).writeStream.format("kafka")
        for k, v in kafka_options.items():
            w = w.option(k, v)
    else:
        w = out.select(*cols).writeStream.format("parquet").option("path", target) \
            .partitionBy("topic")
    w = w.option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=trigger) if trigger else w.trigger(availableNow=True)
    q = w.start()
    if not trigger:
        q.awaitTermination()
    return q


def console_sink(stream: DataFrame, rows: int = 20):
    """Print each micro-batch (for watching a stream by hand)."""
    return stream.writeStream.format("console").option("numRows", str(rows)) \
        .option("truncate", "false").start()


def score_messages(scored: DataFrame) -> DataFrame:
    """Scores as JSON plus a readable line: price to 2 decimals, probabilities to 3."""
    text = F.format_string("%s %.2f -> %s (up %.3f, not up %.3f)", "product_id", "price",
                           "prediction", "prob_up", "prob_not_up")
    return scored.select(F.col("product_id").alias("key"), compact_json(
        scored, ["product_id", "price", "prediction", "prob_up", "prob_not_up", text.alias("text")])
        .alias("value"))
