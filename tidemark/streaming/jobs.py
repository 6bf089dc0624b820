"""Streaming jobs.  Each ``run_*`` function starts its query, processes what is
available (``availableNow``) or keeps running (``trigger`` given), and returns
the query.  Outputs are folders of Parquet (or JSON) files."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.operators import features as fe
from tidemark.operators import frames as fr
from tidemark.operators import indicators as ind
from tidemark.operators import ml
from tidemark.operators import posts as po
from tidemark.operators import firehose as fh
from tidemark.operators import ticks as tk
from tidemark.sources import topics
from tidemark.sources.buckets import BucketedTable
from tidemark.sources.versioned import VersionedTable
from tidemark.streaming.landing import COMMITS_SCHEMA, FRAMES_SCHEMA, POSTS_SCHEMA, landing_stream
from tidemark.streaming.seen import each_once


# State versions a running stream keeps: the latest, plus one to fall back on
# while a retried batch rewrites its own version.
STATE_VERSIONS = 2


def start(writer, checkpoint: str, trigger: str | None):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    q = writer.start()
    if not trigger:
        q.awaitTermination()
    return q


def batch_path(out_dir: str, batch_id: int) -> str:
    return os.path.join(out_dir, f"batch_id={batch_id:012d}")


def write_batch(df: DataFrame, out_dir: str, batch_id: int, fmt: str = "parquet",
                 sort_by=None) -> None:
    """Write one micro-batch's output under its batch id (idempotent on retry)."""
    w = (df.sortWithinPartitions(*sort_by) if sort_by else df).write.mode("overwrite")
    if fmt == "json":
        w.option("ignoreNullFields", "false").json(batch_path(out_dir, batch_id))
    else:
        w.option("compression", "snappy").parquet(batch_path(out_dir, batch_id))


def read_output(spark: SparkSession, out_dir: str, fmt: str = "parquet",
                schema: str | None = None) -> DataFrame:
    """All batches written to ``out_dir`` (the batch id column removed)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema + ", batch_id BIGINT")
    df = reader.json(out_dir) if fmt == "json" else reader.parquet(out_dir)
    return df.drop("batch_id")


def _start_frames(spark, landing, max_files, checkpoint, trigger, each):
    """Call ``each`` with every micro-batch's frames that the stream has not had before."""
    stream = landing_stream(spark, landing, FRAMES_SCHEMA, max_files)
    return start(stream.writeStream.foreachBatch(each_once(spark, "frame_id", checkpoint, each)), checkpoint, trigger)


# --------------------------------------------------------------------------- archives

def run_archive(spark: SparkSession, landing: str, out_dir: str, quarantine_dir: str,
                checkpoint: str, fmt: str = "parquet", trigger: str | None = None,
                max_files: int | None = None):
    """Validate landed frames, flatten every ticker of ticker-channel updates into
    18-column rows, and append them (Snappy Parquet or JSON lines with nulls);
    rejected frames go to the quarantine with their frame_id."""
    def each(batch: DataFrame, batch_id: int):
        validated = fr.validate_frames(batch.dropDuplicates(["frame_id"]), keep=("frame",))
        validated = validated.persist()
        write_batch(fr.flatten_tickers(validated).select(*fr.ARCHIVE_COLUMNS), out_dir, batch_id, fmt)
        write_batch(validated.filter(~F.col("valid")).select("frame_id", "frame"),
                     quarantine_dir, batch_id)
        validated.unpersist()
    return _start_frames(spark, landing, max_files, checkpoint, trigger, each)


# --------------------------------------------------------------------------- time windows

def run_moving_average(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                       delay: str = "1 second", trigger: str | None = None):
    """5-second moving averages on event time with ``delay`` of disorder allowed;
    ticks behind the watermark are dropped and each window is emitted once."""
    stream = landing_stream(spark, landing, FRAMES_SCHEMA)
    ticks = tk.any_ticks(stream, require_ts=True).withWatermark("ts", delay) \
        .dropDuplicatesWithinWatermark(["frame_id"])
    out = ind.moving_average(ticks)
    return start(out.writeStream.format("parquet").option("path", out_dir).outputMode("append"),
                  checkpoint, trigger)


def run_candles(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                delay: str = "5 seconds", trigger: str | None = None):
    """One-minute candles on event time, emitted when the watermark closes a minute."""
    stream = landing_stream(spark, landing, FRAMES_SCHEMA)
    ticks = tk.channel_ticks(stream).filter(F.col("price").isNotNull()) \
        .withWatermark("ts", delay).dropDuplicatesWithinWatermark(["frame_id"])
    seq = F.struct("ts", "frame_id")
    bars = (ticks.groupBy("product_id", F.window("ts", "1 minute").alias("w"))
            .agg(F.min_by("price", seq).alias("open"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.max_by("price", seq).alias("close"))
            .select("product_id", F.col("w.start").alias("bar_start"), "open", "high", "low", "close"))
    return start(bars.writeStream.format("parquet").option("path", out_dir).outputMode("append"),
                  checkpoint, trigger)


def run_top_posts(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                  n: int = 10, delay: str = "1 minute", trigger: str | None = None, max_files: int | None = None):
    """Ten most favourited statuses per 30-second creation window, written once the window is closed.

    A window closes when a status created ``delay`` after its end has come; later ones of that window are dropped.
    Between micro-batches only the ``n`` best statuses of each open window are kept, as no other can come among them.
    """
    best = VersionedTable(spark, os.path.join(checkpoint, "best"), keep=STATE_VERSIONS)
    clock = VersionedTable(spark, os.path.join(checkpoint, "clock"), keep=STATE_VERSIONS)

    def each(batch: DataFrame, batch_id: int):
        rows = po.ranking_rows(po.valid_posts(po.normalize(batch)), keep=["fetch_id"]).select(
            F.window("created_at", po.WINDOW)["end"].alias("window_end"), "created_at", "id", "favourites_count", "fetch_id")
        rows = rows.persist()
        before, held = clock.current(before=batch_id), best.current(before=batch_id)
        closed = before.first()["closed"] if before is not None else None
        latest = rows.agg((F.max("created_at") - F.expr(f"INTERVAL {delay}")).alias("closed")).first()["closed"]
        now = max((x for x in (closed, latest) if x is not None), default=None)
        if closed is not None:
            rows = rows.filter(F.col("window_end") > F.lit(closed))
        rows = rows.drop("created_at")
        order = Window.partitionBy("window_end").orderBy(
            F.desc("favourites_count"), F.col("id").try_cast("decimal(38,0)"), "fetch_id")
        ranked = (rows if held is None else rows.unionByName(held)).withColumn(
            "rank", F.row_number().over(order)).filter(F.col("rank") <= n).persist()
        done = F.col("window_end") <= F.lit(now) if now is not None else F.lit(False)
        write_batch(ranked.filter(done).select("window_end", "rank", "id", "favourites_count", "fetch_id"), out_dir, batch_id)
        best.commit(ranked.filter(~done).drop("rank"), version=batch_id)
        clock.commit(spark.createDataFrame([(now,)], "closed timestamp"), version=batch_id)
        ranked.unpersist()
        rows.unpersist()
    stream = landing_stream(spark, landing, POSTS_SCHEMA, max_files)
    return start(stream.writeStream.foreachBatch(each), checkpoint, trigger)


# --------------------------------------------------------------------------- tail state

def run_tail_job(spark: SparkSession, landing: str, out_dir: str, state_dir: str, checkpoint: str,
                 ticks_of: Callable[[DataFrame], DataFrame], compute: Callable[[DataFrame], DataFrame],
                 tail: int, trigger: str | None = None, max_files: int | None = None,
                 messages: Callable[[DataFrame], DataFrame] | None = None, topic: str | None = None,
                 publish_to: str | None = None, kafka_options: dict | None = None):
    """Run a row-window indicator on a stream, keeping each symbol's last ``tail``
    ticks (with their arrival numbers) as a state table between micro-batches.

    Each batch numbers its new ticks after the stored ones, runs ``compute`` (the
    batch operator) on stored tail plus new ticks, keeps the rows of new ticks,
    and stores the new tail as the state version of that batch.  With ``publish_to``
    (or ``kafka_options``) the rows also go to ``topic`` as ``messages``.
    """
    state = VersionedTable(spark, state_dir, keep=STATE_VERSIONS)

    def each(batch: DataFrame, batch_id: int):
        continue_ticks(state, ticks_of(batch), compute, tail, batch_id, lambda rows: write_batch(rows, out_dir, batch_id))
        if publish_to or kafka_options:
            written = spark.read.parquet(batch_path(out_dir, batch_id))
            topics.write_topic_batch(messages(written), topic, checkpoint, batch_id, publish_to, kafka_options)
    return _start_frames(spark, landing, max_files, checkpoint, trigger, each)


def continue_ticks(state: VersionedTable, new: DataFrame, compute: Callable[[DataFrame], DataFrame], tail: int,
                   batch_id: int, write: Callable[[DataFrame], None]) -> None:
    """``write`` what ``compute`` gives for ``new`` ticks, which continue each symbol's last ``tail`` ones in ``state``."""
    prev, new = state.current(before=batch_id), new.persist()  # numbering reads them twice
    if prev is None:
        numbered = ind.number_ticks(new).withColumn("_new", F.lit(True))
    else:
        base = prev.groupBy("product_id").agg(F.max("rn").alias("_base"))
        numbered = ind.number_ticks(new.join(base, "product_id", "left"),
                                    base=F.coalesce(F.col("_base"), F.lit(0))).drop("_base")
        numbered = numbered.withColumn("_new", F.lit(True)).unionByName(prev.withColumn("_new", F.lit(False)))
    numbered = numbered.persist()
    seen = numbered.select("frame_id", "_new")
    write(compute(numbered.drop("_new")).join(seen.filter("_new"), "frame_id", "left_semi"))
    last = Window.partitionBy("product_id").orderBy(F.col("rn").desc())
    keep = numbered.withColumn("_k", F.row_number().over(last)).filter(F.col("_k") <= tail).drop("_k", "_new")
    state.commit(keep, version=batch_id)
    numbered.unpersist()
    new.unpersist()


def run_rsi(spark, landing, out_dir, state_dir, checkpoint, **kw):
    """RSI over the last 101 ticks, keeping each symbol's last 100 prices as state."""
    return run_tail_job(spark, landing, out_dir, state_dir, checkpoint,
                        lambda b: tk.any_ticks(b).drop("ts"), ind.rsi, tail=100,
                        messages=topics.rsi_messages, **{"topic": "rsi"} | kw)


def run_signals(spark, landing, out_dir, state_dir, checkpoint, **kw):
    """Bollinger-band buy signals, keeping each symbol's last 19 priced ticks."""
    return run_tail_job(spark, landing, out_dir, state_dir, checkpoint,
                        lambda b: tk.channel_ticks(b).filter(F.col("price").isNotNull()),
                        ind.trading_signals, tail=19, messages=topics.signal_messages,
                        **{"topic": "signals"} | kw)


def run_scoring(spark, landing, out_dir, state_dir, checkpoint, models: DataFrame, **kw):
    """Score update ticks with saved models (read once at start), keeping each
    symbol's last five prices as state."""
    from tidemark.plans.learning import score_features
    models = models.cache()

    def compute(numbered):
        rows = fe.delta_features(numbered)
        return score_features(rows, models).select(
            "frame_id", "product_id", "price", "prediction", "prob_up", "prob_not_up")
    return run_tail_job(spark, landing, out_dir, state_dir, checkpoint,
                        lambda b: tk.update_ticks(b), compute, tail=5, messages=topics.score_messages,
                        **{"topic": "scores"} | kw)


# --------------------------------------------------------------------------- block state

def run_windowed_retrain(spark: SparkSession, landing: str, out_dir: str, state_dir: str,
                         checkpoint: str, block_size: int = 1055, trigger: str | None = None,
                         max_files: int | None = None):
    """Retrain per symbol each time ``block_size`` new update ticks have arrived.

    State: the ticks of each symbol's incomplete block (``pending``) and each
    symbol's tick count (``counts``), both versioned by batch id.
    """
    pending = VersionedTable(spark, os.path.join(state_dir, "pending"), keep=STATE_VERSIONS)
    counts = VersionedTable(spark, os.path.join(state_dir, "counts"), keep=STATE_VERSIONS)

    def each(batch: DataFrame, batch_id: int):
        held, seen = pending.current(before=batch_id), counts.current(before=batch_id)
        new = tk.update_ticks(batch).dropDuplicates(["frame_id"])
        if seen is None:
            numbered = ind.number_ticks(new)
        else:
            numbered = ind.number_ticks(new.join(seen, "product_id", "left"),
                                        base=F.coalesce(F.col("n"), F.lit(0))).drop("n")
        if held is not None:
            numbered = numbered.unionByName(held)
        numbered = numbered.persist()
        write_batch(ml.windowed_retrain(numbered, block_size), out_dir, batch_id)
        totals = numbered.groupBy("product_id").agg(F.max("rn").alias("n"))
        if seen is not None:
            totals = seen.unionByName(totals).groupBy("product_id").agg(F.max("n").alias("n"))
        totals = totals.persist()
        block = F.floor((F.col("rn") - 1) / block_size)
        open_block = F.floor((F.col("n") - 1) / block_size)
        left = (numbered.join(totals, "product_id")
                .filter((block == open_block) & (F.col("n") % block_size != 0)).drop("n"))
        pending.commit(left, version=batch_id)
        counts.commit(totals, version=batch_id)
        totals.unpersist()
        numbered.unpersist()
    return _start_frames(spark, landing, max_files, checkpoint, trigger, each)


# --------------------------------------------------------------------------- keyed model state

PERCEPTRON_OUT = "frame_id long, product_id string, pred int, actual int, price double, ts_ms long"

# Rows between symbols' ticks in the learner's output: what a symbol's model is after its last tick.
PERCEPTRON_STATE = "w array<double>, b double, tail_ids array<long>, tail_prices array<double>, tail_ts array<long>"

LEARNING_RATE = 0.01


def perceptron_rows(ids, prices, ts, new_from: int, w: np.ndarray, b: float,
                    threshold: float = fe.MOVE_THRESHOLD, lr: float = LEARNING_RATE):
    """Run the online perceptron over ticks in arrival order, starting to emit at
    position ``new_from``.  Returns (rows, w, b)."""
    out = []
    n = fe.N_FEATURES
    for i in range(max(new_from, n), len(ids)):
        window = sorted(zip(ts[i - n:i + 1], ids[i - n:i + 1], prices[i - n:i + 1]))
        p = [x[2] for x in window]
        x = np.array([p[k + 1] - p[k] for k in range(n)])
        r = 0.0 if p[n - 1] == 0 else (p[n] - p[n - 1]) / p[n - 1]
        y = 1 if r > threshold else -1
        pred = 1 if float(w @ x) + b >= 0 else -1
        if pred != y:
            w = w + lr * y * x
            b = b + lr * y
        out.append((int(ids[i]), pred, y, float(p[n]), int(window[n][0])))
    return out, w, b


def _learn(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Predictions, and each symbol's model after its last tick, from rows sorted by symbol and frame_id.

    A symbol's stored model comes first, marked as ``known``.  Only one piece of the input is held at a time, so a
    symbol may have any number of ticks.
    """
    n, symbol, model = fe.N_FEATURES, None, None
    names = [c.split()[0] for c in PERCEPTRON_OUT.split(", ")]
    stored = ["w", "b", "tail_ids", "tail_prices", "tail_ts"]

    def ended() -> pd.DataFrame:
        w, b, *tail = model
        return pd.DataFrame([[None, symbol, None, None, None, None, w.tolist(), b, *tail]], columns=names + stored)

    for pdf in pdfs:
        for product_id, rows in pdf.groupby("product_id", sort=False):
            if product_id != symbol:
                if symbol is not None:
                    yield ended()
                symbol, model = product_id, (np.zeros(n), 0.0, [], [], [])
            if rows["known"].iloc[0]:
                first = rows.iloc[0]
                model = (np.array(first["w"], float), first["b"], *(list(first[c]) for c in stored[2:]))
                rows = rows.iloc[1:]
            w, b, *tail = model
            ids, prices, ts = (held + rows[c].tolist() for held, c in zip(tail, ("frame_id", "price", "ts_ms")))
            found, w, b = perceptron_rows(ids, prices, ts, len(tail[0]), w, b)
            model = w, b, [int(i) for i in ids[-n:]], prices[-n:], [int(t) for t in ts[-n:]]
            if found:
                yield pd.DataFrame([(i, symbol, *rest) for i, *rest in found], columns=names).assign(**dict.fromkeys(stored))
    if symbol is not None:
        yield ended()


def run_perceptron(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                   trigger: str | None = None, max_files: int | None = None, topic: str = "predictions",
                   publish_to: str | None = None, kafka_options: dict | None = None):
    """Online perceptron per symbol; weights, bias and the last five ticks are
    kept between micro-batches, so a restart continues the same model.  With ``publish_to``
    (or ``kafka_options``) each prediction also goes to ``topic`` as JSON."""
    models = VersionedTable(spark, os.path.join(checkpoint, "models"), keep=STATE_VERSIONS)
    names = [c.split()[0] for c in PERCEPTRON_OUT.split(", ")]
    none = [F.expr(f"CAST(NULL AS {t}) AS {c}") for c, t in (x.split(" ") for x in PERCEPTRON_STATE.split(", "))]

    def each(batch: DataFrame, batch_id: int):
        ticks = tk.update_ticks(batch, ticker_time=True).select(
            "product_id", "frame_id", "price", "ts_ms", F.lit(False).alias("known"), *none)
        before = models.current(before=batch_id)
        if before is not None:
            ticks = ticks.unionByName(before.selectExpr("*", "0L AS frame_id", "0D AS price", "0L AS ts_ms", "true AS known"))
        learned = (ticks.repartition("product_id").sortWithinPartitions("product_id", F.desc("known"), "frame_id")
                   .mapInPandas(_learn, f"{PERCEPTRON_OUT}, {PERCEPTRON_STATE}")).persist()
        write_batch(learned.filter("frame_id is not null").select(*names), out_dir, batch_id)
        models.commit(learned.filter("frame_id is null").select("product_id", *[x.split()[0] for x in PERCEPTRON_STATE.split(", ")]),
                      version=batch_id)
        learned.unpersist()
        if publish_to or kafka_options:
            written = spark.read.parquet(batch_path(out_dir, batch_id))
            topics.write_topic_batch(topics.prediction_messages(written), topic, checkpoint, batch_id,
                                     publish_to, kafka_options)
    return _start_frames(spark, landing, max_files, checkpoint, trigger, each)


# --------------------------------------------------------------------------- tables

def run_latest_snapshot(spark: SparkSession, landing: str, table_dir: str, checkpoint: str,
                        trigger: str | None = None, max_files: int | None = None):
    """Keep the latest ticker per symbol as a table updated every micro-batch."""
    table = VersionedTable(spark, table_dir, keep=STATE_VERSIONS)

    def each(batch: DataFrame, batch_id: int):
        fresh = ind.latest_snapshot(tk.channel_ticks(batch, snapshot_fields=True, with_ts=False))
        prev = table.current(before=batch_id)
        merged = fresh if prev is None else po.latest_per_key(prev.unionByName(fresh),
                                                              ["product_id"], ["frame_id"])
        table.commit(merged, version=batch_id)
    return _start_frames(spark, landing, max_files, checkpoint, trigger, each)


def run_ingest_posts(spark: SparkSession, landing: str, posts_dir: str, accounts_dir: str,
                     quarantine_dir: str, topic_dir: str, checkpoint: str,
                     trigger: str | None = None, max_files: int | None = None):
    """Validate fetched statuses, quarantine rejects, publish normalized statuses,
    and upsert the post and account tables per micro-batch.  The statuses go to
    the ``posts`` topic under ``topic_dir``."""
    posts = BucketedTable(spark, posts_dir, po.POST_KEY, keep=STATE_VERSIONS)
    accounts = BucketedTable(spark, accounts_dir, po.ACCOUNT_KEY, keep=STATE_VERSIONS)

    def each(batch: DataFrame, batch_id: int):
        norm = po.normalize(batch, texts=True).persist()
        write_batch(norm.filter(~F.col("valid")).select("fetch_id").join(batch, "fetch_id"),
                     quarantine_dir, batch_id)
        topics.write_topic_batch(po.normalized_rows(norm).filter("valid").select(
            F.col("id").cast("string").alias("key"), "value"), "posts", checkpoint, batch_id, topic_dir)
        valid = po.valid_posts(norm)
        posts.merge(po.flat_posts(valid, ["fetched_at", "fetch_id"]), po.upsert_posts, batch_id,
                    [F.col("created_at").desc()])
        accounts.merge(po.flat_accounts(valid, ["fetched_at", "fetch_id"]), po.upsert_accounts, batch_id)
        norm.unpersist()
    stream = landing_stream(spark, landing, POSTS_SCHEMA, max_files)
    return start(stream.writeStream.foreachBatch(each), checkpoint, trigger)


def run_materialize_posts(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                          trigger: str | None = None, max_files: int | None = None):
    """Append each micro-batch's flattened posts, sorted by creation time."""
    def each(batch: DataFrame, batch_id: int):
        flat = po.flat_posts(po.valid_posts(po.normalize(batch, texts=True)))
        write_batch(flat.repartitionByRange("created_at"), out_dir, batch_id,
                     sort_by=[F.col("created_at")])
    stream = landing_stream(spark, landing, POSTS_SCHEMA, max_files)
    return start(stream.writeStream.foreachBatch(each), checkpoint, trigger)


def run_firehose_posts(spark: SparkSession, landing: str, out_dir: str, cursor_dir: str,
                       checkpoint: str, trigger: str | None = None, max_files: int | None = None,
                       topic: str = "posts", publish_to: str | None = None, kafka_options: dict | None = None):
    """Created posts from decoded commits, storing the resume cursor (latest seq
    divisible by 20) after every micro-batch; with ``publish_to`` (or
    ``kafka_options``) they also go to ``topic`` as JSON.

    With a new checkpoint and a stored cursor the stream continues after that
    cursor, and leaves out commits behind it whose posts are already written.
    """
    cursors = VersionedTable(spark, cursor_dir, keep=STATE_VERSIONS)
    # Where this checkpoint began: its batches are numbered on from earlier ones.
    begun = VersionedTable(spark, os.path.join(checkpoint, "resumed"))
    if begun.current() is None:
        last = cursors.current()
        place = (0, None) if last is None else (cursors.current_version() + 1, last.first()["cursor"])
        begun.commit(spark.createDataFrame([place], "first long, after long"))
    first, after = begun.current().first()

    def each(batch: DataFrame, batch_id: int):
        version = first + batch_id
        if after is not None:
            batch = batch.filter(F.col("seq") > after)
        fresh = fh.resume_cursor(batch)
        if first:
            earlier = spark.read.parquet(out_dir).filter(F.col("batch_id") < first)
            batch = batch.join(earlier.select("seq").distinct(), "seq", "left_anti")
        write_batch(fh.created_posts(fh.classify_repo_ops(batch)), out_dir, version)
        if publish_to or kafka_options:
            written = spark.read.parquet(batch_path(out_dir, version))
            topics.write_topic_batch(topics.post_messages(written), topic, checkpoint, batch_id,
                                     publish_to, kafka_options)
        prev = cursors.current(before=version)
        merged = fresh if prev is None else prev.unionByName(fresh).agg(F.max("cursor").alias("cursor"))
        cursors.commit(merged.coalesce(1), version=version)
    stream = landing_stream(spark, landing, COMMITS_SCHEMA, max_files)
    return start(stream.writeStream.foreachBatch(each_once(spark, "seq", checkpoint, each)), checkpoint, trigger)


def run_live_posts(spark: SparkSession, landing: str, table_dir: str, checkpoint: str,
                   trigger: str | None = None, max_files: int | None = None):
    """Keep a table of the firehose posts that exist: created, and not deleted since.

    The table holds the last change of every post, deletions included, so a change that arrives late, or twice, never
    undoes a later one.  :func:`tidemark.operators.firehose.live_posts` picks the posts that exist.
    """
    table = BucketedTable(spark, table_dir, ["uri"], keep=STATE_VERSIONS)

    def each(batch: DataFrame, batch_id: int):
        table.merge(fh.last_changes(fh.post_changes(batch)), fh.last_changes, batch_id)
    stream = landing_stream(spark, landing, COMMITS_SCHEMA, max_files)
    return start(stream.writeStream.foreachBatch(each), checkpoint, trigger)


def run_archive_table(spark: SparkSession, landing: str, url: str, table: str,
                      quarantine_dir: str, checkpoint: str, trigger: str | None = None,
                      max_files: int | None = None, properties: dict | None = None):
    """Insert validated ticker rows into a relational table over JDBC, 100 rows
    per insert batch.

    The table has the 18 archive columns, a surrogate ``id`` (frame_id * 10000 +
    event * 100 + ticker, positive and distinct) and the ``batch_id`` that wrote
    it.  A retried micro-batch first deletes the rows of its own batch_id, so a
    restart never inserts a frame twice.
    """
    from tidemark.sources.archives import write_jdbc

    def each(batch: DataFrame, batch_id: int):
        validated = fr.validate_frames(batch.dropDuplicates(["frame_id"]), keep=("frame",)).persist()
        rows = fr.flatten_tickers(validated).select(
            (F.col("frame_id") * 10000 + F.col("_e") * 100 + F.col("_t")).alias("id"),
            *fr.ARCHIVE_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch_id"))
        _delete_batch(spark, url, table, batch_id, properties)
        write_jdbc(rows, url, table, batch_size=100, properties=properties)
        write_batch(validated.filter(~F.col("valid")).select("frame_id", "frame"),
                     quarantine_dir, batch_id)
        validated.unpersist()
    return _start_frames(spark, landing, max_files, checkpoint, trigger, each)


def _delete_batch(spark: SparkSession, url: str, table: str, batch_id: int,
                  properties: dict | None) -> None:
    """Remove rows an earlier attempt of this batch inserted (no-op for a new table)."""
    jvm = spark._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        meta = conn.getMetaData().getTables(None, None, table.upper(), None)
        if meta.next():
            st = conn.prepareStatement(f"DELETE FROM {table} WHERE batch_id = ?")
            st.setLong(1, batch_id)
            st.executeUpdate()
            st.close()
    finally:
        conn.close()


def dropped_late_rows(query) -> int:
    """Rows the query's stateful operators dropped as late (behind the watermark)
    in its recent micro-batches; 0 when it has none."""
    return sum(op.get("numRowsDroppedByWatermark", 0) for progress in query.recentProgress
               for op in progress.get("stateOperators", []))
