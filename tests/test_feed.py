"""Streams of raw frames that are stopped, started again and made to repeat a batch."""
import os
from collections import Counter

import pytest
from conftest import envelope, frames_df
from pyspark.sql import Window, functions as F

from tidemark.operators import frames as fr
from tidemark.operators import indicators as ind
from tidemark.operators import ticks as tk
from tidemark.sources import topics
from tidemark.streaming import feed, jobs
from tidemark.streaming.landing import append_landing
from tidemark.streaming.seen import SeenIds


def test_seen_ids_keep_gaps_not_ids(spark, workdir):
    seen = SeenIds(spark, workdir, block_ids=1000)
    ids = lambda *x: spark.createDataFrame([(i,) for i in x], "i long")
    take = lambda batch_id, *x: sorted(r.i for r in seen.take(ids(*x), "i", batch_id).collect())
    held = lambda: sorted(map(tuple, seen.table.current().collect()))
    assert take(0, *range(0, 600, 2), 4, 4, None) == list(range(0, 600, 2))
    assert len(held()) == 300
    assert take(1, *range(1, 599, 2), 8, 2500, -3) == [-3, *range(1, 599, 2), 2500]
    assert held() == [(-3, -3), (0, 598), (2500, 2500)]
    assert take(2, 0, 598, 599, 2500) == [599]
    assert take(2, 0, 598, 599, 2500) == [599]         # the same batch once more
    assert take(3, *range(600, 1200)) == list(range(600, 1200))
    assert held() == [(-3, -3), (0, 999), (1000, 1199), (2500, 2500)]


@pytest.fixture(scope="module")
def frames(spark):
    texts = [envelope(product_id=("A/USD", "B-USD", "B-USD")[i % 3], price=str({50: 40, 54: 60}.get(i // 3, 100 + i % 7 / 10)),
                      ts=f"2024-01-01T00:{i // 60:02d}:{i % 60:02d}Z") for i in range(330)]
    texts += ["not json", None, "", envelope(product_id=None), envelope(price="x")]
    df = frames_df(spark, texts)
    return df.unionByName(df.filter("frame_id % 7 = 0"))  # redelivered copies


class Stopped(Exception):
    pass


def run_with_stops(frames, workdir, run, monkeypatch, module, name, after):
    """Run over a first part, fail in a second one after ``after`` calls of ``module.name``, and run on."""
    landing = os.path.join(workdir, "landing")
    append_landing(frames.filter("frame_id <= 150 and frame_id != 20"), landing, 2)
    run(landing)
    append_landing(frames.filter("frame_id > 150 or frame_id = 20 or frame_id % 14 = 0"), landing, 2)
    calls, whole = [], getattr(module, name)

    def failing(*args, **kw):
        calls.append(1)
        if len(calls) > after:
            raise Stopped
        return whole(*args, **kw)

    with monkeypatch.context() as m:
        m.setattr(module, name, failing)
        with pytest.raises(Exception, match="Stopped"):
            run(landing)
    run(landing)
    run(landing)


def routed(frames):
    return Counter((str(r.frame_id), r.value, r.topic) for r in fr.route_by_symbol(frames.dropDuplicates(["frame_id"])).collect())


def test_routing_delivers_each_frame_once_after_a_stop(spark, frames, workdir, monkeypatch):
    target = os.path.join(workdir, "topics")
    from tidemark.sources.versioned import VersionedTable
    run_with_stops(frames, workdir, lambda landing: feed.run_routing(spark, landing, os.path.join(workdir, "ck"), target),
                   monkeypatch, topics, "write_routed_batch", 0)
    assert Counter(map(tuple, topics.read_topics(spark, target).collect())) == routed(frames)
    assert topics.read_topic(spark, target, "A/USD").count() == 110
    assert VersionedTable(spark, os.path.join(workdir, "ck", "seen")).current().count() == 1


def test_ticker_feed_fills_every_output_once_after_a_stop_between_two(spark, frames, workdir, monkeypatch):
    out = os.path.join(workdir, "out")
    # Each batch writes four tables; the second run stops after two of them.
    run_with_stops(frames, workdir, lambda landing: feed.run_ticker_feed(spark, landing, out, os.path.join(workdir, "ck")),
                   monkeypatch, jobs, "write_batch", 2)
    distinct = frames.dropDuplicates(["frame_id"])
    archived, rejected = fr.archive_rows(frames)
    # Frame 20 came late, after frame 150; its symbol's ticks count in the order of arrival.
    order = F.when(F.col("frame_id") == 20, 150.5).otherwise(F.col("frame_id"))
    arrived = distinct.withColumn("frame_id", F.row_number().over(Window.orderBy(order)).cast("long"))
    rsi = ind.rsi(ind.number_ticks(tk.any_ticks(arrived)))
    signals = ind.trading_signals(ind.number_ticks(tk.channel_ticks(arrived).filter("price is not null")))
    rows = lambda df, *cols: Counter(map(tuple, df.select(*cols).collect()))
    of = lambda name: jobs.read_output(spark, os.path.join(out, name))
    assert rows(of("archive"), "product_id", "price") == rows(archived, "product_id", "price")
    assert rows(of("quarantine"), "frame_id") == rows(rejected, "frame_id")
    assert rows(of("rsi"), "product_id", "price", "rsi14") == rows(rsi, "product_id", "price", "rsi14")
    assert rows(of("signals"), "product_id", "ts", "price") == rows(signals, "product_id", "ts", "price")
    assert Counter(map(tuple, topics.read_topics(spark, os.path.join(out, "topics", "symbols")).collect())) == routed(frames)
    counts = {r.product_id: tuple(r)[1:] for r in feed.deliveries(spark, out).collect()}
    assert sum(c[0] for c in counts.values()) == distinct.count()
    assert counts["A/USD"] == (110, 110, 10, signals.filter("product_id = 'A/USD'").count())
    for name, n in (("rsi", rsi.count()), ("signals", signals.count())):
        assert topics.read_topic(spark, os.path.join(out, "topics", "indicators"), name).count() == n
    assert signals.count() > 0


def test_top_posts_of_closed_windows(spark, workdir):
    """Made-up statuses: two windows, one of them over two micro-batches, and one status that comes too late."""
    from test_posts import STATUS, landed, variant
    at = lambda s, i, n: variant(id=str(i), created_at=f"2024-01-01T00:{s // 60:02d}:{s % 60:02d}Z", favourites_count=n)
    first = [at(1, 100 + i, i % 7) for i in range(15)]
    second = [at(29, 200, 50), at(95, 201, 1), at(31, 202, 3)]
    late = [at(2, 300, 99), at(400, 301, 1)]
    landing, out, ck = (os.path.join(workdir, d) for d in ("landing", "out", "ck"))
    rows = landed(spark, first + second + late)
    for low, high in ((1, 15), (16, 18), (19, 20)):
        append_landing(rows.filter(F.col("fetch_id").between(low, high)), landing)
        jobs.run_top_posts(spark, landing, out, ck)
    got = {}
    for r in jobs.read_output(spark, out).orderBy("window_end", "rank").collect():
        got.setdefault(r.window_end.strftime("%M:%S"), []).append(r.id)
    assert got == {"00:30": ["200", "106", "113", "105", "112", "104", "111", "103", "110", "102"], "01:00": ["202"],
                   "02:00": ["201"]}
