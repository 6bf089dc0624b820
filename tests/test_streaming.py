import json
import os

from conftest import envelope, frames_df
from pyspark.sql import functions as F

from tidemark.operators import indicators as ind
from tidemark.operators import ticks as tk
from tidemark.sources import topics
from tidemark.streaming import jobs
from tidemark.streaming.landing import append_landing


def _frames(spark):
    prices = [100 + ((i * 37) % 11) - 5 for i in range(260)]
    texts = [envelope(product_id=("A-USD" if i % 3 else "B-USD"), price=str(p),
                      ts=f"2024-01-01T00:{i // 60:02d}:{i % 60:02d}Z") for i, p in enumerate(prices)]
    df = frames_df(spark, texts)
    return df.unionByName(df.filter("frame_id % 17 = 0"))  # redelivered copies


def test_rsi_stream_restart_equals_batch(spark, workdir):
    df = _frames(spark)
    landing = os.path.join(workdir, "landing")
    args = (os.path.join(workdir, "out"), os.path.join(workdir, "state"), os.path.join(workdir, "ck"))
    topic_dir = os.path.join(workdir, "topics")
    append_landing(df.filter("frame_id <= 120"), landing, 2)
    jobs.run_rsi(spark, landing, *args, publish_to=topic_dir)
    append_landing(df.filter("frame_id > 120"), landing, 2)
    jobs.run_rsi(spark, landing, *args, publish_to=topic_dir)
    jobs.run_rsi(spark, landing, *args, publish_to=topic_dir)  # nothing new: nothing repeated
    got = sorted(jobs.read_output(spark, args[0]).collect())
    want = sorted(ind.rsi(ind.number_ticks(tk.any_ticks(df).drop("ts"))).collect())
    assert got == want and len(got) > 0
    sent = [json.loads(r.value) for r in topics.read_topic(spark, topic_dir, "rsi").collect()]
    assert sorted((m["product_id"], m["price"]) for m in sent) == sorted((r.product_id, r.price) for r in want)


def test_perceptron_stream_restart_equals_one_run(spark, workdir):
    df = _frames(spark).withColumn("frame", F.regexp_replace(
        "frame", '"type": "ticker"', '"type": "ticker", "time": "2024-01-01T00:00:00Z"'))
    one, two = os.path.join(workdir, "one"), os.path.join(workdir, "two")
    append_landing(df, os.path.join(one, "landing"))
    jobs.run_perceptron(spark, os.path.join(one, "landing"), os.path.join(one, "out"), os.path.join(one, "ck"))
    append_landing(df.filter("frame_id <= 100"), os.path.join(two, "landing"))
    jobs.run_perceptron(spark, os.path.join(two, "landing"), os.path.join(two, "out"), os.path.join(two, "ck"))
    append_landing(df.filter("frame_id > 100"), os.path.join(two, "landing"))
    jobs.run_perceptron(spark, os.path.join(two, "landing"), os.path.join(two, "out"), os.path.join(two, "ck"))
    a = sorted(jobs.read_output(spark, os.path.join(one, "out")).collect())
    b = sorted(jobs.read_output(spark, os.path.join(two, "out")).collect())
    assert a == b and len(a) > 200


def test_ingest_posts_replay_leaves_tables_unchanged(spark, workdir):
    from test_posts import STATUS, landed, variant
    from tidemark.sources.buckets import BucketedTable
    statuses = [STATUS, variant(id="102", favourites_count=7), variant(content=None),
                variant(id="102", favourites_count=9)]
    df = landed(spark, statuses)
    landing = os.path.join(workdir, "landing")
    dirs = [os.path.join(workdir, d) for d in ("posts", "accounts", "quarantine", "topic", "ck")]
    append_landing(df, landing)
    jobs.run_ingest_posts(spark, landing, *dirs)
    posts, accounts = (BucketedTable(spark, d, ["id"]) for d in dirs[:2])
    before = (sorted(posts.current().collect()), sorted(accounts.current().collect()))
    append_landing(df.filter("fetch_id <= 2"), landing)   # a replay of part of the input
    jobs.run_ingest_posts(spark, landing, *dirs)
    after = (sorted(posts.current().collect()), sorted(accounts.current().collect()))
    assert before == after
    assert {r.id: r.favourites_count for r in after[0]} == {"101": 5, "102": 9}
    assert jobs.read_output(spark, dirs[2]).count() == 1


def test_moving_average_stream_drops_ticks_behind_watermark(spark, workdir):
    first = [envelope(price="10", ts="2024-01-01T00:00:10Z"), envelope(price="20", ts="2024-01-01T00:01:00Z")]
    late = [envelope(price="1000", ts="2024-01-01T00:00:10.5Z"), envelope(price="30", ts="2024-01-01T00:02:00Z")]
    landing = os.path.join(workdir, "landing")
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    append_landing(frames_df(spark, first), landing)
    jobs.run_moving_average(spark, landing, out, ck)
    append_landing(frames_df(spark, late, start=3), landing)
    q = jobs.run_moving_average(spark, landing, out, ck)
    assert jobs.dropped_late_rows(q) > 0
    got = spark.read.parquet(out).collect()
    assert all(r.ma5s != 505.0 for r in got)            # the late tick never joined its windows
    assert sorted({r.ma5s for r in got}) == [10.0, 20.0]  # windows close once the watermark passes


def test_state_versions_are_bounded(spark, workdir):
    from tidemark.sources.versioned import VersionedTable
    t = VersionedTable(spark, os.path.join(workdir, "t"), keep=2)
    for i in range(5):
        t.commit(spark.createDataFrame([(i,)], "x int"), version=i)
    assert t.versions() == [3, 4] and t.current().first().x == 4
    other = VersionedTable(spark, os.path.join(workdir, "t"), keep=1)
    other.commit(spark.createDataFrame([(9,)], "x int"), version=9)
    assert t.versions() == [3, 4, 9]   # versions from another writer are left alone


def test_perceptron_stream_matches_brute_force_on_landed_frames(spark, sf001, workdir):
    import numpy as np
    from tidemark.plans import learning
    from tidemark.sources.tables import read_table
    frames = read_table(spark, sf001, "ticker_frames")
    landing = os.path.join(workdir, "landing")
    append_landing(frames, landing, 4)
    jobs.run_perceptron(spark, landing, os.path.join(workdir, "out"), os.path.join(workdir, "ck"))
    got = {r.frame_id: (r.pred, r.actual, r.price, r.ts_ms)
           for r in spark.read.parquet(os.path.join(workdir, "out")).collect()}
    rows = learning.threshold_labels(spark, sf001).toPandas().sort_values("frame_id")
    want = {}
    for _, g in rows.groupby("product_id"):
        w, b = np.zeros(5), 0.0
        for r in g.itertuples():
            x = np.array(r.features)
            pred = 1 if float(w @ x) + b >= 0 else -1
            if pred != r.label:
                w, b = w + 0.01 * r.label * x, b + 0.01 * r.label
            want[r.frame_id] = (pred, r.label, r.price, r.ts_ms)
    assert got == want and len(got) > 100


def test_archive_keeps_frames_that_arrive_hours_late(spark, workdir):
    from pyspark.sql import functions as F
    frames = frames_df(spark, [envelope(price=str(i)) for i in range(10)])
    late = frames.filter("frame_id > 7").withColumn("received_at", F.expr("received_at - interval 8 hours"))
    landing = os.path.join(workdir, "landing")
    dirs = [os.path.join(workdir, d) for d in ("out", "bad", "ck")]
    append_landing(frames.filter("frame_id <= 7"), landing)
    jobs.run_archive(spark, landing, *dirs)
    append_landing(late.union(frames.filter("frame_id = 3")), landing)   # late ones, and a redelivered copy
    jobs.run_archive(spark, landing, *dirs)
    assert sorted(r.price for r in jobs.read_output(spark, dirs[0]).collect()) == [float(i) for i in range(10)]


def test_firehose_resumes_from_its_cursor_with_a_new_checkpoint(spark, workdir):
    from tidemark.sources.versioned import VersionedTable
    from tidemark.streaming.landing import COMMITS_SCHEMA
    # Made-up commits, each with one new post.
    commits = spark.range(1, 61).selectExpr(
        "id AS seq", "'did:a' AS repo", "timestamp_seconds(id) AS time",
        "array(named_struct('action', 'create', 'path', 'app.bsky.feed.post/' || id, 'cid', 'c')) AS ops",
        "map('c', named_struct('record_type', 'app.bsky.feed.post', 'text', 'post ' || id, 'langs', array('en'))) AS blocks")
    commits = spark.createDataFrame(commits.collect(), COMMITS_SCHEMA)
    landing, out, cursor, topic_dir = (os.path.join(workdir, d) for d in ("landing", "out", "cursor", "topics"))
    append_landing(commits.filter("seq <= 45"), landing, 2)
    jobs.run_firehose_posts(spark, landing, out, cursor, os.path.join(workdir, "ck1"), publish_to=topic_dir)
    assert VersionedTable(spark, cursor).current().first().cursor == 40
    append_landing(commits.filter("seq > 45"), landing, 2)
    for _ in range(2):
        jobs.run_firehose_posts(spark, landing, out, cursor, os.path.join(workdir, "ck2"), publish_to=topic_dir)
    assert sorted(r.seq for r in jobs.read_output(spark, out).collect()) == list(range(1, 61))
    assert topics.read_topic(spark, topic_dir, "posts").count() == 60
    assert VersionedTable(spark, cursor).current().first().cursor == 60
