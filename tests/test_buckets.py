"""Merges into bucketed tables, and the posts that exist, with changes that come late, twice or after a stop."""
import os

from pyspark.sql import functions as F

from tidemark.operators import firehose as fh
from tidemark.operators.posts import latest_per_key
from tidemark.sources.buckets import BucketedTable
from tidemark.streaming import jobs
from tidemark.streaming.landing import COMMITS_SCHEMA, append_landing


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path)
            for f in names if f.endswith(".parquet")}


def test_merge_rewrites_only_touched_buckets(spark, workdir):
    table = BucketedTable(spark, workdir, ["k"], buckets=8, keep=2)
    latest = lambda rows: latest_per_key(rows, ["k"], ["at"])
    rows = spark.range(200).selectExpr("id AS k", "0 AS at", "'old' AS v")
    assert table.merge(rows, latest) == 0 and table.current().count() == 200
    before, held = files(os.path.join(workdir, "rows")), table.folders()
    change = spark.createDataFrame([(7, 1, "new"), (500, 1, "new")], "k long, at int, v string")
    for _ in range(2):  # the second time as after a stop
        table.merge(change, latest, version=1)
        now = table.folders()
        moved = {b for b in now if now[b] != held[b]}
        assert 1 <= len(moved) <= 2 and len(now) == 8
        after = files(os.path.join(workdir, "rows"))
        assert all(after[f] == t for f, t in before.items())
        assert {(r.k, r.v) for r in table.current().filter("v = 'new'").collect()} == {(7, "new"), (500, "new")}
        assert table.current().count() == 201 and table.current(before=1).count() == 200
    # A bucket whose rows all go is gone, also for a new reader.
    table.merge(change, lambda r: latest(r).filter("k != 7 and k != 500 and k > 100"), version=2)
    again = BucketedTable(spark, workdir, ["k"]).current()
    assert again.filter("k in (7, 500)").count() == 0 and again.filter("k > 100").count() == 99
    table.merge(change.limit(0), latest, version=3)
    assert table.current().count() == again.count()


def commits(spark, changes):
    """Made-up commits of one repository: (seq, action, key, text), a deletion without any block."""
    rows = [(seq, "did:a", None, [(action, f"app.bsky.feed.post/{key}", None if action == "delete" else "c")],
             None if action == "delete" else {"c": ("app.bsky.feed.post", text, ["en"])}) for seq, action, key, text in changes]
    return spark.createDataFrame(rows, COMMITS_SCHEMA)


def test_live_posts_with_late_and_repeated_commits(spark, workdir):
    parts = [[(1, "create", "a", "a1"), (2, "create", "b", "b1"), (3, "delete", "c", None), (9, "delete", "e", None)],
             [(4, "delete", "a", None), (5, "create", "c", ""), (6, "create", "b", "b2"), (2, "create", "b", "b1")],
             [(7, "create", "a", "a2"), (8, "update", "a", "a3"), (5, "create", "c", ""), (4, "delete", "a", None),
              (3, "create", "e", "late")]]
    landing, table, ck = (os.path.join(workdir, d) for d in ("landing", "table", "ck"))
    for part in parts:
        append_landing(commits(spark, part), landing)
        jobs.run_live_posts(spark, landing, table, ck)
    got = fh.live_posts(BucketedTable(spark, table, ["uri"]).current())
    assert {(r.uri[-1], r.seq, r.text) for r in got.collect()} == {("a", 7, "a2"), ("b", 6, "b2"), ("c", 5, "")}
    assert got.count() == 3 and got.filter(F.col("author") == "did:a").count() == 3
