"""The physical plans keep the properties the jobs rely on at scale."""

import os

from tidemark.operators import posts as po
from tidemark.plans import market


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_frames_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(market.symbol_rsi(spark, sf001))
    assert "ReadSchema: struct<frame_id:bigint,frame:string>" in plan


def test_latest_snapshot_aggregates_before_shuffle(spark, sf001):
    plan = _plan(market.latest_snapshot(spark, sf001))
    assert "partial_max_by" in plan


def test_recent_points_limits_each_group_before_shuffle(spark, sf001):
    plan = _plan(market.recent_points(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_lookup_filter_reaches_scan(spark, workdir):
    rows = spark.createDataFrame([("a", "1", "x", 1), ("b", "2", "y", 2)],
                                 "account_id string, id string, content string, favourites_count int")
    rows = rows.selectExpr("*", "timestamp'2024-01-01 00:00:00' AS created_at")
    path = os.path.join(workdir, "posts")
    rows.write.parquet(path)
    out = po.lookup_posts(spark.read.parquet(path), [("a", "1")])
    plan = _plan(out)
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    assert "account_id" in pushed
    assert [r.id for r in out.collect()] == ["1"]


def test_frames_are_validated_once(spark):
    from conftest import envelope, frames_df
    from tidemark.operators import frames as fr
    validated = fr.validate_frames(frames_df(spark, [envelope()]))
    plan = validated._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("forall(") == 2  # of a frame's events, and of an event's tickers
