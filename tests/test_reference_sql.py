import pytest

from sqlcheck import assert_same, duck
from tidemark.plans import (firehose, firehose_sql, frames, learning, learning_sql, market_sql, social,
                            social_sql)

JOBS = [
    (firehose, firehose_sql, "classify_repo_ops"), (firehose, firehose_sql, "created_posts"),
    (firehose, firehose_sql, "live_posts"),
    (firehose, firehose_sql, "resume_cursor"), (firehose, firehose_sql, "key_github_events"),
    (learning, learning_sql, "delta_features"), (learning, learning_sql, "next_tick_labels"),
    (learning, learning_sql, "label_distribution"), (learning, learning_sql, "training_sample"),
    (learning, learning_sql, "threshold_labels"),
    (social, social_sql, "window_distinct_posts"), (social, social_sql, "rank_posts"),
    (social, social_sql, "top_posts"), (social, social_sql, "top_posts_per_window"),
    (social, social_sql, "recent_posts"), (social, social_sql, "merge_feeds"),
    (social, social_sql, "backfill_posts"), (social, social_sql, "incremental_posts"),
    (social, social_sql, "warehouse_rows"),
    (frames, market_sql, "relay_frames"), (frames, market_sql, "route_frames_by_symbol"),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("mod,sql,name", JOBS, ids=[j[2] for j in JOBS])
def test_job_matches_reference_sql(spark, sf001, con, mod, sql, name):
    assert_same(getattr(mod, name)(spark, sf001), con, getattr(sql, name.upper() + "_SQL"))


@pytest.fixture(scope="module")
def odd_con(data_root):
    import os
    return duck(os.path.join(data_root, "odd")), os.path.join(data_root, "odd")


@pytest.mark.parametrize("mod,sql,name", JOBS, ids=[j[2] for j in JOBS])
def test_job_matches_reference_sql_on_odd_tables(spark, odd_con, mod, sql, name):
    con, root = odd_con
    assert_same(getattr(mod, name)(spark, root), con, getattr(sql, name.upper() + "_SQL"))
