import json
import os

from conftest import envelope, frames_df

from tidemark.plans.market import publish
from tidemark.operators import indicators as ind, ticks as tk
from tidemark.sources import topics


def test_relay_sends_each_frame_once_and_resumes(spark, workdir):
    texts = [envelope(), "ping", None, envelope(product_id="BTC-USD")]
    f = frames_df(spark, texts)
    target, progress = os.path.join(workdir, "topics"), os.path.join(workdir, "progress")
    assert topics.relay(f.filter("frame_id <= 2").unionByName(f.filter("frame_id = 1")), target, progress) == 2
    assert topics.relay(f, target, progress) == 4
    assert topics.relay(f, target, progress) == 4
    sent = topics.read_topic(spark, target, "ticker").collect()
    assert sorted(int(r.key) for r in sent) == [1, 2, 3, 4]
    assert {int(r.key): r.value for r in sent}[1] == texts[0]


def test_moving_averages_routed_to_symbol_topics(spark, workdir):
    f = frames_df(spark, [envelope(product_id="A-USD"), envelope(product_id="B-USD")])
    ma = ind.moving_average(tk.any_ticks(f, require_ts=True))
    target = os.path.join(workdir, "topics")
    publish(ma, topics.moving_average_messages, target, compression="gzip")
    got = topics.read_topic(spark, target, "A-USD-ma5s").collect()
    assert len(got) == 5 and set(json.loads(got[0].value)) == {"product_id", "window_end", "ma5s"}


def test_jobs_publish(spark, sf001, workdir):
    from tidemark.plans import firehose, frames, social
    target = os.path.join(workdir, "topics")
    keyed = firehose.key_github_events(spark, sf001, publish_to=target)
    assert topics.read_topic(spark, target, "github_events").count() == keyed.count()
    routed = frames.route_frames_by_symbol(spark, sf001, publish_to=target)
    assert topics.read_topic(spark, target, "unknown-ticker").count() == routed.filter(
        "topic = 'unknown-ticker'").count()
    norm = social.normalize_posts(spark, sf001, quarantine_dir=os.path.join(workdir, "q"), publish_to=target)
    assert topics.read_topic(spark, target, "posts").count() == norm.filter("valid").count()
    assert spark.read.parquet(os.path.join(workdir, "q")).count() == norm.filter("not valid").count()


def test_replays_reach_their_topics_and_projections_their_tables(spark, sf001, workdir):
    from tidemark.plans import market, social, storage
    target, table = os.path.join(workdir, "topics"), os.path.join(workdir, "posts")
    replayed = storage.replay_archive_parquet(spark, sf001, publish_to=target)
    assert sorted(r.value for r in topics.read_topic(spark, target, "ticker").collect()) == sorted(
        r.value for r in replayed.collect())
    averages = market.replay_moving_average(spark, sf001, publish_to=target)
    name, n = averages.groupBy("topic").count().orderBy("topic").first()
    assert topics.read_topic(spark, target, name).count() == n
    posts = social.project_posts(spark, sf001, table_dir=table)
    assert spark.read.parquet(table).count() == posts.count() > 0


def test_topic_stream_and_json_table(spark, workdir):
    from pyspark.sql import functions as F
    target = os.path.join(workdir, "topics")
    msgs = spark.createDataFrame([('{"a": 1, "b": "x"}',), ("not json",)], "value string")
    topics.write_topic(msgs, target, "t1")
    stream = topics.topic_stream(spark, "t1", target)
    ck, out = os.path.join(workdir, "ck"), os.path.join(workdir, "out")
    topics.stream_to_topic(stream.select("value"), ck, out, "t2")
    copied = topics.read_topic(spark, out, "t2")
    assert sorted(r.value for r in copied.collect()) == sorted(r.value for r in msgs.collect())
    table = topics.json_topic_table(copied.withColumn("timestamp", F.current_timestamp()),
                                    "a INT, b STRING", "t2_table")
    assert sorted((r.a, r.b) for r in spark.sql("SELECT a, b FROM t2_table").collect()
                  if r.a is not None) == [(1, "x")]


def test_score_messages_format(spark):
    df = spark.createDataFrame([("A", 3000.456, "UP", 0.61234, 0.38766)],
                               "product_id string, price double, prediction string, prob_up double, prob_not_up double")
    msg = json.loads(topics.score_messages(df).first().value)
    assert msg["text"] == "A 3000.46 -> UP (up 0.612, not up 0.388)"


def test_json_lines_replay_sends_each_line(spark, workdir):
    from tidemark.plans import storage
    folder, target = os.path.join(workdir, "archive"), os.path.join(workdir, "topics")
    # Made-up lines: padded, blank and not JSON.
    lines = ['{"product_id":"A-USD","price":1.0}', '  {"product_id":"B-USD","price":null}\t', " \t ", "", "ping"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(folder)
    out = storage.replay_archive_jsonl(spark, folder, publish_to=target)
    sent = sorted(r.value for r in topics.read_topic(spark, target, "ticker").collect())
    assert sent == sorted(r.value for r in out.collect()) == sorted(x.strip() for x in lines if x.strip())


def test_routed_batch_writes_few_files_whatever_the_number_of_tasks(spark, workdir):
    messages = spark.range(0, 1200, 1, 12).selectExpr("cast(id as string) key", "'m' || id value", "'t' || id % 5 topic")
    target = os.path.join(workdir, "topics")
    topics.write_routed_batch(messages, os.path.join(workdir, "ck"), 0, target)
    files = [f for _, _, names in os.walk(target) for f in names if f.endswith(".parquet")]
    assert len(files) <= 12
    rows = lambda df: sorted(map(tuple, df.select("key", "value", "topic").collect()))
    assert rows(topics.read_topics(spark, target)) == rows(messages)
