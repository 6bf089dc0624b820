from tidemark.operators import events as ev
from tidemark.operators import firehose as fh

SCHEMA = ("seq bigint, repo string, ops array<struct<action:string,path:string,cid:string>>, "
          "blocks map<string,struct<record_type:string,text:string,langs:array<string>>>")


def test_classify_ops(spark):
    post = {"c1": ("app.bsky.feed.post", "hi", ["en"]), "c2": ("app.bsky.feed.like", None, None)}
    rows = [
        (20, "did:a", [("create", "app.bsky.feed.post/k1", "c1"),
                       ("create", "app.bsky.feed.post/k1", "c1"),
                       ("create", "app.bsky.feed.like/k2", "c2"),
                       ("create", "app.bsky.feed.repost/k3", "c2"),   # wrong record type
                       ("create", "app.bsky.feed.like/k4", None),     # no cid
                       ("update", "app.bsky.feed.post/k1", "c1"),
                       ("delete", "app.bsky.graph.follow/k5", None),
                       ("create", "app.bsky.actor.profile/self", "c1")], post),
        (20, "did:a", [("create", "app.bsky.feed.post/k1", "c1")], post),   # redelivered copy
        (40, "did:b", [("delete", "app.bsky.feed.post/k9", None)], None),   # no blocks
        (41, "did:b", [("delete", "app.bsky.feed.post/k9", None)], {}),     # empty blocks
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    out = fh.classify_repo_ops(df).collect()
    got = sorted((r.kind, r.action, r.uri) for r in out)
    assert got == [("follow", "deleted", "at://did:a/app.bsky.graph.follow/k5"),
                   ("like", "created", "at://did:a/app.bsky.feed.like/k2"),
                   ("post", "created", "at://did:a/app.bsky.feed.post/k1"),
                   ("post", "created", "at://did:a/app.bsky.feed.post/k1")]
    posts = fh.created_posts(fh.classify_repo_ops(df)).collect()
    assert [(p.author, p.text, p.langs) for p in posts] == [("did:a", "hi", ["en"])] * 2
    assert fh.resume_cursor(df).first().cursor == 40


def test_key_events(spark):
    rows = [(1, '{"id":"42","type":"PushEvent"}'), (2, '{"id":43}'), (3, '{"type":"x"}'),
            (4, '{"id":"44"'), (5, '{"id":null}')]
    df = spark.createDataFrame(rows, "landing_id bigint, payload string")
    assert sorted((r.landing_id, r.key) for r in ev.key_events(df).collect()) == [(1, "42"), (2, "43")]
