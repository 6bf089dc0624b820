import copy
import datetime as dt
import json


from tidemark.operators import posts as po

# A status as a server returns it; every value is made up for the test.
STATUS = {
    "id": "101", "created_at": "2024-03-04T00:00:10.500Z", "in_reply_to_id": None,
    "in_reply_to_account_id": None, "sensitive": False, "spoiler_text": "", "visibility": "public",
    "language": "en", "uri": "https://hub.example/s/101", "url": "https://hub.example/@a/101",
    "replies_count": 0, "reblogs_count": 1, "favourites_count": 5, "favourited": False,
    "reblogged": False, "muted": False, "bookmarked": False, "content": "<p>héllo 🚀</p>",
    "reblog": None, "application": {"name": "Web"}, "media_attachments": [], "mentions": [],
    "tags": [{"name": "x"}], "emojis": [], "card": None, "poll": None,
    "account": {"id": "9", "username": "alice", "acct": "alice", "display_name": "Alice",
                "locked": False, "bot": False, "discoverable": None, "group": False,
                "created_at": "2023-01-01T00:00:00.000Z", "note": "hi", "url": "https://hub.example/@a",
                "avatar": "a", "avatar_static": "a", "header": "h", "header_static": "h",
                "followers_count": 3, "following_count": 4, "statuses_count": 5,
                "last_status_at": "2024-03-03", "emojis": [], "fields": [], "uri": "extra"},
}


def landed(spark, statuses):
    base = dt.datetime(2024, 3, 4, 0, 1)
    rows = [(i + 1, "https://hub.example", base + dt.timedelta(seconds=i),
             s if isinstance(s, str) or s is None else json.dumps(s)) for i, s in enumerate(statuses)]
    return spark.createDataFrame(rows, "fetch_id bigint, server string, fetched_at timestamp, status string")


def variant(**changes):
    s = copy.deepcopy(STATUS)
    for k, v in changes.items():
        if k.startswith("account__"):
            s["account"][k[9:]] = v
        elif v is ...:
            s.pop(k)
        else:
            s[k] = v
    return s


def test_validation_rules(spark):
    cases = [STATUS, variant(content=None), variant(account=None), variant(favourites_count="many"),
             variant(favourites_count="12"), variant(favourites_count=12.0), variant(id=101),
             variant(sensitive="false"), variant(created_at=...), variant(created_at="yesterday"),
             variant(account__bot=None), variant(language=...), "{not json", None]
    out = {r.fetch_id: r for r in po.normalized_rows(po.normalize(landed(spark, cases))).collect()}
    valid = [k for k, r in sorted(out.items()) if r.valid]
    assert valid == [1, 5, 6, 9, 12]
    v = json.loads(out[1].value)
    assert v["created_at"] == 1709510410 and v["account"]["created_at"] == 1672531200
    assert "bookmarked" not in v and "uri" not in v["account"] and v["card"] is None
    assert v["content"] == "<p>héllo 🚀</p>"
    assert out[9].created_at_s == int(dt.datetime(2024, 3, 4, 0, 1, 8, tzinfo=dt.timezone.utc).timestamp())
    assert out[13].value is None and out[14].valid is False


def test_projections(spark):
    valid = po.valid_posts(po.normalize(landed(spark, [STATUS]), texts=True))
    post = po.flat_posts(valid).first()
    assert post.account_id == "9" and post.username == "alice"
    assert post.created_at == dt.datetime(2024, 3, 4, 0, 0, 10)
    assert post.tags == ['{"name":"x"}'] and post.application == '{"name":"Web"}'
    acc = po.flat_accounts(valid).first()
    assert acc.discoverable is None and acc.fields == [] and acc.created_at == dt.datetime(2023, 1, 1)
    wh = po.warehouse_posts(valid).first()
    assert wh.created_at_ms == 1709510410000 and wh.sensitive == 0 and wh.in_reply_to_id == ""
    doc = po.search_documents(po.flat_posts(valid)).first()
    assert doc.created_at == "2024/03/04 00:00:10"


def test_windows_ranks_and_upserts(spark):
    a = variant(id="5", favourites_count=1)
    b = variant(id="5", favourites_count=3)          # refetch with grown count
    c = variant(id="7", favourites_count=3)
    d = variant(id="7", favourites_count=3)          # exact copy
    renamed = variant(id="8", favourites_count=0, account__username="alice2")
    flat = po.flat_posts(po.valid_posts(po.normalize(landed(spark, [a, b, c, d, renamed]), texts=True)),
                         keep=["fetched_at", "fetch_id"])
    distinct = po.window_distinct_posts(flat)
    assert distinct.count() == 4
    top = po.top_posts_per_window(flat).orderBy("rank").collect()
    assert [(r.id, r.fetch_id) for r in top] == [("5", 2), ("7", 3), ("7", 4), ("5", 1), ("8", 5)]
    ranked = po.rank_posts(distinct).orderBy("position").collect()
    assert [(r.position, r.id, r.favourites_count) for r in ranked][:2] == [(1, "5", 3), (2, "7", 3)]
    assert [r.id for r in po.top_posts(distinct, 2).collect()] == ["5", "7"]
    posts = {r.id: r for r in po.upsert_posts(flat).collect()}
    assert posts["5"].favourites_count == 3 and posts["7"].fetch_id == 4
    accounts = po.upsert_accounts(po.flat_accounts(po.valid_posts(po.normalize(
        landed(spark, [a, renamed]), texts=True)), keep=["fetched_at", "fetch_id"])).collect()
    assert sorted(r.username for r in accounts) == ["alice", "alice2"]
    looked = po.lookup_posts(po.upsert_posts(flat), [("9", "7"), ("0", "0")]).collect()
    assert [r.id for r in looked] == ["7"]


def test_incremental_cursor(spark):
    statuses = [variant(id="10"), variant(id="20"), variant(id="9")]
    valid = po.valid_posts(po.normalize(landed(spark, statuses)))
    cursors = spark.createDataFrame([("https://hub.example", "9", dt.datetime(2024, 1, 1)),
                                     ("https://other.example", None, dt.datetime(2024, 1, 1))],
                                    "server string, last_id string, updated_at timestamp")
    taken, new = po.incremental_posts(valid, cursors)
    assert sorted(r.id for r in taken.collect()) == ["10", "20"]
    cur = {r.server: r.last_id for r in new.collect()}
    assert cur == {"https://hub.example": "20", "https://other.example": None}
    again, _ = po.incremental_posts(valid, new)
    assert again.count() == 0


def test_nested_text_keeps_original_key_order(spark):
    s = variant(media_attachments=[{"id": "1", "type": "image", "url": "u", "description": None}, "plain"],
                card={"url": "c", "title": "t"})
    post = po.flat_posts(po.valid_posts(po.normalize(landed(spark, [s]), texts=True))).first()
    assert post.media_attachments == ['{"id":"1","type":"image","url":"u","description":null}', '"plain"']
    assert post.card == '{"url":"c","title":"t"}'


def test_large_counts_and_odd_elements_survive(spark):
    cases = [variant(favourites_count=3_000_000_000, account__followers_count=2**40, tags=["{x", "ok", {"a": 1}, 2])]
    norm = po.normalize(landed(spark, cases), texts=True)
    value = json.loads(po.normalized_rows(norm).first().value)
    assert value["favourites_count"] == 3_000_000_000 and value["account"]["followers_count"] == 2**40
    flat = po.flat_posts(norm).first()
    assert flat.favourites_count is None and [json.loads(t) for t in flat.tags] == ["{x", "ok", {"a": 1}, 2]


def test_only_one_whole_object_is_json(spark):
    from tidemark.functions.json import json_object
    texts = ['{"a":1}', ' {"a":{"b":[1,2]}}\n', '{"a":1}}', '{"a":1} junk}', '{"a":1}{"b":2}', '{"a":1},{"b":2}',
             '{"a":1}] x}', "[1]", "1", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    good = [r.i for r in rows.filter(json_object(rows.t).isNotNull()).orderBy("i").collect()]
    assert good == [0, 1]
