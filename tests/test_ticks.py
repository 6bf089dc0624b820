import json

from conftest import envelope, frames_df

from tidemark.operators import frames as fr
from tidemark.operators import ticks as tk


def test_readers_follow_channel_and_event_rules(spark):
    texts = [
        envelope(),                                   # 1 plain update
        "{'channel':'ticker'}",                       # 2 single quotes: not JSON
        envelope(event_type="snapshot"),              # 3 snapshot event
        envelope(channel="heartbeats"),               # 4 other channel
        json.dumps({"type": "ticker", "product_id": "ETH-USD", "price": 3001.0,
                    "parent_timestamp": "2024-01-01T00:00:09Z"}),   # 5 flat replay record
        envelope(price=""),                           # 6 empty price
        envelope(product_id="ETH-USD "),              # 7 trailing space kept
        envelope(ts="03/04/2024 10:00:00"),           # 8 unreadable timestamp
        envelope() + " trailing",                     # 9 trailing text: not JSON
        None, "",                                     # 10, 11
        json.dumps({"channel": "ticker", "timestamp": "2024-01-01T00:00:00Z", "events": []}),  # 12
    ]
    f = frames_df(spark, texts)
    ids = lambda df: sorted(r.frame_id for r in df.collect())
    assert ids(tk.any_ticks(f)) == [1, 3, 4, 7, 8]
    assert ids(tk.any_ticks(f, require_ts=True)) == [1, 3, 4, 7]
    assert ids(tk.channel_ticks(f)) == [1, 3, 6, 7, 8]
    assert ids(tk.update_ticks(f)) == [1, 4, 7, 8]
    norm = {r.frame_id: r for r in tk.normalized_ticks(f).collect()}
    assert sorted(norm) == [1, 5, 6, 7, 8]
    assert norm[5].kind == "flat" and norm[5].price == 3001.0
    assert norm[8].ts_from_frame is False
    assert [r.product_id for r in tk.any_ticks(f).filter("frame_id = 7").collect()] == ["ETH-USD "]


def test_archive_validation_rejects_whole_frames(spark):
    two = json.loads(envelope())
    two["events"].append(json.loads(envelope())["events"][0])
    two["events"][1]["tickers"].append(dict(two["events"][1]["tickers"][0], product_id="BTC-USD"))
    texts = [
        json.dumps(two),                  # 1: 3 rows
        envelope(best_bid=""),            # 2: rejected
        envelope(last_size="x"),          # 3: kept, last_size null
        envelope(low_52_w=1500),          # 4: number instead of text: rejected
        envelope(event_type="snapshot"),  # 5: valid, no rows
        "ping",                           # 6: unreadable
    ]
    rows, rejected = fr.archive_rows(frames_df(spark, texts))
    got = rows.collect()
    assert sorted(r.frame_id for r in got) == [1, 1, 1, 3]
    assert [r.last_size for r in got if r.frame_id == 3] == [None]
    assert sorted(r.frame_id for r in rejected.collect()) == [2, 4, 6]


def test_route_and_epoch(spark):
    texts = [envelope(), "ping", None,
             json.dumps({"channel": "ticker", "time": "2024-01-01T00:00:01.5Z", "events": []}),
             json.dumps({"channel": "ticker", "time": "soon", "events": []})]
    f = frames_df(spark, texts)
    topics = {r.frame_id: r.topic for r in fr.route_by_symbol(f).collect()}
    assert topics == {1: "ETH-USD", 2: "unknown-ticker", 3: "unknown-ticker",
                      4: "unknown-ticker", 5: "unknown-ticker"}
    out = {r.frame_id: r for r in fr.enrich_epoch(f).collect()}
    assert out[1].failed is False and out[1].value == texts[0]
    assert out[4].time_epoch_ms == 1704067201500
    assert json.loads(out[4].value)["time_epoch_ms"] == 1704067201500
    assert out[2].failed and json.loads(out[2].value)["raw"] == "ping"
    assert out[3].failed and json.loads(out[3].value)["raw"] is None
    assert out[5].failed
