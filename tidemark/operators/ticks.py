"""From landed ticker frames to ticks.

A landed frame is ``(frame_id, received_at, frame)``: ``frame_id`` is the landing
offset (arrival order) and ``frame`` the message text, normally a ticker
envelope ``{channel, timestamp, sequence_num, events: [{type, tickers: [..]}]}``.
Redelivered frames repeat a whole row, so every consumer counts a frame_id once.

The tick readers follow the consumers they serve:

* :func:`any_ticks` - first ticker of the first event of any JSON frame
  (moving averages, RSI);
* :func:`channel_ticks` - the same from ticker-channel objects, with a lenient
  price and arrival time as fallback (bands, signals, candles, snapshots);
* :func:`update_ticks` - first ticker of a first event of type ``update``
  (features, labels, model scoring and training);
* :func:`normalized_ticks` - flat replay records or ticker-channel updates,
  flat first, so replayed archives reach the indicators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.functions.json import (as_nonempty_string, as_number, as_string,
                                     evaluate_once, json_object, node, parsed_frames)
from tidemark.functions.json import sql_node, sql_nonempty_string, sql_number, sql_string
from tidemark.functions.time import iso_timestamp, sql_iso_timestamp

FIRST_TICKER = "$.events[0].tickers[0]"

# Numbers of the latest-ticker snapshot.
SNAPSHOT_NUMBERS = ("price", "volume_24_h", "low_24_h", "high_24_h",
                    "price_percent_chg_24_h", "best_bid", "best_ask")


def parse_frames(frames: DataFrame, fields: set[str]) -> DataFrame:
    """Read the requested envelope fields, parsing each frame once.

    ``fields`` names what to compute, from: received_at, channel, event_type,
    product_id, price, env_ts (envelope timestamp), ticker_ts (the ticker's own
    ``time``) and the snapshot fields.  Only those are computed and carried, so
    the scan reads ``received_at`` only when it is asked for.
    """
    names = ["frame_id"] + (["received_at"] if "received_at" in fields else [])
    parsed = evaluate_once(parsed_frames(frames, *names), *[F.col(n) for n in names], F.col("_v"),
                           node(F.col("_v"), FIRST_TICKER).alias("_t"))
    v, t = "_v", "_t"
    exprs = {
        "channel": sql_string(sql_node(v, "$.channel")),
        "event_type": sql_string(sql_node(v, "$.events[0].type")),
        "product_id": sql_nonempty_string(sql_node(t, "$.product_id")),
        "price": sql_number(sql_node(t, "$.price")),
        "env_ts": sql_iso_timestamp(sql_string(sql_node(v, "$.timestamp"))),
        "ticker_ts": sql_iso_timestamp(sql_string(sql_node(t, "$.time"))),
        "low_52_w": sql_string(sql_node(t, "$.low_52_w")),
        "high_52_w": sql_string(sql_node(t, "$.high_52_w")),
    }
    for k in SNAPSHOT_NUMBERS[1:]:
        exprs[k] = sql_number(sql_node(t, f"$.{k}"))
    cols = [F.col(n) for n in names] + [F.expr(exprs[k]).alias(k) for k in exprs if k in fields]
    return evaluate_once(parsed, *cols)


def any_ticks(frames: DataFrame, require_ts: bool = False) -> DataFrame:
    """Priced ticks of any JSON frame: frame_id, product_id, price, and ``ts`` (the
    envelope timestamp) with ``require_ts``, which drops frames without one.
    Copies of a frame_id are not removed here."""
    fields = {"product_id", "price"} | ({"env_ts"} if require_ts else set())
    p = parse_frames(frames, fields)
    cond = F.col("product_id").isNotNull() & F.col("price").isNotNull()
    if require_ts:
        cond = cond & F.col("env_ts").isNotNull()
        return p.filter(cond).select("frame_id", "product_id", "price", F.col("env_ts").alias("ts"))
    return p.filter(cond).select("frame_id", "product_id", "price")


def channel_ticks(frames: DataFrame, snapshot_fields: bool = False, with_ts: bool = True) -> DataFrame:
    """Ticks of ticker-channel JSON objects, priced or not.

    ``ts`` is the envelope timestamp, or the arrival time when it is missing or
    unreadable.  Output: frame_id, product_id, price (nullable), ts, and the
    snapshot fields when asked.
    """
    extra = ([*SNAPSHOT_NUMBERS[1:], "low_52_w", "high_52_w"] if snapshot_fields else [])
    fields = {"channel", "product_id", "price", *extra} | (
        {"env_ts", "received_at"} if with_ts else set())
    p = parse_frames(frames, fields)
    ts = [F.coalesce("env_ts", "received_at").alias("ts")] if with_ts else []
    return (p.filter((F.col("channel") == "ticker") & F.col("product_id").isNotNull())
            .select("frame_id", "product_id", "price", *ts, *extra))


def update_ticks(frames: DataFrame, ticker_time: bool = False) -> DataFrame:
    """Priced ticks whose first event is an ``update``, on any channel.

    Output: frame_id, product_id, price, and with ``ticker_time`` the ticker's own
    time cut to whole seconds as ``ts_ms`` (ticks without one are dropped).
    """
    fields = {"event_type", "product_id", "price"} | ({"ticker_ts"} if ticker_time else set())
    p = parse_frames(frames, fields)
    cond = ((F.col("event_type") == "update") & F.col("product_id").isNotNull()
            & F.col("price").isNotNull())
    cols = ["frame_id", "product_id", "price"]
    if ticker_time:
        cond = cond & F.col("ticker_ts").isNotNull()
        cols.append((F.floor(F.unix_millis("ticker_ts") / 1000) * 1000)
                    .cast("bigint").alias("ts_ms"))
    return p.filter(cond).select(*cols)


def normalized_ticks(frames: DataFrame) -> DataFrame:
    """One tick per flat replay record or ticker-channel update frame.

    A JSON object with top-level ``product_id`` and ``price`` keys is flat: its
    fields and ``parent_timestamp`` are used.  Otherwise a ticker-channel frame
    whose first event is an update gives its first ticker.  ``ts`` falls back to
    the arrival time; ``ts_from_frame`` says whether it did not.
    Output: frame_id, kind, product_id, price, ts, ts_from_frame.
    """
    parsed = evaluate_once(frames, F.col("frame_id"), F.col("received_at"), F.col("frame"),
                           json_object(F.col("frame")).alias("_v"))
    parsed = evaluate_once(
        parsed, F.col("frame_id"), F.col("received_at"), F.col("_v"),
        F.json_object_keys(F.when(F.col("_v").isNotNull(), F.col("frame"))).alias("_keys"),
        node(F.col("_v"), FIRST_TICKER).alias("_t"))
    v, t = F.col("_v"), F.col("_t")
    flat = (F.coalesce(F.array_contains("_keys", "product_id"), F.lit(False))
            & F.coalesce(F.array_contains("_keys", "price"), F.lit(False)))
    envelope = ((as_string(node(v, "$.channel")) == "ticker")
                & (as_string(node(v, "$.events[0].type")) == "update"))
    frame_ts = F.when(flat, iso_timestamp(as_string(node(v, "$.parent_timestamp")))) \
        .otherwise(iso_timestamp(as_string(node(v, "$.timestamp"))))
    out = evaluate_once(
        parsed, F.col("frame_id"), F.col("received_at"),
        F.when(flat, F.lit("flat")).when(envelope, F.lit("envelope")).alias("kind"),
        F.when(flat, as_nonempty_string(node(v, "$.product_id")))
        .otherwise(as_nonempty_string(node(t, "$.product_id"))).alias("product_id"),
        F.when(flat, as_number(node(v, "$.price")))
        .otherwise(as_number(node(t, "$.price"))).alias("price"),
        frame_ts.alias("_fts"))
    return (out.filter(F.col("kind").isNotNull() & F.col("product_id").isNotNull())
            .select("frame_id", "kind", "product_id", "price",
                    F.coalesce("_fts", "received_at").alias("ts"),
                    F.col("_fts").isNotNull().alias("ts_from_frame")))


def distinct_frames(df: DataFrame) -> DataFrame:
    """Keep one row per frame_id (copies of a landed frame are identical)."""
    return df.dropDuplicates(["frame_id"])

