"""Whole-frame work on landed ticker frames: validation and flattening into the
flat archive rows, routing by symbol, epoch enrichment and quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.functions.json import (as_nonempty_string, as_string, evaluate_once, json_object,
                                     node, parsed_frames, sql_integer, sql_is_array, sql_node, sql_number,
                                     sql_string)
from tidemark.functions.time import iso_timestamp

# Ticker numbers every archived ticker must carry, and optional ones.
REQUIRED_NUMBERS = ("price", "volume_24_h", "low_24_h", "high_24_h", "price_percent_chg_24_h",
                    "best_bid", "best_ask", "best_bid_quantity", "best_ask_quantity")
OPTIONAL_NUMBERS = ("last_size", "volume_3d", "open_24h")
REQUIRED_STRINGS = ("type", "product_id", "low_52_w", "high_52_w")

# The 18 archive columns, in order.
ARCHIVE_COLUMNS = ("type", "product_id", "price", "volume_24_h", "low_24_h", "high_24_h",
                   "low_52_w", "high_52_w", "price_percent_chg_24_h", "best_bid", "best_ask",
                   "best_bid_quantity", "best_ask_quantity", "last_size", "volume_3d", "open_24h",
                   "parent_timestamp", "parent_sequence_num")

# What is found out about a frame as a whole.
JUDGED = ("readable", "valid", "channel", "parent_timestamp", "parent_sequence_num")

UNKNOWN_TOPIC = "unknown-ticker"


def _is_str(n: str) -> str:
    return f"coalesce(schema_of_variant({n}) = 'STRING', false)"


def _fields(names: tuple[str, ...]) -> str:
    """The type of an object whose ``names`` are read all at once; fields it lacks are null."""
    return f"struct<{', '.join(f'{k}: variant' for k in names)}>"


def _ticker_ok(t: str) -> str:
    checks = [_is_str(f"{t}.{k}") for k in REQUIRED_STRINGS]
    checks += [f"{sql_number(f'{t}.{k}')} IS NOT NULL" for k in REQUIRED_NUMBERS]
    return " AND ".join(checks)


def judge_frames(frames: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """frame_id, ``keep`` columns, the parsed frame ``_v``, and readable, valid, channel, timestamp text and sequence
    number as :func:`validate_frames` returns them.  Frames that come with them aren't judged again."""
    if "valid" in frames.columns:
        return frames.select("frame_id", *keep, "_v", *JUDGED)
    tickers = f"array<{_fields((*REQUIRED_STRINGS, *REQUIRED_NUMBERS))}>"
    events = f"try_variant_get(_v, '$.events', 'array<struct<type: variant, tickers: {tickers}>>')"
    valid = (f"coalesce({_is_str(sql_node('_v', '$.channel'))} AND {_is_str(sql_node('_v', '$.timestamp'))} "
             f"AND forall({events}, e -> {_is_str('e.type')} AND forall(e.tickers, t -> {_ticker_ok('t')})), false)")
    return evaluate_once(parsed_frames(frames, "frame_id", *keep), F.col("frame_id"), *[F.col(k) for k in keep], F.col("_v"),
                         F.col("_v").isNotNull().alias("readable"),
                         F.expr(valid).alias("valid"),
                         F.expr(sql_string(sql_node("_v", "$.channel"))).alias("channel"),
                         F.expr(sql_string(sql_node("_v", "$.timestamp"))).alias("parent_timestamp"),
                         F.expr(sql_integer(sql_node("_v", "$.sequence_num"))).alias("parent_sequence_num"))


def validate_frames(frames: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Classify each frame (copies of a frame_id must be removed first).

    Output: frame_id, ``keep`` columns, readable (a JSON object), valid, channel,
    events (array of VARIANT, when valid), timestamp text and sequence number.
    """
    events = F.expr("CASE WHEN valid THEN try_variant_get(_v, '$.events', 'array<variant>') END")
    return evaluate_once(judge_frames(frames, keep), F.col("frame_id"), *[F.col(k) for k in keep], F.col("readable"),
                         F.col("valid"), F.col("channel"), events.alias("events"), F.col("parent_timestamp"),
                         F.col("parent_sequence_num"))


def flatten_tickers(validated: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 18-column archive rows: one per ticker of each update event of each
    valid ticker-channel frame."""
    fields = (*REQUIRED_STRINGS, *REQUIRED_NUMBERS, *OPTIONAL_NUMBERS)
    ev = (validated.filter(F.col("valid") & (F.col("channel") == "ticker"))
          .select("frame_id", *keep, "parent_timestamp", "parent_sequence_num",
                  F.posexplode("events").alias("_e", "event"))
          .filter(F.expr(sql_string(sql_node("event", "$.type"))) == "update")
          .select("frame_id", *keep, "parent_timestamp", "parent_sequence_num", "_e",
                  F.posexplode(F.try_variant_get("event", "$.tickers", f"array<{_fields(fields)}>"))
                  .alias("_t", "t")))
    cols = {k: sql_string(f"t.{k}") for k in REQUIRED_STRINGS}
    cols.update({k: sql_number(f"t.{k}") for k in (*REQUIRED_NUMBERS, *OPTIONAL_NUMBERS)})
    cols["parent_timestamp"] = "parent_timestamp"
    cols["parent_sequence_num"] = "parent_sequence_num"
    return evaluate_once(ev, F.col("frame_id"), *[F.col(k) for k in keep], F.col("_e"), F.col("_t"),
                         *[F.expr(cols[k]).alias(k) for k in ARCHIVE_COLUMNS])


def archive_rows(frames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(archive rows with frame_id, rejected frames with frame_id) of landed frames."""
    distinct = frames.dropDuplicates(["frame_id"])
    validated = validate_frames(distinct)
    rows = flatten_tickers(validated)
    rejected = (validated.filter(~F.col("valid")).select("frame_id")
                .join(distinct.select("frame_id", "frame"), "frame_id"))
    return rows, rejected


def quality_report(frames_with_source: DataFrame) -> DataFrame:
    """Per connection and outcome: distinct frames, redelivered copies and the
    archive rows they produce.  Outcomes: unreadable, rejected, archived, no_ticks.

    Archive rows are counted from the validated events array (tickers of update
    events of ticker-channel frames), so no frame is flattened.
    """
    validated = validate_frames(frames_with_source, keep=("source",))
    rows_of = F.expr(
        f"aggregate(filter(events, e -> {sql_string(sql_node('e', '$.type'))} = 'update'), 0L, "
        f"(acc, e) -> acc + size(try_variant_get(e, '$.tickers', 'array<variant>')))")
    n = F.when(F.col("valid") & (F.col("channel") == "ticker"), rows_of).otherwise(F.lit(0).cast("bigint"))
    outcome = (F.when(~F.col("readable"), "unreadable").when(~F.col("valid"), "rejected")
               .when(F.col("_tickers") > 0, "archived").otherwise("no_ticks"))
    counted = evaluate_once(validated, F.col("frame_id"), F.col("source"), F.col("readable"),
                            F.col("valid"), n.alias("_tickers"))
    # Copies of a frame are identical, so they are counted after validation, on
    # the narrow per-frame results instead of shuffling the frame text.
    per_frame = counted.groupBy("frame_id").agg(
        F.first("source").alias("source"), F.first("readable").alias("readable"),
        F.first("valid").alias("valid"), F.first("_tickers").alias("_tickers"),
        F.count(F.lit(1)).alias("_rows"))
    return (per_frame.withColumn("outcome", outcome).groupBy("source", "outcome")
            .agg(F.count(F.lit(1)).alias("frames"), (F.sum("_rows") - F.count(F.lit(1))).alias("copies"),
                 F.sum("_tickers").alias("tickers")))


def route_by_symbol(distinct_frames: DataFrame) -> DataFrame:
    """Each frame unchanged, with the topic named by its first ticker's product id
    (or ``unknown-ticker``)."""
    parsed = evaluate_once(parsed_frames(distinct_frames, "frame_id", "frame"), F.col("frame_id"), F.col("frame"),
                           as_nonempty_string(node(F.col("_v"), "$.events[0].tickers[0].product_id")).alias("_p"))
    return parsed.select("frame_id", F.coalesce("_p", F.lit(UNKNOWN_TOPIC)).alias("topic"),
                         F.col("frame").alias("value"))


def enrich_epoch(distinct_frames: DataFrame, field: str = "time") -> DataFrame:
    """Add ``<field>_epoch_ms`` to frames carrying a top-level ISO ``field``.

    Frames without the key pass unchanged; unreadable frames or times give a
    failure record ``{parse_error, raw}``.  The key is spliced into the text,
    so every other key and value stays exactly as sent.
    """
    v = json_object(F.col("frame"))
    parsed = evaluate_once(distinct_frames, F.col("frame_id"), F.col("frame"), v.alias("_v"))
    keys = F.json_object_keys(F.when(F.col("_v").isNotNull(), F.col("frame")))
    has = F.coalesce(F.array_contains(keys, field), F.lit(False))
    ts = iso_timestamp(as_string(node(F.col("_v"), f"$.{field}")))
    ms = F.unix_millis(ts)
    out_key = f"{field}_epoch_ms"
    spliced = F.regexp_replace(F.col("frame"), "\\}[ \\t\\n\\r]*$",
                               F.concat(F.lit(f',"{out_key}":'), ms.cast("string"), F.lit("}")))
    error = F.when(F.col("_v").isNull(), F.lit("frame is not a JSON object")) \
        .otherwise(F.lit(f"unreadable {field}"))
    failure = F.to_json(F.struct(error.alias("parse_error"), F.col("frame").alias("raw")),
                        {"ignoreNullFields": "false"})
    ok_plain = F.col("_v").isNotNull() & ~has
    ok_time = F.col("_v").isNotNull() & has & ts.isNotNull()
    return parsed.select(
        "frame_id", (~(ok_plain | ok_time)).alias("failed"),
        F.when(ok_time, ms).alias(out_key),
        F.when(ok_plain, F.col("frame")).when(ok_time, spliced).otherwise(failure).alias("value"))
