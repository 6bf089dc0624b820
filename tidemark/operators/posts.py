"""Social statuses: validation, normalization, projections, windows and upserts.

A landed status is ``(fetch_id, server, fetched_at, status)`` with the status
JSON as the server returned it.  :func:`normalize` validates it and builds the
normalized status as a typed struct (nested objects kept as VARIANT), from
which every other projection is derived, so each status is parsed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.functions.json import (evaluate_once, is_array, is_object, json_object, node, sql_array, sql_boolean,
                                     sql_integer, sql_is_null_or_absent, sql_is_object, sql_node,
                                     sql_object, sql_string)
from tidemark.functions.time import sql_iso_timestamp
from tidemark.operators.ordered import number_rows

# Account fields of a status, in the account table's column order.
ACCOUNT_FIELDS = ("id", "username", "acct", "display_name", "locked", "created_at",
                  "followers_count", "following_count", "statuses_count", "note", "url", "avatar",
                  "avatar_static", "header", "header_static", "emojis", "fields", "bot", "source",
                  "profile", "last_status_at", "discoverable", "group")

# Status fields, in the post table's order (account replaced by account_id, username).
POST_FIELDS = ("id", "uri", "url", "account", "in_reply_to_id", "in_reply_to_account_id", "reblog",
               "content", "created_at", "emojis", "replies_count", "reblogs_count",
               "favourites_count", "reblogged", "favourited", "muted", "sensitive", "spoiler_text",
               "visibility", "media_attachments", "mentions", "tags", "card", "poll", "application",
               "language")

FLAT_POST_COLUMNS = ("id", "uri", "url", "account_id", "username", "in_reply_to_id",
                     "in_reply_to_account_id", "reblog", "content", "created_at", "emojis",
                     "replies_count", "reblogs_count", "favourites_count", "reblogged", "favourited",
                     "muted", "sensitive", "spoiler_text", "visibility", "media_attachments",
                     "mentions", "tags", "card", "poll", "application", "language")

_ACCOUNT_STRINGS = ("id", "username", "acct", "display_name", "url", "avatar", "avatar_static",
                    "header", "header_static")
_ACCOUNT_COUNTS = ("followers_count", "following_count", "statuses_count")
_POST_STRINGS = ("id", "uri", "url", "content", "visibility")
_POST_COUNTS = ("replies_count", "reblogs_count", "favourites_count")


def _typed_post(v: str) -> list[Column]:
    def p(k):
        return sql_node(v, f"$.{k}")
    cols = [f"{sql_string(p(k))} AS p_{k}" for k in
            ("id", "uri", "url", "in_reply_to_id", "in_reply_to_account_id", "content",
             "spoiler_text", "visibility", "language")]
    cols += [f"{sql_integer(p(k))} AS p_{k}" for k in _POST_COUNTS]
    cols += [f"{sql_boolean(p(k))} AS p_{k}" for k in ("reblogged", "favourited", "muted", "sensitive")]
    cols += [f"{sql_array(p(k))} AS p_{k}" for k in ("emojis", "media_attachments", "mentions", "tags")]
    cols += [f"{sql_object(p(k))} AS p_{k}" for k in ("reblog", "card", "poll", "application")]
    created = p("created_at")
    cols += [f"{sql_is_null_or_absent(created)} AS p_created_missing",
             f"{sql_iso_timestamp(sql_string(created))} AS p_created_ts"]
    return [F.expr(c) for c in cols]


def _typed_account(a: str) -> list[Column]:
    def q(k):
        return sql_node(a, f"$.{k}")
    cols = [f"{sql_is_object(a)} AS a_is_object"]
    cols += [f"{sql_string(q(k))} AS a_{k}" for k in
             ("id", "username", "acct", "display_name", "note", "url", "avatar", "avatar_static",
              "header", "header_static", "last_status_at")]
    cols += [f"{sql_integer(q(k))} AS a_{k}" for k in _ACCOUNT_COUNTS]
    cols += [f"{sql_boolean(q(k))} AS a_{k}" for k in ("locked", "bot", "discoverable", "group")]
    cols += [f"{sql_array(q(k))} AS a_{k}" for k in ("emojis", "fields")]
    cols += [f"{sql_object(q(k))} AS a_{k}" for k in ("source", "profile")]
    created = q("created_at")
    cols += [f"{sql_is_null_or_absent(created)} AS a_created_missing",
             f"{sql_iso_timestamp(sql_string(created))} AS a_created_ts"]
    return [F.expr(c) for c in cols]


def normalize(landed: DataFrame, as_of: Column | None = None, texts: bool = False) -> DataFrame:
    """Validate statuses and build the normalized status struct.

    Output: fetch_id, server, fetched_at, valid, post (null when invalid).  A
    status is valid when it is a JSON object with string id, uri, url, content
    and visibility, integer counts, a boolean ``sensitive`` and an account object
    with its required strings, booleans, counts and arrays.  Missing creation
    times default to ``as_of`` (the fetch time when not given).  Each field is
    read once, in stages, to keep the generated code small.  With ``texts`` the
    nested values are also kept as their original JSON text (``texts`` column),
    which the flat post and account tables need.
    """
    default_time = F.col("fetched_at") if as_of is None else as_of
    base = [F.col("fetch_id"), F.col("server"), F.col("fetched_at")]
    raw = _raw_texts(landed) if texts else landed
    raw_cols = [F.col(c) for c in raw.columns if c.startswith(("r_", "ra_"))]
    parsed = evaluate_once(raw, *base, *raw_cols, json_object(F.col("status")).alias("_v"))
    parsed = evaluate_once(parsed, *base, *raw_cols, F.col("_v"),
                           node(F.col("_v"), "$.account").alias("_a"))
    typed = evaluate_once(parsed, *base, *raw_cols, F.col("_v").isNotNull().alias("_is_json"),
                          F.col("_a"), *_typed_post("_v"))
    keep = [c for c in typed.columns if c != "_a"]
    typed = evaluate_once(typed, *[F.col(c) for c in keep], *_typed_account("_a"))

    def c(name):
        return F.col(name)

    def when_time(missing, ts):
        return F.when(c(missing), F.unix_seconds(default_time)).otherwise(F.unix_seconds(c(ts)))

    account = F.struct(
        *[c(f"a_{k}").alias(k) for k in ("id", "username", "acct", "display_name", "locked")],
        when_time("a_created_missing", "a_created_ts").alias("created_at"),
        *[c(f"a_{k}").alias(k) for k in ("followers_count", "following_count", "statuses_count",
                                         "note", "url", "avatar", "avatar_static", "header",
                                         "header_static", "emojis", "fields", "bot", "source",
                                         "profile", "last_status_at", "discoverable", "group")])
    post = F.struct(
        *[c(f"p_{k}").alias(k) for k in ("id", "uri", "url")], account.alias("account"),
        *[c(f"p_{k}").alias(k) for k in ("in_reply_to_id", "in_reply_to_account_id", "reblog",
                                         "content")],
        when_time("p_created_missing", "p_created_ts").alias("created_at"),
        *[c(f"p_{k}").alias(k) for k in ("emojis", "replies_count", "reblogs_count",
                                         "favourites_count", "reblogged", "favourited", "muted",
                                         "sensitive", "spoiler_text", "visibility",
                                         "media_attachments", "mentions", "tags", "card", "poll",
                                         "application", "language")])
    required = ([c("_is_json"), c("a_is_object"),
                 c("p_created_missing") | c("p_created_ts").isNotNull(),
                 c("a_created_missing") | c("a_created_ts").isNotNull()]
                + [c(f"p_{k}").isNotNull() for k in (*_POST_STRINGS, *_POST_COUNTS, "sensitive")]
                + [c(f"a_{k}").isNotNull() for k in (*_ACCOUNT_STRINGS, "locked", "bot",
                                                     *_ACCOUNT_COUNTS, "emojis", "fields")])
    valid = required[0]
    for r in required[1:]:
        valid = valid & r
    valid = F.coalesce(valid, F.lit(False))
    if not texts:
        return typed.select(*base, valid.alias("valid"), F.when(valid, post).alias("post"))
    texts = F.struct(
        *[_object_text(c(f"r_{k}"), c(f"p_{k}")).alias(k) for k in ("reblog", "card", "poll", "application")],
        *[_element_texts(c(f"r_{k}"), c(f"p_{k}")).alias(k)
          for k in ("emojis", "media_attachments", "mentions", "tags")],
        *[_object_text(c(f"ra_{k}"), c(f"a_{k}")).alias(f"account_{k}") for k in ("source", "profile")],
        *[_element_texts(c(f"ra_{k}"), c(f"a_{k}")).alias(f"account_{k}") for k in ("emojis", "fields")])
    return typed.select(*base, valid.alias("valid"), F.when(valid, post).alias("post"),
                        F.when(valid, texts).alias("texts"))


_RAW_POST = ("reblog", "card", "poll", "application", "emojis", "media_attachments", "mentions",
             "tags", "account")
_RAW_ACCOUNT = ("source", "profile", "emojis", "fields")


def _raw_texts(landed: DataFrame) -> DataFrame:
    """Nested values of each status as their original JSON text (key order kept),
    read in one pass per level with ``json_tuple``."""
    keep = ["fetch_id", "server", "fetched_at", "status"]
    top = landed.select(*keep, F.json_tuple("status", *_RAW_POST).alias(*[f"r_{k}" for k in _RAW_POST]))
    acc = top.select(*keep, *[f"r_{k}" for k in _RAW_POST if k != "account"],
                     F.json_tuple("r_account", *_RAW_ACCOUNT).alias(*[f"ra_{k}" for k in _RAW_ACCOUNT]))
    arrays = {"r_emojis", "r_media_attachments", "r_mentions", "r_tags", "ra_emojis", "ra_fields"}
    return acc.select(*keep, *[F.from_json(c, "array<string>").alias(c) if c in arrays else F.col(c)
                               for c in acc.columns if c.startswith("r")])


def _object_text(raw: Column, value: Column) -> Column:
    """Compact JSON text of a nested value: the original text of an object or
    array, JSON text of a scalar, null for JSON null or absent."""
    return F.when(value.isNull(), F.lit(None).cast("string")) \
        .when(is_object(value) | is_array(value), raw).otherwise(F.to_json(value))


def _element_texts(raw: Column, value: Column) -> Column:
    """Per element: original text of objects and arrays, JSON text of scalars."""
    pairs = F.arrays_zip(raw.alias("r"), value.alias("v"))
    return F.when(value.isNull(), F.lit(None).cast("array<string>")).otherwise(F.transform(
        pairs, lambda e: F.when(is_object(e["v"]) | is_array(e["v"]), e["r"])
        .otherwise(F.to_json(e["v"]))))


def normalized_rows(normalized: DataFrame) -> DataFrame:
    """The normalized status as JSON text, nulls written out, times in epoch seconds."""
    return normalized.select(
        "fetch_id", "server", "valid", F.col("post.id").alias("id"),
        F.col("post.created_at").cast("bigint").alias("created_at_s"),
        F.to_json("post", {"ignoreNullFields": "false"}).alias("value"))


def valid_posts(normalized: DataFrame) -> DataFrame:
    return normalized.filter(F.col("valid"))


def _need_texts(valid: DataFrame) -> None:
    if "texts" not in valid.columns:
        raise ValueError("the flat tables need normalize(..., texts=True)")


def ranking_rows(valid: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The columns windows and rankings use: id, content, favourites_count and
    created_at (a UTC timestamp), plus ``keep``."""
    return valid.select(F.col("post.id").alias("id"), F.col("post.content").alias("content"),
                        F.col("post.favourites_count").alias("favourites_count"),
                        F.timestamp_seconds(F.col("post.created_at")).alias("created_at"), *keep)


def unify_posts(valid: DataFrame) -> DataFrame:
    """One row per ``uri``: its latest fetch, the servers it came from and how often it was fetched.

    Content, counts, author and creation time all come from the status fetched last (ties: greatest ``fetch_id``),
    so counts may fall.
    """
    latest = F.struct(
        "fetch_id", F.col("post.account.username").alias("username"), F.col("post.content").alias("content"),
        F.timestamp_seconds(F.col("post.created_at")).alias("created_at"),
        *[F.col(f"post.{k}").cast("bigint").alias(k) for k in _POST_COUNTS])
    unified = valid.groupBy(F.col("post.uri").alias("uri")).agg(
        F.max_by(latest, F.struct("fetched_at", "fetch_id")).alias("latest"),
        F.sort_array(F.collect_set("server")).alias("servers"), F.count("*").alias("fetches"),
        F.min("fetched_at").alias("first_fetched_at"))
    return unified.select("uri", "latest.*", "servers", "fetches", "first_fetched_at")


def flat_posts(valid: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 27-column post table: author id and username lifted, creation time a
    UTC timestamp, nested objects and array elements as compact JSON text.  Counts are
    INT; one that does not fit is null here and kept in full in the normalized status."""
    _need_texts(valid)
    s = "post."
    cols = {
        "account_id": F.col(s + "account.id"), "username": F.col(s + "account.username"),
        "created_at": F.timestamp_seconds(F.col(s + "created_at")),
    }
    for k in ("reblog", "card", "poll", "application", "emojis", "media_attachments", "mentions", "tags"):
        cols[k] = F.col("texts." + k)
    cols.update({k: F.col(s + k).try_cast("int") for k in _POST_COUNTS})
    out = [cols.get(k, F.col(s + k)).alias(k) for k in FLAT_POST_COLUMNS]
    return valid.select(*out, *keep)


def flat_accounts(valid: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 23-column account table, one row per valid status; a count beyond INT is null."""
    _need_texts(valid)
    s = "post.account."
    cols = {"created_at": F.timestamp_seconds(F.col(s + "created_at"))}
    cols.update({k: F.col(s + k).try_cast("int") for k in _ACCOUNT_COUNTS})
    cols.update({k: F.col(f"texts.account_{k}") for k in ("emojis", "fields", "source", "profile")})
    return valid.select(*[cols.get(k, F.col(s + k)).alias(k) for k in ACCOUNT_FIELDS], *keep)


def warehouse_posts(valid: DataFrame) -> DataFrame:
    """Posts for a columnar warehouse: 0/1 flags, no nulls, integer milliseconds."""
    s = "post."

    def flag(k):
        return F.coalesce(F.col(s + k).cast("tinyint"), F.lit(0).cast("tinyint")).alias(k)

    def text(k):
        return F.coalesce(F.col(s + k), F.lit("")).alias(k)

    return valid.select(
        F.col(s + "id").alias("id"), F.col(s + "account.id").alias("account_id"),
        F.col(s + "account.username").alias("username"), F.col(s + "content").alias("content"),
        (F.col(s + "created_at").cast("bigint") * 1000).alias("created_at_ms"),
        text("in_reply_to_id"), *[F.col(s + k).alias(k) for k in _POST_COUNTS],
        flag("sensitive"), flag("reblogged"), flag("favourited"), flag("muted"),
        text("spoiler_text"), F.col(s + "visibility").alias("visibility"), text("language"))


def warehouse_accounts(valid: DataFrame) -> DataFrame:
    """Accounts for the warehouse: 0/1 flags and empty text instead of nulls."""
    s = "post.account."
    flags = ("locked", "bot", "discoverable", "group")
    texts = ("id", "username", "acct", "display_name", "note", "url", "avatar", "avatar_static",
             "header", "header_static", "last_status_at")
    return valid.select(
        *[F.coalesce(F.col(s + k), F.lit("")).alias(k) for k in texts],
        (F.col(s + "created_at").cast("bigint") * 1000).alias("created_at_ms"),
        *[F.coalesce(F.col(s + k), F.lit(0)).alias(k) for k in _ACCOUNT_COUNTS],
        *[F.coalesce(F.col(s + k).cast("tinyint"), F.lit(0).cast("tinyint")).alias(k) for k in flags])


def search_documents(flat: DataFrame) -> DataFrame:
    """Index documents: the post columns with created_at as ``yyyy/MM/dd HH:mm:ss``."""
    return flat.withColumn("created_at", F.date_format("created_at", "yyyy/MM/dd HH:mm:ss"))


# --------------------------------------------------------------------------- windows and ranks

WINDOW = "30 seconds"


def _id_number(c: str = "id") -> Column:
    return F.col(c).try_cast("decimal(38,0)")


def window_distinct_posts(flat: DataFrame, size: str = WINDOW) -> DataFrame:
    """Distinct (id, content, favourites_count) per tumbling creation-time window."""
    return (flat.select(F.window("created_at", size).end.alias("window_end"), "id", "content",
                        "favourites_count")
            .dropDuplicates(["window_end", "id", "content", "favourites_count"]))


def top_posts_per_window(flat: DataFrame, n: int = 10, size: str = WINDOW) -> DataFrame:
    """The ``n`` most favourited statuses per window, copies included; ties by id
    (as a number), then fetch_id.  The rank filter runs as a per-task group limit."""
    w = Window.partitionBy("window_end").orderBy(F.col("favourites_count").desc(), _id_number(),
                                                 F.col("fetch_id"))
    return (flat.select(F.window("created_at", size).end.alias("window_end"), "id",
                        "favourites_count", "fetch_id")
            .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("window_end", F.col("rank").cast("int"), "id", "favourites_count", "fetch_id"))


def _rank_order():
    return [F.col("favourites_count").desc_nulls_last(), F.col("window_end"),
            _id_number().asc_nulls_last(), F.col("content")]


def rank_posts(distinct: DataFrame) -> DataFrame:
    """Number all windowed distinct posts by favourites (desc), window_end, id, content.

    The global numbering is exact without one task: rows are bucketed by
    (favourites, window) and offset by the counts of earlier buckets.
    """
    bucket = F.struct((-F.coalesce(F.col("favourites_count"), F.lit(-1))).alias("f"),
                      F.col("window_end").alias("w"))
    ranked = number_rows(distinct.withColumn("_all", F.lit(0)), ["_all"], _rank_order(), bucket,
                         name="position", coarse=lambda b: b["f"])
    return ranked.select("position", "window_end", "id", "content", "favourites_count")


def top_posts(distinct: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of :func:`rank_posts`, via a top-k (no full sort)."""
    top = distinct.orderBy(*_rank_order()).limit(n)
    w = Window.orderBy(*_rank_order())
    return top.select(F.row_number().over(w).cast("bigint").alias("position"), "window_end", "id",
                      "content", "favourites_count")


def recent_posts(valid: DataFrame, n: int = 50) -> DataFrame:
    """The last ``n`` fetched valid statuses, numbered oldest first."""
    top = valid.orderBy(F.col("fetch_id").desc()).limit(n)
    return top.select(F.row_number().over(Window.orderBy("fetch_id")).cast("int").alias("position"),
                      "fetch_id", F.col("post.id").alias("id"), F.col("post.content").alias("content"),
                      F.col("post.account.username").alias("username"),
                      F.col("post.account.display_name").alias("display_name"))


def backfill_posts(valid: DataFrame, as_of: Column | None = None, hours: float = 1.0) -> DataFrame:
    """Valid statuses created in (as_of - hours, as_of], numbered newest first.
    ``as_of`` defaults to the latest creation time."""
    rows = valid.select("fetch_id", "server", F.col("post.id").alias("id"),
                        F.timestamp_seconds(F.col("post.created_at")).alias("created_at"))
    if as_of is None:
        as_of = rows.agg(F.max("created_at")).scalar()
    start = as_of - F.expr(f"INTERVAL {int(hours * 3600)} SECONDS")
    kept = rows.filter((F.col("created_at") > start) & (F.col("created_at") <= as_of))
    ranked = number_rows(kept.withColumn("_all", F.lit(0)), ["_all"],
                         [F.col("created_at").desc(), F.col("fetch_id").desc()],
                         -F.floor(F.unix_seconds("created_at") / 60), name="position")
    return ranked.select(F.col("position").cast("int"), "fetch_id", "server", "id", "created_at")


def incremental_posts(valid: DataFrame, cursors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Statuses newer than their server's cursor, and the advanced cursor table.

    Ids compare as integers; a server without a cursor row or with a null one
    takes everything.  Returns (taken rows, new cursors).
    """
    cur = cursors.select("server", "last_id")
    taken = (valid.select("fetch_id", "server", F.col("post.id").alias("id"))
             .join(cur, "server", "left")
             .filter(F.col("last_id").isNull() | (_id_number("id") > _id_number("last_id")))
             .select("fetch_id", "server", "id"))
    best = taken.groupBy("server").agg(F.max_by("id", _id_number("id")).alias("_new"))
    new_cursors = (cur.join(best, "server", "full")
                   .select("server", F.coalesce("_new", "last_id").alias("last_id"),
                           F.current_timestamp().alias("updated_at")))
    return taken, new_cursors


# --------------------------------------------------------------------------- upserts

def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (whole row kept).

    ``max_by`` aggregates partially on each task before the shuffle.
    """
    cols = [c for c in rows.columns]
    agg = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_r"))
    return agg.select("_r.*")


POST_KEY = ("account_id", "id", "created_at")
ACCOUNT_KEY = ("id", "acct", "username")


def upsert_posts(flat_with_fetch: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Merge new post rows (with fetched_at, fetch_id) into ``stored``: the last
    write per (account_id, id, created_at) replaces the whole row."""
    rows = flat_with_fetch if stored is None else stored.unionByName(flat_with_fetch)
    return latest_per_key(rows, POST_KEY, ["fetched_at", "fetch_id"])


def upsert_accounts(accounts_with_fetch: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Merge account rows: the last write per (id, acct, username) wins."""
    rows = accounts_with_fetch if stored is None else stored.unionByName(accounts_with_fetch)
    return latest_per_key(rows, ACCOUNT_KEY, ["fetched_at", "fetch_id"])


def lookup_posts(stored: DataFrame, pairs) -> DataFrame:
    """Stored posts whose (account_id, id) is among ``pairs`` (a list of string
    pairs, or a DataFrame of account_id and id); a semi join, so any number of
    keys works."""
    if not isinstance(pairs, DataFrame):
        accounts = sorted({p[0] for p in pairs})
        pairs = stored.sparkSession.createDataFrame([tuple(p) for p in pairs],
                                                    "account_id string, id string")
        # An IN filter on the partition key reaches the Parquet scan and skips
        # row groups; the semi join then matches exact pairs.
        stored = stored.filter(F.col("account_id").isin(accounts))
    keys = pairs.select("account_id", "id").distinct()
    return stored.join(keys, ["account_id", "id"], "left_semi").select(
        "account_id", "id", "created_at", "content", "favourites_count")


def lookup_accounts(stored: DataFrame, ids: Sequence[str] = (), usernames: Sequence[str] = ()) -> DataFrame:
    """Stored accounts whose id or username is in the given lists (exact match)."""
    cond = F.lit(False)
    if ids:
        cond = cond | F.col("id").isin(list(ids))
    if usernames:
        cond = cond | F.col("username").isin(list(usernames))
    return stored.filter(cond).select("id", "username", "acct", "display_name", "followers_count")
