"""Reference SQL (DuckDB dialect) for the status ranking and selection jobs.

``VALID_CTE`` restates the validation of :func:`tidemark.operators.posts.normalize`.
"""

from tidemark.plans.market_sql import _ISO_RE


def _is(path: str, kind: str) -> str:
    return f"coalesce(json_type(s, '{path}') = '{kind}', false)"


def _int_ok(path: str) -> str:
    t = f"json_type(s, '{path}')"
    v = f"json_extract_string(s, '{path}')"
    return (f"coalesce({t} IN ('BIGINT', 'UBIGINT') OR ({t} = 'DOUBLE' AND "
            f"TRY_CAST(json_extract_string(s, '{path}') AS DOUBLE) = floor(TRY_CAST(json_extract_string(s, '{path}') AS DOUBLE))) "
            f"OR ({t} = 'VARCHAR' AND regexp_full_match({v}, '^[+-]?[0-9]+$')), false)")


def _int(path: str) -> str:
    t = f"json_type(s, '{path}')"
    return (f"CAST(CASE WHEN {t} = 'VARCHAR' THEN TRY_CAST(json_extract_string(s, '{path}') AS BIGINT) "
            f"ELSE TRY_CAST(TRY_CAST(json_extract_string(s, '{path}') AS DOUBLE) AS BIGINT) END AS INTEGER)")


def _time_ok(path: str) -> str:
    t = f"json_type(s, '{path}')"
    v = f"json_extract_string(s, '{path}')"
    return (f"(coalesce({t}, 'NULL') = 'NULL' OR ({t} = 'VARCHAR' AND regexp_full_match({v}, {_ISO_RE}) "
            f"AND TRY_CAST({v} AS TIMESTAMPTZ) IS NOT NULL))")


def _time(path: str) -> str:
    v = f"json_extract_string(s, '{path}')"
    return (f"CASE WHEN coalesce(json_type(s, '{path}'), 'NULL') = 'NULL' THEN date_trunc('second', fetched_at) "
            f"ELSE date_trunc('second', TRY_CAST({v} AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END")


def _flag(path: str) -> str:
    return (f"CAST(CASE WHEN json_type(s, '{path}') = 'BOOLEAN' AND "
            f"json_extract_string(s, '{path}') = 'true' THEN 1 ELSE 0 END AS TINYINT)")


def _text(path: str) -> str:
    return (f"coalesce(CASE WHEN json_type(s, '{path}') = 'VARCHAR' "
            f"THEN json_extract_string(s, '{path}') END, '')")


_CHECKS = " AND ".join(
    [_is(f"$.{k}", "VARCHAR") for k in ("id", "uri", "url", "content", "visibility")]
    + [_int_ok(f"$.{k}") for k in ("replies_count", "reblogs_count", "favourites_count")]
    + [_is("$.sensitive", "BOOLEAN"), _is("$.account", "OBJECT")]
    + [_is(f"$.account.{k}", "VARCHAR") for k in ("id", "username", "acct", "display_name", "url",
                                                   "avatar", "avatar_static", "header", "header_static")]
    + [_is(f"$.account.{k}", "BOOLEAN") for k in ("locked", "bot")]
    + [_int_ok(f"$.account.{k}") for k in ("followers_count", "following_count", "statuses_count")]
    + [_is(f"$.account.{k}", "ARRAY") for k in ("emojis", "fields")]
    + [_time_ok("$.created_at"), _time_ok("$.account.created_at")])

VALID_CTE = f"""
landed AS (
  SELECT fetch_id, server, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
         CASE WHEN json_valid(status) AND json_type(status) = 'OBJECT' THEN CAST(status AS JSON) END AS s
  FROM landed_posts
),
valid AS (
  SELECT fetch_id, server, fetched_at,
         json_extract_string(s, '$.id') AS id, json_extract_string(s, '$.uri') AS uri,
         json_extract_string(s, '$.content') AS content,
         {_int('$.favourites_count')} AS favourites_count,
         {_time('$.created_at')} AS created_at,
         json_extract_string(s, '$.account.id') AS account_id,
         json_extract_string(s, '$.account.username') AS username,
         json_extract_string(s, '$.account.display_name') AS display_name,
         {_int('$.replies_count')} AS replies_count,
         {_int('$.reblogs_count')} AS reblogs_count,
         {_flag('$.sensitive')} AS sensitive, {_flag('$.reblogged')} AS reblogged,
         {_flag('$.favourited')} AS favourited, {_flag('$.muted')} AS muted,
         {_text('$.in_reply_to_id')} AS in_reply_to_id, {_text('$.spoiler_text')} AS spoiler_text,
         {_text('$.language')} AS language,
         json_extract_string(s, '$.visibility') AS visibility
  FROM landed WHERE s IS NOT NULL AND {_CHECKS}
)"""

_DISTINCT = VALID_CTE + """,
distinct_posts AS (
  SELECT DISTINCT time_bucket(INTERVAL 30 SECOND, created_at) + INTERVAL 30 SECOND AS window_end,
         id, content, favourites_count
  FROM valid
)"""

WINDOW_DISTINCT_POSTS_SQL = "WITH " + _DISTINCT + """
SELECT window_end, id, content, favourites_count FROM distinct_posts
"""

RANK_POSTS_SQL = "WITH " + _DISTINCT + """
SELECT row_number() OVER (ORDER BY favourites_count DESC NULLS LAST, window_end,
                          TRY_CAST(id AS DECIMAL(38, 0)) NULLS LAST, content) AS position,
       window_end, id, content, favourites_count
FROM distinct_posts
"""

TOP_POSTS_SQL = "WITH " + _DISTINCT + """,
ranked AS (
  SELECT row_number() OVER (ORDER BY favourites_count DESC NULLS LAST, window_end,
                            TRY_CAST(id AS DECIMAL(38, 0)) NULLS LAST, content) AS position,
         window_end, id, content, favourites_count
  FROM distinct_posts
)
SELECT * FROM ranked WHERE position <= 10
"""

TOP_POSTS_PER_WINDOW_SQL = "WITH " + VALID_CTE + """,
ranked AS (
  SELECT time_bucket(INTERVAL 30 SECOND, created_at) + INTERVAL 30 SECOND AS window_end,
         id, favourites_count, fetch_id
  FROM valid
),
numbered AS (
  SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end
           ORDER BY favourites_count DESC, TRY_CAST(id AS DECIMAL(38, 0)), fetch_id) AS INTEGER) AS rank,
         id, favourites_count, fetch_id
  FROM ranked
)
SELECT * FROM numbered WHERE rank <= 10
"""

RECENT_POSTS_SQL = "WITH " + VALID_CTE + """,
last AS (SELECT * FROM valid ORDER BY fetch_id DESC LIMIT 50)
SELECT CAST(row_number() OVER (ORDER BY fetch_id) AS INTEGER) AS position, fetch_id, id, content,
       username, display_name
FROM last
"""

MERGE_FEEDS_SQL = """
SELECT fetch_id, server, status AS value FROM landed_posts
"""

BACKFILL_POSTS_SQL = "WITH " + VALID_CTE + """,
kept AS (
  SELECT * FROM valid
  WHERE created_at > (SELECT max(created_at) FROM valid) - INTERVAL 1 HOUR
    AND created_at <= (SELECT max(created_at) FROM valid)
)
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, fetch_id DESC) AS INTEGER) AS position,
       fetch_id, server, id, created_at
FROM kept
"""

INCREMENTAL_POSTS_SQL = "WITH " + VALID_CTE + """
SELECT v.fetch_id, v.server, v.id
FROM valid v LEFT JOIN poll_cursors c ON v.server = c.server
WHERE c.last_id IS NULL OR TRY_CAST(v.id AS DECIMAL(38, 0)) > TRY_CAST(c.last_id AS DECIMAL(38, 0))
"""

WAREHOUSE_ROWS_SQL = "WITH " + VALID_CTE + """
SELECT id, account_id, username, content, CAST(epoch(created_at) AS BIGINT) * 1000 AS created_at_ms,
       in_reply_to_id, replies_count, reblogs_count, favourites_count, sensitive, reblogged, favourited,
       muted, spoiler_text, visibility, language
FROM valid
"""

UNIFIED_CTE = VALID_CTE + """,
unified AS (
  SELECT uri, fetch_id, username, content, created_at, CAST(replies_count AS BIGINT) AS replies_count,
         CAST(reblogs_count AS BIGINT) AS reblogs_count, CAST(favourites_count AS BIGINT) AS favourites_count,
         list_sort(list_distinct(list(server) OVER w)) AS servers, count(*) OVER w AS fetches,
         min(fetched_at) OVER w AS first_fetched_at,
         row_number() OVER (PARTITION BY uri ORDER BY fetched_at DESC, fetch_id DESC) AS k
  FROM valid WINDOW w AS (PARTITION BY uri)
)"""

UNIFY_POSTS_SQL = "WITH " + UNIFIED_CTE + """
SELECT uri, fetch_id, username, content, created_at, replies_count, reblogs_count, favourites_count,
       servers, fetches, first_fetched_at
FROM unified WHERE k = 1
"""
