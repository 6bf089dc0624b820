"""Reference SQL (DuckDB dialect) for the firehose and code-hosting event jobs."""

_CLASSIFIED = """
commits AS (SELECT DISTINCT ON (seq) seq, repo, ops, blocks FROM repo_commits),
ops AS (
  SELECT seq, repo, blocks, unnest(ops) AS op FROM commits
  WHERE blocks IS NOT NULL AND cardinality(blocks) > 0
),
typed AS (
  SELECT seq, repo, op, split_part(op.path, '/', 1) AS collection,
         CASE WHEN op.cid IS NOT NULL THEN map_extract(blocks, op.cid)[1] END AS block
  FROM ops
),
labelled AS (
  SELECT seq, repo, 'at://' || repo || '/' || op.path AS uri,
         CASE collection WHEN 'app.bsky.feed.post' THEN 'post' WHEN 'app.bsky.feed.repost' THEN 'repost'
                         WHEN 'app.bsky.feed.like' THEN 'like' WHEN 'app.bsky.graph.follow' THEN 'follow' END AS kind,
         (op.action = 'create' AND op.cid IS NOT NULL AND block IS NOT NULL
          AND block.record_type = collection) AS created,
         op, block, collection
  FROM typed
),
classified AS (
  SELECT seq, repo, uri, kind,
         CASE WHEN created THEN 'created' WHEN op.action = 'delete' THEN 'deleted' END AS action,
         CASE WHEN created THEN op.cid END AS cid,
         CASE WHEN created AND collection = 'app.bsky.feed.post' THEN block.text END AS text,
         CASE WHEN created AND collection = 'app.bsky.feed.post' THEN block.langs END AS langs
  FROM labelled
  WHERE kind IS NOT NULL AND (created OR op.action = 'delete')
)"""

CLASSIFY_REPO_OPS_SQL = "WITH " + _CLASSIFIED + """
SELECT seq, repo, uri, kind, action, cid, text, langs FROM classified
"""

CREATED_POSTS_SQL = "WITH " + _CLASSIFIED + """
SELECT seq, uri, repo AS author, text, langs FROM classified WHERE kind = 'post' AND action = 'created'
"""

LIVE_POSTS_SQL = """
WITH commits AS (SELECT DISTINCT ON (seq) seq, repo, ops, blocks FROM repo_commits),
ops AS (SELECT seq, repo, blocks, unnest(ops) AS op, generate_subscripts(ops, 1) AS position FROM commits),
changes AS (
  SELECT seq, position, repo, 'at://' || repo || '/' || op.path AS uri, op.action = 'delete' AS deleted,
         CASE WHEN op.cid IS NOT NULL AND blocks IS NOT NULL THEN map_extract(blocks, op.cid)[1] END AS block, op
  FROM ops WHERE split_part(op.path, '/', 1) = 'app.bsky.feed.post' AND op.action IN ('create', 'delete')
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY uri ORDER BY seq DESC, position DESC) AS back FROM changes
  WHERE deleted OR block.record_type = 'app.bsky.feed.post'
)
SELECT uri, repo AS author, seq, block.text AS text, block.langs AS langs FROM ranked WHERE back = 1 AND NOT deleted
"""

RESUME_CURSOR_SQL = """
SELECT max(CASE WHEN seq % 20 = 0 THEN seq END) AS cursor FROM repo_commits
"""

KEY_GITHUB_EVENTS_SQL = """
WITH e AS (
  SELECT landing_id, payload,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN json_type(payload, '$.id') END AS t
  FROM github_events
)
SELECT landing_id,
       CASE WHEN t = 'VARCHAR' THEN json_extract_string(payload, '$.id')
            ELSE CAST(json_extract(payload, '$.id') AS VARCHAR) END AS key,
       payload AS value
FROM e WHERE t IN ('VARCHAR', 'BIGINT', 'UBIGINT')
"""
