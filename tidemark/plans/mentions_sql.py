"""Reference SQL (DuckDB dialect) for the jobs on mentioned symbols."""

from tidemark.plans.market_sql import NORMALIZED_CTE
from tidemark.plans.social_sql import UNIFIED_CTE

# Frames are named alike in both parts, so each part is a subquery of its own.
MENTION_PRICE_MOVES_SQL = f"""
WITH ticks AS (
  WITH {NORMALIZED_CTE}
  SELECT upper(trim(product_id, ' ')) AS product_id, coalesce(fts, received_at) AS ts, frame_id, price
  FROM nt WHERE price IS NOT NULL AND trim(product_id, ' ') <> ''
),
posts AS (
  WITH {UNIFIED_CTE}
  SELECT uri, created_at, upper(content) AS content FROM unified WHERE k = 1
),
mentions AS (
  SELECT uri, product_id, created_at FROM posts, (SELECT DISTINCT product_id FROM ticks)
  WHERE regexp_matches(content, '(^|[^A-Z0-9-])' || regexp_escape(product_id) || '($|[^A-Z0-9-])')
),
priced AS (
  SELECT uri, product_id, created_at,
         (SELECT arg_max(price, (ts, frame_id)) FROM ticks t
          WHERE t.product_id = m.product_id AND t.ts <= m.created_at) AS price,
         (SELECT arg_min(price, (ts, frame_id)) FROM ticks t
          WHERE t.product_id = m.product_id AND t.ts >= m.created_at + INTERVAL 1 HOUR) AS later_price
  FROM mentions m
)
SELECT *, CASE WHEN price <> 0 THEN later_price / price - 1 END AS move FROM priced
"""
