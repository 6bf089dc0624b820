"""Reference SQL (DuckDB dialect) for the feature and label jobs."""

from tidemark.plans.market_sql import UPDATE_TICKS_CTE

_FEATURES = UPDATE_TICKS_CTE + """,
feat AS (
  SELECT frame_id, product_id, price, rn,
         [lag(price, 4) OVER w - lag(price, 5) OVER w, lag(price, 3) OVER w - lag(price, 4) OVER w,
          lag(price, 2) OVER w - lag(price, 3) OVER w, lag(price, 1) OVER w - lag(price, 2) OVER w,
          price - lag(price, 1) OVER w] AS features,
         lead(price) OVER w AS next_price
  FROM ticks WINDOW w AS (PARTITION BY product_id ORDER BY frame_id)
),
labels AS (
  SELECT frame_id, product_id, rn, features, CAST(next_price > price AS INTEGER) AS label
  FROM feat WHERE rn >= 6 AND next_price IS NOT NULL
)"""

DELTA_FEATURES_SQL = "WITH " + _FEATURES + """
SELECT frame_id, product_id, price, features FROM feat WHERE rn >= 6
"""

NEXT_TICK_LABELS_SQL = "WITH " + _FEATURES + """
SELECT frame_id, product_id, features, label FROM labels
"""

LABEL_DISTRIBUTION_SQL = "WITH " + _FEATURES + """
, counts AS (SELECT product_id, label, count(*) AS n FROM labels GROUP BY ALL)
SELECT product_id, label, n, n / sum(n) OVER (PARTITION BY product_id) AS share FROM counts
"""

TRAINING_SAMPLE_SQL = "WITH " + UPDATE_TICKS_CTE + """,
head AS (SELECT * FROM ticks WHERE rn <= 1200),
feat AS (
  SELECT frame_id, product_id, price, rn,
         [lag(price, 4) OVER w - lag(price, 5) OVER w, lag(price, 3) OVER w - lag(price, 4) OVER w,
          lag(price, 2) OVER w - lag(price, 3) OVER w, lag(price, 1) OVER w - lag(price, 2) OVER w,
          price - lag(price, 1) OVER w] AS features,
         lead(price) OVER w AS next_price
  FROM head WINDOW w AS (PARTITION BY product_id ORDER BY frame_id)
)
SELECT frame_id, product_id, features, CAST(next_price > price AS INTEGER) AS label,
       CAST(rn - 5 AS INTEGER) AS position
FROM feat WHERE rn >= 6 AND next_price IS NOT NULL AND rn - 5 <= 1000
"""

THRESHOLD_LABELS_SQL = "WITH " + UPDATE_TICKS_CTE + """,
timed AS (
  SELECT frame_id, product_id, price,
         CAST(floor(epoch_ms(ticker_ts) / 1000) * 1000 AS BIGINT) AS ts_ms,
         row_number() OVER (PARTITION BY product_id ORDER BY frame_id) AS k
  FROM ticks WHERE ticker_ts IS NOT NULL
),
win AS (
  SELECT frame_id, product_id, k,
         list_sort(list({'t': ts_ms, 'f': frame_id, 'p': price}) OVER (
           PARTITION BY product_id ORDER BY frame_id ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) AS s
  FROM timed
)
SELECT frame_id, product_id,
       [s[2].p - s[1].p, s[3].p - s[2].p, s[4].p - s[3].p, s[5].p - s[4].p, s[6].p - s[5].p] AS features,
       CASE WHEN (CASE WHEN s[5].p = 0 THEN 0 ELSE (s[6].p - s[5].p) / s[5].p END) > 0.0005
            THEN 1 ELSE -1 END AS label,
       s[6].p AS price, s[6].t AS ts_ms
FROM win WHERE k >= 6
"""
