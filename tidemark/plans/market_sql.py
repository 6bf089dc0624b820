"""Reference SQL (DuckDB dialect) stating what the market jobs return.

Each constant is a complete query over the landed tables registered as views
under their own names; the tests compare the Spark jobs with them.  The shared
fragments below restate the tick readers of :mod:`tidemark.operators.ticks`.
"""

# A numeric string and an ISO-8601 date-time, as the Spark readers accept them.
_NUM_RE = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_ISO_RE = (r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"
           r"(:[0-9]{2}([.,][0-9]+)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?$'")


def _str(j: str, path: str) -> str:
    return f"(CASE WHEN json_type({j}, '{path}') = 'VARCHAR' THEN json_extract_string({j}, '{path}') END)"


def _nonempty(j: str, path: str) -> str:
    return f"NULLIF({_str(j, path)}, '')"


def _num(j: str, path: str) -> str:
    s = f"json_extract_string({j}, '{path}')"
    return (f"(CASE WHEN json_type({j}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract({j}, '{path}') AS DOUBLE) "
            f"WHEN json_type({j}, '{path}') = 'VARCHAR' AND regexp_full_match({s}, {_NUM_RE}) "
            f"THEN TRY_CAST({s} AS DOUBLE) END)")


def _ts(text: str) -> str:
    return (f"(CASE WHEN regexp_full_match({text}, {_ISO_RE}) "
            f"THEN TRY_CAST({text} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END)")


T0 = "$.events[0].tickers[0]"

# One row per distinct frame with its JSON object (or null) as j.
FRAMES_CTE = """
frames AS (
  SELECT frame_id, received_at AT TIME ZONE 'UTC' AS received_at, frame,
         CASE WHEN json_valid(frame) AND json_type(frame) = 'OBJECT' THEN CAST(frame AS JSON) END AS j
  FROM (SELECT DISTINCT frame_id, received_at, frame FROM ticker_frames)
)"""

FIELDS_CTE = FRAMES_CTE + f""",
fields AS (
  SELECT frame_id, received_at, j,
         {_str('j', '$.channel')} AS channel,
         {_str('j', '$.events[0].type')} AS event_type,
         {_nonempty('j', T0 + '.product_id')} AS product_id,
         {_num('j', T0 + '.price')} AS price,
         {_ts(_str('j', '$.timestamp'))} AS env_ts,
         {_ts(_str('j', T0 + '.time'))} AS ticker_ts
  FROM frames
)"""

CHANNEL_TICKS_CTE = FIELDS_CTE + """,
ticks AS (
  SELECT frame_id, product_id, price, coalesce(env_ts, received_at) AS ts
  FROM fields WHERE channel = 'ticker' AND product_id IS NOT NULL
),
priced AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY frame_id) AS rn
  FROM ticks WHERE price IS NOT NULL
)"""

UPDATE_TICKS_CTE = FIELDS_CTE + """,
ticks AS (
  SELECT frame_id, product_id, price, ticker_ts,
         row_number() OVER (PARTITION BY product_id ORDER BY frame_id) AS rn
  FROM fields WHERE event_type = 'update' AND product_id IS NOT NULL AND price IS NOT NULL
)"""

MOVING_AVERAGE_5S_SQL = "WITH " + FIELDS_CTE + """,
ticks AS (
  SELECT product_id, price, env_ts AS ts FROM fields
  WHERE product_id IS NOT NULL AND price IS NOT NULL AND env_ts IS NOT NULL
),
win AS (
  SELECT product_id, price,
         epoch_ms(time_bucket(INTERVAL 1 SECOND, ts)) + 1000 * (k + 1) AS window_end
  FROM ticks, range(5) r(k)
)
SELECT product_id, window_end, round(avg(price), 6) AS ma5s, product_id || '-ma5s' AS topic
FROM win GROUP BY product_id, window_end
"""

SYMBOL_RSI_SQL = "WITH " + FIELDS_CTE + """,
ticks AS (
  SELECT frame_id, product_id, price,
         row_number() OVER (PARTITION BY product_id ORDER BY frame_id) AS rn,
         price - lag(price) OVER (PARTITION BY product_id ORDER BY frame_id) AS mv
  FROM fields WHERE product_id IS NOT NULL AND price IS NOT NULL
),
sums AS (
  SELECT *, sum(greatest(mv, 0)) OVER w AS gain, sum(greatest(-mv, 0)) OVER w AS loss
  FROM ticks
  WINDOW w AS (PARTITION BY product_id ORDER BY frame_id ROWS BETWEEN 99 PRECEDING AND 1 PRECEDING)
)
SELECT frame_id, product_id, price,
       round(CASE WHEN loss = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1.0 + gain / loss) END, 4) AS rsi14
FROM sums WHERE rn >= 101
"""

_BANDS = """
bands AS (
  SELECT frame_id, product_id, price, ts, rn,
         avg(price) OVER w20 AS sma, stddev_pop(price) OVER w20 AS sd,
         coalesce(price - lag(price, 4) OVER w, 0) AS momentum
  FROM priced
  WINDOW w AS (PARTITION BY product_id ORDER BY frame_id),
         w20 AS (PARTITION BY product_id ORDER BY frame_id ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)"""

BOLLINGER_BANDS_SQL = "WITH " + CHANNEL_TICKS_CTE + "," + _BANDS + """
SELECT frame_id, product_id, price, sma, sma + 2 * sd AS upper_band, sma - 2 * sd AS lower_band
FROM bands WHERE rn >= 20
"""

MOMENTUM_SQL = "WITH " + CHANNEL_TICKS_CTE + "," + _BANDS + """
SELECT frame_id, product_id, price, momentum FROM bands
"""

TRADING_SIGNALS_SQL = "WITH " + CHANNEL_TICKS_CTE + "," + _BANDS + """,
sig AS (
  SELECT *, sma + 2 * sd AS upper_band, sma - 2 * sd AS lower_band,
         CASE WHEN price <= sma - 2 * sd AND momentum > 0 THEN 'CALL_BUY'
              WHEN price >= sma + 2 * sd AND momentum < 0 THEN 'PUT_BUY' END AS signal_type
  FROM bands WHERE rn >= 20
)
SELECT frame_id, product_id, signal_type, price, ts, 0.7 AS confidence,
       {'upper_band': upper_band, 'sma': sma, 'lower_band': lower_band, 'momentum': momentum} AS metadata
FROM sig WHERE signal_type IS NOT NULL
"""

OHLC_CANDLES_SQL = "WITH " + CHANNEL_TICKS_CTE + """,
kept AS (
  SELECT * FROM ticks
  WHERE price IS NOT NULL
    AND ts >= (SELECT max(ts) FROM ticks) - INTERVAL 5 MINUTE AND ts <= (SELECT max(ts) FROM ticks)
),
bars AS (
  SELECT product_id, date_trunc('minute', ts) AS bar_start,
         arg_min(price, (ts, frame_id)) AS open, max(price) AS high, min(price) AS low,
         arg_max(price, (ts, frame_id)) AS close
  FROM kept GROUP BY ALL
),
spans AS (
  SELECT product_id, unnest(generate_series(min(bar_start), max(bar_start), INTERVAL 1 MINUTE)) AS bar_start
  FROM bars GROUP BY product_id
)
SELECT s.product_id, s.bar_start, b.open, b.high, b.low, b.close
FROM spans s LEFT JOIN bars b USING (product_id, bar_start)
"""

LATEST_SNAPSHOT_SQL = "WITH " + FIELDS_CTE + f""",
snap AS (
  SELECT product_id, frame_id, price,
         {_num('j', T0 + '.volume_24_h')} AS volume_24_h,
         {_num('j', T0 + '.low_24_h')} AS low_24_h,
         {_num('j', T0 + '.high_24_h')} AS high_24_h,
         {_num('j', T0 + '.price_percent_chg_24_h')} AS price_percent_chg_24_h,
         {_str('j', T0 + '.low_52_w')} AS low_52_w,
         {_str('j', T0 + '.high_52_w')} AS high_52_w,
         {_num('j', T0 + '.best_bid')} AS best_bid,
         {_num('j', T0 + '.best_ask')} AS best_ask,
         row_number() OVER (PARTITION BY product_id ORDER BY frame_id DESC) AS k
  FROM fields WHERE channel = 'ticker' AND product_id IS NOT NULL
)
SELECT product_id, frame_id, price, volume_24_h, low_24_h, high_24_h, price_percent_chg_24_h,
       low_52_w, high_52_w, best_bid, best_ask
FROM snap WHERE k = 1
"""

LOOKBACK_SERIES_SQL = "WITH " + CHANNEL_TICKS_CTE + """,
kept AS (
  SELECT product_id, ts, frame_id, price FROM ticks
  WHERE price IS NOT NULL
    AND ts >= (SELECT max(ts) FROM ticks) - INTERVAL 5 MINUTE AND ts <= (SELECT max(ts) FROM ticks)
)
SELECT product_id, ts, frame_id, price,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY ts, frame_id) AS INTEGER) AS position
FROM kept
"""

NORMALIZED_CTE = FRAMES_CTE + f""",
norm AS (
  SELECT frame_id, received_at, j,
         coalesce(list_contains(json_keys(j), 'product_id') AND list_contains(json_keys(j), 'price'), false) AS flat,
         coalesce({_str('j', '$.channel')} = 'ticker' AND {_str('j', '$.events[0].type')} = 'update', false) AS env
  FROM frames WHERE j IS NOT NULL
),
nt AS (
  SELECT frame_id, CASE WHEN flat THEN 'flat' ELSE 'envelope' END AS kind,
         CASE WHEN flat THEN {_nonempty('j', '$.product_id')} ELSE {_nonempty('j', T0 + '.product_id')} END AS product_id,
         CASE WHEN flat THEN {_num('j', '$.price')} ELSE {_num('j', T0 + '.price')} END AS price,
         CASE WHEN flat THEN {_ts(_str('j', '$.parent_timestamp'))} ELSE {_ts(_str('j', '$.timestamp'))} END AS fts,
         received_at
  FROM norm WHERE flat OR env
)"""

NORMALIZE_TICKS_SQL = "WITH " + NORMALIZED_CTE + """
SELECT frame_id, kind, product_id, price, coalesce(fts, received_at) AS ts
FROM nt WHERE product_id IS NOT NULL
"""

RECENT_POINTS_SQL = "WITH " + NORMALIZED_CTE + """,
r AS (
  SELECT product_id, frame_id, price, coalesce(fts, received_at) AS ts,
         row_number() OVER (PARTITION BY product_id ORDER BY frame_id DESC) AS recency
  FROM nt WHERE product_id IS NOT NULL AND price IS NOT NULL
)
SELECT product_id, frame_id, price, ts, CAST(recency AS INTEGER) AS recency FROM r WHERE recency <= 1000
"""

REPLAY_MOVING_AVERAGE_SQL = "WITH " + NORMALIZED_CTE + """,
win AS (
  SELECT product_id, price, epoch_ms(time_bucket(INTERVAL 1 SECOND, fts)) + 1000 * (k + 1) AS window_end
  FROM nt, range(5) r(k)
  WHERE product_id IS NOT NULL AND price IS NOT NULL AND fts IS NOT NULL
)
SELECT product_id, window_end, round(avg(price), 6) AS ma5s, product_id || '-ma5s' AS topic
FROM win GROUP BY product_id, window_end
"""

RELAY_FRAMES_SQL = """
SELECT DISTINCT frame_id, frame AS value FROM ticker_frames
"""

ROUTE_FRAMES_BY_SYMBOL_SQL = "WITH " + FRAMES_CTE + f"""
SELECT frame_id, coalesce({_nonempty('j', T0 + '.product_id')}, 'unknown-ticker') AS topic, frame AS value
FROM frames
"""

COMPACT_ARCHIVE_SQL = f"""
SELECT DISTINCT *, CAST({_ts('parent_timestamp')} AS DATE) AS day FROM ticker_archive
"""
