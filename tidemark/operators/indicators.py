"""Price indicators over ticks: moving averages, RSI, Bollinger bands, momentum,
trading signals, candles, snapshots and recent windows.

Row-count windows ("the last 20 ticks") run over :mod:`tidemark.operators.ordered`
chunks, so a symbol with a third of all ticks is still spread over many tasks.
Inputs are tick frames ``(frame_id, product_id, price, ...)``; arrival order is
``frame_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.operators.ordered import (DEFAULT_CHUNK_ROWS, chunk_window, number_rows,
                                        own_rows, with_halo)

KEY = "product_id"
ORDER = "frame_id"

# Frame ids per numbering bucket; one (symbol, bucket) group is one task.
DEFAULT_BUCKET_IDS = 1 << 22


def number_ticks(ticks: DataFrame, bucket_ids: int = DEFAULT_BUCKET_IDS,
                 base: Column | None = None) -> DataFrame:
    """Drop copied frames and number each symbol's ticks 1..n by arrival (``rn``)."""
    return number_rows(ticks, KEY, ORDER, F.floor(F.col(ORDER) / bucket_ids),
                       dedupe=True, base=base)


def latest_ts(ticks: DataFrame) -> Column:
    """The latest tick time, as a scalar subquery (computed once, no join)."""
    return ticks.agg(F.max("ts")).scalar()


# --------------------------------------------------------------------------- time windows

def moving_average(ticks: DataFrame, size: str = "5 seconds", slide: str = "1 second",
                   decimals: int = 6, suffix: str = "-ma5s") -> DataFrame:
    """Mean price per symbol over sliding event-time windows.

    Windows are half-open ``[end - size, end)`` and aligned to the epoch; a tick
    lies in size/slide windows and empty windows give no row.  Input ticks need
    ``ts``; copies must already be removed.  Output: product_id, window_end
    (epoch ms), ma5s (rounded half up), topic (``product_id + suffix``).
    """
    agg = (ticks.groupBy(KEY, F.window("ts", size, slide).alias("w"))
           .agg(F.avg("price").alias("_avg")))
    return agg.select(
        KEY,
        F.unix_millis(F.col("w.end")).alias("window_end"),
        F.round("_avg", decimals).alias("ma5s"),
        F.concat(F.col(KEY), F.lit(suffix)).alias("topic"))


def ohlc_candles(ticks: DataFrame, as_of: Column | None = None, lookback_minutes: int = 5,
                 bar: str = "1 minute") -> DataFrame:
    """One-minute open/high/low/close bars per symbol over a lookback period.

    Priced ticks with ``as_of - lookback <= ts <= as_of`` are kept before
    bucketing, so the first bar may be partial.  Every minute from a symbol's
    first to last kept bar gets a row; empty minutes have null prices.
    ``as_of`` defaults to the latest tick time.  Open and close are the earliest
    and latest tick of the bar by (ts, frame_id).
    """
    bounded = ticks.withColumn("_as_of", latest_ts(ticks) if as_of is None else as_of)
    kept = bounded.filter(
        F.col("price").isNotNull()
        & (F.col("ts") >= F.col("_as_of") - F.expr(f"INTERVAL {int(lookback_minutes)} MINUTES"))
        & (F.col("ts") <= F.col("_as_of")))
    seq = F.struct("ts", ORDER)
    bars = (kept.groupBy(KEY, F.window("ts", bar).start.alias("bar_start"))
            .agg(F.min_by("price", seq).alias("open"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.max_by("price", seq).alias("close")))
    spans = (bars.groupBy(KEY).agg(F.min("bar_start").alias("_lo"), F.max("bar_start").alias("_hi"))
             .select(KEY, F.explode(F.sequence("_lo", "_hi", F.expr(f"INTERVAL {bar}")))
                     .alias("bar_start")))
    return (spans.join(bars, [KEY, "bar_start"], "left")
            .select(KEY, "bar_start", "open", "high", "low", "close"))


# --------------------------------------------------------------------------- snapshots

SNAPSHOT_COLUMNS = ("price", "volume_24_h", "low_24_h", "high_24_h", "price_percent_chg_24_h",
                    "low_52_w", "high_52_w", "best_bid", "best_ask")


def latest_snapshot(ticks: DataFrame) -> DataFrame:
    """The ticker of the greatest frame_id per symbol, priced or not.

    ``max_by`` aggregates partially on each task before the shuffle, so a hot
    symbol costs one row per task.
    """
    latest = ticks.groupBy(KEY).agg(
        F.max_by(F.struct(ORDER, *SNAPSHOT_COLUMNS), F.col(ORDER)).alias("_t"))
    return latest.select(KEY, "_t.frame_id", *[f"_t.{c}" for c in SNAPSHOT_COLUMNS])


def lookback_series(ticks: DataFrame, as_of: Column | None = None, lookback_minutes: float = 5,
                    inclusive: bool = True, bucket_seconds: int = 60) -> DataFrame:
    """Priced ticks of each symbol within the lookback before ``as_of``, numbered in
    (ts, frame_id) order.  ``as_of`` defaults to the latest tick time."""
    bounded = ticks.withColumn("_as_of", latest_ts(ticks) if as_of is None else as_of)
    start = F.col("_as_of") - F.expr(f"INTERVAL {int(lookback_minutes * 60_000_000)} MICROSECONDS")
    lower = (F.col("ts") >= start) if inclusive else (F.col("ts") > start)
    kept = (bounded.filter(F.col("price").isNotNull() & lower & (F.col("ts") <= F.col("_as_of")))
            .select(KEY, "ts", ORDER, "price"))
    numbered = number_rows(kept, KEY, ["ts", ORDER],
                           F.floor(F.unix_micros("ts") / (bucket_seconds * 1_000_000)),
                           name="position", dedupe=True)
    return numbered.select(KEY, "ts", ORDER, "price", F.col("position").cast("int"))


def recent_points(ticks: DataFrame, n: int = 1000) -> DataFrame:
    """The newest ``n`` priced ticks of each symbol, ``recency`` 1 for the newest.

    A ``row_number() <= n`` filter is planned as a per-task group limit before
    the shuffle, so each task sends at most ``n`` rows per symbol.
    """
    w = Window.partitionBy(KEY).orderBy(F.col(ORDER).desc())
    return (ticks.filter(F.col("price").isNotNull())
            .withColumn("recency", F.row_number().over(w))
            .filter(F.col("recency") <= n)
            .select(KEY, ORDER, "price", "ts", F.col("recency").cast("int")))


# --------------------------------------------------------------------------- row windows

def rsi(numbered: DataFrame, window: int = 101, include_latest: bool = False,
        decimals: int = 4, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Relative strength index over the last ``window`` ticks, from the window-th tick.

    The moves are the differences of consecutive prices in the window; by
    default the newest move is left out (``window - 2`` moves), as the feed's
    original job did.  RSI is 100 when no move is negative, otherwise
    ``100 - 100 / (1 + gain / loss)`` with plain sums.  Input: numbered ticks
    (``rn``).  Output: frame_id, product_id, price, rsi14.
    """
    moves = window - 1 if include_latest else window - 2
    last = 0 if include_latest else -1
    first = last - moves + 1
    halo = with_halo(numbered, before=window - 1, chunk_rows=chunk_rows)
    w = chunk_window(KEY)
    move = F.col("price") - F.lag("price", 1).over(w)
    frame = w.rowsBetween(first, last)
    out = (halo.withColumn("_move", move)
           .withColumn("_gain", F.sum(F.greatest(F.col("_move"), F.lit(0.0))).over(frame))
           .withColumn("_loss", F.sum(F.greatest(-F.col("_move"), F.lit(0.0))).over(frame)))
    out = own_rows(out).filter(F.col("rn") >= window)
    value = F.when(F.col("_loss") == 0, F.lit(100.0)).otherwise(
        100.0 - 100.0 / (1.0 + F.col("_gain") / F.col("_loss")))
    return out.select(ORDER, KEY, "price", F.round(value, decimals).alias("rsi14"))


def bands_and_momentum(numbered: DataFrame, window: int = 20, num_std: float = 2.0,
                       lag: int = 4, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                       extra: Sequence[str] = ()) -> DataFrame:
    """Bollinger bands of the last ``window`` prices (population deviation, current
    included) and momentum against the price ``lag`` ticks earlier (0 before it),
    for every numbered tick.  Output keeps rn, ts and ``extra`` columns."""
    halo = with_halo(numbered, before=max(window - 1, lag), chunk_rows=chunk_rows)
    w = chunk_window(KEY)
    frame = w.rowsBetween(-(window - 1), 0)
    out = (halo.withColumn("sma", F.avg("price").over(frame))
           .withColumn("_sd", F.stddev_pop("price").over(frame))
           .withColumn("momentum", F.coalesce(F.col("price") - F.lag("price", lag).over(w),
                                              F.lit(0.0))))
    out = own_rows(out)
    return out.select(ORDER, KEY, "price", "rn", *extra, "sma",
                      (F.col("sma") + num_std * F.col("_sd")).alias("upper_band"),
                      (F.col("sma") - num_std * F.col("_sd")).alias("lower_band"),
                      "momentum")


def bollinger_bands(numbered: DataFrame, window: int = 20, num_std: float = 2.0,
                    chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Bands for each tick from a symbol's window-th priced tick on."""
    b = bands_and_momentum(numbered, window, num_std, chunk_rows=chunk_rows)
    return b.filter(F.col("rn") >= window).select(ORDER, KEY, "price", "sma", "upper_band",
                                                   "lower_band")


def momentum(numbered: DataFrame, lag: int = 4, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Price minus the price ``lag`` priced ticks earlier; 0 for the first ``lag``."""
    halo = with_halo(numbered, before=lag, chunk_rows=chunk_rows)
    w = chunk_window(KEY)
    out = halo.withColumn("momentum", F.coalesce(F.col("price") - F.lag("price", lag).over(w),
                                                 F.lit(0.0)))
    return own_rows(out).select(ORDER, KEY, "price", "momentum")


SIGNAL_CONFIDENCE = 0.7


def trading_signals(numbered: DataFrame, window: int = 20, num_std: float = 2.0, lag: int = 4,
                    chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Buy signals when price breaks a band against its momentum.

    CALL_BUY: price <= lower band and momentum > 0.  PUT_BUY: price >= upper band
    and momentum < 0.  Only from the window-th priced tick; at most one signal
    per tick.  Input: numbered priced ticks with ``ts``.
    """
    b = bands_and_momentum(numbered, window, num_std, lag, chunk_rows, extra=["ts"])
    kind = (F.when((F.col("price") <= F.col("lower_band")) & (F.col("momentum") > 0), "CALL_BUY")
            .when((F.col("price") >= F.col("upper_band")) & (F.col("momentum") < 0), "PUT_BUY"))
    return (b.filter(F.col("rn") >= window).withColumn("signal_type", kind)
            .filter(F.col("signal_type").isNotNull())
            .select(ORDER, KEY, "signal_type", "price", "ts",
                    F.lit(SIGNAL_CONFIDENCE).alias("confidence"),
                    F.struct("upper_band", "sma", "lower_band", "momentum").alias("metadata")))


# --------------------------------------------------------------------------- RSI messages

RSI_OVERBOUGHT = 70.0
RSI_OVERSOLD = 30.0


def rsi_zones(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Readable RSI messages labelled against the 70 and 30 lines (both inclusive).

    A message counts when it is a JSON object whose rsi14 is a number or a
    numeric string.  Output: product_id, price, rsi14, zone.
    """
    from tidemark.functions.json import as_number, as_string, json_object, node
    v = json_object(F.col(value_col))
    parsed = messages.select(v.alias("_v")).select(
        as_string(node(F.col("_v"), "$.product_id")).alias(KEY),
        as_number(node(F.col("_v"), "$.price")).alias("price"),
        as_number(node(F.col("_v"), "$.rsi14")).alias("rsi14"))
    zone = (F.when(F.col("rsi14") >= RSI_OVERBOUGHT, "overbought")
            .when(F.col("rsi14") <= RSI_OVERSOLD, "oversold").otherwise("neutral"))
    return parsed.filter(F.col("rsi14").isNotNull()).withColumn("zone", zone)
