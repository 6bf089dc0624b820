"""Market-data jobs over the landed ticker frames."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators import indicators as ind
from tidemark.operators import ticks as tk
from tidemark.operators.ordered import DEFAULT_CHUNK_ROWS
from tidemark.sources.tables import frames


def _as_of(value: datetime | str | None):
    return None if value is None else F.lit(value).cast("timestamp")


def moving_average_5s(spark: SparkSession, root: str, publish_to: str | None = None,
                      kafka_options: dict | None = None) -> DataFrame:
    """Per symbol, the mean price over 5-second windows sliding by 1 second; with
    ``publish_to`` (or ``kafka_options``) each result goes as compact JSON to its
    symbol's ``-ma5s`` topic."""
    ticks = tk.distinct_frames(tk.any_ticks(frames(spark, root), require_ts=True))
    out = ind.moving_average(ticks)
    if publish_to or kafka_options:
        from tidemark.sources.topics import moving_average_messages
        publish(out, moving_average_messages, publish_to, kafka_options=kafka_options)
    return out


def replay_moving_average(spark: SparkSession, root: str, publish_to: str | None = None,
                          kafka_options: dict | None = None) -> DataFrame:
    """The 5-second moving average fed by replayed flat records and live envelopes.

    Only ticks whose time comes from the frame itself count.  Publishes like
    :func:`moving_average_5s`.
    """
    ticks = tk.normalized_ticks(frames(spark, root))
    ticks = tk.distinct_frames(ticks.filter(F.col("price").isNotNull() & F.col("ts_from_frame")))
    out = ind.moving_average(ticks)
    if publish_to or kafka_options:
        from tidemark.sources.topics import moving_average_messages
        publish(out, moving_average_messages, publish_to, kafka_options=kafka_options)
    return out


def symbol_rsi(spark: SparkSession, root: str, symbols: Sequence[str] | None = None,
               chunk_rows: int = DEFAULT_CHUNK_ROWS, publish_to: str | None = None,
               topic: str = "rsi") -> DataFrame:
    """Per symbol, RSI over the last 101 arrived ticks, from the 101st tick on;
    with ``publish_to`` each row goes as compact JSON to the RSI topic."""
    ticks = tk.any_ticks(frames(spark, root)).drop("ts")
    if symbols:
        ticks = ticks.filter(F.col("product_id").isin(list(symbols)))
    out = ind.rsi(ind.number_ticks(ticks), chunk_rows=chunk_rows)
    if publish_to:
        from tidemark.sources.topics import rsi_messages as messages
        publish(out, messages, publish_to, topic)
    return out


def rsi_with_latest_move(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, RSI over the last 101 ticks with all 100 moves counted (the
    newest included), from the 101st tick on."""
    ticks = tk.any_ticks(frames(spark, root))
    return ind.rsi(ind.number_ticks(ticks), include_latest=True)


def rsi_messages(rsi: DataFrame) -> DataFrame:
    """RSI rows as compact JSON messages for the RSI topic (frame_id kept)."""
    return rsi.select("frame_id", F.to_json(F.struct("product_id", "price", "rsi14")).alias("value"))


def publish(df: DataFrame, messages, target: str | None = None, topic: str | None = None,
            kafka_options: dict | None = None, compression: str | None = None) -> DataFrame:
    """Write ``messages(df)`` to topics and return ``df`` (for jobs that both
    publish and report their rows)."""
    from tidemark.sources.topics import write_topic
    write_topic(messages(df), target, topic, kafka_options, compression)
    return df


def _priced_channel_ticks(spark: SparkSession, root: str, with_ts: bool = True) -> DataFrame:
    t = tk.channel_ticks(frames(spark, root), with_ts=with_ts).filter(F.col("price").isNotNull())
    return ind.number_ticks(t)


def bollinger_bands(spark: SparkSession, root: str, num_std: float = 2.0,
                    chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per symbol and priced tick, 20-tick mean and population-deviation bands."""
    return ind.bollinger_bands(_priced_channel_ticks(spark, root, with_ts=False), num_std=num_std,
                               chunk_rows=chunk_rows)


def momentum(spark: SparkSession, root: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per symbol and priced tick, price minus the price four ticks earlier."""
    return ind.momentum(_priced_channel_ticks(spark, root, with_ts=False), chunk_rows=chunk_rows)


def trading_signals(spark: SparkSession, root: str, num_std: float = 2.0,
                    chunk_rows: int = DEFAULT_CHUNK_ROWS, publish_to: str | None = None,
                    topic: str = "signals") -> DataFrame:
    """Bollinger-band buy signals confirmed by 4-tick momentum; with
    ``publish_to`` each signal goes as JSON to the signals topic."""
    out = ind.trading_signals(_priced_channel_ticks(spark, root), num_std=num_std,
                              chunk_rows=chunk_rows)
    if publish_to:
        from tidemark.sources.topics import signal_messages
        publish(out, signal_messages, publish_to, topic)
    return out


def ohlc_candles(spark: SparkSession, root: str, as_of: datetime | str | None = None,
                 lookback_minutes: int = 5) -> DataFrame:
    """One-minute candles per symbol over a lookback before ``as_of``."""
    return ind.ohlc_candles(tk.channel_ticks(frames(spark, root)), _as_of(as_of),
                            lookback_minutes)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The last arrived ticker of every symbol on the ticker channel."""
    return ind.latest_snapshot(tk.channel_ticks(frames(spark, root), snapshot_fields=True,
                                                with_ts=False))


def lookback_series(spark: SparkSession, root: str, as_of: datetime | str | None = None,
                    lookback_minutes: float = 5, inclusive: bool = True) -> DataFrame:
    """Priced ticks of each symbol inside the lookback before ``as_of``."""
    return ind.lookback_series(tk.channel_ticks(frames(spark, root)), _as_of(as_of),
                               lookback_minutes, inclusive)


def normalize_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Flat replay records and ticker-channel updates as one tick stream."""
    t = tk.distinct_frames(tk.normalized_ticks(frames(spark, root)))
    return t.select("frame_id", "kind", "product_id", "price", "ts")


def recent_points(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """The newest ``n`` prices of each symbol (flat or envelope ticks)."""
    t = tk.normalized_ticks(frames(spark, root)).dropDuplicates(["frame_id"])
    return ind.recent_points(t, n)
