import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators import features as fe
from tidemark.operators import indicators as ind


def ticks(spark, prices, symbol="ETH-USD", start=dt.datetime(2024, 1, 1)):
    rows = [(i + 1, symbol, float(p), start + dt.timedelta(seconds=i)) for i, p in enumerate(prices)]
    df = spark.createDataFrame(rows, "frame_id bigint, product_id string, price double, ts timestamp")
    return ind.number_ticks(df, bucket_ids=16)


def test_rsi_warm_up_and_newest_move_left_out(spark):
    assert ind.rsi(ticks(spark, [1.0] * 100)).count() == 0
    assert [r.rsi14 for r in ind.rsi(ticks(spark, [5.0] * 101)).collect()] == [100.0]
    rising = [100.0 + i for i in range(100)] + [50.0]
    assert [r.rsi14 for r in ind.rsi(ticks(spark, rising)).collect()] == [100.0]


def test_rsi_chunked_equals_unchunked(spark):
    prices = [100 + ((i * 37) % 11) - 5 for i in range(260)]
    a = sorted(ind.rsi(ticks(spark, prices)).collect())
    b = sorted(ind.rsi(ticks(spark, prices), chunk_rows=150).collect())
    assert a == b and len(a) == 160


def test_signals_examples(spark):
    call = [100.0] * 15 + [100, 80, 100, 100, 100, 85]
    put = [100.0] * 15 + [100, 120, 100, 100, 100, 115]
    c = ind.trading_signals(ticks(spark, call)).collect()
    assert [r.signal_type for r in c] == ["CALL_BUY"]
    assert abs(c[0].metadata.sma - 98.25) < 1e-9 and c[0].metadata.momentum == 5.0
    p = ind.trading_signals(ticks(spark, put)).collect()
    assert [r.signal_type for r in p] == ["PUT_BUY"]
    assert abs(p[0].metadata.upper_band - 112.37) < 0.01


def test_moving_average_windows(spark):
    df = spark.createDataFrame([(1, "A", 2.0, dt.datetime(2024, 1, 1, 0, 0, 10, 200000))],
                               "frame_id bigint, product_id string, price double, ts timestamp")
    ends = sorted(r.window_end for r in ind.moving_average(df).collect())
    base = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert ends == [base + s * 1000 for s in range(11, 16)]


def test_candles_fill_empty_minutes(spark):
    rows = [(1, "A", 1.0, dt.datetime(2024, 1, 1, 0, 0, 5)), (2, "A", 3.0, dt.datetime(2024, 1, 1, 0, 2, 5))]
    df = spark.createDataFrame(rows, "frame_id bigint, product_id string, price double, ts timestamp")
    bars = sorted(ind.ohlc_candles(df).collect(), key=lambda r: r.bar_start)
    assert len(bars) == 3 and bars[1].open is None and bars[2].close == 3.0


def test_next_tick_labels_example(spark):
    rows = fe.next_tick_labels(ticks(spark, [1, 2, 4, 7, 11, 16, 16])).collect()
    assert [(r.features, r.label) for r in rows] == [([1.0, 2.0, 3.0, 4.0, 5.0], 0)]


def test_threshold_labels_resort_by_time(spark):
    rows = [(i + 1, "A", p, t) for i, (p, t) in enumerate(
        [(100.0, 5), (101.0, 1), (102.0, 2), (103.0, 3), (104.0, 4), (104.01, 6)])]
    df = spark.createDataFrame(rows, "frame_id bigint, product_id string, price double, t int") \
        .withColumn("ts_ms", F.col("t").cast("bigint") * 1000)
    out = fe.threshold_labels(ind.number_ticks(df)).collect()
    assert len(out) == 1
    # sorted by time: 101, 102, 103, 104, 100, 104.01
    assert [round(x, 6) for x in out[0].features] == [1.0, 1.0, 1.0, -4.0, 4.01]
    assert out[0].label == 1 and out[0].ts_ms == 6000


def test_threshold_labels_next_move(spark):
    rows = [(i + 1, "A", p, i) for i, p in enumerate([10.0, 11.0, 12.0, 13.0, 14.0, 15.0, 14.0, 14.5])]
    df = spark.createDataFrame(rows, "frame_id bigint, product_id string, price double, t int") \
        .withColumn("ts_ms", F.col("t").cast("bigint") * 1000)
    out = sorted(fe.threshold_labels(ind.number_ticks(df), horizon=1).collect())
    assert [(r.frame_id, r.label) for r in out] == [(6, -1), (7, 1)]
    assert len(fe.threshold_labels(ind.number_ticks(df)).collect()) == 3
