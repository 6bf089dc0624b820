import datetime as dt

from hypothesis import given, settings, strategies as st

from tidemark.operators import indicators as ind
from tidemark.operators import ml


def _ticks(spark, prices):
    start = dt.datetime(2024, 1, 1)
    rows = [(i + 1, "A", float(p), start + dt.timedelta(seconds=7 * i)) for i, p in enumerate(prices)]
    df = spark.createDataFrame(rows, "frame_id bigint, product_id string, price double, ts timestamp")
    return ind.number_ticks(df, bucket_ids=8)


prices = st.lists(st.integers(min_value=1, max_value=50), min_size=101, max_size=140)


@settings(max_examples=5, deadline=None)
@given(prices, st.integers(min_value=101, max_value=130))
def test_rsi_bounded_and_independent_of_chunking(spark, ps, chunk):
    numbered = _ticks(spark, ps)
    whole = sorted(ind.rsi(numbered).collect())
    cut = sorted(ind.rsi(numbered, chunk_rows=chunk).collect())
    assert whole == cut
    assert len(whole) == len(ps) - 100
    assert all(0.0 <= r.rsi14 <= 100.0 for r in whole)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=1000), min_size=1, max_size=60))
def test_candles_keep_open_and_close_inside_the_range(spark, ps):
    bars = ind.ohlc_candles(_ticks(spark, ps).drop("rn"), lookback_minutes=10).collect()
    for b in bars:
        if b.open is not None:
            assert b.low <= min(b.open, b.close) and max(b.open, b.close) <= b.high


def test_retrain_needs_a_full_block_with_both_labels(spark):
    short = _ticks(spark, [100 + (i % 7) for i in range(1054)])
    assert ml.windowed_retrain(short).count() == 0
    one_label = _ticks(spark, [100 + i for i in range(1055)])
    assert ml.windowed_retrain(one_label).count() == 0
    full = _ticks(spark, [100 + (i * 37) % 11 for i in range(1055)])
    rows = ml.windowed_retrain(full).collect()
    assert len(rows) == 1 and rows[0].train_rows + rows[0].test_rows == 1000
