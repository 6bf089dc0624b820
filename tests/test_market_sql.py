import pytest

from sqlcheck import assert_same, duck
from tidemark.plans import market, market_sql

JOBS = ["moving_average_5s", "replay_moving_average", "symbol_rsi", "bollinger_bands", "momentum",
        "trading_signals", "ohlc_candles", "latest_snapshot", "lookback_series", "normalize_ticks",
        "recent_points"]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, sf001, con, name):
    assert_same(getattr(market, name)(spark, sf001), con, getattr(market_sql, name.upper() + "_SQL"))


def test_odd_tables(spark, data_root):
    import os
    odd = os.path.join(data_root, "..", "odd") if not os.path.isdir(os.path.join(data_root, "odd")) \
        else os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    c = duck(odd)
    for name in ("symbol_rsi", "latest_snapshot", "normalize_ticks"):
        assert_same(getattr(market, name)(spark, odd), c, getattr(market_sql, name.upper() + "_SQL"))
