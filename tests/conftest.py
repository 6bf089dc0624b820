import json
import os
import tempfile

import pytest

from tidemark.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="tidemark-tests", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-tests-", dir="/tmp"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="run-test-", dir="/tmp")


def envelope(product_id="ETH-USD", price="3000.5", ts="2024-01-01T00:00:07.179575123Z",
             channel="ticker", event_type="update", extra=None, **ticker):
    """A ticker envelope as the exchange sends it (values made up for tests)."""
    t = {"type": "ticker", "product_id": product_id, "price": price, "volume_24_h": "1200.5",
         "low_24_h": "2950", "high_24_h": "3050", "low_52_w": "1500", "high_52_w": "4100",
         "price_percent_chg_24_h": "0.4", "best_bid": "3000.6", "best_ask": "3000.7",
         "best_bid_quantity": "2", "best_ask_quantity": "3"}
    t.update(ticker)
    t = {k: v for k, v in t.items() if v is not ...}
    env = {"channel": channel, "timestamp": ts, "sequence_num": 1,
           "events": [{"type": event_type, "tickers": [t]}]}
    env.update(extra or {})
    return json.dumps(env)


def frames_df(spark, texts, start=1):
    """Landed frames from texts: frame_id from ``start``, one second apart."""
    import datetime as dt
    base = dt.datetime(2024, 1, 1)
    rows = [(start + i, base + dt.timedelta(seconds=i), "feed-1", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "frame_id bigint, received_at timestamp, source string, frame string")
