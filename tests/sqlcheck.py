"""Compare a Spark result with a DuckDB query over the same tables."""

import math
import os

import duckdb

TABLES = ("ticker_frames", "ticker_archive", "landed_posts", "repo_commits", "github_events",
          "poll_cursors", "saved_models")


def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9):
    if isinstance(a, tuple) and a[:1] == ("f",) and isinstance(b, tuple) and b[:1] == ("f",):
        x, y = a[1], b[1]
        if x is None or y is None or (math.isnan(x) and math.isnan(y)):
            return x is y or (x != x and y != y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _key(row):
    return repr(tuple(x if not (isinstance(x, tuple) and x[:1] == ("f",)) else round(x[1], 4)
                      for x in row))


def assert_same(spark_df, con, sql):
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    want = [tuple(_norm(x) for x in r) for r in cur.fetchall()]
    assert spark_df.columns == cols
    assert len(got) == len(want)
    got.sort(key=_key)
    want.sort(key=_key)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, bad[:3]
