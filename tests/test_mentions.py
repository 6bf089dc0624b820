import random
import re
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings, strategies as st

from sqlcheck import assert_same, duck
from tidemark.operators.asof import nearest_rows
from tidemark.operators.mentions import find_mentions, price_moves
from tidemark.plans import mentions, mentions_sql, social, social_sql

START = datetime(2024, 1, 1)


def nearest(rows, key, at, ahead):
    met = [(t, n, v) for k, t, n, v in rows if None not in (k, t, at) and k == key and (t >= at if ahead else t <= at)]
    return (min(met) if ahead else max(met))[2] if met else None


def test_nearest_rows_equal_brute_force_with_a_hot_key_ties_and_nulls(spark):
    rng = random.Random(5)

    def moment():
        return None if rng.random() < 0.05 else START + timedelta(seconds=rng.randrange(0, 40_000, 50))

    def key():
        return rng.choice(["hot"] * 4 + ["rare", "other", None])

    rows = [(key(), moment(), i, float(i)) for i in range(300)]
    rows += rows[:40]
    probes = [(i, key() if i % 9 else "absent", moment(), i % 2 == 0, "kept") for i in range(200)]
    probes.append(probes[1])
    # The probes' own column "price" must not clash with the rows' column of that name.
    p = spark.createDataFrame(probes, "id long, k string, at timestamp, ahead boolean, price string")
    r = spark.createDataFrame(rows, "k string, ts timestamp, n long, price double")
    for span in (60, 3600, 10**6):
        out = nearest_rows(p, r, ["k"], "at", "ts", ["n"], ["price"], ahead=p.ahead, span_seconds=span).collect()
        got = sorted((x.id, x.nearest and x.nearest.price) for x in out)
        assert got == sorted((i, nearest(rows, k, at, ahead)) for i, k, at, ahead, _ in probes)
        assert {x.price for x in out} == {"kept"}


def test_nearest_rows_of_empty_tables(spark):
    p = spark.createDataFrame([(1, "a", START)], "id long, k string, at timestamp")
    r = spark.createDataFrame([], "k string, ts timestamp, n long, price double")
    assert [x.nearest for x in nearest_rows(p, r, ["k"], "at", "ts", ["n"], ["price"]).collect()] == [None]
    assert nearest_rows(p.limit(0), r, ["k"], "at", "ts", ["n"], ["price"]).count() == 0


def named(text, symbol):
    upper = re.sub("[a-z]+", lambda m: m[0].upper(), text)
    return re.search(f"(?<![A-Z0-9-]){re.escape(symbol)}(?![A-Z0-9-])", upper) is not None


SYMBOLS = ["ETH-USD", "ETH", "A/B", "A B", "/", "É", "ÉT", "-", "$A.B", "A\\E*", "1"]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(
    [*SYMBOLS, "eth-usd", "eth", "a", "b", " ", "-", ".", "é", "\n", "<p>", "x"]), max_size=7).map("".join), max_size=25))
def test_mentions_equal_a_search_for_every_symbol(spark, texts):
    posts = spark.createDataFrame([(str(i), t) for i, t in enumerate([*texts, None, ""])], "uri string, content string")
    symbols = spark.createDataFrame([(s,) for s in SYMBOLS], "product_id string")
    got = sorted(map(tuple, find_mentions(posts, symbols).collect()))
    assert got == sorted((str(i), s) for i, t in enumerate(texts) for s in SYMBOLS if named(t, s))


def test_price_moves_by_hand(spark):
    def at(minutes):
        return START + timedelta(minutes=minutes)

    ticks = spark.createDataFrame(
        [("A", at(0), 1, 0.0), ("A", at(10), 2, 100.0), ("A", at(10), 3, 200.0), ("A", at(70), 5, 250.0),
         ("A", at(70), 4, 300.0), ("B", at(5), 6, 9.0)], "product_id string, ts timestamp, frame_id long, price double")
    posts = spark.createDataFrame(
        [("early", "A", at(-1)), ("zero", "A", at(5)), ("both", "A", at(10)), ("late", "A", at(11)), ("none", "C", at(1))],
        "uri string, product_id string, created_at timestamp")
    got = {r.uri: (r.price, r.later_price, r.move) for r in price_moves(posts, ticks).collect()}
    assert got == {"early": (None, 300.0, None), "zero": (0.0, 300.0, None), "both": (200.0, 300.0, 0.5),
                   "late": (200.0, None, None), "none": (None, None, None)}


def test_jobs_match_reference_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        root = f"{data_root}/{folder}"
        con = duck(root)
        assert_same(social.unify_posts(spark, root), con, social_sql.UNIFY_POSTS_SQL)
        assert_same(mentions.mention_price_moves(spark, root), con, mentions_sql.MENTION_PRICE_MOVES_SQL)
