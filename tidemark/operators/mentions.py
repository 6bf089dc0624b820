"""Traded symbols named in texts, and how their prices moved afterwards."""

from __future__ import annotations

from datetime import timedelta
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.operators.asof import SPAN_SECONDS, nearest_rows

# A symbol stands alone: none of these characters lies directly before or after it.
_NAME = "A-Z0-9-"


def upper_ascii(text: Column) -> Column:
    """``text`` with a-z as capitals and every other character unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def symbol_of(product_id: Column) -> Column:
    """The symbol that a feed's product id stands for; null when blank."""
    return F.nullif(upper_ascii(F.trim(product_id)), F.lit(""))


def find_mentions(posts: DataFrame, symbols: DataFrame, key: str = "uri", text: str = "content") -> DataFrame:
    """``key, product_id`` once for every post and every symbol (distinct ``product_id``) that its text names.

    ``key`` identifies a post.  Texts are cut once into words of letters, digits and hyphens and single other
    characters, which are looked up among the symbols, so the work does not grow with texts times symbols.  A
    symbol with other characters, such as a slash, is looked up by its longest word and then compared in full.
    """
    content = upper_ascii(F.col(text))
    words = F.regexp_extract_all(F.col("product_id"), F.lit(f"([{_NAME}]+)"))
    longest = F.array_max(F.transform(words, lambda w: F.struct(F.length(w).alias("n"), w.alias("word"))))["word"]
    looked_up = symbols.select("product_id", F.coalesce(longest, F.substring("product_id", 1, 1)).alias("_word"))
    parts = F.array_distinct(F.regexp_extract_all(content, F.lit(f"([{_NAME}]+|[^{_NAME}])")))
    met = posts.select(key, F.explode(parts).alias("_word")).join(looked_up, "_word")

    whole = F.col("product_id") == F.col("_word")
    plain = whole & F.col("product_id").rlike(f"^[{_NAME}]+$")
    literal = F.regexp_replace("product_id", r"([^\p{L}\p{N}])", r"\\$1")
    alone = F.concat(F.lit(f"(?<![{_NAME}])"), literal, F.lit(f"(?![{_NAME}])"))
    compared = (met.filter(~plain).select(key, "product_id").join(posts.select(key, content.alias("_text")), key)
                .filter(F.regexp_like("_text", alone)))
    return met.filter(plain).select(key, "product_id").unionByName(compared.select(key, "product_id"))


def price_moves(mentions: DataFrame, ticks: DataFrame, horizon: timedelta = timedelta(hours=1),
                span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Each mention's price when it was made, the price ``horizon`` later, and the move between them.

    ``mentions`` has ``uri, product_id, created_at``, one row per uri and symbol; ``ticks`` has ``product_id, ts,
    frame_id, price``.  ``price`` is the last one up to ``created_at`` and ``later_price`` the first one from
    ``created_at + horizon`` on; each is null when there is none, and ``move`` also where ``price`` is 0.
    """
    moments = F.array(F.struct(F.lit(False).alias("later"), F.col("created_at").alias("at")),
                      F.struct(F.lit(True).alias("later"), (F.col("created_at") + F.lit(horizon)).alias("at")))
    probes = mentions.select("uri", "product_id", "created_at", F.inline(moments))
    priced = nearest_rows(probes, ticks, ["product_id"], "at", "ts", ["frame_id"], ["price"], ahead=F.col("later"),
                          span_seconds=span_seconds)
    price = F.col("nearest.price")
    both = priced.groupBy("uri", "product_id", "created_at").agg(
        F.max(F.when(~F.col("later"), price)).alias("price"), F.max(F.when(F.col("later"), price)).alias("later_price"))
    return both.withColumn("move", F.when(F.col("price") != 0, F.col("later_price") / F.col("price") - 1))
