"""Jobs that bring the social feeds and the ticker feed together."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators import mentions as me
from tidemark.operators import ticks as tk
from tidemark.operators.sizing import written_once
from tidemark.plans.social import unify_posts
from tidemark.sources.tables import frames


def mention_price_moves(spark: SparkSession, root: str, horizon: timedelta = timedelta(hours=1)) -> DataFrame:
    """For every post that names a traded symbol, the symbol's price then and its move within ``horizon``.

    Prices and symbols both come from the ticks, which are parsed once and kept in the shared folder.  Copies of a
    frame hold the same tick and change nothing, so they are not removed.
    """
    ticks = tk.normalized_ticks(frames(spark, root)).withColumn("product_id", me.symbol_of(F.col("product_id")))
    ticks = written_once(ticks.filter("product_id is not null and price is not null")
                  .select("product_id", "ts", "frame_id", "price"))
    posts = written_once(unify_posts(spark, root).select("uri", "created_at", "content"))
    symbols = written_once(ticks.select("product_id").distinct())
    found = me.find_mentions(posts, symbols).join(posts.select("uri", "created_at"), "uri")
    return me.price_moves(found, ticks, horizon)
