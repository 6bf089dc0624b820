"""Model inputs from ticks: price-difference features and direction labels.

All windows run over row-number chunks (see :mod:`tidemark.operators.ordered`),
so each symbol is spread across tasks whatever its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.operators.ordered import DEFAULT_CHUNK_ROWS, chunk_window, own_rows, with_halo

KEY = "product_id"
ORDER = "frame_id"
N_FEATURES = 5

# Relative move above which a perceptron row is labelled +1.
MOVE_THRESHOLD = 0.0005


def _deltas(w, n: int = N_FEATURES):
    """[p(k-n+1) - p(k-n), ..., p(k) - p(k-1)], oldest first, over window ``w``."""
    prices = [F.lag("price", i).over(w) if i else F.col("price") for i in range(n, -1, -1)]
    return F.array(*[prices[i + 1] - prices[i] for i in range(n)])


def delta_features(numbered: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The last five price differences per tick, from each symbol's sixth tick.

    Input: numbered ticks (``rn``).  Output: frame_id, product_id, price, rn,
    features.
    """
    halo = with_halo(numbered, before=N_FEATURES, chunk_rows=chunk_rows)
    out = halo.withColumn("features", _deltas(chunk_window(KEY)))
    return (own_rows(out).filter(F.col("rn") > N_FEATURES)
            .select(ORDER, KEY, "price", "rn", "features"))


def next_tick_labels(numbered: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Training rows: delta features labelled 1 when the next price is strictly higher.

    N ticks of a symbol give N - 6 rows: the first five lack features and the
    last has no next price.  Output: frame_id, product_id, rn, features, label.
    """
    halo = with_halo(numbered, before=N_FEATURES, after=1, chunk_rows=chunk_rows)
    w = chunk_window(KEY)
    out = (halo.withColumn("features", _deltas(w))
           .withColumn("_next", F.lead("price", 1).over(w)))
    out = own_rows(out).filter((F.col("rn") > N_FEATURES) & F.col("_next").isNotNull())
    return out.select(ORDER, KEY, "rn", "features",
                      (F.col("_next") > F.col("price")).cast("int").alias("label"))


def threshold_labels(numbered: DataFrame, threshold: float = MOVE_THRESHOLD,
                     chunk_rows: int = DEFAULT_CHUNK_ROWS, horizon: int = 0) -> DataFrame:
    """Perceptron rows: the arriving tick and the five before it, re-sorted by
    (ts_ms, frame_id), give five differences and a label of +1 when the last
    relative move exceeds ``threshold`` (0 when the base price is 0), else -1.

    By default (``horizon=0``) the label repeats the sign of the last feature,
    as in the feed's original job, so it leaks into the features.  With
    ``horizon=1`` it is the move from the last sorted price to the next arriving
    tick's price, and a symbol's last tick gives no row.  Input: numbered ticks
    with ``ts_ms``.  Output: frame_id, product_id, features, label, price, ts_ms
    (of the last sorted tick), rn.
    """
    halo = with_halo(numbered, before=N_FEATURES, after=horizon, chunk_rows=chunk_rows)
    w = chunk_window(KEY).rowsBetween(-N_FEATURES, 0)
    out = halo.withColumn("_win", F.array_sort(F.collect_list(
        F.struct("ts_ms", ORDER, "price")).over(w)))
    if horizon:
        out = out.withColumn("_next", F.lead("price", horizon).over(chunk_window(KEY)))
    out = own_rows(out).filter(F.col("rn") > N_FEATURES)
    p = [F.col("_win")[i]["price"] for i in range(N_FEATURES + 1)]
    if horizon:
        out = out.filter(F.col("_next").isNotNull())
        ratio = F.when(p[5] == 0, F.lit(0.0)).otherwise((F.col("_next") - p[5]) / p[5])
    else:
        ratio = F.when(p[4] == 0, F.lit(0.0)).otherwise((p[5] - p[4]) / p[4])
    return out.select(
        ORDER, KEY, F.array(*[p[i + 1] - p[i] for i in range(N_FEATURES)]).alias("features"),
        F.when(ratio > threshold, 1).otherwise(-1).alias("label"),
        p[5].alias("price"), F.col("_win")[N_FEATURES]["ts_ms"].alias("ts_ms"), "rn")


def training_sample(numbered: DataFrame, max_ticks: int = 1200, max_rows: int = 1000,
                    chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The first ``max_ticks`` ticks of each symbol, then the first ``max_rows``
    labelled rows made from only those ticks.  Adds ``position`` 1..max_rows."""
    head = numbered.filter(F.col("rn") <= max_ticks)
    rows = next_tick_labels(head, chunk_rows=chunk_rows)
    return (rows.withColumn("position", (F.col("rn") - N_FEATURES).cast("int"))
            .filter(F.col("position") <= max_rows)
            .select(ORDER, KEY, "features", "label", "position"))
