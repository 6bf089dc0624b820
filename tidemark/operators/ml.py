"""Price-direction learning on Spark: split, standardize, fit, report, score.

The logistic regression is fitted per symbol with Newton's method, where each
iteration is one distributed aggregation: every task sums gradient and Hessian
terms of its rows per symbol, and the per-symbol 6x6 systems are solved in
parallel.  Models stay in tables, so neither rows per symbol nor the number of
symbols limits it.  Blocks small enough for one task (windowed retraining) use
the same solver in NumPy inside ``applyInPandas``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from tidemark.operators.ordered import number_rows
from tidemark.operators.sizing import written_once

N_FEATURES = 5
KEY = "product_id"
LABEL_NAMES = ("NOT UP", "UP")


# --------------------------------------------------------------------------- labels

def label_distribution(rows: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Count and share of each label per key; shares of a key sum to 1."""
    counts = rows.groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*keys))
    return counts.withColumn("share", F.col("n") / total).select(*keys, "label", "n", "share")


def stratified_split(rows: DataFrame, test_fraction: float = 0.2, seed: int = 42,
                     keys: Sequence[str] = (KEY,), id_col: str = "frame_id",
                     bins_bits: int = 12) -> DataFrame:
    """Mark ``is_test`` so each (key, label) group puts round(test_fraction * c) of
    its c rows in the test part, chosen by a seeded hash of ``id_col``.

    The rank within a group is exact without gathering the group: rows are cut
    into ``2**bins_bits`` hash ranges, numbered within each range, and offset by
    the counts of the lower ranges (:func:`number_rows`).
    """
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    ranked = number_rows(rows.withColumn("_h", h), [*keys, "label"], ["_h", id_col],
                         F.shiftright(F.col("_h"), 64 - bins_bits), name="_rank")
    sizes = rows.groupBy(*keys, "label").agg(
        F.round(F.count(F.lit(1)) * test_fraction).alias("_n_test"))
    return (ranked.join(sizes, [*keys, "label"])
            .withColumn("is_test", F.col("_rank") <= F.col("_n_test"))
            .drop("_h", "_rank", "_n_test"))


def chronological_split(rows: DataFrame, test_fraction: float = 0.2, keys: Sequence[str] = (KEY,),
                        order_col: str = "frame_id", bucket_ids: int = 1 << 22, gap: int = N_FEATURES + 1) -> DataFrame:
    """Mark ``is_test`` on each key's latest ``round(test_fraction * n)`` rows by arrival.

    The ``gap`` rows before them are left out: their label or feature window shares ticks with the first test row's,
    so training on them would leak.
    """
    ranked = number_rows(rows, [*keys], order_col, F.floor(F.col(order_col) / bucket_ids), name="_rank")
    sizes = rows.groupBy(*keys).agg((F.count("*") - F.round(F.count("*") * test_fraction)).alias("_n_train"))
    test = F.col("_rank") > F.col("_n_train")
    return (ranked.join(sizes, [*keys]).withColumn("is_test", test)
            .filter(test | (F.col("_rank") <= F.col("_n_train") - gap)).drop("_rank", "_n_train"))


# --------------------------------------------------------------------------- scaling

def feature_stats(rows: DataFrame, keys: Sequence[str] = (KEY,), fit: Column | None = None,
                  features: str = "features") -> DataFrame:
    """Per key: feature means and population deviations (1 where a deviation is 0)."""
    data = rows if fit is None else rows.filter(fit)
    f = F.col(features)
    aggs = []
    for i in range(N_FEATURES):
        aggs += [F.avg(f[i]).alias(f"_m{i}"), F.stddev_pop(f[i]).alias(f"_s{i}")]
    stats = data.groupBy(*keys).agg(*aggs)
    scale = [F.when(F.col(f"_s{i}") == 0, 1.0).otherwise(F.col(f"_s{i}")) for i in range(N_FEATURES)]
    return stats.select(*keys, F.array(*[F.col(f"_m{i}") for i in range(N_FEATURES)]).alias("feature_means"),
                        F.array(*scale).alias("feature_scales"))


def apply_scaling(rows: DataFrame, stats: DataFrame, keys: Sequence[str] = (KEY,),
                  features: str = "features", out: str = "scaled") -> DataFrame:
    """z = (x - mean) / scale per feature, using each row's key statistics."""
    z = F.zip_with(F.zip_with(features, "feature_means", lambda x, m: x - m), "feature_scales",
                   lambda d, s: d / s)
    return rows.join(stats, list(keys)).withColumn(out, z).drop("feature_means", "feature_scales")


def standardize(rows: DataFrame, fit: Column | None = None, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Z-score the five features per key with statistics of the ``fit`` rows."""
    return apply_scaling(rows, feature_stats(rows, keys, fit), keys)


# --------------------------------------------------------------------------- logistic regression

def _sigmoid(z):
    return 1.0 / (1.0 + np.exp(-z))


def newton_direction(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    """Newton step -H^-1 g, falling back to least squares on a singular H."""
    try:
        return -np.linalg.solve(hess, grad)
    except np.linalg.LinAlgError:
        return -np.linalg.lstsq(hess, grad, rcond=None)[0]


def _objective_terms(x: np.ndarray, y: np.ndarray, w: np.ndarray, b: float, weight: np.ndarray,
                     c: float):
    """Objective, gradient and Hessian of 0.5|w|^2 + C sum weight log(1+exp(-s z))."""
    z = x @ w + b
    s = 2.0 * y - 1.0
    loss = 0.5 * float(w @ w) + c * float(np.sum(weight * np.logaddexp(0.0, -s * z)))
    p = _sigmoid(z)
    r = c * weight * (p - y)
    xb = np.hstack([x, np.ones((len(x), 1))])
    grad = xb.T @ r + np.append(w, 0.0)
    q = c * weight * p * (1 - p)
    hess = (xb * q[:, None]).T @ xb + np.diag([1.0] * x.shape[1] + [0.0])
    return loss, grad, hess


def fit_balanced_logistic_numpy(x: np.ndarray, y: np.ndarray, c: float = 1.0, tol: float = 1e-10,
                                max_iter: int = 100) -> tuple[np.ndarray, float]:
    """Class-balanced L2 logistic regression (intercept unpenalized) by damped Newton."""
    n = len(y)
    n1 = float(y.sum())
    weight = np.where(y == 1, n / (2.0 * n1), n / (2.0 * (n - n1)))
    theta = np.zeros(x.shape[1] + 1)
    loss, grad, hess = _objective_terms(x, y, theta[:-1], theta[-1], weight, c)
    for _ in range(max_iter):
        step = newton_direction(grad, hess)
        t = 1.0
        while True:
            cand = theta + t * step
            closs, cgrad, chess = _objective_terms(x, y, cand[:-1], cand[-1], weight, c)
            if closs <= loss + 1e-12 * abs(loss) or t < 1e-8:
                break
            t /= 2
        theta, loss, grad, hess = cand, closs, cgrad, chess
        if np.max(np.abs(t * step)) < tol:
            break
    return theta[:-1], float(theta[-1])


def _pairs():
    return [(i, j) for i in range(N_FEATURES) for j in range(i, N_FEATURES)]


def fit_logistic(rows: DataFrame, features: str = "scaled", keys: Sequence[str] = (KEY,),
                 c: float = 1.0, tol: float = 1e-8, max_iter: int = 60) -> DataFrame:
    """Fit a class-balanced L2 logistic regression per key, distributed.

    Minimises ``0.5 |w|^2 + C sum_i weight_i log(1 + exp(-s_i (w.x_i + b)))`` with
    weight ``n / (2 n_label)`` and ``s`` = +1 for label 1, -1 for 0.  Keys with
    one label give no row.  Output: keys, coefficients, intercept, n_rows.
    Newton steps converge quadratically, so stopping once a step is below
    ``tol`` leaves an error of order ``tol**2``.  Raises ``ArithmeticError``
    with the keys that have not come so far after ``max_iter`` passes.
    """
    keys = list(keys)
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                     F.sum("label").alias("_n1"))
    counts = counts.filter((F.col("_n1") > 0) & (F.col("_n1") < F.col("_n")))
    weight = F.when(F.col("label") == 1, F.col("_n") / (2.0 * F.col("_n1"))) \
        .otherwise(F.col("_n") / (2.0 * (F.col("_n") - F.col("_n1"))))
    data = written_once(rows.join(counts, keys).select(
        *keys, *[F.col(features)[i].alias(f"x{i}") for i in range(N_FEATURES)],
        F.col("label").cast("double").alias("y"), (c * weight).alias("cw"), "_n"))
    zero = F.array(*[F.lit(0.0)] * (N_FEATURES + 1))
    fits = data.groupBy(*keys).agg(F.max("_n").alias("n_rows")).select(
        *keys, "n_rows", zero.alias("base"), F.lit(None).cast("array<double>").alias("step"), zero.alias("trial"),
        F.lit(1.0).alias("t"), F.lit(float("inf")).alias("loss"), F.lit(False).alias("done"))
    schema, passes = fits.schema, []
    for _ in range(max_iter):
        # Written, so that the planner knows how large the models are and broadcasts them only if they are small.
        fits = written_once(_newton_sums(data.join(fits.filter("not done").select(
            *keys, F.struct("n_rows", "base", "step", "trial", "t", "loss").alias("fit")), keys), keys)
            .mapInPandas(_newton_step(keys, tol), schema))
        passes.append(fits.filter("done"))
        left = fits.filter("not done")
        if left.isEmpty():
            break
    else:
        named = left.select(F.concat_ws(", ", *keys).alias("k")).orderBy("k").limit(20).collect()
        raise ArithmeticError(f"the logistic fit has not converged after {max_iter} passes for: "
                              + "; ".join(r["k"] for r in named))
    return reduce(DataFrame.union, passes).select(
        *keys, F.slice("base", 1, N_FEATURES).alias("coefficients"), F.col("base")[N_FEATURES].alias("intercept"), "n_rows")


def _newton_step(keys: Sequence[str], tol: float):
    """For each key, from the sums at its trial parameters: the next trial, or that the fit is done."""
    def advance(r) -> tuple:
        trial, base, t = np.array(r.trial), np.array(r.base), r.t
        w = trial[:-1]
        loss = 0.5 * float(w @ w) + r.total
        if r.step is not None and loss > r.loss + 1e-12 * abs(r.loss) and t > 1e-8:
            t /= 2  # a shorter step from the same base
            return base, r.step, base + t * np.array(r.step), t, r.loss, False
        grad = np.array([getattr(r, f"g{i}") for i in range(N_FEATURES)] + [r.gb]) + np.append(w, 0.0)
        hess = np.diag([1.0] * N_FEATURES + [0.0])
        for i, j in _pairs():
            hess[i, j] += getattr(r, f"h{i}_{j}")
            hess[j, i] = hess[i, j]
        hess[:-1, -1] = hess[-1, :-1] = [getattr(r, f"hb{i}") for i in range(N_FEATURES)]
        hess[-1, -1] = r.hbb
        done = r.step is not None and float(np.max(np.abs(t * np.array(r.step)))) < tol
        step = newton_direction(grad, hess)
        return trial, step, trial + step, 1.0, loss, done

    def run(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            found = [advance(r) for r in pdf.itertuples()]
            yield pdf[[*keys, "n_rows"]].assign(**{
                name: [x[i] for x in found] for i, name in enumerate(("base", "step", "trial", "t", "loss", "done"))})

    return run


def _newton_sums(data: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: its ``fit``, and weighted loss, gradient and Hessian sums at the fit's trial parameters.

    Written as SQL expressions so the plan is built with a handful of calls.
    """
    z = " + ".join(f"x{i} * fit.trial[{i}]" for i in range(N_FEATURES)) + f" + fit.trial[{N_FEATURES}]"
    d = data.selectExpr("*", f"{z} AS _z").selectExpr(
        "*", "1.0 / (1.0 + exp(-_z)) AS _p",
        # log(1 + exp(-s z)) with s = 2y - 1, computed stably
        "greatest(-(2.0 * y - 1.0) * _z, 0.0) + log1p(exp(-abs(_z))) AS _sp")
    d = d.selectExpr("*", "cw * (_p - y) AS _r", "cw * _p * (1.0 - _p) AS _q")
    aggs = ["first(fit) AS fit", "sum(cw * _sp) AS total", "sum(_r) AS gb", "sum(_q) AS hbb"]
    aggs += [f"sum(_r * x{i}) AS g{i}" for i in range(N_FEATURES)]
    aggs += [f"sum(_q * x{i}) AS hb{i}" for i in range(N_FEATURES)]
    aggs += [f"sum(_q * x{i} * x{j}) AS h{i}_{j}" for i, j in _pairs()]
    return d.groupBy(*keys).agg(*[F.expr(a) for a in aggs]).select("*", "fit.*").drop("fit")


# --------------------------------------------------------------------------- scoring & reports

def logistic_score(rows: DataFrame, features: str = "features") -> DataFrame:
    """Apply joined model columns (feature_means, feature_scales, coefficients,
    intercept): prob_up = sigmoid(coefficients . z + intercept)."""
    z = F.zip_with(F.zip_with(features, "feature_means", lambda x, m: x - m), "feature_scales",
                   lambda d, s: d / s)
    dot = F.aggregate(F.zip_with(z, "coefficients", lambda a, w: a * w), F.lit(0.0),
                      lambda acc, v: acc + v)
    prob = 1.0 / (1.0 + F.exp(-(dot + F.col("intercept"))))
    return (rows.withColumn("prob_up", prob)
            .withColumn("prob_not_up", 1.0 - F.col("prob_up"))
            .withColumn("prediction", F.when(F.col("prob_up") > 0.5, "UP").otherwise("NOT UP")))


def classification_report(pairs: DataFrame, keys: Sequence[str] = (),
                          label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support for NOT UP (0) and UP (1), plus accuracy
    and macro and weighted averages: five rows per key.  Ratios with a zero
    denominator are 0."""
    y, p = F.col(label), F.col(prediction)
    counts = pairs.groupBy(*keys).agg(
        *[F.coalesce(F.sum(((y == a) & (p == b)).cast("long")), F.lit(0)).alias(f"c{a}{b}")
          for a in (0, 1) for b in (0, 1)])

    def ratio(num, den):
        return F.when(den == 0, F.lit(0.0)).otherwise(num / den)

    rows = []
    total = sum(F.col(f"c{a}{b}") for a in (0, 1) for b in (0, 1))
    per = {}
    for k in (0, 1):
        tp = F.col(f"c{k}{k}")
        pred = F.col(f"c0{k}") + F.col(f"c1{k}")
        support = F.col(f"c{k}0") + F.col(f"c{k}1")
        prec, rec = ratio(tp, pred), ratio(tp, support)
        f1 = ratio(2 * prec * rec, prec + rec)
        per[k] = (prec, rec, f1, support)
        rows.append(F.struct(F.lit(LABEL_NAMES[k]).alias("name"), prec.alias("precision"),
                             rec.alias("recall"), f1.alias("f1"), support.cast("long").alias("support")))
    acc = ratio(F.col("c00") + F.col("c11"), total)
    rows.append(F.struct(F.lit("accuracy").alias("name"), acc.alias("precision"), acc.alias("recall"),
                         acc.alias("f1"), total.cast("long").alias("support")))
    rows.append(F.struct(F.lit("macro avg").alias("name"),
                         *[((per[0][i] + per[1][i]) / 2).alias(n)
                           for i, n in enumerate(("precision", "recall", "f1"))],
                         total.cast("long").alias("support")))
    rows.append(F.struct(F.lit("weighted avg").alias("name"),
                         *[ratio(per[0][i] * per[0][3] + per[1][i] * per[1][3], total).alias(n)
                           for i, n in enumerate(("precision", "recall", "f1"))],
                         total.cast("long").alias("support")))
    return counts.select(*keys, F.inline(F.array(*rows)))


def report_text(report: pd.DataFrame) -> str:
    """A fixed-width text rendering of a five-row classification report."""
    lines = [f"{'':>14}{'precision':>10}{'recall':>10}{'f1-score':>10}{'support':>10}"]
    for r in report.itertuples():
        lines.append(f"{r.name:>14}{r.precision:>10.2f}{r.recall:>10.2f}{r.f1:>10.2f}{int(r.support):>10d}")
    return "\n".join(lines)


def report_numpy(y: np.ndarray, pred: np.ndarray) -> pd.DataFrame:
    """The classification report of :func:`classification_report`, in NumPy."""
    out = []
    per = {}
    for k in (0, 1):
        tp = float(np.sum((y == k) & (pred == k)))
        npred, sup = float(np.sum(pred == k)), float(np.sum(y == k))
        prec = tp / npred if npred else 0.0
        rec = tp / sup if sup else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        per[k] = (prec, rec, f1, sup)
        out.append((LABEL_NAMES[k], prec, rec, f1, int(sup)))
    n = len(y)
    acc = float(np.sum(y == pred)) / n if n else 0.0
    out.append(("accuracy", acc, acc, acc, n))
    out.append(("macro avg", *[(per[0][i] + per[1][i]) / 2 for i in range(3)], n))
    out.append(("weighted avg", *[(per[0][i] * per[0][3] + per[1][i] * per[1][3]) / n if n else 0.0
                                  for i in range(3)], n))
    return pd.DataFrame(out, columns=["name", "precision", "recall", "f1", "support"])


# --------------------------------------------------------------------------- windowed retraining

RETRAIN_SCHEMA = T.StructType([
    T.StructField(KEY, T.StringType()), T.StructField("block", T.LongType()),
    T.StructField("train_rows", T.IntegerType()), T.StructField("test_rows", T.IntegerType()),
    T.StructField("accuracy", T.DoubleType()), T.StructField("report", T.StringType()),
    T.StructField("error", T.StringType())])


def train_block(prices: np.ndarray, max_rows: int = 1000, min_rows: int = 10,
                test_fraction: float = 0.2, seed: int = 42) -> dict | None:
    """Train and evaluate a direction model on one block of prices (arrival order).

    Returns None when the block has under ``min_rows`` labelled rows or a single
    label; otherwise train/test sizes, accuracy and the report text.
    """
    d = np.diff(prices)
    n = len(prices)
    if n < N_FEATURES + 2:
        return None
    idx = np.arange(N_FEATURES, n - 1)          # rows: ticks 6..n-1 (0-based 5..n-2)
    x = np.stack([d[i - N_FEATURES:i] for i in idx])
    y = (prices[idx + 1] > prices[idx]).astype(int)
    x, y = x[:max_rows], y[:max_rows]
    if len(y) < min_rows or len(np.unique(y)) < 2:
        return None
    rng = np.random.RandomState(seed)
    test = np.zeros(len(y), dtype=bool)
    for k in (0, 1):
        members = np.flatnonzero(y == k)
        pick = rng.permutation(members)[: int(round(test_fraction * len(members)))]
        test[pick] = True
    xtr, ytr = x[~test], y[~test]
    if len(np.unique(ytr)) < 2:
        raise ValueError("training part holds a single label")
    mean = xtr.mean(axis=0)
    scale = xtr.std(axis=0)
    scale[scale == 0] = 1.0
    w, b = fit_balanced_logistic_numpy((xtr - mean) / scale, ytr)
    pred = (_sigmoid(((x[test] - mean) / scale) @ w + b) > 0.5).astype(int)
    rep = report_numpy(y[test], pred)
    return {"train_rows": int((~test).sum()), "test_rows": int(test.sum()),
            "accuracy": float(rep.loc[rep.name == "accuracy", "precision"].iloc[0]),
            "report": report_text(rep)}


_EMPTY_RETRAIN = pd.DataFrame({
    KEY: pd.Series(dtype="object"), "block": pd.Series(dtype="int64"),
    "train_rows": pd.Series(dtype="int32"), "test_rows": pd.Series(dtype="int32"),
    "accuracy": pd.Series(dtype="float64"), "report": pd.Series(dtype="object"),
    "error": pd.Series(dtype="object")})


def retrain_groups(pdf: pd.DataFrame) -> pd.DataFrame:
    """``applyInPandas`` body: one block's ticks (rn, price) to at most one row."""
    key, block = pdf[KEY].iloc[0], int(pdf["block"].iloc[0])
    prices = pdf.sort_values("rn")["price"].to_numpy(dtype=float)
    try:
        res = train_block(prices)
        if res is None:
            return _EMPTY_RETRAIN.copy()
        row = {KEY: key, "block": block, **res, "error": None}
    except Exception as exc:  # a failing block is reported, not fatal
        row = {KEY: key, "block": block, "train_rows": None, "test_rows": None,
               "accuracy": None, "report": None, "error": f"{type(exc).__name__}: {exc}"}
    return pd.DataFrame([row])


def windowed_retrain(numbered: DataFrame, block_size: int = 1055) -> DataFrame:
    """Train and evaluate a fresh model on every full block of ``block_size`` ticks
    per symbol; blocks train in parallel, one bounded group each."""
    blocks = numbered.withColumn("block", F.floor((F.col("rn") - 1) / block_size).cast("bigint"))
    full = blocks.groupBy(KEY, "block").agg(F.count(F.lit(1)).alias("_n")) \
        .filter(F.col("_n") == block_size).drop("_n")
    return (blocks.join(full, [KEY, "block"]).select(KEY, "block", "rn", "price")
            .groupBy(KEY, "block").applyInPandas(retrain_groups, RETRAIN_SCHEMA))
