import numpy as np
import pytest

from tidemark.operators import ml
from tidemark.streaming.jobs import perceptron_rows


def _rows(spark, n=400, seed=3):
    rng = np.random.RandomState(seed)
    x = rng.normal(size=(n, 5))
    y = (x @ np.array([0.5, -0.2, 0.1, 0.0, 0.3]) + rng.normal(scale=0.8, size=n) > 0).astype(int)
    key = np.where(np.arange(n) % 3 == 0, "A", "B")
    data = [(int(i), str(k), [float(v) for v in xi], int(yi)) for i, (k, xi, yi) in enumerate(zip(key, x, y))]
    return spark.createDataFrame(data, "frame_id bigint, product_id string, features array<double>, label int"), x, y, key


def test_stratified_split_counts_and_disjointness(spark):
    df, _, y, key = _rows(spark)
    out = ml.stratified_split(df, bins_bits=3).collect()
    assert len(out) == len(y) and len({r.frame_id for r in out}) == len(y)
    for k in ("A", "B"):
        for lab in (0, 1):
            c = int(np.sum((key == k) & (y == lab)))
            t = sum(1 for r in out if r.product_id == k and r.label == lab and r.is_test)
            assert abs(t - round(0.2 * c)) <= 1
    again = ml.stratified_split(df, bins_bits=3).collect()
    assert sorted(out) == sorted(again)


def test_standardize_uses_population_deviation(spark):
    df, x, _, key = _rows(spark)
    got = {r.frame_id: r.scaled for r in ml.standardize(df).collect()}
    xa = x[key == "A"]
    z = (xa - xa.mean(axis=0)) / xa.std(axis=0)
    ids = np.flatnonzero(key == "A")
    assert np.allclose(np.array([got[int(i)] for i in ids]), z)


def test_distributed_fit_matches_numpy(spark):
    df, x, y, key = _rows(spark)
    model = {r.product_id: r for r in ml.fit_logistic(df, features="features").collect()}
    for k in ("A", "B"):
        w, b = ml.fit_balanced_logistic_numpy(x[key == k], y[key == k])
        assert np.allclose(model[k].coefficients, w, atol=1e-7)
        assert abs(model[k].intercept - b) < 1e-7


def test_unfinished_fit_names_its_symbols(spark):
    df, *_ = _rows(spark)
    with pytest.raises(ArithmeticError, match="2 passes for: A; B"):
        ml.fit_logistic(df, features="features", max_iter=2)


def test_single_label_symbol_gives_no_model(spark):
    df = spark.createDataFrame([(1, "A", [1.0, 0.0, 0.0, 0.0, 0.0], 1), (2, "A", [0.0, 1.0, 0.0, 0.0, 0.0], 1)],
                               "frame_id bigint, product_id string, features array<double>, label int")
    assert ml.fit_logistic(df, features="features").count() == 0


def test_report_matches_numpy(spark):
    y = np.array([0, 0, 1, 1, 1, 0, 1, 0, 0, 1])
    p = np.array([0, 1, 1, 1, 0, 0, 1, 1, 0, 1])
    df = spark.createDataFrame([(int(a), int(b)) for a, b in zip(y, p)], "label int, prediction int")
    got = {r.name: r for r in ml.classification_report(df).collect()}
    want = ml.report_numpy(y, p).set_index("name")
    for name, r in got.items():
        assert np.allclose([r.precision, r.recall, r.f1, r.support],
                           want.loc[name, ["precision", "recall", "f1", "support"]].to_numpy(dtype=float))


def test_perceptron_first_update():
    ids = list(range(1, 7))
    prices = [10.0, 11.0, 12.0, 13.0, 14.0, 13.0]
    ts = [1000 * i for i in ids]
    rows, w, b = perceptron_rows(ids, prices, ts, 0, np.zeros(5), 0.0)
    assert len(rows) == 1
    fid, pred, actual, price, t = rows[0]
    assert (pred, actual) == (1, -1)
    assert np.allclose(w, -0.01 * np.array([1.0, 1.0, 1.0, 1.0, -1.0])) and abs(b + 0.01) < 1e-12


def test_retrain_block_skips_small_or_single_label():
    assert ml.train_block(np.arange(20, dtype=float)) is None
    rng = np.random.RandomState(0)
    res = ml.train_block(100 + np.cumsum(rng.normal(size=1055)))
    assert res["train_rows"] + res["test_rows"] == 1000
    assert 0 <= res["accuracy"] <= 1 and "weighted avg" in res["report"]


def test_chronological_split_keeps_windows_and_labels_apart(spark):
    df = spark.createDataFrame([(s, i, i % 2) for s in ("A", "B") for i in range(50)],
                               "product_id string, frame_id bigint, label int")
    out = ml.chronological_split(df).collect()
    for s in ("A", "B"):
        assert sorted(r.frame_id for r in out if r.product_id == s and r.is_test) == list(range(40, 50))
        # The first test row's features reach back to tick 35, and a row's label is the tick after it.
        assert sorted(r.frame_id for r in out if r.product_id == s and not r.is_test) == list(range(34))


def test_scoring_names_a_symbol_without_a_model(spark):
    from tidemark.plans.learning import score_features
    rows = spark.createDataFrame([(1, "NEW-USD", [1.0] * 5)], "frame_id bigint, product_id string, features array<double>")
    models = spark.createDataFrame([("OLD-USD", 1, [0.0] * 5, [1.0] * 5, [1.0] * 5, 0.0)],
                                   "product_id string, trained_at int, feature_means array<double>, "
                                   "feature_scales array<double>, coefficients array<double>, intercept double")
    with pytest.raises(Exception, match="no usable direction model for NEW-USD"):
        score_features(rows, models).collect()


def test_score_direction_matches_numpy(spark, sf001):
    import os
    import pandas as pd
    from tidemark.plans import learning
    scored = learning.score_direction(spark, sf001).toPandas().set_index("frame_id")
    feats = learning.delta_features(spark, sf001).toPandas()
    models = pd.read_parquet(os.path.join(sf001, "saved_models.parquet"))
    latest = models.sort_values("trained_at").groupby("product_id", dropna=False).tail(1)
    by_symbol = {r.product_id: r for r in latest.itertuples() if r.product_id is not None}
    default = [r for r in latest.itertuples() if r.product_id is None][0]
    assert len(scored) == len(feats)
    for r in feats.itertuples():
        m = by_symbol.get(r.product_id, default)
        z = (np.array(r.features) - np.array(m.feature_means)) / np.array(m.feature_scales)
        p = 1.0 / (1.0 + np.exp(-(z @ np.array(m.coefficients) + m.intercept)))
        got = scored.loc[r.frame_id]
        assert abs(got.prob_up - p) < 1e-12
        assert got.prediction == ("UP" if p > 0.5 else "NOT UP")


def test_train_direction_model_matches_numpy(spark, sf001):
    from tidemark.plans import learning
    model = {r.product_id: r for r in learning.train_direction_model(spark, sf001).collect()}
    rows = learning.next_tick_labels(spark, sf001).toPandas()
    fitted = 0
    for pid, g in rows.groupby("product_id"):
        y = g.label.to_numpy()
        if len(np.unique(y)) < 2:
            assert pid not in model
            continue
        x = np.stack(g.features.to_numpy())
        mean, scale = x.mean(axis=0), x.std(axis=0)
        scale[scale == 0] = 1.0
        w, b = ml.fit_balanced_logistic_numpy((x - mean) / scale, y)
        m = model[pid]
        assert m.n_rows == len(y)
        assert np.allclose(m.feature_means, mean, rtol=1e-9, atol=1e-12)
        assert np.allclose(m.feature_scales, scale, rtol=1e-9)
        assert np.allclose(m.coefficients, w, atol=1e-7) and abs(m.intercept - b) < 1e-7
        fitted += 1
    assert fitted == len(model) > 0


def test_fit_takes_many_symbols_and_names_unfinished_ones(spark):
    """Made-up rows: 300 symbols with few rows each, one of them with a single label, against NumPy."""
    rng = np.random.default_rng(5)
    rows = [(f"S{s}", rng.normal(size=5).tolist(), int(i % 3 == 0 and s != 7)) for s in range(300) for i in range(12)]
    df = spark.createDataFrame(rows, "product_id string, scaled array<double>, label int")
    got = {r.product_id: r for r in ml.fit_logistic(df).collect()}
    assert len(got) == 299 and "S7" not in got
    for s in ("S0", "S150", "S299"):
        own = [r for r in rows if r[0] == s]
        w, b = ml.fit_balanced_logistic_numpy(np.array([r[1] for r in own]), np.array([r[2] for r in own]))
        assert np.allclose(got[s].coefficients, w, atol=1e-7) and abs(got[s].intercept - b) < 1e-7 and got[s].n_rows == 12
    with pytest.raises(ArithmeticError, match="S0"):
        ml.fit_logistic(df.filter("product_id in ('S0', 'S1')"), max_iter=2)
    assert ml.fit_logistic(df.filter("label = 5")).count() == 0
