"""Price-direction jobs: features, labels, training, evaluation and scoring."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators import features as fe
from tidemark.operators import indicators as ind
from tidemark.operators import ml
from tidemark.operators import ticks as tk
from tidemark.operators.ordered import DEFAULT_CHUNK_ROWS
from tidemark.operators.sizing import written_once
from tidemark.sources.tables import frames


def update_ticks(spark: SparkSession, root: str, ticker_time: bool = False) -> DataFrame:
    """Update ticks numbered per symbol in arrival order (``rn``)."""
    return ind.number_ticks(tk.update_ticks(frames(spark, root), ticker_time=ticker_time))


def delta_features(spark: SparkSession, root: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per symbol and tick, the last five price differences, oldest first."""
    return fe.delta_features(update_ticks(spark, root), chunk_rows).drop("rn")


def next_tick_labels(spark: SparkSession, root: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Training rows labelled 1 when the next price is strictly higher."""
    return fe.next_tick_labels(update_ticks(spark, root), chunk_rows).drop("rn")


def threshold_labels(spark: SparkSession, root: str, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                     horizon: int = 0) -> DataFrame:
    """Perceptron rows: re-sorted last-six differences and a +1/-1 move label
    (the latest move, or with ``horizon=1`` the next one)."""
    return fe.threshold_labels(update_ticks(spark, root, ticker_time=True), chunk_rows=chunk_rows,
                               horizon=horizon).drop("rn")


def chronological_split(spark: SparkSession, root: str, test_fraction: float = 0.2) -> DataFrame:
    """Per symbol and label, the latest 20% of next-tick rows as the test part."""
    return stratified_split(spark, root, test_fraction, chronological=True)


def next_move_labels(spark: SparkSession, root: str) -> DataFrame:
    """Perceptron rows labelled by the next arriving move instead of the latest."""
    return threshold_labels(spark, root, horizon=1)


def training_sample(spark: SparkSession, root: str, symbol: str | None = None,
                    max_ticks: int = 1200, max_rows: int = 1000) -> DataFrame:
    """The first labelled rows made from each symbol's first ``max_ticks`` ticks."""
    t = tk.update_ticks(frames(spark, root))
    if symbol is not None:
        t = t.filter(F.col("product_id") == symbol)
    return fe.training_sample(ind.number_ticks(t), max_ticks, max_rows)


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, count and share of each next-tick label."""
    return ml.label_distribution(next_tick_labels(spark, root))


def stratified_split(spark: SparkSession, root: str, test_fraction: float = 0.2,
                     seed: int = 42, chronological: bool = False) -> DataFrame:
    """Per symbol, an 80/20 train/test split of the next-tick rows keeping label
    shares: seeded pseudo-random by default, or the latest rows with
    ``chronological``."""
    rows = next_tick_labels(spark, root)
    split = (ml.chronological_split(rows, test_fraction) if chronological
             else ml.stratified_split(rows, test_fraction, seed))
    return split.select("frame_id", "product_id", "label", "is_test")


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, z-scored delta features (fitted on all rows)."""
    return ml.standardize(next_tick_labels(spark, root)).select(
        "frame_id", "product_id", "scaled", "label")


def fit_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, a class-balanced L2 logistic regression on standardized features."""
    return ml.fit_logistic(ml.standardize(next_tick_labels(spark, root))) \
        .select("product_id", "coefficients", "intercept", "n_rows")


def _evaluate(rows: DataFrame, seed: int = 42) -> DataFrame:
    """Split, standardize on train, fit on train, score the test part: (keys, label,
    prediction) pairs."""
    split = ml.stratified_split(rows, seed=seed)
    stats = ml.feature_stats(split, fit=~F.col("is_test"))
    scaled = ml.apply_scaling(split, stats)
    model = ml.fit_logistic(scaled.filter(~F.col("is_test")))
    test = scaled.filter(F.col("is_test")).join(model.drop("n_rows"), "product_id")
    dot = F.aggregate(F.zip_with("scaled", "coefficients", lambda a, w: a * w), F.lit(0.0),
                      lambda acc, v: acc + v) + F.col("intercept")
    return test.select("product_id", "label", (dot > 0).cast("int").alias("prediction"))


def classification_report(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Held-out report over all symbols: each symbol's model scores its own test rows."""
    return ml.classification_report(_evaluate(written_once(next_tick_labels(spark, root)), seed))


def train_direction_model(spark: SparkSession, root: str, output_dir: str | None = None,
                          seed: int = 42) -> DataFrame:
    """Evaluate per symbol on a stratified split, then refit scaler and model on all
    rows.  With ``output_dir``, writes ``reports`` (per-symbol evaluation) and
    ``model`` (the model table scoring reads) there."""
    rows = written_once(next_tick_labels(spark, root))
    stats = ml.feature_stats(rows)
    model = ml.fit_logistic(ml.apply_scaling(rows, stats))
    out = model.join(stats, "product_id").select(
        "product_id", "n_rows", "feature_means", "feature_scales", "coefficients", "intercept")
    if output_dir:
        ml.classification_report(_evaluate(rows, seed), keys=["product_id"]) \
            .write.mode("overwrite").parquet(os.path.join(output_dir, "reports"))
        out.withColumn("trained_at", F.current_timestamp()) \
            .write.mode("overwrite").parquet(os.path.join(output_dir, "model"))
    return out


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved model table, failing clearly when it is missing or empty."""
    try:
        models = spark.read.parquet(path)
    except Exception as exc:
        raise FileNotFoundError(f"no direction model table at {path}: train one first") from exc
    if models.limit(1).count() == 0:
        raise ValueError(f"the direction model table at {path} holds no model")
    return models


def choose_models(models: DataFrame) -> tuple[DataFrame, object]:
    """Per symbol, its latest model; plus the latest symbol-less model as a scalar
    struct column used for symbols without their own."""
    cols = ["feature_means", "feature_scales", "coefficients", "intercept"]
    latest = (models.filter(F.col("product_id").isNotNull()).groupBy("product_id")
              .agg(F.max_by(F.struct(*cols), "trained_at").alias("_m")))
    default = (models.filter(F.col("product_id").isNull())
               .agg(F.max_by(F.struct(*cols), "trained_at")).scalar())
    return latest, default


def score_features(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Score delta-feature rows with each symbol's model (or the default one).

    A symbol with neither stops the job with an error that names it; no tick is left out."""
    latest, default = choose_models(models)
    m = F.coalesce(F.col("_m"), default)
    joined = rows.join(latest, "product_id", "left").select(
        *rows.columns, *[m[c].alias(c) for c in
                         ["feature_means", "feature_scales", "coefficients", "intercept"]])
    missing = F.raise_error(F.concat(F.lit("no usable direction model for "), F.col("product_id")))
    return ml.logistic_score(joined.withColumn(
        "coefficients", F.coalesce("coefficients", missing.cast("array<double>"))))


def score_direction(spark: SparkSession, root: str, models_path: str | None = None) -> DataFrame:
    """Score each update tick from a symbol's sixth with the saved direction model."""
    path = models_path or os.path.join(root, "saved_models.parquet")
    models = load_models(spark, path)
    rows = fe.delta_features(update_ticks(spark, root))
    return score_features(rows, models).select(
        "frame_id", "product_id", "price", "prediction", "prob_up", "prob_not_up")


def windowed_retrain(spark: SparkSession, root: str, block_size: int = 1055) -> DataFrame:
    """Per symbol, train and evaluate a fresh model on each full block of ticks."""
    return ml.windowed_retrain(update_ticks(spark, root), block_size)

