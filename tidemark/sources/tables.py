"""Landed tables, read with only the columns a job needs (pruned at the scan)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import apply_required_conf, table_path

# Columns each landed table provides.
TABLE_COLUMNS = {
    "ticker_frames": ("frame_id", "received_at", "source", "frame"),
    "ticker_archive": ("type", "product_id", "price", "volume_24_h", "low_24_h", "high_24_h",
                       "low_52_w", "high_52_w", "price_percent_chg_24_h", "best_bid", "best_ask",
                       "best_bid_quantity", "best_ask_quantity", "last_size", "volume_3d",
                       "open_24h", "parent_timestamp", "parent_sequence_num"),
    "landed_posts": ("fetch_id", "server", "fetched_at", "status"),
    "repo_commits": ("seq", "repo", "time", "ops", "blocks"),
    "github_events": ("landing_id", "received_at", "payload"),
    "poll_cursors": ("server", "last_id", "updated_at"),
    "saved_models": ("model_id", "product_id", "trained_at", "n_rows", "feature_means",
                     "feature_scales", "coefficients", "intercept"),
}


def read_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None, spread: bool = True) -> DataFrame:
    """Read table ``name`` from folder ``root``, projecting ``columns`` at the scan.

    With ``spread``, a scan that yields fewer splits than the cluster has cores
    (a small table in one large row group) is spread round-robin, so the
    parsing that follows uses every core.  Large tables already scan in many
    splits and are left alone.
    """
    apply_required_conf(spark)
    df = spark.read.parquet(table_path(root, name))
    df = df.select(*columns) if columns else df
    return spread_small_scan(df) if spread else df


def spread_small_scan(df: DataFrame) -> DataFrame:
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # no local SparkContext: leave the scan as planned
        return df
    return df.repartition(cores) if splits < cores else df


def frames(spark: SparkSession, root: str, with_source: bool = False) -> DataFrame:
    cols = ["frame_id", "received_at", "frame"] + (["source"] if with_source else [])
    return read_table(spark, root, "ticker_frames", cols)
