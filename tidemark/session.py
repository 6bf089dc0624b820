"""Spark session settings the library relies on."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: dict[str, str] = {}
_LOCAL_ROOTS: dict[str, str] = {}

# Settings every job expects: UTC times, adaptive execution (runtime join
# selection, partition coalescing and skew splitting), and JSON duplicate keys
# resolved as "last one wins", like the feeds' own decoders.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Rows with long texts go to Python in small batches, so workers and executors need little memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def build_session(master: str | None = None, app_name: str = "tidemark",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's required settings.

    On a cluster, pass ``master=None`` and let spark-submit decide; size
    ``shuffle_partitions`` to the data (roughly input bytes / 128 MB).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(REQUIRED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Set the runtime-settable options on an existing session and make the
    package importable by the Python workers that run pandas functions."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    ship_package(spark)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application (``addPyFile``).

    Installing the package on the cluster makes this unnecessary; it is kept so
    that a plain session can run the pandas-backed operators.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a local SparkContext ship code themselves
        return
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="tidemark-pkg-"), "tidemark.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(out)
    _SHIPPED[app] = out


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Streaming checkpoints, state tables and lineage cuts live below it, so they
    survive the loss of any executor.  Where the session names none, a session that
    runs in one process gets a new temporary folder; on a cluster this raises.
    """
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.conf.get("spark.master", "").split("[")[0] == "local":
        root = _LOCAL_ROOTS.setdefault("root", "") or tempfile.mkdtemp(prefix="tidemark-shared-")
        _LOCAL_ROOTS["root"] = root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared checkpoint folder "
            "(spark.sparkContext.setCheckpointDir) before running stateful jobs")
    return root.rstrip("/")


def table_path(root: str, name: str) -> str:
    """Location of a landed table ``name`` under the folder ``root``."""
    return os.path.join(root, f"{name}.parquet")
