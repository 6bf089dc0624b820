"""Reading tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import apply_required_conf, checkpoint_root, table_path


def read(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Columns of table ``name`` in folder ``root``."""
    apply_required_conf(spark)
    return spark.read.parquet(table_path(root, name)).select(*columns)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path in the session's shared folder; no two calls return the same one."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later jobs start from the written rows, also after the loss of an executor.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which the cluster sizes to its data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
