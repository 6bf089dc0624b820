"""Cutting the lineage of jobs that read their rows several times."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tidemark.session import checkpoint_root


def written_once(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared folder and read back, so the planner knows its size.

    Later jobs start from the written rows, also after the loss of an executor.
    """
    path = f"{checkpoint_root(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
