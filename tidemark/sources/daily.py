"""The flat ticker archive compacted: one folder per day, rows in time order, none of them twice."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.functions.time import iso_timestamp
from tidemark.operators.frames import ARCHIVE_COLUMNS
from tidemark.sources.versioned import VersionedTable


class DailyArchive:
    """An archive whose *manifest*, a versioned table, names the folder that holds each day now.

    :meth:`compact` writes new folders for the days that new rows belong to and then a new manifest, which is what
    makes it take effect.  So a stop at any point leaves one complete archive, the old one or the new one.  Folders of
    earlier versions stay, for their readers and for going back; remove them when neither is needed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.manifest = VersionedTable(spark, f"{self.path}/manifest")

    def folders(self) -> dict[date | None, str]:
        """Each day's folder below ``path``; key None holds the rows without a readable time."""
        held = self.manifest.current()
        return {} if held is None else {r["day"]: r["folder"] for r in held.collect()}

    def current(self, only: set[date | None] | None = None) -> DataFrame | None:
        """The archive's 18 columns and ``day``, of the days ``only`` when given; None without any."""
        found = [f"{self.path}/{f}" for day, f in self.folders().items() if only is None or day in only]
        if not found:
            return None
        rows = self.spark.read.option("basePath", f"{self.path}/rows").parquet(*found)
        return rows.select(*ARCHIVE_COLUMNS, F.col("day").cast("date").alias("day"))

    def compact(self, rows: DataFrame) -> None:
        """Take in ``rows`` (the 18 archive columns) and keep each distinct row once.

        Rows are equal when all columns are; null equals null and NaN equals NaN.  ``day`` is the UTC date of
        ``parent_timestamp``, null where that is no ISO-8601 time.  Equal rows share a day, so other days stay as they are.
        """
        time = iso_timestamp(F.col("parent_timestamp"))
        touched = {r["day"] for r in rows.select(time.cast("date").alias("day")).distinct().collect()}
        stored = self.current(touched)
        rows = rows.select(*ARCHIVE_COLUMNS)
        merged = rows if stored is None else rows.unionByName(stored.select(*ARCHIVE_COLUMNS))
        # The hash orders rows of one time, so that any number of them can be cut into several files.
        placed = merged.distinct().select("*", time.cast("date").alias("day"), time.alias("_time"),
                                          F.xxhash64(*ARCHIVE_COLUMNS).alias("_tie"))
        order = ["day", "_time", "_tie"]
        write = f"rows/write={uuid.uuid4().hex}"
        (placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("_time", "_tie")
         .write.partitionBy("day").parquet(f"{self.path}/{write}"))
        now = self.folders() | {
            day: f"{write}/day={'__HIVE_DEFAULT_PARTITION__' if day is None else day.isoformat()}" for day in touched}
        self.manifest.commit(self.spark.createDataFrame(list(now.items()), "day date, folder string").coalesce(1))
