"""Taking each row of a stream once, with the ids taken so far kept as intervals."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.sources.versioned import VersionedTable

# Ids whose intervals are kept together: no interval crosses a multiple of it, and no task orders more of them.
BLOCK_IDS = 1 << 20


class SeenIds:
    """Whole-number ids taken by earlier micro-batches, as intervals ``lo`` to ``hi`` in a versioned table.

    Neighbours grow together, so the table's size follows the gaps between ids, not their number.  A gap stays open
    for as long as it takes: a row that arrives years late is still new.
    """

    def __init__(self, spark: SparkSession, path: str, block_ids: int = BLOCK_IDS):
        self.table = VersionedTable(spark, path, keep=2)
        self.block_ids = block_ids

    def take(self, batch: DataFrame, key: str, batch_id: int) -> DataFrame:
        """The rows of ``batch`` whose ``key`` no earlier batch had, one for each key; rows without a key are left out.

        Taking a batch again, as after a stop, gives the same rows.
        """
        marks = batch.filter(F.col(key).isNotNull()).select(
            F.col(key).cast("long").alias("lo"), F.col(key).cast("long").alias("hi"), F.lit(True).alias("new")).distinct()
        earlier = self.table.current(before=batch_id)
        if earlier is not None:
            marks = marks.union(earlier.select("lo", "hi", F.lit(False)))
        block = F.floor(F.col("lo") / self.block_ids)
        order = Window.partitionBy(block).orderBy("lo", "new")
        reach = F.max("hi").over(order.rowsBetween(Window.unboundedPreceding, -1))
        marked = marks.withColumn("reach", reach).persist()
        opens = F.when(F.col("reach").isNull() | (F.col("lo") > F.col("reach") + 1), 1).otherwise(0)
        grown = (marked.withColumn("island", F.sum(opens).over(order)).groupBy(block.alias("block"), "island")
                 .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).select("lo", "hi"))
        self.table.commit(grown, version=batch_id)
        fresh = marked.filter(F.col("new") & (F.col("reach").isNull() | (F.col("lo") > F.col("reach")))).select("lo")
        return batch.join(fresh, F.col(key) == F.col("lo"), "left_semi").dropDuplicates([key])


def each_once(spark: SparkSession, key: str, checkpoint: str,
              work: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A micro-batch function that calls ``work`` with the rows whose ``key`` is new to the stream of ``checkpoint``.

    The ids taken are kept beside the stream's own checkpoint, so both continue or start anew together.
    """
    seen = SeenIds(spark, os.path.join(checkpoint, "seen"))

    def run(batch: DataFrame, batch_id: int) -> None:
        fresh = seen.take(batch.persist(), key, batch_id).persist()
        try:
            work(fresh, batch_id)
        finally:
            fresh.unpersist()
            batch.unpersist()

    return run
