"""Token totals kept up to date from changes, without counting the corpus again.

Totals by source, language and tokenizer version are sums, so a change adds a signed amount to one of them: an insert
adds a document and its tokens, a delete takes them away, a revised count adds the difference.  Each batch of changes
is summed and committed under its own id.  Committing an id again changes nothing, so a retried batch counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.token_files import read_file, tokenizer_of
from tidemark.llm.words import blocks
from tidemark.sources.versioned import VersionedTable

KEYS = ("source", "lang", "tokenizer")


def count_tokens(docs: DataFrame, tokenizer_path: str, version: str) -> DataFrame:
    """``doc_id, source, lang, tokenizer, n_tokens`` of every document (null or blank text: 0 tokens)."""
    content = docs.sparkSession.sparkContext.broadcast(read_file(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tokenizer_of(content.value)
        for batch in blocks(batches):
            counts = [len(x) // coder.width for x in coder.encode(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "source", "lang")), pa.array(counts, pa.int64())],
                                             ["doc_id", "source", "lang", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"),
                        F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, source string, lang string, n_tokens long")
            .select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "n_tokens"))


def signed_changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """The changes that lead from one table of counts to the next: ``source, lang, tokenizer, documents, tokens``.

    Both have the columns of :func:`count_tokens`, ``doc_id`` and ``tokenizer`` identifying a row.  A row that only
    the older table has is a delete, one that only the newer has an insert.  A document that changes its source or
    language leaves one total and enters another.  Equal rows change nothing.
    """
    add = after.select("doc_id", *KEYS, F.lit(1).alias("documents"), F.col("n_tokens").alias("tokens"))
    if before is not None:
        add = add.union(before.select("doc_id", *KEYS, F.lit(-1), -F.col("n_tokens")))
    per_document = add.groupBy("doc_id", *KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return per_document.filter("documents != 0 or tokens != 0").drop("doc_id")


class TokenTotals:
    """Totals stored in folder ``path``, one committed batch beside the other."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = VersionedTable(spark, path)

    def commit(self, batch: int, changes: DataFrame) -> bool:
        """Add a batch of signed changes; false, and no effect, if batch ``batch`` is already committed.

        A batch that was cut off while being written is not committed, and is written anew.
        """
        if batch in self.table.versions():
            return False
        changes.groupBy(*KEYS).agg(F.sum("documents").cast("long").alias("documents"), F.sum("tokens").cast("long").alias(
            "tokens")).write.mode("overwrite").parquet(self.table.version_path(batch))
        return True

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, documents, tokens``; null keys are totals of their own, empty ones are left out."""
        paths = [self.table.version_path(v) for v in self.table.versions()]
        schema = "source string, lang string, tokenizer string, documents long, tokens long"
        rows = self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        return rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter(
            "documents != 0 or tokens != 0")
