"""Flat ticker archives: Parquet, JSON lines and relational tables, and replay
of archived rows back to the ticker topic as flat JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from tidemark.operators.frames import ARCHIVE_COLUMNS

_DOUBLE_TYPES = (T.DoubleType, T.FloatType)


def _nan_to_null(df: DataFrame):
    return [F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, _DOUBLE_TYPES) else F.col(f.name)
            for f in df.schema.fields]


def flat_messages(archive: DataFrame) -> DataFrame:
    """Each archived row as a flat JSON object with the 18 columns; NaN and null
    are written as JSON null."""
    clean = archive.select(*_nan_to_null(archive.select(*ARCHIVE_COLUMNS)))
    return clean.select("product_id", F.to_json(F.struct(*ARCHIVE_COLUMNS),
                                                {"ignoreNullFields": "false"}).alias("value"))


# JSON whitespace a line may carry around its content.
_EDGE_SPACE = "^[ \\t\\r\\n\\f\\v]+|[ \\t\\r\\n\\f\\v]+$"


def jsonl_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank lines of a JSON-lines archive, stripped but not parsed."""
    lines = spark.read.text(folder)
    stripped = F.regexp_replace(F.col("value"), _EDGE_SPACE, "")
    return lines.select(stripped.alias("value")).filter(F.col("value") != "")


def preview(archive: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` rows by (parent_timestamp, product_id, parent_sequence_num
    nulls first, price) as JSON lines, with the archive's total row count."""
    order = [F.col("parent_timestamp"), F.col("product_id"),
             F.col("parent_sequence_num").asc_nulls_first(), F.col("price")]
    top = archive.orderBy(*order).limit(n)
    total = archive.agg(F.count(F.lit(1))).scalar()
    msgs = top.select(*order[:2], "parent_sequence_num", "price",
                      F.to_json(F.struct(*_nan_to_null(top.select(*ARCHIVE_COLUMNS))),
                                {"ignoreNullFields": "false"}).alias("value"))
    return msgs.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                       "value", total.alias("total"))


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 100,
               mode: str = "append", properties: dict | None = None) -> None:
    """Insert rows into a relational table in batches of ``batch_size``."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table) \
        .option("batchsize", str(batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, id_col: str = "id",
                     partitions: int = 8, fetch_size: int = 1000,
                     properties: dict | None = None) -> DataFrame:
    """Read a relational table split into ``partitions`` ranges of ``id_col``, one
    task per range; the bounds come from the table itself."""
    bounds = (spark.read.format("jdbc").option("url", url)
              .option("query", f"SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {table}")
              .load().first())
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    if bounds and bounds[0] is not None:
        reader = (reader.option("partitionColumn", id_col).option("lowerBound", str(bounds[0]))
                  .option("upperBound", str(bounds[1] + 1)).option("numPartitions", str(partitions)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def table_messages(rows: DataFrame, id_col: str = "id") -> DataFrame:
    """Rows of the relational archive as flat JSON messages without their id."""
    return flat_messages(rows.drop(id_col)).select("value")
