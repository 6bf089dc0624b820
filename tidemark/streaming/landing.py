"""Landing folders: append-only Parquet files read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FRAMES_SCHEMA = "frame_id BIGINT, received_at TIMESTAMP, source STRING, frame STRING"
POSTS_SCHEMA = "fetch_id BIGINT, server STRING, fetched_at TIMESTAMP, status STRING"
COMMITS_SCHEMA = ("seq BIGINT, repo STRING, time TIMESTAMP, "
                  "ops ARRAY<STRUCT<action: STRING, path: STRING, cid: STRING>>, "
                  "blocks MAP<STRING, STRUCT<record_type: STRING, text: STRING, langs: ARRAY<STRING>>>")


def append_landing(df: DataFrame, landing_dir: str, files: int = 1) -> None:
    """Append rows to a landing folder as one commit of ``files`` files."""
    df.repartition(files).write.mode("append").parquet(landing_dir)


def landing_stream(spark: SparkSession, landing_dir: str, schema: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landing folder; ``max_files_per_trigger`` bounds each micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)
