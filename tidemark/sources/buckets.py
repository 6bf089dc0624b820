"""Tables in buckets by a hash of their key, so that a merge rewrites only the buckets that it touches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.sources.versioned import VersionedTable

# Buckets of a new table.  A merge reads and writes whole buckets, so size them to a few hundred megabytes.
BUCKETS = 64


class BucketedTable:
    """Rows of one key lie in one bucket; a *manifest* says which write holds each bucket now.

    ``rows/write=<version>/bucket=<number>`` holds the rows, and the manifest is a versioned table beside it.  A merge
    writes new files for the buckets of its own rows and then a new manifest, which is what makes it take effect.
    Readers of an earlier version are not disturbed, and a merge that is run again after a stop gives the same table.
    ``keep`` bounds how many versions made by this object stay, as in :class:`VersionedTable`.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = BUCKETS, keep: int | None = None):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), list(keys)
        self.manifest = VersionedTable(spark, path, keep=keep)
        self.buckets, self.keep = buckets, keep
        self._made: set[str] = set()
        self._held: dict[int, set[str]] = {}

    def folders(self, before: int | None = None) -> dict[int, str]:
        """Where each bucket's rows are, by its number; at most one entry for each bucket."""
        held = self.manifest.current(before)
        rows = [] if held is None else held.collect()
        if rows:
            self.buckets = rows[0]["buckets"]
        return {r["bucket"]: r["folder"] for r in rows if r["folder"] is not None}

    def current(self, before: int | None = None, only: set[int] | None = None) -> DataFrame | None:
        """The latest rows (of version below ``before``, and of buckets ``only``, when given), or None without any."""
        found = [f for b, f in self.folders(before).items() if only is None or b in only]
        return self.spark.read.parquet(*[f"{self.path}/{f}" for f in found]) if found else None

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame], version: int | None = None,
              sort_by: Sequence[Column] = ()) -> int:
        """Replace each bucket that ``rows`` touch by what ``combine`` makes of its stored and its new rows.

        ``combine`` must treat keys independently.  With ``sort_by`` the rows of each bucket are sorted.
        """
        if version is None:
            last = self.manifest.current_version()
            version = 0 if last is None else last + 1
        folders = self.folders(version)
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        rows = rows.persist()
        touched = {r["bucket"] for r in rows.select(bucket.alias("bucket")).distinct().collect()}
        stored = self.current(version, touched)
        merged = combine(rows if stored is None else stored.unionByName(rows)).withColumn("bucket", bucket)
        write = f"rows/write={version:012d}"
        if touched:
            (merged.repartition("bucket").sortWithinPartitions("bucket", *sort_by).write.mode("overwrite")
             .partitionBy("bucket").parquet(f"{self.path}/{write}"))
        written = {b: f"{write}/bucket={b}" for b in touched if self._exists(f"{self.path}/{write}/bucket={b}")}
        rows.unpersist()
        now = {b: f for b, f in folders.items() if b not in touched} | written
        listed = [(b, now.get(b), self.buckets) for b in sorted(now) or [0]]
        self.manifest.commit(self.spark.createDataFrame(listed, "bucket int, folder string, buckets int").coalesce(1), version)
        self._made |= set(written.values())
        self._held[version] = set(now.values())
        if self.keep:
            self._expire()
        return version

    def _exists(self, path: str) -> bool:
        files, place = self._files(path)
        return files.exists(place)

    def _files(self, path: str):
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark._jsc.hadoopConfiguration()), place

    def _expire(self) -> None:
        """Remove buckets that this object wrote and that none of the versions kept holds."""
        while len(self._held) > self.keep:
            del self._held[min(self._held)]
        for folder in [f for f in self._made if not any(f in held for held in self._held.values())]:
            files, place = self._files(f"{self.path}/{folder}")
            files.delete(place, True)
            self._made.discard(folder)
