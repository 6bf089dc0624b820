"""Tables kept as numbered versions, so merges never rewrite files being read.

Each commit writes a complete new version ``v=<number>`` beside the old ones;
readers take the highest version whose write finished (Spark's ``_SUCCESS``
marker).  Writing the same version again (a retried micro-batch) replaces only
that version, so retries are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

_PREFIX = "v="


class VersionedTable:
    """``keep`` bounds how many versions made by this object stay on disk: after
    each commit, older versions it wrote itself are removed (versions written by
    other runs are never touched)."""

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keep = keep
        self._made: list[int] = []

    def _fs(self):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), jvm

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX):
                done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(done):
                    out.append(int(name[len(_PREFIX):]))
        return sorted(out)

    def version_path(self, version: int) -> str:
        return f"{self.path}/{_PREFIX}{version:012d}"

    def current_version(self, before: int | None = None) -> int | None:
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def current(self, before: int | None = None) -> DataFrame | None:
        """The latest committed version (below ``before`` when given), or None."""
        v = self.current_version(before)
        return None if v is None else self.spark.read.parquet(self.version_path(v))

    def commit(self, df: DataFrame, version: int | None = None,
               sort_by: Sequence[Column] = ()) -> int:
        """Write ``df`` as ``version`` (default: one past the latest) and return it.
        With ``sort_by`` rows are sorted within each written file."""
        if version is None:
            cur = self.current_version()
            version = 0 if cur is None else cur + 1
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        out.write.mode("overwrite").parquet(self.version_path(version))
        if version not in self._made:
            self._made.append(version)
        if self.keep:
            self._expire()
        return version

    def _expire(self) -> None:
        """Remove versions this object wrote, beyond the newest ``keep``."""
        fs, jvm = self._fs()
        while len(self._made) > self.keep:
            old = self._made.pop(0)
            fs.delete(jvm.org.apache.hadoop.fs.Path(self.version_path(old)), True)
