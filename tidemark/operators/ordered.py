"""Exact per-key row numbers and bounded-frame windows that scale past hot keys.

A window ``partitionBy(key).orderBy(t)`` sends every row of a key to one task.
With a handful of symbols, and one of them carrying a third of all rows, that is
one task for a third of the data.  These helpers keep every task bounded:

* :func:`number_rows` numbers rows 1..n within each key by cutting the key into
  ordered buckets (ranges of a monotone bucket expression).  Each bucket is
  numbered on its own; a small table of per-bucket counts gives each bucket its
  offset.  The result equals ``row_number()`` over the whole key.
* :func:`with_halo` cuts the numbered rows into chunks of ``chunk_rows`` and
  copies the last ``before`` rows of each chunk into the next one (and the first
  ``after`` rows into the previous one).  A window over ``(key, chunk)`` then sees
  every row it needs for frames reaching ``before`` rows back and ``after`` rows
  ahead; :func:`own_rows` drops the copies afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

CHUNK = "_chunk"
OWN = "_own"

DEFAULT_CHUNK_ROWS = 1 << 20


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def number_rows(df: DataFrame, keys: str | Sequence[str], order: str | Sequence[str],
                bucket: Column, name: str = "rn", dedupe: bool = False,
                base: Column | None = None,
                coarse: Callable[[Column], Column] | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within ``keys`` by ``order``.

    ``order`` must identify a row within its key (ties are numbered arbitrarily).
    ``bucket`` must never decrease along ``order`` within a key, for example
    ``floor(frame_id / 2**22)``; each (key, bucket) group is one task, so choose
    it to keep groups bounded.  With ``dedupe``, rows equal in (keys, order) are
    copies: one is kept and numbered (``order`` must then be column names).
    ``base`` (a column) is added to every number, to continue a numbering from
    an earlier run.

    ``coarse`` maps the bucket column to a coarser, still monotone bucket (for
    example the first field of a struct bucket).  Bucket offsets are then summed
    in two levels, over coarse buckets and within each one, so no task sums the
    whole bucket table even when a key (a global ranking) has very many buckets.
    """
    keys, order = _cols(keys), _cols(order)
    b = "_bucket"
    data = df.withColumn(b, bucket)
    w = Window.partitionBy(*keys, b).orderBy(*order)
    if dedupe:
        # Copies share a dense rank; the second window reuses the first one's
        # partitioning and sort, so it adds no shuffle.
        data = (data.withColumn("_local", F.dense_rank().over(w))
                .withColumn("_copy", F.row_number().over(
                    Window.partitionBy(*keys, b, *order).orderBy(*order)))
                .filter(F.col("_copy") == 1).drop("_copy"))
    else:
        data = data.withColumn("_local", F.row_number().over(w))
    counts = data.groupBy(*keys, b).agg(F.max("_local").alias("_n"))
    before = Window.unboundedPreceding
    if coarse is None:
        offsets = counts.withColumn(
            "_offset",
            F.coalesce(F.sum("_n").over(Window.partitionBy(*keys).orderBy(b).rowsBetween(before, -1)),
                       F.lit(0))).drop("_n")
    else:
        c = "_coarse"
        counts = counts.withColumn(c, coarse(F.col(b)))
        tops = counts.groupBy(*keys, c).agg(F.sum("_n").alias("_cn"))
        tops = tops.withColumn("_coff", F.coalesce(F.sum("_cn").over(
            Window.partitionBy(*keys).orderBy(c).rowsBetween(before, -1)), F.lit(0))).drop("_cn")
        inner = counts.withColumn("_ioff", F.coalesce(F.sum("_n").over(
            Window.partitionBy(*keys, c).orderBy(b).rowsBetween(before, -1)), F.lit(0)))
        offsets = inner.join(tops, [*keys, c]).select(
            *keys, b, (F.col("_coff") + F.col("_ioff")).alias("_offset"))
    out = data.join(offsets, on=[*keys, b], how="inner")
    number = F.col("_offset") + F.col("_local")
    if base is not None:
        number = number + base
    return out.withColumn(name, number.cast("bigint")).drop("_local", "_offset", b)


def with_halo(df: DataFrame, rn: str = "rn", before: int = 0, after: int = 0,
              chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Assign ``_chunk`` and copy boundary rows into neighbouring chunks.

    Adds ``_own`` (true on the original row).  ``before`` and ``after`` must be
    smaller than ``chunk_rows``.
    """
    if before >= chunk_rows or after >= chunk_rows:
        raise ValueError("halo must be smaller than the chunk")
    pos = F.col(rn) - 1
    home = F.floor(pos / chunk_rows).cast("bigint")
    within = pos - home * chunk_rows
    targets = F.array(home)
    if before:
        targets = F.when(within >= chunk_rows - before,
                         F.array_append(targets, home + 1)).otherwise(targets)
    if after:
        targets = F.when((within < after) & (home > 0),
                         F.array_append(targets, home - 1)).otherwise(targets)
    return (df.withColumn("_home", home)
            .withColumn(CHUNK, F.explode(targets))
            .withColumn(OWN, F.col(CHUNK) == F.col("_home"))
            .drop("_home"))


def chunk_window(keys: str | Sequence[str], rn: str = "rn") -> Window:
    """The window over one chunk of a key, in row-number order."""
    return Window.partitionBy(*_cols(keys), CHUNK).orderBy(rn)


def own_rows(df: DataFrame) -> DataFrame:
    """Drop the halo copies added by :func:`with_halo`."""
    return df.filter(F.col(OWN)).drop(OWN, CHUNK)
