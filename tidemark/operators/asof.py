"""As-of joins: each probe meets the nearest row of its key in time, before or after.

One window over a key would put a busy symbol in one task.  Here keys are cut into spans of time instead.  Every span
finds its own neighbours, and a small table of each span's first and last row carries them over to spans without any.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

SPAN_SECONDS = 3600


def nearest_rows(probes: DataFrame, rows: DataFrame, keys: Sequence[str], at: str, time: str,
                 order: Sequence[str], values: Sequence[str], ahead: Column | None = None,
                 name: str = "nearest", span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Add struct ``name``, the ``values`` of one row of ``rows`` with equal ``keys``, to every probe.

    It is the last row with ``time <= at``, or where ``ahead`` holds the first one with ``time >= at``; rows of one
    time stand in the order of the columns ``order``.  The struct is null without such a row, and for probes
    whose key or ``at`` is null.  Rows with a null key or time are never met.  All rows and columns of ``probes`` stay;
    repeated rows on either side change nothing.  One task holds one key's rows of ``span_seconds``.
    """
    keys = list(keys)
    looks_ahead = F.lit(False) if ahead is None else F.coalesce(ahead, F.lit(False))
    met = rows.select(*keys, F.col(time).alias("_at"), F.lit(0).alias("_side"), F.struct(*order).alias("_order"),
                      F.struct(*values).alias("_row")).dropna(subset=[*keys, "_at"])
    # At one time, probes that look ahead stand before the rows and all others behind them.
    asked = probes.select(*keys, F.col(at).alias("_at"), F.when(looks_ahead, -1).otherwise(1).alias("_side"),
                          F.struct(*probes.columns).alias("_probe"))
    span = F.floor(F.unix_seconds("_at") / span_seconds)
    events = met.unionByName(asked, allowMissingColumns=True).withColumn("_span", span)

    within = Window.partitionBy(*keys, "_span")
    rising = within.orderBy("_at", "_side", "_order")
    falling = within.orderBy(F.desc("_at"), F.desc("_side"), F.desc("_order"))
    so_far = (Window.unboundedPreceding, Window.currentRow)
    found = (events.withColumn("_before", F.last("_row", ignorenulls=True).over(rising.rowsBetween(*so_far)))
             .withColumn("_after", F.last("_row", ignorenulls=True).over(falling.rowsBetween(*so_far)))
             .filter(F.col("_probe").isNotNull()))

    place = F.when(F.col("_row").isNotNull(), F.struct("_at", "_order"))
    ends = events.groupBy(*keys, "_span").agg(F.min_by("_row", place).alias("_first"), F.max_by("_row", place).alias("_last"))
    spans, others = Window.partitionBy(*keys), (Window.unboundedPreceding, -1)
    carried = ends.select(
        *keys, "_span",
        F.last("_last", ignorenulls=True).over(spans.orderBy("_span").rowsBetween(*others)).alias("_earlier"),
        F.last("_first", ignorenulls=True).over(spans.orderBy(F.desc("_span")).rowsBetween(*others)).alias("_later"))

    nearest = F.when(F.col("_side") < 0, F.coalesce("_after", "_later")).otherwise(F.coalesce("_before", "_earlier"))
    return found.join(carried, [*keys, "_span"], "left").select("_probe.*", nearest.alias(name))
