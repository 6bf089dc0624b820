"""Time conversions used across feeds."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# ISO-8601 date-time: a date, a time to at least minutes, optional seconds and
# fraction, and an optional zone (Z or an offset).  Anything else is unreadable.
ISO_DATETIME = ("^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"
                "(:[0-9]{2}([.,][0-9]+)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?$")

_NO_SECONDS = "([T ][0-9]{2}:[0-9]{2})(Z|[+-].*)?$"


def iso_timestamp(text: Column) -> Column:
    """ISO-8601 text to a UTC TIMESTAMP cut to microseconds; null when unreadable.

    Text without a zone is read as UTC (the session zone).  What Spark's cast does not read as it is gets its seconds,
    a point before the fraction and a capital ``Z`` first.
    """
    full = F.regexp_replace(F.translate(text, ",z", ".Z"), _NO_SECONDS, "$1:00$2")
    return F.when(text.rlike(ISO_DATETIME), F.coalesce(text.try_cast("timestamp"), full.try_cast("timestamp")))


def epoch_millis(ts: Column) -> Column:
    """Whole milliseconds since the epoch, rounded down."""
    return F.unix_millis(ts)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, rounded down."""
    return F.unix_seconds(ts)


def sql_iso_timestamp(text: str) -> str:
    """:func:`iso_timestamp` as SQL text."""
    pattern = ISO_DATETIME.replace("\\", "\\\\").replace("'", "\\'")
    full = f"regexp_replace(translate({text}, ',z', '.Z'), '{_NO_SECONDS}', '$1:00$2')"
    return (f"(CASE WHEN {text} RLIKE '{pattern}' THEN coalesce(try_cast({text} AS TIMESTAMP), "
            f"try_cast({full} AS TIMESTAMP)) END)")
