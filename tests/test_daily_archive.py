"""Compacting the archive: every distinct row once, in time order, and complete at any moment."""
import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same, duck
from tidemark.operators.frames import ARCHIVE_COLUMNS
from tidemark.plans import market_sql, storage
from tidemark.sources.daily import DailyArchive
from tidemark.sources.versioned import VersionedTable


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql_also_when_compacted_again(spark, data_root, workdir, folder):
    root = f"{data_root}/{folder}"
    for _ in range(2):
        assert_same(storage.compact_archive(spark, root, workdir), duck(root), market_sql.COMPACT_ARCHIVE_SQL)


def archive_rows(spark, rows):
    """Rows of (parent_timestamp, price, product_id); all other columns are null."""
    df = spark.createDataFrame(rows, "parent_timestamp string, price double, product_id string")
    kinds = {"parent_sequence_num": "long", "type": "string", "low_52_w": "string", "high_52_w": "string"}
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(kinds.get(c, "double")).alias(c)
                       for c in ARCHIVE_COLUMNS])


NAN = float("nan")
FIRST = [("2024-01-01T23:59Z", NAN, "A"), ("2024-01-01T23:59Z", NAN, "A"), ("2024-01-01T23:59Z", None, "A"),
         ("2024-01-02T00:30+01:00", 1.0, "A"), ("", 1.0, "A"), ("soon", 1.0, "A"), (None, 1.0, "A"),
         ("2024-01-03T05:00Z", 1.0, "a"), ("2024-01-03T05:00Z", 1.0, "A")]
MORE = [("2024-01-03T01:00Z", 2.0, "A"), ("2024-01-03T05:00Z", 1.0, "A"), ("", 1.0, "A")]


def content(df):
    return sorted(map(repr, df.collect()))


def test_appended_rows_touch_only_their_days(spark, workdir):
    archive = DailyArchive(spark, f"{workdir}/parts")
    assert archive.current() is None
    archive.compact(archive_rows(spark, FIRST))
    days = [r.day for r in archive.current().collect()]
    first, third = dt.date(2024, 1, 1), dt.date(2024, 1, 3)
    assert (days.count(first), days.count(third), days.count(None), len(days)) == (3, 2, 3, 8)
    before = archive.folders()
    archive.compact(archive_rows(spark, MORE))
    after = archive.folders()
    assert {d for d in after if after[d] != before.get(d)} == {third, None}
    whole = DailyArchive(spark, f"{workdir}/whole")
    whole.compact(archive_rows(spark, FIRST + MORE))
    assert content(archive.current()) == content(whole.current())
    archive.compact(archive_rows(spark, []))
    assert content(archive.current()) == content(whole.current())


def test_only_unreadable_times(spark, workdir):
    archive = DailyArchive(spark, workdir)
    archive.compact(archive_rows(spark, [("", 1.0, "A"), ("", 1.0, "A")]))
    assert [(r.day, r.price) for r in archive.current().collect()] == [(None, 1.0)]
    assert dict(archive.current().dtypes)["day"] == "date"


def test_stop_before_the_manifest_leaves_the_old_archive(spark, workdir, monkeypatch):
    archive = DailyArchive(spark, workdir)
    archive.compact(archive_rows(spark, FIRST))
    old = content(archive.current())
    with monkeypatch.context() as patched:
        patched.setattr(VersionedTable, "commit", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            archive.compact(archive_rows(spark, MORE))
    assert content(DailyArchive(spark, workdir).current()) == old
    archive.compact(archive_rows(spark, MORE))
    assert len(content(archive.current())) == len(old) + 1


def test_files_of_a_day_follow_each_other_in_time(spark, workdir):
    rows = [(f"2024-01-0{1 + i % 2}T{i * 7 % 24:02}:{i % 60:02}Z", float(i), "A") for i in range(500)]
    rows += [("2024-01-01T12:00Z", float(i), "B") for i in range(500)]
    archive = DailyArchive(spark, workdir)
    archive.compact(archive_rows(spark, rows).repartition(4))
    for folder in archive.folders().values():
        files = sorted(glob.glob(os.path.join(workdir, folder, "*.parquet")))
        times = [r.parent_timestamp for f in files for r in spark.read.parquet(f).collect()]
        assert times == sorted(times) and times
