"""Values that feeds send now and then: times written in other ISO-8601 forms, topic names with signs, no pairs at all."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions.time import iso_timestamp, sql_iso_timestamp
from tidemark.operators.ml import classification_report
from tidemark.sources import topics


@pytest.mark.parametrize("text, want", [
    ("2024-01-01T10:00Z", "2024-01-01 10:00:00"), ("2024-01-01T10:00+00:00", "2024-01-01 10:00:00"),
    ("2024-01-01 10:00", "2024-01-01 10:00:00"), ("2024-01-01T10:00:07,5Z", "2024-01-01 10:00:07.5"),
    ("2024-01-01T10:00:07z", "2024-01-01 10:00:07"), ("2024-01-01T10:00+02", "2024-01-01 08:00:00"),
    ("2024-01-01T10:00:07.123456789+0530", "2024-01-01 04:30:07.123456"), ("2024-01-01T10:00-05:30", "2024-01-01 15:30:00"),
    ("2024-01-01T25:00Z", None), ("2024-01-01", None), ("soon", None), (None, None)])
def test_iso_times(spark, text, want):
    row = spark.createDataFrame([(text,)], "t string").select(
        iso_timestamp(F.col("t")).alias("a"), F.expr(sql_iso_timestamp("t")).alias("b")).first()
    want = want and dt.datetime.fromisoformat(want)
    assert (row.a, row.b) == (want, want)


@pytest.mark.parametrize("topic", ["BTC/USD", "a=b c", "x%2Fy", "é?*", "plain-ma5s"])
def test_any_topic_name_can_be_read_back(spark, workdir, topic):
    rows = spark.createDataFrame([("k", "one", topic)], "key string, value string, topic string")
    topics.write_topic(rows, workdir)
    topics.write_topic_batch(rows.withColumn("value", F.lit("two")), topic, "ck", 1, workdir)
    topics.write_topic_batch(rows.withColumn("value", F.lit("two")), topic, "ck", 1, workdir)
    assert sorted(r.value for r in topics.read_topic(spark, workdir, topic).collect()) == ["one", "two"]


def test_report_without_pairs_is_zero(spark):
    report = classification_report(spark.createDataFrame([], "label int, prediction int")).collect()
    assert len(report) == 5
    assert all(r.precision == r.recall == r.f1 == 0 and r.support == 0 for r in report)
