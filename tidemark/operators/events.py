"""Landed code-hosting events keyed for the events topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.functions.json import as_string, evaluate_once, is_number_type, json_object, json_type, node


def key_events(events: DataFrame) -> DataFrame:
    """Key each landed event by its JSON ``id`` (a number becomes its digits).

    Payloads that are not JSON objects or lack an id give nothing; redelivered
    events keep their own rows.  Output: landing_id, key, value.
    """
    parsed = evaluate_once(events, F.col("landing_id"), F.col("payload"),
                           node(json_object(F.col("payload")), "$.id").alias("_id"))
    t = json_type(F.col("_id"))
    key = (F.when(t == "STRING", as_string(F.col("_id")))
           .when(is_number_type(t), F.try_variant_get("_id", "$", "string")))
    keyed = evaluate_once(parsed, F.col("landing_id"), key.alias("key"), F.col("payload").alias("value"))
    return keyed.filter(F.col("key").isNotNull())
