"""From raw documents to token ids, in stages that each work on all that the one before kept.

Every stage takes ``(spark, docs, root)`` and returns a DataFrame, which :func:`run` writes as Parquet and reads again
as the next stage's ``docs``.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.bpe import encode_texts
from tidemark.llm.jaccard import link_documents
from tidemark.llm.jobs import BYTE_RANKS, digest_tokens, tokenizer_file
from tidemark.llm.language import UNKNOWN, identify
from tidemark.llm.mixing import mixed_documents
from tidemark.llm.repeats import remove_repeats
from tidemark.llm.tables import read, scratch_path
from tidemark.session import apply_required_conf

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without any letters; fill in ``lang`` where it is missing.

    Where no document has a ``lang`` to learn from, it stays missing.
    """
    apply_required_conf(spark)
    known = F.col("lang_pred") != UNKNOWN
    found = identify(docs, docs.select("doc_id", "text", "lang")).filter(known | F.col("text").rlike(r"\p{L}"))
    return found.withColumn("lang", F.coalesce("lang", F.when(known, F.col("lang_pred")))).select(*COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Null and blank texts have no duplicates and stay, and so does every row of a repeated ``doc_id``.
    """
    apply_required_conf(spark)
    kept = link_documents(docs).filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id").select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out passages that an earlier document holds; texts without any stay as they are."""
    apply_required_conf(spark)
    cut = remove_repeats(docs, carry=("lang", "source", "n_chars"))
    n_chars = F.when(F.col("n_removed") > 0, F.length("kept_text").cast("long")).otherwise(F.col("row.n_chars"))
    return cut.select("doc_id", F.col("kept_text").alias("text"), "row.lang", "row.source", n_chars.alias("n_chars"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's share of words; a document has one row for each pass that takes words of it.

    Null and blank texts have no words and are left out.
    """
    apply_required_conf(spark)
    return mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids' number and digests for every row; a null or empty text has no ids."""
    apply_required_conf(spark)
    ranks = tokenizer_file(BYTE_RANKS)
    return digest_tokens(encode_texts(docs, ranks), ranks)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in folder ``root``."""
    docs = read(spark, root, "documents", *COLUMNS)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
