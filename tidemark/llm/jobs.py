"""Jobs over the landed ``documents``, ``embeddings`` and ``pages`` tables in folder ``root``.

Each applies one operator to its whole table and returns one narrow row per document or vector, so that a run can
be audited and compared with another one without moving texts.  Tokenizer files are read from the folder that the
environment variable ``TOKENIZER_DIR`` names, unless a path is given.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.alignment import compare_tokenizers
from tidemark.llm.bpe import decode_tokens, encode_texts
from tidemark.llm.centroids import cluster
from tidemark.llm.extraction import extract_texts
from tidemark.llm.fingerprints import compare_edits
from tidemark.llm.jaccard import link_documents
from tidemark.llm.language import identify
from tidemark.llm.mixing import mix
from tidemark.llm.repeats import remove_repeats
from tidemark.llm.rollups import TokenTotals, count_tokens, signed_changes
from tidemark.llm.sharding import shard_documents
from tidemark.llm.tables import read, scratch_path
from tidemark.llm.token_files import read_tokens, write_tokens
from tidemark.llm.vectors import link_vectors

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's predicted language, learned without the quarter of documents that is held out."""
    docs = read(spark, root, "documents", "doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    found = identify(docs.select("doc_id", "held_out", "text"), docs.filter("not held_out"))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def write_token_files(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents' token ids as a token table; return each one's place and digest, read back from it."""
    path = scratch_path(spark, "tokens")
    write_tokens(read(spark, root, "documents", "doc_id", "text"), tokenizer or tokenizer_file(WORD_TOKENIZER), path)
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's target."""
    sizes, taken = mix(read(spark, root, "documents", "doc_id", "text", "source"))
    words = taken.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return sizes.join(words, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def link_similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's number of near duplicates and the smallest vector it is linked with."""
    return link_vectors(read(spark, root, "embeddings", "vec_id", "embedding", "label"))


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return compare_edits(read(spark, root, "documents", "doc_id", "text")).select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        "near_edited", "near_next")


def total_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token totals of all documents by source, language and tokenizer, built from several batches of changes."""
    path = tokenizer or tokenizer_file(WORD_TOKENIZER)
    counted = scratch_path(spark, "counts")
    count_tokens(read(spark, root, "documents", "doc_id", "text", "source", "lang"), path,
                 os.path.basename(path)).write.parquet(counted)
    store = TokenTotals(spark, scratch_path(spark, "totals"))
    commit_history(store, spark.read.parquet(counted))
    return store.totals()


def commit_history(store: TokenTotals, counts: DataFrame) -> None:
    """Lead an empty ``store`` to the totals of ``counts`` as a corpus that changes would, by fourths of its documents.

    The first fourth comes with the second batch.  The second is counted before its texts are whole, and revised.  The
    third is deleted and comes back.  The last has no language at first.  The second batch is also sent once more.
    """
    fourth = F.pmod(F.xxhash64("doc_id"), F.lit(4))
    early = counts.filter(fourth != 0).withColumns({
        "n_tokens": F.when(fourth == 1, F.floor(F.col("n_tokens") / 2)).otherwise(F.col("n_tokens")),
        "lang": F.when(fourth != 3, F.col("lang"))})
    later = counts.filter(fourth != 2)
    store.commit(1, signed_changes(None, early))
    store.commit(2, signed_changes(early, later))
    store.commit(3, signed_changes(later, counts))
    store.commit(2, signed_changes(early, later))


def link_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of five-word shingles and the smallest document it is linked with."""
    return link_documents(read(spark, root, "documents", "doc_id", "text"))


def encode_documents(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text decoded from them."""
    ranks = ranks or tokenizer_file(BYTE_RANKS)
    return digest_tokens(encode_texts(read(spark, root, "documents", "doc_id", "text"), ranks), ranks)


def digest_tokens(encoded: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of rows of ``doc_id, tokens``."""
    return decode_tokens(encoded, ranks).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of what it keeps."""
    kept = remove_repeats(read(spark, root, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def shard_by_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Each document's shard and its place there; shards hold nearly equal numbers of bytes."""
    placed = shard_documents(read(spark, root, "documents", "doc_id", "text"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def cluster_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's cluster and squared distance, beside its cluster's centroid and the sums of distances."""
    found, centroids = cluster(read(spark, root, "embeddings", "vec_id", "embedding"))
    sums = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38, 0)")).alias("total")).collect()}
    # One row for each centroid.
    rows = [(c, n, sum(sums.values()), sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
            for c, n in sums.items()]
    table = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(table), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def align_tokenizers(spark: SparkSession, root: str, byte_level: str | None = None,
                     pieces: str | None = None) -> DataFrame:
    """How each document's tokens of a byte-level and of a piece tokenizer line up, and how common its links are."""
    return compare_tokenizers(read(spark, root, "documents", "doc_id", "text"),
                              byte_level or tokenizer_file(BYTE_TOKENIZER), pieces or tokenizer_file(PIECE_TOKENIZER))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_texts(read(spark, root, "pages", "page_id", "url", "html"))
