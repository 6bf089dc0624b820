"""Byte-level BPE as a reduction over halves of a text.

A text is cut in halves down to short leaves, which are encoded on their own.  Two neighbours are joined by encoding
the text around their border anew.  That window grows on each side to the nearest space after a character that is
no white space: the split pattern always ends a match there and nothing after it looks back, so tokens outside the
window cannot change.  The result is that of encoding the whole text at once.  Decoding joins halves upwards.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.words import blocks

# How rank files of this vocabulary cut a text before merging.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
LEAF_CHARS = 2048
_CUT = re.compile(r"\S ")


class TreeCoder:
    """Encodes and decodes with the ranks of a ``.tiktoken`` file's content."""

    def __init__(self, ranks: bytes, leaf: int = LEAF_CHARS):
        by_token = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
        self.coder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=by_token, special_tokens={})
        self.tokens = {rank: token for token, rank in by_token.items()}
        self.lengths = np.zeros(max(self.tokens) + 1, np.int64)
        for rank, token in self.tokens.items():
            self.lengths[rank] = len(token)
        self.leaf = max(1, leaf)

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, strings of special tokens taken as ordinary text."""
        if len(text) <= self.leaf:
            return self.coder.encode_to_numpy(text, disallowed_special=())
        half = len(text) // 2
        return self._join(text, half, self.encode(text[:half]), self.encode(text[half:]))

    def _join(self, text: str, border: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        begin = text.rfind(" ", 0, border)
        while begin > 0 and text[begin - 1].isspace():
            begin = text.rfind(" ", 0, begin)
        begin = max(begin, 0)
        cut = _CUT.search(text, border)
        end = cut.start() + 1 if cut else len(text)
        keep = len(left) - self._count(left[::-1], len(text[begin:border].encode()))
        skip = self._count(right, len(text[border:end].encode()))
        window = self.coder.encode_to_numpy(text[begin:end], disallowed_special=())
        return np.concatenate([left[:keep], window, right[skip:]])

    def _count(self, ids: np.ndarray, size: int) -> int:
        """How many ids from the start on hold ``size`` bytes."""
        taken = 64
        while size and taken < len(ids) and self.lengths[ids[:taken]].sum() < size:
            taken *= 4
        return int(np.searchsorted(np.cumsum(self.lengths[ids[:taken]]), size)) + 1 if size else 0

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.leaf:
            return b"".join(map(self.tokens.__getitem__, ids.tolist()))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


_CODERS: dict[int, TreeCoder] = {}


def _coder(ranks: bytes) -> TreeCoder:
    """One coder in each Python worker, whatever the number of tasks that it runs."""
    key = hash(ranks)
    if key not in _CODERS:
        _CODERS.clear()
        _CODERS[key] = TreeCoder(ranks)
    return _CODERS[key]


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Replace ``text`` by ``tokens``, its ids, in a table with ``doc_id`` and ``text``.

    A null or empty text has no ids.  Other columns are left out; rows that repeat are encoded again; an empty table
    gives an empty result.  The rank file is read where the job is started and sent to the executors.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks.value)
        for batch in blocks(batches):
            ids = [coder.encode(x or "") for x in batch.column("text").to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), tokens], ["doc_id", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, tokens array<int>")


def decode_tokens(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ids in ``tokens`` stand for (null: none), to ``doc_id, tokens``."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks.value)
        for batch in batches:
            tokens = batch.column("tokens")
            for at in range(0, len(tokens), 500):
                part = tokens[at:at + 500]
                decoded = [coder.decode(np.asarray(x.values)) if x.is_valid else b"" for x in part]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[at:at + 500], part, pa.array(decoded, pa.binary())],
                    ["doc_id", "tokens", "decoded"])

    return encoded.select("doc_id", "tokens").mapInArrow(run, "doc_id long, tokens array<int>, decoded binary")
