"""Which tokens of two tokenizers stand for the same stretches of text.

Two tokenizations of one text are two ascending lists of byte offsets at which tokens end.  Offsets in both lists cut
the text into groups.  Most groups hold one token of each, so in long stretches one list equals the other at a fixed
shift of the index.  :func:`groups` compares slices at the current shift, twice as long each time, and jumps over the
stretch that is equal.  Where the lists part, it walks to the next common end, which gives one irregular group and the
new shift.

The last tokens of a group are *linked*.  They end at one place, so the bytes of one are a suffix of the other's.  The
pairs that can be linked are therefore bounded by the two vocabularies, whatever the size of the corpus.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.bpe import SPLIT_PATTERN
from tidemark.llm.tables import stored
from tidemark.llm.token_files import _BYTE_SIGNS, read_file
from tidemark.llm.words import blocks

# Single spaces between other characters.  No token of either tokenizer reaches over one from the left, so long texts are
# encoded in portions that end at one.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_PORTION = 1 << 15
# Tokens in the shortest slice that is compared at once.
_PROBE = 4


def portions(text: str) -> Iterator[str]:
    """A text in portions of little more than 2**15 characters, if it has spaces, without the spaces between them."""
    at = 0
    while at < len(text):
        cut = _CUT.search(text, at + _PORTION)
        yield text[at:cut.start() if cut else None]
        at = cut.end() if cut else len(text)


def groups(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Index of the last token of each group in ``a`` and in ``b``, ascending byte ends with the same last one."""
    inner_a, inner_b, at, shift = [], [], 0, 0  # tokens that end within a group
    while at < len(a):
        step = _PROBE
        while at < len(a) and a[at:at + step] == b[at + shift:at + shift + step]:
            at += step
            step *= 2
        if at >= len(a):
            break
        while step > _PROBE:
            step //= 2
            if a[at:at + step] == b[at + shift:at + shift + step]:
                at += step
        i, j = at, at + shift
        while a[i] == b[j]:  # fewer than _PROBE times
            i, j = i + 1, j + 1
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                inner_a.append(i)
                i += 1
                x = a[i]
            else:
                inner_b.append(j)
                j += 1
                y = b[j]
        at, shift = i + 1, j - i
    return np.delete(np.arange(len(a)), inner_a), np.delete(np.arange(len(b)), inner_b)


class Pair:
    """A byte-level tokenizer and a piece tokenizer that reads a space before the text.

    The byte-level one must have been trained by merges in the order of their ids.  Then merging the pair with the
    smallest id first, as ``tiktoken`` does, gives the same tokens in half the time.
    """

    def __init__(self, byte_level: bytes, pieces: bytes):
        signs = {sign: bytes([b]) for b, sign in _BYTE_SIGNS.items()}
        model = json.loads(byte_level)["model"]
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(set(merged)):
            raise ValueError("the byte-level tokenizer's merges are not in the order of its ids")
        special = {t["id"] for t in json.loads(byte_level).get("added_tokens", [])}
        ranks = {b"".join(map(signs.__getitem__, token)): i for token, i in model["vocab"].items() if i not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in ((i, self.b.id_to_piece(i)) for i in range(self.b.vocab_size()))]
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.a_sizes[i] = len(token)
        self.b_sizes = np.array([len(t) for t in self.b_bytes])

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a space and the text by both tokenizers; none for an empty text or one whose characters change."""
        found = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
        for part in portions(text or ""):
            b = self.b.encode(part, num_threads=1)
            if b"".join([self.b_bytes[t] for t in b]) != (" " + part).encode():
                return found[0][0], found[1][0]
            found[0].append(self.a.encode_to_numpy(" " + part, disallowed_special=()).astype(np.int32))
            found[1].append(np.array(b, np.int32))
        return np.concatenate(found[0]), np.concatenate(found[1])


_PAIRS: dict[int, Pair] = {}


def _pair(byte_level: bytes, pieces: bytes) -> Pair:
    """One pair of tokenizers in each Python worker, whatever the number of tasks that it runs."""
    key = hash((byte_level, pieces))
    if key not in _PAIRS:
        _PAIRS.clear()
        _PAIRS[key] = Pair(byte_level, pieces)
    return _PAIRS[key]


ALIGNED = "doc_id long, a binary, b binary, a_sizes binary, b_sizes binary"


def _packed(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([x.astype("<i4").tobytes() for x in arrays], pa.binary())


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a packed column, and how many each row holds."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), "<i4"), np.array([len(x) // 4 for x in rows], np.int64)


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """``doc_id``, the ids ``a`` and ``b`` of both tokenizers, and how many of each lie in every group,
    all packed as little-endian 32-bit numbers.

    ``byte_level`` and ``pieces`` are the tokenizers' files.  The text is encoded with a space before it.  A null or
    empty text, and one whose characters a tokenizer changes, has no tokens.  Every row of ``doc_id, text`` gives one,
    also a repeated one; other columns are ignored.
    """
    files = docs.sparkSession.sparkContext.broadcast([read_file(byte_level), read_file(pieces)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(*files.value)
        for batch in blocks(batches, most=1 << 19):
            columns = [], [], [], []
            for a, b in map(pair.encode, batch["text"].to_pylist()):
                last = groups(np.cumsum(pair.a_sizes[a]).tolist(), np.cumsum(pair.b_sizes[b]).tolist())
                for column, x in zip(columns, (a, b, *(np.diff(x, prepend=-1) for x in last))):
                    column.append(x)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(_packed, columns)],
                                             ["doc_id", "a", "b", "a_sizes", "b_sizes"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ALIGNED)


def _links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Linked ids of all rows, as one number each, and where each row's begin."""
    last = [np.cumsum(_numbers(batch[c])[0], dtype=np.int64) - 1 for c in ("a_sizes", "b_sizes")]
    a, b = (_numbers(batch[c])[0].astype(np.int64)[at] for c, at in zip("ab", last))
    return b << 32 | a, np.concatenate([[0], np.cumsum(_numbers(batch["a_sizes"])[1])])


def count_links(aligned: DataFrame) -> DataFrame:
    """``a, b, n``: how many groups of the corpus end with the ids ``a`` and ``b``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, n = np.unique(_links(batch)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in ((codes & 0xFFFFFFFF).astype(np.int32),
                                              (codes >> 32).astype(np.int32), n)], ["a", "b", "n"])

    return aligned.select("a", "b", "a_sizes", "b_sizes").mapInArrow(run, "a int, b int, n long").groupBy("a", "b").agg(
        F.sum("n").alias("n"))


class Writer(dict):
    """Writes groups as text: ids of ``a`` with commas, a bar, ids of ``b``; groups are parted by semicolons.

    Remembers each id with the sign that follows it, under three times the id plus the sign's place.
    """

    def __missing__(self, code: int) -> bytes:
        self[code] = f"{code // 3}{',|;'[code % 3]}".encode()
        return self[code]

    def write(self, a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> bytes:
        last_a, last_b = np.cumsum(a_sizes) - 1, np.cumsum(b_sizes) - 1
        codes = np.empty(len(a) + len(b), np.int64)
        first, second = 3 * a.astype(np.int64), 3 * b.astype(np.int64)
        first[last_a] += 1
        second[last_b] += 2
        codes[np.arange(len(a)) + np.repeat(last_b + 1 - b_sizes, a_sizes)] = first
        codes[np.arange(len(b)) + np.repeat(last_a + 1, b_sizes)] = second
        return b"".join([self[c] for c in codes.tolist()])[:-1]


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """For each aligned text its numbers of tokens, groups and links, how common its links are, and a digest.

    ``n_best`` counts links that are the most common ones of their ``b`` (ties included); ``count_sum`` adds up how often
    the corpus holds each link.  ``counts`` holds at most the pairs of which one token ends with the other, so every
    executor gets it whole.
    """
    table = counts.toArrow()
    codes = np.asarray(table["b"]).astype(np.int64) << 32 | np.asarray(table["a"])
    order = np.argsort(codes)
    codes, n = codes[order], np.asarray(table["n"])[order]
    starts = np.flatnonzero(np.diff(codes >> 32, prepend=-1))
    most = np.repeat(np.maximum.reduceat(n, starts), np.diff(np.append(starts, len(n)))) if len(n) else n
    known = aligned.sparkSession.sparkContext.broadcast((codes, n, n == most))
    schema = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
              "groups_sha256 string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, n, best = known.value
        writer = Writer()
        for batch in batches:
            for k in range(0, batch.num_rows, 200):
                part = batch.slice(k, 200)
                linked, bounds = _links(part)
                at = np.searchsorted(codes, linked)
                sums, bests = (np.concatenate([[0], np.cumsum(x[at])]) for x in (n, best))
                sizes = [_numbers(part[c])[1] for c in ("a", "b", "a_sizes")]
                rows = zip(*(part[c].to_pylist() for c in ("a", "b", "a_sizes", "b_sizes")))
                digests = [sha256(writer.write(*(np.frombuffer(x, "<i4") for x in row))).hexdigest()
                           if len(row[0]) else "" for row in rows]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *(pa.array(x) for x in (*sizes, sizes[2], bests[bounds[1:]] - bests[bounds[:-1]],
                                                             sums[bounds[1:]] - sums[bounds[:-1]])), pa.array(digests)],
                    [c.split()[0] for c in schema.split(", ")])

    return aligned.mapInArrow(run, schema)


def compare_tokenizers(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """:func:`rate_links` of every row of ``doc_id, text``, with counts over all of them."""
    aligned = stored(align_tokens(docs, byte_level, pieces), "aligned")
    return rate_links(aligned, count_links(aligned))
