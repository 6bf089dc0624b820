"""Token ids on disk: one long array of ids and Elias-Fano coded document boundaries.

A token table is a Parquet folder.  Each row is one *segment* of consecutive documents in ascending ``doc_id`` order:

``part, seq``     position of the segment: parts in order, segments of a part in order
``n_tokens``      ids in the segment
``docs``          the documents' ids less the first one, Elias-Fano coded; ``first_doc`` is the first one
``ends``          end of each document in the segment's ids, Elias-Fano coded
``ids``           all ids as little-endian unsigned integers of ``width`` bytes

An Elias-Fano code holds n ascending numbers up to u in about ``2 + log2(u / n)`` bits each: the low bits as they are,
the high bits as a bit string with one 1 per number.  A sample of the 1s' places finds any single number without
decoding the others.
"""

from __future__ import annotations

import json
import re
import struct
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from tidemark.llm.tables import shuffle_partitions
from tidemark.llm.words import blocks

END_ID = 1
_SAMPLED = 256
# Words whose ids a task remembers, and the longest of them.
_KNOWN_WORDS, _KNOWN_LENGTH = 500_000, 64


class EliasFano:
    """Ascending non-negative whole numbers in near-minimal space."""

    def __init__(self, data: bytes):
        self.n, self.low_bits, low_size, samples = struct.unpack_from("<QBQQ", data)
        at = struct.calcsize("<QBQQ")
        self.samples = np.frombuffer(data, "<u4", samples, at)
        self.low = np.frombuffer(data, np.uint8, low_size, at + 4 * samples)
        self.high = np.frombuffer(data, np.uint8, offset=at + 4 * samples + low_size)

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = np.asarray(values, np.int64)
        n = len(values)
        low_bits = max(0, int(np.log2(max(int(values[-1]), 1) / n))) if n else 0
        low = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        packed = np.packbits(low.astype(np.uint8).ravel(), bitorder="little")
        samples = ones[::_SAMPLED].astype("<u4")
        return (struct.pack("<QBQQ", n, low_bits, len(packed), len(samples)) + samples.tobytes() + packed.tobytes()
                + np.packbits(high, bitorder="little").tobytes())

    def select(self, i: int) -> int:
        """Number ``i``, read from the nearest sampled place on."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at = int(self.samples[i // _SAMPLED])
        left, byte, size = i % _SAMPLED, at // 8, 64
        skip = at % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte:byte + size], bitorder="little")[skip:])
            if len(ones) > left:
                break
            size *= 4
        high = byte * 8 + skip + int(ones[left]) - i
        first = i * self.low_bits
        bits = np.unpackbits(self.low[first // 8:(first + self.low_bits) // 8 + 1], bitorder="little")
        low = bits[first % 8:first % 8 + self.low_bits]
        return (high << self.low_bits) + sum(int(b) << k for k, b in enumerate(low))

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n]
        bits = np.unpackbits(self.low, bitorder="little")[:self.n * self.low_bits].reshape(self.n, self.low_bits)
        low = bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return ((ones - np.arange(self.n)) << self.low_bits) + low


# How the word tokenizer cuts lower-cased text, and that cut for words of plain Latin letters and ASCII signs
# (no apostrophe), which its normalizer leaves as they are but for their case.
_CUT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LATIN = "a-zA-Z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0134-\u0137\u0139-\u0148\u014a-\u017e"
_PLAIN = re.compile(f"[!-&(-~{_LATIN}]+")
_PIECES = re.compile(f"[{_LATIN}]+|[0-9]|[^0-9{_LATIN}]+")
# Byte-level vocabularies write a byte as this character: itself if it is printable, else the next one from 256 on.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_SIGNS = {b: chr(b if b in _PRINTED else 256 + sum(x not in _PRINTED for x in range(b))) for b in range(256)}


class WordTokenizer:
    """Encodes texts whose tokenizer never joins words across white space, each distinct word once.

    The ids are those of encoding the whole text without special tokens; their strings in a text are ordinary text.
    """

    def __init__(self, content: bytes):
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.encode_special_tokens = True
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.known: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        steps = (json.loads(content).get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        self.cuts_plainly = (steps[0].get("pattern") or {}).get("Regex") == _CUT

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned integers of ``width`` bytes."""
        cut = [(x or "").encode().split() for x in texts]
        if len(self.known) > _KNOWN_WORDS:
            self.known.clear()
        new, fresh = [], {}
        for word in set().union(*cut).difference(self.known):
            text = word.decode()
            if self.cuts_plainly and _PLAIN.fullmatch(text):
                fresh[word] = b"".join(map(self._piece, _PIECES.findall(text.lower())))
            else:
                new.append(word)
        for at in range(0, len(new), 4096):
            some = new[at:at + 4096]
            for word, found in zip(some, self.tokenizer.encode_batch_fast(
                    [w.decode() for w in some], add_special_tokens=False), strict=True):
                fresh[word] = np.array(found.ids, f"<u{self.width}").tobytes()
        self.known.update(fresh)
        out = [b"".join(map(self.known.__getitem__, own)) for own in cut]
        for word in fresh:
            if len(word) > _KNOWN_LENGTH:
                del self.known[word]
        return out

    def _piece(self, piece: str) -> bytes:
        """Ids of a part that the tokenizer merges on its own."""
        found = self.pieces.get(piece)
        if found is None:
            if len(self.pieces) > _KNOWN_WORDS:
                self.pieces.clear()
            signs = piece if piece.isascii() else "".join(map(_BYTE_SIGNS.__getitem__, piece.encode()))
            found = np.array([x.id for x in self.tokenizer.model.tokenize(signs)], f"<u{self.width}").tobytes()
            self.pieces[piece] = found
        return found


_TOKENIZERS: dict[int, WordTokenizer] = {}


def tokenizer_of(content: bytes) -> WordTokenizer:
    """One tokenizer in each Python worker, whatever the number of tasks that it runs."""
    key = hash(content)
    if key not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[key] = WordTokenizer(content)
    return _TOKENIZERS[key]


def read_file(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID) -> None:
    """Encode ``text`` of ``docs`` and write the ids, in ascending ``doc_id`` order, as a token table at ``path``.

    ``docs`` has ``doc_id`` (whole number, unique) and ``text``; other columns are ignored.  Every document ends with
    ``end_id``, so one with a null or blank text has that id alone.  An empty table gives an empty folder of segments.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(read_file(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        coder, part = tokenizer_of(content.value), TaskContext.get().partitionId()
        end = np.array([end_id], f"<u{coder.width}").tobytes()
        for seq, batch in enumerate(blocks(batches)):
            ids = [x + end for x in coder.encode(batch.column("text").to_pylist())]
            docs, ends = batch.column("doc_id").to_numpy(), np.cumsum([len(x) for x in ids]) // coder.width
            yield pa.RecordBatch.from_pylist([{
                "part": part, "seq": seq, "n_tokens": int(ends[-1]), "first_doc": int(docs[0]), "width": coder.width,
                "docs": EliasFano.encode(docs - docs[0]), "ends": EliasFano.encode(ends), "ids": b"".join(ids)}],
                schema=pa.schema([("part", pa.int32()), ("seq", pa.int32()), ("n_tokens", pa.int64()),
                                  ("first_doc", pa.int64()), ("width", pa.int32()), ("docs", pa.binary()),
                                  ("ends", pa.binary()), ("ids", pa.binary())]))

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .repartitionByRange(shuffle_partitions(spark), "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, "part int, seq int, n_tokens long, first_doc long, width int, docs binary, ends binary, ids binary")
     .write.parquet(path))


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """A token table's segments, each with the number of ids before it as ``base``."""
    table = spark.read.parquet(path)
    sizes = table.select("part", "seq", "n_tokens")
    before = Window.unboundedPreceding
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(
        F.sum("n").over(Window.orderBy("part").rowsBetween(before, -1)), F.lit(0)).alias("base"))
    bases = (sizes.join(parts, "part").select("part", "seq", (F.col("base") + F.coalesce(F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy("seq").rowsBetween(before, -1)), F.lit(0))).alias("base")))
    return table.join(bases, ["part", "seq"]).select("first_doc", "width", "docs", "ends", "ids", "base")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in a token table.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            ends = EliasFano(row["ends"]).values()
            starts = np.concatenate([[0], ends[:-1]])
            ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(EliasFano(row["docs"]).values() + row["first_doc"]), pa.array(starts + row["base"]),
                 pa.array([ids[4 * a:4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary())],
                ["doc_id", "start", "ids"])

    return _segments(spark, path).mapInArrow(run, "doc_id long, start long, ids binary")


def find_tokens(spark: SparkSession, path: str, doc_ids: Iterable[int]) -> DataFrame:
    """The rows of :func:`read_tokens` for the given documents alone; ids that the table does not hold give none.

    Each document's place is looked up in its segment, whose other boundaries are not decoded.
    """
    wanted = sorted(set(doc_ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            docs, ends, first, width = EliasFano(row["docs"]), EliasFano(row["ends"]), row["first_doc"], row["width"]
            last, found = first + docs.select(docs.n - 1), []
            for doc in wanted[bisect_left(wanted, first):bisect_left(wanted, last + 1)]:
                i = bisect_left(range(docs.n), doc - first, key=docs.select)
                if docs.select(i) == doc - first:
                    a, b = ends.select(i - 1) if i else 0, ends.select(i)
                    ids = np.frombuffer(row["ids"], f"<u{width}", b - a, a * width).astype("<u4").tobytes()
                    found.append({"doc_id": doc, "start": row["base"] + a, "ids": ids})
            if found:
                yield pa.RecordBatch.from_pylist(found)

    held = _segments(spark, path).filter(F.col("first_doc") <= (wanted[-1] if wanted else None))
    return held.mapInArrow(run, "doc_id long, start long, ids binary")
