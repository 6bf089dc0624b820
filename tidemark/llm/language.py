"""Language identification in two steps: the language family first, then the language within it.

Every decision between two families, or two languages of one family, is a linear support vector machine of its own.
A text's features are the shares of its letter trigrams.  Each machine is fitted in its own task from a bounded
sample of labelled documents; prediction reads every text whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.words import blocks, buffer_of, frugal

# Families of common languages by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "fr": "romance", "es": "romance", "it": "romance", "pt": "romance", "ro": "romance", "ca": "romance",
    "pl": "slavic", "cs": "slavic", "sk": "slavic", "ru": "slavic", "uk": "slavic", "bg": "slavic",
    "fi": "uralic", "et": "uralic", "hu": "uralic",
}
UNKNOWN = "und"
# Labelled documents that a language's machines are fitted on, on average.
SAMPLE_PER_LANGUAGE = 400
FEATURES = 1 << 13
_COST = 10.0

# Letters as lower case, every other ASCII byte as a space; bytes of other characters stay.
_LETTER = np.arange(256, dtype=np.uint32)
_LETTER[65:91] += 32
_LETTER[[i for i in range(128) if not chr(i).isalpha()]] = 32
# Where three spaces in a row are counted.
_BLANK = ((32 * 65599 + 32) * 65599 + 32) * 0x9E3779B1 % 2**32 >> 19


def features(texts: pa.Array) -> np.ndarray:
    """One row of unit length for each text; all zero for a text without letters."""
    data, bounds = buffer_of(texts)
    out = np.zeros((len(texts), FEATURES), np.float32)
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        for at in range(a, b, 1 << 20):
            x = np.concatenate([[32], _LETTER[data[at:min(at + (1 << 20) + 1, b)]], [32]]).astype(np.uint32)
            grams = (x[:-2] * np.uint32(65599) + x[1:-1]) * np.uint32(65599) + x[2:]
            held = np.bincount((grams * np.uint32(0x9E3779B1)) >> np.uint32(19), minlength=FEATURES)
            held[_BLANK] = 0
            out[i] += held
    np.sqrt(out, out=out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def fit_machine(x: np.ndarray, y: np.ndarray, cost: float = _COST) -> np.ndarray:
    """Weights, with the bias last, of the squared-hinge support vector machine for labels ``y`` of -1 and 1.

    Newton steps on the set of rows inside the margin; a fit ends when that set no longer changes.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float64)
    gram = x @ x.T
    inside, alpha = np.ones(len(y), bool), np.zeros(len(y))
    for _ in range(50):
        alpha[:] = 0
        at = np.flatnonzero(inside)
        alpha[at] = np.linalg.solve(gram[np.ix_(at, at)] + np.eye(len(at)) / (2 * cost), y[at])
        now = y * (gram @ alpha) < 1
        if (now == inside).all() or not now.any():
            break
        inside = now
    return x.T @ alpha


def fit(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> dict[tuple[str, str, str], np.ndarray]:
    """Machines by (family or empty, one class, other class), fitted on ``doc_id, text, lang``.

    Rows without text or ``lang`` are ignored.  A language with more than ``sample`` rows gives about that many,
    chosen by a hash of ``doc_id``; all others give all their rows.  With one language there is no machine.
    """
    labelled = labelled.filter("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    held = Counter(FAMILIES.get(x, x) for x in counts)
    # The only labelled language of a family stands for itself, as there is no second step that would name it.
    family = {x: f if held[f := FAMILIES.get(x, x)] > 1 else x for x in counts}
    tasks = [("", a, b) for a, b in combinations(sorted(set(family.values())), 2)] + [
        (family[a], a, b) for a, b in combinations(sorted(counts), 2) if family[a] == family[b]]
    if not tasks:
        return {("", x, x): np.zeros(FEATURES + 1) for x in counts}
    rows = []
    for x, n in sorted(counts.items()):
        for i, (within, a, b) in enumerate(tasks):
            own = x if within else family[x]
            if own in (a, b) and within in ("", family[x]):
                rows.append((x, sample / n, i, 1.0 if own == a else -1.0))
    spark = labelled.sparkSession
    plan = F.broadcast(spark.createDataFrame(rows, "lang string, share double, task int, side double"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, most=1 << 20):
            for batch in (block.slice(at, 64) for at in range(0, block.num_rows, 64)):  # 32 KB of features a row
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang"), pa.array([x.tobytes() for x in features(batch.column("text"))], pa.binary())],
                    ["lang", "x"])

    def solve(key: tuple, table: pa.Table) -> pa.Table:
        x = np.frombuffer(b"".join(table.column("x").to_pylist()), np.float32).reshape(-1, FEATURES)
        w = fit_machine(x, table.column("side").to_numpy())
        return pa.table({"task": pa.array([key[0].as_py()], pa.int32()), "weights": pa.array([w.tobytes()], pa.binary())})

    chance = (F.xxhash64("doc_id") / 2.0**64 + 0.5)
    shares = plan.select("lang", "share").distinct()
    chosen = labelled.join(shares, "lang").filter(chance < F.col("share")).select("lang", "text")
    solved = (chosen.mapInArrow(frugal(describe), "lang string, x binary").join(plan, "lang").select("task", "side", "x")
              .groupBy("task").applyInArrow(solve, "task int, weights binary"))
    return {tasks[r["task"]]: np.frombuffer(r["weights"]) for r in solved.collect()}


def _decide(margins: dict[tuple[str, str], np.ndarray], classes: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The class that wins most duels, ties by margin, and the smallest chance that it wins one."""
    votes, least = np.zeros((len(classes), n)), np.ones((len(classes), n))
    for (a, b), margin in margins.items():
        for name, m in ((a, margin), (b, -margin)):
            i = classes.index(name)
            chance = 1 / (1 + np.exp(-np.clip(3 * m, -30, 30)))
            votes[i] += (m > 0) + 1e-3 * chance
            least[i] = np.minimum(least[i], chance)
    best = votes.argmax(axis=0)
    return best, least[best, np.arange(n)]


def identify(docs: DataFrame, labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, from ``text`` alone.

    ``labelled`` has ``doc_id, text, lang``.  A text that is null or has no letter, or any text when there is no
    labelled row, gets ``und`` and score 0.  All columns and rows of ``docs`` stay, columns of these two names are
    replaced.  Very long texts are read whole, in pieces.
    """
    machines = fit(labelled, sample)
    spark = docs.sparkSession
    names = sorted(machines)
    groups: dict[str, list[str]] = {}
    for within, a, b in names:
        groups.setdefault(within, []).extend(x for x in (a, b) if x not in groups.get(within, []))
    sent = spark.sparkContext.broadcast(
        (names, np.stack([machines[k] for k in names], axis=1).astype(np.float32) if names else None, groups))

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        names, weights, groups = sent.value
        scored = features(texts) @ weights[:-1] + weights[-1]
        column = {k: scored[:, i] for i, k in enumerate(names)}
        top = sorted(groups.get("", [])) or sorted(groups)
        best, score = _decide({k[1:]: v for k, v in column.items() if not k[0] and k[1] != k[2]}, top, len(texts))
        lang = np.array(top, object)[best]
        for family in top:
            if own := sorted(groups.get(family, [])) if family else []:
                at, chance = _decide({k[1:]: v for k, v in column.items() if k[0] == family}, own, len(texts))
                mine = lang == family
                lang[mine], score[mine] = np.array(own, object)[at][mine], np.minimum(score, chance)[mine]
        return lang, score

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, most=1 << 20):
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = part.column("text")
                letters = np.array([any(map(str.isalpha, x or "")) for x in texts.to_pylist()], bool)
                lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
                if sent.value[0] and letters.any():
                    found, chance = predict(texts)
                    lang[letters], score[letters] = found[letters], chance[letters]
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in kept] + [pa.array(lang, pa.string()), pa.array(score)],
                    [*kept, "lang_pred", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema)
    return docs.select(*kept).mapInArrow(frugal(run), fields + ", lang_pred string, score double")
