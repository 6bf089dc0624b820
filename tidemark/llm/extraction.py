"""The main text of web pages, by a wrapper induced for each host.

Pages of one host share a template.  A few of them serve as references.  Every page is compared with its host's
references by simple tree matching: the largest set of pairs of containers that keeps the order and the nesting of both
trees.  The best match is the page's wrapper.  Over all pages of a wrapper, a container whose own text mostly stays the
same is template; containers with varying text are slots for content.  A page's main text is what its slots hold, less
what the page itself marks as lying beside the article (:mod:`tidemark.llm.dom`).

* What a page marks as its article or main part is content, also where many pages hold the same.
* Copies of a reference say nothing about what is constant, so they don't count.
* A host with one page, and pages without a host, have no template: only the page's own marks decide.
* A page of which the template would leave nothing is kept whole.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.dom import Container, Page
from tidemark.llm.tables import stored
from tidemark.llm.words import blocks as batches_of

# Pages of a host that others are compared with, at most.
REFERENCES = 4
# Part of a wrapper's pages in which a container's text must equal the reference's to be template.
CONSTANT = 0.5
# A page that shares this part of its text with the reference is a copy of it.
_COPY = 0.9
_HOST = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def own_text(page: Page, container: Container) -> str:
    return "\n".join(page.blocks[i][0] for i in container.blocks)


def skeleton(page: Page, container: Container | None = None) -> list:
    """``[label, checksum of the own text, containers]`` of a page's tree."""
    container = container or page.root
    text = own_text(page, container)
    return [container.label, crc32(text.encode("utf-8", "replace")) if text else 0,
            [skeleton(page, c) for c in container.inner]]


def number(tree: list, numbers: dict[int, int]) -> dict[int, int]:
    """Place of each node of a skeleton in page order, by the node's identity."""
    numbers[id(tree)] = len(numbers)
    for inner in tree[2]:
        number(inner, numbers)
    return numbers


def match(page: Container, other: list) -> list[tuple[Container, list]]:
    """Simple tree matching: most pairs of equally named nodes, roots paired, that keep order and nesting."""
    x, y = page.inner, other[2]
    pairs = {(i, j): match(a, b) for i, a in enumerate(x) for j, b in enumerate(y) if a.label == b[0]}
    best = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
    for i in range(len(x)):
        for j in range(len(y)):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + len(pairs.get((i, j), ())))
    found, i, j = [(page, other)], len(x), len(y)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            found += pairs[i, j]
    return found


def align(page: Page, references: list[list]) -> tuple[int, list[tuple[Container, list]]]:
    """The reference that a page matches best, relative to both trees' sizes, and the pairs of containers."""
    found = [match(page.root, r) for r in references]
    # The reference's size counts, or a large one would match every small page.
    scores = [2 * len(m) / (len(number(r, {})) + size(page.root)) for m, r in zip(found, references)]
    at = max(range(len(scores)), key=scores.__getitem__)
    return at, found[at]


def constant(page: Page, container: Container, other: list) -> bool:
    """Whether a container's own text equals its counterpart's."""
    return bool(container.blocks) and crc32(own_text(page, container).encode("utf-8", "replace")) == other[1]


def size(container: Container) -> int:
    return 1 + sum(map(size, container.inner))


def evidence(html: str, references: list[str]) -> Iterator[tuple[int, int, bool]]:
    """``reference, container, same text`` for each container with text that a page shares with its wrapper."""
    page = Page(html)
    trees = [json.loads(r) for r in references]
    at, pairs = align(page, trees)
    places = number(trees[at], {})
    held = [(places[id(b)], a, constant(page, a, b)) for a, b in pairs if a.blocks or b[1]]
    copied = sum(len(own_text(page, a)) for _, a, same in held if same)
    if copied < _COPY * sum(len(t) for t, _ in page.blocks):
        yield from ((at, place, same and not any(page.blocks[i][1] for i in a.blocks)) for place, a, same in held)


def main_text(html: str, references: list[str], template: list[list[int]]) -> str:
    """A page's text without the containers that are template in its wrapper; blocks are joined by an empty line."""
    page = Page(html)
    kept = list(range(len(page.blocks)))
    if references:
        trees = [json.loads(r) for r in references]
        at, pairs = align(page, trees)
        places, fixed = number(trees[at], {}), set(template[at]) if template else ()
        dropped = {i for a, b in pairs if places[id(b)] in fixed and constant(page, a, b) for i in a.blocks}
        kept = [i for i in kept if i not in dropped] or kept
    mark = max((page.blocks[i][1] for i in kept), default=0)
    kept = [i for i in kept if page.blocks[i][1] == mark]
    return "\n\n".join(page.blocks[i][0] for i in kept)


def _skeletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches_of(batches, "html"):
        trees = [json.dumps(skeleton(Page(html or ""))) for html in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["host"], batch["slice"], pa.array(trees, pa.string())],
                                         ["host", "slice", "tree"])


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches_of(batches, "html"):
        rows = [{"host": host, "reference": r, "container": c, "same": same}
                for host, html, trees in zip(*(batch[c].to_pylist() for c in ("host", "html", "trees")))
                for r, c, same in evidence(html, trees)]
        yield pa.RecordBatch.from_pylist(rows, pa.schema(
            [("host", pa.string()), ("reference", pa.int32()), ("container", pa.int32()), ("same", pa.bool_())]))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches_of(batches, "html"):
        texts = [main_text(html or "", trees or [], template or []) for html, trees, template in
                 zip(*(batch[c].to_pylist() for c in ("html", "trees", "template")))]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """``host, trees, template`` from rows of ``host, html``: each host's references and their constant containers.

    Every page counts.  Only references' trees, and counts for their containers, are gathered by host.
    """
    keyed = pages.filter("host is not null and html is not null").select(
        "host", "html", F.xxhash64("html").alias("digest")).withColumn("slice", F.pmod("digest", F.lit(REFERENCES)))
    # Each task keeps one page for a host and slice, so no more than these are shuffled.
    chosen = keyed.groupBy("host", "slice").agg(F.min_by("html", "digest").alias("html"))
    trees = chosen.mapInArrow(_skeletons, "host string, slice long, tree string")
    references = stored(trees.groupBy("host").agg(F.sort_array(F.collect_set("tree")).alias("trees")), "references")
    seen = pages.filter("html is not null").join(references, "host").select("host", "html", "trees").mapInArrow(
        _evidence, "host string, reference int, container int, same boolean")
    fixed = seen.groupBy("host", "reference", "container").agg(
        F.avg(F.col("same").cast("int")).alias("part")).filter(F.col("part") >= CONSTANT)
    lists = fixed.groupBy("host", "reference").agg(F.collect_list("container").alias("containers"))
    by_host = lists.groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("reference", "containers"))).alias("m"))
    at = F.sequence(F.lit(0), F.size("trees") - 1)
    template = F.transform(at, lambda i: F.coalesce(F.try_element_at("m", i), F.array().cast("array<int>")))
    return references.join(by_host, "host", "left").select(
        "host", "trees", F.when(F.col("m").isNotNull(), template).alias("template"))


def extract_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every row of ``page_id, url, html``.

    Blocks keep their order, with white space inside them turned into one space, and are joined by an empty line.  A
    null, empty or textless page has empty text.  Repeated rows and ids each give their own row; other columns are
    ignored.  Text is never cut.
    """
    own = pages.select("page_id", "url", "html", F.nullif(
        F.regexp_extract(F.lower("url"), _HOST, 1), F.lit("")).alias("host"))
    wrappers = stored(induce_wrappers(own.select("host", "html")), "wrappers")
    found = own.join(wrappers, "host", "left").select("page_id", "url", "html", "trees", "template").mapInArrow(
        _extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
