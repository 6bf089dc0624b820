"""Page extraction, centroid clustering and token alignment against brute force, on small made-up rows."""
import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidemark.llm.alignment import align_tokens, compare_tokenizers, count_links, groups
from tidemark.llm.centroids import cluster
from tidemark.llm.dom import Page
from tidemark.llm.extraction import extract_texts


def text_of(html):
    return [t for t, _ in Page(html).blocks]


@pytest.mark.parametrize("html, blocks", [
    ("<p>a <b>b</b>\n c&amp;d</p><p>e", ["a b c&d", "e"]),
    ("<p><b>one<br><p>two</b> three", ["one", "two three"]),
    ("<ul><li>a<li>b</ul>c", ["a", "b", "c"]),
    ("<script>var x = '<p>no</p>';</script><style>p{}</style>yes<!-- <p>no</p> -->", ["yes"]),
    ("<nav>menu</nav><div class='cookie-notice'>we use cookies</div>x<footer>f</footer>", ["x"]),
    ("<article><header><h1>t</h1></header>x<aside>side</aside><div id=comments><p>c</div></article>", ["t", "x"]),
    ("<header>site</header><form>f<input>g</form>x<a href='cut off", ["x"]),
    ("<p class='no-comments'>kept</p>a < b", ["kept", "a < b"]),
    ("</div></p>loose</b>", ["loose"]),
    ("", []), ("&#8364;&nbsp;5", ["€ 5"]),
])
def test_blocks_of_a_page(html, blocks):
    assert text_of(html) == blocks


def site(title, text, menu="Home Shop Help"):
    return (f"<html><body><div>{menu}</div><div><h2>{title}</h2><p>{text}</p></div><div><div>All rights reserved</div>"
            "</div></body></html>")


PAGES = "page_id long, url string, html string, host string, trees int"


def test_wrapper_tells_template_from_content(spark):
    """Nothing in these pages names a menu or a footer; only that they repeat on their host."""
    words = [f"story {i} tells of {i * i} things" for i in range(12)]
    rows = [(i, f"http://Site.example/{i}?a=b", site(f"title {i}", w), "x", 1) for i, w in enumerate(words)]
    rows += [(50, "https://alone.example:80/", site("only", "page"), "x", 1), (51, None, "<p>no host</p>", None, None),
             (52, "not a url", None, "x", 1), (53, "http://site.example/empty", "", "x", 1), rows[0], rows[0],
             (54, "http://site.example/deep", "<div>" * 5000 + "deep", "x", 1),
             (55, "http://site.example/long", "<article>" + "<p>long text</p>" * 20_000, "x", 1),
             (None, "http://site.example/13", site("title 13", "a page without an id"), "x", 1)]
    rows += [(60 + i, "http://copies.example/", site("same", "text on every copy"), "x", 1) for i in range(3)]
    got = Counter(map(tuple, extract_texts(spark.createDataFrame(rows, PAGES).repartition(3)).select(
        "page_id", "text", "n_chars").collect()))
    want = Counter()
    for i, _, html, *_ in rows:
        text = {50: "Home Shop Help\n\nonly\n\npage\n\nAll rights reserved", 51: "no host", 52: "", 53: "", 54: "deep",
                55: "\n\n".join(["long text"] * 20_000), None: "title 13\n\na page without an id"}.get(i)
        if text is None:
            text = (f"title {i}\n\n{words[i]}" if i < 12 else
                    "Home Shop Help\n\nsame\n\ntext on every copy\n\nAll rights reserved")
        want[i, text, len(text)] += 1
    assert got == want
    assert extract_texts(spark.createDataFrame([], PAGES)).count() == 0


def brute_clusters(rows, k, rounds, size):
    kept = [(i, [int(np.floor(64 * float(x))) for x in v]) for i, v in rows
            if i is not None and v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]]
    def assigned():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        own = [n for _, n in assigned()]
        for n in range(len(centroids)):
            held = [v for (_, v), o in zip(kept, own) if o == n]
            if held:
                centroids[n] = [sum(x) // len(held) for x in zip(*held)]
    return Counter((i, n, d) for (i, _), (d, n) in zip(kept, assigned())), centroids


@pytest.mark.parametrize("rounds, k", [(0, 3), (3, 5), (7, 5), (3, 1), (3, 400)])
def test_clusters_match_brute_force(spark, rounds, k):
    rng = np.random.default_rng(rounds)
    rows = [(i, (rng.normal(size=4) + 3 * (i % 4)).tolist()) for i in range(150)]
    rows += [(200 + i, [0.5, 0.5, 0.5, 0.5]) for i in range(40)] + [rows[0], rows[0]]
    rows += [(300, None), (301, []), (302, [1.0] * 5), (303, [1.0, None, 1.0, 1.0]), (304, [float("nan")] * 4),
             (305, [float("inf")] * 4), (None, [1.0] * 4), (306, [-0.001, -1e-9, 0.0, 2.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, cluster string")
    found, centroids = cluster(df.repartition(3), k, rounds, size=4)
    want, means = brute_clusters(rows, k, rounds, 4)
    assert Counter(map(tuple, found.collect())) == want
    assert centroids.tolist() == means
    assert cluster(df.limit(0), k, rounds)[0].count() == 0


def test_groups_match_common_ends():
    rng = np.random.default_rng(1)
    for n in range(400):
        a, b = (sorted({*rng.integers(1, 60, rng.integers(0, 60)).tolist(), 60}) for _ in "ab")
        if n % 3 == 0:
            b = a[:]
        common = sorted(set(a) & set(b))
        assert [x.tolist() for x in groups(a, b)] == [[a.index(x) for x in common], [b.index(x) for x in common]]
    assert [x.tolist() for x in groups([], [])] == [[], []]


def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_alignment_matches_brute_force(spark):
    texts = ["The quick brown fox", "the  quick\tbrown\n fox ", None, "", " ", "x" * 3000, "naïve café 日本語 \U0001f642",
             "a▁b", "<|endoftext|> <s> <0x0A>", "unbelievable antidisestablishment " * 400, "tab\t\x1c end", "a b", "a b"]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(0, texts[0], 1, "x"), (None, "a b", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, a long, n string").repartition(2)
    byte_level, pieces = Tokenizer.from_file(files()[0]), sentencepiece.SentencePieceProcessor(model_file=files()[1])
    byte_level.encode_special_tokens = True
    linked, cut = Counter(), {}
    for i, text, *_ in rows:
        cut[i] = []
        if not text or "▁" in text:
            continue
        a = byte_level.encode(" " + text, add_special_tokens=False).ids
        b = pieces.encode(text)
        ends_a = np.cumsum([len(byte_level.id_to_token(t)) for t in a]).tolist()
        ends_b = np.cumsum([1 if pieces.is_byte(t) else len(pieces.id_to_piece(t).replace("▁", " ").encode())
                            for t in b]).tolist()
        assert ends_a[-1] == ends_b[-1] == len(text.encode()) + 1
        i0 = j0 = 0
        for end in sorted(set(ends_a) & set(ends_b)):
            i1, j1 = ends_a.index(end) + 1, ends_b.index(end) + 1
            cut[i].append((a[i0:i1], b[j0:j1]))
            i0, j0 = i1, j1
        linked.update((x[-1], y[-1]) for x, y in cut[i])
    most = {}
    for (_, b), n in linked.items():
        most[b] = max(n, most.get(b, 0))
    want = Counter()
    for i, *_ in rows:
        counts = [(linked[x[-1], y[-1]], most[y[-1]]) for x, y in cut[i]]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in cut[i])
        want[i, sum(len(x) for x, _ in cut[i]), sum(len(y) for _, y in cut[i]), len(cut[i]), len(cut[i]),
             sum(n == m for n, m in counts), sum(n for n, _ in counts),
             sha256(text.encode()).hexdigest() if text else ""] += 1
    assert Counter(map(tuple, compare_tokenizers(docs, *files()).collect())) == want
    assert {(r.a, r.b): r.n for r in count_links(align_tokens(docs, *files())).collect()} == linked
    assert compare_tokenizers(docs.limit(0), *files()).count() == 0
