"""Vector links, components, token totals and the pipeline."""
import os

import numpy as np
import pytest

import corpus_pipeline
from tidemark.llm.graph import components
from tidemark.llm.jobs import commit_history
from tidemark.llm.rollups import TokenTotals, signed_changes
from tidemark.llm.vectors import link_vectors


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(6, 40))
    rows = []
    for i in range(400):
        v = base[i % 6] + rng.normal(size=40) * rng.choice([0.1, 0.28, 0.33, 2])
        rows.append((i, [float(x) for x in v], int(i % 3)))
    rows += [(1000 + i, rows[0][1], 0) for i in range(5)]
    rows += [(2000, None, 0), (2001, [0.0] * 40, 0), (2002, [float("nan")] * 40, 0), (2003, rows[0][1], None),
             (2004, [None] + rows[0][1][1:], 0), (2005, [], 0), (2006, [1.0, 2.0], 0), (2007, [2.0, 4.0], 0)]
    got = {r[0]: tuple(r)[1:] for r in link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), tile_rows=32).collect()}
    links, root = dict.fromkeys(got, 0), {i: i for i in got}
    usable = [r for r in rows if r[0] < 2000 or r[0] > 2005]
    pairs = [(a[0], b[0]) for a in usable for b in usable if a[0] < b[0] and a[2] == b[2] and len(a[1]) == len(b[1])
             and np.dot(a[1], b[1]) / np.linalg.norm(a[1]) / np.linalg.norm(b[1]) >= 0.93]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    for _ in range(20):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    assert len(pairs) > 500
    assert got == {i: (links[i], root[i], root[i] == i) for i in got}
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert link_vectors(none).count() == 0


@pytest.mark.parametrize("edges, want", [
    ([(i, i + 1) for i in range(60)], dict.fromkeys(range(61), 0)),
    ([(9, 1), (9, 2), (9, 2), (5, 5), (7, 6)], {9: 1, 1: 1, 2: 1, 5: 5, 7: 6, 6: 6}),
    ([], {})])
def test_components(spark, edges, want):
    assert {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()} == want


def test_token_totals_follow_changes_once(spark, workdir):
    schema = "doc_id long, source string, lang string, tokenizer string, n_tokens long"
    old = spark.createDataFrame([(1, "a", "en", "v1", 10), (2, "a", "en", "v1", 5), (3, None, "fr", "v1", 7)], schema)
    new = spark.createDataFrame([(1, "a", "en", "v1", 12), (3, "b", "fr", "v1", 7), (4, "a", "en", "v2", 1)], schema)
    store = TokenTotals(spark, f"{workdir}/totals")
    assert store.totals().count() == 0
    assert store.commit(1, signed_changes(None, old)) and not store.commit(1, signed_changes(None, old))
    assert {tuple(r) for r in store.totals().collect()} == {("a", "en", "v1", 2, 15), (None, "fr", "v1", 1, 7)}
    assert store.commit(2, signed_changes(old, new)) and not store.commit(2, signed_changes(old, new))
    assert {tuple(r) for r in TokenTotals(spark, f"{workdir}/totals").totals().collect()} == {
        ("a", "en", "v1", 1, 12), ("b", "fr", "v1", 1, 7), ("a", "en", "v2", 1, 1)}


def test_token_totals_of_a_changing_corpus_equal_the_full_count(spark, workdir):
    rows = [(i, "ab"[i % 2], ["en", "fr", None][i % 3], "v1", i % 50) for i in range(400)]
    counts = spark.createDataFrame(rows, "doc_id long, source string, lang string, tokenizer string, n_tokens long")
    store = TokenTotals(spark, f"{workdir}/totals")
    commit_history(store, counts)
    want = {}
    for _, *key, n in rows:
        documents, tokens = want.get(tuple(key), (0, 0))
        want[tuple(key)] = documents + 1, tokens + n
    assert {tuple(r)[:3]: tuple(r)[3:] for r in store.totals().collect()} == want
    # Deletes take documents away, so that a batch on its own has totals below zero.
    assert store.table.versions() == [1, 2, 3]
    assert spark.read.parquet(store.table.version_path(2)).filter("documents < 0").count() > 0


def test_pipeline_stages_keep_clean_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    before = {r.doc_id: r.text for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, root)
        assert docs.columns == list(corpus_pipeline.COLUMNS)
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert len(kept) == 185 and sum(before[d] == t for d, t in kept.items()) > 150
    none = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, root).count() == 0


def test_documents_stay_when_no_language_is_labelled(spark):
    rows = [(1, "plain words", None, "a", 11), (2, "12 !?", None, "a", 5), (3, None, "en", "a", 0), (4, "\u65e5\u672c", None, "a", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(1, None), (4, None)]


def test_repeated_vectors_and_clashing_names(spark):
    from tidemark.llm.mixing import mixed_documents
    from tidemark.llm.sharding import shard_documents
    rows = spark.createDataFrame([(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, None, 1), (2, None, 1)],
                                 "vec_id long, embedding array<double>, label int")
    assert sorted(map(tuple, link_vectors(rows).collect())) == [(1, 1, 1, True)] * 2 + [(2, 0, 2, True)] * 2
    docs = spark.createDataFrame([(i, f"word {i} here", "s", 7, 8, 9) for i in range(9)],
                                 "doc_id long, text string, source string, size int, _offset int, row int")
    assert {(r.size, r["row"], r.text[:5]) for r in mixed_documents(docs).collect()} == {(7, 9, "word ")}
    placed = shard_documents(docs, 2).collect()
    assert len(placed) == 9 and {(r._offset, r["row"], r.size) for r in placed} == {(8, 9, 12)}


def test_pipeline_on_small_documents(spark, workdir):
    """Made-up documents: copies, a passage that two share, a text without letters and null; stages one by one and as run."""
    import os
    word = lambda seed, n: " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 9999, n))
    passage = word(1, 40)
    texts = [word(2, 60), word(2, 60) + " more", passage + "  " + word(3, 50), word(4, 50) + " " + passage, "1 2 3", None,
             "two  spaces stay here", ""]
    rows = [(i, t, ["en", "de", None][i % 3], "s" if i % 2 else None, len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(workdir, "documents.parquet"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, workdir)
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2, 3, 6}
    kept = corpus_pipeline.keep_one_of_similar(spark, kept, workdir)
    assert {r.doc_id for r in kept.collect()} == {0, 2, 3, 6}
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, kept, workdir).collect()}
    assert {d: r.text for d, r in cut.items()} == {0: texts[0], 2: texts[2], 3: word(4, 50), 6: texts[6]}
    assert cut[3].n_chars == len(word(4, 50)) and cut[2].source is None and cut[3].source == "s"
    ids = corpus_pipeline.run(spark, workdir).collect()
    assert {r.doc_id for r in ids} <= {0, 2, 3, 6} and len(ids) > 0 and all(r.n_tokens > 0 for r in ids)
