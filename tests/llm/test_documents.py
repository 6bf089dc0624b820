"""Operators on documents against brute force, on small made-up texts."""
import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pytest

from tidemark.llm.bpe import TreeCoder, decode_tokens, encode_texts, read_ranks
from tidemark.llm.fingerprints import PrefixHashes, compare_edits, fingerprint, likeness
from tidemark.llm.jaccard import link_documents
from tidemark.llm.language import identify
from tidemark.llm.mixing import mix, mixed_documents
from tidemark.llm.repeats import remove_repeats
from tidemark.llm.sharding import shard_documents
from tidemark.llm.token_files import EliasFano, find_tokens, read_tokens, write_tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bucket string, part int, node string"


def passage(seed, n):
    rng = np.random.default_rng(seed)
    return [f"w{x}" for x in rng.integers(0, 5000, n)]


def made_up_texts():
    """Copies, near copies, shared passages, odd white space, and texts that are null, blank, short or long."""
    base, shared = passage(1, 120), passage(2, 30)
    edited = [list(base) for _ in range(12)]
    for i, x in enumerate(edited):
        x[5 * i] = "changed"
        x[60] = f"edit{i % 3}"
    return [" ".join(base), " ".join(base), " ".join(base).upper(), *(" ".join(x) for x in edited),
            " ".join(passage(3, 50) + shared + passage(4, 9)), "\n".join(shared + passage(5, 40)),
            " ".join(shared[3:16]), " ".join(shared[:12]), "a b c", "a b  c", "A\x0bb c", "a b c d", None, "", " \t\n", "x",
            "café noir 日本 \U0001f642", "\x1c", "z" * 300_000, " ".join(passage(6, 40_000)),
            " ".join(["same"] * 500), " ".join(["same"] * 30)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts()
    rows = [(7 * i - 20, t, "en", ["a", "b", None, "é"][i % 4], 1, "x", 1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_repeats_match_brute_force(docs, texts, empty):
    first, cut = {}, {d: WORD.findall(t or "") for d, t in texts.items()}
    for d in sorted(cut):
        for i in range(len(cut[d]) - 12):
            first.setdefault(tuple(cut[d][i:i + 13]), d)
    want = {}
    for d, x in cut.items():
        gone = set()
        for i in range(len(x) - 12):
            if first[tuple(x[i:i + 13])] < d:
                gone |= set(range(i, i + 13))
        want[d] = (len(x), len(gone), " ".join(w for i, w in enumerate(x) if i not in gone))
    assert {r[0]: tuple(r)[1:] for r in remove_repeats(docs).collect()} == want
    assert sum(w[1] for w in want.values()) > 500
    assert remove_repeats(empty).count() == 0


def linked(texts, percent=75):
    sets = {}
    for d, t in texts.items():
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in WORD.findall(t or "")]
        sets[d] = {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))}
    root = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {d: (len(s), root[d]) for d, s in sets.items()}


def test_similar_documents_match_brute_force(docs, texts, empty):
    want = linked(texts)
    assert {r[0]: tuple(r)[1:] for r in link_documents(docs).collect()} == want
    assert len({x[1] for x in want.values()}) < len(want) - 10
    assert link_documents(empty).count() == 0


def test_similar_documents_in_chains_and_at_the_threshold(spark):
    """Each text shares six of eight shingles' union with its neighbours, exactly 75 percent, and less beyond."""
    words = [f"u{i}" for i in range(60)]
    rows = [(i, " ".join(words[i:i + 11])) for i in range(40)]
    got = {r[0]: r[2] for r in link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == dict.fromkeys(range(40), 0)
    rows = [(i, " ".join(words[i:i + 10])) for i in range(40)]
    got = {r[0]: r[2] for r in link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i for i in range(40)}


def test_tree_encoding_equals_encoding_at_once():
    coder = TreeCoder(read_ranks(tokenizer("byte_bpe_50k.tiktoken")), leaf=4)
    rng = np.random.default_rng(3)
    parts = ["a", "b", " ", "  ", "\n", "'s", " the", "é", "日", "1", "!", "\x1c", "\t", "ing", "\U0001f642", "'"]
    for _ in range(1500):
        text = "".join(rng.choice(parts, rng.integers(0, 50)))
        ids = coder.encode(text)
        assert ids.tolist() == coder.coder.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_encoded_documents_round_trip(docs, texts, empty):
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    got = {r.doc_id: r for r in decode_tokens(encode_texts(docs, ranks), ranks).collect()}
    coder = TreeCoder(read_ranks(ranks)).coder
    for d, t in texts.items():
        assert bytes(got[d].decoded) == (t or "").encode()
        assert got[d].tokens == coder.encode_ordinary(t or "")
    assert encode_texts(empty, ranks).count() == 0


@pytest.mark.parametrize("most", [0, 1, 900, 10**12])
@pytest.mark.parametrize("n", [0, 1, 2, 700])
def test_elias_fano_round_trip(most, n):
    values = np.sort(np.random.default_rng(n).integers(0, most + 1, n))
    code = EliasFano(EliasFano.encode(values))
    assert code.values().tolist() == values.tolist()
    assert [code.select(i) for i in range(0, n, 50)] == values[::50].tolist()


def test_token_files_match_the_tokenizer(spark, docs, texts, empty, workdir):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    write_tokens(docs, path, f"{workdir}/tokens")
    got, at = {r.doc_id: r for r in read_tokens(spark, f"{workdir}/tokens").collect()}, 0
    for d in sorted(texts):
        ids = [*plain.encode(texts[d] or "", add_special_tokens=False).ids, 1]
        assert (got[d].start, bytes(got[d].ids)) == (at, np.array(ids, "<u4").tobytes())
        at += len(ids)
    some = [*sorted(texts)[::3], max(texts), min(texts) - 1, min(texts) + 1, max(texts) + 1]
    found = find_tokens(spark, f"{workdir}/tokens", some).collect()
    assert sorted(found) == sorted(got[d] for d in set(some) & set(texts))
    assert find_tokens(spark, f"{workdir}/tokens", []).count() == 0
    write_tokens(empty, path, f"{workdir}/none")
    assert read_tokens(spark, f"{workdir}/none").count() == find_tokens(spark, f"{workdir}/none", [1]).count() == 0


def test_fingerprints(docs, texts, empty):
    got, order = {r.doc_id: r for r in compare_edits(docs).collect()}, sorted(texts)
    for d, after in zip(order, order[1:] + order[:1], strict=True):
        text, following = texts[d] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (got[d].n_chars, got[d].edited_text) == (len(text), edited)
        assert got[d].fingerprint == fingerprint(text) and got[d].edited_fingerprint == fingerprint(edited)
        assert 0 <= got[d].near_next <= 1 and (got[d].near_edited == 1) == (text == edited)
    assert compare_edits(empty).count() == 0


def test_prefix_hashes_answer_spans():
    a, b = PrefixHashes("xx" + "abc" * 50 + "q"), PrefixHashes("abc" * 50 + "r")
    assert a.common(2, b, 0) == 150 and a.common(0, b, 0) == 0 and a.common(5, b, 0) == 147
    assert a.spans(2, 5) == b.spans(3, 6) != b.spans(4, 7)
    assert 0.4 < likeness(fingerprint("a" * 100), fingerprint("a" * 50 + "b" * 50)) <= 0.5


def test_likeness_counts_equal_spans_wherever_they_lie():
    for middle in (" ".join(passage(7, 300)), "the quick brown fox jumps over it " * 60):
        text = "begin " + middle + " end"
        near = "started with " + middle + " stop"
        assert likeness(fingerprint(text), fingerprint(near)) > 0.9
    first, second, other = (" ".join(passage(seed, 200)) for seed in (8, 9, 10))
    assert 0.9 < likeness(fingerprint(f"{first} {second}"), fingerprint(f"{second} {first}")) < 1
    # A span counts only as often as both texts have it, and different texts hold next to nothing in common.
    assert likeness(fingerprint(f"{other} {first} {other}"), fingerprint(f"{first} {first} {first}")) < 0.4
    assert likeness(fingerprint(first), fingerprint(other)) < 0.05
    words = passage(11, 4000)
    changed = " ".join("new" if i % 40 == 0 else x for i, x in enumerate(words))
    assert likeness(fingerprint(" ".join(words)), fingerprint(changed)) > 0.5


def test_shards_are_even_gapless_and_keep_equal_texts(docs, texts, empty, spark):
    rows = shard_documents(docs, 3).collect()
    assert {r.doc_id: r["size"] for r in rows} == {d: len((t or "").encode()) + 1 for d, t in texts.items()}
    many = spark.createDataFrame([(i, " ".join(passage(i // 2, 40))) for i in range(4000)], "doc_id long, text string")
    by_shard, by_text = defaultdict(list), defaultdict(set)
    for r in shard_documents(many, 5).collect():
        by_shard[r.shard].append(r)
        by_text[r.text].add(r.shard)
    sizes = [sum(r["size"] for r in x) for x in by_shard.values()]
    assert len(sizes) == 5 and max(sizes) < 1.01 * min(sizes)
    assert all(sorted(r.slot for r in x) == list(range(len(x))) for x in by_shard.values())
    assert all(len(x) == 1 for x in by_text.values())
    assert shard_documents(empty).count() == 0


def test_mix_meets_targets_and_repeats(spark, docs, texts, empty):
    sizes, taken = mix(docs, block_words=8)
    words = defaultdict(int)
    for r in taken.collect():
        words[r.doc_id] += r.words
    by_source = defaultdict(lambda: [0, 0, 0.0])
    for r in sizes.collect():
        assert r["size"] == len(WORD.findall(texts[r.doc_id] or "")) and words[r.doc_id] <= 3 * r["size"]
        by_source[r.source][0] += r["size"]
        by_source[r.source][1] += words[r.doc_id]
        by_source[r.source][2] = r.target
    assert all(abs(taken - target) <= 8 and target <= 3 * size for size, taken, target in by_source.values())
    assert round(sum(x[2] for x in by_source.values())) == sum(x[0] for x in by_source.values())
    again = defaultdict(int)
    for r in mix(docs.repartition(5), block_words=8)[1].collect():
        again[r.doc_id] += r.words
    assert again == {d: n for d, n in words.items() if n}
    mixed = mixed_documents(docs, block_words=8)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == sum(words.values())
    assert mix(empty)[0].count() == mix(empty)[1].count() == 0


def test_languages_are_told_apart_on_held_out_rows(spark, empty, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = identify(docs.filter("doc_id % 4 = 1"), docs.filter("doc_id % 4 != 1")).collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.97 * len(found)
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 !?", "x"), (4, "the", "x")],
                                "doc_id long, text string, score string")
    got = {r.doc_id: r for r in identify(odd, docs).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and got[4].lang_pred != "und"
    assert {r.lang_pred for r in identify(odd, empty).collect()} == {"und"}
    assert identify(empty, docs).count() == 0


def test_the_only_language_of_a_family_is_named(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").filter("lang in ('en', 'de', 'fr')")
    found = identify(docs.filter("doc_id % 4 = 1"), docs.filter("doc_id % 4 != 1")).collect()
    assert {r.lang_pred for r in found} == {"en", "de", "fr"}
    assert sum(r.lang == r.lang_pred for r in found) > 0.97 * len(found)


@pytest.mark.parametrize("n", [60, 4000, 160_000])
def test_likeness_does_not_depend_on_length(n):
    """Likeness beside the true share of equal words, after one word in a hundred is changed, and after half are."""
    own, other = passage(11, n), passage(12, n)
    edited = list(own)
    for i in range(50, n, 100):
        edited[i] = "changed"
    mark = fingerprint(" ".join(own))
    assert 0.8 < likeness(mark, fingerprint(" ".join(edited))) < 1
    assert likeness(mark, fingerprint(" ".join(other))) < 0.05
    # Of a half that moved, the spans across its borders are lost, which only a short text shows.
    assert abs(likeness(mark, fingerprint(" ".join(other[n // 2:] + own[:n // 2]))) - 0.5) < 0.1 + 8 / n
    assert len(mark) < 6000


def test_frequent_shingles_are_counted_over_many_batches():
    """Counts that a task passes on for shingles that come back after more others than it counts at once."""
    import pyarrow as pa
    from tidemark.llm import jaccard
    common = " ".join(passage(20, 30))
    texts = [common if i % 20 == 0 else " ".join(passage(100 + i, 3000)) for i in range(200)]
    batches = [pa.RecordBatch.from_pydict({"doc_id": [i], "text": [t]}) for i, t in enumerate(texts)]
    rows = [r for b in jaccard._describe(5)(iter(batches)) for r in b.to_pylist()]
    want = set(jaccard.shingle_sets(pa.array([common]))[0].view(np.int64).tolist())
    assert {r["shingle"]: r["times"] for r in rows if r["shingle"] is not None and r["shingle"] in want} == dict.fromkeys(want, 10)


def test_shared_shingles_are_found_in_little_memory():
    """Sorting all shingles of a range at once took more than twice the memory that they take themselves."""
    import tracemalloc
    from tidemark.llm import exchange, jaccard
    from tidemark.llm.words import Words
    rng, n, rows = np.random.default_rng(3), 20_000, []
    common = rng.integers(0, 2**63, 50, dtype=np.uint64)
    for doc in range(40):
        hashes = np.concatenate([common, rng.integers(0, 2**63, n - 50, dtype=np.uint64)])
        rows += exchange.route(Words(hashes, np.array([0, n])), np.full(n, 7), np.array([doc]), 1, 32).to_pylist()
    tracemalloc.start()
    out = [r for b in jaccard._shared(1)(rows) for r in b.to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    hashes, nodes, places = exchange.received(out, 64)
    assert not rows
    found = set(zip((hashes & np.uint64(0xFFFFFFFF)).tolist(), nodes.tolist(), places.tolist(), strict=True))
    want = {(int(h) & 0xFFFFFFFF, doc, 7 << 32 | 40) for h in common for doc in range(40)}
    assert want <= found and len(found) < len(want) + 400  # 32 bits of different hashes may be equal
    assert peak < 40 * 40 * n
