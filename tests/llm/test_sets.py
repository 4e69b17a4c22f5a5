"""Near duplicates, fingerprints, mixing, packing, URLs and vectors."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logingest.llm.components import component_labels
from logingest.llm.fingerprints import compare_with_next, similar_documents
from logingest.llm.mixing import choose_large, mix_sources, repeat_by_mix, route, source_targets
from logingest.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from logingest.llm.packing import WordTokenizer, best_fit_decreasing, pack_documents
from logingest.llm.url_filter import judge_urls, link_edges
from logingest.llm.vector_search import nearest_vectors


def test_component_labels(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7), (None, 3)]
    labels = dict(map(tuple, component_labels(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert labels == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def near_copies(rng):
    """Groups of texts with a few words changed, and unrelated texts."""
    texts = []
    for _ in range(25):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randint(1, 120))]
        for _ in range(rng.randint(1, 6)):
            texts.append(" ".join(words))
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(400)}"
    return texts


def classes_by_all_pairs(texts, width):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, label))]


@pytest.mark.parametrize("block_shingles", [1 << 18, 100])
def test_near_duplicates_against_all_pairs(spark, block_shingles):
    texts = near_copies(random.Random(5)) + [None, "", "one", "ONE"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicate_classes(docs, width=4, block_shingles=block_shingles).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_shingles, r.component_id) for r in found] == classes_by_all_pairs(texts, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicates_of_odd_rows(spark, documents):
    assert near_duplicate_classes(documents).count() == documents.count()
    kept = drop_near_duplicates(documents)
    ids = [row.doc_id for row in kept.collect() if row.doc_id is not None]
    assert kept.columns == documents.columns and len(ids) == len(set(ids)) and 7 not in ids
    assert similar_documents(documents.limit(0)).count() == 0


def test_fingerprints(spark, documents):
    rows = sorted(((r.doc_id, r.text or "") for r in documents.collect()), key=lambda r: (r[0] is None, -(r[0] or 0), r[1].encode()))
    want = []
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        cut = len(text) // 3
        want.append((str(doc_id), len(text), hashlib.sha256((text[:len(text) - cut] + following[:cut]).encode()).hexdigest()))
    found = compare_with_next(documents).collect()
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256) for r in found) == sorted(want)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)
    assert compare_with_next(documents.limit(0)).count() == 0


def test_targets_and_routes():
    assert source_targets({"b": 100, None: 100, "a": 10}) == {"a": 20.0, "b": pytest.approx(295 / 3), None: pytest.approx(590 / 3)}
    # The shared pattern goes where the single one cannot reach the quota.
    flows = route({0: (100, ["a"]), 1: (100, ["a", "b"])}, {"a": 100, "b": 100}, 2)
    assert flows == {0: {"a": 100}, 1: {"a": 0, "b": 100}}


def test_mixing(spark, documents):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randint(0, 60), f"s{i % 4}") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, F.array("source"))
    found = mixed.collect()
    assert sorted(map(str, mix_sources(docs, F.array("source")).collect())) == sorted(map(str, found))
    sizes = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in ("s0", "s1", "s2", "s3")}
    for source, target in source_targets(sizes).items():
        assert abs(sum(r.taken for r in found if r.sources == [source]) - target) <= 10
    assert all(r.taken <= 2 * r["size"] for r in found)
    assert repeat_by_mix(docs, F.array("source")).count() == sum(r.copies for r in found)
    assert mix_sources(documents, F.array("source")).count() == documents.count()
    assert repeat_by_mix(documents.limit(0), F.array("source")).columns == documents.columns


def test_mixing_around_a_large_document(spark):
    rows = [(0, "w " * 3000)] + [(i, "w " * 10) for i in range(1, 601)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    takes = set()
    for seed in range(6):
        found = mix_sources(docs, F.array(F.lit("s")), share=0.5, seed=seed).collect()
        assert abs(sum(r.taken for r in found) - 4500) <= 5
        takes.add(next(r.copies for r in found if r.doc_id == 0))
    assert takes == {0, 1}


def test_choice_of_large_documents():
    assert choose_large([60, 40, 30], [0.5] * 3, 70, 130, 0) == [1, 2]
    assert choose_large([10] * 5, [0.5] * 5, 29, 50, 0) == [0, 1, 2]
    assert choose_large([100], [0.9], 50, 150, 50) == []


def test_best_fit_decreasing():
    assert best_fit_decreasing([3, 7, 5, 2, 3], 10) == [(0, 7), (0, 0), (1, 0), (1, 8), (1, 5)]


def test_packing_round_trip(spark, documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["It's 12.5% (THE end)... \"Yes!\" x'. a\tb", "İΣ é́x <|endoftext|>!", "word, " * 5000, None, "",
             "a<|ENDOFTEXT|> <|STARTOFTEXT|>", "DENİZİ. İ!\"", "i\u0307."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    pieces = pack_documents(docs).toPandas()
    for doc_id, text in enumerate(texts):
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    placed = pieces.sort_values(["sequence_id", "offset"])
    assert (placed.offset == placed.groupby("sequence_id").length.cumsum() - placed.length).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 2048
    assert pack_documents(documents).select("doc_id").distinct().count() == documents.select("doc_id").distinct().count()
    assert pack_documents(documents.limit(0)).count() == 0


def test_closing_punctuation():
    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # The last two letters are normalised to a letter and a mark.
    texts = ["Words, WORDS words... words!", "\u0958. x", "\u0958\ufb1d?!"]
    found = [ids.tolist() for ids in tokenizer.encode(pa.array(texts))]
    assert found == [tokenizer.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert set(tokenizer.recent.newer) >= {"words", ",", "...", "\u0958."}
    assert not {"words,", "WORDS"} & set(tokenizer.recent.newer)


def test_url_verdicts(spark):
    rules = spark.createDataFrame([("example", "/", "allow"), ("bad.example", "/x", "block"), ("test", "/b", "block")],
                                  "host string, path string, verdict string")
    urls = ["http://A.bad.example/xy?q#f", "https://ok.example/x", "http://site.test/b/1", "http://mirror.invalid/1", "http://free.invalid/",
            "http://www.mirror.invalid/1/?utm_source=a", "http://x.example", None, "no address"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    links = spark.createDataFrame([("http://mirror.invalid/1", "http://site.test/b/1"), ("http://free.invalid/", "https://ok.example/x"),
                                   ("http://free.invalid/", "http://site.test/b/2")], "url string, target string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules, links).collect()}
    assert found == {
        0: ("a.bad.example", "/xy", "bad.example/x", "block"), 1: ("ok.example", "/x", "example/", "allow"),
        2: ("site.test", "/b/1", "test/b", "block"), 3: ("mirror.invalid", "/1", None, "block"), 4: ("free.invalid", "/", None, "allow"),
        5: ("www.mirror.invalid", "/1/", None, "block"), 6: ("x.example", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow")}


def test_relative_links(spark):
    # Pages and links are made up for the test.
    targets = {"index.html": "http://a.test/x/index.html", "../a": "http://a.test/a", "?page=2": "http://a.test/x/y?page=2",
               "//b.test/c": "http://b.test/c", "/d/./e/..": "http://a.test/d/", "../../../f?g=../h": "http://a.test/f?g=../h",
               "https://c.test/i": "https://c.test/i", "#top": "http://a.test/x/y?z=1#top", "mailto:a@b.test": None}
    pages = spark.createDataFrame([("http://a.test/x/y?z=1", f'<link rel="canonical" href="{t}">') for t in targets], "url string, html string")
    assert sorted(r.target for r in link_edges(pages).collect()) == sorted(t for t in targets.values() if t)
    pages = spark.createDataFrame([(0, "http://bad.test/1", '<link rel="canonical" href="index.html">'), (1, "http://good.test", '<link rel="canonical" href="index.html">'),
                                   (2, "no host", "")], "page_id long, url string, html string")
    rules = spark.createDataFrame([("bad.test", "/", "block")], "host string, path string, verdict string")
    assert {r.page_id: r.verdict for r in judge_urls(pages, rules, link_edges(pages)).collect()} == {0: "block", 1: "allow", 2: "allow"}


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(7)
    vectors = {i: rng.standard_normal(24).astype(np.float32) for i in range(600)}
    vectors[10] = vectors[11] = vectors[0]
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_vectors(table, table.where("vec_id % 50 = 0"), index_block=100, query_block=5).collect()
    hits = 0
    for query in range(0, 600, 50):
        q = vectors[query].astype(float)
        scores = sorted((-float(v.astype(float) @ q / np.linalg.norm(v.astype(float)) / np.linalg.norm(q)), i) for i, v in vectors.items() if i != query)
        own = sorted((r.rank, r.vec_id) for r in found if r.query_id == query)
        assert [rank for rank, _ in own] == [1, 2, 3, 4, 5]
        hits += len({i for _, i in own} & {i for _, i in scores[:5]})
    assert hits >= 0.9 * 60 and [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 0][:2] == [10, 11]
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0
