"""Tree search against scoring every document. Texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from zonescore.llm import lexical_search
from zonescore.llm.lexical_search import benchmark_sources, ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def every_document_scored(docs, items, k=10):
    vectors = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(bool(v) for _, v in vectors), sum(v.total() for _, v in vectors)
    holding = Counter(t for _, v in vectors for t in v)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    out = []
    for item, wanted in asked.items():
        found = []
        for i, v in vectors:
            m = 10 + 90 * v.total() * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                        * (10**9 * v[t] // (1000 * v[t] + 8 * m)) for t in wanted if v[t])
            if score > 0:
                found.append((-score, i is None, i))
        found.sort(key=lambda f: (f[0], f[1], f[2] or 0))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(found[:k], 1)]
    return sorted(out, key=str)


def run(spark, docs, items, **options):
    found = ranked_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                             spark.createDataFrame(items, "item_id long, text string"), **options)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted((tuple(r) for r in found.collect()), key=str)


@pytest.fixture
def corpus():
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "abcdefghij" for b in "éstuvw"]
    draw = lambda n: " ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=n))
    docs = [(i, draw(rng.choice([1, 5, 40, 200]))) for i in range(400)]
    docs += [(400 + i, docs[i % 3][1].upper()) for i in range(60)]  # copies tie
    docs += [(900, None), (901, ""), (902, "... --"), (None, docs[0][1]), (5, docs[7][1])]
    return docs, [(n, draw(12)) for n in range(15)] + [(20, None), (21, "!"), (3, "aé cs"), (22, "unknown words")]


def test_equal_to_scoring_every_document(spark, corpus):
    assert run(spark, *corpus) == every_document_scored(*corpus)


def test_small_trees_and_blocks_of_items(spark, corpus, monkeypatch):
    monkeypatch.setattr(lexical_search, "TERMS_TOGETHER", 30)
    monkeypatch.setattr(lexical_search, "TREE_CELLS", 500)
    assert run(spark, *corpus, k=3) == every_document_scored(*corpus, k=3)


def test_empty_tables(spark, corpus):
    docs, items = corpus
    assert run(spark, [], items) == [] == run(spark, docs, [])
    assert run(spark, [(1, None)], items) == []


def test_tables_of_a_folder(spark, corpus, tmp_path):
    docs, items = corpus
    spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted((tuple(r) for r in benchmark_sources(spark, str(tmp_path)).collect()), key=str) == every_document_scored(
        docs, items)
