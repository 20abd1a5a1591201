"""Automaton matches against comparing every window. Texts are made up for the tests."""

import hashlib
import random
import re

import pytest

from zonescore.llm import decontamination
from zonescore.llm.decontamination import benchmark_matches, decontaminated, document_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string"


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def windows_compared(text, items, length, coverage=1.0):
    """Places of the words in windows, and the items found."""
    own, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        size = min(length, max(-int(-coverage * len(other) // 1), 1))
        known = {tuple(other[n:n + size]) for n in range(len(other) - size + 1)} if other else set()
        for n in range(len(own) - size + 1):
            if tuple(own[n:n + size]) in known:
                hit.update(range(n, n + size))
                found.add(str(item))
    return len(own), hit, sorted(found)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    draw = lambda n: " ".join(rng.choices(["ab", "Ba", "é1", "c"], k=n))
    items = [(n, draw(rng.choice([2, 4, 5, 9, 15]))) for n in range(12)] + [(12, None), (13, "--"), (3, "c c c c c c")]
    docs = [(n, draw(rng.choice([0, 1, 4, 30, 120]))) for n in range(150)]
    docs += [(200, None), (201, f"x, {items[4][1]}!! y"), (None, "c; C? c-c c c"), (5, docs[7][1])]
    return docs, items


@pytest.mark.parametrize("length, coverage, together", [(5, 1.0, 10**6), (3, 1.0, 20), (6, 0.5, 10**6)])
def test_equal_to_comparing_every_window(spark, corpus, monkeypatch, length, coverage, together):
    monkeypatch.setattr(decontamination, "WORDS_TOGETHER", together)
    docs, items = corpus
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"),
                              spark.createDataFrame(items, ITEMS), length, coverage).collect()
    assert len(found) == len(docs)
    for row in found:
        size, hit, names = windows_compared(row.text, items, length, coverage)
        assert (row.n_words, row["items"]) == (size, names)
        assert {n for span in row.spans for n in range(span.start, span.end)} == hit
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:]))


def test_removal_keeps_the_rest_of_the_text(spark):
    docs = [(1, "Before: One two, THREE four! After.", 7), (2, None, 8), (3, "one two three", 9), (4, "one two three four", 1),
            (5, "ß one two three four five; one two three four", 2)]
    kept = decontaminated(spark.createDataFrame(docs, "doc_id long, text string, spans int"),
                          spark.createDataFrame([(1, "one two three four")], ITEMS), length=4)
    assert kept.columns == ["doc_id", "text", "spans"]
    assert sorted(tuple(r) for r in kept.collect()) == [
        (1, "Before: ! After.", 7), (2, None, 8), (3, "one two three", 9), (4, "", 1), (5, "ß  five; ", 2)]


def test_empty_tables(spark, corpus):
    docs = spark.createDataFrame(corpus[0][:3], "doc_id long, text string")
    assert [r.spans for r in benchmark_matches(docs, spark.createDataFrame([], ITEMS)).collect()] == [[]] * 3
    assert benchmark_matches(docs.limit(0), spark.createDataFrame(corpus[1], ITEMS)).count() == 0


def test_report_of_a_folder(spark, corpus, tmp_path):
    docs, items = corpus
    items = items + [(30, docs[149][1] + " ab c"), (4, " ".join(["ab Ba"] * 8))]
    docs = docs + [(300, "say " + " ".join(["AB ba"] * 6))]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, ITEMS).write.parquet(f"{tmp_path}/benchmark.parquet")
    expected = []
    for doc, text in docs:
        size, hit, names = windows_compared(text, items, 10)
        expected.append((doc, size, len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), bool(hit)))
    found = document_contamination(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
