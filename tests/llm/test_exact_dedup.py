"""Groups of equal texts against a plain count by normalised text."""

import hashlib
import re
from collections import defaultdict

from zonescore.llm import exact_dedup
from zonescore.llm.exact_dedup import RadixTrie, equal_texts

ROWS = [(7, "a b c"), (3, "abc"), (9, "a  b  c"), (8, "a\tb \nc  "), (2, None), (1, ""), (4, " \n"), (5, "abcd"),
        (6, "x" * 50_000), (10, "x" * 50_000), (11, "a bc"), (12, "abc\x1c")]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return {(doc_id, min(g)[1], len(g), min(g)[1] == doc_id, hashlib.sha256(key.encode()).hexdigest())
            for key, g in groups.items() for _, doc_id in g}


def test_groups_owners_and_digests(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in ROWS], "doc_id long, text string, digest string")
    assert {tuple(r) for r in equal_texts(docs.repartition(5)).collect()} == expected(ROWS)


def test_spilled_subtrees_are_merged(spark, monkeypatch):
    rows = [(i, f"{i % 7} text of a group") for i in range(200)]
    monkeypatch.setattr(exact_dedup, "TRIE_BYTES", 30)
    parts = [(len(t), t, t.encode(), len(t), i, 1) for i, t in rows]
    import pyarrow as pa
    table = pa.table({n: [p[k] for p in parts] for k, n in
                      enumerate(["n_bytes", "digest", "body", "n_chars", "doc_id", "members"])})
    found = [r for b in exact_dedup.owners_of(iter(table.to_batches(max_chunksize=9))) for r in b.to_pylist()]
    assert len(found) > 7 and sum(r["members"] for r in found) == 200
    assert {min(r["doc_id"] for r in found if r["digest"] == d) for d in {r["digest"] for r in found}} == set(range(7))


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert equal_texts(spark.createDataFrame([], schema)).collect() == []
    twice = equal_texts(spark.createDataFrame([(1, "a"), (1, "a")], schema)).collect()
    assert [(r.keep_id, r.group_size, r.kept) for r in twice] == [(1, 2, True)] * 2


def test_trie_splits_edges():
    trie = RadixTrie()
    words = [b"", b"team", b"test", b"te", b"tea", b"teams", b"x"]
    for n, word in enumerate(words):
        trie.node(word)[0] = n
    assert [trie.node(w)[0] for w in words] == list(range(len(words)))
    assert sorted(trie.drain()) == sorted(zip(words, range(len(words))))
    assert trie.held == 0


def test_rows_without_an_id(spark):
    rows = [(None, "a b"), (5, "ab "), (None, "ab"), (None, "c"), (None, " c"), (7, "d"), (None, "d")]
    found = equal_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in found) == [
        (0, 2, True), (0, 2, True), (5, 3, False), (5, 3, False), (5, 3, True), (7, 2, False), (7, 2, True)]
