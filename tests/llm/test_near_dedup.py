"""Near copies against a comparison of all pairs."""

import random
import re

from zonescore.llm.links import connected
from zonescore.llm.near_dedup import near_copies
from zonescore.llm.shingles import shingle_set, word_hashes


def plain_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def plain_groups(rows, width):
    sets = {i: plain_set(t, width) for i, t in rows}
    group = {i: i for i, _ in rows}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {(i, len(sets[i]), top(i), top(i) == i) for i in ids}


def corpus():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)]
    rows, common = [], [rng.choice(vocabulary) for _ in range(30)]
    for base in range(60):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(3, 150))]
        for _ in range(rng.randint(1, 6) if base else 120):
            near = list(words)
            for _ in range(rng.randint(0, 3)):
                near[rng.randrange(len(near))] = rng.choice(vocabulary)
            rows.append(" ".join(near + (common if base % 3 else [])))
    rows += [None, "", " \t", "One", "one", "ONE two", "É", "é", "a\x0bb\nc  d", "a b c d"]
    rng.shuffle(rows)
    return [(3 * i + 1, t) for i, t in enumerate(rows)]


def test_groups_match_all_pairs(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, 7, 7) for i, t in rows], "doc_id long, text string, id long, set_key long")
    for width in (4, 5):
        assert {tuple(r) for r in near_copies(docs, width).collect()} == plain_groups(rows, width)


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_words_of_long_texts_do_not_depend_on_their_place(monkeypatch):
    text = "alpha Beta  gamma\n" * 50
    whole = list(word_hashes(text))
    assert len(set(whole)) == 3 and whole[:3] == list(word_hashes("alpha beta gamma"))
    monkeypatch.setattr("zonescore.llm.shingles.BLOCK", 64)
    assert list(word_hashes(text)) == whole
    assert len(shingle_set("a b a b a b", 2)) == 2


def test_connected_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (61, 60)]
    found = {r.id: r.smallest for r in connected(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 60: 60, 61: 60}


def test_rows_without_an_id_join_equal_sets(spark):
    rows = [(None, "one two three four"), (8, "One two three four"), (None, "five six"), (None, None)]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (0, 0, True), (0, 8, False), (8, 8, True)]
