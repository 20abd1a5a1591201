"""Toxicity scores on held-out documents with made-up insults."""

import math
import random
from collections import Counter, defaultdict

import pytest

from zonescore.llm.toxicity import DISCOUNT, ORDER, fold, gram_counts, log_ratios, model_tables, toxicity, word_ratios
from pyspark.sql import functions as F


def corpus(n=1600):
    rng = random.Random(11)
    parts = ["ta", "ri", "mo", "ne", "sul", "ver", "ing", "or"]
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(rng.randint(10, 200))]
        toxic = int(rng.random() < 0.15)
        for _ in range(3 * toxic):  # a made-up insult with varying endings
            words.insert(rng.randrange(len(words)), "grobfu" + rng.choice(parts) + rng.choice(parts))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = corpus()
    odd = [(90001, None), (90002, ""), (90003, " \n"), (90004, "GROBFUVERING grobfutari grobfumone"), (90004, "ta ri mo")]
    docs = spark.createDataFrame([(i, t, 0) for i, t, _ in rows] + [(*r, 1) for r in odd], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows], "doc_id long, toxic int").where(fold(F.col("doc_id")) != 2)
    found = toxicity(docs, labels).withColumn("held", fold(F.col("doc_id")) == 2).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in found)
    truth = {i: x for i, _, x in rows}
    held = [r for r in found if r.held and r.doc_id in truth]
    assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.98 * len(held)
    assert [r.predicted for r in found if r.doc_id == 90002] == [0]
    assert sorted(r.predicted for r in found if r.doc_id == 90004) == [0, 1]


def test_log_ratios_follow_the_formula(spark):
    texts = [("ab abc ba", 1), ("abc cab bb a", 0), ("ab cc", 0)]
    counts = {c: Counter() for c in (0, 1)}
    for text, toxic in texts:
        for word in set(text.split()):
            padded = " " * (ORDER - 1) + word + " "
            counts[toxic].update(padded[i:i + ORDER] for i in range(len(word) + 1))
    grams = set(counts[0]) | set(counts[1])

    def shared(gram):
        if not gram:
            return 1 / 1000
        longer = {g[-len(gram) - 1:] for g in grams}
        after = defaultdict(int)
        for g in longer:
            if g[1:-1] == gram[:-1]:
                after[g[-1]] += 1
        total = sum(after.values())
        return (after[gram[-1]] - DISCOUNT + DISCOUNT * len(after) * shared(gram[1:])) / total

    def p(gram, toxic):
        after = {g: n for g, n in counts[toxic].items() if g[:-1] == gram[:-1]}
        total = sum(after.values())
        if not total:
            return shared(gram[1:])
        return max(after.get(gram, 0) - DISCOUNT, 0) / total + DISCOUNT * len(after) / total * shared(gram[1:])

    found = log_ratios(gram_counts(spark.createDataFrame(texts, "text string, toxic int"))).collect()
    full = {r.gram: r.ratio for r in found if len(r.gram) == ORDER}
    assert full == {g: pytest.approx(math.log(p(g, 1) / p(g, 0))) for g in grams}


def test_every_gram_keeps_its_own_ratio(spark):
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyzé漢"
    texts = [(" ".join("".join(rng.choices(letters, k=7)) for _ in range(100)), i % 2) for i in range(60)]
    texts = spark.createDataFrame(texts, "text string, toxic int")
    ratio = {r.gram: r.ratio for r in log_ratios(gram_counts(texts)).collect()}
    tables = model_tables(texts)
    unseen = ["".join(rng.choices(letters, k=7)) for _ in range(6000)]
    for word in [w for r in texts.collect() for w in r.text.split()] + unseen:
        padded = " " * (ORDER - 1) + word + " "
        grams = [padded[i:i + ORDER] for i in range(len(word) + 1)]
        expected = sum(ratio.get(g, ratio.get(g[:-1], 0.0)) for g in grams)
        assert word_ratios(word, *tables) == pytest.approx([expected], abs=1e-4), word


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [(r.score, r.predicted) for r in toxicity(docs, none).collect()] == [(0.0, 0)] * 2
    assert toxicity(docs.limit(0), none).collect() == []
