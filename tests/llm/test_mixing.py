"""Source mixing: targets against a plain loop, and totals near the targets."""

import random
from collections import defaultdict

import pytest

from zonescore.llm.mixing import mix, mixed_documents

SCHEMA = "doc_id long, text string, source string, size string, target string"


def plain_targets(sizes, share=1.5, weights=(5, 2, 1), most=2):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = share * sum(sizes.values()), set()
    while True:
        rest = [s for s in order if s not in full]
        left = total - sum(most * sizes[s] for s in full)
        over = {s for s in rest if left * weight[s] / sum(weight[r] for r in rest) > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else left * weight[s] / sum(weight[r] for r in rest) for s in order}
        full |= over


def corpus():
    rng = random.Random(5)
    names = ["a", "b", "c", "d", "é", "Z", None, ""]
    rows = [(i, " ".join("w" * rng.randint(1, 4) for _ in range(rng.randint(0, 60))),
             "a" if i % 3 == 0 else rng.choice(names), "1", "2") for i in range(3000)]
    return rows + [(9001, None, "a", None, None), (9002, "one\x0btwo three", "only", "", "")]


def test_targets_and_totals(spark):
    rows = corpus()
    sizes, longest = defaultdict(int), defaultdict(int)
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").replace("\x0b", " ").split(" ")) if text else 0
        longest[source] = max(longest[source], len((text or "").split(" ")))
    found = mix(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    targets = plain_targets(sizes)
    taken = defaultdict(int)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies
    for source, target in targets.items():
        assert abs(taken[source] - target) <= longest[source] / 2 + 1, source


def test_long_document_of_a_small_source_beside_a_large_source(spark):
    rows = [(i, "w", "large", "", "") for i in range(20_000)]
    rows += [(30_000 + i, "w " * (1000 if i == 2 else 1), "small", "", "") for i in range(5)]
    found = [r for r in mix(spark.createDataFrame(rows, SCHEMA), weights=(34, 1)).collect() if r.source == "small"]
    assert 890 < found[0].target < 910
    assert abs(sum(r.size * r.copies for r in found) - found[0].target) <= 501


def test_reruns_agree_and_mixed_rows_repeat(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    copies = {r.doc_id: r.copies for r in mix(docs).collect()}
    assert copies == {r.doc_id: r.copies for r in mix(docs.repartition(7)).collect()}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {i: n for i, n in copies.items() if n}


def test_empty_table_and_no_words(spark):
    assert mix(spark.createDataFrame([], SCHEMA)).collect() == []
    found = mix(spark.createDataFrame([(1, None, None, "", ""), (2, " ", None, "", "")], SCHEMA)).collect()
    assert [(r.size, r.target) for r in found] == [(0, 0.0)] * 2


def test_ids_in_two_sources_and_missing_ids(spark):
    rows = [(i // 2, f"w{i} w", "ab"[i % 2], "", "") for i in range(400)]
    mixed = mixed_documents(spark.createDataFrame(rows, SCHEMA)).groupBy("text").count().collect()
    assert max(r["count"] for r in mixed) == 2
    found = mix(spark.createDataFrame([(None, f"w{i}", "s", "", "") for i in range(100)] + [(1, "x", "t", "", "")], SCHEMA))
    assert abs(sum(r.copies for r in found.where("source = 's'").collect()) - found.where("source = 's'").first().target) <= 1
