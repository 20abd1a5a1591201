"""Codes and codebooks against comparing every part with every entry."""

import hashlib
import math

import numpy as np

from zonescore.llm.vector_codes import compressed, embedding_codes, restored

SCHEMA = "vec_id long, embedding array<float>, label int"


def all_compared(rows, parts=8, entries=16, rounds=6):
    """Codes and errors by id, and the codebooks, in plain whole numbers."""
    rows = sorted((i, [math.floor(4096 * float(np.float32(x))) for x in v]) for i, v, _ in rows)
    width = len(rows[0][1]) // parts
    cut = lambda v: [tuple(v[n * width:(n + 1) * width]) for n in range(parts)]
    vectors = [cut(v) for _, v in rows]
    books = [[v[p] for v in vectors[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))

    def nearest():
        return [[min((far(v[p], e), n) for n, e in enumerate(books[p])) for p in range(parts)] for v in vectors]

    for _ in range(rounds):
        found = nearest()
        for p in range(parts):
            for n in range(len(books[p])):
                own = [v[p] for v, f in zip(vectors, found) if f[p][1] == n]
                if own:
                    books[p][n] = tuple(sum(xs) // len(own) for xs in zip(*own))
    return {i: ("".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f)) for (i, _), f in zip(rows, nearest())}, books


def made_rows(n, width=16, seed=2):
    rng = np.random.default_rng(seed)
    rows = [(i * 3 % 1009, (rng.normal(size=width) * 0.01).round(3).tolist(), [None, 1, 2][i % 3]) for i in range(n)]
    return rows + [(2000 + i, rows[i % 5][1], 7) for i in range(40)]  # repeated vectors tie


def test_report_equals_comparing_everything(spark, tmp_path):
    rows = made_rows(300)
    odd = [(-1, None, 1), (-2, [float("nan")] * 16, 1), (-3, [None] * 16, 2), (-4, [1.0, float("inf")] * 8, 2), (-5, [], 1),
           (-6, [1e30] * 16, 1), (-7, [0.5], 1)]
    spark.createDataFrame(rows + odd, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    truth, books = all_compared(rows)
    label = {i: v for i, _, v in rows}
    sums = {v: sum(error for i, (_, error) in truth.items() if label[i] == v) for v in set(label.values())}
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    found = embedding_codes(spark, str(tmp_path))
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted((i, *truth[i], sums[label[i]], digest) for i in truth)


def test_other_sizes_and_restored_vectors(spark):
    rows = made_rows(60, width=6, seed=4)
    coded, books = compressed(spark.createDataFrame(rows, SCHEMA), parts=3, entries=100, rounds=2)
    truth, expected = all_compared(rows, 3, 100, 2)
    assert [[tuple(e) for e in book.tolist()] for book in books] == expected
    for row in coded.collect():
        assert "".join(f"{c:02x}" for c in row.codes) == truth[row.vec_id][0]
        off = np.array(row.vector) / 4096 - restored(row.codes, books)
        assert (off ** 2).sum() * 4096 ** 2 <= sum(row.distances) + 6 * (1 + 2 * max(row.distances) ** 0.5)


def test_few_repeated_and_no_rows(spark):
    few = [(2, [1.0, -1.0, 0.5], 1), (2, [1.0, -1.0, 0.5], 1), (None, [0.0, 0.0, 0.0], None)]
    coded, books = compressed(spark.createDataFrame(few, SCHEMA), parts=2)
    assert [book.shape for book in books] == [(3, 2), (3, 1)]
    assert [sum(row.distances) for row in coded.collect()] == [0, 0, 0]
    coded, books = compressed(spark.createDataFrame([(1, None, 1)], SCHEMA))
    assert coded.count() == 0 and books == []
