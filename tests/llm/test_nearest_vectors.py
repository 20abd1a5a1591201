"""Index search against exact search."""

import numpy as np

from zonescore.llm.nearest_vectors import nearest

SCHEMA = "vec_id long, embedding array<float>, first int"


def exact(rows, queries, k):
    ids = np.array(sorted(rows))
    vectors = np.array([rows[i] for i in ids], np.float32).astype(float)
    out = {}
    for q in queries:
        scores = (vectors * vectors[ids == q]).sum(axis=1)
        order = [n for n in np.lexsort((ids, -scores)) if ids[n] != q][:k]
        out[q] = [(int(ids[n]), float(scores[n])) for n in order]
    return out


def search(spark, rows, queries, **options):
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    found = {}
    for r in nearest(vectors, vectors.where(vectors.vec_id.isin(queries)), **options).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def test_recall_and_scores(spark):
    rng = np.random.default_rng(4)
    rows = {i: rng.normal(size=32).astype(np.float32).tolist() for i in range(3000)}
    queries = list(range(0, 3000, 60))
    found, truth = search(spark, rows.items(), queries), exact(rows, queries, 20)
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in truth[q]}) for q in queries)
    assert hits >= 0.9 * 20 * len(queries)
    for q in queries:
        known = dict(exact(rows, [q], 3000)[q])
        assert all(score == known[i] for i, score in found[q])


def test_all_cells_give_the_exact_result_with_ties(spark, monkeypatch):
    monkeypatch.setattr("zonescore.llm.nearest_vectors.BLOCK_VECTORS", 50)
    monkeypatch.setattr("zonescore.llm.nearest_vectors.BLOCK_QUERIES", 4)
    rng = np.random.default_rng(5)
    rows = {i: [1.0, 2.0, 0.5, 3.0] if i % 3 == 0 else rng.normal(size=4).tolist() for i in range(400)}
    queries = list(range(0, 400, 20))
    assert search(spark, rows.items(), queries, share=1.0, codes=8, sample_rows=200) == exact(rows, queries, 20)


def test_unusable_vectors_take_no_part(spark):
    bad = [(1, None), (2, [0.0, 0.0]), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [1.0]), (9, [])]
    good = [(7, [1.0, 0.0]), (8, [0.5, 1.0]), (8, [0.5, 1.0]), (10, [-1.0, 0.0])]
    assert search(spark, bad + good, [1, 2, 7]) == {7: [(8, 0.5), (10, -1.0)]}
    assert search(spark, bad[:2], [1]) == {}
    assert search(spark, [], [1]) == {}
