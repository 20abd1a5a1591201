"""Removed passages against a table of all 50-byte strings."""

import random

from zonescore.llm.repeats import without_repeats


def plain(rows):
    first = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first[data[i:i + 50]] = min(doc_id, first.get(data[i:i + 50], doc_id))
    out = set()
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < doc_id:
                gone[i:i + 50] = [True] * 50
        spans = [i for i, (a, b) in enumerate(zip([False] + gone, gone + [False])) if a != b]
        out.add((doc_id, len(data), tuple(zip(spans[::2], spans[1::2])), bytes(b for b, g in zip(data, gone) if not g)))
    return out


def corpus():
    rng = random.Random(8)
    letters = "abcdefghij é"

    def text(n):
        return "".join(rng.choices(letters, k=n))

    passages = [text(n) for n in (49, 50, 51, 70, 120, 400)] + ["x" * 90, "ab" * 60]
    rows = [(i, "".join(rng.choice([text(rng.randint(0, 80)), rng.choice(passages)]) for _ in range(rng.randint(1, 8))))
            for i in range(250)]
    rows += [(i + 1000, rows[i][1]) for i in range(0, 60, 7)] + [(2000 + i, passages[4] + text(3)) for i in range(30)]
    return rows + [(-5, passages[5][10:300]), (5000, None), (5001, ""), (5002, "short"), (5003, "y" * 3000), (5004, "y" * 60)]


def found(docs):
    return {(r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in without_repeats(docs).collect()}


def test_every_repeated_string_goes(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, start int, runs int")
    expected = plain(rows)
    assert found(docs) == expected
    assert found(docs.repartition(40)) == expected


def test_texts_longer_than_a_block(spark, monkeypatch):
    rows = [(1, "".join(random.Random(2).choices("abcdefgh", k=(1 << 20) + 500)))]
    rows.append((2, "zz" + rows[0][1][(1 << 20) - 300:] + "q"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r[0], r[2]) for r in found(docs)} == {(1, ()), (2, ((2, 802),))}


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert found(spark.createDataFrame([], schema)) == set()
    assert without_repeats(spark.createDataFrame([(1, "a" * 60)] * 2, schema)).count() == 2


def test_documents_without_an_id_stay_whole(spark):
    passage = "a passage of more than fifty bytes that several documents share"
    docs = spark.createDataFrame([(None, passage), (None, passage), (3, passage), (4, passage)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, len(r.kept)) for r in without_repeats(docs).collect()) == [
        (0, len(passage)), (0, len(passage)), (3, len(passage)), (4, 0)]
