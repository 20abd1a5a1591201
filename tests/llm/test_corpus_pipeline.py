"""Stages of the corpus on rows whose ids repeat or are missing, and on many rows."""

import pyarrow as pa

import corpus_pipeline
from corpus_pipeline import drop_equal, drop_near_copies, drop_toxic, encode, mix_sources
from zonescore.llm.toxicity import fold
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string"


def rows_of(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_equal_texts_are_dropped_by_row(spark):
    rows = [(1, "one text"), (1, "another text"), (2, "a longer  text"), (3, "a longer text"), (3, "its own"),
            (None, "no id"), (None, "no id either"), (None, "no id"), (4, "same row"), (4, "same row")]
    found = drop_equal(spark, spark.createDataFrame([(*r, "s") for r in rows], SCHEMA), "")
    assert found.columns == ["doc_id", "text", "source"]
    assert rows_of(found) == sorted(set(rows) - {(3, "a longer text")}, key=str)


def test_near_copies_and_mix_keep_rows_apart(spark):
    text = " ".join(f"word{i}" for i in range(200))
    other = " ".join(f"other{i}" for i in range(200))
    rows = [(1, text, "a"), (2, text + " end", "b"), (2, other, "a"), (None, "short one", "a"), (None, "short two", "b")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = rows_of(drop_near_copies(spark, docs, ""))
    assert len(found) == 4 and {t for _, t in found} >= {other, "short one", "short two"}
    mixed = mix_sources(spark, docs, "").groupBy("text").count().collect()
    assert all(r["count"] <= 2 for r in mixed)


def test_toxic_rows_without_an_id_are_dropped(spark, tmp_path):
    # "grobfu" is an insult made up for the test
    rows = [(i, f"ta ri mo ne{i % 7} " + ("grobfu grobfumo" if i % 4 == 0 else "sul ver"), "s") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, *_ in rows], "doc_id long, toxic int")
    labels.where(fold(F.col("doc_id")) != 2).write.parquet(f"{tmp_path}/labels.parquet")
    odd = [(None, "ta grobfu ri grobfumo", "s"), (None, "ta ri mo sul ver", "s"), (1, "mo grobfu ne grobfumo", "s")]
    found = rows_of(drop_toxic(spark, spark.createDataFrame(rows + odd, SCHEMA), str(tmp_path)))
    assert (None, "ta ri mo sul ver") in found and (1, rows[1][1]) in found
    assert not [t for _, t in found if "grobfu" in t]


def test_columns_named_like_working_columns_keep_their_values(spark, tmp_path):
    rows = [(i, f"ta ri mo ne{i % 7} " + ("grobfu grobfumo" if i % 4 == 0 else "sul ver"), "s", -i) for i in range(400)]
    spark.createDataFrame([(i, int(i % 4 == 0)) for i, *_ in rows], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    for more in ([], [(1, "sul ver ta", "s", 77)]):
        docs = spark.createDataFrame(rows + more, SCHEMA + ", corpus_id long")
        kept = drop_toxic(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert {tuple(r) for r in kept.collect()} == {r for r in rows + more if "grobfu" not in r[1]}


def test_tokens_are_made_of_few_texts_at_a_time(spark, monkeypatch):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([[batch.num_rows]] * batch.num_rows, pa.list_(pa.int32()))], ["doc_id", "ids"])

    monkeypatch.setattr(corpus_pipeline, "encoded", lambda docs: docs.mapInArrow(sizes, "doc_id long, ids array<int>"))
    found = encode(spark, spark.range(5000, numPartitions=1).withColumnRenamed("id", "doc_id"), "").collect()
    assert len(found) == 5000 and max(r.ids[0] for r in found) <= 1000
