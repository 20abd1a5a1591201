"""Prepare a corpus for training: score, deduplicate, mix and tokenise.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before
kept and ``folder`` holds the tables of the corpus. All but the last return rows
with the columns of ``docs``. Stages decide on rows: documents that share an id,
or have none, are told apart by their texts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescore.llm.byte_bpe import encoded
from zonescore.llm.exact_dedup import equal_texts
from zonescore.llm.mixing import mixed_documents
from zonescore.llm.near_dedup import near_copies
from zonescore.llm.toxicity import toxicity
from zonescore.session import broadcast_if_small, checkpointed, few_rows_at_a_time, new_run_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def told_apart(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with an id for each different row, and the column that now holds
    the ids of the corpus: doc_id itself, unless ids are missing or repeat."""
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs, "doc_id"
    corpus_id = "corpus_id"
    while corpus_id in docs.columns:
        corpus_id += "_"
    return docs.withColumn(corpus_id, F.col("doc_id")).withColumn(
        "doc_id", F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text")), corpus_id


def by_row(stage: Stage) -> Stage:
    """``stage`` with an id for each different row, whatever the ids of the corpus are."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        rows, corpus_id = told_apart(docs)
        return stage(spark, rows, folder).withColumn("doc_id", F.col(corpus_id)).select(*docs.columns)

    return run_stage


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``rejected``."""
    return docs.join(broadcast_if_small(checkpointed(rejected.select("doc_id").distinct())), "doc_id", "left_anti").select(
        *docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows, corpus_id = told_apart(docs)
    if corpus_id != "doc_id":
        ids = rows.select(F.col(corpus_id).alias("labelled"), F.col("doc_id").alias("id")).distinct()
        labels = labels.join(ids, F.col("doc_id") == F.col("labelled")).select(F.col("id").alias("doc_id"), "toxic")
    kept = without(rows, toxicity(rows, labels).where("predicted = 1"))
    return kept.withColumn("doc_id", F.col(corpus_id)).select(*docs.columns)


@by_row
def drop_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of equal texts."""
    groups = checkpointed(equal_texts(docs))
    kept = without(docs, groups.where("not kept"))
    repeated = groups.where("kept").groupBy("doc_id").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id"])


@by_row
def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return without(docs, near_copies(docs).where("not kept"))


@by_row
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix, written to the shared folder while
    Python tasks hold few texts at a time."""
    written = new_run_folder(spark, "tokens")
    with few_rows_at_a_time(spark):
        encoded(docs).select("doc_id", "ids").write.parquet(written)
    return spark.read.parquet(written)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_equal),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage's rows are
    written to the shared folder and read again by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = new_run_folder(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{n}")
        docs = spark.read.parquet(f"{written}/{n}")
    return docs
