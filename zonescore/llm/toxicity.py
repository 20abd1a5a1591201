"""Score documents for toxicity with two Kneser-Ney models of spelling.

One model has the character five-grams of words from toxic documents, the other
those from ordinary ones. Both fall back on the same shorter contexts, counted
over both classes by the different characters that precede them, so a rare
expression is judged by what it shares with known ones and not by its absence.
A document's log-likelihoods under the models are compared per character, as a
whole and for its most telling words, and a logistic regression on labelled
documents that the models have not seen turns the differences into a score.

The model keeps every gram of the labelled documents. It is broadcast as sorted
64-bit keys with their log-likelihood ratios, about 20 bytes for each different
gram, so its size follows the variety of spellings and not the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from zonescore.llm.memory import returns_memory
from zonescore.llm.shingles import scramble
from zonescore.session import broadcast_if_small, checkpointed

ORDER = 5
DISCOUNT = 0.75
CHARACTERS = 1000  # among which the shortest context deals its remaining probability
WHITE = r"[\x20\x09-\x0D]+"
THRESHOLD = 0.3
BLOCK = 1 << 20


def gram_counts(texts: DataFrame) -> DataFrame:
    """Five-grams of the words of ``texts`` (text, toxic 0/1), padded with spaces,
    and how often each class has them. Words are counted before they are cut, and
    once for each document, so that a repeated line has no more weight than one."""
    words = (texts.select(F.explode(F.array_distinct(F.split(F.lower("text"), WHITE))).alias("word"), "toxic")
             .where("word <> ''")
             .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")))
    padded = F.concat(F.lit(" " * (ORDER - 1)), "word", F.lit(" "))
    grams = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.char_length("word") + 1),
                                               lambda at: F.substring(padded, at, F.lit(ORDER)))).alias("gram"),
                         "toxic", "ordinary")
    return grams.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def shared_backoff(grams: DataFrame, order: int) -> DataFrame:
    """Probability of the last character of each gram of ``order`` characters
    after the others, from the number of different characters that precede the
    gram: columns tail and p. Shorter contexts smooth longer ones."""
    tail = F.substring("gram", ORDER - order + 1, order)
    longer = grams.select(F.substring("gram", ORDER - order, order + 1).alias("longer"), tail.alias("tail")).distinct()
    seen = longer.groupBy("tail").agg(F.count("*").alias("n"))
    context = F.substring("tail", 1, order - 1)
    totals = seen.groupBy(context.alias("context")).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
    seen = seen.withColumn("context", context).join(totals, "context")
    if order == 1:
        lower: Column = F.lit(1 / CHARACTERS)
    else:
        less = shared_backoff(grams, order - 1).select(F.col("tail").alias("shorter"), F.col("p").alias("lower"))
        seen = seen.join(less, F.substring("tail", 2, order - 1) == F.col("shorter"))
        lower = F.col("lower")
    p = (F.col("n") - DISCOUNT + DISCOUNT * F.col("kinds") * lower) / F.col("total")
    return seen.select("tail", p.alias("p"))


def log_ratios(grams: DataFrame) -> DataFrame:
    """Toxic over ordinary log-likelihood of each gram's last character, and, for
    grams that neither class has, of falling back after each context."""
    context = F.substring("gram", 1, ORDER - 1)
    kinds = [F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in ("toxic", "ordinary")]
    totals = grams.groupBy(context.alias("context")).agg(
        F.sum("toxic").alias("toxic_total"), F.sum("ordinary").alias("ordinary_total"), *kinds)

    def fallback(c):
        return F.when(F.col(f"{c}_total") > 0, DISCOUNT * F.col(f"{c}_kinds") / F.col(f"{c}_total")).otherwise(1.0)

    def p(c):
        own = F.when(F.col(f"{c}_total") > 0, F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.col(f"{c}_total"))
        return F.coalesce(own, F.lit(0.0)) + fallback(c) * F.col("p")

    backoff = shared_backoff(grams, ORDER - 1)
    full = (grams.withColumn("context", context).join(totals, "context")
            .join(backoff, F.substring("gram", 2, ORDER - 1) == F.col("tail"))
            .select("gram", F.log(p("toxic") / p("ordinary")).alias("ratio")))
    return full.union(totals.select("context", F.log(fallback("toxic") / fallback("ordinary"))))


class Ratios:
    """Log-likelihood ratios by gram key. The leading bits of a key tell where in
    the sorted keys to start looking for it."""

    def __init__(self, keys: np.ndarray, ratios: np.ndarray):
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.uint64(2**64 - 1))  # ends every search
        self.ratios = np.append(ratios[order], np.float32(np.nan))
        bits = max(1, len(keys).bit_length())
        self.shift = np.uint64(64 - bits)
        self.starts = np.searchsorted(self.keys, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Ratio of each key, not a number for those that the table lacks."""
        at = self.starts[keys >> self.shift]
        before = np.flatnonzero(self.keys[at] < keys)
        while len(before):
            at[before] += 1
            before = before[self.keys[at[before]] < keys[before]]
        return np.where(self.keys[at] == keys, self.ratios[at], np.float32(np.nan))


def gram_keys(characters: list[np.ndarray]) -> np.ndarray:
    """64-bit key of the gram that the arrays spell, one array for each place. Three
    code points fit into a key as they are; the others are mixed in after them."""
    def packed(columns: list[np.ndarray]) -> np.ndarray:
        together = columns[0]
        for column in columns[1:]:
            together = together << np.uint64(21) | column
        return together

    return scramble(scramble(packed(characters[:3])) ^ packed(characters[3:]))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


def model_tables(texts: DataFrame) -> tuple[Ratios, Ratios]:
    """Log-likelihood ratios of all grams that either class has, and of all contexts."""
    @returns_memory
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = batch.column("gram").to_pylist()
            lengths = np.array([len(g) for g in grams])
            keys = np.empty(len(grams), np.uint64)
            for length in (ORDER, ORDER - 1):
                rows = np.flatnonzero(lengths == length)
                if len(rows):
                    spelled = code_points("".join(grams[r] for r in rows)).reshape(-1, length)
                    keys[rows] = gram_keys(list(spelled.T))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(lengths == ORDER), batch.column("ratio")],
                                             ["key", "full", "ratio"])

    ratios = log_ratios(checkpointed(gram_counts(texts))).withColumn("ratio", F.col("ratio").cast("float"))
    found = ratios.mapInArrow(spell, "key long, full boolean, ratio float").toArrow()
    keys, full, ratio = (found.column(c).to_numpy() for c in ("key", "full", "ratio"))
    return tuple(Ratios(keys[part].view(np.uint64), ratio[part]) for part in (full, ~full))


def word_ratios(text: str, grams: Ratios, contexts: Ratios) -> np.ndarray:
    """Log-likelihood ratio of each word of a lower-case text, with its end."""
    spelled = code_points(f" {text} ")
    white = (spelled == 32) | ((spelled >= 9) & (spelled <= 13))
    spelled = np.where(white, np.uint64(32), spelled)
    place = np.arange(len(spelled))
    start = np.maximum.accumulate(np.where(white, place, 0))
    used = np.flatnonzero(~white | np.concatenate([[False], ~white[:-1]]))  # characters and the end of each word
    if not len(used):
        return np.empty(0)
    begin = np.where(white[used], start[used - 1], start[used])
    before = [np.where(used - back > begin, spelled[np.maximum(used - back, 0)], np.uint64(32))
              for back in range(ORDER - 1, 0, -1)]
    ratio = grams.find(gram_keys([*before, spelled[used]]))
    unseen = np.flatnonzero(np.isnan(ratio))
    ratio[unseen] = np.nan_to_num(contexts.find(gram_keys([b[unseen] for b in before])))
    return np.add.reduceat(ratio, np.flatnonzero(np.diff(begin, prepend=-1)), dtype=np.float64)


def features(docs: DataFrame, tables: tuple[Ratios, Ratios]) -> DataFrame:
    """doc_id and what the two models say about the document: the difference of
    their log-likelihoods per character, and that of the three most telling
    different words, the least of them last."""
    model = docs.sparkSession.sparkContext.broadcast(tables)

    def compare(text: str) -> list[float]:
        words = [word_ratios(block, *model.value) for block in blocks(text)]
        ratios = np.concatenate(words) if words else np.empty(0)
        top = np.unique(ratios)[:-4:-1]  # equal words have equal ratios
        return [float(ratios.sum()) / max(1, len(text)), *map(float, top), *[0.0] * (3 - len(top)), np.log1p(len(ratios))]

    @returns_memory
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [compare(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.float64()))],
                                             ["doc_id", "features"])

    schema = StructType([docs.schema["doc_id"], StructField("features", ArrayType(DoubleType()))])
    return docs.select("doc_id", F.lower("text").alias("text")).mapInArrow(measure, schema)


def blocks(text: str) -> Iterator[str]:
    """The whole text in pieces that end between words where they can."""
    at = 0
    while at < len(text):
        end = text.find(" ", at + BLOCK) if len(text) > at + BLOCK else len(text)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end


def fold(doc_id: Column) -> Column:
    """A fixed quarter of the documents for each of 0 to 3."""
    return F.crc32(doc_id.cast("string")) % 4


def toxicity(docs: DataFrame, labels: DataFrame, held_out: int = 2) -> DataFrame:
    """How likely each document is to be labelled toxic.

    Takes doc_id and text of ``docs`` and doc_id and toxic of ``labels``; other
    columns are ignored. Labels of the fold ``held_out`` are never used; the
    fold after it calibrates the score, the others train the models. Returns
    doc_id, score (0 to 1) and predicted (1 from 0.3 on) for each row of
    ``docs``. A missing text counts as empty and is scored as such. Without
    labelled documents of both classes in either part, every score is 0.
    """
    known = broadcast_if_small(checkpointed(
        labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))))
    labelled = (docs.select("doc_id", "text").where(fold(F.col("doc_id")) != held_out).join(known, "doc_id")
                .withColumn("fold", fold(F.col("doc_id"))))
    to_calibrate = F.col("fold") == (held_out + 1) % 4
    sides = {(r[0], r[1]) for r in labelled.groupBy(to_calibrate, "toxic").count().collect()}
    if len(sides) < 4:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    tables = model_tables(labelled.where(~to_calibrate).select("text", "toxic"))
    seen = checkpointed(features(labelled.where(to_calibrate), tables).join(known, "doc_id")
                        .select(array_to_vector("features").alias("features"), F.col("toxic").cast("double")))
    judge = LogisticRegression(labelCol="toxic", regParam=1e-4, maxIter=50).fit(seen)
    scored = judge.transform(features(docs, tables).withColumn("features", array_to_vector("features")))
    score = vector_to_array("probability")[1]
    return scored.select("doc_id", score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by the labels outside a held-out quarter."""
    scores = toxicity(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return scores.select("doc_id", (fold(F.col("doc_id")) == 2).alias("held_out"), "score", "predicted")
