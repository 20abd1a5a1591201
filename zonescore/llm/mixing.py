"""Mix the sources of a corpus to target weights.

Every document has a fixed pseudo-random position, a 60-bit hash of its id. A
source that should give 1.3 times its words gives each document once, and once
more those whose position lies under a threshold. The thresholds come from
histograms: words are summed by source and by leading hash bits, the bucket in
which a source's budget runs out is found, and only that bucket is split by
the next bits. No row is sorted, and reruns choose the same documents. A
larger budget keeps everything that a smaller one takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonescore.session import broadcast_if_small, checkpointed

POSITION_BITS = 60
LEVEL_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def source_key(source: Column) -> Column:
    """A join key that also holds for documents without a source."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def position(doc_id: Column) -> Column:
    return F.xxhash64(doc_id).bitwiseAND(F.lit((1 << POSITION_BITS) - 1))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, weights: tuple[int, ...], most: int) -> DataFrame:
    """Words that each source should give: ``share`` of all words, dealt by weight.

    ``sizes`` has one row per source (source, source_size). Sources in code
    point order, null last, take the weights in turn. None gives more than
    ``most`` times its size; what is left over goes to the others by weight.
    The windows cover one row per source, not the documents.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    cap = (F.col("source_size") * most).cast("double")
    everything = Window.partitionBy()
    fullest = Window.orderBy("fill", "source")
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.max(F.when(F.col("fill") >= F.col("level"), F.col("level"))).over(everything)
    return (sizes.withColumn("weight", weight).withColumn("cap", cap)
            .withColumn("fill", F.col("cap") / F.col("weight"))
            .withColumn("level", left / weight_left)
            .withColumn("common", level)
            .select("key", "source_size",
                    F.when(F.col("fill") >= F.col("level"), F.least(F.col("common") * F.col("weight"), F.col("cap")))
                    .otherwise(F.col("cap")).alias("target")))


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: how often every document is taken, and the position under
    which documents are taken once more.

    Each level sums the words of the documents that share the boundary bucket's
    leading bits, by the next 12 bits; it ends once no boundary bucket holds
    more than one document, or at the last bit. A source settled before others
    keeps the bucket of its own level. The document on the boundary is taken if
    that brings the source nearer to its target.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = (targets.withColumn("whole", whole.cast("long"))
             .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
             .withColumn("prefix", F.lit(0).cast("long")).withColumn("words", F.lit(0).cast("long"))
             .withColumn("docs", F.lit(0).cast("long")).withColumn("shift", F.lit(POSITION_BITS)))
    state = checkpointed(state)
    for shift in range(POSITION_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        open_buckets = broadcast_if_small(state.where("docs <> 1").select("key", "prefix", "budget"))
        inside = (sized.withColumn("prefix", F.shiftright("position", shift + LEVEL_BITS))
                  .join(open_buckets, ["key", "prefix"]))
        buckets = (inside.groupBy("key", F.shiftright("position", shift).alias("bucket"))
                   .agg(F.sum("size").alias("words"), F.count("*").alias("docs"), F.first("budget").alias("budget")))
        upto = F.sum("words").over(Window.partitionBy("key").orderBy("bucket"))
        found = (buckets.withColumn("upto", upto)
                 .where("upto > budget and upto - words <= budget")
                 .select("key", F.struct("bucket", (F.col("budget") - F.col("upto") + F.col("words")).alias("budget"),
                                         "words", "docs").alias("found")))
        state = checkpointed(
            state.join(found, "key", "left")
            .select("key", "source_size", "target", "whole",
                    F.coalesce("found.budget", "budget").alias("budget"),
                    F.coalesce("found.bucket", "prefix").alias("prefix"),
                    F.when(F.col("found").isNotNull(), shift).otherwise(F.col("shift")).alias("shift"),
                    F.coalesce("found.words", "words").alias("words"),
                    # a source without an open bucket has nothing left to split
                    F.when(F.col("found").isNotNull(), F.col("found.docs")).otherwise(1).alias("docs")))
        if state.where("docs > 1").isEmpty():
            break
    nearer = (F.col("words") > 0) & (2 * F.col("budget") >= F.col("words"))
    return state.select("key", "source_size", "target", "whole",
                        F.call_function("shiftleft", F.col("prefix") + nearer.cast("long"), F.col("shift")).alias("below"))


def placed() -> list[Column]:
    """What decides on a row's copies: its source and its position. Rows without
    an id have the position of their text."""
    place = F.when(F.col("doc_id").isNull(), position(F.col("text"))).otherwise(position(F.col("doc_id")))
    return [source_key(F.col("source")).alias("key"), place.alias("position")]


def with_copies(rows: DataFrame, limits: DataFrame, most: int) -> DataFrame:
    """Rows that have a key and a position, with the copies that the limits give them."""
    copies = F.col("whole") + (F.col("position") < F.col("below")).cast("long")
    return rows.join(broadcast_if_small(limits), "key").withColumn("copies", F.least(copies, F.lit(most)))


def sized_and_limits(docs: DataFrame, share: float, weights: tuple[int, ...], most: int) -> tuple[DataFrame, DataFrame]:
    sized = checkpointed(docs.select("doc_id", "source", *placed(), word_count(F.col("text")).alias("size")))
    sizes = sized.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    return sized, thresholds(sized, source_targets(sizes, share, weights, most))


def mix(docs: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (5, 2, 1), most: int = 2) -> DataFrame:
    """How often each document enters the mix.

    Takes doc_id, text and source of ``docs``; other columns are ignored.
    Returns doc_id, source, size (words of the text, 0 for none), source_size,
    target (words the source should give) and copies (0 to ``most``). A missing
    source is a source of its own. Documents without words get the copies that
    their position gives them. Repeated rows of one id are chosen together, and so
    are equal texts without an id. An empty table gives an empty result.
    """
    sized, limits = sized_and_limits(docs, share, weights, most)
    return with_copies(sized, limits, most).select("doc_id", "source", "size", "source_size", "target", "copies")


def mixed_documents(docs: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (5, 2, 1),
                    most: int = 2) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mix`` says, with
    all their columns."""
    _, limits = sized_and_limits(docs, share, weights, most)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *placed())
    taken = with_copies(rows, limits, most).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document of the corpus."""
    mixed = mix(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source")
