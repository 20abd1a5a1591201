"""Link documents that share most of their word shingles.

Each distinct shingle set has a MinHash signature of 32 coordinates. Two sets
with a similarity of 0.8 agree in 15 or more of them but for about one pair in
100,000. The coordinates lie in 7 groups, so two sets that agree in 15 agree
three times within a group: documents are posted under each three coordinates
of a group with their values, and shorter agreements never meet. This keeps the
lists of passages that many documents share short.

Sets on one list are first compared with the list's smallest member. What is
then still in different groups meets over its rarest shingles: two similar sets
share one among the first fifth of each, counted from the rarest, and early
enough for the rest to reach the similarity. A set with many shingles of its own
thus meets nobody. The others are compared with the plainest set of each such
list, and only what is still apart then with each other, so thousands of near
copies do not need the square of their number. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from zonescore.llm.links import connected
from zonescore.llm.memory import returns_memory
from zonescore.llm.shingles import scramble, shingle_set
from zonescore.session import broadcast_if_small, checkpointed

COORDINATES = 32
LEAST_EQUAL = 15
TOGETHER = 3
GROUPS = [range(n, COORDINATES, (LEAST_EQUAL - 1) // (TOGETHER - 1)) for n in range((LEAST_EQUAL - 1) // (TOGETHER - 1))]
FACTORS = scramble(np.arange(1000, 1000 + COORDINATES, dtype=np.uint64)) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of 32 hash functions over the set."""
    least = np.full(COORDINATES, ~np.uint64(0))
    for at in range(0, len(shingles), 8192):
        mixed = shingles[at:at + 8192] * FACTORS[:, None]
        mixed ^= mixed >> np.uint64(30)
        mixed *= np.uint64(0x94D049BB133111EB)
        np.minimum(least, mixed.min(axis=1), out=least)
    return least


def sketched(docs: DataFrame, width: int) -> DataFrame:
    """Size, identity and signature of each document's shingle set."""
    @returns_memory
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                keys.append(identity(shingles))
                signatures.append(signature(shingles).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "set_key", "signature"])

    schema = StructType([docs.schema["doc_id"], StructField("n_shingles", LongType()),
                         StructField("set_key", BinaryType()), StructField("signature", BinaryType())])
    return docs.select("doc_id", "text").mapInArrow(sketch, schema)


def identity(shingles: np.ndarray) -> bytes:
    """128 bits that tell different sets apart."""
    return np.array([shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(scramble(shingles + np.uint64(1)))]).tobytes()


def coordinate(n: int, column: str = "signature") -> Column:
    return F.substring(column, 8 * n + 1, 8)


def agreeing(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose signatures agree in enough coordinates and whose sizes
    allow the similarity."""
    def side(name):
        return sets.select(F.col("id").alias(name), F.col("signature").alias(f"signature_{name}"),
                           F.col("n_shingles").alias(f"n_{name}"))

    equal = sum((coordinate(n, "signature_a") == coordinate(n, "signature_b")).cast("int") for n in range(COORDINATES))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
            .withColumn("equal", equal).where(F.col("equal") >= LEAST_EQUAL).select("a", "b", "equal"))


def with_sets(docs: DataFrame, sets: DataFrame, ids: DataFrame) -> DataFrame:
    """Texts of the sets named in ``ids``: columns doc_id, text and set_key."""
    wanted = broadcast_if_small(checkpointed(sets.join(ids, "id").select(F.col("id").alias("doc_id"), "set_key")))
    return docs.select("doc_id", "text").join(wanted, "doc_id").select("doc_id", "text", "set_key")


def sets_in(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and shingle sets of ``with_sets``, for texts that still have the set."""
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            found = [shingle_set(text.as_py(), width) for text in part.column("text")]
            same = [identity(s) == key.as_py() for s, key in zip(found, part.column("set_key"))]
            if any(same):
                yield part.column("doc_id").filter(pa.array(same)), [s for s, ok in zip(found, same) if ok]


def confirmed(pairs: DataFrame, docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs whose full sets reach the similarity."""
    pairs = checkpointed(pairs)

    @returns_memory
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in sets_in(batches, width):
            yield pa.RecordBatch.from_arrays([ids, pa.array([s.tobytes() for s in found], pa.binary())], ["id", "shingles"])

    texts = with_sets(docs, sets, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    full = texts.mapInArrow(packed, StructType([StructField("id", docs.schema["doc_id"].dataType),
                                                StructField("shingles", BinaryType())]))

    @returns_memory
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch.column("one"), batch.column("other")):
                one, other = (np.frombuffer(x.as_py(), np.uint64) for x in (one, other))
                both = np.concatenate([one, other])
                both.sort(kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    joined = (pairs.select("a", "b").join(full.select(F.col("id").alias("a"), F.col("shingles").alias("one")), "a")
              .join(full.select(F.col("id").alias("b"), F.col("shingles").alias("other")), "b"))
    ids = StructType([StructField(name, docs.schema["doc_id"].dataType) for name in ("a", "b")])
    return checkpointed(joined.mapInArrow(compare, ids).distinct())


def early_shingles(ids: DataFrame, docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Shingles over which the sets named in ``ids`` can reach the similarity.

    Shingles are put in order of how many of these sets have them; if two sets
    are similar, the first that they share stands so early in both that enough
    can follow. Returns id, n (size of the set), shingle and place.
    """
    @returns_memory
    def flat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found_ids, found in sets_in(batches, width):
            sizes = np.array([len(s) for s in found], np.int32)
            row = np.repeat(np.arange(len(sizes)), sizes)
            yield pa.RecordBatch.from_arrays(
                [found_ids.take(pa.array(row)), pa.array(sizes[row]), pa.array(np.concatenate(found).view(np.int64))],
                ["id", "n", "shingle"])

    entries = with_sets(docs, sets, ids).mapInArrow(flat, StructType([
        StructField("id", docs.schema["doc_id"].dataType), StructField("n", IntegerType()), StructField("shingle", LongType())]))
    common = (entries.groupBy("shingle").agg(F.count("*").alias("sets"), F.min("n").alias("smallest"))
              .where("sets > 1"))
    own = Window.partitionBy("id")
    place = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("sets", "shingle")) - 1
    partner = F.greatest(F.ceil(F.col("n") * percent / 100 - 1e-6), "smallest")
    return (entries.join(common, "shingle").withColumn("place", place)
            .where(F.col("n") - F.col("place") >= least_shared(F.col("n"), partner, percent))
            .select("id", "n", "shingle", "place"))


def least_shared(n: Column, m: Column, percent: int) -> Column:
    """Shingles that sets of ``n`` and ``m`` share if they reach the similarity."""
    return F.ceil((n + m) * percent / (100 + percent) - 1e-6)


def in_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    return (rows.join(groups, "id", "left").withColumn("group", F.coalesce("smallest", "id")).drop("smallest"))


def in_several_groups(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose key also occurs in another group."""
    several = (rows.groupBy(key).agg(F.min("group").alias("low"), F.max("group").alias("high"))
               .where("low <> high").select(key))
    return rows.join(several, key)


def crossing(early: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different groups that can reach the similarity."""
    one, other = early.alias("one"), early.alias("other")
    room = F.least(F.col("one.n") - F.col("one.place"), F.col("other.n") - F.col("other.place"))
    return (one.join(other, (F.col("one.shingle") == F.col("other.shingle")) & (F.col("one.id") > F.col("other.id"))
                     & (F.col("one.group") != F.col("other.group"))
                     & (room >= least_shared(F.col("one.n"), F.col("other.n"), percent)))
            .select(F.col("one.id").alias("a"), F.col("other.id").alias("b")).distinct())


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of near copies that each document belongs to.

    Takes doc_id and text of ``docs``; other columns are ignored. Documents are
    linked when their sets of ``width``-word shingles overlap by ``percent`` of
    their union or more; a group is everything reachable over links. Returns
    doc_id, n_shingles, component_id (smallest id of the group) and kept (the
    document has that id). Documents without words are linked with nothing. Rows
    that repeat an id count as one document. A row without an id joins the group of
    documents with the same shingles, but links no others. An empty table gives an empty
    result.
    """
    rows = checkpointed(sketched(docs, width))
    sets = checkpointed(rows.where("n_shingles > 0").groupBy("set_key", "n_shingles", "signature")
                        .agg(F.min("doc_id").alias("id")))
    postings = sets.select("id", F.explode(F.array(*[
        F.xxhash64(F.lit(min(chosen)), F.lit(max(chosen)), *map(coordinate, chosen))
        for group in GROUPS for chosen in combinations(group, TOGETHER)])).alias("posting"))
    lists = postings.groupBy("posting").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1")
    listed = checkpointed(postings.join(lists, "posting").select("id", "posting", "first"))

    def linked(pairs):
        return confirmed(agreeing(pairs, sets, percent), docs, sets, width, percent)

    stars = agreeing(listed.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct(),
                     sets, percent)
    links = confirmed(stars.groupBy("a").agg(F.max_by("b", F.struct("equal", "b")).alias("b")),
                      docs, sets, width, percent)

    apart = in_several_groups(in_groups(listed.select("id", "posting"), connected(links)), "posting")
    early = checkpointed(early_shingles(apart.select("id").distinct(), docs, sets, width, percent))
    # the set with the fewest shingles of its own is the likeliest to link the others
    plainest = early.groupBy("shingle").agg(F.min(F.struct("place", "id")).alias("plainest"))
    links = links.union(linked(early.join(plainest, "shingle").where("id <> plainest.id").groupBy(F.col("id").alias("a"))
                               .agg(F.min("plainest").getField("id").alias("b"))))

    early = checkpointed(in_several_groups(in_groups(early, connected(links)), "shingle"))
    groups = connected(links.union(linked(crossing(early, percent))))
    by_set = sets.join(groups, "id", "left").select("set_key", F.coalesce("smallest", "id").alias("component"))
    return (rows.select("doc_id", "n_shingles", "set_key").join(by_set, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
                    F.coalesce("component", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies in the corpus by shingles of four words."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"), width=4)
