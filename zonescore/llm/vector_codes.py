"""Short codes for vectors, from codebooks of whole numbers.

Vectors are cut into parts, and each part is replaced by the number of the
nearest entry in the codebook of its position. Codebooks are found in rounds:
assign every part to its nearest entry, then move each entry to the mean of its
parts. Each part's entry and exact distance are kept from round to round. While
the entry stays where it was, only entries that moved can be nearer, so the part
is compared with these alone; the other parts are compared with all entries.

All arithmetic is on whole numbers, so results do not depend on how rows are
dealt to tasks. Only sums for each entry, never vectors, reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescore.llm.nearest_vectors import matrix
from zonescore.session import broadcast_if_small, checkpointed

SCALE = 4096
LARGEST = 2.0 ** 15  # components below this keep every sum of squares within 64 bits


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Usable vectors of the most common length, with components as whole numbers."""
    vector = F.col("embedding")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)) & (F.size(vector) > 0)
    rows = vectors.where(fine).select(
        "vec_id", "label", F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == length.length) if length else rows


def assign(part: np.ndarray, book: np.ndarray, moved: np.ndarray, codes: np.ndarray,
           distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each row and its squared distance, ties to the smaller
    number. ``codes`` and ``distances`` are those of the round before, ``moved``
    tells which entries have changed since."""
    codes, distances = codes.copy(), distances.copy()
    lost, entries = moved[codes], np.flatnonzero(moved)
    for rows, tried in ((np.flatnonzero(lost), np.arange(len(book))), (np.flatnonzero(~lost), entries)):
        if not len(rows) or not len(tried):
            continue
        squares = np.stack([((part[rows] - book[entry]) ** 2).sum(axis=1) for entry in tried], axis=1)
        first = squares.argmin(axis=1)
        found, code = squares[np.arange(len(rows)), first], tried[first]
        nearer = lost[rows] | (found < distances[rows]) | ((found == distances[rows]) & (code < codes[rows]))
        codes[rows[nearer]], distances[rows[nearer]] = code[nearer], found[nearer]
    return codes, distances


def assigned(rows: DataFrame, books: list[np.ndarray], moved: list[np.ndarray]) -> DataFrame:
    """``rows`` with the codes and distances of the present ``books``."""
    cuts = np.cumsum([book.shape[1] for book in books])[:-1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = np.split(matrix(pa.chunked_array([batch.column("vector")])), cuts, axis=1)
            before = [matrix(pa.chunked_array([batch.column(name)])).T for name in ("codes", "distances")]
            now = [assign(*of_part) for of_part in zip(parts, books, moved, *before)]
            codes, distances = (np.stack(column, axis=1) for column in zip(*now))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(list(codes.astype(np.int32)), pa.list_(pa.int32())),
                 pa.array(list(distances), pa.list_(pa.int64()))], batch.schema.names)

    return rows.mapInArrow(place, rows.schema)


def moved_to_means(rows: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """``books`` with each entry at the mean of its parts, rounded down; entries
    without parts stay. Tasks add up their own rows, so one row for each entry and
    task is shuffled."""
    cuts = np.cumsum([book.shape[1] for book in books])[:-1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(book), 1 + book.shape[1]), np.int64) for book in books]
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = np.split(matrix(pa.chunked_array([batch.column("vector")])), cuts, axis=1)
            codes = matrix(pa.chunked_array([batch.column("codes")]))
            for total, part, code in zip(sums, parts, codes.T):
                for entry in np.unique(code):
                    own = part[code == entry]
                    total[entry] += np.concatenate([[len(own)], own.sum(axis=0)])
        for n, total in enumerate(sums):
            used = np.flatnonzero(total[:, 0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), n), pa.int32()), pa.array(used, pa.int32()),
                 pa.array(list(total[used]), pa.list_(pa.int64()))], ["part", "entry", "sums"])

    widest = max(book.shape[1] for book in books) + 1
    totals = (rows.select("vector", "codes").mapInArrow(add, "part int, entry int, sums array<long>")
              .groupBy("part", "entry").agg(F.array(*(F.sum(F.get("sums", F.lit(n))) for n in range(widest))).alias("sums")))
    new = [book.copy() for book in books]
    for row in totals.collect():  # at most one row for each entry
        count, *sums = row.sums[:1 + new[row.part].shape[1]]
        new[row.part][row.entry] = [total // count for total in sums]
    return new


def compressed(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebook of each part.

    Takes vec_id (long), embedding and label. Components are multiplied by 4096
    and rounded down; a codebook starts as that part of the ``entries`` rows with
    the smallest vec_id. Returns vec_id, label, vector (the whole numbers), codes
    (one for each part) and distances (squared, one for each part). Other columns
    are ignored.

    Vectors that are missing, empty, of an unusual length, or hold a component
    that is missing, not finite or at least 32768 in size take no part. Repeated
    rows are coded each on its own; rows without vec_id are coded but start no entry
    while others can. Fewer rows than entries give shorter codebooks, and none
    give none. A length that the parts do not divide makes the first parts one longer.
    """
    rows = whole_vectors(vectors)
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    none = F.array_repeat(F.lit(0), parts)
    rows = rows.withColumns({"codes": none.cast("array<int>"), "distances": none.cast("array<long>")})
    if not first:
        return rows, []
    books = np.array_split(np.array([row.vector for row in first], np.int64), parts, axis=1)
    moved = [np.ones(len(book), bool) for book in books]
    for _ in range(rounds):
        rows = checkpointed(assigned(rows, books, moved))
        new = moved_to_means(rows, books)
        moved = [(a != b).any(axis=1) for a, b in zip(books, new)]
        books = new
    return checkpointed(assigned(rows, books, moved)), books


def restored(codes: list[int], books: list[np.ndarray]) -> np.ndarray:
    """The vector that a code stands for, in the scale of the original."""
    return np.concatenate([(book[code] + 0.5) / SCALE for code, book in zip(codes, books)])


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and errors of all embeddings, with the summed error of each label."""
    rows, books = compressed(spark.read.parquet(f"{folder}/embeddings.parquet"))
    numbers = ",".join(str(x) for book in books for x in book.ravel().tolist())
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, x: total + x)
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    coded = rows.select("vec_id", "label", code.alias("code"), error.alias("error"))
    by_label = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
