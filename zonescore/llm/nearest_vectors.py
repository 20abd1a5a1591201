"""Approximate nearest neighbours with an inverted multi-index.

The two halves of each vector are quantised separately, which gives a grid of
cells from two short codebooks. A query visits cells in the order of the summed
products of its halves with the cells' centroids, found with a heap, until the
cells hold a given share of all vectors; these are then ranked by their exact
inner product.

Vectors of a common first code are ranked together, in blocks of bounded size, so
a code that holds a third of all vectors is spread over many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonescore.session import checkpointed

CODES = 64
SAMPLE_ROWS = 20_000
BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 4_096


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors of the most common length without missing, non-finite or only
    zero components, as bytes of doubles; one row for each vec_id."""
    vector = F.col("embedding").cast("array<double>")
    fine = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(vector, lambda x: x != 0))
    rows = vectors.select("vec_id", vector.alias("vector")).where(fine)
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return rows
    return rows.where(F.size("vector") == length.length).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def codebooks(vectors: DataFrame, codes: int, sample_rows: int) -> list[np.ndarray]:
    """Centroids of each half, by k-means on at most ``sample_rows`` vectors that
    are chosen by the hash of their id."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toPandas()
    rows = np.stack(sample["vector"])
    books = []
    for half in np.array_split(rows, [rows.shape[1] // 2], axis=1):
        centroids = np.unique(half, axis=0)
        centroids = centroids[np.random.default_rng(17).permutation(len(centroids))[:codes]]
        for _ in range(12):
            code = nearest_code(half, centroids)
            for k in np.unique(code):
                centroids[k] = half[code == k].mean(axis=0)
        books.append(centroids)
    return books


def nearest_code(half: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids ** 2).sum(axis=1) - 2 * half @ centroids.T).argmin(axis=1)


def cells_to_visit(products: list[np.ndarray], counts: np.ndarray, wanted: float) -> np.ndarray:
    """Cells with the largest summed products that together hold ``wanted``
    vectors. Both lists are sorted; a cell enters the heap once its neighbour of
    a larger sum in its row is taken."""
    first, second = (np.argsort(-p, kind="stable") for p in products)
    rows, columns = products[0][first].tolist(), products[1][second].tolist()
    chosen = np.zeros(counts.shape, bool)
    heap, held = [(-rows[0] - columns[0], 0, 0)], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = first[i], second[j]
        chosen[cell] = True
        held += counts[cell]
        if j + 1 < len(columns):
            heapq.heappush(heap, (-rows[i] - columns[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (-rows[i + 1] - columns[0], i + 1, 0))
    return chosen


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def best_of_block(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The ``k`` largest inner products of each query with the block's vectors in
    its cells, and all that tie with the last."""
    found: list[tuple[np.ndarray, ...]] = []
    if queries.num_rows and vectors.num_rows:
        rows, ids = matrix(vectors["vector"]), vectors["vec_id"].to_numpy()
        cells = vectors["second"].to_numpy()
        asking, own = matrix(queries["vector"]), queries["query_id"].to_numpy()
        for at in range(0, len(asking), 256):
            part = asking[at:at + 256]
            visited = matrix(queries["visited"].slice(at, 256))[:, cells]
            scores = np.where(visited & (own[at:at + 256, None] != ids), part @ rows.T, -np.inf)
            last = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(part), -np.inf)
            margin = 1e-9 * (1 + np.abs(last))
            q, v = np.nonzero((scores > -np.inf) & (scores >= np.where(np.isfinite(last), last - margin, last)[:, None]))
            exact = (part[q] * rows[v]).sum(axis=1)  # the same sum wherever a vector lies
            order = np.lexsort((ids[v], -exact, q))
            q, v, exact = q[order], v[order], exact[order]
            rank = np.arange(len(q)) - np.searchsorted(q, q)
            top = rank < k
            found.append((own[at:at + 256][q[top]], ids[v[top]], exact[top]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = 0.6, codes: int = CODES,
            sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    Takes vec_id (long) and embedding of ``vectors``, and vec_id of ``queries``,
    which are ids of rows of ``vectors``; other columns are ignored. Returns
    query_id, rank (from 1), vec_id and score in double precision; ties go to
    the smaller vec_id, and a query is never its own neighbour. ``share`` of the
    vectors are ranked for each query: more finds more of the true neighbours.
    Vectors that are missing, zero, of an unusual length or hold a missing or
    non-finite component take no part; a repeated vec_id counts once. Without
    usable vectors the result is empty.
    """
    rows = checkpointed(usable(vectors))
    if rows.isEmpty():
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    books = codebooks(rows, codes, sample_rows)
    half = books[0].shape[1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(pa.chunked_array([batch.column("vector")]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(nearest_code(part, book).astype(np.int32)) for part, book in
                                   zip((values[:, :half], values[:, half:]), books))],
                ["vec_id", "vector", "first", "second"])

    placed = checkpointed(rows.mapInArrow(place, "vec_id long, vector array<double>, first int, second int"))
    counts = np.zeros([len(b) for b in books], np.int64)
    for cell in placed.groupBy("first", "second").count().collect():  # at most codes * codes rows
        counts[cell.first, cell.second] = cell["count"]
    wanted = max(share * counts.sum(), k + 1)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(pa.chunked_array([batch.column("vector")]))
            for row, query in enumerate(values):
                cells = cells_to_visit([books[0] @ query[:half], books[1] @ query[half:]], counts, wanted)
                firsts = np.flatnonzero((cells & (counts > 0)).any(axis=1))
                same = pa.array(np.full(len(firsts), row))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(same), batch.column("vector").take(same),
                     pa.array(firsts.astype(np.int32)), pa.array(list(cells[firsts]), pa.list_(pa.bool_()))],
                    ["query_id", "vector", "first", "visited"])

    asking = placed.join(queries.select("vec_id").distinct(), "vec_id")
    n_queries = asking.count()
    blocks = F.element_at(F.array(*[F.lit(int(-(-n // BLOCK_VECTORS)) or 1) for n in counts.sum(axis=1)]),
                          F.col("first") + 1)
    query_blocks = -(-n_queries // BLOCK_QUERIES) or 1
    visits = (asking.select("vec_id", "vector")
              .mapInArrow(visit, "query_id long, vector array<double>, first int, visited array<boolean>")
              .withColumn("query_block", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)))
              .withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))))
    entries = (placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks).cast("int"))
               .withColumn("query_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1)))))
    keys = ["first", "block", "query_block"]
    found = (visits.groupBy(*keys).cogroup(entries.groupBy(*keys))
             .applyInArrow(lambda q, v: best_of_block(q, v, k), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest neighbours of every twentieth embedding among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
