"""Ranked lexical search with trees of document term vectors.

Documents are cut down to the terms that the items ask for. Each task arranges
its vectors, most frequent term first, in a tree in which documents with the
same first terms share a path. A node knows the largest count of every term and
the smallest length norm below it, which bound the score of all its documents
for each item. A depth-first search enters only the nodes whose bound reaches
the worst of an item's best documents so far, so most documents are scored for
few items.

Scores are whole numbers, so results do not depend on how rows are dealt.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonescore.llm.terms import item_blocks, term_lists
from zonescore.session import checkpointed

# Terms of the items that one pass looks for, and cells (documents times terms) of a tree.
TERMS_TOGETHER = 50_000
TREE_CELLS = 4_000_000
LEAF_ROWS = 4


def term_vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """For each document its doc_id, number of terms n, and the numbers and counts
    of the terms that have a number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text"):
                found: Counter[bytes] = Counter()
                for part in term_lists(text.as_py()):
                    found.update(part)
                wanted = [(numbers[term], n) for term, n in found.items() if term in numbers]
                sizes.append(found.total())
                terms.append([number for number, _ in wanted])
                counts.append([n for _, n in wanted])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        count, "doc_id long, n long, terms array<int>, counts array<int>")


class Tree:
    """Documents that share the paths of their most frequent terms.

    ``counts`` has a row for each document and a column for each term, the most
    frequent term first. A node is a range of the sorted rows: it splits at the
    first term that only some of its documents have.
    """

    def __init__(self, counts: np.ndarray, norms: np.ndarray):
        has = counts > 0
        paths = np.packbits(has, axis=1)
        keys = [path.tobytes() for path in paths]
        self.order = np.array(sorted(range(len(keys)), key=keys.__getitem__, reverse=True))
        self.counts, self.norms = counts[self.order], norms[self.order]
        has, paths = has[self.order], paths[self.order]
        self.ranges, self.children = [(0, len(keys))], [()]
        for node, (start, end) in enumerate(self.ranges):  # the list grows while nodes split
            differs = paths[start] ^ paths[end - 1]
            if end - start > LEAF_ROWS and differs.any():
                byte = int((differs != 0).argmax())
                term = 8 * byte + 8 - int(differs[byte]).bit_length()
                split = start + int(has[start:end, term].sum())
                self.children[node] = (len(self.ranges), len(self.ranges) + 1)
                self.ranges += [(start, split), (split, end)]
                self.children += [(), ()]
        self.most = np.empty((len(self.ranges), counts.shape[1]), counts.dtype)
        self.least = np.empty(len(self.ranges), np.int64)
        for node in range(len(self.ranges) - 1, -1, -1):
            if self.children[node]:
                below = list(self.children[node])
                self.most[node], self.least[node] = self.most[below].max(axis=0), self.least[below].min()
            else:
                start, end = self.ranges[node]
                self.most[node], self.least[node] = self.counts[start:end].max(axis=0), self.norms[start:end].min()


class Best:
    """The ``k`` best documents so far of each item, ties to the smaller doc_id
    and rows without one last."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.rows = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)) for _ in range(items)]
        self.least = np.ones(items, np.int64)

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray, unnamed: np.ndarray) -> None:
        rows = [np.concatenate(pair) for pair in zip(self.rows[item], (scores, ids, unnamed))]
        first = np.lexsort((rows[1], rows[2], -rows[0]))[:self.k]
        self.rows[item] = tuple(column[first] for column in rows)
        if len(first) == self.k:
            self.least[item] = self.rows[item][0][-1]


def search(tree: Tree, ids: np.ndarray, unnamed: np.ndarray, weights: np.ndarray, asked: np.ndarray,
           starts: np.ndarray, best: Best) -> None:
    """Add the tree's documents to the ``best`` of each item. The terms of all
    items stand one after the other in ``asked``, each item's from its start on."""
    ids, unnamed = ids[tree.order], unnamed[tree.order]
    open_items = [(0, np.ones(len(starts), bool))]
    while open_items:
        node, items = open_items.pop()
        most = tree.most[node]
        bounds = weights * (1e9 * most / (1000.0 * most + 8.0 * tree.least[node]))
        items = items & (np.add.reduceat(bounds[asked], starts) + 1 >= best.least)
        if not items.any():
            continue
        if tree.children[node]:
            open_items += [(child, items) for child in reversed(tree.children[node])]
            continue
        start, end = tree.ranges[node]
        counts = tree.counts[start:end].astype(np.int64)
        parts = weights * (1_000_000_000 * counts // (1000 * counts + 8 * tree.norms[start:end, None]))
        scores = np.add.reduceat(parts[:, asked], starts, axis=1)
        reached = (scores >= best.least) & items
        for item in np.flatnonzero(reached.any(axis=0)):
            rows = np.flatnonzero(reached[:, item])
            best.add(item, scores[rows, item], ids[start:end][rows], unnamed[start:end][rows])


def best_of_block(docs: DataFrame, block: list[tuple[object, list[bytes]]], id_type: str, k: int) -> DataFrame:
    """The ``k`` best documents of each task for each item of a block."""
    asked_by: dict[object, set[bytes]] = {}
    for item, terms in block:
        asked_by.setdefault(item, set()).update(terms)
    items = list(asked_by)
    numbers = {term: n for n, term in enumerate(sorted(set().union(*asked_by.values())))}
    vectors = checkpointed(term_vectors(docs, numbers))
    total = vectors.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holding = np.zeros(len(numbers), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row for each number
        holding[row.term] = row["count"]
    place = np.empty(len(numbers), np.int64)
    place[np.argsort(-holding, kind="stable")] = np.arange(len(numbers))
    weights = np.empty(len(numbers), np.int64)
    weights[place] = [math.floor(1000 * math.log((2 * total.docs + 2) / (2 * n + 1))) for n in holding.tolist()]
    asked = np.concatenate([place[sorted(numbers[term] for term in asked_by[item])] for item in items])
    starts = np.cumsum([0, *(len(asked_by[item]) for item in items[:-1])])
    together = max(TREE_CELLS // len(numbers), 16)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(items), k)
        for batch in batches:
            for at in range(0, batch.num_rows, together):
                part = batch.slice(at, together)
                terms, counts = part.column("terms"), part.column("counts")
                rows = np.repeat(np.arange(part.num_rows), terms.value_lengths().to_numpy())
                table = np.zeros((part.num_rows, len(numbers)), np.int32)
                table[rows, place[terms.flatten().to_numpy()]] = counts.flatten().to_numpy()
                norms = 10 + 90 * part.column("n").to_numpy() * total.docs // max(total.terms, 1)
                ids = part.column("doc_id")
                search(Tree(table, norms), ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False),
                       weights, asked, starts, best)
        for item, (scores, ids, unnamed) in zip(items, best.rows):
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(scores), id_arrow), pa.array(ids, mask=unnamed),
                                              pa.array(scores)], ["item_id", "doc_id", "score"])

    id_arrow = pa.string() if id_type == "string" else pa.int64()
    return vectors.mapInArrow(find, f"item_id {id_type}, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents for the terms of each item.

    Takes doc_id (long) and text of ``docs``, item_id (a string or whole number)
    and text of ``items``; other columns are ignored. Returns item_id, rank (from
    1), doc_id and score, for scores above 0. A term counts more the fewer
    documents hold it and the shorter the document is, and each further occurrence
    adds less. Equal scores go to the smaller doc_id; rows without one come after
    them. Every row of ``docs`` is a document of its own, also where ids or texts
    repeat; rows of one item_id are one item with the terms of all. Missing and
    empty texts have no terms: such items and documents are in no result, and
    empty tables give an empty result. Many items are searched for in blocks, each
    in a pass over the documents.
    """
    id_type = "string" if dict(items.dtypes)["item_id"] == "string" else "long"
    items = items.select(F.col("item_id").cast(id_type).alias("item_id"), "text")
    found = None
    for block in item_blocks(items, TERMS_TOGETHER):
        part = best_of_block(docs, block, id_type, k)
        found = part if found is None else found.union(part)
    if found is None:
        found = items.limit(0).select("item_id", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    return ranked_documents(read("documents"), read("benchmark"))
