"""Find documents whose texts are equal but for white space.

Normalised texts are dealt out by length and content hash, and each task
inserts the full byte strings into a compressed radix trie whose terminal nodes
hold the group's size and the smallest owner. Equality thus rests on the bytes,
not on the hash. Every task first does the same for the rows it reads, so a
text that fills a third of the corpus is shuffled once per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescore.llm.memory import returns_memory
from zonescore.session import checkpointed

WHITE_SPACE = " \t\n\v\f\r"
TRIE_BYTES = 64 << 20
BATCH_BYTES = 1 << 20
OWNERS = "n_bytes long, digest string, body binary, n_chars long, doc_id {id}, members long"


class RadixTrie:
    """Byte strings with a value each; runs of bytes without a branch are one edge."""

    def __init__(self):
        self.root: list = [None, {}]  # value, {first byte: [edge, child]}
        self.held = 0

    def node(self, key: bytes) -> list:
        """The node at which ``key`` ends; made if there is none."""
        at, node = 0, self.root
        while at < len(key):
            branch = node[1].get(key[at])
            if branch is None:
                child: list = [None, {}]
                node[1][key[at]] = [key[at:], child]
                self.held += len(key) - at
                return child
            edge, child = branch
            if not key.startswith(edge, at):
                same = shared_length(edge, key, at)
                middle: list = [None, {edge[same]: [edge[same:], child]}]
                branch[:] = [edge[:same], middle]
                child, edge = middle, edge[:same]
            node, at = child, at + len(edge)
        return node

    def drain(self, bound: int = 0) -> Iterator[tuple[bytes, object]]:
        """Remove subtrees below the root until ``bound`` bytes are left, and
        give back what they held."""
        if not bound and self.root[0] is not None:
            yield b"", self.root[0]
            self.root[0] = None
        while self.root[1] and (self.held > bound or not bound):
            _, (edge, child) = self.root[1].popitem()
            stack = [(edge, child)]
            self.held -= len(edge)
            while stack:
                key, node = stack.pop()
                if node[0] is not None:
                    yield key, node[0]
                for edge, below in node[1].values():
                    self.held -= len(edge)
                    stack.append((key + edge, below))


def shared_length(edge: bytes, key: bytes, at: int) -> int:
    """Length of the common start of ``edge`` and ``key[at:]``, by halving."""
    low, high = 0, min(len(edge), len(key) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if edge[low:middle] == key[at + low:at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


@returns_memory
def owners_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text: its owner and how many rows have it. A trie
    over its memory bound spills whole subtrees; a text spilled twice gives two
    rows, which a later merge adds up."""
    trie = RadixTrie()
    schema = None

    def rows(found):
        part: list = []
        size = 0
        for body, ((n_chars, _, doc_id), members, digest) in found:
            part.append((len(body), digest, body, -n_chars, doc_id, members))
            size += len(body)
            if size > BATCH_BYTES:
                yield batch(part)
                part, size = [], 0
        if part:
            yield batch(part)

    def batch(part):
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)

    for table in batches:
        schema = table.schema
        for _, digest, body, n_chars, doc_id, members in zip(*[c.to_pylist() for c in table.columns]):
            node = trie.node(body)
            best = node[0]
            owner = (-n_chars, doc_id is None, doc_id)
            if best is not None:
                owner, members = min(owner, best[0]), members + best[1]
            node[0] = (owner, members, digest)
        if trie.held > TRIE_BYTES:
            yield from rows(trie.drain(TRIE_BYTES // 2))
    if schema is not None:
        yield from rows(trie.drain())


def normalised(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def equal_texts(docs: DataFrame) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Takes doc_id and text of ``docs``; other columns are ignored. Texts are
    equal when they are the same without white space; a missing text counts as
    empty. The row with the longest original text, then the smallest doc_id,
    owns the group; a row without an id comes after those with one. Returns doc_id, keep_id (the owner), group_size, kept and
    text_sha256 (of the normalised text). Repeated rows of the owner are each
    marked as kept, and so are all rows without an id where one of them owns the group. An empty table gives an empty result.
    """
    body = normalised(F.col("text"))
    texts = docs.select(
        F.octet_length(body).cast("long").alias("n_bytes"), F.sha2(body, 256).alias("digest"),
        body.cast("binary").alias("body"), F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"),
        "doc_id", F.lit(1).cast("long").alias("members"))
    schema = OWNERS.format(id=docs.schema["doc_id"].dataType.simpleString())
    owners = (texts.mapInArrow(owners_of, schema).repartition("n_bytes", "digest").mapInArrow(owners_of, schema)
              .groupBy("n_bytes", "digest")
              .agg(F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id")).getField("doc_id").alias("keep_id"),
                   F.sum("members").alias("group_size")))
    return (texts.select("doc_id", "n_bytes", "digest").join(checkpointed(owners), ["n_bytes", "digest"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Equal texts of the corpus, and which document of each group stays."""
    return equal_texts(spark.read.parquet(f"{folder}/documents.parquet"))
