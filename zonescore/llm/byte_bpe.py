"""Byte-level BPE encoding and decoding by tree reduction.

Encodings are joined like the elements of a monoid: a long piece is halved,
the halves are encoded by themselves, and where they meet a window of tokens
is encoded anew and widened until its outer tokens fit their neighbours. Two
tokens fit if their joined bytes encode to just these two; a sequence in which
all neighbours fit is the encoding of its bytes, so nothing outside the
window can change. Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from zonescore.llm.memory import returns_memory

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_BYTES = 24
CACHED_PIECES = 200_000
BATCH_BYTES = 256 << 10


class ByteBpe:
    """Encoder and decoder for a table of mergeable ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.fitting: dict[tuple[int, int], bool] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Encode by merging the lowest-ranked neighbours first, leftmost on ties."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        if len(piece) > 4 * LEAF_BYTES:
            return self.merge_long(piece)
        none = 1 << 40
        parts = [piece[i:i + 1] for i in range(len(piece))]
        pairs = [ranks.get(piece[i:i + 2], none) for i in range(len(piece) - 1)]
        while pairs and (best := min(pairs)) < none:
            at = pairs.index(best)
            parts[at] += parts.pop(at + 1)
            del pairs[at]
            if at < len(pairs):
                pairs[at] = ranks.get(parts[at] + parts[at + 1], none)
            if at:
                pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], none)
        return [ranks[p] for p in parts]

    def merge_long(self, piece: bytes) -> list[int]:
        """The same with a heap of candidate merges."""
        ends = list(range(1, len(piece) + 1))  # 0 marks a start that was merged away
        previous = list(range(-1, len(piece) - 1))
        heap: list[tuple[int, int, int]] = []

        def offer(start: int) -> None:
            if start >= 0 and ends[start] < len(piece):
                end = ends[ends[start]]
                rank = self.ranks.get(piece[start:end])
                if rank is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(len(piece)):
            offer(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if middle == 0 or middle == len(piece) or ends[middle] != end:
                continue
            ends[start], ends[middle] = end, 0
            if end < len(piece):
                previous[end] = start
            offer(start)
            offer(previous[start])
        return [self.ranks[piece[start:end]] for start, end in enumerate(ends) if end]

    def fits(self, left: int, right: int) -> bool:
        known = self.fitting.get((left, right))
        if known is None:
            if len(self.fitting) > CACHED_PIECES:
                self.fitting.clear()
            known = self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
            self.fitting[left, right] = known
        return known

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Encoding of the bytes of two encodings, one after the other."""
        if self.fits(left[-1], right[0]):
            return left + right
        before = after = 1
        while True:
            window = self.merge(self.decode(left[-before:] + right[:after]))
            left_fits = before == len(left) or self.fits(left[-before - 1], window[0])
            right_fits = after == len(right) or self.fits(window[-1], right[after])
            if left_fits and right_fits:
                return left[:-before] + window + right[after:]
            before = before if left_fits else min(2 * before, len(left))
            after = after if right_fits else min(2 * after, len(right))

    def encode(self, piece: bytes) -> list[int]:
        if len(piece) <= LEAF_BYTES:
            return self.merge(piece)
        middle = len(piece) // 2
        return self.join(self.encode(piece[:middle]), self.encode(piece[middle:]))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class PieceIds(dict):
    """Token ids by piece of text, kept up to a bound."""

    def __init__(self, bpe: ByteBpe):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) > CACHED_PIECES:
            self.clear()
        ids = tuple(self.bpe.encode(piece.encode()))
        if len(piece) < 64:
            self[piece] = ids
        return ids


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks of a vocabulary file: a token in base64 and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


def short_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in parts of little text each, or of one long text:
    token lists take many times the memory of their text."""
    lengths = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0), dtype=np.int64)
    begin = 0
    while begin < batch.num_rows:
        done = lengths[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(lengths, done + BATCH_BYTES, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end


def encoded(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every document, and the bytes that they decode to.

    Takes doc_id and text of ``docs``; other columns are ignored. A missing
    text counts as empty and has no tokens. ``vocabulary`` is a file of ranks
    that the driver can read, by default the multilingual one in the folder of
    the environment variable TOKENIZER_DIR; a vocabulary has a fixed size and is
    broadcast. Returns doc_id, ids and decoded, one row for each row of
    ``docs``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(vocabulary, "rb") as file:
        lines = docs.sparkSession.sparkContext.broadcast(file.read())

    @returns_memory
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceIds(ByteBpe(read_ranks(lines.value)))
        split = regex.compile(SPLIT).findall
        for batch in batches:
            for part in short_parts(batch):
                ids = [list(chain.from_iterable(map(pieces.__getitem__, split(text)))) if text else []
                       for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32),
                                             np.fromiter(chain.from_iterable(ids), np.int32)),
                    pa.array([pieces.bpe.decode(x) for x in ids], pa.binary()),
                ], ["doc_id", "ids", "decoded"])

    schema = StructType([docs.schema["doc_id"], StructField("ids", ArrayType(IntegerType())),
                         StructField("decoded", BinaryType())])
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    tokens = encoded(spark.read.parquet(f"{folder}/documents.parquet"))
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                         F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
