"""Remove passages that an earlier document already has.

A byte is removed if it lies in a string of 50 bytes that also starts in a
document with a smaller id. All such strings are compared, in the manner of a
suffix array that is built block by block: a difference cover picks few
positions of each text so that equal strings always hold one at the same place,
the suffixes at these positions are sorted one bucket at a time, and ties are
settled by ranks instead of by reading on.

The cover follows the content: a string's position is that of the smallest hash
among its 20-byte pieces. Neighbouring strings mostly share it, so one entry
stands for a run of them, with the hash of all that the run covers as its rank.
Runs can tie on the piece but not on the rank, as at the ends of a common
passage. If they share a string, they also share 15 bytes before or after the
piece; only runs that do are compared string by string. A bucket has a bounded
size, and copies within a batch of documents are settled before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescore.llm.shingles import BYTE_VALUE, base_powers, scramble
from zonescore.session import broadcast_if_small, checkpointed

LENGTH = 50
PIECE = 20
SIDE = (LENGTH - PIECE) // 2  # what equal strings share on one side of the piece at least
SIDE_BITS = 12
TIES = np.uint64(1 << 32)  # marks keys of runs, which may tie; single strings have none
SIDE_MASK = np.uint64((1 << SIDE_BITS) - 1)
BLOCK = 1 << 20  # positions fit in the low bits of a hash
BUCKET_BYTES = 24 << 20
ENTRIES = "bucket int, key array<int>, rank array<long>, doc array<long>, start array<int>, runs array<int>"
FOUND = "doc_id long, compare boolean, start array<int>, runs array<int>"


def prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUE[data] * base_powers(len(data) + 1)[0][:len(data)], out=sums[1:])
    return sums


def hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to each end."""
    return scramble((sums[end] - sums[start]) * base_powers(len(sums))[1][start])


def cover(data: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of 50-byte strings that share their position in the cover: hash of
    the piece there, rank, start of the first string, and number of strings."""
    for at in range(0, len(data) - LENGTH + 1, BLOCK - LENGTH):
        block = np.frombuffer(data, np.uint8, min(BLOCK - 1, len(data) - at), at)
        sums = prefix_sums(block)
        places = np.arange(len(block) - PIECE + 1)
        pieces = hashes(sums, places, places + PIECE)
        least = (pieces & ~np.uint64(BLOCK - 1)) | places.astype(np.uint64)  # the leftmost of equal pieces
        width, wanted = 1, LENGTH - PIECE + 1
        while 2 * width <= wanted:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if width < wanted:
            least = np.minimum(least[:width - wanted], least[wanted - width:])
        least = (least & np.uint64(BLOCK - 1)).astype(np.int64)[:BLOCK - LENGTH]
        start = np.flatnonzero(np.diff(least, prepend=-1))
        runs = np.diff(start, append=len(least))
        whole = hashes(sums, start, start + runs - 1 + LENGTH)
        piece = least[start]
        rank = scramble(whole + (piece - start).astype(np.uint64) * np.uint64(64) + runs.astype(np.uint64))
        before = side(sums, piece - SIDE, piece - SIDE >= start)
        after = side(sums, piece + PIECE, piece + PIECE + SIDE < start + runs + LENGTH)
        rank = rank >> np.uint64(2 * SIDE_BITS) << np.uint64(2 * SIDE_BITS) | before << np.uint64(SIDE_BITS) | after
        yield pieces[piece] | TIES, rank, start + at, runs


def side(sums: np.ndarray, start: np.ndarray, within: np.ndarray) -> np.ndarray:
    """A short hash of the bytes next to each piece; 0 if the run ends before."""
    start = np.where(within, start, 0)
    return np.where(within, hashes(sums, start, start + SIDE) % SIDE_MASK + np.uint64(1), np.uint64(0))


def smallest_by(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest doc among the entries that share each entry's key."""
    order = np.lexsort((doc, key))
    first = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
    sizes = np.diff(first, append=len(order))
    low, high = np.empty_like(doc), np.empty_like(doc)
    low[order] = np.repeat(doc[order[first]], sizes)
    high[order] = np.repeat(doc[order[first + sizes - 1]], sizes)
    return low, high


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def in_buckets(columns: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """One row for each bucket of keys, with all its entries."""
    bucket = (columns[0] % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    offsets = np.searchsorted(bucket[order], np.arange(buckets + 1))
    key, rank, doc, start, runs = (c[order] for c in columns)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(buckets, dtype=np.int32)), lists((key >> np.uint64(32)).astype(np.uint32).view(np.int32), offsets), lists(rank.view(np.int64), offsets),
         lists(doc, offsets), lists(start.astype(np.int32), offsets), lists(runs.astype(np.int32), offsets)],
        ["bucket", "key", "rank", "doc", "start", "runs"])


def by_document(doc: np.ndarray, compare: np.ndarray, start: np.ndarray, runs: np.ndarray) -> pa.Table:
    """One row for each document, and for what is settled and what is not."""
    order = np.lexsort((compare, doc))
    doc, compare, start, runs = doc[order], compare[order], start[order], runs[order]
    first = np.flatnonzero((np.diff(doc, prepend=doc[:1] - 1) != 0) | (np.diff(compare.astype(np.int8), prepend=-1) != 0))
    offsets = np.append(first, len(doc))
    return pa.table([pa.array(doc[first]), pa.array(compare[first]), lists(start, offsets), lists(runs, offsets)],
                    ["doc_id", "compare", "start", "runs"])


def settle(table: pa.Table) -> pa.Table:
    """Entries of one bucket that a smaller document has too, and those that only
    a comparison of their strings can settle."""
    key, rank, doc, start, runs = (table[c].combine_chunks().flatten().to_numpy() for c in
                                   ("key", "rank", "doc", "start", "runs"))
    known = runs < 0  # settled before the shuffle
    own, _ = smallest_by(rank, doc)
    removed = known | (own < doc)
    compare = np.zeros(len(doc), bool)
    for shift in (0, SIDE_BITS):
        near = rank.view(np.uint64) >> np.uint64(shift) & SIDE_MASK
        there = np.flatnonzero((near > 0) & ~removed & (key != 0))  # the earliest entry of each rank
        low, high = smallest_by(key[there].astype(np.int64) << SIDE_BITS | near[there].astype(np.int64), doc[there])
        compare[there] |= low != high
    chosen = removed | compare
    return by_document(doc[chosen], compare[chosen], start[chosen], np.abs(runs[chosen]))


def entries_of(docs: DataFrame, buckets: int) -> DataFrame:
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found += [(key, rank, np.full(len(key), doc_id), start, runs)
                          for key, rank, start, runs in cover((text.as_py() or "").encode())]
            if found:
                key, rank, doc, start, runs = map(np.concatenate, zip(*found))
                low, _ = smallest_by(rank, doc)
                settled = low < doc
                # a settled entry only travels on to its document, so any key will do
                key = np.where(settled, doc.view(np.uint64), key)
                rank = np.where(settled, scramble(doc.view(np.uint64)), rank)
                yield in_buckets([key, rank, doc, start, np.where(settled, -runs, runs)], buckets)

    return docs.select("doc_id", "text").where(f"doc_id is not null and octet_length(text) >= {LENGTH}").mapInArrow(entries, ENTRIES)


def strings_of(docs: DataFrame, unsettled: DataFrame, buckets: int) -> DataFrame:
    """Each single string of the runs in ``unsettled``, as entries."""
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                found = []
                for doc_id, text, start, runs in zip(*(batch.column(c).slice(at, 1000) for c in ("doc_id", "text", "start", "runs"))):
                    start, runs = start.values.to_numpy(), runs.values.to_numpy()
                    each = np.repeat(start - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
                    data = np.frombuffer(text.as_py().encode(), np.uint8)
                    each = each[each + LENGTH <= len(data)]
                    key = hashes(prefix_sums(data), each, each + LENGTH)
                    found.append((key & (TIES - np.uint64(1)), key, np.full(len(each), doc_id.as_py()), each, np.ones(len(each), np.int64)))
                if found:
                    yield in_buckets(list(map(np.concatenate, zip(*found))), buckets)

    return docs.select("doc_id", "text").join(unsettled, "doc_id").mapInArrow(entries, ENTRIES)


def settled(entries: DataFrame) -> DataFrame:
    """Runs to remove and runs to compare, one row for each document and kind."""
    return (entries.where(F.size("key") > 0).groupBy("bucket").applyInArrow(settle, FOUND).groupBy("doc_id", "compare")
            .agg(F.flatten(F.collect_list("start")).alias("start"), F.flatten(F.collect_list("runs")).alias("runs")))


def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join runs of strings that follow or overlap each other."""
    for batch in batches:
        rows = []
        for start, runs in zip(batch.column("start"), batch.column("runs")):
            start, runs = start.values.to_numpy(), runs.values.to_numpy()
            order = np.argsort(start)
            start, end = start[order], np.maximum.accumulate((start + runs)[order])
            first = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
            rows.append((start[first], end[np.append(first[1:], len(end)) - 1] - start[first]))
        starts, runs = zip(*rows) if rows else ([], [])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(starts, pa.list_(pa.int32())),
                                          pa.array(runs, pa.list_(pa.int32()))], ["doc_id", "start", "runs"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every document without repeated passages.

    Takes doc_id (long) and text of ``docs``; other columns are ignored. Texts are
    taken as UTF-8 bytes, a missing text as empty. Returns doc_id, n_bytes, spans
    (start and end of each removed run, in bytes, ends exclusive) and kept (the
    remaining bytes), one row for each row of ``docs``. Strings are judged on the
    input, not on what is left, and by 64-bit hashes. Of documents with one id
    none is the earlier; should their texts differ, the runs found in any are
    removed from each. A document without an id is neither earlier nor later than
    others: it stays whole, and nothing is removed for its sake.
    """
    docs = docs.select("doc_id", "text")
    total = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 8 + total // BUCKET_BYTES
    first = checkpointed(settled(entries_of(docs, buckets)))
    unsettled = broadcast_if_small(first.where("compare").select("doc_id", "start", "runs"))
    second = settled(strings_of(docs, unsettled, buckets))
    found = checkpointed(first.union(second).where("not compare").groupBy("doc_id").agg(
        F.flatten(F.collect_list("start")).alias("start"), F.flatten(F.collect_list("runs")).alias("runs"))
        .mapInArrow(merged, "doc_id long, start array<int>, runs array<int>"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, start, runs in zip(*(batch.column(c) for c in ("text", "start", "runs"))):
                data = (text.as_py() or "").encode()
                edges = np.zeros(len(data) + 1, np.int32)
                if start.is_valid:
                    begin = start.values.to_numpy()
                    np.add.at(edges, np.minimum(begin, len(data)), 1)
                    np.add.at(edges, np.minimum(begin + runs.values.to_numpy() - 1 + LENGTH, len(data)), -1)
                gone = np.cumsum(edges[:-1]) > 0
                spans = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).reshape(-1, 2)
                rows.append((len(data), spans.tolist(), np.frombuffer(data, np.uint8)[~gone].tobytes()))
            sizes, spans, kept = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int32()))),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    return (docs.join(broadcast_if_small(found), "doc_id", "left")
            .mapInArrow(remove, "doc_id long, n_bytes long, spans array<array<int>>, kept binary"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of the corpus: what each document loses and keeps."""
    left = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    lengths = F.transform("spans", lambda s: (s[1] - s[0]).cast("long"))
    return left.select("doc_id", "n_bytes", F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
