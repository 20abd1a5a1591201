"""Removal of benchmark passages with a suffix automaton of the items.

One automaton holds every run of words of all items. Documents are streamed
through it word by word; the longest run that ends at the current word and
occurs in an item is known at any time. Where it holds a whole window of an
item, the words of the window are marked, and removed from the text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescore.llm.terms import FOLDED, item_blocks, term_lists
from zonescore.session import checkpointed

# Item words in one automaton. More items take more passes over the documents.
WORDS_TOGETHER = 200_000
WORD = re.compile(rb"[^ ]+")
SPANS = "array<struct<start:long,end:long>>"


class Automaton:
    """The suffix automaton of all items.

    ``steps[s]`` leads from state ``s`` to the next by a word, ``links[s]`` to the
    state of the longest shorter runs, and ``lengths[s]`` is the length of the
    longest run of ``s``. ``windows[s]`` lists (length, item_id) of the item windows
    among the runs of ``s``, and ``marked[s]`` is the nearest state on the way over
    the links, ``s`` included, that has windows; 0 if none has.
    """

    def __init__(self, items: list[tuple[object, list[bytes]]], length: int, coverage: float):
        self.steps: list[dict[bytes, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self.extend(last, word)
        self.windows: list[set[tuple[int, object]]] = [set() for _ in self.steps]
        for item, words in items:
            window = min(length, max(math.ceil(coverage * len(words)), 1))
            state = 0
            for n, word in enumerate(words, 1):
                state = self.steps[state][word]
                while self.lengths[self.links[state]] >= window:
                    state = self.links[state]
                if n >= window:
                    self.windows[state].add((window, item))
        self.marked = [0] * len(self.steps)
        for state in sorted(range(1, len(self.steps)), key=self.lengths.__getitem__):
            self.marked[state] = state if self.windows[state] else self.marked[self.links[state]]

    def extend(self, last: int, word: bytes) -> int:
        """Add the runs that end with ``word`` after the run of ``last``; returns
        the state of the longest."""
        known = self.steps[last].get(word)
        if known is not None:
            return known if self.lengths[known] == self.lengths[last] + 1 else self.split(last, word, known)
        state = self.add({}, 0, self.lengths[last] + 1)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = state
            last = self.links[last]
        if last >= 0:
            known = self.steps[last][word]
            self.links[state] = known if self.lengths[known] == self.lengths[last] + 1 else self.split(last, word, known)
        return state

    def split(self, last: int, word: bytes, known: int) -> int:
        """A state for those runs of ``known`` that are no longer than by way of ``last``."""
        state = self.add(dict(self.steps[known]), self.links[known], self.lengths[last] + 1)
        self.links[known] = state
        while last >= 0 and self.steps[last].get(word) == known:
            self.steps[last][word] = state
            last = self.links[last]
        return state

    def add(self, steps: dict[bytes, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.steps) - 1

    def matches(self, text: bytes | None) -> tuple[int, list[tuple[int, int]], set]:
        """Number of words of a text, its marked spans of words, and the items
        with a window in it."""
        steps, links, lengths, marked = self.steps, self.links, self.lengths, self.marked
        spans: list[tuple[int, int]] = []
        items: set = set()
        state = held = before = 0
        for words in term_lists(text):
            for at, word in enumerate(words, before + 1):
                after = steps[state].get(word)
                while after is None and state:
                    state = links[state]
                    held = lengths[state]
                    after = steps[state].get(word)
                if after is None:
                    continue
                state = after
                held += 1
                if marked[state]:
                    longest = self.collect(state, held, items)
                    if longest:
                        start = at - longest
                        while spans and spans[-1][1] >= start:
                            start = min(start, spans.pop()[0])
                        spans.append((start, at))
            before += len(words)
        return before, spans, items

    def collect(self, state: int, held: int, items: set) -> int:
        """Add the items of the windows that end here; returns the longest window."""
        longest, state = 0, self.marked[state]
        while state:
            for window, item in self.windows[state]:
                if window <= held:
                    items.add(item)
                    longest = max(longest, window)
            state = self.marked[self.links[state]]
        return longest


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the spans of words, each from its first word's start to
    its last word's end."""
    kept, done, spans = [], 0, list(reversed(spans))
    for n, word in enumerate(WORD.finditer(text.translate(FOLDED)), 1):
        if spans and n == spans[-1][0] + 1:
            kept.append(text[done:word.start()])
        if spans and n == spans[-1][1]:
            done = word.end()
            spans.pop()
            if not spans:
                break
    return b"".join(kept) + text[done:]


def benchmark_matches(docs: DataFrame, items: DataFrame, length: int = 10, coverage: float = 1.0) -> DataFrame:
    """Where each document repeats benchmark items.

    A window of an item is any run of ``length`` of its words, or of the share
    ``coverage`` of its words if these are fewer. Takes item_id and text of
    ``items``. Returns every row of ``docs`` with the columns n_words, spans (the
    words in windows as runs from start to before end, counted from 0) and items
    (ids of the items with a window in the text, as strings in order; an item without
    id marks words only). Columns of ``docs`` with these names are replaced. Texts are taken whole; a missing or
    empty text has no words, an item without words is in no document, and empty
    tables are no error. Repeated rows are handled each on its own.
    """
    added = ["n_words", "spans", "items"]
    marked = docs.drop(*added).withColumns({
        "n_words": F.lit(0).cast("long"), "spans": F.array().cast(SPANS), "items": F.array().cast("array<string>")})
    blocks = 0
    named = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    for block in item_blocks(named, WORDS_TOGETHER):
        marked = with_matches(checkpointed(marked) if blocks else marked, Automaton(block, length, coverage))
        blocks += 1
    return marked if blocks else with_matches(marked, Automaton([], length, coverage))


def with_matches(docs: DataFrame, automaton: Automaton) -> DataFrame:
    """``docs`` with the matches of one automaton added to spans and items."""
    names, spans_type = docs.columns, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, items = [], [], []
            for text, old_spans, old_items in zip(*(batch.column(c) for c in ("text", "spans", "items"))):
                size, new_spans, new_items = automaton.matches(text.as_buffer().to_pybytes() if text.is_valid else None)
                sizes.append(size)
                spans.append([{"start": s, "end": e} for s, e in merged(
                    new_spans + [(span["start"], span["end"]) for span in old_spans.as_py()])])
                items.append(sorted({*old_items.as_py(), *(i for i in new_items if i is not None)}))
            new = {"n_words": pa.array(sizes, pa.int64()), "spans": pa.array(spans, spans_type),
                   "items": pa.array(items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([new.get(name, batch.column(name)) for name in names], names)

    return docs.mapInArrow(match, docs.schema)


def decontaminated(docs: DataFrame, items: DataFrame, length: int = 10, coverage: float = 1.0) -> DataFrame:
    """``docs`` with the words of benchmark windows removed from their texts; see
    ``benchmark_matches``. Texts without any stay as they are, missing ones too."""
    numbered = docs.toDF(*(c if c == "text" else f"column {n}" for n, c in enumerate(docs.columns)))
    names = numbered.columns

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [without_spans(text.as_py().encode(), [(s["start"], s["end"]) for s in spans.as_py()]).decode()
                     if len(spans) else text.as_py() for text, spans in zip(batch.column("text"), batch.column("spans"))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if name == "text" else batch.column(name) for name in names], names)

    return benchmark_matches(numbered, items, length, coverage).mapInArrow(remove, numbered.schema).toDF(*docs.columns)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items, and in which."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    found = benchmark_matches(read("documents").select("doc_id", "text"), read("benchmark"))
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
