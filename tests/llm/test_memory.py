"""What Python workers hold while they handle texts, and after it."""

import os
import subprocess
import sys

import numpy as np
import pyarrow as pa

from zonescore.llm import shingles
from zonescore.llm.byte_bpe import short_parts
from zonescore.llm.exact_dedup import owners_of
from zonescore.llm.memory import returns_memory


def test_freed_memory_is_given_back_after_the_last_batch(monkeypatch):
    events = []

    class Pool:
        def release_unused(self):
            events.append("given back")

    monkeypatch.setattr(pa, "default_memory_pool", Pool)
    for batch in returns_memory(lambda batches: (b + 1 for b in batches))(iter([1, 2])):
        events.append(batch)
    assert events == [2, 3, "given back"]


def test_texts_are_encoded_in_short_parts():
    texts = ["a" * 50_000, None, "", "é" * 400_000, *["b" * 50_000] * 20]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    parts = list(short_parts(batch))
    assert [row for part in parts for row in part.to_pylist()] == batch.to_pylist()
    assert all(part.num_rows == 1 or sum(len(t or "") for t in part.column("text").to_pylist()) <= 1 << 18 for part in parts)
    assert list(short_parts(batch.slice(0, 0))) == []


def test_texts_are_parted_in_a_fresh_python_worker():
    batch = pa.RecordBatch.from_pydict({"text": ["a", None]})
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(stream, batch.schema) as writer:
        writer.write_batch(batch)
    task = """
import sys
import pyarrow as pa
from zonescore.llm.byte_bpe import short_parts
for batch in pa.ipc.open_stream(sys.stdin.buffer):
    print([part.num_rows for part in short_parts(batch)])
"""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    done = subprocess.run([sys.executable, "-c", task], input=stream.getvalue().to_pybytes(), cwd=root, check=True, capture_output=True)
    assert done.stdout.split() == [b"[2]"]


def test_distinct_texts_leave_in_small_batches():
    bodies = [bytes([65 + n]) * 500_000 for n in range(20)]
    names = ["n_bytes", "digest", "body", "n_chars", "doc_id", "members"]
    columns = [[500_000] * 20, list(map(str, range(20))), bodies, [500_000] * 20, list(range(20)), [1] * 20]
    found = list(owners_of(iter([pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names)])))
    assert sorted(row["body"] for part in found for row in part.to_pylist()) == bodies
    assert max(part.nbytes for part in found) < 2 << 20


def test_short_texts_need_few_powers(monkeypatch):
    long = "some words " * 20_000
    expected = shingles.word_hashes(long)
    monkeypatch.setattr(shingles, "powers", {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)})
    first = shingles.word_hashes("some words")
    assert len(shingles.powers["up"]) < 10_000
    assert (shingles.word_hashes(long) == expected).all() and (expected[:2] == first).all()
