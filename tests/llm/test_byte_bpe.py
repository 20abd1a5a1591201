"""Byte-level BPE against the public tokenizer library, and round trips."""

import os

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from zonescore.llm.byte_bpe import SPLIT, ByteBpe, PieceIds, encoded, read_ranks

with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
    RANKS = read_ranks(file.read())
BPE = ByteBpe(RANKS)
KNOWN = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=RANKS, special_tokens={})

ODD = ["", " ", "\n\n  x", "a" * 5000, " " * 3000 + "b", "ab" * 3000, "été naïve 日本語 ١٢٣ 😀😀", "it's we'll I'd",
       "1" * 999, "\x1c\x1d a\x85b᠎ c ", "-=" * 500, "the" * 400, "<|endoftext|>", "ñ" * 777, "\x00\x00"]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abethnr é'1 \n", min_size=1, max_size=300))
def test_joined_halves_are_the_whole_encoding(piece):
    assert BPE.encode(piece.encode()) == KNOWN._encode_single_piece(piece)


def test_every_row_matches_the_public_library(spark):
    rows = [(i, text, "x") for i, text in enumerate(ODD)] + [(99, None, None), (5, ODD[5], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = encoded(docs).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    texts = {i: text or "" for i, text, _ in rows}
    for row in found:
        assert row.ids == KNOWN.encode_ordinary(texts[row.doc_id]), repr(texts[row.doc_id][:30])
        assert bytes(row.decoded) == texts[row.doc_id].encode()


def test_empty_table(spark):
    assert encoded(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_piece_cache_stays_right_when_it_is_emptied(monkeypatch):
    monkeypatch.setattr("zonescore.llm.byte_bpe.CACHED_PIECES", 2)
    pieces = PieceIds(BPE)
    for piece in ["one", " two", " three", "one", " four"]:
        assert list(pieces[piece]) == KNOWN.encode_ordinary(piece)
