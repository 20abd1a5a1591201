"""Terms of texts and of benchmark items, for use inside tasks.

A term is a run of letters, digits and characters beyond ASCII; only A-Z are
put in lower case. Terms are UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
TEXT_BLOCK = 1 << 20


def term_lists(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of about a megabyte of text each."""
    folded, at = (text or b"").translate(FOLDED), 0
    while at < len(folded):
        cut = folded.find(b" ", at + TEXT_BLOCK)
        end = len(folded) if cut < 0 else cut
        yield folded[at:end].split()
        at = end


def item_blocks(items: DataFrame, terms_together: int) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Items as (item_id, terms), in blocks that end with the item that brings a
    block to ``terms_together`` terms, so that the driver and the tasks hold a
    bounded part of the items. Rows of one item_id stay together; rows without
    terms are left out."""
    block, held = [], 0
    rows = items.select("item_id", F.col("text").cast("binary").alias("text")).orderBy("item_id", "text")
    for row in rows.toLocalIterator():
        terms = [term for part in term_lists(row.text) for term in part]
        if held >= terms_together and row.item_id != block[-1][0]:
            yield block
            block, held = [], 0
        if terms:
            block.append((row.item_id, terms))
            held += len(terms)
    if block:
        yield block
