"""Sets of word shingles as sorted 64-bit hashes, for use inside tasks.

Words are runs of bytes other than space and tab to carriage return, with A-Z
in lower case. Hashes depend on the words alone, so sets from different tasks
can be compared.
"""

from __future__ import annotations

import re

import numpy as np

WHITE = re.compile(rb"[\x20\x09-\x0D]")
SOLID = np.ones(256, bool)
SOLID[[0x20, *range(0x09, 0x0E)]] = False
BASE = 0x9E3779B97F4A7C15
BLOCK = 1 << 20


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over the whole number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


BYTE_VALUE = scramble(np.arange(1, 257, dtype=np.uint64))
powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, kept for blocks as long as
    the longest so far."""
    if len(powers["up"]) < n:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(1 << max(n, 4096).bit_length(), base, np.uint64)
            steps[0] = 1
            powers[name] = np.cumprod(steps, dtype=np.uint64)
    return powers["up"], powers["down"]


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for each word of the text, in order."""
    data = (text or "").encode().lower()
    found, at = [np.empty(0, np.uint64)], 0
    while at < len(data):
        cut = WHITE.search(data, at + BLOCK) if len(data) > at + BLOCK else None
        end = cut.start() if cut else len(data)
        block = np.frombuffer(data, np.uint8, end - at, at)
        up, down = base_powers(len(block))
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(BYTE_VALUE[block] * up[:len(block)], out=sums[1:])
        solid = np.zeros(len(block) + 2, np.int8)
        solid[1:-1] = SOLID[block]
        edges = np.flatnonzero(np.diff(solid))
        starts, ends = edges[::2], edges[1::2]
        found.append(scramble((sums[ends] - sums[starts]) * down[np.minimum(starts, len(block) - 1)]))
        at = end
    return np.concatenate(found)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``width`` words. A shorter text
    is one shingle; a text without words has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    last = len(words) - width + 1
    joined = np.full(last, width, np.uint64)
    for n in range(width):
        joined = joined * np.uint64(BASE) + words[n:n + last]
        joined ^= joined >> np.uint64(31)
    return np.unique(scramble(joined))
