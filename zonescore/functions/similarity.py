"""Weighted string similarity (0-100) used to resolve misspelt zone names.

The score is the maximum of several normalised longest-common-subsequence
ratios:

* ``ratio(a, b) = 100 * 2 * LCS(a, b) / (len(a) + len(b))``
* token sort: ``ratio`` of the whitespace tokens sorted and re-joined;
* token set: ratios between the sorted common tokens and each side's common
  plus remaining tokens, 100 when one token set contains the other;
* partial: best ``ratio`` of the shorter string against every window of the
  longer one, windows cut off at either end included;
* partial token: 100 if a token is shared, else ``partial`` of sorted tokens.

With ``L`` the longer length over the shorter: below 1.5 the score is
``max(ratio, 0.95 * token_sort, 0.95 * token_set)``; otherwise
``max(ratio, s * partial, 0.95 * s * partial_token)`` with ``s = 0.9`` below
8 and ``0.6`` from 8 up. An empty string scores 0.

These are small per-pair helpers. ``sought_pieces`` and ``held_pieces`` let
names that score at least a floor meet in a join, without comparing all pairs.
``best_match`` scores one name against a whole sorted dictionary with vectorised
upper bounds, for names that are like none.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

TOKEN_WEIGHT = 0.95
WINDOW_WEIGHT = 0.9
LONG_WINDOW_WEIGHT = 0.6  # where one name is at least eight times as long
PIECE = 4  # longest piece of a token by which names are looked up
SHARED_TOKEN_SCORE = 100.0 * TOKEN_WEIGHT * WINDOW_WEIGHT  # of names of unlike length that share a token


def common_length(a: str, b: str) -> int:
    """Length of the longest common subsequence, by the bit vectors of Allison
    and Dix: a set bit of ``ends`` is a place in ``a`` where the length grows."""
    places: dict[str, int] = {}
    for place, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << place
    ends = 0
    for letter in b:
        reached = ends | places.get(letter, 0)
        ends = reached & (reached ^ (reached - (ends << 1 | 1)))
    return ends.bit_count()


def ratio(a: str, b: str) -> float:
    return 200.0 * common_length(a, b) / (len(a) + len(b)) if a or b else 100.0


def window_ratio(a: str, b: str) -> float:
    """Best ratio of the shorter string with a stretch of its length in the
    longer one; stretches may run over either end. Of two equally long strings
    each is tried as the shorter."""
    pairs = [(a, b)] if len(a) < len(b) else [(b, a)] if len(b) < len(a) else [(a, b), (b, a)]
    return max((ratio(short, long[max(0, end - len(short)):end])
                for short, long in pairs for end in range(1, len(long) + len(short))), default=100.0)


def in_order(tokens) -> str:
    return " ".join(sorted(tokens))


def shared_token_ratio(a: set[str], b: set[str]) -> float:
    """Best ratio among the shared tokens alone and with either side's others."""
    shared = in_order(a & b)
    if shared and (a <= b or b <= a):
        return 100.0
    with_a, with_b = (f"{shared} {in_order(side - other)}".strip() for side, other in ((a, b), (b, a)))
    return max([ratio(with_a, with_b), *(ratio(shared, x) for x in (with_a, with_b) if shared)])


def weighted_ratio(a: str, b: str) -> float:
    """Weighted similarity of two strings, 0-100 (no preprocessing)."""
    if not a or not b:
        return 0.0
    tokens_a, tokens_b = a.split(), b.split()
    set_a, set_b = set(tokens_a), set(tokens_b)
    longer = max(len(a), len(b)) / min(len(a), len(b))
    if longer < 1.5:
        by_token = ratio(in_order(tokens_a), in_order(tokens_b))
        if set_a and set_b:
            by_token = max(by_token, shared_token_ratio(set_a, set_b))
        return max(ratio(a, b), TOKEN_WEIGHT * by_token)
    weight = WINDOW_WEIGHT if longer < 8 else LONG_WINDOW_WEIGHT
    by_token = 100.0 if set_a & set_b else max(window_ratio(in_order(tokens_a), in_order(tokens_b)),
                                               window_ratio(in_order(set_a), in_order(set_b)))
    return max(ratio(a, b), weight * window_ratio(a, b), TOKEN_WEIGHT * weight * by_token)


def may_reach(a: str, b: str, floor: float) -> bool:
    """False if the score is below ``floor`` for sure, told without trying every
    stretch of a much longer name: it would hold nearly all letters of the shorter."""
    short, long = sorted((a, b), key=len)
    if len(long) < 1.5 * len(short) or floor <= SHARED_TOKEN_SCORE:
        return True
    share = floor / WINDOW_WEIGHT
    return common_length(short, long) >= len(short) * share / (200 - share) - 1e-6


@lru_cache(maxsize=None)
def most_unmatched(n: int, other: int | None, floor: float) -> int:
    """Most letters without a partner, of both names together, if a name of ``n``
    letters scores at least ``floor`` with one of ``other`` letters, no shorter and
    less than 1.5 times as long; without ``other``, with a stretch of a longer one."""
    share = (floor if other else floor / WINDOW_WEIGHT) / 200
    worst = 0
    for length in [other] if other else range(1, n + 1):
        common = int(np.ceil(share * (n + length) - 1e-6))
        if common <= min(n, length):
            worst = max(worst, n + length - 2 * common)
    if other:  # where the shared tokens alone are like the name
        by_token = floor / TOKEN_WEIGHT
        worst = max(worst, n - int(np.ceil(n * by_token / (200 - by_token) - 1e-6)))
    return worst


def token_forms(name: str) -> dict[int, list[str]]:
    """The tokens that count in a comparison, with and without repeats, by the
    length of the name that they make."""
    tokens = name.split()
    distinct = sorted(set(tokens))
    return {len(name): tokens, len(" ".join(distinct)): distinct}


def held_pieces(name: str) -> set[tuple[str, int]]:
    """All stretches of up to ``PIECE`` letters within the tokens of a name, each
    with the length of the name and with 0, for any length."""
    found = {token[n:n + size] for token in name.split() for size in range(1, PIECE + 1)
             for n in range(len(token) - size + 1)}
    return {(piece, length) for piece in found for length in (0, *token_forms(name))}


def sought_pieces(name: str, common: set[str], floor: float) -> set[tuple[str, int]]:
    """Pieces of which every name that is no shorter and scores at least ``floor``
    (80 or more) holds one, unless it scores ``SHARED_TOKEN_SCORE`` by a token.

    A letter without a partner spoils at most one piece, wherever tokens stand, so
    one piece more than there can be such letters is enough. Pieces are as long
    as their number allows, and those in ``common`` are taken last.
    """
    forms = token_forms(name)
    sought = set()
    for n, tokens in forms.items():
        wanted = {length: most_unmatched(n, length, floor) + 1 for length in range(n, n * 3 // 2 + 1)}
        wanted[0] = most_unmatched(n, None, floor) + 1 if len(forms) == 1 else max(wanted.values())
        for length, number in wanted.items():
            for size in range(PIECE, 0, -1):
                cut = [token[at:at + size] for token in tokens for at in range(0, len(token) - size + 1, size)]
                if len(cut) >= number or size == 1:
                    sought.update((piece, length) for piece in sorted(cut, key=common.__contains__)[:number])
                    break
    return sought


class Dictionary:
    """A sorted list of canonical names with the per-name statistics the
    upper bounds need. Names are ASCII (they are normalised)."""

    def __init__(self, names: list[str]):
        self.names = sorted(set(names))
        n = len(self.names)
        self.lengths = np.array([len(s) for s in self.names], dtype=np.float64)
        self.counts = np.zeros((n, 128), dtype=np.int16)
        self.tok_counts = np.zeros((n, 128), dtype=np.int16)
        self.tok_lengths = np.zeros(n, dtype=np.float64)
        self.has_dup_tokens = np.zeros(n, dtype=bool)
        self.postings: dict[str, list[int]] = {}
        for i, s in enumerate(self.names):
            self.counts[i] = _char_counts(s)
            joined = " ".join(s.split())
            self.tok_counts[i] = _char_counts(joined)
            self.tok_lengths[i] = len(joined)
            toks = s.split()
            self.has_dup_tokens[i] = len(toks) != len(set(toks))
            for t in set(toks):
                self.postings.setdefault(t, []).append(i)

    def __len__(self) -> int:
        return len(self.names)


def _char_counts(s: str) -> np.ndarray:
    codes = np.frombuffer(s.encode("ascii", "replace"), dtype=np.uint8)
    return np.bincount(np.minimum(codes, 127), minlength=128).astype(np.int16)


def _upper_bounds(name: str, d: Dictionary) -> np.ndarray:
    """An upper bound of ``weighted_ratio(name, d.names[i])`` for every i."""
    la = float(len(name))
    lb = d.lengths
    m = np.minimum(d.counts, _char_counts(name)).sum(axis=1).astype(np.float64)
    joined = " ".join(name.split())
    lt = float(len(joined))
    mt = np.minimum(d.tok_counts, _char_counts(joined)).sum(axis=1).astype(np.float64)
    toks = name.split()
    shared = np.zeros(len(d), dtype=bool)
    for t in set(toks):
        idx = d.postings.get(t)
        if idx:
            shared[idx] = True
    dup = d.has_dup_tokens | (len(toks) != len(set(toks)))

    shorter = np.minimum(la, lb)
    longer = np.maximum(la, lb)
    with np.errstate(divide="ignore", invalid="ignore"):
        len_ratio = np.where(shorter > 0, longer / shorter, np.inf)
        ub_ratio = np.where(la + lb > 0, 200.0 * m / (la + lb), 0.0)
        tot_t = lt + d.tok_lengths
        ub_tok = np.where(tot_t > 0, 200.0 * mt / tot_t, 0.0)
        # token set can reach 100 through a shared token; repeated tokens
        # change the set strings, so both cases keep the trivial bound.
        ub_tok = np.where(shared | dup, 100.0, ub_tok)
        near = np.maximum(ub_ratio, TOKEN_WEIGHT * ub_tok)

        mp = np.minimum(m, shorter)
        ub_partial = np.where(shorter + mp > 0, 200.0 * mp / (shorter + mp), 0.0)
        short_t = np.minimum(lt, d.tok_lengths)
        mpt = np.minimum(mt, short_t)
        ub_ptok = np.where(short_t + mpt > 0, 200.0 * mpt / (short_t + mpt), 0.0)
        ub_ptok = np.where(shared | dup, 100.0, ub_ptok)
        scale = np.where(len_ratio < 8.0, WINDOW_WEIGHT, LONG_WINDOW_WEIGHT)
        far = np.maximum(ub_ratio, np.maximum(scale * ub_partial, TOKEN_WEIGHT * scale * ub_ptok))

    ub = np.where(len_ratio < 1.5, near, far)
    ub = np.where((la == 0) | (lb == 0), 0.0, ub)
    # a little slack absorbs floating-point differences between bound and score
    return ub + 1e-9


def best_match(name: str, d: Dictionary) -> tuple[str | None, float | None]:
    """The dictionary name with the highest score (first in sorted order on a
    tie) and that score. Exact: a pair is skipped only when its upper bound is
    below the best score found so far."""
    if not name or len(d) == 0:
        return None, None
    ub = _upper_bounds(name, d)
    order = np.lexsort((np.arange(len(d)), -ub))
    best_i, best_s = -1, -1.0
    for i in order:
        bound = ub[i]
        if bound < best_s:
            break
        s = weighted_ratio(name, d.names[i])
        if s > best_s or (s == best_s and i < best_i):
            best_i, best_s = int(i), s
    return d.names[best_i], best_s
