"""The similarity search must return exactly what scoring every pair does."""

import random
import string

from hypothesis import given, settings
from hypothesis import strategies as st

from zonescore.functions.similarity import (SHARED_TOKEN_SCORE, Dictionary, best_match, held_pieces, may_reach,
                                            sought_pieces, weighted_ratio)
from zonescore.operators.matching import best_candidates


def test_known_pairs():
    assert weighted_ratio("SAO JUDAS", "SAO JUDAS TADEU") == 90.0
    assert round(weighted_ratio("SANTA EFIGENIA", "SANTA MONICA"), 2) == 69.23
    assert round(weighted_ratio("SAVASI", "SAVASSI"), 2) == 92.31
    assert weighted_ratio("", "X") == 0.0
    assert weighted_ratio("A B", "B A") == 95.0


def brute(name, names):
    scores = [(weighted_ratio(name, n), n) for n in sorted(set(names))]
    best = max(s for s, _ in scores)
    return min(n for s, n in scores if s == best), best


words = st.text(alphabet="ABCDE ", min_size=1, max_size=14).map(lambda s: " ".join(s.split()) or "A")


@settings(max_examples=60, deadline=None)
@given(st.lists(words, min_size=1, max_size=40), words)
def test_best_match_equals_brute_force(names, name):
    assert best_match(name, Dictionary(names)) == brute(name, names)


def test_best_match_on_zone_like_names():
    rng = random.Random(7)
    syll = ["BA", "CO", "DI", "LU", "MA", "NE", "RI", "TO", "SA", "VE"]
    names = [" ".join("".join(rng.choice(syll) for _ in range(rng.randint(1, 3)))
                      for _ in range(rng.randint(1, 3))) for _ in range(150)]
    d = Dictionary(names)
    for _ in range(40):
        base = rng.choice(names)
        i = rng.randrange(len(base))
        typo = base[:i] + rng.choice(string.ascii_uppercase) + base[i + 1:]
        assert best_match(typo, d) == brute(typo, names)


def test_blocks_of_names_find_the_best_of_all(spark):
    zones = ["SANTA MONICA", "SANTA EFIGENIA", "SAVASSI", "SAO JUDAS TADEU", "B A", "A B", "CENTRO", "CENTRO SUL"]
    names = ["SAVASI", "SAO JUDAS", "C A", "CENTR", "SANTA", "X"]
    for together in (3, 100):
        found = best_candidates(spark.createDataFrame([(n,) for n in names + names], "name string"),
                                spark.createDataFrame([(z,) for z in zones], "zone string"), together, together)
        assert sorted(tuple(r) for r in found.collect()) == sorted((n, *brute(n, zones)) for n in names)


def changed(rng, name):
    letters = list(name)
    for _ in range(rng.choice([0, 1, 1, 2, 3])):
        at = rng.randrange(len(letters) + 1)
        letters[at:at + rng.randrange(2)] = rng.choice(["", "A", "B", "C", " "])
    tokens = "".join(letters).split()
    if rng.random() < 0.3:
        rng.shuffle(tokens)
    return " ".join(tokens + rng.choice([[], [], ["ABC"], ["B", "CABBA"], tokens[:1]]))


def test_no_similar_names_miss_each_other():
    rng = random.Random(11)
    alike = 0
    for _ in range(20_000):
        name = " ".join("".join(rng.choices("ABCDE", k=rng.choice([1, 2, 4, 7]))) for _ in range(rng.randint(1, 4)))
        other = changed(rng, name) or "A"
        score = weighted_ratio(name, other)
        common = {piece for piece, _ in held_pieces(other) if rng.random() < 0.3}
        for floor in (85.0, 88.0):
            assert score < floor or may_reach(name, other, floor)
            if score >= floor and score != SHARED_TOKEN_SCORE:
                alike += 1
                assert (sought_pieces(name, common, floor) & held_pieces(other)
                        or sought_pieces(other, common, floor) & held_pieces(name)), (name, other, score)
    assert alike > 5000


def test_search_by_pieces_equals_scoring_every_pair(spark):
    rng = random.Random(12)
    token = lambda: "".join(rng.choice(["BA", "CO", "DI", "LU", "MA", "NE", "S"]) for _ in range(rng.randint(1, 3)))
    zones = sorted({" ".join([token() for _ in range(rng.randint(1, 3))] + rng.choice([[], ["DO SUL"]])) for _ in range(150)})
    names = sorted({changed(rng, rng.choice(zones)) for _ in range(120)} | {"XYZ", "Q", "S S"} - {""})
    found = best_candidates(spark.createDataFrame([(n,) for n in names], "name string"),
                            spark.createDataFrame([(z,) for z in zones], "zone string"))
    assert sorted(tuple(r) for r in found.collect()) == [(n, *brute(n, zones)) for n in names]
