"""Spots against comparing every accident with every other."""

import random

import pytest

from zonescore.operators.components import components
from zonescore.plans.black_spots import black_spots


def every_pair(accidents, radius, least):
    near = lambda a, b: (a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2 <= radius ** 2
    dense = [a for a in accidents if sum(near(a, b) for b in accidents) >= least]
    spots, left = [], list(dense)
    while left:
        group, reached = [], [left.pop()]
        while reached:
            group.append(reached.pop())
            reached += [b for b in left if near(group[-1], b)]
            left = [b for b in left if b not in reached]
        around = [a for a in accidents if any(near(a, b) for b in group)]
        spots.append((min(a[0] for a in group), len(around), sum(a[3] for a in around),
                      sum(a[1] for a in group) / len(group) / 100, sum(a[2] for a in group) / len(group) / 100))
    return sorted(spots)


def found(spark, accidents, radius, least):
    df = spark.createDataFrame([(i, x / 100, y / 100, v) for i, x, y, v in accidents],
                               "report_id string, x double, y double, victims long")
    return sorted(tuple(r) for r in black_spots(df, radius, least).collect())


@pytest.mark.parametrize("seed, radius, least", [(1, 50, 4), (2, 7, 3)])
def test_equal_to_comparing_every_pair(spark, seed, radius, least):
    rng = random.Random(seed)
    centres = [(rng.randrange(3000), rng.randrange(-900, 900)) for _ in range(25)]
    at = lambda c: (c[0] + int(rng.gauss(0, radius)), c[1] + int(rng.gauss(0, radius)))
    accidents = [(f"R{n:03}", *at(rng.choice(centres)), rng.randrange(3)) for n in range(220)]
    accidents += [(f"S{n:03}", 5000 + n * radius // 2, 0, 1) for n in range(40)]  # one long chain
    accidents += [(f"T{n:03}", *centres[0], 1) for n in range(30)]  # many at one place
    truth = every_pair(accidents, radius, least)
    assert len(truth) > 3
    for got, want in zip(found(spark, accidents, radius, least), truth, strict=True):
        assert got[:3] == want[:3] and got[3:] == pytest.approx(want[3:])


def test_the_radius_counts_and_no_accidents_give_no_spots(spark):
    pair = lambda d: [("A", 0, 0, 0), ("B", d, 0, 2)]
    assert found(spark, pair(5000), 5000, 2) == [("A", 2, 2, 25.0, 0.0)]
    assert found(spark, pair(5001), 5000, 2) == []
    assert found(spark, [], 5000, 2) == []


def test_components(spark):
    links = [(n, n + 1) for n in range(100, 140)] + [(7, 3), (3, 9), (9, 7), (20, 9)]
    nodes = sorted({n for link in links for n in link} | {50})
    got = {r.id: r.label for r in components(spark.createDataFrame([(n,) for n in nodes], "id long"),
                                             spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: 100 if n >= 100 else 50 if n == 50 else 3 for n in nodes}
