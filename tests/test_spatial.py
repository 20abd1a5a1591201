"""Grid joins against brute force on shapes whose answers are known."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonescore.functions.clipping import cells_of
from zonescore.functions.geometry import strictly_contains_sql
from zonescore.operators.spatial import layer_centroids, nearest_sites, points_in_polygons, polygon_layer


def squares(spark):
    rows = [(1, "A", "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (4 4, 6 4, 6 6, 4 6, 4 4))"),
            (2, "B", "POLYGON ((10 0, 20 0, 20 10, 10 10, 10 0))"),
            (3, "C", "MULTIPOLYGON (((0 20, 5 20, 5 25, 0 25, 0 20)), ((30 30, 40 30, 40 40, 30 40, 30 30)))"),
            (4, "D", "POLYGON ((5 5, 15 5, 15 15, 5 15, 5 5))")]
    return polygon_layer(spark.createDataFrame(rows, "id long, name string, wkt string"), "id", "name", "wkt")


def inside(p, x, y):
    """Strict interior of axis-aligned squares with the holes above."""
    boxes = {1: [(0, 0, 10, 10)], 2: [(10, 0, 20, 10)], 3: [(0, 20, 5, 25), (30, 30, 40, 40)], 4: [(5, 5, 15, 15)]}
    hole = p == 1 and 4 <= x <= 6 and 4 <= y <= 6
    return not hole and any(a < x < c and b < y < d for a, b, c, d in boxes[p])


def test_containment_matches_brute_force(spark):
    rng = random.Random(3)
    pts = [(i, float(rng.randint(-2, 42)), float(rng.randint(-2, 42))) for i in range(400)]
    pts += [(1000, 10.0, 5.0), (1001, 5.0, 5.0), (1002, 35.0, 35.0)]  # shared edge, hole, second part
    df = spark.createDataFrame(pts, "pid long, x double, y double")
    for cell in (3.0, 7.0, 50.0):
        got = sorted((r.pid, r.id) for r in points_in_polygons(df, squares(spark), "id", cell=cell).collect())
        want = sorted((i, p) for i, x, y in pts for p in (1, 2, 3, 4) if inside(p, x, y))
        assert got == want


def star(rng, n, size):
    """A made-up ring of n corners around a centre, whole numbers, as WKT."""
    turn = sorted(rng.uniform(0, 2 * math.pi) for _ in range(n))
    x, y = rng.randint(-50, 50), rng.randint(-50, 50)
    far = [(rng.uniform(0.3, 1) * size, a) for a in turn]
    ring = [(round(x + d * math.cos(a)), round(y + d * math.sin(a))) for d, a in far]
    return "(" + ", ".join(f"{a} {b}" for a, b in [*ring, ring[0]]) + ")"


@pytest.mark.parametrize("cell", [4.0, 25.0, 300.0])
def test_cells_answer_like_whole_polygons(spark, cell):
    """Large, many-cornered and small polygons, with holes that may cross the edge."""
    rng = random.Random(9)
    shapes = [(i, f"P{i}", f"POLYGON ({star(rng, n, size)}, {star(rng, 5, size / 4)})")
              for i, (n, size) in enumerate([(300, 90), (5, 100), (40, 12), (4, 3), (80, 60), (7, 1)])]
    layer = polygon_layer(spark.createDataFrame(shapes, "id long, name string, wkt string"), "id", "name", "wkt")
    points = spark.createDataFrame([(i, float(rng.randint(-150, 150)), float(rng.randint(-150, 150))) for i in range(6000)],
                                   "pid long, x double, y double")
    whole = points.join(layer.select("id", "parts"), F.expr(strictly_contains_sql("parts", "x", "y")))
    found = points_in_polygons(points, layer, "id", cell=cell)
    truth = sorted((r.pid, r.id) for r in whole.collect())
    assert len(truth) > 500
    assert sorted((r.pid, r.id) for r in found.collect()) == truth


def test_cells_keep_few_edges_and_large_polygons_cover_most(spark):
    edge = [(1000 + 900 * math.cos(n / 500 * math.pi), 1000 + 900 * math.sin(n / 500 * math.pi)) for n in range(1000)]
    cells = list(cells_of([[np.array([*edge, edge[0]])]], 100.0))
    assert max(sum(len(ring) for rings in seen or [] for ring in rings) for _, seen in cells) <= 30
    area = lambda whole: sum(4.0 ** level for (level, _, _), seen in cells if (seen is None) == whole)
    assert area(True) > 2 * area(False)


def test_centroid_of_square_with_hole_is_its_centre(spark):
    rows = [(1, "POLYGON ((610000 7790000, 611000 7790000, 611000 7791000, 610000 7791000, 610000 7790000), "
                "(610400 7790400, 610600 7790400, 610600 7790600, 610400 7790600, 610400 7790400))")]
    layer = polygon_layer(spark.createDataFrame(rows, "id long, wkt string").withColumn("name", F.lit("x")),
                          "id", "name", "wkt")
    hole = layer_centroids(layer, "id").first()
    plain = layer_centroids(layer.withColumn("parts", F.expr("transform(parts, p -> slice(p, 1, 1))")), "id").first()
    assert abs(hole.lat - plain.lat) < 1e-9 and abs(hole.lng - plain.lng) < 1e-9


@pytest.mark.parametrize("n_sites", [120, 600])
@pytest.mark.parametrize("bands", [1, 4, 32])
def test_nearest_matches_brute_force(spark, n_sites, bands):
    rng = random.Random(5)
    sites = [(f"S{i:03d}", rng.uniform(-20.1, -19.8), rng.uniform(-44.1, -43.8)) for i in range(n_sites)]
    sites.append(("S000B", sites[0][1], sites[0][2]))  # a tie goes to the smaller name
    sites.append(("Z000", sites[0][1], sites[0][2]))  # in any order
    pts = [(i, rng.uniform(-20.3, -19.6), rng.uniform(-44.3, -43.6)) for i in range(300)]
    pts.append((999, 10.0, 10.0))  # far from every site
    pts.append((1000, sites[0][1], sites[0][2]))  # exactly on the tied sites
    got = {r.pid: (r.site, r.d2) for r in nearest_sites(
        spark.createDataFrame(pts, "pid long, lat double, lng double"),
        spark.createDataFrame(sites, "name string, lat double, lng double"), "pid", bands).collect()}
    assert got[1000] == ("S000", 0.0)
    for pid, lat, lng in pts:
        want = min(((lat - a) ** 2 + (lng - o) ** 2, n) for n, a, o in sites)
        assert got[pid][0] == want[1]
        assert abs(got[pid][1] - want[0]) < 1e-12


def test_nearest_without_sites_or_points(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0), (2, None, 1.0)], "pid long, lat double, lng double")
    site = spark.createDataFrame([("A", 3.0, 4.0), ("B", None, 0.0)], "name string, lat double, lng double")
    assert nearest_sites(points, site.where("false"), "pid").isEmpty()
    assert nearest_sites(points.where("false"), site, "pid").isEmpty()
    assert [tuple(r) for r in nearest_sites(points, site, "pid").collect()] == [(1, "A", 25.0)]
