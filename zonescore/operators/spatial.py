"""Spatial operators: polygon layers, containment joins, centroids and the
nearest-site join, all as DataFrame plans.

* **Containment** is an equi-join on grid cells. Each polygon is cut into cells,
  smaller where it has many vertices, and each cell keeps only the edges that its
  points can tell apart. The cells are the small side, broadcast after a size check,
  so the large point side never shuffles. A cell that a polygon covers whole needs
  no test; elsewhere the exact crossing-number predicate decides.
* **Nearest site**: sites are grouped in a fixed number of cells. Each point
  is compared with the cells' boxes, which tell the few cells that can hold its
  nearest site, and then joins the sites of these. Exact for any distance.
* **Centroids** project every vertex from UTM to WGS84 and add signed ring
  areas (holes subtract) with array functions, one polygon per row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.clipping import cells_of
from ..functions.geometry import (parse_polygon_wkt, primed_to_wgs84, ring_sums_sql,
                                  strictly_contains_sql, utm_primed)
from ..session import broadcast_if_small, checkpointed


def polygon_layer(df: DataFrame, key: str, name: str, wkt: str) -> DataFrame:
    """Polygon rows whose WKT parses, with shape statistics.

    Columns: ``key``, ``name``, parts (parsed geometry), part_count, rings,
    vertices, min_x, min_y, max_x, max_y. Rows with blank or bad geometry are
    dropped; :func:`bad_geometry_count` counts them.
    """
    parsed = df.select(F.col(key), F.col(name).alias("name"), F.col(wkt).alias("wkt"),
                       parse_polygon_wkt(F.col(wkt)).alias("parts"))
    parsed = parsed.filter(F.col("parts").isNotNull())
    xs = F.flatten(F.transform("parts", lambda p: F.flatten(F.transform(p, lambda r: F.transform(r, lambda v: v[0])))))
    ys = F.flatten(F.transform("parts", lambda p: F.flatten(F.transform(p, lambda r: F.transform(r, lambda v: v[1])))))
    return parsed.select(
        key, "name", "wkt", "parts",
        F.size("parts").cast("bigint").alias("part_count"),
        F.aggregate("parts", F.lit(0).cast("bigint"), lambda acc, p: acc + F.size(p)).alias("rings"),
        F.size(xs).cast("bigint").alias("vertices"),
        F.array_min(xs).alias("min_x"), F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"), F.array_max(ys).alias("max_y"),
    )


def bad_geometry_count(df: DataFrame, wkt: str) -> DataFrame:
    """One row: rows whose geometry is null or blank, and rows whose
    non-blank text does not parse."""
    blank = F.col(wkt).isNull() | (F.trim(F.col(wkt)) == "")
    bad = ~blank & parse_polygon_wkt(F.col(wkt)).isNull()
    return df.agg(F.count_if(blank).alias("blank_geometry"), F.count_if(bad).alias("bad_geometry"))


def grid_cell_size(layer: DataFrame) -> float:
    """Cell size for the containment grid: the median polygon extent, so a
    typical polygon covers about four cells. One scalar reaches the driver."""
    ext = F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y"))
    row = layer.agg(F.percentile_approx(ext, 0.5).alias("g")).first()
    g = row.g if row is not None else None
    return float(g) if g and g > 0 else 1.0


def polygon_cells(layer: DataFrame, key: str, cell: float, keep: tuple[str, ...] = ("name",)) -> DataFrame:
    """Grid cells that hold the polygons: level, cx, cy and the ``parts`` as the cell
    sees them (null if the polygon covers it). Each row of the layer is a polygon of
    its own, whatever its key."""
    columns = [key, *keep]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cells, shapes = [], [], []
            for row, parts in enumerate(batch.column("parts").to_pylist()):
                for place, seen in cells_of([[np.array(ring) for ring in rings] for rings in parts], cell):
                    rows.append(row)
                    cells.append(place)
                    shapes.append(seen and [[ring.tolist() for ring in rings] for rings in seen])
            own = [batch.column(c).take(pa.array(rows, pa.int64())) for c in columns]
            places = [pa.array([place[n] for place in cells], pa.int64()) for n in range(3)]
            yield pa.RecordBatch.from_arrays([*own, *places, pa.array(shapes, batch.schema.field("parts").type)],
                                             [*columns, "level", "cx", "cy", "parts"])

    rows = layer.select(*columns, "parts")
    numbers = [T.StructField(c, T.LongType()) for c in ("level", "cx", "cy")]
    return rows.mapInArrow(cut, T.StructType([*rows.schema.fields[:-1], *numbers, T.StructField("parts", rows.schema["parts"].dataType)]))


def points_in_polygons(points: DataFrame, layer: DataFrame, key: str,
                       keep: tuple[str, ...] = ("name",), cell: float | None = None,
                       cells: DataFrame | None = None, cells_checked: bool = False) -> DataFrame:
    """Join each point (columns ``x``, ``y``) to every polygon that strictly
    contains it. A point on an edge or in a hole matches nothing; a point in
    two overlapping polygons gives two rows; a point in none gives none.

    ``cells`` may pass a prepared :func:`polygon_cells` table built with the
    same ``cell`` size, so several point layers share one; with
    ``cells_checked`` it is already marked for broadcast (or not).
    """
    size = grid_cell_size(layer) if cell is None else cell
    if cells is None:
        cells = checkpointed(polygon_cells(layer, key, size, keep))
    levels = sorted(r.level for r in cells.select("level").distinct().collect())  # at most one for each doubling of size
    cells = cells if cells_checked else broadcast_if_small(cells)
    place = F.explode(F.array(*(F.struct(
        F.lit(level).cast("bigint").alias("level"), F.floor(F.col("x") / F.lit(size * 2.0 ** level)).alias("cx"),
        F.floor(F.col("y") / F.lit(size * 2.0 ** level)).alias("cy")) for level in levels or [0])))
    located = points.withColumn("place", place).select(*points.columns, "place.*")
    inside = F.col("parts").isNull() | F.expr(strictly_contains_sql("parts", "x", "y"))
    return located.join(cells, ["level", "cx", "cy"], "inner").filter(inside).drop("level", "cx", "cy", "parts")


def layer_centroids(layer: DataFrame, key: str, zone: int = 23, south: bool = True) -> DataFrame:
    """Area centroid in WGS84 degrees (``lat``, ``lng``) of each polygon of a
    UTM layer. Every vertex is projected with array functions on its own row
    (no explode, no regrouping shuffle); each ring's signed shoelace sums
    are then combined, holes subtracting. Each stage is its own projection
    and no filter follows an expensive one, so the optimizer never copies a
    stage's arrays into several expressions."""
    def each_vertex(col, fn):
        return F.transform(col, lambda p: F.transform(p, lambda r: F.transform(r, fn)))

    primed = layer.select(key, each_vertex("parts", lambda v: utm_primed(v[0], v[1], south)).alias("pp"))
    lonlat = primed.select(key, each_vertex("pp", lambda e: _lng_lat(primed_to_wgs84(e, zone))).alias("dp"))
    rings = lonlat.select(key, F.expr(
        f"transform(dp, p -> transform(p, r -> named_struct('s', {ring_sums_sql('r')}, "
        f"'x0', r[0][0], 'y0', r[0][1])))").alias("rs"))
    totals = rings.select(key, F.expr(
        f"aggregate(flatten(transform(rs, p -> transform(p, (t, j) -> {_ring_weight_sql('t', 'j')}))), "
        "named_struct('w', 0D, 'wx', 0D, 'wy', 0D), "
        "(acc, c) -> named_struct('w', acc.w + c.w, 'wx', acc.wx + c.wx, 'wy', acc.wy + c.wy))").alias("t"))
    area = F.col("t.w")
    return totals.select(key, F.when(area != 0, F.col("t.wy") / area).alias("lat"),
                         F.when(area != 0, F.col("t.wx") / area).alias("lng")).filter(F.col("lat").isNotNull())


def _lng_lat(point):
    return F.array(point["lng"], point["lat"])


def _ring_weight_sql(t: str, j: str) -> str:
    """SQL struct (w, wx, wy) of one ring from its sums: signed area (the
    outer ring, index 0, adds; holes subtract) and area times centroid; all
    zero for a degenerate ring."""
    a = f"{t}.s.a"
    w = f"(CASE WHEN {j} = 0 THEN 1D ELSE -1D END) * abs({a}) / 2"
    cx = f"({t}.x0 + {t}.s.mx / ({a} * 3))"
    cy = f"({t}.y0 + {t}.s.my / ({a} * 3))"
    return (f"CASE WHEN {a} = 0 THEN named_struct('w', 0D, 'wx', 0D, 'wy', 0D) "
            f"ELSE named_struct('w', {w}, 'wx', {w} * {cx}, 'wy', {w} * {cy}) END")


# Sites are dealt into this many bands of latitude, and each band into as many
# of longitude. Tasks compare points with the boxes of these cells, so the table
# of boxes has a fixed size for any number of sites.
BANDS = 32
POINTS_AT_ONCE = 1000


def _band(value: str, edges: list[float]) -> Column:
    return F.size(F.filter(F.array(*[F.lit(e) for e in edges]), lambda edge: edge < F.col(value)))


def nearest_sites(points: DataFrame, sites: DataFrame, key: str, bands: int = BANDS) -> DataFrame:
    """One-nearest-neighbour join in plain degrees.

    ``points``: ``key`` (one row each), lat, lng; ``sites``: name, lat, lng. Returns
    ``key``, site, d2 with d2 = dlat^2 + dlng^2 minimal, ties to the smallest
    site name, with no distance limit. Points and sites without a position take
    no part.

    Sites are grouped in cells that hold similar numbers of them. The nearest
    site is no farther than the farthest corner of any cell's box, so a point
    meets only the sites of cells that begin within the least of these
    distances: few, wherever the point lies.
    """
    sites = sites.select("name", "lat", "lng").dropna(subset=["lat", "lng"])
    points = points.select(key, "lat", "lng").dropna(subset=["lat", "lng"])
    shares = F.array(*[F.lit(n / bands) for n in range(1, bands)])
    edges = sites.agg(*[F.percentile_approx(c, shares).alias(c) for c in ("lat", "lng")]).first()
    cell = _band("lat", edges.lat or []) * bands + _band("lng", edges.lng or [])
    sites = checkpointed(sites.withColumn("cell", cell))
    boxes = sites.groupBy("cell").agg(F.min("lat"), F.max("lat"), F.min("lng"), F.max("lng")).toPandas()
    cells, box = boxes["cell"].to_numpy("int32"), boxes.iloc[:, 1:].to_numpy("float64").T

    def near_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch) if len(cells) else 0, POINTS_AT_ONCE):
                part = batch.iloc[at:at + POINTS_AT_ONCE]
                least = most = 0.0
                for axis, low, high in (("lat", *box[:2]), ("lng", *box[2:])):
                    from_low, from_high = (part[axis].to_numpy()[:, None] - edge for edge in (low, high))
                    least = least + np.maximum(np.maximum(-from_low, from_high), 0) ** 2
                    most = most + np.maximum(np.abs(from_low), np.abs(from_high)) ** 2
                row, found = np.nonzero(least <= most.min(axis=1, keepdims=True) * (1 + 1e-9))
                yield pd.DataFrame({c: part[c].to_numpy(object)[row] for c in part}).assign(cell=cells[found])

    schema = T.StructType([*points.schema.fields, T.StructField("cell", T.IntegerType())])
    placed = sites.select("cell", F.col("name").alias("site"), F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    d_lat, d_lng = F.col("lat") - F.col("s_lat"), F.col("lng") - F.col("s_lng")
    return (points.mapInPandas(near_cells, schema).join(broadcast_if_small(placed), "cell")
            .groupBy(key).agg(F.min(F.struct((d_lat * d_lat + d_lng * d_lng).alias("d2"), "site")).alias("nearest"))
            .select(key, "nearest.site", "nearest.d2"))
