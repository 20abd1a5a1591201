"""Geometry as plain Spark columns.

A polygon layer holds ``parts``: ``array<array<array<array<double>>>>``
(parts, rings, vertices, ``[x, y]``); ring 0 of a part is its outer ring and
the others are holes. WKT is turned into this shape by rewriting it as JSON
and calling ``from_json``, so bad text becomes null instead of failing.

Containment, crossings and areas are SQL higher-order functions over the
vertex arrays; projection from UTM to WGS84 is the Krueger series written
with built-in math functions. No per-row Python is involved.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

PARTS_TYPE = "array<array<array<array<double>>>>"

_NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
_POLY_HEAD = r"(?i)^\s*(MULTIPOLYGON|POLYGON)\s*(\(.*\))\s*$"
_POINT = rf"(?i)^\s*POINT\s*\(\s*({_NUM})\s+({_NUM})\s*\)\s*$"


def parse_polygon_wkt(wkt: Column) -> Column:
    """WKT ``POLYGON`` / ``MULTIPOLYGON`` text as ``parts``; null if the text
    is blank, truncated, of another type, or has a ring of fewer than three
    vertices."""
    kind = F.upper(F.regexp_extract(wkt, _POLY_HEAD, 1))
    body = F.regexp_extract(wkt, _POLY_HEAD, 2)
    as_json = F.translate(F.regexp_replace(body, rf"({_NUM})\s+({_NUM})", "[$1,$2]"), "()", "[]")
    wrapped = F.when(kind == "POLYGON", F.concat(F.lit("["), as_json, F.lit("]"))).when(
        kind == "MULTIPOLYGON", as_json)
    parsed = F.from_json(wrapped, PARTS_TYPE)
    return F.when(_well_formed(parsed), parsed)


def _well_formed(parts: Column) -> Column:
    return (F.size(parts) > 0) & F.forall(
        parts,
        lambda p: (F.size(p) > 0) & F.forall(
            p,
            lambda r: (F.size(r) >= 3) & F.forall(
                r, lambda v: (F.size(v) == 2) & v[0].isNotNull() & v[1].isNotNull()),
        ),
    )


def parse_point_wkt(wkt: Column) -> Column:
    """``POINT (x y)`` as ``struct<x: double, y: double>``; null for blank,
    ``POINT EMPTY`` or other text."""
    ok = wkt.rlike(_POINT)
    return F.when(ok, F.struct(
        F.regexp_extract(wkt, _POINT, 1).cast("double").alias("x"),
        F.regexp_extract(wkt, _POINT, 2).cast("double").alias("y"),
    ))


def _ring_sql(ring: str, px: str, py: str) -> tuple[str, str]:
    """SQL for (point strictly right-crossing count is odd, point on an edge)."""
    idx = f"sequence(0, size({ring}) - 2)"
    x1, y1 = f"{ring}[i][0]", f"{ring}[i][1]"
    x2, y2 = f"{ring}[i + 1][0]", f"{ring}[i + 1][1]"
    inside = (
        f"aggregate({idx}, 0, (acc, i) -> acc + CASE WHEN ({y1} > {py}) <> ({y2} > {py}) THEN "
        f"CASE WHEN {px} < {x1} + ({py} - {y1}) * ({x2} - {x1}) / ({y2} - {y1}) THEN 1 ELSE 0 END "
        f"ELSE 0 END) % 2 = 1"
    )
    on_edge = (
        f"exists({idx}, i -> ({x2} - {x1}) * ({py} - {y1}) - ({y2} - {y1}) * ({px} - {x1}) = 0 "
        f"AND {px} BETWEEN least({x1}, {x2}) AND greatest({x1}, {x2}) "
        f"AND {py} BETWEEN least({y1}, {y2}) AND greatest({y1}, {y2}))"
    )
    return inside, on_edge


def strictly_contains_sql(parts: str, px: str, py: str) -> str:
    """SQL predicate: the point lies in the interior of some part, i.e. inside
    its outer ring, outside and off every hole, and on no edge."""
    outer_in, outer_edge = _ring_sql("p[0]", px, py)
    hole_in, hole_edge = _ring_sql("h", px, py)
    return (
        f"exists({parts}, p -> ({outer_in}) AND NOT ({outer_edge}) AND NOT exists("
        f"slice(p, 2, size(p) - 1), h -> ({hole_in}) OR ({hole_edge})))"
    )


# --- UTM to WGS84 (transverse Mercator, Krueger series to third order) ---

GRS80_A = 6378137.0
GRS80_F = 1 / 298.257222101
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0


def utm_zone_meridian(zone: int) -> float:
    return -183.0 + 6.0 * zone


def _series(a: float, f: float) -> tuple[float, tuple[float, ...], tuple[float, ...]]:
    n = f / (2 - f)
    big_a = a / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64)
    beta = (n / 2 - 2 * n ** 2 / 3 + 37 * n ** 3 / 96, n ** 2 / 48 + n ** 3 / 15, 17 * n ** 3 / 480)
    delta = (2 * n - 2 * n ** 2 / 3 - 2 * n ** 3, 7 * n ** 2 / 3 - 8 * n ** 3 / 5, 56 * n ** 3 / 15)
    return big_a, beta, delta


def utm_primed(x: Column, y: Column, south: bool = True,
               a: float = GRS80_A, f: float = GRS80_F) -> Column:
    """First stage of the inverse projection: ``struct<xi, eta>`` (the primed
    Gauss-Krueger coordinates) for UTM easting/northing in metres."""
    big_a, beta, _ = _series(a, f)
    k = UTM_K0 * big_a
    xi = (y - F.lit(UTM_FALSE_NORTHING_SOUTH if south else 0.0)) / F.lit(k)
    eta = (x - F.lit(UTM_FALSE_EASTING)) / F.lit(k)
    xi_p = xi
    eta_p = eta
    for j, b in enumerate(beta, start=1):
        xi_p = xi_p - F.lit(b) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
        eta_p = eta_p - F.lit(b) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
    return F.struct(xi_p.alias("xi"), eta_p.alias("eta"))


def primed_to_wgs84(prime: Column, zone: int = 23, a: float = GRS80_A, f: float = GRS80_F) -> Column:
    """Second stage: from :func:`utm_primed` to ``struct<lng, lat>`` in
    degrees. Split in two so each projected expression stays small. No datum
    shift is applied (GRS80 and WGS84 agree to well under a metre)."""
    _, _, delta = _series(a, f)
    xi_p, eta_p = prime["xi"], prime["eta"]
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    lat = chi
    for j, d in enumerate(delta, start=1):
        lat = lat + F.lit(d) * F.sin(F.lit(2.0 * j) * chi)
    lng = F.lit(math.radians(utm_zone_meridian(zone))) + F.atan2(F.sinh(eta_p), F.cos(xi_p))
    return F.struct(F.degrees(lng).alias("lng"), F.degrees(lat).alias("lat"))


def utm_to_wgs84(x: Column, y: Column, zone: int = 23, south: bool = True) -> Column:
    """``struct<lng, lat>`` in degrees for UTM easting/northing in metres."""
    return primed_to_wgs84(utm_primed(x, y, south), zone)


def ring_sums_sql(ring: str) -> str:
    """SQL struct of shoelace sums (``a``: twice the signed area, ``mx``, ``my``:
    first moments times six) of one ring of ``[x, y]`` vertices, taken
    relative to its first vertex for precision."""
    idx = f"sequence(0, size({ring}) - 2)"
    x1, y1 = f"({ring}[i][0] - {ring}[0][0])", f"({ring}[i][1] - {ring}[0][1])"
    x2, y2 = f"({ring}[i + 1][0] - {ring}[0][0])", f"({ring}[i + 1][1] - {ring}[0][1])"
    cross = f"({x1} * {y2} - {x2} * {y1})"
    return (
        f"aggregate({idx}, named_struct('a', 0D, 'mx', 0D, 'my', 0D), (s, i) -> named_struct("
        f"'a', s.a + {cross}, 'mx', s.mx + ({x1} + {x2}) * {cross}, 'my', s.my + ({y1} + {y2}) * {cross}))"
    )
