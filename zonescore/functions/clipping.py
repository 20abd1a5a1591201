"""Polygons cut down to what the points of one grid cell can tell apart.

Small per-polygon helpers for use inside tasks. Whether a point is in a polygon is
told by the edges that a ray from the point crosses. For the points of a cell, a
stretch of a ring that stays on one side of the cell can be made one edge
without changing any answer, so a cell needs only the edges near it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# A cell with more vertices is split, down to the smallest cells.
MOST_VERTICES = 24
SMALLEST_LEVEL = -4
Cell = tuple[int, int, int]


def sides(ring: np.ndarray, box: tuple[float, float, float, float]) -> list[np.ndarray]:
    """Which vertices are left of, right of, below and above the box."""
    x0, y0, x1, y1 = box
    return [ring[:, 0] < x0, ring[:, 0] > x1, ring[:, 1] < y0, ring[:, 1] > y1]


def shortened(ring: np.ndarray, box: tuple[float, float, float, float]) -> np.ndarray:
    """The closed ring without vertices that lie, with both neighbours, on one side of the box."""
    for side in range(4):
        out = sides(ring, box)[side]
        spare = np.zeros(len(ring), bool)
        spare[1:-1] = out[:-2] & out[1:-1] & out[2:]
        ring = ring[~spare]
    return ring


def passes_by(ring: np.ndarray, box: tuple[float, float, float, float]) -> bool:
    """True if no edge can touch the box."""
    return bool(np.logical_or.reduce([out[:-1] & out[1:] for out in sides(ring, box)]).all())


def holds(ring: np.ndarray, x: float, y: float) -> bool:
    """Whether a point that is on no edge lies inside the ring."""
    (x1, y1), (x2, y2) = ring[:-1].T, ring[1:].T
    crosses = (y1 > y) != (y2 > y)
    return bool((x < x1 + (y - y1) * (x2 - x1) / np.where(crosses, y2 - y1, 1))[crosses].sum() % 2)


def clipped(parts: list[list[np.ndarray]], box: tuple[float, float, float, float]) -> list[list[np.ndarray]] | None:
    """The polygon's parts as the box sees them: none if it is outside all, None if a
    part covers it whole."""
    centre = (box[0] + box[2]) / 2, (box[1] + box[3]) / 2
    seen = []
    for rings in parts:
        rings = [shortened(ring, box) for ring in rings]
        apart = [passes_by(ring, box) for ring in rings]
        if apart[0] and not holds(rings[0], *centre) or any(
                by and holds(hole, *centre) for hole, by in zip(rings[1:], apart[1:])):
            continue
        rings = rings[:1] + [hole for hole, by in zip(rings[1:], apart[1:]) if not by]
        if apart[0] and len(rings) == 1:
            return None
        seen.append(rings)
    return seen


def cells_of(parts: list[list[np.ndarray]], size: float) -> Iterator[tuple[Cell, list[list[np.ndarray]] | None]]:
    """Cells (level, column, row) that together hold the polygon, with its parts as
    each sees them. Cells of level n are ``size * 2 ** n`` wide. Level 0 or the first at
    which the polygon spans at most two cells each way is split where it has many
    vertices, or where smaller cells would be covered whole."""
    corners = np.concatenate([rings[0] for rings in parts])
    low, high = corners.min(axis=0), corners.max(axis=0)
    level = max(0, int(np.ceil(np.log2(max((high - low).max() / size, 1)))))
    first, last = (np.floor(corner / (size * 2.0 ** level)).astype(int) for corner in (low, high))
    left = [((level, column, row), parts) for column in range(first[0], last[0] + 1) for row in range(first[1], last[1] + 1)]
    while left:
        (level, column, row), above = left.pop()
        width = size * 2.0 ** level
        slack = 1e-6 * width  # for points that rounding puts beside their cell
        box = (column * width - slack, row * width - slack, (column + 1) * width + slack, (row + 1) * width + slack)
        seen = clipped(above, box)
        if seen and level > SMALLEST_LEVEL and (level > 0 or sum(len(r) for rings in seen for r in rings) > MOST_VERTICES):
            left += [((level - 1, 2 * column + c, 2 * row + r), seen) for c in (0, 1) for r in (0, 1)]
        elif seen is None or seen:
            yield (level, column, row), seen
