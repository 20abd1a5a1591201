"""Raw rows that the scoring jobs cannot use, set aside whole with the reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import parse_point_wkt, parse_polygon_wkt
from ..functions.numbers import parse_decimal_comma, parse_plain_number
from ..functions.text import normalize_name
from ..operators.spatial import points_in_polygons
from ..session import broadcast_if_small, checkpointed
from .context import NAME_COLUMNS, ZoneRun
from .flows import cell_centroids, trips_by_origin_cell


def _names(run: ZoneRun, source: str) -> DataFrame:
    """Rows whose zone name is blank or means no zone."""
    rows = run.source(source)
    named = run.attach(rows.withColumn("name", normalize_name(F.col(NAME_COLUMNS[source]))), source)
    reason = F.when(F.col("name") == "", "no_name").when(F.col("zone").isNull(), "unknown_zone")
    return named.select(*rows.columns, reason.alias("reason"))


def _points(run: ZoneRun, source: str, x, y, unreadable: str) -> DataFrame:
    """Rows without a readable point, or with one that no polygon holds."""
    rows = run.source(source)
    located = rows.withColumns({"x": x, "y": y})
    readable = F.col("x").isNotNull() & F.col("y").isNotNull()
    inside = points_in_polygons(located.where(readable).select("x", "y").distinct(), run.polygons(), "zone_id",
                                cell=run.grid()).select("x", "y", F.lit(True).alias("inside")).distinct()
    reason = F.when(~readable, unreadable).when(F.col("inside").isNull(), "outside")
    return located.join(inside, ["x", "y"], "left").select(*rows.columns, reason.alias("reason"))


def _boardings(run: ZoneRun) -> DataFrame:
    """Rows of unknown stops, and rows whose quantity is no number; a row can be both."""
    rows = run.source("stop_boardings")
    stops = broadcast_if_small(checkpointed(run.source("bus_stops").select("stop_id", F.lit(True).alias("known"))
                                            .where("stop_id IS NOT NULL").distinct()))
    reasons = F.array_compact(F.array(F.when(F.col("known").isNull(), "unknown_stop"),
                                      F.when(parse_plain_number(F.col("weekday_boardings")).isNull(), "bad_quantity")))
    return rows.join(stops, "stop_id", "left").select(*rows.columns, F.explode(reasons).alias("reason"))


def _trips(run: ZoneRun) -> DataFrame:
    """Trips from cells that no row gives a readable geometry."""
    rows = run.source("od_trips")
    cells = run.keep("origin_cells", lambda: trips_by_origin_cell(run))
    placed = run.keep("cell_centroids", lambda: cell_centroids(run, cells))
    return rows.join(run.side(placed).select("origin_cell"), "origin_cell", "left_anti").select(
        *rows.columns, F.lit("no_geometry").alias("reason"))


def rejected(run: ZoneRun) -> dict[str, DataFrame]:
    """Per source, its unusable rows with a ``reason``."""
    shapes = run.source("zone_shapes")
    point = parse_point_wkt(F.col("geometry_wkt"))
    found = {
        "zone_shapes": shapes.withColumn("reason", F.when(parse_polygon_wkt(F.col("geometry_wkt")).isNull(), "bad_geometry")),
        "firms": _names(run, "firms"),
        "municipal_parks": _names(run, "municipal_parks"),
        "sports_facilities": _names(run, "sports_facilities"),
        "bus_stops": _points(run, "bus_stops", point["x"], point["y"], "bad_geometry"),
        "traffic_accidents": _points(run, "traffic_accidents", parse_decimal_comma(F.col("coord_x")),
                                     parse_decimal_comma(F.col("coord_y")), "no_coordinates"),
        "stop_boardings": _boardings(run),
        "od_trips": _trips(run),
    }
    return {source: rows.where("reason IS NOT NULL") for source, rows in found.items()}


def write_rejected(run: ZoneRun, folder: str) -> DataFrame:
    """Write the unusable rows of each source to ``folder``; returns source,
    record (the first column as text) and reason of each."""
    parts = []
    for source, rows in rejected(run).items():
        rows.write.parquet(f"{folder}/{source}")
        written = run.spark.read.parquet(f"{folder}/{source}")
        parts.append(written.select(F.lit(source).alias("source"), F.col(written.columns[0]).cast("string").alias("record"), "reason"))
    return reduce(DataFrame.unionByName, parts)
