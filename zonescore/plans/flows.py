"""Flows job: trips leaving each zone.

Trips are aggregated to origin cells first (one month of trips shrinks to a
few thousand cells), cells are placed at the nearest zone centroid, the
site names are resolved, and cell totals are summed per zone. Nothing is
collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.geometry import parse_polygon_wkt
from ..functions.text import normalize_name
from ..operators.matching import rejects
from ..operators.ranking import table_stats
from ..operators.spatial import layer_centroids, nearest_sites
from .context import ZoneRun

STAGE, SOURCE = "flows", "od"


@dataclass
class Stage:
    table: DataFrame
    rejects: DataFrame


def trips_by_origin_cell(run: ZoneRun, trips: DataFrame | None = None) -> DataFrame:
    """Per origin cell: trips (rows), distinct destinations and the smallest
    non-null geometry text; cells with no geometry give no row.

    Trip rows only meet hash aggregates with a map-side combine: they are never
    sorted, and a busy origin cell is spread over many tasks by its destinations.
    Geometries are long and repeat per origin, so they never travel with the
    destinations. The smallest text needs a sort; counting the trips of each
    geometry keeps that sort to one row per cell and geometry. A mere distinct
    would not, since the optimizer drops it below a minimum.
    """
    trips = run.source("od_trips") if trips is None else trips
    cells = (trips.groupBy("origin_cell", "origin_geometry").agg(F.count("*").alias("n"))
             .groupBy("origin_cell").agg(F.sum("n").cast("bigint").alias("trips"), F.min("origin_geometry").alias("geometry"))
             .filter(F.col("geometry").isNotNull()))
    reached = (trips.select(F.col("origin_cell").alias("_cell"), "dest_cell").distinct()
               .groupBy("_cell").agg(F.count("dest_cell").cast("bigint").alias("destinations")))
    return cells.join(reached, F.col("origin_cell").eqNullSafe(F.col("_cell"))).select(
        "origin_cell", "trips", "destinations", "geometry")


def late_trip_share(trips: DataFrame) -> DataFrame:
    """Per origin cell: trip rows, rows boarded before the trip month (late
    rows that the flows still count) and their share.

    The trip month is the calendar month of the latest boarding (wall-clock
    for timestamps without a zone, else in the session time zone); its year
    and month come from one aggregate job and enter the plan as literals. The per-cell counts are fixed-width, so a busy cell is
    combined map-side like any other. Columns: origin_cell, month_start,
    trips, late_trips, late_share, ordered by late_share descending, then
    origin_cell.
    """
    last = table_stats(trips, [F.year(F.max("boarded_at")).alias("y"), F.month(F.max("boarded_at")).alias("m")])
    parts = [F.lit(last["y"]), F.lit(last["m"]), F.lit(1), F.lit(0), F.lit(0), F.lit(0)]
    without_zone = isinstance(trips.schema["boarded_at"].dataType, T.TimestampNTZType)
    start = F.make_timestamp_ntz(*parts) if without_zone else F.make_timestamp(*parts)
    late = F.col("boarded_at") < start
    per_cell = trips.groupBy("origin_cell").agg(
        F.count("*").cast("bigint").alias("trips"), F.count_if(late).cast("bigint").alias("late_trips"))
    return (per_cell.select("origin_cell", start.alias("month_start"), "trips", "late_trips",
                            (F.col("late_trips") / F.col("trips")).alias("late_share"))
            .orderBy(F.desc("late_share"), F.asc("origin_cell")))


def cell_centroids(run: ZoneRun, cells: DataFrame | None = None) -> DataFrame:
    """WGS84 area centroid of each origin cell's hexagon; bad geometry skipped."""
    cells = trips_by_origin_cell(run) if cells is None else cells
    layer = cells.select("origin_cell", parse_polygon_wkt(F.col("geometry")).alias("parts")).filter(
        F.col("parts").isNotNull())
    return layer_centroids(layer, "origin_cell")


def zone_sites(run: ZoneRun) -> DataFrame:
    """Zone centroids as named sites: upper-cased popular name, and for a
    repeated name the polygon with the larger zone id."""
    layer = run.polygons().filter(F.col("name").isNotNull()).withColumn("site", F.upper("name"))
    latest = layer.groupBy("site").agg(F.max("zone_id").alias("zone_id"))
    chosen = layer.join(latest, ["site", "zone_id"], "inner").select("zone_id", "site", "parts")
    centroids = layer_centroids(chosen, "zone_id")
    return chosen.select("zone_id", "site").join(centroids, "zone_id").select(
        F.col("site").alias("name"), "lat", "lng")


def cells_to_nearest_zone(run: ZoneRun, cells: DataFrame | None = None, with_rejects: bool = False):
    """Each origin cell with its nearest site (plain degrees), the squared
    distance and the resolved zone (null if the site name is unresolved)."""
    cells = run.keep("origin_cells", lambda: trips_by_origin_cell(run)) if cells is None else cells
    cents = cell_centroids(run, cells)
    sites = zone_sites(run)
    near = run.keep("nearest", lambda: nearest_sites(cents, sites, "origin_cell"))
    near = near.withColumn("name", normalize_name(F.col("site")))
    placed = run.attach(near, "zone_shapes")
    out = placed.select("origin_cell", "site", "d2", "zone")
    if with_rejects:
        return out, rejects(placed, STAGE, SOURCE)
    return out


def trips_by_zone(run: ZoneRun) -> Stage:
    """Per zone: trips (sum of cell trips) and cell_destinations (sum of
    per-cell distinct destination counts; a shared destination counts again).
    Cells whose site name is unresolved are dropped, not reassigned."""
    cells = run.keep("origin_cells", lambda: trips_by_origin_cell(run))
    near, rej = cells_to_nearest_zone(run, cells, with_rejects=True)
    placed = cells.join(near.filter(F.col("zone").isNotNull()).select("origin_cell", "zone"), "origin_cell")
    table = placed.groupBy("zone").agg(F.sum("trips").cast("bigint").alias("trips"),
                                       F.sum("destinations").cast("bigint").alias("cell_destinations"))
    return Stage(table, rej)


def cell_zones(run: ZoneRun) -> DataFrame:
    """The zone of each origin cell that has one: origin_cell, zone."""
    return run.keep("cell_zones", lambda: cells_to_nearest_zone(run).where(
        "zone IS NOT NULL AND origin_cell IS NOT NULL").select("origin_cell", "zone"))


def trips_between_zones(run: ZoneRun) -> DataFrame:
    """Trips from each zone to each zone and their share of the origin's trips.
    A destination cell that no trip leaves has no zone: null."""
    pairs = run.source("od_trips").groupBy("origin_cell", "dest_cell").agg(F.count("*").alias("n"))
    zones = run.side(cell_zones(run))
    matrix = (pairs.join(zones.withColumnRenamed("zone", "origin_zone"), "origin_cell")
              .join(zones.select(F.col("origin_cell").alias("dest_cell"), F.col("zone").alias("dest_zone")), "dest_cell", "left")
              .groupBy("origin_zone", "dest_zone").agg(F.sum("n").alias("trips")))
    leaving = F.sum("trips").over(Window.partitionBy("origin_zone"))
    return matrix.withColumn("share", F.col("trips") / leaving)
