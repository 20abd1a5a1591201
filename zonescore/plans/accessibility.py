"""Accessibility job: bus stops, weekday boardings and accidents per zone
from point-in-polygon joins, and the weighted accessibility index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import parse_point_wkt
from ..functions.numbers import parse_decimal_comma, parse_number_or_zero
from ..functions.text import normalize_name
from ..operators.matching import rejects
from ..operators.ranking import percentile_ranks, weighted_sum
from ..operators.spatial import points_in_polygons
from .context import ZoneRun

STAGE = "accessibility"
# Weights of the index: boardings, stops, and the inverse of accidents.
ACCESS_WEIGHTS = (0.5, 0.3, 0.2)


@dataclass
class Stage:
    table: DataFrame
    rejects: DataFrame


def in_zones(run: ZoneRun, points: DataFrame) -> DataFrame:
    """Points (``x``, ``y``) joined to every zone polygon strictly containing
    them: polygon_name and its zone, null if the name is unresolved. Names are
    resolved on the polygons, so points meet no second join."""
    return points_in_polygons(points, run.zone_polygons(), "zone_id", ("name", "zone"), run.grid(),
                              run.side(run.polygon_cells()), cells_checked=True).withColumnRenamed("name", "polygon_name")


def stop_points(run: ZoneRun) -> DataFrame:
    """Stops with a readable point: stop_id, x, y."""
    stops = run.source("bus_stops").select("stop_id", parse_point_wkt(F.col("geometry_wkt")).alias("p"))
    return stops.filter(F.col("p").isNotNull()).select("stop_id", F.col("p.x").alias("x"), F.col("p.y").alias("y"))


def stops_in_zones(run: ZoneRun) -> DataFrame:
    """Bus stop rows (repeats kept) in each zone polygon that holds them."""
    return in_zones(run, stop_points(run)).select("stop_id", "x", "y", "polygon_name", "zone")


def stop_counts(run: ZoneRun) -> DataFrame:
    """Rows of :func:`stops_in_zones` per stop and polygon name, joined once per run."""
    return run.keep("stop_counts", lambda: stops_in_zones(run).groupBy("stop_id", "polygon_name", "zone").agg(
        F.count("*").alias("n")))


def accident_coordinates(run: ZoneRun) -> DataFrame:
    """Accident coordinates written with a decimal comma, as numbers."""
    acc = run.source("traffic_accidents")
    return acc.select("report_id", parse_decimal_comma(F.col("coord_x")).alias("x"),
                      parse_decimal_comma(F.col("coord_y")).alias("y"))


def accident_points(run: ZoneRun) -> DataFrame:
    return accident_coordinates(run).filter(F.col("x").isNotNull() & F.col("y").isNotNull())


def accidents_in_zones(run: ZoneRun) -> DataFrame:
    """Accident rows (repeated reports kept) in each zone polygon that holds them."""
    return in_zones(run, accident_points(run)).select("report_id", "x", "y", "polygon_name", "zone")


def accident_counts(run: ZoneRun) -> DataFrame:
    """Rows of :func:`accidents_in_zones` per polygon name, joined once per run."""
    return run.keep("accident_counts", lambda: accidents_in_zones(run).groupBy("polygon_name", "zone").agg(
        F.count("*").alias("n")))


def boarding_quantities(run: ZoneRun) -> DataFrame:
    """Weekday boardings as a number; decimal commas and every failure are 0."""
    b = run.source("stop_boardings")
    return b.select("stop_id", "line_code", parse_number_or_zero(F.col("weekday_boardings")).alias("quantity"))


def stop_zone_lookup(stops: DataFrame) -> DataFrame:
    """One zone per stop id (the smallest), so boarding rows never multiply."""
    return stops.filter(F.col("zone").isNotNull()).groupBy("stop_id").agg(F.min("zone").alias("zone"))


def boardings_by_zone(run: ZoneRun) -> DataFrame:
    """Sum of boardings per zone through the stop lookup; ids are matched as
    exact text, null and unknown ids are dropped. Boardings are summed per stop
    before the join, so a busy stop is one row there."""
    return (boardings_by_stop(run).join(stop_zone_lookup(stop_counts(run)), "stop_id", "inner")
            .groupBy("zone").agg(F.sum("boardings").cast("double").alias("boardings")))


def boardings_by_stop(run: ZoneRun) -> DataFrame:
    return boarding_quantities(run).filter(F.col("stop_id").isNotNull()).groupBy("stop_id").agg(
        F.sum("quantity").alias("boardings"))


def count_per_zone(counts: DataFrame, out: str) -> DataFrame:
    """Sum of ``n`` per zone."""
    return counts.filter(F.col("zone").isNotNull()).groupBy("zone").agg(F.sum("n").cast("bigint").alias(out))


def access_ranks(measures: DataFrame) -> DataFrame:
    """Average-tie percentile ranks of stops, boardings and accidents."""
    ranked = percentile_ranks(measures, {"stops": "pr_stops", "boardings": "pr_boardings",
                                         "accidents": "pr_accidents"})
    return ranked.withColumn("inv_accidents", F.lit(1.0) - F.col("pr_accidents"))


def access_measures(run: ZoneRun) -> DataFrame:
    """Stops, boardings and accidents of every zone with a stop or an accident."""
    return run.keep("access_measures", lambda: (
        count_per_zone(stop_counts(run), "stops").join(boardings_by_zone(run), "zone", "full")
        .join(count_per_zone(accident_counts(run), "accidents"), "zone", "full")
        .select("zone",
                F.coalesce("stops", F.lit(0)).cast("bigint").alias("stops"),
                F.coalesce("boardings", F.lit(0.0)).cast("double").alias("boardings"),
                F.coalesce("accidents", F.lit(0)).cast("bigint").alias("accidents"))))


def access_rejects(run: ZoneRun) -> DataFrame:
    """Names of polygons that hold stops or accidents but mean no zone."""
    def unresolved(counts, source):
        return rejects(counts.select(normalize_name(F.col("polygon_name")).alias("name"), "zone"), STAGE, source)
    return unresolved(stop_counts(run), "stops").unionByName(unresolved(accident_counts(run), "accidents"))


def accessibility_by_zone(run: ZoneRun) -> Stage:
    """One row per zone with a stop or an accident: stops, boardings,
    accidents and access_index = 0.5*pr(boardings) + 0.3*pr(stops)
    + 0.2*(1 - pr(accidents)), rounded half-even to 4 places."""
    ranked = access_ranks(access_measures(run))
    wb, ws, wa = ACCESS_WEIGHTS
    index = weighted_sum([(wb, F.col("pr_boardings")), (ws, F.col("pr_stops")), (wa, F.col("inv_accidents"))], 4)
    table = ranked.select("zone", "stops", "boardings", "accidents", index.alias("access_index"))
    return Stage(table, access_rejects(run))


def stop_point_layer(run: ZoneRun) -> DataFrame:
    """Stops placed in a zone, with total boardings of their id and a label
    'ZONE: 123.45'."""
    stops = stops_in_zones(run).filter(F.col("zone").isNotNull())
    placed = stops.join(boardings_by_stop(run), "stop_id", "left").withColumn(
        "boardings", F.coalesce(F.col("boardings"), F.lit(0.0)).cast("double"))
    label = F.concat(F.col("zone"), F.lit(": "), F.format_string("%.2f", F.col("boardings")))
    return placed.select("stop_id", "x", "y", "zone", "boardings", label.alias("label"))
