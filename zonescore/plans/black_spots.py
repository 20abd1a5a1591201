"""Places where accidents pile up, found from their positions alone.

An accident is dense if enough others lie within the radius, and dense accidents
within the radius of each other belong to one spot. Positions are whole centimetres
in square cells whose diagonal is no longer than the radius: all accidents of a cell
are within reach of each other, so a cell with enough of them needs no comparison,
and each cell belongs to one spot. Only accidents in emptier cells are compared with
those around them, and cells are compared by their edges. The work therefore grows
with the number of accidents, also where a third of them share a junction.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import parse_decimal_comma
from ..operators.components import components
from ..session import checkpointed
from .accessibility import in_zones
from .context import ZoneRun

RADIUS_CM = 5000
LEAST_ACCIDENTS = 10
CELL = ("column", "row")


def accident_positions(run: ZoneRun) -> DataFrame:
    """Each report in a zone polygon once: report_id, x, y and victims."""
    reports = run.source("traffic_accidents").select(
        "report_id", parse_decimal_comma(F.col("coord_x")).alias("x"), parse_decimal_comma(F.col("coord_y")).alias("y"),
        F.coalesce("victims", F.lit(0)).alias("victims")).dropna()
    once = lambda rows: rows.groupBy("report_id").agg(F.min(F.struct("x", "y", "victims")).alias("r")).select("report_id", "r.*")
    return once(in_zones(run, once(reports)))


def around(places: DataFrame, reach: int) -> DataFrame:
    """Each place once for every cell that may hold places within the radius. Its
    position becomes ``px`` and ``py``."""
    steps = F.array(*(F.lit(n) for n in range(-reach, reach + 1)))
    return (places.withColumnsRenamed({"x": "px", "y": "py"})
            .withColumn("column", F.explode(F.transform(steps, lambda n: F.col("column") + n)))
            .withColumn("row", F.explode(F.transform(steps, lambda n: F.col("row") + n))))


def within(radius: int, x: str, y: str) -> Column:
    """Whether the place (px, py) is within the radius of another."""
    return (F.col("px") - F.col(x)) ** 2 + (F.col("py") - F.col(y)) ** 2 <= radius ** 2


def linked_cells(dense: DataFrame, radius: int, reach: int) -> DataFrame:
    """Cells a and b that hold dense places within the radius of each other.

    Of two cells side by side, only the place nearest to the other can matter in
    each line of centimetres, so a cell has a bounded number of places here.
    """
    found = None
    for across, along in (("x", "y"), ("y", "x")):
        edge = lambda pick: dense.groupBy("cell", *CELL, along).agg(pick(across).alias(across)).select("cell", *CELL, "x", "y")
        ahead = F.col("there.column") > F.col("here.column") if across == "x" else (
            (F.col("there.column") == F.col("here.column")) & (F.col("there.row") > F.col("here.row")))
        here = edge(F.max).select("cell", *CELL, "x", "y", F.struct(*CELL).alias("here"))
        pairs = (around(here, reach).join(edge(F.min).withColumnRenamed("cell", "other").withColumn("there", F.struct(*CELL)), [*CELL])
                 .where(ahead & within(radius, "x", "y")).select(F.col("cell").alias("a"), F.col("other").alias("b")).distinct())
        found = pairs if found is None else found.union(pairs)
    return found


def black_spots(accidents: DataFrame, radius: int = RADIUS_CM, least: int = LEAST_ACCIDENTS) -> DataFrame:
    """One row for each spot: spot (the smallest report_id of its dense accidents),
    accidents and victims within ``radius`` centimetres of any dense one, and the mean
    position x, y of the dense ones.

    Takes report_id, x and y in metres, and victims. An accident is dense if at least
    ``least``, itself included, are within the radius. One that is not may count in
    several spots. The order of rows does not matter.
    """
    side = isqrt(radius * radius // 2) + 1
    while 2 * (side - 1) ** 2 > radius ** 2:
        side -= 1
    reach = -(-radius // side)
    centimetres = lambda c: F.round(F.col(c) * 100).cast("bigint").alias(c)
    places = accidents.select("report_id", centimetres("x"), centimetres("y"), "victims").groupBy("x", "y").agg(
        F.count("*").alias("n"), F.sum("victims").alias("victims"), F.min("report_id").alias("first"))
    cell = lambda c: F.floor(F.col(c) / side).cast("bigint")
    places = checkpointed(places.withColumns({"column": cell("x"), "row": cell("y")}).withColumn(
        "cell", F.shiftleft(F.col("column"), 32) + F.col("row")))
    full = places.groupBy("cell").agg(F.sum("n").alias("in_cell")).where(F.col("in_cell") >= least).select("cell")
    crowded, others = places.join(full, "cell", "left_semi"), checkpointed(places.join(full, "cell", "left_anti"))
    near = (around(others.select("x", "y", *CELL), reach).join(places.select(*CELL, "x", "y", "n"), [*CELL])
            .where(within(radius, "x", "y")).groupBy("px", "py").agg(F.sum("n").alias("near")).where(F.col("near") >= least)
            .select(F.col("px").alias("x"), F.col("py").alias("y")))
    dense = checkpointed(crowded.unionByName(others.join(near, ["x", "y"], "left_semi")))
    spots = components(dense.select(F.col("cell").alias("id")).distinct(), linked_cells(dense, radius, reach))
    dense = checkpointed(dense.join(spots.select(F.col("id").alias("cell"), "label"), "cell"))
    beside = (around(others.join(near, ["x", "y"], "left_anti").select("x", "y", *CELL, "n", "victims"), reach)
              .join(dense.select(*CELL, "x", "y", "label"), [*CELL]).where(within(radius, "x", "y"))
              .select("label", "px", "py", "n", "victims").distinct()
              .groupBy("label").agg(F.sum("n").alias("more"), F.sum("victims").alias("more_victims")))
    mean = lambda c: (F.sum(F.col(c) * F.col("n")) / F.sum("n") / 100).alias(c)
    return (dense.groupBy("label").agg(F.min("first").alias("spot"), F.sum("n").alias("n"), F.sum("victims").alias("victims"),
                                       mean("x"), mean("y"))
            .join(beside, "label", "left").select(
                "spot", (F.col("n") + F.coalesce("more", F.lit(0))).alias("accidents"),
                (F.col("victims") + F.coalesce("more_victims", F.lit(0))).alias("victims"), "x", "y"))
