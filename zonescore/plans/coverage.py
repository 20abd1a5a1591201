"""Reports over whichever zone tables exist.

Each takes the tables by name; None stands for a table that is missing. A missing
table has no zones and no metrics, and the reports answer from the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.stats import leader
from .scores import DIMENSIONS, without_dimension

Tables = dict[str, DataFrame | None]
HEADLINES = {"economy": ("businesses",), "accessibility": ("stops", "boardings", "accidents"), "scores": ("score",)}
REPORT_COLUMNS = ("report", "item", "zone", "value")


def leaders(tables: Tables) -> DataFrame:
    """The zone with the highest value of each headline metric."""
    return reduce(DataFrame.unionByName, [leader(tables[name], metric) for name, metrics in HEADLINES.items()
                                          if tables[name] is not None for metric in metrics])


def zones_without_dimension(tables: Tables) -> DataFrame:
    """Scored zones that no dimension table has."""
    zones = tables["scores"].select("zone")
    for name in DIMENSIONS:
        if tables[name] is not None:
            zones = zones.join(tables[name].select("zone"), "zone", "left_anti")
    return zones


def one_sided_zones(tables: Tables) -> DataFrame:
    """Zones that only one of the economy and accessibility tables has."""
    none = tables["scores"].select("zone").where("false")
    zones = {name: none if tables[name] is None else tables[name].select("zone") for name in ("economy", "accessibility")}
    only = lambda name, other: zones[name].join(zones[other], "zone", "left_anti").select(
        F.lit(f"{name}_only").alias("side"), "zone")
    return only("economy", "accessibility").unionByName(only("accessibility", "economy"))


def reports_without_dimension(spine: DataFrame, tables: Tables) -> DataFrame:
    """The three reports above once without each dimension table (column ``absent``)."""
    scores = without_dimension(spine, tables)
    parts = []
    for absent in DIMENSIONS:
        left = {**tables, absent: None, "scores": scores.where(F.col("absent") == absent)}
        value = F.lit(None).cast("double").alias("value")
        reports = [leaders(left).select(F.lit("leaders").alias("report"), F.col("metric").alias("item"), "zone", "value"),
                   zones_without_dimension(left).select(F.lit("no_dimension").alias("report"), F.lit("").alias("item"), "zone", value),
                   one_sided_zones(left).select(F.lit("one_side").alias("report"), F.col("side").alias("item"), "zone", value)]
        parts += [report.select(F.lit(absent).alias("absent"), *REPORT_COLUMNS) for report in reports]
    return reduce(DataFrame.unionByName, parts)
