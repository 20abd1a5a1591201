"""Whole-dimension jobs wired together for one sources folder."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame

from ..operators.matching import audit_table
from ..operators.spatial import bad_geometry_count
from ..sources.sinks import publish, write_audit_csv
from .accessibility import accessibility_by_zone
from .context import ZoneRun
from .economy import economy_by_zone
from .flows import trips_by_zone
from .urban_quality import urban_quality_by_zone

log = logging.getLogger(__name__)

SOURCES_OF = {
    "economy": ("firms",),
    "accessibility": ("zone_shapes", "bus_stops", "stop_boardings", "traffic_accidents"),
    "urban_quality": ("municipal_parks", "sports_facilities"),
    "flows": ("zone_shapes", "od_trips"),
}
NAMES_OF = {
    "economy": ("active_firms",),
    "accessibility": ("zone_shapes",),
    "urban_quality": ("municipal_parks", "sports_facilities"),
    "flows": ("zone_shapes",),
}
_BUILDERS = {"economy": economy_by_zone, "accessibility": accessibility_by_zone, "urban_quality": urban_quality_by_zone,
             "flows": trips_by_zone}


def _stage(run: ZoneRun, name: str):
    """The table of a dimension and its unresolved names, planned once."""
    if name not in run.stages:
        run.resolve(*NAMES_OF[name])
        run.stages[name] = _BUILDERS[name](run)
    return run.stages[name]


def dimension(run: ZoneRun, name: str) -> DataFrame:
    """One dimension table of a run, written when first asked for."""
    return run.written(name, lambda: _stage(run, name).table)


def present_dimensions(run: ZoneRun, names: Iterable[str] = tuple(SOURCES_OF)) -> list[str]:
    """The dimensions that have all their sources; a warning names the others."""
    present = []
    for name in names:
        absent = [s for s in SOURCES_OF[name] if not run.has(s)]
        if absent:
            log.warning("no %s table, for want of %s", name, ", ".join(absent))
        else:
            present.append(name)
    return present


def dimension_tables(run: ZoneRun, with_flows: bool = True) -> dict[str, DataFrame | None]:
    """The four dimension tables of a run, each written once; None for a
    dimension that lacks a source."""
    names = [name for name in SOURCES_OF if with_flows or name != "flows"]
    present = present_dimensions(run, names)
    run.resolve(*dict.fromkeys(source for name in present for source in NAMES_OF[name]))
    return {name: dimension(run, name) if name in present else None for name in names}


def dimension_rejects(run: ZoneRun, name: str) -> DataFrame:
    """The names that a dimension's job could not resolve, written beside its table."""
    return run.written(f"{name}_rejects", lambda: _stage(run, name).rejects)


def geometry_report(run: ZoneRun) -> DataFrame:
    """How many polygons have no geometry, or none that can be read."""
    return run.written("geometry_report", lambda: bad_geometry_count(run.source("zone_shapes"), "geometry_wkt"))


def exclusion_audit(run: ZoneRun) -> DataFrame:
    """Unresolved names of all jobs in order, written as CSV."""
    def build():
        dimension_tables(run)
        audit = audit_table(*(dimension_rejects(run, name) for name in present_dimensions(run)))
        write_audit_csv(audit, f"{run.output}/runs/{run.run_id}/exclusions")
        return audit
    return run.keep("audit", build).orderBy("stage", "source", "reason", "name")


def replace_dimension(run: ZoneRun, name: str) -> DataFrame:
    """Build a dimension table and put it, with its unresolved names, in the place
    of the one published before."""
    table = dimension(run, name)
    dimension_rejects(run, name)
    outputs = [name, f"{name}_rejects"]
    if name == "accessibility":
        geometry_report(run)
        outputs.append("geometry_report")
    publish(run.spark, run.output, run.run_id, outputs)
    return table
