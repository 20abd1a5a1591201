"""The whole batch run: eight raw sources to five zone tables, the exclusion
audit and the validation report, published atomically.

Every output of a run goes to ``<output>/runs/<run id>/``; only when all of
them are written is the run published (see :mod:`zonescore.sources.sinks`).
A run that stops part-way is simply never published, so starting again, or
running twice, leaves a complete set of tables from one run. The returned
scores are read back from the published folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ..session import new_run_folder
from ..sources.sinks import publish, published_paths, write_table
from ..sources.tables import read_optional
from .context import ZoneRun
from .jobs import SOURCES_OF, dimension_tables, exclusion_audit, geometry_report
from .queries import tables_folder
from .scores import zone_scores
from .validation import validation_report

log = logging.getLogger(__name__)

TABLES = ("economy", "accessibility", "urban_quality", "flows", "scores")
REPORTS = ("exclusions", "geometry_report", "validation")


def refresh(spark: SparkSession, sources_dir: str | None, output_dir: str,
            sources: dict[str, DataFrame] | None = None) -> DataFrame:
    """Build, write and publish every output; returns the published scores. The
    verdict on each table is logged.
    ``sources`` may replace Parquet sources by other DataFrames, such as the
    portal's CSV files (:func:`refresh_from_csv`)."""
    run = ZoneRun(spark, sources_dir, sources=sources, output=output_dir)
    try:
        tables = dimension_tables(run)
        tables["scores"] = run.written("scores", lambda: zone_scores(
            run.dictionary(), *(tables[name] for name in ("economy", "accessibility", "urban_quality", "flows"))))
        exclusion_audit(run)
        if run.has("zone_shapes"):
            geometry_report(run)
        report = run.written("validation", lambda: validation_report(spark, tables))
        for row in report.where("check = 'verdict'").orderBy("table").collect():
            log.log(logging.INFO if row.status == "ok" else logging.WARNING, "%s table: %s", row.table, row.status)
        publish(spark, output_dir, run.run_id, [*TABLES, *(f"{name}_rejects" for name in SOURCES_OF), *REPORTS])
    finally:
        run.release()
    return published_table(spark, output_dir, "scores")


def refresh_from_csv(spark: SparkSession, files: dict[str, str], output_dir: str) -> DataFrame:
    """:func:`refresh` from raw CSV files (one path per source name), each of
    unknown dialect and with the portal's headers. Each file is parsed once, into a
    Parquet table that the jobs then read."""
    from ..sources.tables import read_source_csv

    folder, sources = new_run_folder(spark, "sources"), {}
    for name, path in files.items():
        parsed = read_source_csv(spark, path, name)
        write_table(parsed, f"{folder}/{name}")
        sources[name] = spark.read.schema(parsed.schema).parquet(f"{folder}/{name}")
    return refresh(spark, None, output_dir, sources)


def published_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame | None:
    """The newest version of a published table, or None if there is none."""
    path = published_paths(spark, output_dir).get(name)
    return None if path is None else read_optional(spark, path)


def zone_attractiveness_refresh(spark: SparkSession, sources_dir: str) -> DataFrame:
    """:func:`refresh` into the folder that all sessions share."""
    return refresh(spark, sources_dir, tables_folder(spark, sources_dir))
