"""Shared inputs of one scoring run.

A :class:`ZoneRun` reads the raw sources of one folder and builds, once, the
pieces several jobs share: the canonical dictionary, the polygon layer and
the name mappings. They are small (one row per zone or distinct name) and
checkpointed, so a plan that uses them twice computes them once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalize_name, permit_is_yes
from ..operators.matching import DEFAULT_CUTOFF, resolve_names, zone_dictionary
from ..operators.spatial import grid_cell_size, polygon_cells, polygon_layer
from ..session import BROADCAST_ROW_LIMIT, checkpointed, is_small, new_run_folder
from ..sources.sinks import write_table
from ..sources.tables import read_optional, read_source, source_path

# The column of each source that names a zone as people call it.
NAME_COLUMNS = {"firms": "zone_name_popular", "active_firms": "zone_name_popular", 
                "zone_shapes": "popular_name", "municipal_parks": "zone_name", "sports_facilities": "zone_name"}


class ZoneRun:
    def __init__(self, spark: SparkSession, sources_dir: str | None, cutoff: float = DEFAULT_CUTOFF,
                 sources: dict[str, DataFrame] | None = None, output: str | None = None):
        """``sources_dir`` holds one Parquet table per source; ``sources`` may
        give some or all of them as DataFrames instead (e.g. raw CSV files
        read with :func:`zonescore.sources.tables.read_source_csv`). Finished tables
        are written to a folder of this run under ``output``."""
        self.spark = spark
        self.sources_dir = sources_dir
        self._sources = dict(sources or {})
        self.cutoff = cutoff
        self.output = output or new_run_folder(spark, "zone_runs")
        self.run_id = uuid.uuid4().hex
        self._memo: dict[str, DataFrame] = {}
        self.stages: dict[str, object] = {}  # plans of the jobs that have run
        self._sizes: dict[str, float] = {}
        self._kept: set[int] = set()
        self._small: dict[tuple[int, int], bool] = {}

    def source(self, name: str) -> DataFrame:
        if name in self._sources:
            return self._sources[name]
        return read_source(self.spark, self.sources_dir, name)

    def has(self, name: str) -> bool:
        """Whether a source exists. One that exists but cannot be read is an error."""
        return name in self._sources or (self.sources_dir is not None and read_optional(
            self.spark, source_path(self.sources_dir, name)) is not None)

    def _keep(self, key: str, build) -> DataFrame:
        if key not in self._memo:
            self._memo[key] = self.materialize(build())
        return self._memo[key]

    def materialize(self, df: DataFrame) -> DataFrame:
        """Compute a small shared table once and keep it in the shared folder,
        so that later plans read it as a leaf instead of re-planning its inputs."""
        out = checkpointed(df)
        self._kept.add(id(out))
        return out

    def side(self, df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
        """``df`` marked for broadcast when it is small (at most ``limit`` rows),
        checked once for each materialised table."""
        key = (id(df), limit)
        if id(df) in self._kept and key in self._small:
            small = self._small[key]
        else:
            small = is_small(df, limit)
            if id(df) in self._kept:
                self._small[key] = small
        return F.broadcast(df) if small else df

    def dictionary(self) -> DataFrame:
        """Distinct non-empty normalised official names of every business."""
        return self._keep("dictionary", lambda: zone_dictionary(self.source("firms"), "zone_name"))

    def polygons(self) -> DataFrame:
        """Zone polygons with parseable geometry, named by popular name."""
        return self._keep("polygons", lambda: polygon_layer(
            self.source("zone_shapes"), "zone_id", "popular_name", "geometry_wkt"))

    def grid(self) -> float:
        """Containment grid cell size, measured once per run."""
        if "grid" not in self._sizes:
            self._sizes["grid"] = grid_cell_size(self.polygons())
        return self._sizes["grid"]

    def polygon_cells(self) -> DataFrame:
        """Grid cells of the polygon layer, shared by every point layer."""
        return self._keep("cells", lambda: polygon_cells(self.zone_polygons(), "zone_id", self.grid(), ("name", "zone")))

    def active_firms(self) -> DataFrame:
        firms = self.source("firms")
        return firms.filter(permit_is_yes(F.col("permit_flag")))

    def resolve(self, *sources: str) -> None:
        """Resolve the names of several sources (see ``NAME_COLUMNS``) in one search,
        unless they are known. Spellings are made distinct before they are normalised."""
        new = [s for s in sources if f"names of {s}" not in self._memo]
        if not new:
            return
        rows = lambda s: self.active_firms() if s == "active_firms" else self.source(s)
        spellings = self.materialize(reduce(DataFrame.union, [
            rows(s).select(F.lit(s).alias("source"), F.col(NAME_COLUMNS[s]).alias("typed")).distinct() for s in new]))
        names = self.materialize(spellings.select("source", normalize_name(F.col("typed")).alias("name")).distinct())
        resolved = self.materialize(names.join(resolve_names(names, self.dictionary(), self.cutoff), "name"))
        for s in new:
            mapping = resolved.where(F.col("source") == s).drop("source")
            self._memo[f"names of {s}"] = mapping
            self._kept.add(id(mapping))

    def mapping(self, source: str) -> DataFrame:
        """Zone of each distinct normalised name of one source. A job reads only
        the sources whose names it needs."""
        self.resolve(source)
        return self._memo[f"names of {source}"]

    def attach(self, facts: DataFrame, source: str, columns: tuple[str, ...] = ("zone",)) -> DataFrame:
        """Left-join a source's mapping onto rows with a normalised ``name``
        (row count kept)."""
        return facts.join(self.side(self.mapping(source)).select("name", *columns), "name", "left")

    def zone_polygons(self) -> DataFrame:
        """The polygon layer with the ``zone`` that each polygon's name means."""
        return self._keep("zone_polygons", lambda: self.polygons().join(
            self.mapping("zone_shapes").select(F.col("name").alias("_key"), "zone"),
            normalize_name(F.col("name")) == F.col("_key"), "left").drop("_key"))

    def keep(self, key: str, build) -> DataFrame:
        """Materialise ``build()`` once per run under ``key``."""
        return self._keep(key, build)

    def written(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A finished table, written once to the run's folder and read from there."""
        if name not in self._memo:
            path = f"{self.output}/runs/{self.run_id}/{name}"
            table = build()
            write_table(table, path)
            self._memo[name] = self.spark.read.schema(table.schema).parquet(path)
            self._kept.add(id(self._memo[name]))
        return self._memo[name]

    def release(self) -> None:
        self._memo.clear()
        self.stages.clear()
        self._sizes.clear()
        self._kept.clear()
        self._small.clear()
