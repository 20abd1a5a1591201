"""Every report and job as a function of (spark, sources folder).

Each function reads the raw sources of one folder and returns a DataFrame.
Functions of the same session and folder share one :class:`ZoneRun`, so the
dictionary, name mapping, polygon layer and dimension tables are built once
and reused by later reports, as long as the folder's files stay the same;
:func:`forget` drops them.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import round_half_even
from ..functions.text import OTHERS_LABEL, display_name, normalize_name, sector_division, sector_label
from ..operators import stats
from ..operators.matching import exclusion_summary as summarize_exclusions, match_statistics
from ..operators.spatial import points_in_polygons
from ..session import new_run_folder, published_folder
from ..sources.sinks import file_versions, publish
from ..sources.tables import SOURCES
from . import accessibility as acc
from . import coverage
from . import economy as eco
from . import flows as fl
from . import urban_quality as uq
from .black_spots import accident_positions, black_spots
from .context import NAME_COLUMNS, ZoneRun
from .jobs import dimension, dimension_tables, exclusion_audit as audit, replace_dimension
from .monthly import monthly_trips
from .rejected import write_rejected
from .scores import (economy_score, flow_adjusted_access as access_with_bonus, nearest_profiles,
                     sector_opportunities as missing_sectors, without_dimension, zone_scores as score_table)
from .validation import expected_zone_check as expected_check
from .validation import validation_report

_RUNS: dict[tuple[int, str], ZoneRun] = {}
_VERSIONS: dict[tuple[int, str], tuple] = {}

TOP_K_DEFAULT = 15
TOP_K_RANGE = (5, 30)
SECTOR_TOP = 8
EXPECTED_ZONES = 8
TRIP_BINS = 30
SCORE_BINS = 20
SCORE_COLS = ["economy_score", "access_score", "quality_score", "score"]


def tables_folder(spark: SparkSession, sources_dir: str) -> str:
    """Where the tables of a sources folder are published, for all sessions."""
    return f"{published_folder(spark)}/zone_tables/{hashlib.sha256(sources_dir.encode()).hexdigest()[:16]}"


def run_for(spark: SparkSession, sources_dir: str) -> ZoneRun:
    key, version = (id(spark), sources_dir), file_versions(spark, sources_dir)
    if key in _RUNS and _VERSIONS[key] != version:
        _RUNS.pop(key).release()
    if key not in _RUNS:
        _RUNS[key], _VERSIONS[key] = ZoneRun(spark, sources_dir, output=tables_folder(spark, sources_dir)), version
    return _RUNS[key]


def forget(spark: SparkSession | None = None) -> None:
    for key in list(_RUNS):
        if spark is None or key[0] == id(spark):
            _RUNS.pop(key).release()


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _check_k(k: int) -> int:
    lo, hi = TOP_K_RANGE
    if not lo <= k <= hi:
        raise ValueError(f"k must be between {lo} and {hi}")
    return k


def _scores(run: ZoneRun) -> DataFrame:
    def build():
        t = dimension_tables(run)
        return score_table(run.dictionary(), t["economy"], t["accessibility"], t["urban_quality"], t["flows"])
    return run.written("scores", build)


def _tables(run: ZoneRun) -> dict[str, DataFrame]:
    t = dimension_tables(run)
    return {"economy": t["economy"], "accessibility": t["accessibility"], "urban_quality": t["urban_quality"],
            "flows": t["flows"], "scores": _scores(run)}


def _present_tables(run: ZoneRun) -> dict[str, DataFrame]:
    return {name: df for name, df in _tables(run).items() if df is not None}


def _display(run: ZoneRun) -> DataFrame:
    return run.dictionary().select("zone", display_name(F.col("zone")).alias("display"))


# --- names -------------------------------------------------------------

def zone_dictionary(spark, sources_dir):
    """Canonical zone names: distinct non-empty normalised official names."""
    return run_for(spark, sources_dir).dictionary()


def normalize_zone_names(spark, sources_dir):
    return eco.normalized_firm_names(run_for(spark, sources_dir))


def resolve_zone_names(spark, sources_dir):
    return eco.resolved_firms(run_for(spark, sources_dir))


def zone_display_names(spark, sources_dir):
    return _display(run_for(spark, sources_dir))


def name_match_statistics(spark, sources_dir):
    run = run_for(spark, sources_dir)
    run.resolve("active_firms", "municipal_parks", "sports_facilities")
    firms = run.active_firms().select(normalize_name(F.col("zone_name_popular")).alias("name"))
    parks = run.source("municipal_parks").select(normalize_name(F.col("zone_name")).alias("name"))
    sports = run.source("sports_facilities").select(normalize_name(F.col("zone_name")).alias("name"))
    return _union([match_statistics("firms", firms, "name", run.mapping("active_firms")),
                   match_statistics("parks", parks, "name", run.mapping("municipal_parks")),
                   match_statistics("sports", sports, "name", run.mapping("sports_facilities"))])


def exclusion_audit(spark, sources_dir):
    """Names that no job could resolve; the CSV file of them is replaced."""
    run = run_for(spark, sources_dir)
    rows = audit(run)
    publish(spark, run.output, run.run_id, ["exclusions"])
    return rows


def exclusion_summary(spark, sources_dir):
    return summarize_exclusions(audit(run_for(spark, sources_dir)))


def near_miss_names(spark, sources_dir):
    run = run_for(spark, sources_dir)
    rows = audit(run)
    best = _union([run.mapping(s).select("name", "candidate", "score") for s in NAME_COLUMNS if s != "firms"])
    return rows.join(best.dropDuplicates(["name"]), "name", "left").select("stage", "source", "name", "candidate", "score")


# --- businesses ----------------------------------------------------------

def active_firms(spark, sources_dir):
    return run_for(spark, sources_dir).active_firms()


def firm_sector_labels(spark, sources_dir):
    return eco.firm_sector_labels(run_for(spark, sources_dir))


def firm_start_dates(spark, sources_dir):
    return eco.firm_start_dates(run_for(spark, sources_dir))


def firm_status_counts(spark, sources_dir):
    return stats.value_counts(run_for(spark, sources_dir).source("firms"), "status", "firms")


def raw_zone_name_counts(spark, sources_dir):
    return stats.value_counts(run_for(spark, sources_dir).source("firms"), "zone_name_popular", "rows", "name")


def _sector_counts(run: ZoneRun) -> DataFrame:
    firms = run.source("firms").filter(F.col("cnae_code").isNotNull())
    sector = sector_division(F.col("cnae_code"))
    return firms.groupBy(sector.alias("sector")).agg(F.count("*").cast("bigint").alias("firms")).withColumn(
        "sector_name", sector_label(F.col("sector")))


def sector_frequencies(spark, sources_dir):
    return _sector_counts(run_for(spark, sources_dir)).select("sector", "sector_name", "firms").orderBy(
        F.desc("firms"), "sector")


def sector_distribution(spark, sources_dir, top: int = SECTOR_TOP):
    counts = _sector_counts(run_for(spark, sources_dir))
    return stats.top_k_with_others(counts, "sector_name", "sector", "firms", top, OTHERS_LABEL)


def economy_by_zone(spark, sources_dir):
    """The economy table, which replaces the published one."""
    return replace_dimension(run_for(spark, sources_dir), "economy")


def economy_score_by_zone(spark, sources_dir):
    return economy_score(dimension(run_for(spark, sources_dir), "economy")).select("zone", "economy_score")


def dominant_sector_counts(spark, sources_dir):
    e = dimension(run_for(spark, sources_dir), "economy")
    return e.groupBy("top_sector", "top_sector_name").agg(F.count("*").cast("bigint").alias("zones"))


def business_kpis(spark, sources_dir):
    e = dimension(run_for(spark, sources_dir), "economy")
    return e.agg(F.sum("businesses").cast("bigint").alias("total_businesses"),
                 F.count("*").cast("bigint").alias("zones"),
                 F.max("businesses").cast("bigint").alias("max_businesses"),
                 (F.sum("businesses") / F.count("*")).cast("double").alias("mean_businesses"),
                 F.avg("sector_count").alias("mean_sector_count"))


def top_zones_by_businesses(spark, sources_dir, k: int = TOP_K_DEFAULT):
    e = dimension(run_for(spark, sources_dir), "economy")
    top = stats.top_k(e, "businesses", "zone", _check_k(k))
    return top.select("position", "zone", "businesses", "sector_count", "top_sector_name")


# --- accessibility -------------------------------------------------------

def stops_in_zones(spark, sources_dir):
    return acc.stops_in_zones(run_for(spark, sources_dir))


def stops_per_zone(spark, sources_dir):
    return acc.count_per_zone(acc.stop_counts(run_for(spark, sources_dir)), "stops")


def accident_coordinates(spark, sources_dir):
    return acc.accident_coordinates(run_for(spark, sources_dir))


def accidents_in_zones(spark, sources_dir):
    return acc.accidents_in_zones(run_for(spark, sources_dir))


def accidents_per_zone(spark, sources_dir):
    return acc.count_per_zone(acc.accident_counts(run_for(spark, sources_dir)), "accidents").orderBy(
        F.desc("accidents"), "zone")


def boarding_quantities(spark, sources_dir):
    return acc.boarding_quantities(run_for(spark, sources_dir))


def boardings_by_zone(spark, sources_dir):
    return acc.boardings_by_zone(run_for(spark, sources_dir))


def accessibility_by_zone(spark, sources_dir):
    """The accessibility table, which replaces the published one."""
    return replace_dimension(run_for(spark, sources_dir), "accessibility")


def accessibility_ranks(spark, sources_dir):
    run = run_for(spark, sources_dir)
    return acc.access_ranks(acc.access_measures(run)).select("zone", "pr_stops", "pr_boardings", "pr_accidents", "inv_accidents")


def accident_coverage(spark, sources_dir):
    run = run_for(spark, sources_dir)
    coords = acc.accident_coordinates(run)
    placed_rows = acc.accident_points(run)
    keys = placed_rows.groupBy("report_id", "x", "y").agg(F.count("*").alias("n"))
    hits = points_in_polygons(placed_rows, run.polygons(), "zone_id", cell=run.grid())
    hit_keys = hits.select("report_id", "x", "y").distinct()
    outside = keys.join(hit_keys, ["report_id", "x", "y"], "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("no_zone"))
    zones_hit = hits.filter(F.col("name").isNotNull()).agg(
        F.countDistinct("name").cast("bigint").alias("zones_hit"))
    totals = coords.agg(F.count("*").cast("bigint").alias("rows"),
                        F.count_if(F.col("x").isNull() | F.col("y").isNull()).cast("bigint").alias("no_coords"))
    no_zone = outside.scalar()
    hit = zones_hit.scalar()
    return totals.select(
        "rows", "no_coords", (F.col("no_coords") / F.col("rows")).cast("double").alias("no_coords_share"),
        (F.col("rows") - F.col("no_coords")).alias("placed"), no_zone.alias("no_zone"),
        F.when(F.col("rows") - F.col("no_coords") > 0,
               no_zone / (F.col("rows") - F.col("no_coords"))).cast("double").alias("no_zone_share"),
        hit.alias("zones_hit"))


def accident_black_spots(spark, sources_dir):
    """Places with at least ten accidents within 50 metres of each other."""
    return black_spots(accident_positions(run_for(spark, sources_dir)))


def stop_point_layer(spark, sources_dir):
    return acc.stop_point_layer(run_for(spark, sources_dir))


def stops_vs_boardings(spark, sources_dir):
    run = run_for(spark, sources_dir)
    a = dimension(run_for(spark, sources_dir), "accessibility")
    return a.join(_display(run), "zone", "left").select(
        F.col("display").alias("label"), F.col("stops").cast("double").alias("x"),
        F.col("boardings").cast("double").alias("y"), F.col("accidents").cast("double").alias("size"))


# --- urban quality -------------------------------------------------------

def parks_per_zone(spark, sources_dir):
    return uq.parks_per_zone(run_for(spark, sources_dir))[0]


def sports_per_zone(spark, sources_dir):
    return uq.sports_per_zone(run_for(spark, sources_dir))[0]


def urban_quality_by_zone(spark, sources_dir):
    """The urban quality table, which replaces the published one."""
    return replace_dimension(run_for(spark, sources_dir), "urban_quality")


def infrastructure_kpis(spark, sources_dir):
    a = dimension(run_for(spark, sources_dir), "accessibility").agg(
        F.sum("stops").cast("bigint").alias("stops"), F.sum("boardings").cast("double").alias("boardings"),
        F.sum("accidents").cast("bigint").alias("accidents"), F.count("*").cast("bigint").alias("access_zones"))
    q = dimension(run_for(spark, sources_dir), "urban_quality").agg(
        F.sum("parks").cast("bigint").alias("parks"), F.sum("sports").cast("bigint").alias("sports"),
        F.count("*").cast("bigint").alias("quality_zones"), F.max("quality_index").alias("max_quality_index"))
    qs = q.select(F.struct("parks", "sports", "quality_zones", "max_quality_index").alias("q")).scalar()
    return a.select("stops", "boardings", "accidents", "access_zones", qs["parks"].alias("parks"),
                    qs["sports"].alias("sports"), qs["quality_zones"].alias("quality_zones"),
                    qs["max_quality_index"].alias("max_quality_index"))


# --- flows ---------------------------------------------------------------

def trips_by_origin_cell(spark, sources_dir):
    run = run_for(spark, sources_dir)
    return run.keep("origin_cells", lambda: fl.trips_by_origin_cell(run))


def cell_centroids_wgs84(spark, sources_dir):
    run = run_for(spark, sources_dir)
    return run.keep("cell_centroids", lambda: fl.cell_centroids(run, trips_by_origin_cell(spark, sources_dir)))


def zone_centroids_wgs84(spark, sources_dir):
    run = run_for(spark, sources_dir)
    return run.keep("zone_sites", lambda: fl.zone_sites(run))


def cells_to_nearest_zone(spark, sources_dir):
    return fl.cells_to_nearest_zone(run_for(spark, sources_dir))


def trips_by_zone(spark, sources_dir):
    """The flows table, which replaces the published one."""
    return replace_dimension(run_for(spark, sources_dir), "flows")


def trips_histogram(spark, sources_dir, bins: int = TRIP_BINS):
    return stats.histogram(trips_by_origin_cell(spark, sources_dir), {"trips": "trips"}, bins, "cells")


def late_trip_share(spark, sources_dir):
    """Share of each origin cell's trip rows boarded before the trip month,
    to size the effect of late rows on the flows."""
    return fl.late_trip_share(run_for(spark, sources_dir).source("od_trips"))


def card_type_counts(spark, sources_dir):
    return stats.value_counts(run_for(spark, sources_dir).source("od_trips"), "card_type", "trips")


def od_distinct_counts(spark, sources_dir):
    """Rows, distinct origin cells, distinct destination cells and distinct
    cells of either kind, in one pass over the trips: rows are first counted
    per (origin, destination) with a map-side combine, then each cell of a
    pair is tagged with its roles and the cells are counted once each."""
    trips = run_for(spark, sources_dir).source("od_trips")
    pairs = trips.groupBy("origin_cell", "dest_cell").agg(F.count("*").alias("n"))
    roles = pairs.select("n", F.explode(F.array(
        F.struct(F.col("origin_cell").alias("c"), F.lit(1).alias("o"), F.lit(0).alias("d")),
        F.struct(F.col("dest_cell").alias("c"), F.lit(0).alias("o"), F.lit(1).alias("d")))).alias("r"))
    per_cell = roles.groupBy(F.col("r.c").alias("c")).agg(
        F.sum(F.when(F.col("r.o") == 1, F.col("n"))).alias("n"),
        F.max("r.o").alias("o"), F.max("r.d").alias("d"))
    named = F.col("c").isNotNull()
    return per_cell.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("trips"),
        F.count_if(named & (F.col("o") == 1)).cast("bigint").alias("origins"),
        F.count_if(named & (F.col("d") == 1)).cast("bigint").alias("destinations"),
        F.count_if(named).cast("bigint").alias("cells"))


# --- scores --------------------------------------------------------------

def zone_scores(spark, sources_dir):
    """Score and ranking of every zone; the published score table is replaced."""
    run = run_for(spark, sources_dir)
    scores = _scores(run)
    publish(spark, run.output, run.run_id, ["scores"])
    return scores


def zone_scores_without_flows(spark, sources_dir):
    run = run_for(spark, sources_dir)
    t = dimension_tables(run, with_flows=False)
    return score_table(run.dictionary(), t["economy"], t["accessibility"], t["urban_quality"], None)


def scores_without_dimension(spark, sources_dir):
    """How every zone would score without one of the three dimensions."""
    run = run_for(spark, sources_dir)
    return without_dimension(run.dictionary(), dimension_tables(run))


def similar_zones(spark, sources_dir, k: int = 5):
    """For each zone, the ``k`` others whose three scores are nearest to its own."""
    return nearest_profiles(_scores(run_for(spark, sources_dir)), k)


def sector_opportunities(spark, sources_dir):
    """Sectors that each zone lacks, by what zones with similar scores have."""
    run = run_for(spark, sources_dir)
    return missing_sectors(_scores(run), run.keep("sector_counts", lambda: eco.sector_counts(run)))


def rejected_source_rows(spark, sources_dir):
    """Raw rows that no job can use, written whole to a new folder; returned
    are their source, first column and reason."""
    return write_rejected(run_for(spark, sources_dir), new_run_folder(spark, "rejected_rows"))


def firm_survival_by_zone(spark, sources_dir):
    return eco.firm_survival(run_for(spark, sources_dir))


def trips_between_zones(spark, sources_dir):
    return fl.trips_between_zones(run_for(spark, sources_dir))


def monthly_trips_by_zone(spark, sources_dir):
    """Trips of each month and zone. The counts are kept beside the published
    tables, and each call adds the trip files that are new. If the oldest trip file
    was replaced, all are counted afresh."""
    files = f"{sources_dir}/{{od_trips}}.parquet"  # a pattern, since the table may be a folder or one file
    run = run_for(spark, sources_dir)
    oldest = min((when, path, size) for path, size, when in file_versions(spark, sources_dir) if "/od_trips.parquet" in path)
    return monthly_trips(run, files, f"{run.output}/monthly_trips/{hashlib.sha256(repr(oldest).encode()).hexdigest()[:16]}")


def flow_adjusted_access(spark, sources_dir):
    run = run_for(spark, sources_dir)
    t = dimension_tables(run)
    return access_with_bonus(run.dictionary(), t["accessibility"], t["flows"])


def score_ranking_top_k(spark, sources_dir, k: int = TOP_K_DEFAULT):
    run = run_for(spark, sources_dir)
    s = _scores(run).filter(F.col("ranking") <= _check_k(k))
    return s.join(_display(run), "zone", "left").select(
        "ranking", "zone", "display", "score", "economy_score", "access_score", "quality_score")


def score_report_table(spark, sources_dir):
    run = run_for(spark, sources_dir)
    return _scores(run).join(_display(run), "zone", "left").select(
        "ranking", "display", "score", "economy_score", "access_score", "quality_score", "businesses",
        "top_sector_name", "stops", "parks", "trips").orderBy("ranking")


def zone_profile(spark, sources_dir, zone: str | None = None):
    run = run_for(spark, sources_dir)
    s = _scores(run)
    n = s.agg(F.count("*").cast("bigint").alias("n")).scalar()
    pick = s.filter(F.col("ranking") == 1) if zone is None else s.filter(F.col("zone") == F.lit(zone))
    ratio = lambda c: round_half_even(F.col(c) / 100, 3)
    return pick.join(_display(run), "zone", "left").select(
        "zone", "display", "ranking", n.alias("zones"), "score", "businesses", "stops", "parks", "trips",
        ratio("economy_score").alias("economy_ratio"), ratio("access_score").alias("access_ratio"),
        ratio("quality_score").alias("quality_ratio"))


def economy_vs_access(spark, sources_dir):
    run = run_for(spark, sources_dir)
    return _scores(run).join(_display(run), "zone", "left").select(
        F.col("display").alias("label"), F.col("economy_score").alias("x"), F.col("access_score").alias("y"),
        F.col("score").alias("size"))


def score_correlation(spark, sources_dir):
    return stats.correlation_matrix(_scores(run_for(spark, sources_dir)), SCORE_COLS)


def score_summary_statistics(spark, sources_dir):
    return stats.summary_statistics(_scores(run_for(spark, sources_dir)), SCORE_COLS)


def score_histograms(spark, sources_dir, bins: int = SCORE_BINS):
    return stats.histogram(_scores(run_for(spark, sources_dir)),
                           {"economy": "economy_score", "access": "access_score", "quality": "quality_score"},
                           bins, "zones", label="dimension")


def metric_leaders(spark, sources_dir):
    return coverage.leaders(_tables(run_for(spark, sources_dir)))


def score_choropleth(spark, sources_dir):
    run = run_for(spark, sources_dir)
    polys = run.polygons().select("zone_id", "name", "wkt", normalize_name(F.col("name")).alias("zone"))
    scored = _scores(run).select("zone", "score", "ranking")
    return polys.join(scored, "zone", "left").select(
        "zone_id", "name", F.col("wkt").alias("geometry_wkt"), "score", "ranking")


def zone_polygon_layer(spark, sources_dir):
    return run_for(spark, sources_dir).polygons().select(
        "zone_id", "name", F.col("part_count").alias("parts"), "rings", "vertices", "min_x", "min_y",
        "max_x", "max_y")


# --- coverage and checks ------------------------------------------------

def zone_counts_per_source(spark, sources_dir):
    tables = _present_tables(run_for(spark, sources_dir))
    return _union([df.agg(F.lit(name).alias("source"), F.countDistinct("zone").cast("bigint").alias("zones"))
                   for name, df in tables.items()])


def zones_in_all_sources(spark, sources_dir):
    tables = _present_tables(run_for(spark, sources_dir))
    tagged = _union([df.select(F.lit(name).alias("source"), "zone") for name, df in tables.items()])
    present = tagged.select("source").distinct().agg(F.count("*").alias("n")).scalar()
    return (tagged.filter(F.col("zone").isNotNull()).groupBy("zone")
            .agg(F.countDistinct("source").alias("k")).filter(F.col("k") == present).select("zone"))


def scored_zones_without_dimension(spark, sources_dir):
    return coverage.zones_without_dimension(_tables(run_for(spark, sources_dir)))


def zones_one_side_only(spark, sources_dir):
    return coverage.one_sided_zones(_tables(run_for(spark, sources_dir)))


def reports_without_dimension(spark, sources_dir):
    """What the leader and coverage reports say without each of the three dimensions."""
    run = run_for(spark, sources_dir)
    return coverage.reports_without_dimension(run.dictionary(), dimension_tables(run))


def output_validation(spark, sources_dir):
    return validation_report(spark, _tables(run_for(spark, sources_dir)))


def expected_zone_check(spark, sources_dir, expected: list[str] | None = None):
    run = run_for(spark, sources_dir)
    if expected is None:
        names = run.active_firms().select(normalize_name(F.col("zone_name_popular")).alias("name")).filter(
            F.col("name") != "")
        top = names.groupBy("name").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "name").limit(EXPECTED_ZONES)
        wanted = top.select("name")
    else:
        wanted = spark.createDataFrame([(e,) for e in expected], "name string")
    return expected_check(_present_tables(run), wanted)


def raw_column_profile(spark, sources_dir):
    run = run_for(spark, sources_dir)
    parts = []
    for name in SOURCES:
        df = run.source(name)
        aggs = [F.count("*").alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                                                 for i, c in enumerate(df.columns)]
        row = df.agg(*aggs)
        items = [F.struct(F.lit(name).alias("table"), F.lit(c).alias("column"),
                          F.lit(df.schema[c].dataType.simpleString()).alias("type"),
                          F.col("_rows").cast("bigint").alias("rows"), F.col(f"_n{i}").cast("bigint").alias("nulls"))
                 for i, c in enumerate(df.columns)]
        parts.append(row.select(F.explode(F.array(*items)).alias("s")).select("s.*"))
    out = _union(parts)
    share = F.when(F.col("rows") > 0, F.col("nulls") / F.col("rows")).otherwise(F.lit(0.0)).cast("double")
    return out.withColumn("null_share", share).withColumn("warn", F.col("null_share") > 0.2)


def raw_duplicate_keys(spark, sources_dir):
    run = run_for(spark, sources_dir)
    parts = []
    for name in SOURCES:
        df = run.source(name)
        key = df.columns[0]
        distinct_rows = stats.distinct_rows(df).scalar()
        parts.append(df.agg(F.lit(name).alias("table"), F.lit(key).alias("key"),
                            F.count("*").cast("bigint").alias("rows"),
                            F.countDistinct(key).cast("bigint").alias("distinct_keys"))
                     .withColumn("surplus", F.col("rows") - F.col("distinct_keys"))
                     .withColumn("repeated_rows", (F.col("rows") - distinct_rows).cast("bigint")))
    return _union(parts)
