"""Economy job: active businesses, sector diversity and dominant sector per zone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_day_first
from ..functions.text import normalize_name, sector_division, sector_label, strip_unicode
from ..operators.matching import rejects
from .context import ZoneRun

STAGE, SOURCE = "economy", "firms"
CLOSED = "BAIXADA"  # status of a business that has closed


@dataclass
class Stage:
    table: DataFrame
    rejects: DataFrame


def firm_counts(run: ZoneRun) -> DataFrame:
    """Active businesses per typed zone name and sector, the name normalised.
    A busy zone is combined before any shuffle, and names are cleaned once
    for each spelling, not once for each business."""
    counts = run.active_firms().groupBy("zone_name_popular", sector_division(F.col("cnae_code")).alias("sector")).agg(
        F.count("*").alias("n"))
    return counts.select(normalize_name(F.col("zone_name_popular")).alias("name"), "sector", "n")


def sector_counts(run: ZoneRun) -> DataFrame:
    """Active businesses n of each zone and sector."""
    placed = run.attach(firm_counts(run), "active_firms").filter(F.col("zone").isNotNull())
    return placed.groupBy("zone", "sector").agg(F.sum("n").alias("n"))


def economy_by_zone(run: ZoneRun) -> Stage:
    """One row per zone with an active business: businesses (rows),
    sector_count (distinct sectors, '' for a null code counting as one),
    top_sector (most rows, ties to the smaller code) and its label."""
    table = sector_counts(run).groupBy("zone").agg(
        F.sum("n").cast("bigint").alias("businesses"),
        F.count("*").cast("bigint").alias("sector_count"),
        F.min_by("sector", F.struct(-F.col("n"), F.col("sector"))).alias("top_sector"),
    ).withColumn("top_sector_name", sector_label(F.col("top_sector")))
    return Stage(table.select("zone", "businesses", "sector_count", "top_sector", "top_sector_name"),
                 rejects(run.mapping("active_firms"), STAGE, SOURCE))


def firm_sector_labels(run: ZoneRun) -> DataFrame:
    firms = run.source("firms")
    sector = sector_division(F.col("cnae_code"))
    return firms.select("firm_id", sector.alias("sector"), sector_label(sector).alias("sector_name"))


def firm_start_dates(run: ZoneRun) -> DataFrame:
    firms = run.source("firms")
    return firms.select("firm_id", "start_date", parse_day_first(F.col("start_date")).alias("started"))


def normalized_firm_names(run: ZoneRun) -> DataFrame:
    firms = run.source("firms")
    return firms.select("firm_id", normalize_name(F.col("zone_name")).alias("official_norm"),
                        normalize_name(F.col("zone_name_popular")).alias("popular_norm"))


def resolved_firms(run: ZoneRun) -> DataFrame:
    """Every business row with its normalised popular name, zone, best score
    and how it was resolved; the row count is kept."""
    firms = run.source("firms").select("firm_id", normalize_name(F.col("zone_name_popular")).alias("name"))
    return run.attach(firms, "firms", ("zone", "score", "method")).select("firm_id", "name", "zone", "score", "method")


def firm_survival(run: ZoneRun) -> DataFrame:
    """Per zone and opening year: firms opened, those closed since, and the
    surviving share. A firm counts once, with or without a permit; firms with no
    readable opening date or no zone are left out."""
    firms = run.source("firms").groupBy("firm_id").agg(
        F.min(F.struct("start_date", "zone_name_popular", "status")).alias("firm")).select("firm.*")
    counts = firms.groupBy("zone_name_popular", F.year(parse_day_first(F.col("start_date"))).cast("bigint").alias("year")).agg(
        F.count("*").alias("opened"), F.count_if(F.upper(strip_unicode(F.col("status"))) == CLOSED).alias("closed"))
    named = counts.where("year IS NOT NULL").withColumn("name", normalize_name(F.col("zone_name_popular")))
    return (run.attach(named, "firms").where("zone IS NOT NULL").groupBy("zone", "year")
            .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
            .withColumn("survival", (F.col("opened") - F.col("closed")) / F.col("opened")))
