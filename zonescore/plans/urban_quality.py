"""Urban-quality job: parks and sports facilities per zone and their index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize_name
from ..operators.matching import rejects
from ..operators.ranking import percentile_ranks, weighted_sum
from .context import NAME_COLUMNS, ZoneRun

STAGE = "urban_quality"
# Weights of the index: parks and sports facilities.
QUALITY_WEIGHTS = (0.5, 0.5)


@dataclass
class Stage:
    table: DataFrame
    rejects: DataFrame


def count_by_zone(run: ZoneRun, source: str, out: str):
    """Rows of a source per canonical zone, counted per typed name first; rows
    with no zone are dropped. Returns (counts, rejects)."""
    typed = run.source(source).groupBy(F.col(NAME_COLUMNS[source]).alias("typed")).agg(F.count("*").alias("n"))
    named = typed.select(normalize_name(F.col("typed")).alias("name"), "n")
    counts = (run.attach(named, source).filter(F.col("zone").isNotNull()).groupBy("zone")
              .agg(F.sum("n").cast("bigint").alias(out)))
    return counts, rejects(run.mapping(source), STAGE, out)


def parks_per_zone(run: ZoneRun):
    return count_by_zone(run, "municipal_parks", "parks")


def sports_per_zone(run: ZoneRun):
    return count_by_zone(run, "sports_facilities", "sports")


def urban_quality_by_zone(run: ZoneRun) -> Stage:
    """One row per zone with a park or a facility: parks, sports and
    quality_index = 0.5*pr(parks) + 0.5*pr(sports), rounded half-even to 4."""
    parks, park_rej = parks_per_zone(run)
    sports, sport_rej = sports_per_zone(run)
    measures = parks.join(sports, "zone", "full").select(
        "zone", F.coalesce("parks", F.lit(0)).cast("bigint").alias("parks"),
        F.coalesce("sports", F.lit(0)).cast("bigint").alias("sports"))
    ranked = percentile_ranks(run.keep("quality_measures", lambda: measures), {"parks": "pr_parks", "sports": "pr_sports"})
    wp, ws = QUALITY_WEIGHTS
    index = weighted_sum([(wp, F.col("pr_parks")), (ws, F.col("pr_sports"))], 4)
    table = ranked.select("zone", "parks", "sports", index.alias("quality_index"))
    return Stage(table, park_rej.unionByName(sport_rej))
