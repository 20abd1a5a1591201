"""Final score: every canonical zone, blended from economy (40%),
accessibility with the trip bonus (35%) and urban quality (25%).

* economy_score = mm(businesses)*0.6 + mm(sector_count)*0.4 over the zones
  with an active business;
* access_score = coalesce(access_index*100, 0)*0.7 + mm(coalesce(trips, 0))*0.3
  over the whole dictionary when flows exist, else access_index*100;
* quality_score = quality_index*100;
* each of the three gaps takes its column mean, an empty or absent
  dimension scores 0, and score = round(0.40*e + 0.35*a + 0.25*q, 2);
* ranking is 1..N by score descending, ties by zone.

mm(x) = 100*(x - min)/(max - min), 50 when the column is constant.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import round_half_even
from ..functions.text import sector_label
from ..operators.neighbours import nearest_points
from ..operators.ranking import impute_means, min_max_scaled, ordinal_ranking, weighted_sum
from ..session import checkpointed

log = logging.getLogger(__name__)

DIMENSIONS = ("economy", "accessibility", "urban_quality")
PROFILE = ("economy_score", "access_score", "quality_score")
SCORE_WEIGHTS = (0.40, 0.35, 0.25)
ECONOMY_WEIGHTS = (0.6, 0.4)
FLOW_BONUS_WEIGHTS = (0.7, 0.3)

SCORE_COLUMNS = ("zone", "economy_score", "businesses", "sector_count", "top_sector", "top_sector_name",
                 "access_score", "stops", "boardings", "accidents", "quality_score", "parks", "sports",
                 "trips", "score", "ranking")


def economy_score(economy: DataFrame) -> DataFrame:
    """economy_score per economy row (not rounded)."""
    scaled = min_max_scaled(economy, {"_mb": "businesses", "_ms": "sector_count"})
    we, wd = ECONOMY_WEIGHTS
    return scaled.withColumn("economy_score", weighted_sum([(we, F.col("_mb")), (wd, F.col("_ms"))])).drop("_mb", "_ms")


def flow_adjusted_access(spine: DataFrame, accessibility: DataFrame | None, flows: DataFrame | None) -> DataFrame:
    """access_score over every spine zone with the trip bonus; a zone with no
    accessibility row keeps only the bonus."""
    df = spine.select("zone")
    if accessibility is not None:
        df = df.join(accessibility.select("zone", "access_index"), "zone", "left")
    else:
        df = df.withColumn("access_index", F.lit(None).cast("double"))
    if flows is not None:
        df = df.join(flows.select("zone", "trips"), "zone", "left")
    else:
        df = df.withColumn("trips", F.lit(None).cast("bigint"))
    df = min_max_scaled(checkpointed(df), {"_mt": F.coalesce(F.col("trips"), F.lit(0))})
    wa, wt = FLOW_BONUS_WEIGHTS
    score = weighted_sum([(wa, F.coalesce(F.col("access_index") * 100, F.lit(0.0))), (wt, F.col("_mt"))])
    return df.select("zone", score.alias("access_score"))


def _typed_nulls(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    for c, t in cols.items():
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(t))
    return df


def _present(df: DataFrame | None) -> bool:
    return df is not None and not df.isEmpty()


def zone_scores(spine: DataFrame, economy: DataFrame | None, accessibility: DataFrame | None,
                quality: DataFrame | None, flows: DataFrame | None) -> DataFrame:
    """Score and ranking of every zone of ``spine`` (column ``zone``).

    A dimension passed as None, or one with no rows, is absent: its score is
    0 and the weights are not rescaled. Empty flows mean no trip bonus.
    """
    for name, table in zip((*DIMENSIONS, "flows"), (economy, accessibility, quality, flows)):
        if table is None:
            log.warning("no %s table: zones are scored without it", name)
    df = spine.select("zone")
    with_flows = _present(flows)
    if economy is not None:
        df = df.join(economy_score(economy).select(
            "zone", "economy_score", "businesses", "sector_count", "top_sector", "top_sector_name"), "zone", "left")
    if accessibility is not None:
        df = df.join(accessibility.select("zone", "access_index", "stops", "boardings", "accidents"), "zone", "left")
    if quality is not None:
        df = df.join(quality.select("zone", "quality_index", "parks", "sports"), "zone", "left")
    if with_flows:
        df = df.join(flows.select("zone", "trips"), "zone", "left")
    df = _typed_nulls(df, {
        "economy_score": "double", "businesses": "bigint", "sector_count": "bigint", "top_sector": "string",
        "top_sector_name": "string", "access_index": "double", "stops": "bigint", "boardings": "double",
        "accidents": "bigint", "quality_index": "double", "parks": "bigint", "sports": "bigint",
        "trips": "bigint"})
    df = checkpointed(df)
    if with_flows:
        df = min_max_scaled(df, {"_mt": F.coalesce(F.col("trips"), F.lit(0))})
        wa, wt = FLOW_BONUS_WEIGHTS
        df = df.withColumn("access_score", weighted_sum(
            [(wa, F.coalesce(F.col("access_index") * 100, F.lit(0.0))), (wt, F.col("_mt"))])).drop("_mt")
    else:
        df = df.withColumn("access_score", F.col("access_index") * 100)
    df = df.withColumn("quality_score", F.col("quality_index") * 100)
    dims = ["economy_score", "access_score", "quality_score"]
    df = impute_means(df, dims)
    for c in dims:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)))
    w1, w2, w3 = SCORE_WEIGHTS
    df = df.withColumn("score", weighted_sum(
        [(w1, F.col("economy_score")), (w2, F.col("access_score")), (w3, F.col("quality_score"))], 2))
    df = ordinal_ranking(df, "score", "zone")
    return df.select(*SCORE_COLUMNS)


def without_dimension(spine: DataFrame, tables: dict[str, DataFrame | None]) -> DataFrame:
    """Scores and ranking of every zone once without each dimension (column ``absent``)."""
    parts = [zone_scores(spine, *({**tables, absent: None}[name] for name in DIMENSIONS), tables["flows"])
             .select(F.lit(absent).alias("absent"), "zone", "economy_score", "access_score", "quality_score", "score", "ranking")
             for absent in DIMENSIONS]
    return reduce(DataFrame.unionByName, parts)


def nearest_profiles(scores: DataFrame, k: int) -> DataFrame:
    """The ``k`` zones nearest to each zone by the distance of their dimension
    scores, ties by name. Zones without all three scores are left out."""
    zones = checkpointed(scores.select(F.col("zone").alias("name"), *PROFILE).dropna())
    return nearest_points(zones, zones, PROFILE, k).select(
        F.col("name").alias("zone"), "position", F.col("neighbour").alias("similar_zone"), "distance")


def sector_opportunities(scores: DataFrame, counts: DataFrame, k: int = 5, smallest_gap: float = 1.0) -> DataFrame:
    """Sectors in which a zone has fewer businesses than its ``k`` most similar
    zones would make one expect.

    ``counts`` has the businesses n of each zone and sector. What a zone's peers
    have of a sector is averaged as a share of their businesses, each peer
    weighing the same, and applied to the zone's own number of businesses. Zones
    and peers without businesses are left out, and so is the unknown sector.
    """
    totals = counts.groupBy("zone").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, "zone").select(F.col("zone").alias("similar_zone"), "sector", (F.col("n") / F.col("total")).alias("share"))
    peers = checkpointed(nearest_profiles(scores, k).join(totals.select(F.col("zone").alias("similar_zone")), "similar_zone")
                         .select("zone", "similar_zone"))
    of_peers = (peers.join(shares, "similar_zone").groupBy("zone", "sector").agg(F.sum("share").alias("shares"))
                .join(peers.groupBy("zone").agg(F.count("*").alias("peers")), "zone").join(totals, "zone"))
    found = of_peers.join(counts, ["zone", "sector"], "left").select(
        "zone", "sector", sector_label(F.col("sector")).alias("sector_name"), F.coalesce("n", F.lit(0)).cast("bigint").alias("businesses"),
        (F.col("shares") / F.col("peers") * F.col("total")).alias("expected"))
    return found.withColumn("gap", round_half_even(F.col("expected") - F.col("businesses"), 4)).where(
        (F.col("gap") >= smallest_gap) & (F.col("sector") != ""))
