"""Zone-name resolution: canonical dictionary, similarity join and its audit.

Resolution works on *distinct* normalised names, never on fact rows:

1. blank names get no zone;
2. names found in the dictionary resolve to themselves (an equi-join);
3. every other name takes the dictionary name with the highest similarity (ties
   to the alphabetically first) when the score reaches the cutoff. The best
   candidate and score are kept either way, for the audit and the near-miss report.

Step 3 joins names and dictionary on pieces of tokens. Names that score at least a
floor have one of a few pieces of the shorter in common, so few candidates are
scored and none is missed. The search starts with a high floor; names without a
candidate above it go on to a lower one. The few names that are like none are
compared with the whole dictionary, in blocks of bounded size.
Fact rows then pick up their zone with one join on the name mapping.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.similarity import (SHARED_TOKEN_SCORE, Dictionary, best_match, held_pieces, may_reach,
                                    sought_pieces, weighted_ratio)
from ..functions.text import normalize_name
from ..session import broadcast_if_small, checkpointed

DEFAULT_CUTOFF = 88.0
# Scores that the search for candidates asks for, one after the other.
FLOORS = (88.0, 85.0)
# Share of the dictionary from which on a piece counts as common.
COMMON_SHARE = 0.01
LOW_SCORE = "low_score"
# Names and dictionary entries that meet in one task.
NAMES_TOGETHER = 64
ZONES_TOGETHER = 16384

MAPPING_SCHEMA = "name string, zone string, candidate string, score double, method string"
_BEST_SCHEMA = "name string, candidate string, score double"


def zone_dictionary(df: DataFrame, name_col: str | Column) -> DataFrame:
    """Distinct non-empty normalised names of a master table: column ``zone``. Names
    are cleaned once for each spelling, not once for each row."""
    col = F.col(name_col) if isinstance(name_col, str) else name_col
    return (checkpointed(df.select(col.alias("typed")).distinct())
            .select(normalize_name(F.col("typed")).alias("zone"))
            .filter(F.col("zone") != "")
            .distinct())


def _score_block(names: pa.Table, zones: pa.Table) -> pa.Table:
    """Best candidate of each name among the ``zones`` of one block."""
    dictionary = Dictionary(zones["zone"].to_pylist())
    best = [best_match(name, dictionary) for name in names["name"].to_pylist()]
    return pa.table({"name": names["name"], "candidate": pa.array([b[0] for b in best], pa.string()),
                     "score": pa.array([b[1] for b in best], pa.float64())})


def _pieces(names: DataFrame, column: str, common: set[str], floor: float) -> DataFrame:
    """A row for each piece that a name seeks or holds: the name, side ('seeks' or
    'holds'), piece and length."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(name, side, *piece) for name in batch.column(0).to_pylist()
                     for side, pieces in (("seeks", sought_pieces(name, common, floor)), ("holds", held_pieces(name)))
                     for piece in pieces]
            yield pa.RecordBatch.from_arrays([pa.array([f[n] for f in found], kind) for n, kind in enumerate(
                (pa.string(), pa.string(), pa.string(), pa.int32()))], [column, "side", "piece", "length"])

    return names.select(column).mapInArrow(cut, f"{column} string, side string, piece string, length int")


def _piece_pairs(names: DataFrame, dictionary: DataFrame, common: set[str], floor: float) -> DataFrame:
    """Pairs of a name and a zone of which one holds a piece that the other seeks."""
    other = F.when(F.col("side") == "seeks", "holds").otherwise("seeks")
    asked = _pieces(dictionary, "zone", common, floor).withColumn("side", other)
    return _pieces(names, "name", common, floor).join(asked, ["side", "piece", "length"]).select("name", "zone")


def _token_pairs(names: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The first zone of each length among those that share a token with a name. All
    zones of much the same length score the same by a shared token alone."""
    tokens = lambda df, column: df.withColumn("token", F.explode(F.array_distinct(F.split(F.trim(column), r"\s+"))))
    zones = tokens(dictionary, "zone").groupBy("token", F.length("zone")).agg(F.min("zone").alias("zone"))
    return tokens(names, "name").join(zones, "token").select("name", "zone")


def _score_pairs(pairs: DataFrame, floor: float) -> DataFrame:
    """The score of each pair that may reach the floor; 0 for the others."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [weighted_ratio(name, zone) if may_reach(name, zone, floor) else 0.0
                      for name, zone in zip(*(column.to_pylist() for column in batch.columns))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], ["name", "candidate", "score"])

    return pairs.select("name", "zone").mapInArrow(score, _BEST_SCHEMA)


def _best(scored: DataFrame) -> DataFrame:
    best = F.min_by(F.struct("candidate", "score"), F.struct(-F.col("score"), F.col("candidate")))
    return scored.groupBy("name").agg(best.alias("b")).select("name", "b.candidate", "b.score")


def _best_of_all(names: DataFrame, dictionary: DataFrame, names_together: int, zones_together: int) -> DataFrame:
    """The best candidate of each name among all zones. Names are dealt into parts
    and the dictionary into blocks, both of bounded size; every part meets every
    block in a task of its own."""
    parts, blocks = names.count() // names_together + 1, dictionary.count() // zones_together + 1
    spread = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    asked = names.withColumn("part", spread("name", parts)).withColumn("block", every(blocks))
    zones = dictionary.select("zone", spread("zone", blocks).alias("block")).withColumn("part", every(parts))
    sides = [side.repartition(parts * blocks, "part", "block").groupBy("part", "block") for side in (asked, zones)]
    return _best(sides[0].cogroup(sides[1]).applyInArrow(_score_block, _BEST_SCHEMA).where("candidate IS NOT NULL"))


def _common_pieces(dictionary: DataFrame) -> set[str]:
    """Pieces that many zones hold. There are at most as many as a zone holds on
    average, divided by the share."""
    held = _pieces(dictionary, "zone", set(), FLOORS[0]).where("side = 'holds' AND length = 0")
    often = COMMON_SHARE * dictionary.count()
    return {row.piece for row in held.groupBy("piece").count().where(F.col("count") >= often).collect()}


def best_candidates(names: DataFrame, dictionary: DataFrame, names_together: int = NAMES_TOGETHER,
                    zones_together: int = ZONES_TOGETHER) -> DataFrame:
    """For each distinct non-empty ``name``: the dictionary ``candidate`` with the
    highest similarity and its ``score`` (no cutoff)."""
    left = checkpointed(names.select("name").distinct())
    dictionary = dictionary.select("zone")
    found = left.sparkSession.createDataFrame([], _BEST_SCHEMA)
    if left.isEmpty():
        return found
    common = _common_pieces(dictionary)
    for floor in FLOORS:
        pairs = _piece_pairs(left, dictionary, common, floor)
        if floor <= SHARED_TOKEN_SCORE:
            pairs = pairs.union(_token_pairs(left, dictionary))
        settled = checkpointed(_best(_score_pairs(pairs.distinct(), floor)).where(F.col("score") >= floor))
        found, left = found.union(settled), checkpointed(left.join(settled, "name", "left_anti"))
        if left.isEmpty():
            return found
    return found.union(_best_of_all(left, dictionary, names_together, zones_together))


def resolve_names(names: DataFrame, dictionary: DataFrame,
                  cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Mapping from each distinct normalised ``name`` to its ``zone``.

    Columns: name, zone (null when unresolved), candidate (best dictionary
    name), score (100 for exact, null for blank), method ('exact', 'fuzzy',
    'none' or 'blank').
    """
    distinct = names.select("name").distinct()
    keys = dictionary.select(F.col("zone").alias("name"))
    blank = distinct.filter(F.col("name") == "").select(
        "name", F.lit(None).cast("string").alias("zone"), F.lit(None).cast("string").alias("candidate"),
        F.lit(None).cast("double").alias("score"), F.lit("blank").alias("method"))
    nonblank = distinct.filter(F.col("name") != "")
    exact = nonblank.join(keys, "name", "left_semi").select(
        "name", F.col("name").alias("zone"), F.col("name").alias("candidate"),
        F.lit(100.0).alias("score"), F.lit("exact").alias("method"))
    rest = nonblank.join(keys, "name", "left_anti")
    best = best_candidates(rest, dictionary)
    hit = F.col("score") >= F.lit(cutoff)
    scored = rest.join(best, "name", "left").select(
        "name", F.when(hit, F.col("candidate")).alias("zone"), "candidate", "score",
        F.when(hit, F.lit("fuzzy")).otherwise(F.lit("none")).alias("method"))
    return blank.unionByName(exact).unionByName(scored)


def attach_zone(facts: DataFrame, name_col: str, mapping: DataFrame,
                columns: tuple[str, ...] = ("zone",)) -> DataFrame:
    """Left-join the mapping onto fact rows by normalised name; the row count
    is kept. The mapping has one row per distinct name, so it is broadcast
    when its checked size allows and the facts never shuffle."""
    side = mapping.select(F.col("name").alias(name_col), *columns)
    return facts.join(broadcast_if_small(side), name_col, "left")


def rejects(resolved: DataFrame, stage: str, source: str) -> DataFrame:
    """Audit rows for the names that a stage tried and that got no zone. Takes
    name and zone of rows whose names are resolved."""
    return resolved.where("zone IS NULL AND name <> ''").select(
        F.lit(stage).alias("stage"), F.lit(source).alias("source"), "name", F.lit(LOW_SCORE).alias("reason")).distinct()


def audit_table(*frames: DataFrame) -> DataFrame:
    """Union of reject frames, distinct, ordered by stage, source, reason, name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct().orderBy("stage", "source", "reason", "name")


def exclusion_summary(audit: DataFrame) -> DataFrame:
    """Audit rows per stage, source and reason."""
    return audit.groupBy("stage", "source", "reason").agg(F.count("*").alias("names"))


def match_statistics(source: str, facts: DataFrame, name_col: str, mapping: DataFrame) -> DataFrame:
    """One row: distinct names resolved exactly, by similarity, not at all;
    rows with a blank name; rows left without a zone; all rows."""
    per_name = facts.groupBy(name_col).agg(F.count("*").alias("n"))
    joined = attach_zone(per_name, name_col, mapping, ("zone", "method"))
    return joined.agg(
        F.lit(source).alias("source"),
        F.count_if(F.col("method") == "exact").alias("exact_names"),
        F.count_if(F.col("method") == "fuzzy").alias("fuzzy_names"),
        F.count_if(F.col("method") == "none").alias("unmatched_names"),
        F.coalesce(F.sum(F.when(F.col(name_col) == "", F.col("n"))), F.lit(0)).cast("bigint").alias("blank_rows"),
        F.coalesce(F.sum(F.when(F.col("zone").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("lost_rows"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
    )
