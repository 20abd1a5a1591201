"""Ranks and scalings over whole tables.

Ranks are running totals over ranges of the order. Every other helper takes all the statistics it
needs (row counts, minima, maxima, means) in one aggregate job whose single
row enters later expressions as literals: a table is never joined to itself,
and chained helpers do not nest copies of each other's plans (a scalar
subquery referenced several times would be copied into every expression
that inlines it). Callers persist the small table first when it is
expensive to recompute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import round_half_even
from ..session import checkpointed


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def table_stats(df: DataFrame, aggregates: list[Column]) -> dict:
    """One aggregate job over ``df``; the single result row as a dict of
    plain values (partial aggregation per partition, one small merge)."""
    return df.agg(*aggregates).first().asDict()


def running_total(df: DataFrame, order: list[Column], amount: str, out: str) -> DataFrame:
    """Sum of ``amount`` over all rows up to each one in ``order``, which must
    tell all rows apart.

    Rows are dealt out by ranges of the order. Each range is summed by itself
    and starts from the total of the ranges before it, of which there are as
    many as shuffle partitions, so no task sees the whole table.
    """
    ranged = checkpointed(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    totals = dict(ranged.groupBy("_range").agg(F.sum(amount)).collect())
    starts = [sum(total for other, total in totals.items() if other < n) for n in range(max(totals, default=0) + 1)]
    within = F.sum(amount).over(Window.partitionBy("_range").orderBy(*order))
    start = F.element_at(F.array(*[F.lit(n).cast("bigint") for n in starts]), F.col("_range") + 1)
    return ranged.withColumn(out, within + start).drop("_range")


def percentile_ranks(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Average-tie percentile rank of each ``value -> out`` column:
    (rows below + (rows equal + 1) / 2) / N.

    So 0, 0, 0, 5, 9 give 0.4, 0.4, 0.4, 0.8, 1. Nulls get null and are not
    counted in N. Rows are counted per distinct value first, for all columns
    at once; only these counts are put in order.
    """
    stats = table_stats(df, [F.count(v).alias(v) for v in columns])
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("column"), F.col(v).cast("double").alias("value"))
                                 for i, v in enumerate(columns)]))
    counts = (df.select(values.alias("v")).select("v.*").where("value IS NOT NULL").groupBy("column", "value")
              .agg(F.count("*").alias("equal")))
    counts = checkpointed(running_total(counts, [F.col("column"), F.col("value")], "equal", "upto"))
    out, before = df, 0
    for i, (value, name) in enumerate(columns.items()):
        rank = (F.col("upto") - before - F.col("equal") + (F.col("equal") + 1) / 2) / stats[value]
        ranks = counts.where(F.col("column") == i).select(F.col("value").alias("_value"), rank.alias(name))
        out = out.join(ranks, F.col(value).cast("double") == F.col("_value"), "left").drop("_value")
        before += stats[value]
    return out


def percentile_rank(df: DataFrame, value: str, out: str) -> DataFrame:
    return percentile_ranks(df, {value: out})


def min_max_scaled(df: DataFrame, columns: dict[str, str | Column]) -> DataFrame:
    """For each ``out -> value``: 100 * (x - min) / (max - min) over the
    table, 50 for every row when the column is constant, null kept."""
    items = list(columns.items())
    stats = table_stats(df, [a for i, (_, v) in enumerate(items)
                             for a in (F.min(_col(v)).alias(f"lo{i}"), F.max(_col(v)).alias(f"hi{i}"))])
    out = df
    for i, (name, value) in enumerate(items):
        v = _col(value)
        lo, hi = stats[f"lo{i}"], stats[f"hi{i}"]
        if lo is None:
            scaled = F.lit(None)
        elif hi == lo:
            scaled = F.when(v.isNull(), F.lit(None)).otherwise(F.lit(50.0))
        else:
            scaled = F.lit(100.0) * (v - F.lit(lo)) / F.lit(hi - lo)
        out = out.withColumn(name, scaled.cast("double"))
    return out


def impute_means(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace nulls by the mean of each column's non-null values."""
    stats = table_stats(df, [F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)])
    out = df
    for i, c in enumerate(columns):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(stats[f"m{i}"]).cast("double")))
    return out


def ordinal_ranking(df: DataFrame, score: str, key: str, out: str = "ranking") -> DataFrame:
    """1..N by ``score`` descending, ties by ``key`` ascending."""
    order = [F.desc_nulls_last(score), F.asc(key)]
    return running_total(df.withColumn("_one", F.lit(1)), order, "_one", out).drop("_one")


def weighted_sum(terms: list[tuple[float, Column]], places: int | None = None) -> Column:
    """w1*a + w2*b + ... in the given order, optionally rounded half-even."""
    total = None
    for w, c in terms:
        part = c * F.lit(float(w))
        total = part if total is None else total + part
    return total if places is None else round_half_even(total, places)
