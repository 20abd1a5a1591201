"""Exploratory statistics over tables: histograms, correlations, summaries,
frequencies, leaders and top-k breakdowns, each one aggregate plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ranking import table_stats


def value_counts(df: DataFrame, col: str, out: str, name: str | None = None) -> DataFrame:
    """Rows per non-null value of ``col``, most frequent first."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").cast("bigint").alias(out))
            .select(F.col(col).alias(name or col), out)
            .orderBy(F.desc(out), F.asc(name or col)))


def _bin_index(x: Column, lo: Column, hi: Column, n: int) -> Column:
    """Equal-width bin of x in [lo, hi]: NumPy's rule, the maximum in the last
    bin, with the guess corrected against the exact bin edges."""
    step = (hi - lo) / F.lit(float(n))
    guess = F.least(F.greatest(F.floor((x - lo) * (F.lit(float(n)) / (hi - lo))), F.lit(0)), F.lit(n - 1))
    lower = lo + guess * step
    upper = F.when(guess == n - 1, hi).otherwise(lo + (guess + 1) * step)
    return (F.when(x < lower, guess - 1)
            .when((x >= upper) & (guess != n - 1), guess + 1)
            .otherwise(guess))


def histogram(df: DataFrame, value_cols: dict[str, str], bins: int, count_name: str,
              label: str | None = None) -> DataFrame:
    """Counts in ``bins`` equal-width bins shared by every column of
    ``value_cols`` (label -> column). The bins span the minimum to the
    maximum over all of them, or min - 0.5 to max + 0.5 when they are equal.
    Every bin gives a row, empty ones with 0. Columns: [label,] bin, lower,
    upper, ``count_name``."""
    spark = df.sparkSession
    long = None
    for tag, c in value_cols.items():
        part = df.select(F.lit(tag).alias("_dim"), F.col(c).cast("double").alias("_v"))
        long = part if long is None else long.unionByName(part)
    long = long.filter(F.col("_v").isNotNull())
    rng = table_stats(long, [F.min("_v").alias("lo"), F.max("_v").alias("hi")])
    lo_v, hi_v = rng["lo"], rng["hi"]
    if lo_v is not None and lo_v == hi_v:
        lo_v, hi_v = lo_v - 0.5, hi_v + 0.5
    lo, hi = F.lit(lo_v).cast("double"), F.lit(hi_v).cast("double")
    counted = long.groupBy("_dim", _bin_index(F.col("_v"), lo, hi, bins).alias("bin")).agg(
        F.count("*").alias("n"))
    frames = [spark.range(bins).withColumnRenamed("id", "bin").withColumn("_dim", F.lit(t)) for t in value_cols]
    grid = frames[0]
    for f in frames[1:]:
        grid = grid.unionByName(f)
    step = (hi - lo) / F.lit(float(bins))
    out = grid.join(counted, ["_dim", "bin"], "left").select(
        "_dim", F.col("bin").cast("bigint").alias("bin"),
        (lo + F.col("bin") * step).alias("lower"),
        F.when(F.col("bin") == bins - 1, hi).otherwise(lo + (F.col("bin") + 1) * step).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias(count_name))
    if label is None:
        return out.drop("_dim")
    return out.withColumnRenamed("_dim", label)


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Sample Pearson correlation of every ordered pair (a, b), diagonal
    included, over rows where both are non-null; null when either side is
    constant there or fewer than two rows remain."""
    aggs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
            aggs += [F.covar_samp(xa, xb).alias(f"c_{i}_{j}"), F.stddev_samp(xa).alias(f"sa_{i}_{j}"),
                     F.stddev_samp(xb).alias(f"sb_{i}_{j}"), F.count_if(both).alias(f"n_{i}_{j}")]
    row = df.agg(*aggs)
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            c, sa, sb, n = (F.col(f"{k}_{lo}_{hi}") for k in ("c", "sa", "sb", "n"))
            valid = (n >= 2) & (sa > 0) & (sb > 0)
            r = F.when(valid, F.lit(1.0) if i == j else F.greatest(F.lit(-1.0), F.least(F.lit(1.0), c / (sa * sb))))
            pairs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r.cast("double").alias("r")))
    return row.select(F.explode(F.array(*pairs)).alias("p")).select("p.a", "p.b", "p.r")


def summary_statistics(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: non-null count, min, max, mean and sample standard
    deviation (null below two values)."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"n{i}"), F.min(c).cast("double").alias(f"lo{i}"),
                 F.max(c).cast("double").alias(f"hi{i}"), F.avg(c).alias(f"m{i}"),
                 F.stddev_samp(c).alias(f"s{i}")]
    row = df.agg(*aggs)
    items = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").cast("bigint").alias("n"),
                      F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"),
                      F.col(f"m{i}").alias("mean"),
                      F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("stddev"))
             for i, c in enumerate(cols)]
    return row.select(F.explode(F.array(*items)).alias("s")).select("s.*")


def leader(df: DataFrame, metric: str, key: str = "zone") -> DataFrame:
    """One row: the ``key`` with the largest non-null ``metric`` (ties to the
    smallest key) and that value as a double."""
    present = df.filter(F.col(metric).isNotNull())
    return present.agg(
        F.lit(metric).alias("metric"),
        F.min_by(F.col(key), F.struct(-F.col(metric).cast("double"), F.col(key))).alias(key),
        F.max(F.col(metric).cast("double")).alias("value"),
    )


def top_k(df: DataFrame, metric: str, key: str, k: int, position: str = "position") -> DataFrame:
    """The k rows with the largest metric, ties by key, numbered 1..k."""
    top = df.orderBy(F.desc(metric), F.asc(key)).limit(k)
    return top.withColumn(position, F.row_number().over(Window.orderBy(F.desc(metric), F.asc(key))).cast("bigint"))


def top_k_with_others(counts: DataFrame, label: str, key: str, value: str, k: int,
                      others_label: str) -> DataFrame:
    """Top k rows by value (ties by key) plus one remainder row labelled
    ``others_label`` when the rest is above 0; each with its share of the
    total."""
    ranked = counts.withColumn("_r", F.row_number().over(Window.orderBy(F.desc(value), F.asc(key))))
    total = counts.agg(F.sum(value).alias("t")).scalar()
    top = ranked.filter(F.col("_r") <= k).select(F.col(label).alias(label), F.col(value).cast("bigint").alias(value))
    rest = ranked.filter(F.col("_r") > k).agg(F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(value)).select(
        F.lit(others_label).alias(label), value).filter(F.col(value) > 0)
    both = top.unionByName(rest)
    return both.withColumn("share", (F.col(value) / total).cast("double"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row: how many different rows there are. Rows are told apart by SHA-256
    digests of all their values, so only digests are shuffled, however long the rows
    are and however often they repeat. Takes columns of text, whole numbers and times."""
    values = [F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-"))
              for v in (F.col(f"`{c}`").cast("string") for c in df.columns)]
    return df.select(F.unhex(F.sha2(F.concat(*values), 256)).alias("digest")).distinct().agg(F.count("*").alias("d"))
