"""Which tables a join may broadcast, and how rows are counted."""

import re

from pyspark.sql import functions as F

from zonescore.operators.stats import distinct_rows
from zonescore.session import is_small


def test_few_long_rows_are_not_small(spark):
    df = spark.range(10).select("id", F.repeat(F.lit("é"), 500).alias("text"), F.array_repeat(F.lit(1.5), 1000).alias("many"),
                                F.array(F.struct(F.lit("abc").alias("a b"), F.array(F.lit("x")).alias("c"))).alias("deep"))
    row = 8 + 8 + 1000 + 8 + 8000 + 8
    assert is_small(df, 10, 10 * row + 2000) and not is_small(df, 10, 10 * row)
    assert not is_small(df, 9, 1 << 30)
    assert is_small(df.where("false"), 0, 0)
    nothing = df.select(F.lit(None).cast("string").alias("a.b"), F.lit(None).cast("array<string>").alias("c"))
    assert is_small(nothing, 10, 160) and not is_small(nothing, 10, 159)


def test_distinct_rows_with_nulls_and_repeats(spark):
    rows = [(1, None), (1, None), (None, None), (1, "a"), (2, "a"), (2, "a"), (2, "a")]
    df = spark.createDataFrame(rows, "k int, v string")
    assert distinct_rows(df).first().d == 4
    assert distinct_rows(df.where("false")).first().d == 0


def test_distinct_rows_shuffle_no_values(spark):
    rows = [("a", "1:b"), ("a1:", "b"), ("", None), (None, ""), ("", None)]
    found = distinct_rows(spark.createDataFrame(rows, "k string, v string"))
    assert found.first().d == 4
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" in plan and not re.search(r"hashpartitioning\([^)]*\b[kv]#", plan)
