"""Output contracts of the five zone tables, checked as one DataFrame.

Each check is a row (table, check, subject, status, observed) with status
'ok', 'warn' or 'error'; a 'verdict' row per table carries the worst status.
All measurements of a table come from one aggregate over it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalize_name

log = logging.getLogger(__name__)

NULL_SHARE_LIMIT = 0.2
REPORT_SCHEMA = "table string, check string, subject string, status string, observed string"


@dataclass
class TableContract:
    key: str = "zone"
    numeric: tuple[str, ...] = ()
    scores: tuple[str, ...] = ()
    not_constant: tuple[str, ...] = ()
    may_be_null: tuple[str, ...] = field(default_factory=tuple)


SCORE_DETAILS = ("businesses", "sector_count", "top_sector", "top_sector_name", "stops", "boardings",
                 "accidents", "parks", "sports", "trips")

CONTRACTS: dict[str, TableContract] = {
    "economy": TableContract(numeric=("businesses",)),
    "accessibility": TableContract(numeric=("stops",), not_constant=("accidents",)),
    "urban_quality": TableContract(),
    "flows": TableContract(),
    "scores": TableContract(numeric=("score",), scores=("score",), not_constant=("accidents",),
                            may_be_null=SCORE_DETAILS),
}


def _row(table, check, subject, status, observed):
    return F.struct(F.lit(table).alias("table"), F.lit(check).alias("check"), F.lit(subject).alias("subject"),
                    status.alias("status") if not isinstance(status, str) else F.lit(status).alias("status"),
                    observed.cast("string").alias("observed"))


def check_table(name: str, df: DataFrame | None, contract: TableContract) -> DataFrame | list:
    """Rows of every check of one table (a missing table is one error row)."""
    if df is None:
        return [(name, "readable", "", "error", "missing")]
    cols = df.columns
    aggs = [F.count("*").alias("_rows")]
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null_{c}"))
    key_present = contract.key in cols
    if key_present:
        aggs.append(F.countDistinct(contract.key).alias("_keys"))
    for c in contract.numeric:
        if c in cols:
            aggs.append(F.count_if(F.col(c).cast("double") < 0).alias(f"_neg_{c}"))
    for c in contract.scores:
        if c in cols:
            aggs.append(F.count_if(~F.col(c).between(0, 100)).alias(f"_range_{c}"))
    for c in contract.not_constant:
        if c in cols:
            aggs.append(F.countDistinct(c).alias(f"_distinct_{c}"))
    m = df.agg(*aggs)
    rows = F.col("_rows")
    items = [_row(name, "rows", "", F.when(rows == 0, "warn").otherwise("ok"), rows)]
    for c in cols:
        share = F.when(rows > 0, F.col(f"_null_{c}") / rows).otherwise(F.lit(0.0))
        exempt = c in contract.may_be_null
        status = F.lit("ok") if exempt else F.when(share > NULL_SHARE_LIMIT, "warn").otherwise("ok")
        items.append(_row(name, "null_share", c, status, F.round(share, 4)))
    items.append(_row(name, "key_present", contract.key, "ok" if key_present else "warn",
                      F.lit(str(key_present).lower())))
    if key_present:
        surplus = rows - F.col("_keys")
        items.append(_row(name, "unique_key", contract.key, F.when(surplus > 0, "warn").otherwise("ok"), surplus))
    for c in contract.numeric:
        items.append(_row(name, "numeric_present", c, "ok" if c in cols else "warn", F.lit(str(c in cols).lower())))
        if c in cols:
            neg = F.col(f"_neg_{c}")
            items.append(_row(name, "non_negative", c, F.when(neg > 0, "warn").otherwise("ok"), neg))
    for c in contract.scores:
        if c in cols:
            bad = F.col(f"_range_{c}")
            items.append(_row(name, "score_range", c, F.when(bad > 0, "error").otherwise("ok"), bad))
    for c in contract.not_constant:
        if c in cols:
            d = F.col(f"_distinct_{c}")
            items.append(_row(name, "not_constant", c, F.when(d <= 1, "error").otherwise("ok"), d))
    return m.select(F.explode(F.array(*items)).alias("r")).select("r.*")


def validation_report(spark: SparkSession, tables: dict[str, DataFrame | None],
                      contracts: dict[str, TableContract] = CONTRACTS) -> DataFrame:
    """Every check of every table plus one verdict row per table."""
    parts = []
    missing = []
    for name, contract in contracts.items():
        res = check_table(name, tables.get(name), contract)
        if isinstance(res, list):
            missing += res
        else:
            parts.append(res)
    if missing:
        parts.append(spark.createDataFrame(missing, REPORT_SCHEMA))
    checks = parts[0]
    for p in parts[1:]:
        checks = checks.unionByName(p)
    rank = F.when(F.col("status") == "error", 2).when(F.col("status") == "warn", 1).otherwise(0)
    verdicts = checks.groupBy("table").agg(F.max(rank).alias("w")).select(
        "table", F.lit("verdict").alias("check"), F.lit("").alias("subject"),
        F.when(F.col("w") == 2, "error").when(F.col("w") == 1, "warn").otherwise("ok").alias("status"),
        F.when(F.col("w") == 2, "error").when(F.col("w") == 1, "warn").otherwise("ok").alias("observed"))
    return checks.unionByName(verdicts)


def expected_zone_check(tables: dict[str, DataFrame], expected: DataFrame, key: str = "zone") -> DataFrame:
    """For each table and expected name (column ``name``): 'ok' if some key
    equals the normalised name after normalisation, else 'warn'."""
    parts = []
    names = expected.select(normalize_name(F.col("name")).alias("name")).distinct()
    for table, df in tables.items():
        keys = df.select(normalize_name(F.col(key)).alias("name")).distinct().withColumn("hit", F.lit(True))
        parts.append(names.join(keys, "name", "left").select(
            F.lit(table).alias("table"), "name",
            F.when(F.col("hit"), "ok").otherwise("warn").alias("status")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_tables_check(spark: SparkSession, folder: str, contracts: dict[str, TableContract] = CONTRACTS) -> DataFrame:
    """Whether each table written to ``folder`` can be read, has rows, its key
    and its numeric columns. A table that is absent or unreadable gives one error
    row, and the others are still checked. Only schemas and row counts are read."""
    found = []
    for name, contract in contracts.items():
        try:
            df = spark.read.parquet(f"{folder}/{name}")
            rows, types = df.count(), dict(df.dtypes)
        except (PySparkException, Py4JJavaError) as failure:
            log.warning("cannot read table %s: %s", name, failure)
            found.append((name, "readable", "error"))
            continue
        checks = {"readable": True, "rows": rows > 0, "key_present": contract.key in types}
        if rows and contract.key in types:
            checks["key_type"] = types[contract.key] == "string"
        if contract.numeric:
            checks["numeric_present"] = all(c in types for c in contract.numeric)
        found += [(name, check, "ok" if passed else "warn") for check, passed in checks.items()]
    return spark.createDataFrame(found, "table string, check string, status string")
