"""Session-level helpers: shared folders and size-checked broadcasts."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest side, in rows and in bytes, that a join may broadcast once its size is checked.
BROADCAST_ROW_LIMIT = 200_000
BROADCAST_BYTE_LIMIT = 64 << 20
ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder that all executors and the driver share.

    It is the one named by ``spark.checkpoint.dir``. A session that runs on one
    machine and names none gets a temporary folder of its own; on a cluster
    that would be a different disk for each executor, so there it is an error.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
                raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
            folder = tempfile.mkdtemp(prefix="zonescore-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir().rstrip("/")


@contextmanager
def few_rows_at_a_time(spark: SparkSession) -> Iterator[None]:
    """Jobs started inside give Python tasks few rows at a time, since rows may
    hold whole texts."""
    before = spark.conf.get(ROWS_PER_BATCH)
    spark.conf.set(ROWS_PER_BATCH, 1000)
    try:
        yield
    finally:
        spark.conf.set(ROWS_PER_BATCH, before)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, with its lineage cut,
    so that a lost executor costs a read and not a recomputation. Python tasks
    of its plan get few rows at a time."""
    spark = df.sparkSession
    shared_folder(spark)
    with few_rows_at_a_time(spark):
        return df.checkpoint()


def published_folder(spark: SparkSession) -> str:
    """Where finished tables are kept for later sessions: the folder named by
    ``spark.checkpoint.dir``, without the part that belongs to one session, else
    the SQL warehouse."""
    return (spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return f"{shared_folder(spark)}/{purpose}/{uuid.uuid4().hex}"


def value_bytes(value: Column, kind: T.DataType) -> Column:
    """About how many bytes a value takes, however deep it is nested."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        size = F.octet_length(value)
    elif isinstance(kind, T.StructType):
        size = reduce(lambda a, b: a + b, [value_bytes(value[f.name], f.dataType) for f in kind.fields], F.lit(0))
    elif isinstance(kind, T.MapType):
        entry = T.StructType([T.StructField("key", kind.keyType), T.StructField("value", kind.valueType)])
        return value_bytes(F.map_entries(value), T.ArrayType(entry))
    elif isinstance(kind, T.ArrayType) and isinstance(kind.elementType, (T.NumericType, T.BooleanType)):
        size = 8 * F.size(value)
    elif isinstance(kind, T.ArrayType):
        size = F.aggregate(value, F.lit(0).cast("long"), lambda n, part: n + value_bytes(part, kind.elementType))
    else:
        size = F.lit(0)
    return F.coalesce(size, F.lit(0)).cast("long") + 8


def is_small(df: DataFrame, rows: int = BROADCAST_ROW_LIMIT, size: int = BROADCAST_BYTE_LIMIT) -> bool:
    """Whether ``df`` has at most ``rows`` rows that take at most ``size`` bytes
    together. Stops reading after ``rows + 1`` rows."""
    bytes_of_row = reduce(lambda a, b: a + b, [value_bytes(df[f"`{f.name}`"], f.dataType) for f in df.schema.fields])
    found = df.select(bytes_of_row.alias("bytes")).limit(rows + 1).agg(F.count("*").alias("rows"), F.sum("bytes").alias("bytes"))
    total = found.first()
    return total.rows <= rows and (total.bytes or 0) <= size


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when its rows are checked to be few and short (see
    ``is_small``); otherwise ``df`` unchanged, so the planner shuffles both sides instead."""
    return F.broadcast(df) if is_small(df, limit) else df
