"""Table and audit sinks with an atomic publish step.

A run writes its outputs into a fresh folder of its own, then publishes some or
all of them with one marker: an empty file, renamed into place, whose name holds
the time, the run and the tables. The newest marker that names a table tells where
that table is. So one job can replace its own table while others stay, a run that
publishes all tables replaces them at once, and a run that stops part-way leaves
the published tables untouched.
"""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

PUBLISHED = "published"


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_audit_csv(df: DataFrame, path: str) -> None:
    """Sorted audit as UTF-8 CSV with a header, even when empty; names with
    commas are quoted. The audit is small (one row per rejected name), so a
    single ordered file is written."""
    (df.coalesce(1).write.mode("overwrite").option("header", True).option("quote", '"')
     .option("escape", '"').option("quoteAll", False).csv(path))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def publish(spark: SparkSession, root: str, run_id: str, tables: Iterable[str]) -> None:
    """Publish ``tables`` of the folder ``runs/<run_id>`` under ``root``.

    Nothing is overwritten or deleted: readers of the tables before keep their files.
    """
    fs, _, jvm = _fs(spark, root)
    path = jvm.org.apache.hadoop.fs.Path
    marker = f"{time.time_ns():020d}.{run_id}.{'+'.join(tables)}"
    made = path(f"{root}/_publishing/{marker}")
    fs.create(made, False).close()
    fs.mkdirs(path(f"{root}/{PUBLISHED}"))
    if not fs.rename(made, path(f"{root}/{PUBLISHED}/{marker}")):
        raise OSError(f"could not publish {run_id} under {root}")


def published_paths(spark: SparkSession, root: str) -> dict[str, str]:
    """Where the newest version of each published table is, from one listing, so
    that tables which were published together are found together."""
    fs, _, jvm = _fs(spark, root)
    folder = jvm.org.apache.hadoop.fs.Path(f"{root}/{PUBLISHED}")
    if not fs.exists(folder):
        return {}
    paths = {}
    for marker in sorted(entry.getPath().getName() for entry in fs.listStatus(folder)):
        _, run_id, tables = marker.split(".", 2)
        paths.update({table: f"{root}/runs/{run_id}/{table}" for table in tables.split("+")})
    return paths


def file_versions(spark: SparkSession, folder: str) -> tuple:
    """Names, sizes and times of the files in a folder and one level below."""
    fs, top, _ = _fs(spark, folder)
    found = []
    for entry in fs.listStatus(top):
        for file in fs.listStatus(entry.getPath()) if entry.isDirectory() else [entry]:
            found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(found))
