"""Trips of each month and zone, kept current as trip records arrive late.

The trip table is read as a stream. Each batch leaves its counts per month and
origin cell in a part of the written table named after the batch, so a batch that
is repeated after a stop replaces its own part and no trip counts twice. A late
trip adds to its own month. Cells get their zones when the table is read, since
a cell's geometry may come with a later row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import SCHEMAS
from .context import ZoneRun
from .flows import cell_zones


def count_new_trips(run: ZoneRun, trips: str, folder: str) -> DataFrame:
    """Count the trip files of ``trips`` (a folder or a pattern) that ``folder`` has not counted yet;
    returns all counts: month, origin_cell, n."""
    def count(batch: DataFrame, number: int) -> None:
        (batch.groupBy(F.trunc("boarded_at", "month").alias("month"), "origin_cell").agg(F.count("*").alias("n"))
         .write.mode("overwrite").parquet(f"{folder}/counts/batch={number}"))

    stream = run.spark.readStream.schema(SCHEMAS["od_trips"]).parquet(trips)
    (stream.writeStream.foreachBatch(count).option("checkpointLocation", f"{folder}/progress")
     .trigger(availableNow=True).start().awaitTermination())
    return run.spark.read.schema("month date, origin_cell string, n bigint").parquet(f"{folder}/counts")


def monthly_trips(run: ZoneRun, trips: str, folder: str) -> DataFrame:
    """Trips leaving each zone in each month, after all files of ``trips``."""
    counts = count_new_trips(run, trips, folder).groupBy("month", "origin_cell").agg(F.sum("n").alias("n"))
    return (counts.join(run.side(cell_zones(run)), "origin_cell").where("month IS NOT NULL")
            .groupBy("month", "zone").agg(F.sum("n").alias("trips")))
