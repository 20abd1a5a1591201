"""Format conversations once for each participant.

In each rendering one speaker is the assistant, whose turns are trained on, and
all others are users with their names. System turns stay what they are.
Everything is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonescore.operators.ranking import running_total

TURNS_PER_PART = 64


def without_marks(text: Column) -> Column:
    """``text`` with a backslash in whatever could be read as a mark of the format,
    so that no turn can pretend to be another speaker's."""
    return F.replace(text, F.lit("<|"), F.lit("<\\|"))


def rotated(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Chat text of every conversation from every participant's perspective.

    Takes conv_id, turn, role and text of ``turns``; other columns are ignored.
    A rendering comes in parts of ``turns_per_part`` turns, which read one after
    the other, so that no conversation is too long for a row, even if its turn
    numbers repeat. Returns
    conv_id, perspective, part, n_turns, text and trained: the (start, end) of
    the assistant's words in the text, in code points, ends exclusive, with the
    end mark that the assistant has to learn. A missing role is a speaker named
    "unknown", a missing text is empty, and a missing turn comes first. Turns of
    equal rank are put in order of speaker and text. ``<|`` in a text or a name
    becomes ``<\\|``. A conversation of system turns
    alone has no row.
    """
    said = turns.select("conv_id", F.coalesce(F.col("turn"), F.lit(-1)).cast("long").alias("turn"),
                        without_marks(F.coalesce("role", F.lit("unknown"))).alias("speaker"), without_marks(F.coalesce("text", F.lit(""))).alias("said"))
    # Equal turns are counted and numbered together, then dealt out again.
    said = running_total(said.groupBy("conv_id", "turn", "speaker", "said").agg(F.count("*").alias("times")),
                         [F.col(c) for c in ("conv_id", "turn", "speaker", "said")], "times", "upto")
    starts = said.groupBy(F.col("conv_id").alias("begun")).agg(F.min(F.col("upto") - F.col("times")).alias("before"))
    speakers = said.where("speaker <> 'system'").select(F.col("conv_id").alias("held"), F.col("speaker").alias("perspective")).distinct()
    speakers = speakers.join(starts, F.col("held").eqNullSafe(F.col("begun"))).drop("begun")
    own = F.col("speaker") == F.col("perspective")
    head = (F.when(own, "<|assistant|>\n").when(F.col("speaker") == "system", "<|system|>\n")
            .otherwise(F.concat(F.lit("<|user name="), F.to_json(F.struct("speaker")).substr(F.lit(12), F.char_length(
                F.to_json(F.struct("speaker"))) - 12), F.lit("|>\n"))))
    seen = (said.join(speakers, F.col("conv_id").eqNullSafe(F.col("held"))).drop("held")
            .withColumn("number", F.explode(F.sequence(F.col("upto") - F.col("times") - F.col("before"),
                                                       F.col("upto") - F.col("before") - 1)))
            .withColumn("part", F.floor(F.col("number") / turns_per_part))
            .withColumn("head", head).withColumn("body", F.concat("said", F.lit("<|end|>\n"))))
    part = ["conv_id", "perspective", "part"]
    order = Window.partitionBy(*part).orderBy("number")
    end = F.sum(F.char_length("head") + F.char_length("body")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = seen.withColumn("end", end).withColumn("own", own)
    pieces = F.array_sort(F.collect_list(F.struct("end", "own", "head", "body")))
    return placed.groupBy(*part).agg(pieces.alias("pieces")).select(
        *part, F.size("pieces").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
        F.transform(F.filter("pieces", lambda p: p["own"]), lambda p: F.struct(
            (p["end"] - F.char_length(p["body"])).alias("start"), (p["end"] - 1).alias("end"))).alias("trained"))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation of the table, once for each of its speakers."""
    return rotated(spark.read.parquet(f"{folder}/conversations.parquet"))
