"""Histories with two clocks: when a version is valid, and when it was known.

Versions are put one after another, in the order in which they became known,
into their key's list by validity.  Each insertion sets two ends: that of the new
version, at its next neighbour, and that of the neighbour before it.  So a history
has at most two rows a version, however late the versions come.

The neighbours at the time of insertion are found without a loop.  The positions
in the final list are halved again and again; any two versions of a key are
in the two halves of a common part at exactly one level.  A running extreme per
part, in the order of insertion, gives the nearest known neighbour in the other
half, and the nearest one of all levels is the neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scan import Agg, row_count, running


def known_intervals(versions: DataFrame, *, key: str, version: str, valid_from: str, recorded_at: str) -> DataFrame:
    """Return ``version, valid_to, known_from, known_to`` for every version and end of validity it ever had.

    From ``known_from`` until ``known_to`` (null: still), the version was known and
    the next known version of its key began at ``valid_to`` (null: there was none).
    Versions rank by ``(valid_from, version)``; ``version`` is a unique integer.  No
    row is returned for an end that was replaced at the very time it became known.
    """
    rows = versions.select(F.col(key).alias("key"), F.col(version).alias("id"), F.col(valid_from).alias("valid"),
                           F.col(recorded_at).alias("known"))
    sizes = rows.groupBy("key").agg(F.count(F.lit(1)).alias("size")).withColumnRenamed("key", "of")
    placed = running(rows, ["key"], ["valid", "id"], [row_count("place")])
    levels = F.sequence(F.lit(0), F.length(F.bin("size")) - 1)
    halves = (placed.join(sizes, F.col("key").eqNullSafe(F.col("of"))).withColumn("level", F.explode(levels))
              .withColumn("half", F.expr("shiftright(place, level)"))
              .select("key", "id", "valid", "known", "level", F.expr("shiftright(half, 1)").alias("part"),
                      (F.col("half") % 2 == 1).alias("later")))
    rank = F.struct("valid", "id")
    near = running(halves, ["key", "level", "part"], ["known", "id"], [
        Agg("after", "min", F.when(F.col("later"), rank)), Agg("before", "max", F.when(~F.col("later"), rank))],
        inclusive=False)
    inserted = near.groupBy("id").agg(
        F.first("valid").alias("valid"), F.first("known").alias("known"),
        F.min(F.when(~F.col("later"), F.col("after"))).alias("after"),
        F.max(F.when(F.col("later"), F.col("before"))).alias("before"))
    ends = inserted.select(F.explode(F.array(
        F.struct("id", F.col("after.valid").alias("valid_to"), F.col("known").alias("known_from")),
        F.struct(F.col("before.id").alias("id"), F.col("valid").alias("valid_to"), F.col("known").alias("known_from")))).alias("end")) \
        .select("end.*").where(F.col("id").isNotNull())
    # A version's end only ever moves closer, so equal ends follow each other.
    spans = ends.groupBy("id", "known_from").agg(F.min("valid_to").alias("valid_to")) \
        .groupBy("id", "valid_to").agg(F.min("known_from").alias("known_from"))
    return spans.select(F.col("id").alias(version), "valid_to", "known_from",
                        F.lead("known_from").over(Window.partitionBy("id").orderBy("known_from")).alias("known_to"))
