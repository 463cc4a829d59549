"""Retract changelogs of continuous aggregates, and folding them back into tables.

A continuous ``SELECT key, agg(x) GROUP BY key`` over an append-only input
emits, per input record, a retraction of the key's previous result followed
by an addition of the new one; the key's first record emits only the
addition.  ``n`` records over ``k`` keys therefore give ``2n - k`` changes.
The batch form runs the keyed running aggregate as a parallel scan and
expands each record into its one or two changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import DEFAULT_BLOCK_ROWS, Agg, row_count, running


def retract_changelog(df: DataFrame, keys: list[str], order: list[str], value: Column | None,
                      out: str, *, carry: list[str] = (), block_rows: int = DEFAULT_BLOCK_ROWS,
                      total_rows: int | None = None) -> DataFrame:
    """Changelog of a running ``sum(value)`` per key, or of ``count(*)`` when ``value`` is None.

    Output: ``carry`` columns of the record, ``is_add``, the keys and ``out``.
    The pair is emitted even when the aggregate does not change.
    """
    step = value if value is not None else F.lit(1).cast("bigint")
    # Only these columns are written and shuffled by the scan.
    needed = dict.fromkeys([*carry, *keys, *order])
    scanned = running(df.select(*needed, step.alias("__step")), list(keys), list(order),
                      [Agg("__now", "sum", F.col("__step")), row_count("__n")],
                      block_rows=block_rows, total_rows=total_rows)
    retract = F.struct(F.lit(False).alias("is_add"), (F.col("__now") - F.col("__step")).alias("v"))
    add = F.struct(F.lit(True).alias("is_add"), F.col("__now").alias("v"))
    changes = F.when(F.col("__n") == 1, F.array(add)).otherwise(F.array(retract, add))
    exploded = scanned.select(*carry, *keys, F.explode(changes).alias("__c"))
    return exploded.select(*carry, F.col("__c.is_add").alias("is_add"), *keys, F.col("__c.v").alias(out))


def materialize(changelog: DataFrame, row_cols: list[str], flag: str = "is_add") -> DataFrame:
    """Fold a retract changelog into the rows it describes.

    Each addition counts +1 and each retraction -1 for its row; rows with a
    positive net count are returned that many times.
    """
    net = (changelog.groupBy(*row_cols)
           .agg(F.sum(F.when(F.col(flag), 1).otherwise(-1)).alias("__m"))
           .where(F.col("__m") > 0))
    return net.select(*row_cols, F.explode(F.array_repeat(F.lit(1), F.col("__m").cast("int"))).alias("__r")) \
        .drop("__r")
