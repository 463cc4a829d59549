"""Stream-stream interval join with state bounded by watermarks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def interval_join_stream(left: DataFrame, right: DataFrame, *, key: str, left_time: str, right_time: str,
                         upper: str, delay: str) -> DataFrame:
    """Pair rows with equal ``key`` and ``left_time <= right_time <= left_time + upper``.

    Both sides carry a watermark of ``delay``; Spark keeps a left row in its
    join state only until the right side's watermark passes
    ``left_time + upper`` (and a right row until the left watermark passes
    ``right_time``), so state is bounded by the interval and the delay.
    Column names of the two sides must differ except for ``key``.
    """
    lw = left.withWatermark(left_time, delay).alias("l")
    rw = right.withWatermark(right_time, delay).withColumnRenamed(key, "__rk").alias("r")
    cond = ((F.col(f"l.{key}") == F.col("r.__rk"))
            & (F.col(f"r.{right_time}") >= F.col(f"l.{left_time}"))
            & (F.col(f"r.{right_time}") <= F.col(f"l.{left_time}") + F.expr(f"INTERVAL {upper}")))
    joined = lw.join(rw, cond, "inner")
    return joined.select(*[F.col(f"l.{c}") for c in left.columns],
                         *[F.col(f"r.{c}") for c in right.columns if c != key])
