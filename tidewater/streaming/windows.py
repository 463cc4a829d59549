"""Native Structured Streaming forms of the windowed counts.

Spark advances the watermark between micro-batches (the largest event time
seen so far minus the delay) and, in append mode, emits a window once the
watermark passes its end; late rows are dropped by the aggregation.  With
one record per micro-batch this equals the record-at-a-time batch form in
``tidewater.operators.event_time``; with larger batches more rows are
accepted, because the watermark only moves at batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def windowed_counts(rows: DataFrame, key: str, time: str, size: str, delay: str) -> DataFrame:
    """Counts per key and tumbling event-time window, for append-mode output."""
    return (rows.withWatermark(time, delay)
            .groupBy(F.col(key), F.window(time, size).alias("w"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt"))


def clock_windowed_token_counts(lines: DataFrame, tokens, size: str) -> DataFrame:
    """Token counts per window of the running job's own clock (processing time)."""
    stamped = lines.select(F.current_timestamp().alias("clock"), F.explode(tokens).alias("word"))
    return (stamped.groupBy(F.window("clock", size).alias("w"), "word").agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "cnt"))


def arrival_windowed_token_counts(lines: DataFrame, tokens, size: str, delay: str) -> DataFrame:
    """Token counts per window of the capture clock ``arrived_at``, for append-mode output.

    A window is written once, when a line arrives more than ``delay`` after its end.
    """
    words = lines.withWatermark("arrived_at", delay).select("arrived_at", F.explode(tokens).alias("word"))
    return (words.groupBy(F.window("arrived_at", size).alias("w"), "word").agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "cnt"))
