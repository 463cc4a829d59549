"""Event time: a global bounded-out-of-orderness watermark, tumbling windows, lateness.

The watermark follows arrival order (``seq``), not event time: the watermark
of a row is the highest event time among *earlier* rows minus a fixed delay,
null for the first row.  It is global (assigned before any key) and never
falls.  A row whose watermark has reached ``end - 1 ms`` of its window
``[start, end)`` is late.  The window closes when the highest event time so far,
that of the newest row included, reaches that point plus the delay, so the last
row can close windows too.

The batch form computes exactly what a record-at-a-time stream would emit;
the prefix maximum over arrival order runs as a parallel scan (see
``tidewater.operators.scan``), so no step puts the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import MICROS_PER_MS, floor_to, plus_micros
from tidewater.operators.scan import DEFAULT_BLOCK_ROWS, Agg, running

ON_TIME = "on_time"
ACCEPTED = "accepted"
DROPPED = "dropped"
LATE = "late"


def with_watermark(df: DataFrame, order: str, time: str, delay_us: int, *,
                   block_rows: int = DEFAULT_BLOCK_ROWS, total_rows: int | None = None) -> DataFrame:
    """Add ``max_before`` (highest earlier event time) and ``watermark`` (that minus the delay)."""
    scanned = running(df, [], [order], [Agg("max_before", "max", F.col(time))],
                      inclusive=False, block_rows=block_rows, total_rows=total_rows)
    return scanned.withColumn("watermark", plus_micros(F.col("max_before"), -delay_us))


def final_watermark(df: DataFrame, order: str, time: str, delay_us: int, by_later_rows: bool = False) -> Column:
    """The highest event time minus the delay, as an uncorrelated scalar subquery.

    With ``by_later_rows`` it is the highest watermark that any row has on
    arrival, which the event time of the last row doesn't raise.
    """
    if by_later_rows:
        df = df.where(F.col(order) < df.agg(F.max(order)).scalar())
    return plus_micros(df.agg(F.max(time)).scalar(), -delay_us)


def window_columns(time: Column, size_us: int) -> tuple[Column, Column]:
    start = floor_to(time, size_us)
    return start, plus_micros(start, size_us)


def closes_by(window_end: Column, watermark: Column, lateness_us: int = 0) -> Column:
    """True when ``watermark`` has passed the window (plus allowed lateness)."""
    return F.unix_micros(window_end) - F.lit(MICROS_PER_MS) + F.lit(lateness_us) <= F.unix_micros(watermark)


def classify(df: DataFrame, order: str, time: str, *, size_us: int, delay_us: int,
             lateness_us: int = 0, by_later_rows: bool = False, block_rows: int = DEFAULT_BLOCK_ROWS,
             total_rows: int | None = None) -> DataFrame:
    """Add watermark, window and lateness columns to valid, timestamped rows.

    Added columns: ``watermark``, ``max_before``, ``window_start``,
    ``window_end``, ``status`` (``on_time``, ``accepted`` or ``dropped``; with
    no allowed lateness every late row is ``dropped``), ``is_late`` (the
    window was closed on arrival) and ``window_closed`` (the window closes at
    some point of the input; with ``by_later_rows``, only the watermark of a
    later row closes it).
    """
    marked = with_watermark(df, order, time, delay_us, block_rows=block_rows, total_rows=total_rows)
    start, end = window_columns(F.col(time), size_us)
    marked = marked.withColumn("window_start", start).withColumn("window_end", end)
    wm = F.col("watermark")
    late = wm.isNotNull() & closes_by(F.col("window_end"), wm)
    dropped = wm.isNotNull() & closes_by(F.col("window_end"), wm, lateness_us)
    status = F.when(~late, F.lit(ON_TIME)).when(dropped, F.lit(DROPPED)).otherwise(F.lit(ACCEPTED))
    final = final_watermark(df, order, time, delay_us, by_later_rows)
    return (marked.withColumn("is_late", late)
            .withColumn("status", status)
            .withColumn("window_closed", F.coalesce(closes_by(F.col("window_end"), final), F.lit(False))))


def closed_window_counts(classified: DataFrame, key: str) -> DataFrame:
    """Counts of on-time rows per (key, window) for windows that closed."""
    return (classified.where(~F.col("is_late") & F.col("window_closed"))
            .groupBy(key, "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("cnt")))


def apply_per_window(classified: DataFrame, key: str, fn, schema: str) -> DataFrame:
    """Run a whole-window function over the on-time rows of each closed (key, window).

    ``fn(pandas.DataFrame) -> pandas.DataFrame`` receives one window's rows.
    A window spans a bounded stretch of event time, so a group holds one
    key's rows of that stretch only.  Prefer aggregate expressions where
    they suffice (see ``closed_window_counts``).
    """
    rows = classified.where(~F.col("is_late") & F.col("window_closed"))
    return rows.groupBy(key, "window_start", "window_end").applyInPandas(fn, schema)
