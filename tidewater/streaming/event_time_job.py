"""Event-time window counts with a late-row side output, exact across micro-batches.

Spark's own watermark moves only between micro-batches and drops late rows
silently.  This job keeps the record-at-a-time rules instead, whatever the
micro-batch split:

* the watermark of a row is the highest event time of all earlier rows (in
  arrival order, across batches) minus the delay;
* a row whose window has closed (``end - 1 ms <= watermark``) goes to the
  late side output, unchanged;
* a window is emitted once, when the highest event time so far minus the delay
  reaches its end.

Each micro-batch (``foreachBatch``) classifies its rows with the carried
maximum event time, writes its late rows, merges on-time counts into the
still-open windows, emits the windows that closed and stores the open
windows and the new maximum as the state of that batch id.  Outputs and
state are written per batch id with overwrite, so a replayed batch replaces
its own files: restarts neither lose nor double count.  The open-window
state stays small: only windows within the out-of-orderness horizon.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidewater.functions.time import plus_micros
from tidewater.operators.event_time import closes_by, window_columns
from tidewater.operators.scan import Agg, running

OPEN_SCHEMA = "name STRING, window_start TIMESTAMP, window_end TIMESTAMP, cnt BIGINT"


@dataclass(frozen=True)
class WindowJobPaths:
    counts: str
    late: str
    state: str
    quarantine: str | None = None
    counters: str | None = None


def _previous_state(spark: SparkSession, paths: WindowJobPaths, batch_id: int):
    """(max event time so far, open windows) as stored after the previous batch."""
    if batch_id == 0:
        return None, spark.createDataFrame([], OPEN_SCHEMA)
    try:
        carry = spark.read.parquet(f"{paths.state}/carry/batch={batch_id - 1}").first()["max_event_time"]
        open_windows = spark.read.schema(OPEN_SCHEMA).parquet(f"{paths.state}/open/batch={batch_id - 1}")
    except AnalysisException:
        # The previous batch had no rows: walk back to the last stored state.
        return _previous_state(spark, paths, batch_id - 1)
    return carry, open_windows


def window_batch(paths: WindowJobPaths, *, key: str = "name", time: str = "event_time", order: str = "seq",
                 size_us: int, delay_us: int, parse: Callable | None = None) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of the job.

    Without ``parse`` the stream carries parsed rows (``order``, ``key``,
    ``time``).  With ``parse`` (for example ``tidewater.sources.lines.parse_visits``)
    it carries raw lines: rejected lines go to ``paths.quarantine`` and the
    stage counters (read, parsed, rejected, late, on_time) of every batch are
    collected from the same aggregations that drive the job and written to
    ``paths.counters``, without another pass over the data.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        read = rejected = None
        if parse is not None:
            lines = batch.persist()
            parsed = parse(lines)
            rejects = parsed.rejects.persist()
            if paths.quarantine:
                rejects.write.mode("overwrite").parquet(f"{paths.quarantine}/batch={batch_id}")
            read, rejected = lines.count(), rejects.count()
            rows = parsed.rows.select(order, key, time).persist()
            rejects.unpersist()
            lines.unpersist()
        else:
            rows = batch.select(order, key, time).persist()
        if rows.isEmpty():
            rows.unpersist()
            _write_counters(spark, paths, batch_id, read, rejected, 0, 0)
            return
        carry, open_windows = _previous_state(spark, paths, batch_id)
        scanned = running(rows, [], [order], [Agg("__mb", "max", F.col(time))], inclusive=False)
        seed = F.lit(carry).cast("timestamp")
        before = F.greatest(seed, F.col("__mb")) if carry is not None else F.col("__mb")
        start, end = window_columns(F.col(time), size_us)
        marked = (scanned.withColumn("max_before", before)
                  .withColumn("watermark", plus_micros(F.col("max_before"), -delay_us))
                  .withColumn("window_start", start).withColumn("window_end", end))
        marked = marked.withColumn("is_late", F.col("watermark").isNotNull()
                                   & closes_by(F.col("window_end"), F.col("watermark"))).persist()
        stats = marked.agg(F.max(time).alias("mx"),
                           F.count(F.when(F.col("is_late"), 1)).alias("late"),
                           F.count(F.when(~F.col("is_late"), 1)).alias("on_time")).first()
        _write_counters(spark, paths, batch_id, read, rejected, stats["late"], stats["on_time"])

        marked.where("is_late").select(order, key, time, "window_start", "watermark") \
            .write.mode("overwrite").parquet(f"{paths.late}/batch={batch_id}")
        fresh = (marked.where(~F.col("is_late")).groupBy(key, "window_start", "window_end")
                 .agg(F.count(F.lit(1)).alias("cnt")))
        merged = (open_windows.unionByName(fresh).groupBy(key, "window_start", "window_end")
                  .agg(F.sum("cnt").alias("cnt")))
        new_max = max(v for v in (carry, stats["mx"]) if v is not None)
        reached = plus_micros(F.lit(new_max).cast("timestamp"), -delay_us)
        merged = merged.withColumn("__closed", closes_by(F.col("window_end"), reached)).persist()
        merged.where("__closed").drop("__closed").write.mode("overwrite").parquet(f"{paths.counts}/batch={batch_id}")
        merged.where(~F.col("__closed")).drop("__closed") \
            .write.mode("overwrite").parquet(f"{paths.state}/open/batch={batch_id}")
        spark.createDataFrame([(new_max,)], "max_event_time TIMESTAMP") \
            .write.mode("overwrite").parquet(f"{paths.state}/carry/batch={batch_id}")
        for frame in (merged, marked, rows):
            frame.unpersist()

    return handle


def _write_counters(spark: SparkSession, paths: WindowJobPaths, batch_id: int, read, rejected, late: int,
                    on_time: int) -> None:
    if not paths.counters:
        return
    parsed = late + on_time
    rows = [("read", read if read is not None else parsed), ("parsed", parsed),
            ("rejected", rejected or 0), ("late", late), ("on_time", on_time)]
    spark.createDataFrame(rows, "counter STRING, rows BIGINT") \
        .write.mode("overwrite").parquet(f"{paths.counters}/batch={batch_id}")


def read_counters(spark: SparkSession, paths: WindowJobPaths) -> DataFrame:
    """Stage counters summed over all batches so far."""
    return spark.read.parquet(paths.counters).groupBy("counter").agg(F.sum("rows").alias("rows"))


def read_outputs(spark: SparkSession, paths: WindowJobPaths) -> tuple[DataFrame, DataFrame]:
    """(window counts, late rows) written so far."""
    counts = spark.read.parquet(paths.counts).drop("batch")
    late = spark.read.parquet(paths.late).drop("batch")
    return counts, late
