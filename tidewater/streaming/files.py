"""File-backed streams: captured tables replayed as streams, and exactly-once file sinks.

A captured table is a folder of Parquet files; ``stream_table`` reads the
files of one table as a stream with the declared schema.  Progress is kept
in the query's checkpoint, so a stopped query resumes where it left off,
and Spark's file sink commits each micro-batch through its metadata log, so
readers never see files of unfinished batches and a replayed batch is not
written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewater.session import prepare_session
from tidewater.sources.tables import schema_of


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream captured table ``name`` from ``folder`` with its declared schema.

    The table may be one file, several files or folders of part files whose names start with ``name``.
    """
    prepare_session(spark)
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def stream_by_arrival(spark: SparkSession, folder: str, name: str, base: str, batches: int,
                      clock: str = "arrived_at") -> DataFrame:
    """Stream captured table ``name`` in the order of its capture clock, in ``batches`` micro-batches.

    Each part file of a table may span the whole capture, and a watermark would
    then pass the rows of all later files.  The rows are therefore first written
    to ``base``, one file for each range of the clock, in one job.  A file stream
    takes the oldest file first, so the files get their ages by their ranges; this
    needs a file system that keeps modification times.  A restarted job reads the
    files that it wrote before.
    """
    prepare_session(spark)
    path = f"{base}/{name}.parquet"
    hadoop = spark._jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(hadoop.Path(f"{path}/_SUCCESS")):
        rows = spark.read.schema(schema_of(name)).parquet(f"{folder.rstrip('/')}/{name}*.parquet")
        rows.repartitionByRange(batches, clock).write.mode("overwrite").parquet(path)
        # Part files are numbered by their ranges.
        written = sorted((f.getPath().getName(), f) for f in files.listStatus(target) if f.getPath().getName().startswith("part-"))
        newest = max((f.getModificationTime() for _, f in written), default=0)
        for age, (_, file) in enumerate(reversed(written)):
            files.setTimes(file.getPath(), newest - 1000 * age, -1)
    return stream_table(spark, base, name, max_files_per_trigger=1)


def run_to_completion(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its input; raise its error if it failed.

    Without ``timeout_s`` it may take as long as it needs.
    """
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def write_files(df: DataFrame, path: str, checkpoint: str, *, fmt: str = "parquet",
                partition_by: list[str] = (), mode: str = "append", name: str | None = None,
                available_now: bool = True) -> StreamingQuery:
    """Start a file-sink query (exactly once through the sink's commit log)."""
    writer = (df.writeStream.format(fmt).outputMode(mode).option("path", path)
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
