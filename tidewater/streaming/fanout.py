"""One read of the balance topic feeding five outputs, each restartable on its own.

Stage 1 reads the topic once, decodes and de-duplicates the records and
commits them, rejected ones included, to a staging folder through the exactly-once file sink.  Each
output then reads the staging folder as a stream with its own checkpoint:

* an append copy in a database table (insert once per record position),
* a name-totals table kept by upsert (absolute totals, idempotent),
* printed record lines (text files, or the console),
* the printed retract changelog of the per-name sums (computed batch by batch, then printed),
* a quarantine table of the rejected records, byte for byte and with the reason.

Because every output consumes the same committed staging files, all of them
see the same set of records, and a restart of any query neither loses nor
repeats records in its output.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.operators.changelog import retract_changelog
from tidewater.session import staged
from tidewater.sinks.console import print_stream, render
from tidewater.sinks.jdbc import append_sink, upsert_sink
from tidewater.sources.topics import BALANCE_MESSAGE, BALANCE_TOPIC, distinct_records, judge_messages, subscribe
from tidewater.streaming.files import run_to_completion, write_files

STAGED_SCHEMA = (f"topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, message STRUCT<{BALANCE_MESSAGE}>, "
                 "value BINARY, reason STRING")
CHANGES = "partition INT, offset BIGINT, is_add BOOLEAN, name STRING, accu_amount BIGINT"
TOTALS = "name STRING, total BIGINT"
#: The partition number of totals from earlier batches; those of records start at 0.
BEFORE_ALL = -1


def sum_changes_sink(folder: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing the retract changelog of a continuous ``SUM(balance) GROUP BY name``.

    Batch N gets the folder ``folder/N`` with its ``changes`` and the ``totals`` per name after
    it, from which the next batch goes on.  The folder appears whole, by one rename, and a
    replayed batch that has its folder is left as it is.  The sums are a parallel scan, so
    a name that most records share doesn't keep one task busy.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hadoop = spark._jvm.org.apache.hadoop.fs
        done = hadoop.Path(f"{folder}/{batch_id}")
        files = done.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(done):
            return
        rows = batch.select("partition", "offset", "timestamp", "name", "balance")
        if batch_id > 0:
            # A name's total so far counts as a record before all others.
            before = spark.read.schema(TOTALS).parquet(f"{folder}/{batch_id - 1}/totals")
            rows = rows.unionByName(before.select(
                F.lit(BEFORE_ALL).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
                F.lit("0001-01-01").cast("timestamp").alias("timestamp"), "name", F.col("total").alias("balance")))
        unfinished = f"{folder}/_{batch_id}-{uuid.uuid4().hex}"
        # The sums also count the records, which the scan would otherwise read the batch for.
        totals = staged(rows.groupBy("name").agg(F.sum("balance").alias("total"), F.count("*").alias("records")), "name-totals")
        totals.select("name", "total").write.parquet(f"{unfinished}/totals")
        total_rows = totals.agg(F.sum("records")).first()[0] or 0
        retract_changelog(rows, ["name"], ["timestamp", "partition", "offset"], F.col("balance"), "accu_amount",
                          carry=["partition", "offset"], total_rows=total_rows) \
            .where(F.col("partition") != BEFORE_ALL).write.parquet(f"{unfinished}/changes")
        if not files.rename(hadoop.Path(unfinished), done):
            raise OSError(f"can't rename {unfinished} to {done}")

    return write


@dataclass
class FanoutPaths:
    staging: str
    print_lines: str
    changelog_lines: str
    rejects: str
    checkpoints: str


def run_balance_fanout(spark: SparkSession, records: DataFrame, paths: FanoutPaths, *, connect: Callable,
                       dialect: str, append_table: str, totals_table: str,
                       topic: str = BALANCE_TOPIC, available_now: bool = True) -> None:
    """Run the staged read and its five outputs (to completion when ``available_now``)."""
    decoded = judge_messages(distinct_records(subscribe(records, topic=topic)))
    staging = write_files(decoded, paths.staging, f"{paths.checkpoints}/staging", name="balance_staging",
                          available_now=available_now)
    if available_now:
        run_to_completion(staging)

    committed = spark.readStream.schema(StructType.fromDDL(STAGED_SCHEMA)).parquet(paths.staging)
    accepted = F.col("reason") == F.lit("ok")
    messages = committed.where(accepted).select("topic", "partition", "offset", "timestamp", "message.*")
    queries = []

    copy = messages.select("partition", "offset", "id", "name", "balance")
    queries.append(copy.writeStream.foreachBatch(append_sink(connect, append_table, ["partition", "offset"], dialect))
                   .option("checkpointLocation", f"{paths.checkpoints}/append"))

    totals = messages.groupBy("name").agg(F.sum("balance").alias("accu_amount"))
    queries.append(totals.writeStream.outputMode("update")
                   .foreachBatch(upsert_sink(connect, totals_table, ["name"], dialect))
                   .option("checkpointLocation", f"{paths.checkpoints}/totals"))

    queries.append(print_stream(messages, render(["id", "name", "balance"], label="users"),
                                path=paths.print_lines, checkpoint=f"{paths.checkpoints}/print"))

    sums = f"{paths.checkpoints}/sums"
    queries.append(messages.writeStream.foreachBatch(sum_changes_sink(sums))
                   .option("checkpointLocation", f"{paths.checkpoints}/changes"))
    changes = spark.readStream.schema(StructType.fromDDL(CHANGES)).parquet(f"{sums}/[0-9]*/changes")
    line = render([F.when(F.col("is_add"), F.lit("true")).otherwise(F.lit("false")), "name", "accu_amount"])
    queries.append(print_stream(changes, line, path=paths.changelog_lines,
                                checkpoint=f"{paths.checkpoints}/changelog"))

    rejects = committed.where(~accepted).select("topic", "partition", "offset", "timestamp", "value", "reason")
    queries.append(rejects.writeStream.format("parquet").option("path", paths.rejects)
                   .option("checkpointLocation", f"{paths.checkpoints}/rejects"))

    for writer in queries:
        handle = writer.trigger(availableNow=True).start() if available_now else writer.start()
        if available_now:
            run_to_completion(handle)
