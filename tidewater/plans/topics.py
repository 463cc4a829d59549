"""Topic jobs: pass-through, start positions, pattern subscription and log progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import floor_to, plus_micros
from tidewater.operators.scan import Agg, running
from tidewater.session import fresh_path
from tidewater.sources.tables import stored_rows
from tidewater.sources.topics import BALANCE_TOPIC, distinct_records, from_position, records, subscribe, value_text
from tidewater.streaming.files import run_to_completion, stream_table, write_files

PLAIN_TOPIC = "plain-words"
START_AT = "2026-05-08 00:00:00"
ACCOUNT_TOPICS = "acct-.*"
HOUR_US = 3_600_000_000


def run_passthrough(records: DataFrame, base: str, topic: str = PLAIN_TOPIC) -> None:
    """Copy the values of a topic as text to ``base/table``, each record once.

    Progress lives in ``base/checkpoint``: a later run with the same ``base`` goes on with newer records.
    """
    texts = distinct_records(subscribe(records, topic=topic)).select("partition", "offset", "timestamp",
                                                                     value_text().alias("value_text"))
    run_to_completion(write_files(texts, f"{base}/table", f"{base}/checkpoint", name="topic_passthrough"))


def topic_passthrough(spark: SparkSession, folder: str) -> DataFrame:
    """The plain text topic streamed from the earliest offset, values decoded as UTF-8, in offset order."""
    base = fresh_path(spark, "topic_passthrough")
    run_passthrough(stream_table(spark, folder, "topic_records"), base)
    return spark.read.parquet(f"{base}/table").orderBy("partition", "offset")


def topic_start_position(spark: SparkSession, folder: str, start=START_AT) -> DataFrame:
    """Balance-topic records a consumer starting at ``start`` reads (default: a timestamp)."""
    recs = subscribe(records(spark, folder), topic=BALANCE_TOPIC)
    return from_position(recs, start).select("partition", "offset", "timestamp")


def topic_pattern_broker_time(spark: SparkSession, folder: str) -> DataFrame:
    """Records per matching topic and hourly window of broker timestamps."""
    recs = subscribe(records(spark, folder), pattern=ACCOUNT_TOPICS)
    start = floor_to(F.col("timestamp"), HOUR_US)
    return (recs.groupBy("topic", start.alias("window_start")).agg(F.count(F.lit(1)).alias("cnt"))
            .select("topic", "window_start", plus_micros(F.col("window_start"), HOUR_US).alias("window_end"), "cnt"))


def topic_partition_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: records, offset range, newest timestamp, out-of-order records."""
    recs = records(spark, folder)
    marked = running(recs, ["topic", "partition"], ["offset"], [Agg("__max_before", "max", F.col("timestamp"))],
                     inclusive=False, total_rows=stored_rows(spark, folder, "topic_records"))
    return marked.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"), F.max("timestamp").alias("max_timestamp"),
        F.count(F.when(F.col("timestamp") < F.col("__max_before"), 1)).alias("out_of_order"))


# Check SQL (DuckDB) for the topic jobs.
_RECS = 'recs AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_records)'
TOPIC_PASSTHROUGH_SQL = "WITH " + _RECS + """
SELECT partition, "offset", timestamp, decode(value) AS value_text FROM recs WHERE topic = 'plain-words'"""
TOPIC_START_POSITION_SQL = "WITH " + _RECS + """,
b AS (SELECT * FROM recs WHERE topic = 'acct-balance-json'),
s AS (SELECT partition, min("offset") AS f FROM b WHERE timestamp >= TIMESTAMPTZ '2026-05-08 00:00:00+00'
      GROUP BY partition)
SELECT b.partition, b."offset", b.timestamp FROM b JOIN s ON b.partition = s.partition AND b."offset" >= s.f"""
TOPIC_PATTERN_BROKER_TIME_SQL = "WITH " + _RECS + """,
w AS (SELECT topic, make_timestamp(epoch_us(timestamp) - epoch_us(timestamp) % 3600000000) AT TIME ZONE 'UTC' AS ws
      FROM recs WHERE regexp_full_match(topic, 'acct-.*'))
SELECT topic, ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, count(*) AS cnt FROM w GROUP BY topic, ws"""
TOPIC_PARTITION_PROGRESS_SQL = "WITH " + _RECS + """,
m AS (SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM recs)
SELECT topic, partition, count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       max(timestamp) AS max_timestamp, count(*) FILTER (WHERE timestamp < mb) AS out_of_order
FROM m GROUP BY topic, partition"""
