"""Ingestion jobs: streams of captured files into tables, exactly once across restarts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import fresh_path
from tidewater.sinks.jdbc import file_database
from tidewater.sources.declared import Declared, insert_into, read_sink, register_source, write_rejects
from tidewater.sources.topics import BALANCE_TOPIC, decode_balances, distinct_records, subscribe
from tidewater.streaming.files import run_to_completion, stream_table, write_files

LINE_TABLES = ("visit_lines", "action_lines", "rule_lines", "word_lines")


def ingest_lines(spark: SparkSession, folder: str, target: str, checkpoint: str,
                 tables: tuple[str, ...] = LINE_TABLES, max_files_per_trigger: int | None = None) -> None:
    """Stream every line table into one Parquet table tagged with its source; resumable."""
    streams = [stream_table(spark, folder, t, max_files_per_trigger)
               .select(F.lit(t).alias("source"), "seq", "arrived_at", "line") for t in tables]
    merged = streams[0]
    for s in streams[1:]:
        merged = merged.unionByName(s)
    run_to_completion(write_files(merged, target, checkpoint, name="line_ingest"))


def line_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the four line captures as streams into a fresh table and read it back."""
    base = fresh_path(spark, "line_stream_ingest")
    ingest_lines(spark, folder, f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table").select("source", "seq", "arrived_at", "line")


def write_balance_partitions(spark: SparkSession, folder: str, target: str, checkpoint: str,
                             max_files_per_trigger: int | None = None, rejects: str | None = None) -> None:
    """Decoded balance messages into a folder partitioned by UTC date; resumable, exactly once.

    With ``rejects``, the records that don't decode go to a table in that folder in the
    same way, with their bytes and the reason.  Its progress is kept in ``<checkpoint>-rejects``.
    """
    recs = stream_table(spark, folder, "topic_records", max_files_per_trigger)
    recs = distinct_records(recs)
    decoded = decode_balances(subscribe(recs, topic=BALANCE_TOPIC))
    dated = decoded.rows.select(F.to_date("timestamp").alias("event_date"), "partition", "offset", "timestamp",
                           "id", "name", "balance")
    run_to_completion(write_files(dated, target, checkpoint, partition_by=["event_date"], name="balance_files"))
    if rejects is not None:
        run_to_completion(write_files(decoded.rejects, rejects, f"{checkpoint}-rejects", name="balance_rejects"))


def partitioned_file_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write decoded balances to a date-partitioned folder as a stream and read the folder back."""
    base = fresh_path(spark, "partitioned_file_sink")
    write_balance_partitions(spark, folder, f"{base}/table", f"{base}/checkpoint", rejects=f"{base}/rejects")
    return spark.read.parquet(f"{base}/table").select(
        "event_date", "partition", "offset", "timestamp", "id", "name", "balance")


# Check SQL (DuckDB) for the ingestion jobs.
LINE_STREAM_INGEST_SQL = """SELECT 'visit_lines' AS source, seq, arrived_at, line FROM visit_lines
UNION ALL SELECT 'action_lines', seq, arrived_at, line FROM action_lines
UNION ALL SELECT 'rule_lines', seq, arrived_at, line FROM rule_lines
UNION ALL SELECT 'word_lines', seq, arrived_at, line FROM word_lines"""


def _partitioned_sql() -> str:
    from tidewater.plans.balances import _decoded_sql

    return "WITH " + _decoded_sql("topic = 'acct-balance-json'") + """
SELECT (timestamp AT TIME ZONE 'UTC')::DATE AS event_date, partition, "offset", timestamp, id, name, balance
FROM valid"""


PARTITIONED_FILE_SINK_SQL = _partitioned_sql()


def _topic_capture(folder: str) -> dict[str, str]:
    """Options of a declared source that replays the captured balance topic from its start."""
    return {"subscribe": BALANCE_TOPIC, "startingOffsets": "earliest",
            "capture_path": f"{folder.rstrip('/')}/topic_records*.parquet"}


def declared_table_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Declare a broker source and a file sink by name, run INSERT INTO ... SELECT, read the sink.

    Records that don't fit the declared schema go to a quarantine table beside the sink.
    """
    base = fresh_path(spark, "declared_table_roundtrip")
    schema = "id STRING NOT NULL, name STRING NOT NULL, balance BIGINT NOT NULL"
    source = Declared("user_source", schema, "kafka", "json", _topic_capture(folder))
    sink = Declared("user_sink", schema, "files", "parquet", {"path": f"{base}/user_sink"})
    register_source(spark, source)
    insert_into(spark, sink, "SELECT id, name, balance FROM user_source", f"{base}/checkpoint")
    write_rejects(spark, source, f"{base}/rejects", f"{base}/rejects_checkpoint")
    return read_sink(spark, sink)


def _declared_sql() -> str:
    from tidewater.plans.balances import _decoded_sql

    return "WITH " + _decoded_sql("topic = 'acct-balance-json'") + "\nSELECT id, name, balance FROM valid"


DECLARED_TABLE_ROUNDTRIP_SQL = _declared_sql()


def keep_channel_totals(spark: SparkSession, folder: str, base: str, connect: Callable, dialect: str) -> Declared:
    """Keep balance totals per account and channel in the database table ``channel_totals``; returns its declaration.

    Progress and running totals live under ``base``: a later run with the same
    ``base`` adds the records captured since.  Records that don't fit the declared
    schema go to the quarantine table ``base/rejects``.
    """
    source = Declared("channel_source", "id STRING NOT NULL, balance BIGINT NOT NULL, channel STRING", "kafka", "json",
                      _topic_capture(folder))
    sink = Declared("channel_totals", "id STRING, channel STRING, messages BIGINT, accu_amount BIGINT", "database",
                    options={"keys": "id,channel", "dialect": dialect})
    register_source(spark, source)
    insert_into(spark, sink, """
        SELECT id, coalesce(channel, 'none') AS channel, count(*) AS messages, sum(balance) AS accu_amount
        FROM channel_source GROUP BY id, coalesce(channel, 'none')""", f"{base}/checkpoint", connect=connect)
    write_rejects(spark, source, f"{base}/rejects", f"{base}/rejects_checkpoint")
    return sink


def declared_totals_to_database(spark: SparkSession, folder: str, connect: Callable | None = None,
                                dialect: str = "sqlite") -> DataFrame:
    """Balance totals per account and channel, kept in a keyed database table by one INSERT query.

    ``connect`` opens the caller's database; without it, a new SQLite file is used.
    """
    connect = connect or file_database(spark, "channel_totals")
    sink = keep_channel_totals(spark, folder, fresh_path(spark, "channel_totals_job"), connect, dialect)
    return read_sink(spark, sink, connect)


# Check SQL (DuckDB): a record counts if its id, balance and channel fit the declared schema.
DECLARED_TOTALS_TO_DATABASE_SQL = """WITH recs AS (
  SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_records WHERE topic = 'acct-balance-json'
), texts AS (
  SELECT try(decode(value)) AS s FROM recs WHERE octet_length(value) > 0
), objects AS (
  SELECT s::JSON AS j FROM texts WHERE s IS NOT NULL AND json_valid(s) AND json_type(s::JSON) = 'OBJECT'
), fitting AS (
  SELECT j ->> '$.id' AS id, try_cast(j ->> '$.balance' AS BIGINT) AS balance, j ->> '$.channel' AS channel FROM objects
  WHERE json_type(j, '$.id') = 'VARCHAR' AND json_type(j, '$.balance') IN ('BIGINT', 'UBIGINT')
    AND coalesce(json_type(j, '$.channel') IN ('VARCHAR', 'NULL'), true)
)
SELECT id, coalesce(channel, 'none') AS channel, count(*) AS messages, sum(balance)::BIGINT AS accu_amount
FROM fitting WHERE balance IS NOT NULL GROUP BY ALL"""
