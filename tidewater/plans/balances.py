"""Balance jobs: JSON account balances from a broker topic.

Messages ``{"id", "name", "balance"}`` are decoded strictly (invalid records
go to a quarantine with a reason), then feed continuous-SQL style results:
running sums as retract changelogs, final totals for upsert sinks, an append
copy, print lines, re-send collapsing and topic write-back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.operators.changelog import materialize, retract_changelog
from tidewater.operators.scan import Agg, previous, running
from tidewater.session import fresh_path, staged
from tidewater.sinks.jdbc import append_sink, create_table, file_database, read_rows, upsert_sink
from tidewater.sources.tables import stored_rows
from tidewater.sources.topics import BALANCE_TOPIC, balances, decode_balances, records, subscribe, with_reason
from tidewater.streaming.fanout import FanoutPaths, run_balance_fanout
from tidewater.streaming.files import stream_table

RECORD_ORDER = ["timestamp", "partition", "offset"]
PRINT_LABEL = "users"
CLEAN_TOPIC = "acct-balance-clean"
BALANCE_TOPICS = "acct-balance-json.*"
#: Tasks that read the append copy back, each its share of the offsets.
READERS = 8


def _record_rows(spark: SparkSession, folder: str) -> int:
    return stored_rows(spark, folder, "topic_records")


def valid(spark: SparkSession, folder: str) -> DataFrame:
    return balances(spark, folder).rows


def json_balance_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Valid balance messages; the quarantine is ``balances(...).rejects``."""
    return valid(spark, folder).select("partition", "offset", "timestamp", "id", "name", "balance")


def json_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records per hour and decoding outcome (``ok`` or the first failing rule)."""
    recs = with_reason(subscribe(records(spark, folder), topic=BALANCE_TOPIC))
    return (recs.groupBy(F.date_trunc("hour", "timestamp").alias("hour"), "reason")
            .agg(F.count(F.lit(1)).alias("records")))


def json_global_sum_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Running sum of all balances as a retract changelog, in record order."""
    return retract_changelog(valid(spark, folder), [], RECORD_ORDER, F.col("balance"), "amt",
                             carry=["partition", "offset"], total_rows=_record_rows(spark, folder))


def json_name_sum_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Running balance sum per name as a retract changelog, in record order."""
    return retract_changelog(valid(spark, folder), ["name"], RECORD_ORDER, F.col("balance"), "accu_amount",
                             carry=["partition", "offset"], total_rows=_record_rows(spark, folder))


def balance_global_sum(spark: SparkSession, folder: str) -> DataFrame:
    """``SELECT SUM(balance) AS amt`` over every valid message."""
    return valid(spark, folder).agg(F.sum("balance").alias("amt"))


def kept_in_database(rows: DataFrame, table: str, keys: list[str], connect: Callable | None, dialect: str, *,
                     newer: list[str] | None = None, predicates: Iterable[str] = ("1 = 1",)) -> DataFrame:
    """Write rows to a keyed database table and return its contents; repeating a write changes nothing.

    Without ``newer``, a stored key stays as it is; with it, the newest row of a key stays.
    ``connect`` opens the caller's database; without it, a new SQLite file is used.  One task reads for each of ``predicates``.
    """
    connect = connect or file_database(rows.sparkSession, table)
    create_table(connect, table, rows.schema, keys, dialect)
    sink = append_sink(connect, table, keys, dialect) if newer is None else upsert_sink(connect, table, keys, dialect, newer)
    # The append sink reads the rows once more to find ranges of keys, so they are decoded before.
    sink(staged(rows, table) if newer is None else rows, 0)
    return read_rows(rows.sparkSession, connect, table, rows.schema, dialect, predicates)


def balance_jdbc_append(spark: SparkSession, folder: str, connect: Callable | None = None,
                        dialect: str = "sqlite") -> DataFrame:
    """An append copy of the topic in a database table: one row per valid record."""
    rows = valid(spark, folder).select("partition", "offset", "id", "name", "balance")
    offset = "`offset`" if dialect == "mysql" else '"offset"'
    return kept_in_database(rows, "balances", ["partition", "offset"], connect, dialect,
                            predicates=[f"{offset} % {READERS} = {i}" for i in range(READERS)])


def name_totals(spark: SparkSession, folder: str) -> DataFrame:
    return valid(spark, folder).groupBy("name").agg(F.sum("balance").alias("accu_amount"))


def balance_name_totals_upsert(spark: SparkSession, folder: str, connect: Callable | None = None,
                               dialect: str = "sqlite") -> DataFrame:
    """One row per name with the sum of its balances, kept in a database table by upsert."""
    connect = connect or file_database(spark, "name_totals")
    totals = name_totals(spark, folder)
    create_table(connect, "name_totals", totals.schema, ["name"], dialect)
    upsert_sink(connect, "name_totals", ["name"], dialect)(totals, 0)
    return read_rows(spark, connect, "name_totals", totals.schema, dialect)


def balance_multi_sink(spark: SparkSession, folder: str, connect: Callable | None = None,
                       dialect: str = "sqlite") -> DataFrame:
    """Run the one-read, five-output job (see ``tidewater.streaming.fanout``) and return its table of name totals."""
    connect = connect or file_database(spark, "balance_fanout")
    base = fresh_path(spark, "balance_fanout")
    copy = StructType.fromDDL("partition INT, offset BIGINT, id STRING, name STRING, balance BIGINT")
    totals = StructType.fromDDL("name STRING, accu_amount BIGINT")
    create_table(connect, "balances", copy, ["partition", "offset"], dialect)
    create_table(connect, "name_totals", totals, ["name"], dialect)
    run_balance_fanout(spark, stream_table(spark, folder, "topic_records"),
                       FanoutPaths(f"{base}/staging", f"{base}/lines", f"{base}/changes", f"{base}/rejects", f"{base}/checkpoints"),
                       connect=connect, dialect=dialect, append_table="balances", totals_table="name_totals")
    return read_rows(spark, connect, "name_totals", totals, dialect)


def materialize_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The per-name sum changelog folded back into its current rows."""
    return materialize(json_name_sum_changelog(spark, folder), ["name", "accu_amount"])


def balance_resend_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Records that are not producer re-sends, with how many re-sends directly follow each."""
    recs = subscribe(records(spark, folder), topic=BALANCE_TOPIC)
    keys = ["topic", "partition"]
    prior = running(recs, keys, ["offset"],
                    [previous("__prev", ["offset"], F.struct(F.col("key").alias("k"), F.col("value").alias("x")))],
                    inclusive=False, total_rows=_record_rows(spark, folder))
    resend = (F.col("__prev").isNotNull() & F.col("key").eqNullSafe(F.col("__prev.v.k"))
              & F.col("value").eqNullSafe(F.col("__prev.v.x")))
    flagged = prior.withColumn("__head", F.when(resend, F.lit(0)).otherwise(F.lit(1)).cast("bigint"))
    segmented = running(flagged, keys, ["offset"], [Agg("__seg", "sum", F.col("__head"))],
                        total_rows=_record_rows(spark, folder))
    head = F.min(F.struct("offset", "timestamp", "key", "value")).alias("h")
    grouped = segmented.groupBy(*keys, "__seg").agg(head, (F.count(F.lit(1)) - 1).alias("resends"))
    return grouped.select("partition", "h.offset", "h.timestamp", "h.key", "h.value", "resends")


def balance_totals_all_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Balance sum and message count per name over every topic matching the balance pattern."""
    decoded = decode_balances(subscribe(records(spark, folder), pattern=BALANCE_TOPICS)).rows
    return decoded.groupBy("name").agg(F.sum("balance").alias("accu_amount"), F.count(F.lit(1)).alias("messages"))


def account_latest_balance_upsert(spark: SparkSession, folder: str, connect: Callable | None = None,
                                  dialect: str = "sqlite") -> DataFrame:
    """Per account id, the balance of its last message in record order, kept in a database table by upsert."""
    rows = valid(spark, folder).select("id", "name", "balance", F.unix_micros("timestamp").alias("as_of"),
                                       "partition", "offset")
    kept = kept_in_database(rows, "latest_balances", ["id"], connect, dialect, newer=["as_of", "partition", "offset"])
    return kept.select("id", "name", "balance", F.timestamp_micros("as_of").alias("as_of"))


def register_view_project(spark: SparkSession, folder: str) -> DataFrame:
    """Register decoded balances as view ``balances`` and project ``name, id`` from it."""
    valid(spark, folder).select("id", "name", "balance", "partition", "offset") \
        .createOrReplaceTempView("balances")
    return spark.sql("SELECT partition, offset, name, id FROM balances")


def print_lines(df: DataFrame, label: str | None = PRINT_LABEL) -> DataFrame:
    """``label> id,name,balance`` per row; no prefix when ``label`` is None."""
    body = F.concat_ws(",", F.col("id"), F.col("name"), F.col("balance").cast("string"))
    line = F.concat(F.lit(f"{label}> "), body) if label is not None else body
    return df.select("partition", "offset", line.alias("line"))


def render_print_lines(spark: SparkSession, folder: str, printed: str | None = None) -> DataFrame:
    """Print each decoded balance as one line with the ``users`` label, and return the lines with their positions.

    The lines go to text files in the new folder ``printed``, by default one in the shared folder.
    """
    base = fresh_path(spark, "print_lines")
    print_lines(valid(spark, folder)).write.parquet(f"{base}/lines")
    lines = spark.read.parquet(f"{base}/lines")
    lines.select("line").write.option("lineSep", "\n").text(printed or f"{base}/printed")
    return lines


def topic_records_of(df: DataFrame, topic: str) -> DataFrame:
    """Outgoing topic records: key = id bytes, value = JSON bytes of (id, name, balance)."""
    value = F.to_json(F.struct("id", "name", "balance"))
    return df.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                     F.encode("id", "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"),
                     F.lit(topic).alias("topic"))


def topic_sink_json(spark: SparkSession, folder: str) -> DataFrame:
    """Valid balances as records for the clean topic, keyed by account id."""
    return topic_records_of(valid(spark, folder), CLEAN_TOPIC)


# Check SQL (DuckDB) for the balance jobs.
def _decoded_sql(topic_filter: str) -> str:
    return f"""recs AS (
  SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_records WHERE {topic_filter}
), texts AS (
  SELECT *, CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL ELSE try(decode(value)) END AS s FROM recs
), reasons AS (
  SELECT *, CASE
    WHEN value IS NULL OR octet_length(value) = 0 THEN 'null_value'
    WHEN s IS NULL OR NOT json_valid(s) OR json_type(s::JSON) <> 'OBJECT' THEN 'not_json'
    WHEN json_type(s::JSON, '$.id') IS DISTINCT FROM 'VARCHAR' THEN 'bad_id'
    WHEN json_type(s::JSON, '$.name') IS DISTINCT FROM 'VARCHAR' THEN 'bad_name'
    WHEN json_type(s::JSON, '$.balance') NOT IN ('BIGINT', 'UBIGINT')
      OR json_type(s::JSON, '$.balance') IS NULL
      OR try_cast(s::JSON ->> '$.balance' AS BIGINT) IS NULL THEN 'bad_balance'
    ELSE 'ok' END AS reason FROM texts
), valid AS (
  SELECT partition, "offset", timestamp, s::JSON ->> '$.id' AS id, s::JSON ->> '$.name' AS name,
         (s::JSON ->> '$.balance')::BIGINT AS balance FROM reasons WHERE reason = 'ok'
)"""


_ONE = _decoded_sql("topic = 'acct-balance-json'")
JSON_BALANCE_DECODE_SQL = "WITH " + _ONE + "\nSELECT * FROM valid"
JSON_REJECT_REPORT_SQL = "WITH " + _ONE + """
SELECT date_trunc('hour', timestamp) AS hour, reason, count(*) AS records FROM reasons GROUP BY 1, 2"""
JSON_GLOBAL_SUM_CHANGELOG_SQL = "WITH " + _ONE + """,
r AS (SELECT partition, "offset", balance,
        sum(balance) OVER (ORDER BY timestamp, partition, "offset")::BIGINT AS s,
        row_number() OVER (ORDER BY timestamp, partition, "offset") AS n FROM valid)
SELECT partition, "offset", true AS is_add, s AS amt FROM r
UNION ALL SELECT partition, "offset", false, s - balance FROM r WHERE n > 1"""
JSON_NAME_SUM_CHANGELOG_SQL = "WITH " + _ONE + """,
r AS (SELECT partition, "offset", name, balance,
        sum(balance) OVER (PARTITION BY name ORDER BY timestamp, partition, "offset")::BIGINT AS s,
        row_number() OVER (PARTITION BY name ORDER BY timestamp, partition, "offset") AS n FROM valid)
SELECT partition, "offset", true AS is_add, name, s AS accu_amount FROM r
UNION ALL SELECT partition, "offset", false, name, s - balance FROM r WHERE n > 1"""
BALANCE_GLOBAL_SUM_SQL = "WITH " + _ONE + "\nSELECT sum(balance)::BIGINT AS amt FROM valid"
BALANCE_JDBC_APPEND_SQL = "WITH " + _ONE + '\nSELECT partition, "offset", id, name, balance FROM valid'
BALANCE_NAME_TOTALS_UPSERT_SQL = "WITH " + _ONE + \
    "\nSELECT name, sum(balance)::BIGINT AS accu_amount FROM valid GROUP BY name"
BALANCE_MULTI_SINK_SQL = BALANCE_NAME_TOTALS_UPSERT_SQL
MATERIALIZE_CHANGELOG_SQL = BALANCE_NAME_TOTALS_UPSERT_SQL
BALANCE_RESEND_DEDUP_SQL = """WITH recs AS (
  SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_records WHERE topic = 'acct-balance-json'
), p AS (
  SELECT *, lag(key) OVER w AS pk, lag(value) OVER w AS pv, lag("offset") OVER w AS po
  FROM recs WINDOW w AS (PARTITION BY partition ORDER BY "offset")
), f AS (
  SELECT *, (po IS NOT NULL AND key IS NOT DISTINCT FROM pk AND value IS NOT DISTINCT FROM pv) AS resend FROM p
), g AS (
  SELECT *, sum(CASE WHEN resend THEN 0 ELSE 1 END) OVER (PARTITION BY partition ORDER BY "offset") AS seg FROM f
)
SELECT partition, min("offset") AS "offset", arg_min(timestamp, "offset") AS timestamp,
       arg_min(key, "offset") AS key, arg_min(value, "offset") AS value, count(*) - 1 AS resends
FROM g GROUP BY partition, seg"""
BALANCE_TOTALS_ALL_TOPICS_SQL = "WITH " + _decoded_sql("regexp_full_match(topic, 'acct-balance-json.*')") + """
SELECT name, sum(balance)::BIGINT AS accu_amount, count(*) AS messages FROM valid GROUP BY name"""
ACCOUNT_LATEST_BALANCE_UPSERT_SQL = "WITH " + _ONE + """
SELECT id, arg_max(name, (timestamp, partition, "offset")) AS name,
       arg_max(balance, (timestamp, partition, "offset")) AS balance, max(timestamp) AS as_of
FROM valid GROUP BY id"""
REGISTER_VIEW_PROJECT_SQL = "WITH " + _ONE + '\nSELECT partition, "offset", name, id FROM valid'
RENDER_PRINT_LINES_SQL = "WITH " + _ONE + """
SELECT partition, "offset", 'users> ' || id || ',' || name || ',' || balance::VARCHAR AS line FROM valid"""
TOPIC_SINK_JSON_SQL = "WITH " + _ONE + """
SELECT partition AS source_partition, "offset" AS source_offset, encode(id) AS key,
       encode(json_object('id', id, 'name', name, 'balance', balance)::VARCHAR) AS value,
       'acct-balance-clean' AS topic FROM valid"""
