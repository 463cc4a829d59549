"""Streams read whole tables and lose no record; messages and statements follow their rules to the letter."""

from __future__ import annotations

import datetime
import re
import tempfile

from pyspark.sql import functions as F

from tidewater.functions.text import tokens_lower
from tidewater.plans.ingest import declared_table_roundtrip, line_stream_ingest, write_balance_partitions
from tidewater.plans.streams import visit_window_count_microbatch
from tidewater.sinks.jdbc import upsert_sql
from tidewater.sources.tables import schema_of
from tidewater.sources.topics import with_reason

MESSAGE = b'{"id": "7", "name": "made up", "balance": 5}'


def record(offset: int, day: int, value: bytes = MESSAGE) -> tuple:
    when = datetime.datetime(2026, 5, day, tzinfo=datetime.timezone.utc)
    return (b"7", value, "acct-balance-json", 0, offset, when, 0)


def test_streams_read_tables_of_part_files(spark, small):
    folder = tempfile.mkdtemp(prefix="parts-")
    tables = ("visit_lines", "action_lines", "rule_lines", "word_lines", "topic_records")
    for name in tables:
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (line_stream_ingest, declared_table_roundtrip):
        whole, parts = job(spark, small), job(spark, folder)
        assert whole.count() > 0
        assert whole.exceptAll(parts).count() == 0 == parts.exceptAll(whole).count()


def test_windows_of_part_files_that_span_the_whole_capture(spark, tables):
    start = datetime.datetime(2026, 5, 4, tzinfo=datetime.timezone.utc)
    times = [start + datetime.timedelta(seconds=7 * i) for i in range(300)]
    folder = tables({"visit_lines": [(i, t, f"name{i % 3},{t:%Y-%m-%d %H:%M:%S}.000") for i, t in enumerate(times)]})
    mixed = tempfile.mkdtemp(prefix="parts-")
    spark.read.parquet(f"{folder}/visit_lines.parquet").repartition(5).write.parquet(f"{mixed}/visit_lines.parquet")
    whole, parts = (visit_window_count_microbatch(spark, x) for x in (folder, mixed))
    assert whole.count() > 200
    assert whole.exceptAll(parts).count() == 0 == parts.exceptAll(whole).count()


def test_old_records_and_late_repeats_count_once(spark):
    folder, out = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="late-out-")
    batches = [[record(i, 20) for i in range(5)], [record(i, 21) for i in range(5, 10)],
               [record(i, 3) for i in range(10, 15)] + [record(0, 20)]]
    for number, rows in enumerate(batches):
        # Each batch arrives after the stream has stopped, and the stream resumes.
        spark.createDataFrame(rows, schema_of("topic_records")).coalesce(1).write.parquet(
            f"{folder}/topic_records-{number}.parquet")
        write_balance_partitions(spark, folder, f"{out}/table", f"{out}/checkpoint")
    offsets = [r.offset for r in spark.read.parquet(f"{out}/table").collect()]
    assert sorted(offsets) == list(range(15))


def test_a_message_is_one_object_of_valid_text(spark):
    bad = [MESSAGE + MESSAGE, MESSAGE[:-1] + b" x }", MESSAGE + b" x }", MESSAGE + b"," + MESSAGE,
           MESSAGE.replace(b"made", b"m\xff")]
    rows = spark.createDataFrame([(MESSAGE,), (b" " + MESSAGE + b"\n",), *((x,) for x in bad)], "value binary")
    reasons = [r.reason for r in with_reason(rows.coalesce(1)).collect()]
    assert reasons[:2] == ["ok", "ok"] and set(reasons[2:]) == {"not_json"}


def test_letters_are_lowered_one_by_one(spark):
    words = spark.range(1).select(tokens_lower(F.lit("ΟΔΟΣ Dog")).alias("w")).first().w
    assert words == ["οδοσ", "dog"]


def test_mysql_changes_the_compared_columns_last():
    sql = upsert_sql("t", ["id", "name", "balance", "as_of", "offset"], ["id"], "mysql", ["as_of", "offset"])
    assert re.findall(r"`(\w+)` = IF", sql) == ["name", "balance", "offset", "as_of"]
