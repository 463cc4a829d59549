"""Declared message schemas, the quarantine table and its repair; all records here are made up for the tests."""

from __future__ import annotations

import datetime
import functools
import sqlite3

import pytest
from conftest import  ts

from tidewater.plans import ingest
from tidewater.sources.declared import read_sink
from tidewater.sources.topics import decode_messages

T0 = ts("2026-05-04 00:00:00")
TOPIC = "acct-balance-json"


def record(offset: int, value, topic: str = TOPIC) -> tuple:
    raw = value.encode() if isinstance(value, str) else value
    return (None, raw, topic, 0, offset, T0 + datetime.timedelta(minutes=offset), 0)


def test_totals_stay_right_over_bad_records_repeats_and_restarts(spark, tables, tmp_path):
    values = ['{"id":"a","balance":5,"channel":"app"}', '{"id":"a","balance":7}', '{"id":"a","balance":-2,"channel":null}',
              '{"id":"b","balance":1,"name":8}', '{"id":"a","balance":5,"channel":"App"}',
              # Rejected: a channel that is a number, an id that is one, a fraction, no balance, no object.
              '{"id":"a","balance":1,"channel":3}', '{"id":1,"balance":1}', '{"id":"a","balance":1.0}', '{"id":"a"}', None]
    records = [record(i, v) for i, v in enumerate(values)]
    folder = tables({"topic_records": [*records, records[0], record(50, values[0])]})
    connect = functools.partial(sqlite3.connect, f"{tmp_path}/totals.db", timeout=60)
    for _ in range(2):
        sink = ingest.keep_channel_totals(spark, folder, str(tmp_path), connect, "sqlite")
        assert set(map(tuple, read_sink(spark, sink, connect).collect())) == {
            ("a", "app", 2, 10), ("a", "none", 2, 5), ("b", "none", 1, 1), ("a", "App", 1, 5)}
        rejected = spark.read.parquet(f"{tmp_path}/rejects").collect()
        assert sorted((r["offset"], r["reason"]) for r in rejected) == [
            (5, "bad_channel"), (6, "bad_id"), (7, "bad_balance"), (8, "bad_balance"), (9, "null_value")]


def test_declared_types_are_never_converted(spark):
    rows = spark.createDataFrame([(record(0, v)[1], TOPIC, 0, i, T0) for i, v in enumerate((
        '{"a b":1.5,"ok":true}', '{"a b":2,"ok":null}', '{"a b":1e2}', '{"a b":"1.5"}', '{"a b":1,"ok":"true"}'))],
        "value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP")
    parsed = decode_messages(rows, "`a b` DOUBLE NOT NULL, ok BOOLEAN")
    assert [(r["offset"], *r["message"]) for r in parsed.rows.orderBy("offset").collect()] == [
        (0, 1.5, True), (1, 2.0, None), (2, 100.0, None)]
    assert {r["offset"]: r["reason"] for r in parsed.rejects.collect()} == {3: "bad_a b", 4: "bad_ok"}
    with pytest.raises(ValueError):
        decode_messages(rows, "a ARRAY<INT>")


def test_dated_balance_files_leave_rejected_records_beside_them(spark, tables, tmp_path):
    values = ['{"id":"1","name":"a","balance":5}', '{"id":"1","name":"a","balance":"5"}', None]
    folder = tables({"topic_records": [record(i, v) for i, v in enumerate(values)]})
    for _ in range(2):  # a restart adds nothing
        ingest.write_balance_partitions(spark, folder, f"{tmp_path}/table", f"{tmp_path}/checkpoint", rejects=f"{tmp_path}/rejects")
        assert [r["offset"] for r in spark.read.parquet(f"{tmp_path}/table").collect()] == [0]
        kept = spark.read.parquet(f"{tmp_path}/rejects").collect()
        assert sorted((r["offset"], r["value"] and bytes(r["value"]).decode(), r["reason"]) for r in kept) == [
            (1, values[1], "bad_balance"), (2, None, "null_value")]
