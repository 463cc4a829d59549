"""Database sinks: idempotent appends and upserts, including newest-wins upserts."""

from __future__ import annotations

import functools
import os
import sqlite3
import tempfile

from tidewater.sinks.jdbc import append_sink, upsert_sink


def _db(ddl: str) -> tuple[str, functools.partial]:
    path = os.path.join(tempfile.mkdtemp(prefix="db-"), "t.db")
    conn = sqlite3.connect(path)
    conn.execute(ddl)
    conn.commit()
    conn.close()
    return path, functools.partial(sqlite3.connect, path, timeout=60)


def test_append_is_idempotent_by_key(spark):
    path, connect = _db('CREATE TABLE t (p INTEGER, o INTEGER, v TEXT, PRIMARY KEY (p, o))')
    batch = spark.createDataFrame([(0, 1, "a"), (0, 2, "b"), (1, 1, "c")], "p INT, o BIGINT, v STRING")
    sink = append_sink(connect, "t", ["p", "o"], "sqlite")
    sink(batch, 0)
    sink(batch, 0)  # a replayed batch
    conn = sqlite3.connect(path)
    assert sorted(conn.execute("SELECT p, o, v FROM t").fetchall()) == [(0, 1, "a"), (0, 2, "b"), (1, 1, "c")]


def test_newest_wins_upsert_ignores_late_older_rows(spark):
    path, connect = _db("CREATE TABLE latest (id TEXT PRIMARY KEY, balance INTEGER, as_of INTEGER, o INTEGER)")
    sink = upsert_sink(connect, "latest", ["id"], "sqlite", newer=["as_of", "o"])
    schema = "id STRING, balance BIGINT, as_of BIGINT, o BIGINT"
    sink(spark.createDataFrame([("1", 5, 10, 0), ("1", 7, 20, 1), ("2", 1, 5, 2)], schema), 0)
    sink(spark.createDataFrame([("1", 9, 15, 3), ("2", 3, 6, 4)], schema), 1)  # id 1 is late and older
    sink(spark.createDataFrame([("1", 9, 15, 3), ("2", 3, 6, 4)], schema), 1)  # replay
    conn = sqlite3.connect(path)
    assert sorted(conn.execute("SELECT id, balance FROM latest").fetchall()) == [("1", 7), ("2", 3)]


def test_no_row_is_computed_while_the_table_is_locked(spark, tmp_path):
    connect = functools.partial(sqlite3.connect, f"{tmp_path}/t.db", timeout=60)
    with connect() as conn:
        conn.execute("CREATE TABLE t (k INTEGER PRIMARY KEY, free BOOLEAN)")

    def check_lock(batches):
        # Each small batch asks for the write lock, which nobody may hold while rows are still computed.
        for batch in batches:
            with sqlite3.connect(f"{tmp_path}/t.db", timeout=0) as conn:
                conn.execute("BEGIN IMMEDIATE")
            yield batch

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    try:
        rows = spark.range(0, 5000, 1, 1).selectExpr("(id * 7919) % 5000 as k", "true as free") \
            .mapInArrow(check_lock, "k long, free boolean")
        append_sink(connect, "t", ["k"], "sqlite")(rows, 0)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert connect().execute("SELECT count(*), sum(k) FROM t").fetchone() == (5000, 12497500)
