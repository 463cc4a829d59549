"""The one-read, five-output balance job against a local SQLite file, with a restart."""

from __future__ import annotations

import functools
import glob
import os
import sqlite3
import tempfile

from pyspark.sql import functions as F

from tidewater.plans import balances
from tidewater.sources.tables import schema_of
from tidewater.sources.topics import BALANCE_TOPIC, decode_balances, records as all_records, subscribe
from tidewater.streaming import fanout
from tidewater.streaming.fanout import FanoutPaths, run_balance_fanout, sum_changes_sink


def _tables(db: str) -> None:
    conn = sqlite3.connect(db)
    conn.execute('CREATE TABLE copy ("partition" INTEGER, "offset" INTEGER, id TEXT, name TEXT, balance INTEGER, '
                 'PRIMARY KEY ("partition", "offset"))')
    conn.execute('CREATE TABLE totals (name TEXT PRIMARY KEY, accu_amount INTEGER)')
    conn.commit()
    conn.close()


def _lines(folder: str) -> list[str]:
    out = []
    for f in glob.glob(os.path.join(folder, "part-*")):
        with open(f, encoding="utf-8") as handle:
            out.extend(handle.read().splitlines())
    return out


def test_fanout_outputs_agree_and_survive_restart(spark, small):
    base = tempfile.mkdtemp(prefix="fanout-")
    db = os.path.join(base, "sink.db")
    _tables(db)
    paths = FanoutPaths(f"{base}/staging", f"{base}/print", f"{base}/changes", f"{base}/rejects", f"{base}/ckpt")
    connect = functools.partial(sqlite3.connect, db, timeout=60)
    records = spark.readStream.schema(schema_of("topic_records")) \
        .option("pathGlobFilter", "topic_records*.parquet").parquet(small)
    for _ in range(2):  # the second run restarts from the checkpoints and must add nothing
        run_balance_fanout(spark, records, paths, connect=connect, dialect="sqlite",
                           append_table="copy", totals_table="totals")

    expected_copy = {tuple(r) for r in balances.balance_jdbc_append(spark, small).collect()}
    expected_totals = {tuple(r) for r in balances.balance_name_totals_upsert(spark, small).collect()}
    conn = sqlite3.connect(db)
    copy_rows = conn.execute('SELECT "partition", "offset", id, name, balance FROM copy').fetchall()
    totals = set(conn.execute("SELECT name, accu_amount FROM totals").fetchall())
    conn.close()
    assert len(copy_rows) == len(expected_copy)
    assert set(copy_rows) == expected_copy
    assert totals == expected_totals

    printed = _lines(paths.print_lines)
    assert len(printed) == len(expected_copy)
    assert all(line.startswith("users> ") for line in printed)
    changes = _lines(paths.changelog_lines)
    names = {n for n, _ in expected_totals}
    assert len(changes) == 2 * len(expected_copy) - len(names)

    rejects = spark.read.parquet(paths.rejects)
    expected_rejects = decode_balances(subscribe(all_records(spark, small), topic=BALANCE_TOPIC)).rejects
    assert rejects.count() == expected_rejects.count() > 0
    assert rejects.exceptAll(expected_rejects.select(rejects.columns)).count() == 0


def test_changelog_of_one_name_goes_on_over_batches_and_uses_several_tasks(spark):
    folder = f"{tempfile.mkdtemp(prefix='sums-')}/sums"
    rows = spark.range(4000).selectExpr("0 as partition", "id as offset", "timestamp_seconds(id) as timestamp",
                                        "if(id % 10 = 0, 'other', 'most') as name", "1L as balance")
    write = sum_changes_sink(folder)
    spark.conf.set("spark.tidewater.scan.blockRows", "500")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write(rows.where("offset < 2000"), 0)
        for _ in range(2):  # the repeated batch must change nothing
            write(rows.where("offset >= 2000"), 1)
    finally:
        spark.conf.unset("spark.tidewater.scan.blockRows")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    changes = spark.read.parquet(*[f"{folder}/{batch}/changes" for batch in (0, 1)])
    expected, sums = set(), {}
    for i in range(4000):
        name = "most" if i % 10 else "other"
        if name in sums:
            expected.add((0, i, False, name, sums[name]))
        sums[name] = sums.get(name, 0) + 1
        expected.add((0, i, True, name, sums[name]))
    got = [tuple(r) for r in changes.select("partition", "offset", "is_add", "name", "accu_amount").collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert {tuple(r) for r in spark.read.parquet(f"{folder}/1/totals").collect()} == set(sums.items())
    files = {os.path.basename(r[0]) for r in changes.where("name = 'most'").select(F.input_file_name()).collect()}
    assert len(files) > 2  # more than one in a batch
    assert sorted(os.listdir(folder)) == ["0", "1"]


def test_changelog_takes_the_number_of_records_from_the_totals(spark, tmp_path, monkeypatch):
    schema = "partition int, offset long, timestamp timestamp, name string, balance long"
    rows = spark.range(5).selectExpr("0 as partition", "id as offset", "timestamp_seconds(id) as timestamp",
                                     "nullif(string(id % 2), '1') as name", "id as balance")
    given, scan = [], fanout.retract_changelog
    monkeypatch.setattr(fanout, "retract_changelog",
                        lambda *args, **options: given.append(options.get("total_rows")) or scan(*args, **options))
    write = sum_changes_sink(f"{tmp_path}/sums")
    for batch_id, batch in enumerate([rows, rows.where("offset = 0"), spark.createDataFrame([], schema)]):
        write(batch, batch_id)
    assert given == [5, 1 + 2, 2]  # later batches begin with the totals of both names
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/sums/2/totals").collect()} == {("0", 6), (None, 4)}
    assert spark.read.parquet(f"{tmp_path}/sums/2/changes").count() == 0
