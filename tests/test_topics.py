"""Topic jobs and views over decoded records on small made-up records."""

from __future__ import annotations

import datetime

from conftest import ts

from tidewater.plans import balances, meters, streams, topics
from tidewater.sources.tables import schema_of

T0 = ts("2026-05-08 00:00:00")


def record(offset: int, value: str | None, topic: str = "plain-words", minutes: int = 0, partition: int = 0) -> tuple:
    return (None, value and value.encode(), topic, partition, offset, T0 + datetime.timedelta(minutes=minutes), 0)


def test_passthrough_goes_on_after_a_stop(spark, tmp_path):
    def arrive(rows: list[tuple]) -> list[tuple]:
        spark.createDataFrame(rows, schema_of("topic_records")).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(schema_of("topic_records")).parquet(f"{tmp_path}/in")
        topics.run_passthrough(stream, str(tmp_path))
        return sorted((r["partition"], r["offset"], r["value_text"]) for r in spark.read.parquet(f"{tmp_path}/table").collect())

    first = [record(3, " A é\r"), record(5, None), record(3, " A é\r"), record(1, "x", "other")]
    assert arrive(first) == [(0, 3, " A é\r"), (0, 5, None)]
    assert arrive([record(3, " A é\r"), record(9, "new", minutes=-60)]) == [(0, 3, " A é\r"), (0, 5, None), (0, 9, "new")]


def test_passthrough_start_positions_and_pattern(spark, tables):
    topic = "acct-balance-json"
    rows = [record(0, "a", topic, -5), record(2, "b", topic, 1), record(4, "c", topic, -3), record(0, "d", topic, -9, 1),
            record(7, "w"), record(1, "v"), record(0, "e", "acct-x", 59), record(0, "e", "my-acct-x")]
    folder = tables({"topic_records": rows})
    assert [r["value_text"] for r in topics.topic_passthrough(spark, folder).collect()] == ["v", "w"]
    # From the first record at or after the start on, older ones that follow it included.
    assert sorted((r["partition"], r["offset"]) for r in topics.topic_start_position(spark, folder).collect()) == [(0, 2), (0, 4)]
    assert topics.topic_start_position(spark, folder, {0: 3, 1: 0}).count() == 2
    assert topics.topic_start_position(spark, folder, "latest").count() == 0
    hours = {(r["topic"], r["window_start"].hour): r["cnt"] for r in topics.topic_pattern_broker_time(spark, folder).collect()}
    assert hours == {(topic, 23): 3, (topic, 0): 1, ("acct-x", 0): 1}


def test_totals_of_all_topics_and_the_view(spark, tables):
    good = '{"id":"%s","name":"%s","balance":%d}'
    folder = tables({"topic_records": [record(0, good % ("1", "n", 5), "acct-balance-json"),
                                       record(1, good % ("2", "n", -7), "acct-balance-json-eu"),
                                       record(2, good % ("2", "N", 1), "acct-balance-json-eu"), record(3, "no", "acct-balance-json")]})
    totals = {r["name"]: (r["accu_amount"], r["messages"]) for r in balances.balance_totals_all_topics(spark, folder).collect()}
    assert totals == {"n": (-2, 2), "N": (1, 1)}
    assert [tuple(r) for r in balances.register_view_project(spark, folder).collect()] == [(0, 0, "n", "1")]


def test_two_streams_mapped_to_one_type(spark, tables):
    folder = tables({"action_lines": [(1, T0, "8,LogIn"), (2, T0, "bad")], "meter_readings": [(1, 5, None, None, T0)]})
    assert sorted(map(tuple, meters.connect_co_map(spark, folder).collect())) == [
        ("action", 1, 8, "LogIn"), ("reading", 1, 5, "default")]


def test_state_of_the_pattern_job(spark, tables):
    lines = ["1,LogIn", "2,Search", "1,CartAdd", "x", "2,LogOut", "1,Search"]
    folder = tables({"action_lines": [(i, T0 + datetime.timedelta(seconds=i), line) for i, line in enumerate(lines)],
                     "rule_lines": [(10, T0, "LogIn,CartAdd")]})
    assert sorted(map(tuple, streams.read_job_state(spark, folder).collect())) == [(1, "Search", 5), (2, "LogOut", 4)]
