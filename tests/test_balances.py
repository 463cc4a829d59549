"""Balance decoding, changelogs and re-send collapsing on small built broker records."""

from __future__ import annotations

import datetime

from conftest import ts

from tidewater.plans import balances
from tidewater.sources.topics import balances as decode_topic

T0 = ts("2026-05-04 00:00:00")
TOPIC = "acct-balance-json"


def _records(values: list, topic: str = TOPIC, partition: int = 0) -> list[tuple]:
    out = []
    for i, v in enumerate(values):
        key, value = v if isinstance(v, tuple) else (None, v)
        enc = value.encode("utf-8") if isinstance(value, str) else value
        out.append((key.encode() if key else None, enc, topic, partition, i, T0 + datetime.timedelta(seconds=i), 0))
    return out


def test_global_and_name_changelogs(spark, tables):
    folder = tables({"topic_records": _records([
        '{"id":"1001","name":"zhangsan","balance":100}',
        '{"id":"1002","name":"lisi","balance":2000}',
        '{"id":"1003","name":"wangwu","balance":1200}'])})
    changes = [(r["is_add"], r["amt"]) for r in
               balances.json_global_sum_changelog(spark, folder).orderBy("offset", "is_add").collect()]
    assert changes == [(True, 100), (False, 100), (True, 2100), (False, 2100), (True, 3300)]
    totals = {r["name"]: r["accu_amount"] for r in balances.balance_name_totals_upsert(spark, folder).collect()}
    assert totals == {"zhangsan": 100, "lisi": 2000, "wangwu": 1200}
    assert balances.balance_global_sum(spark, folder).collect()[0]["amt"] == 3300
    assert {tuple(r) for r in balances.materialize_changelog(spark, folder).collect()} == set(totals.items())


def test_strict_decoding_reasons(spark, tables):
    # Made-up producer messages, each broken in one way.
    values = [
        '{"id":"1","name":"a","balance":5}',
        ' {"balance": -7 , "name":"é名", "id":"2", "channel":"app"} ',
        None, "", "not json", '{"id":"1","name":"a","bal', '[1,2]',
        '{"id":1,"name":"a","balance":5}', '{"name":"a","balance":5}',
        '{"id":"1","name":null,"balance":5}', '{"id":"1","balance":5}',
        '{"id":"1","name":"a","balance":"5"}', '{"id":"1","name":"a","balance":5.0}',
        '{"id":"1","name":"a","balance":1e3}', '{"id":"1","name":"a","balance":9223372036854775808}',
        '{"id":"1","name":"a","balance":9223372036854775807}', '{"id":"1","name":"a","balance":null}',
        '{"id":"1","name":"a","balance":5},"~end",{}', '{"id":"1","name":"a","balance":5},"~end"',
    ]
    folder = tables({"topic_records": _records(values)})
    parsed = decode_topic(spark, folder)
    assert sorted(r["offset"] for r in parsed.rows.collect()) == [0, 1, 15]
    reasons = {r["offset"]: r["reason"] for r in parsed.rejects.collect()}
    assert reasons == {2: "null_value", 3: "null_value", 4: "not_json", 5: "not_json", 6: "not_json",
                       7: "bad_id", 8: "bad_id", 9: "bad_name", 10: "bad_name", 11: "bad_balance",
                       12: "bad_balance", 13: "bad_balance", 14: "bad_balance", 16: "bad_balance",
                       17: "not_json", 18: "not_json"}
    row = {r["offset"]: r for r in parsed.rows.collect()}[1]
    assert (row["id"], row["name"], row["balance"]) == ("2", "é名", -7)


def test_exact_repeats_count_once_and_resends_collapse(spark, tables):
    msg = '{"id":"1","name":"a","balance":5}'
    other = '{"id":"2","name":"b","balance":6}'
    recs = _records([("1", msg), ("1", msg), ("1", msg), ("2", other), ("1", msg)])
    recs.append(recs[0])  # an exact copy of a whole row
    folder = tables({"topic_records": recs})
    assert balances.json_balance_decode(spark, folder).count() == 5
    rows = [(r["offset"], r["resends"]) for r in balances.balance_resend_dedup(spark, folder).orderBy("offset").collect()]
    assert rows == [(0, 2), (3, 0), (4, 0)]


def test_latest_balance_ignores_older_late_message(spark, tables):
    recs = _records(['{"id":"1","name":"a","balance":5}', '{"id":"1","name":"a","balance":9}'])
    late = list(recs[1])
    late[4], late[5], late[1] = 2, T0 - datetime.timedelta(hours=1), b'{"id":"1","name":"a","balance":1}'
    folder = tables({"topic_records": recs + [tuple(late)]})
    row = balances.account_latest_balance_upsert(spark, folder).collect()[0]
    assert row["balance"] == 9


def test_print_lines_and_topic_records(spark, tables):
    folder = tables({"topic_records": _records(['{"id":"7","name":"x,y","balance":-3}'])})
    assert balances.render_print_lines(spark, folder).collect()[0]["line"] == "users> 7,x,y,-3"
    out = balances.topic_sink_json(spark, folder).collect()[0]
    assert bytes(out["key"]) == b"7" and out["topic"] == "acct-balance-clean"
    assert bytes(out["value"]) == b'{"id":"7","name":"x,y","balance":-3}'


def test_printed_lines_are_text_files(spark, small, tmp_path):
    lines = balances.render_print_lines(spark, small, f"{tmp_path}/printed")
    printed = spark.read.option("lineSep", "\n").text(f"{tmp_path}/printed")
    assert lines.count() == printed.count() > 0
    assert printed.exceptAll(lines.select("line")).count() == 0
