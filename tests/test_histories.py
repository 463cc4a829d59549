"""Late profile changes, daily balances, sessions, trends and levels on small worked examples."""

from __future__ import annotations

import datetime

from conftest import duck, ts
from pyspark.sql import functions as F

from tidewater.operators.transforms import iterate, iterate_sql
from tidewater.plans import actions, meters, visits


def message(offset: int, at: str, account: str, balance: int) -> tuple:
    value = f'{{"id":"{account}","name":"made up","balance":{balance}}}'.encode()
    return (None, value, "acct-balance-json", 0, offset, ts(f"2026-05-{at}"), 0)


def version(number: int, account: str, tier: str | None, valid: str, recorded: str, op: str = "upsert") -> tuple:
    return (number, account, f"name {number}", tier, "r", op, ts(f"2026-05-{valid}"), ts(f"2026-05-{recorded}"))


VERSIONS = [version(1, "a", "basic", "04 00:00:00", "04 00:00:01"), version(2, "a", "gold", "04 10:00:00", "05 09:00:00"),
            version(3, "a", None, "04 12:00:00", "04 12:00:05", "delete"), version(4, "b", "basic", "05 00:00:00", "05 08:00:00")]


def test_sessions_end_after_thirty_minutes(spark, tables):
    steps = [("1,PaymentDone", 0), ("1,CartAdd", 0), ("1,LogOut", 1800), ("1,cartadd", 3600 + 1),
             ("2,CartAdd", 5), ("2,PaymentDone", 5), ("1,BrowseItem", 90_000), ("bad", 0)]
    start = ts("2026-05-04 23:50:00")
    folder = tables({"action_lines": [(i, start + datetime.timedelta(seconds=s), line) for i, (line, s) in enumerate(steps)]})
    rows = actions.user_action_sessions(spark, folder).collect()
    found = sorted((r["user_id"], (r["session_end"] - r["session_start"]).seconds, r["actions"], r["stage"]) for r in rows)
    # The payment came before the cart; 1,800 seconds still belong to a session and 1,801 don't.
    assert found == [(1, 0, 1, "browse"), (1, 0, 1, "other"), (1, 1800, 3, "cart"), (2, 0, 2, "paid")]


def lines(visitors: list[tuple[str, str]]) -> list[tuple]:
    return [(i, ts("2026-05-04 00:00:00"), f"{name},2026-5-4 {at}.000") for i, (name, at) in enumerate(visitors)]


def test_trending_names_and_reach(spark, tables):
    folder = tables({"visit_lines": lines([("b", "09:00:00"), ("a", "09:14:59"), ("é", "09:10:00"), ("é", "09:20:00"),
                                           ("Z", "09:59:59"), ("b", "10:00:00")])})
    rows = visits.visit_trending_names(spark, folder).collect()
    windows: dict = {}
    for r in sorted(rows, key=lambda r: r["rank"]):  # lines are written in UTC+8
        windows.setdefault(r["window_start"].strftime("%H:%M"), []).append((r["name"], r["cnt"]))
    assert windows["01:00"] == [("é", 2), ("Z", 1), ("a", 1)]
    assert windows["00:15"] == [("a", 1), ("b", 1), ("é", 1)]
    assert windows["01:15"] == [("Z", 1), ("b", 1), ("é", 1)] and windows["02:00"] == [("b", 1)]
    assert len(windows) == 8
    reach = {r["window_start"]: (r["visits"], r["visitors"]) for r in visits.visit_reach_rolling(spark, folder).collect()}
    assert len(reach) == 25 and sum(n for n, _ in reach.values()) == 24 * 6
    assert sorted(set(reach.values())) == [(1, 1), (5, 4), (6, 4)]


def test_reach_is_near_the_exact_numbers_and_adds_new_files_only(spark, small, tmp_path):
    visits.keep_hourly_reach(spark, small, str(tmp_path))
    visits.keep_hourly_reach(spark, small, str(tmp_path))  # nothing new
    got = visits.rolling_reach(spark.read.parquet(f"{tmp_path}/hours")).toPandas().set_index("window_start")
    exact = duck(visits.EXACT_REACH_SQL, small).set_index("window_start")
    assert len(got) == len(exact)
    for start, row in exact.iterrows():
        found = got.loc[start.tz_convert("UTC").tz_localize(None)]
        assert found["visits"] == row["visits"] and abs(found["visitors"] - row["visitors"]) <= max(1, 0.05 * row["visitors"])


def test_recursive_query_equals_the_loop(spark):
    start = spark.createDataFrame([(i, v) for i, v in enumerate([0, 7, 12, -8, 2 ** 62, -2 ** 63])], "seq BIGINT, value BIGINT")
    rows = iterate_sql(start, step={"value": "value div 2"}, leaves="value % 2 != 0 or value = 0")
    assert sorted(map(tuple, rows.collect())) == [(0, 0, 0), (1, 7, 0), (2, 3, 2), (3, -1, 3), (4, 1, 62), (5, -1, 63)]
    short = start.where("seq < 4")
    emitted, left = iterate(short, step=lambda df: df.withColumn("value", F.expr("value div 2")),
                            leaves=(F.col("value") % 2 != 0) | (F.col("value") == 0), max_rounds=6)
    assert left.count() == 0
    assert sorted((r["seq"], r["value"], r["rounds"] - 1) for r in emitted.collect()) == \
        sorted(map(tuple, rows.where("seq < 4").collect()))


def test_daily_levels_weigh_readings_by_time(spark, tables):
    def reading(seq: int, value: int | None, at: str) -> tuple:
        return (seq, 1, value, None, ts(f"2026-05-{at}"))

    folder = tables({"meter_readings": [
        reading(0, 10, "04 12:00:00"), reading(1, None, "04 13:00:00"), reading(2, 99, "04 18:00:00"),
        reading(3, 4, "04 18:00:00"), reading(4, 7, "05 06:00:00")]})
    rows = meters.meter_daily_levels(spark, folder).orderBy("day").collect()
    # Ten held for six hours and four for twelve, half of them on the next day; 99 held for no time.
    assert [tuple(r)[1:] for r in rows] == [(1, 43200.0, 7.0, 4, 10), (1, 21600.0, 4.0, 4, 4)]
