"""Event-time windows, watermarks, lateness and report lines on small built inputs."""

from __future__ import annotations

import datetime

from conftest import ts

from tidewater.plans import visits


def _lines(seconds: list[str], name: str = "zhangsan") -> list[tuple]:
    arrived = ts("2019-12-09 05:00:00")
    return [(i, arrived + datetime.timedelta(seconds=i), f"{name},2019-12-9 13:00:{s}.888")
            for i, s in enumerate(seconds)]


def _counts(df) -> dict[int, int]:
    return {r["window_start"].astimezone(datetime.timezone.utc).second: r["cnt"] for r in df.collect()}


def test_out_of_order_window_count(spark, tables):
    # The last row (25.888) closes [10, 20) at once: less the delay of 5 s, its time is past the window's end.
    folder = tables({"visit_lines": _lines("02 01 09 08 04 12 17 16 25".split())})
    assert _counts(visits.visit_window_count(spark, folder)) == {0: 5, 10: 3}
    recount = {r["window_start"].second: (r["cnt"], r["late_cnt"], r["closed"])
               for r in visits.visit_window_count_batch(spark, folder).collect()}
    assert recount == {0: (5, 0, True), 10: (3, 0, True), 20: (1, 0, False)}
    report = {r["report"] for r in visits.visit_window_report_lines(spark, folder).collect()}
    assert "zhangsan -> 5 | [2019-12-09 13:00:00.000, 2019-12-09 13:00:10.000)" in report


def test_first_event_time_is_local_time_in_utc_plus_8(spark, tables):
    folder = tables({"visit_lines": _lines(["02"])})
    row = visits.parse_visit_lines(spark, folder).collect()[0]
    millis = int(row["event_time"].timestamp() * 1000)
    assert millis == 1575867602888


def test_late_side_output(spark, tables):
    folder = tables({"visit_lines": _lines("02 08 04 12 17 28 03 19 47".split())})
    assert _counts(visits.visit_window_count(spark, folder)) == {0: 3, 10: 2, 20: 1}
    late = visits.visit_late_side_output(spark, folder).collect()
    assert sorted(r["seq"] for r in late) == [6, 7]


def test_allowed_lateness_accepts_and_drops(spark, tables):
    folder = tables({"visit_lines": _lines("02 08 04 12 17 28 03 19 47".split())})
    status = {r["seq"]: r["status"] for r in visits.visit_allowed_lateness(spark, folder).collect()}
    assert status[6] == "dropped" and status[7] == "accepted"
    rows = {r["window_start"].second: (r["cnt"], r["fires"])
            for r in visits.visit_window_count_with_lateness(spark, folder).collect()}
    assert rows[10] == (3, 2)
    assert rows[0] == (3, 1)


def test_out_of_order_but_open_window_is_on_time(spark, tables):
    folder = tables({"visit_lines": _lines("09 01".split())})
    assert visits.visit_late_side_output(spark, folder).count() == 0


def test_late_straight_after_closing(spark, tables):
    folder = tables({"visit_lines": _lines("02 17 03 47".split())})
    assert [r["seq"] for r in visits.visit_late_side_output(spark, folder).collect()] == [2]
    assert _counts(visits.visit_window_count(spark, folder))[0] == 1


def test_dirty_lines_are_quarantined_not_fatal(spark, tables):
    # Made-up capture lines with typical defects.
    raw = ["ok,2019-12-9 13:00:02.888", "", "no comma here", "bad,2019-13-9 13:00:02.888",
           "cr,2019-12-9 13:00:02.888\r", "nomillis,2019-12-9 13:00:02", ",2019-12-9 13:00:02.888",
           "extra,2019-12-09 13:00:03.100,more,fields", "feb,2019-2-30 13:00:02.888", "Spaced ,2019-12-9 13:00:04.000",
           "sec60,2019-12-9 13:00:60.000"]
    arrived = ts("2019-12-09 05:00:00")
    folder = tables({"visit_lines": [(i, arrived, line) for i, line in enumerate(raw)]})
    parsed = visits.visits(spark, folder)
    good = {r["seq"]: r["name"] for r in parsed.rows.collect()}
    assert good == {0: "ok", 7: "extra", 9: "Spaced "}
    bad = {r["seq"] for r in parsed.rejects.collect()}
    assert bad | set(good) == set(range(len(raw))) and not bad & set(good)
    counters = {r["counter"]: r["rows"] for r in visits.stage_counters(spark, folder).collect()}
    assert counters["read"] == counters["parsed"] + counters["rejected"]
    assert counters["parsed"] == counters["late"] + counters["on_time"]


def test_name_count_changelog(spark, tables):
    names = "mira jon tess mira jon mira".split()
    arrived = ts("2019-12-09 05:00:00")
    folder = tables({"visit_lines": [(i, arrived, f"{n},2019-12-9 13:00:0{i}.000") for i, n in enumerate(names)]})
    rows = [(r["is_add"], r["name"], r["cnt"])
            for r in visits.name_count_changelog(spark, folder).orderBy("seq", "is_add").collect()]
    assert rows == [(True, "mira", 1), (True, "jon", 1), (True, "tess", 1),
                    (False, "mira", 1), (True, "mira", 2), (False, "jon", 1), (True, "jon", 2),
                    (False, "mira", 2), (True, "mira", 3)]
    totals = {r["name"]: r["cnt"] for r in visits.visit_name_counts(spark, folder).collect()}
    assert totals == {"mira": 3, "jon": 2, "tess": 1}


def test_whole_window_function(spark, tables):
    import pandas as pd

    from tidewater.operators.event_time import apply_per_window

    folder = tables({"visit_lines": _lines("02 08 04 12 17 28 03 19 47".split())})

    def summary(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"name": [pdf["name"].iloc[0]], "seqs": [",".join(map(str, sorted(pdf["seq"])))]})

    out = apply_per_window(visits.classified(spark, folder), "name", summary, "name STRING, seqs STRING")
    assert sorted(r["seqs"] for r in out.collect()) == ["0,1,2", "3,4", "5"]


def test_watermark_without_delay_closes_windows_at_once(spark, tables):
    folder = tables({"visit_lines": _lines("09 11 08 12 21 15 30".split())})
    # 08 comes after 11 and 15 after 21: both windows are closed by then.
    assert _counts(visits.punctuated_watermark_count(spark, folder)) == {0: 1, 10: 2}
    assert _counts(visits.visit_window_count(spark, folder)) == {0: 2, 10: 3}


def test_watermark_trace(spark, tables):
    folder = tables({"visit_lines": _lines("12 18 14 30".split())})
    trace = {r["seq"]: (r["watermark"] and r["watermark"].second, r["is_out_of_order"])
             for r in visits.watermark_trace(spark, folder).collect()}
    assert trace == {0: (None, False), 1: (7, False), 2: (13, True), 3: (13, False)}


def test_window_apply_summary_lists_the_visits_on_time(spark, tables):
    folder = tables({"visit_lines": _lines("09 01 13 26 02 31 40".split())})
    rows = {r["window_start"].second: (r["cnt"], r["first_event"].second, r["last_event"].second, r["seqs"])
            for r in visits.window_apply_summary(spark, folder).collect()}
    assert rows == {0: (2, 1, 9, [0, 1]), 10: (1, 13, 13, [2]), 20: (1, 26, 26, [3])}


def test_stage_counters_read_the_lines_once(spark, tables):
    lines = _lines("09 26 01 31".split())
    # Rejected: a name is missing (its late time must not move the watermark), and a field is missing.
    lines = [*lines[:1], (10, lines[0][1], ",2019-12-9 13:59:00.000"), (11, lines[0][1], "nobody"),
             *[(seq + 20, at, line) for seq, at, line in lines[1:]]]
    counters = visits.stage_counters(spark, tables({"visit_lines": lines}))
    assert {r["counter"]: r["rows"] for r in counters.collect()} == \
        {"read": 6, "parsed": 4, "rejected": 2, "late": 1, "on_time": 3}
    assert counters._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
