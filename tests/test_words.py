"""Tokenisers, character splitting and typed unions."""

from __future__ import annotations

import datetime

import pytest
from conftest import ts

from tidewater.plans import words
from tidewater.operators.transforms import union_all

T0 = ts("2026-05-04 00:00:00")


def _lines(lines: list[str], step_s: float = 1.0) -> list[tuple]:
    return [(i, T0 + datetime.timedelta(seconds=step_s * i), line) for i, line in enumerate(lines)]


def test_tokenisers(spark, tables):
    folder = tables({"word_lines": _lines([" A  b ", "", "   ", "a\tb, A!"])})
    lower = {r["word"]: r["cnt"] for r in words.word_count_total(spark, folder).collect()}
    assert lower == {"a": 1, "b": 1, "a\tb,": 1, "a!": 1}
    raw = {}
    for r in words.word_count_raw_tokens(spark, folder).collect():
        raw[r["word"]] = raw.get(r["word"], 0) + r["cnt"]
    assert raw == {"": 2, "A": 1, "b": 1, "a\tb,": 1, "A!": 1}


def test_windows_are_five_seconds_of_arrival(spark, tables):
    folder = tables({"word_lines": _lines(["x y", "x", "x", "y", "x", "x", "z"], step_s=2.0)})
    rows = {(r["window_start"].second, r["word"]): r["cnt"] for r in words.word_count_processing_time(spark, folder).collect()}
    assert rows == {(0, "x"): 3, (0, "y"): 1, (5, "y"): 1, (5, "x"): 1, (10, "x"): 1, (10, "z"): 1}


def test_flat_map_chars_round_trips(spark, tables):
    text = ["aabbccdd", "", "é 名\t😀!"]
    folder = tables({"word_lines": _lines(text)})
    rows = words.flat_map_chars(spark, folder).collect()
    for seq, line in enumerate(text):
        chars = sorted((r["pos"], r["ch"]) for r in rows if r["seq"] == seq)
        assert "".join(c for _, c in chars) == line
        assert len(chars) == len(line)


def test_union_keeps_duplicates_and_rejects_mismatched_types(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "seq BIGINT, line STRING")
    b = spark.createDataFrame([(1, "x")], "seq BIGINT, line STRING")
    assert union_all({"a": a, "b": b}).count() == 3
    c = spark.createDataFrame([(1, "x")], "seq INT, line STRING")
    with pytest.raises(ValueError):
        union_all({"a": a, "c": c})
