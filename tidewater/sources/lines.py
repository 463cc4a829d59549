"""Parsers for captured comma-separated lines, with a quarantine for bad lines.

Each parser returns ``Parsed(rows, rejects)``: the typed rows and the lines
that did not parse, with a reason.  Nothing fails on bad input and nothing is
trimmed: a field is taken exactly as written.  Valid and rejected sequence
numbers together cover the input once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import split_fields
from tidewater.functions.time import parse_local_millis

VISIT_ZONE = "+08:00"
INTEGER_PATTERN = r"\A-?\d+\z"


class Parsed(NamedTuple):
    rows: DataFrame
    rejects: DataFrame


def _reason_column(checks: list[tuple[Column, str]]) -> Column:
    """The first failing check's reason, or null when every check passes."""
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def _split(staged: DataFrame, checks: list[tuple[Column, str]], row_cols: list[Column],
           carry: tuple[str, ...] = ()) -> Parsed:
    reason = _reason_column(checks)
    tagged = staged.withColumn("reason", reason)
    rows = tagged.where(F.col("reason").isNull()).select("seq", *row_cols, *carry)
    rejects = tagged.where(F.col("reason").isNotNull()).select("seq", "line", "reason", *carry)
    return Parsed(rows, rejects)


def tagged_visits(lines: DataFrame, zone: str = VISIT_ZONE) -> DataFrame:
    """All lines with ``name``, ``event_time`` and the ``reason`` for a rejection; a rejected line has no event time."""
    staged = lines.select("*", split_fields(F.col("line")).alias("_f"))
    text = F.try_element_at(F.col("_f"), F.lit(2))
    staged = staged.withColumn("name", F.col("_f")[0]) \
        .withColumn("_t", F.when(F.size("_f") >= 2, parse_local_millis(text, zone)))
    reason = _reason_column([
        (F.size("_f") < 2, "missing_field"),
        (F.col("name") == F.lit(""), "empty_name"),
        (F.col("_t").isNull(), "bad_time"),
    ])
    return staged.withColumn("reason", reason) \
        .withColumn("event_time", F.when(F.col("reason").isNull(), F.col("_t"))).drop("_f", "_t")


def parse_visits(lines: DataFrame, zone: str = VISIT_ZONE, keep: tuple[str, ...] = ()) -> Parsed:
    """``name,yyyy-M-d HH:mm:ss.SSS`` (local time in ``zone``) into ``seq, name, event_time``.

    Fields after the second are ignored; the name is kept exactly (spaces, case).
    """
    tagged = tagged_visits(lines, zone)
    return Parsed(tagged.where(F.col("reason").isNull()).select("seq", "name", "event_time", *keep),
                  tagged.where(F.col("reason").isNotNull()).select("seq", "line", "reason", *keep))


def parse_actions(lines: DataFrame, keep: tuple[str, ...] = ()) -> Parsed:
    """``user_id,action`` into ``seq, user_id, action``; the action is kept exactly as written."""
    f = split_fields(F.col("line"))
    staged = lines.select("*", f.alias("_f"))
    uid_text = F.col("_f")[0]
    uid = F.when(uid_text.rlike(INTEGER_PATTERN), uid_text.try_cast("bigint"))
    staged = staged.withColumn("_u", uid)
    checks = [
        (F.size("_f") < 2, "missing_field"),
        (F.col("_u").isNull(), "bad_user_id"),
    ]
    return _split(staged, checks, [F.col("_u").alias("user_id"), F.try_element_at(F.col("_f"), F.lit(2)).alias("action")], keep)


def parse_rules(lines: DataFrame, keep: tuple[str, ...] = ()) -> Parsed:
    """``first_action,second_action`` into rule rows; extra fields are ignored."""
    f = split_fields(F.col("line"))
    staged = lines.select("*", f.alias("_f"))
    checks = [(F.size("_f") < 2, "missing_field")]
    return _split(staged, checks, [F.col("_f")[0].alias("first_action"),
                                   F.try_element_at(F.col("_f"), F.lit(2)).alias("second_action")], keep)
