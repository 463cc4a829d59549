"""Rule-driven pattern matching, sequences and interval joins on small built inputs."""

from __future__ import annotations

import datetime

from conftest import ts

from tidewater.plans import actions

T0 = ts("2026-05-04 00:00:00")
ACTIONS = [(1001, "UserLogin"), (1003, "PaymentComplete"), (1002, "AddToCart"), (1001, "UserLogout"),
           (1003, "AddToCart"), (1002, "UserLogin")]
R1, R2 = "UserLogin,UserLogout", "AddToCart,UserLogout"


def _folder(tables, events: list) -> str:
    """``events``: ("a", (user, action)) or ("r", "first,second") in arrival order."""
    acts, rules = [], []
    for seq, (kind, item) in enumerate(events):
        at = T0 + datetime.timedelta(seconds=seq)
        if kind == "a":
            acts.append((seq, at, f"{item[0]},{item[1]}"))
        else:
            rules.append((seq, at, item))
    return tables({"action_lines": acts, "rule_lines": rules})


def _matches(spark, folder):
    return [(r["user_id"], r["first_action"], r["second_action"])
            for r in actions.action_pattern_match(spark, folder).orderBy("seq").collect()]


def test_rule_then_actions(spark, tables):
    one = ("r", R1)
    assert _matches(spark, _folder(tables, [one, ("a", ACTIONS[0]), ("a", ACTIONS[3])])) == \
        [(1001, "UserLogin", "UserLogout")]
    assert _matches(spark, _folder(tables, [one] + [("a", a) for a in ACTIONS])) == \
        [(1001, "UserLogin", "UserLogout")]


def test_newer_rule_replaces_older(spark, tables):
    assert _matches(spark, _folder(tables, [("r", R1), ("r", R2)] + [("a", a) for a in ACTIONS])) == []


def test_previous_action_is_kept_before_the_rule(spark, tables):
    events = [("a", ACTIONS[0]), ("r", R1)] + [("a", a) for a in ACTIONS[1:]]
    assert _matches(spark, _folder(tables, events)) == [(1001, "UserLogin", "UserLogout")]
    assert _matches(spark, _folder(tables, [("a", a) for a in ACTIONS] + [("r", R1)])) == []


def test_overlapping_matches_and_bad_lines(spark, tables):
    events = [("r", "x,x"), ("r", "no comma"), ("a", (7, "x")), ("a", (7, "x")), ("a", (7, "x"))]
    folder = _folder(tables, events)
    assert _matches(spark, folder) == [(7, "x", "x"), (7, "x", "x")]
    hits = {r["rule_seq"]: (r["actions_seen"], r["matches"], r["users"])
            for r in actions.rule_hit_counts(spark, folder).collect()}
    assert hits == {0: (3, 2, 1)}


def test_three_step_sequence(spark, tables):
    seq = [(1, "BrowseItem"), (2, "BrowseItem"), (1, "CartAdd"), (2, "Search"), (1, "PaymentDone"),
           (2, "CartAdd"), (2, "PaymentDone")]
    folder = _folder(tables, [("a", a) for a in seq])
    rows = [(r["user_id"], r["first_seq"], r["last_seq"]) for r in actions.sequence_match_three_steps(spark, folder).collect()]
    assert rows == [(1, 0, 4)]
    pairs = {(r["first_action"], r["second_action"]): (r["pairs"], r["users"])
             for r in actions.action_transition_counts(spark, folder).collect()}
    assert sum(p for p, _ in pairs.values()) == len(seq) - 2


def test_interval_join_bounds_are_inclusive(spark, tables):
    minutes = [(0, 1, "CartAdd"), (10, 1, "PaymentDone"), (30, 1, "PaymentDone"), (31, 1, "PaymentDone"),
               (5, 2, "PaymentDone"), (6, 2, "CartAdd")]
    rows = [(i, T0 + datetime.timedelta(minutes=m), f"{u},{a}") for i, (m, u, a) in enumerate(minutes)]
    folder = tables({"action_lines": rows, "rule_lines": []})
    got = sorted((r["cart_seq"], r["pay_seq"], r["gap_seconds"])
                 for r in actions.interval_join_cart_payment(spark, folder).collect())
    assert got == [(0, 1, 600.0), (0, 2, 1800.0)]


def test_rule_attachment_without_broadcast_matches(spark, small, monkeypatch):
    from tidewater.operators import joins

    expected = {tuple(r) for r in actions.broadcast_rule_join(spark, small).collect()}
    monkeypatch.setattr(joins, "MAX_BROADCAST_VERSIONS", 0)
    merged = {tuple(r) for r in actions.broadcast_rule_join(spark, small).collect()}
    assert merged == expected
