"""Conversation repair against trying all edits; all chat turns here are made up for the tests."""

import hashlib
import random
from functools import cache

from tidewater.llm import conversation_repair as repair


def all_edits(turns):
    """The cheapest edits of a short conversation, the alphabetically first of them, by trying all."""
    after = {"": "u", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(at, last, inserted):
        found = [(0, "")] if at == len(turns) and last in ("", "a") else []
        steps = [(at, after[last], 3, "I", inserted + 1)] if inserted < 3 else []
        if at < len(turns):
            turn = turns[at]
            steps.append((at + 1, last, 4, "D", 0))
            if turn != "x":
                cut = 3 if turn.endswith("-") else 0
                steps.append((at + 1, after[last], 3 + cut, "R", 0))
                if turn[0] == after[last] or (turn[0] == "s" and last == ""):
                    steps.append((at + 1, turn[0], cut, "K", 0))
        for to, role, cost, letter, n in steps:
            if rest := best(to, role, n):
                found.append((cost + rest[0], letter + rest[1]))
        return min(found, default=None)

    cost, edits = best(0, "", 0)
    return edits, cost


def test_cheapest_edits_equal_trying_all():
    rng = random.Random(2)
    for _ in range(1500):
        turns = tuple(rng.choice(repair.TURNS[1:]) for _ in range(rng.randint(0, 14)))
        assert repair.cheapest_edits(bytes(map(repair.TURNS.index, turns))) == all_edits(turns), turns


def test_faults_and_repaired_text(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 4, "assistant", " \n"), (2, 5, "assistant", "Because. "),
        (3, 0, "assistant", "No question here."), (3, None, "user", "What"),
        (None, 2, None, None), (4, 1, "tool", "Some output."), (4, 2, "assistant", "Done."),
    ]
    turns = spark.createDataFrame([(*row, "kept") for row in rows],
                                  "conv_id long, turn long, role string, text string, edits string")
    report = {row["conv_id"]: row for row in repair.repair_report(turns).collect()}

    def shown(conv_id):
        return tuple(report[conv_id][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "edits"))

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert shown(1) == (0, 0, 0, 0, 0, 0, "KKK")
    assert shown(2) == (3, 1, 1, 0, 2, 8, "KDDK")
    assert shown(3) == (0, 0, 0, 1, 0, 3, "KK")  # the turn without a number comes first
    assert shown(4) == (0, 0, 0, 0, 1, 3, "RK")
    assert shown(None) == (0, 1, 0, 0, 0, 4, "D")
    assert report[1]["repaired_sha256"] == digest("system:Be kind.\nuser:Hello.\nassistant:Hi!")
    assert report[2]["repaired_sha256"] == digest("user:Why?\nassistant:Because. ")
    assert report[4]["repaired_sha256"] == digest("user:Some output.\nassistant:Done.")
    assert report[None]["repaired_sha256"] == digest("")

    repaired = repair.apply_repairs(turns, repair.plan_repairs(turns)).filter("conv_id = 4").collect()
    assert [(r["place"], r["edit"], r["turn"], r["role"]) for r in repaired] == [(0, "R", 1, "user"), (1, "K", 2, "assistant")]


def test_inserted_turns_long_conversation_and_no_turns(spark):
    rows = [(1, i, "assistant", f"Answer {i}.") for i in range(3001)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    plan = repair.plan_repairs(turns).first()
    # Between two answers, a new question costs as much as asking with the answer itself.
    assert plan["turns"] == 3001 and plan["illegal"] == 3000 and len(plan["edits"].replace("I", "")) == 3001
    assert plan["cost"] == 3 * plan["edits"].count("I") + 3 * plan["edits"].count("R") + 4 * plan["edits"].count("D")
    repaired = repair.apply_repairs(turns, repair.plan_repairs(turns)).orderBy("place").collect()
    assert [r["role"] for r in repaired] == ["user", "assistant"] * (len(repaired) // 2)
    assert repair.repair_report(turns.limit(0)).count() == 0
