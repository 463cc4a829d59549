"""Repair the turns of conversations with the cheapest edits.

A repaired conversation is empty or alternates between user and assistant, ends
with the assistant and may start with one system turn.  Turns are kept, given
another role, deleted or inserted.  The costs of finishing from each state of
that pattern form a small vector; less their minimum, only a few vectors exist.
Tables hold, for every vector and every block of four turns, the vector before
the block and the cost that it adds.  A conversation is read from its end, one
lookup per block.  Then each block is expanded backward once more, and its edits
are traced forward, the alphabetically first one wherever several cost the least.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidewater.llm.common import slices
from tidewater.session import staged

#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a new or re-roled turn leads to; only a kept turn can be a system turn.
AFTER = (USER, USER, ASSISTANT, USER)
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: Cost of finishing when no turn is left: the insertions that complete the pattern.
END = (0, 6, 3, 0)
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLOCK = 4
#: What a turn can be: nothing (fills up a block), one to delete, or an initial, whole or truncated.
TURNS = ("", "x", "s", "u", "a", "?", "s-", "u-", "a-", "?-")

PLAN = ("conv_id {kind}, turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "edits string")


def options(state: int, turn: str, after: tuple[int, ...]) -> Iterator[tuple[str, int, int]]:
    """Edits that use up a turn, in alphabetical order: letter, next state and cost to the end."""
    yield "D", state, DELETE + after[state]
    if turn != "x":
        extra = TRUNCATED if turn.endswith("-") else 0
        kept = KEPT.get((state, turn[0]))
        if kept is not None:
            yield "K", kept, extra + after[kept]
        yield "R", AFTER[state], REROLE + extra + after[AFTER[state]]


def before(turn: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs of finishing from each state before a turn, given those after it."""
    if not turn:
        return after
    costs = [min(cost for _, _, cost in options(state, turn, after)) for state in range(4)]
    for _ in range(3):  # insertions can follow each other
        costs = [min(c, INSERT + costs[AFTER[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


@lru_cache(maxsize=1)
def tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray]:
    """All cost vectors, and for each vector and block the vector before it and the cost it adds."""
    vectors, steps, costs = [END], [], []
    for vector in vectors:  # grows while new vectors turn up
        reached = [before(turn, vector) for turn in TURNS]
        least = [min(v) for v in reached]
        reduced = [tuple(c - low for c in v) for v, low in zip(reached, least)]
        vectors += [v for v in dict.fromkeys(reduced) if v not in vectors]
        steps.append([vectors.index(v) for v in reduced])
        costs.append(least)
    one, cost = np.array(steps), np.array(costs)
    step, total = one, cost
    for _ in range(BLOCK - 1):  # one more turn in front of all blocks
        step, total = (one[step].transpose(0, 2, 1).reshape(len(vectors), -1),
                       (total[:, :, None] + cost[step]).transpose(0, 2, 1).reshape(len(vectors), -1))
    return vectors, step, total


@lru_cache(maxsize=1 << 16)
def trace(state: int, block: tuple[int, ...], after: int) -> tuple[str, int]:
    """The first of the cheapest edits of a block that is entered in ``state``, and the state it leaves."""
    costs = [tables()[0][after]]
    for turn in reversed(block):
        costs.append(before(TURNS[turn], costs[-1]))
    edits = ""
    for turn in block:
        now, later = costs.pop(), costs[-1]
        while TURNS[turn]:
            choices = [*options(state, TURNS[turn], later), ("I", AFTER[state], INSERT + now[AFTER[state]])]
            letter, state = min((letter, to) for letter, to, cost in choices if cost == now[state])
            edits += letter
            if letter != "I":
                break
    return edits, state


def cheapest_edits(turns: bytes) -> tuple[str, int]:
    """Edits (``D``, ``I``, ``K``, ``R``) and cost for a conversation, given as positions in ``TURNS``."""
    _, step, cost = tables()
    filled = np.frombuffer(turns + bytes(-len(turns) % BLOCK), np.uint8).reshape(-1, BLOCK)
    codes = filled @ (len(TURNS) ** np.arange(BLOCK - 1, -1, -1))
    after, total = np.zeros(len(codes) + 1, np.int16), 0
    for i in range(len(codes) - 1, -1, -1):
        total += int(cost[after[i + 1], codes[i]])
        after[i] = step[after[i + 1], codes[i]]
    edits, state = [], START
    total += tables()[0][after[0]][START]
    for i, block in enumerate(filled):
        letters, state = trace(state, tuple(block.tolist()), int(after[i + 1]))
        edits.append(letters)
    return "".join(edits) + "I" * (END[state] // INSERT), total


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns with null roles and texts as one space and a digest of the text, which orders equal turns."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        F.unhex(F.sha2(text, 256)).alias("digest"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Find the faults and the cheapest edits of each conversation.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    Turns are taken in the order of ``turn``, nulls first, ties by role and text
    digest.  A null role or text is one space, and turns without a conversation
    form one of their own.  Returns one row per ``conv_id``: its ``turns``,
    ``gaps`` (numbers missing between the first and last turn), turns that are
    ``blank``, a ``duplicate`` of an earlier one or else ``truncated`` (no
    ``. ! ?`` at the end), ``illegal`` neighbours, and ``cost`` and ``edits``.

    A task keeps one byte for each turn of one conversation, as its edits do.
    """
    last = F.right(F.rtrim(F.col("text"), F.lit(" \t\n\x0b\f\r")), F.lit(1))
    light = (ordered_turns(turns).select("conv_id", "turn", "role", "digest", last.alias("last"))
             .repartition("conv_id")
             .selectExpr("*", "row_number() over (partition by conv_id, role, digest order by turn nulls first) as copy")
             .select("conv_id", "turn", "role", "digest", "copy", F.substring("role", 1, 1).alias("initial"),
                     F.when(F.col("last") == "", "blank").when(F.col("copy") > 1, "duplicate")
                     .when(~F.col("last").isin(".", "!", "?"), "truncated").otherwise("").alias("fault"))
             .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "digest", "copy"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    names = [c.split()[0] for c in PLAN.split(", ")]

    def close(conv_id: object, codes: bytearray, seen: dict[str, int], low: int | None, high: int | None,
              numbers: int) -> tuple:
        edits, cost = cheapest_edits(bytes(codes))
        gaps = high - low + 1 - numbers if numbers else 0
        return (conv_id, len(codes), gaps, *(seen.get(f, 0) for f in ("blank", "duplicate", "truncated", "illegal")),
                cost, edits)

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        codes: bytearray | None = None
        for batch in batches:
            schema = schema or pa.schema([batch.schema.field("conv_id").with_name("conv_id"), *(
                (c, pa.string() if c == "edits" else pa.int64()) for c in names[1:])])
            done = []
            for conv_id, turn, initial, fault in zip(*(batch[c].to_pylist() for c in (
                    "conv_id", "turn", "initial", "fault"))):
                if codes is None or conv_id != current:
                    if codes is not None:
                        done.append(close(current, codes, seen, low, high, numbers))
                    current, codes, seen, previous = conv_id, bytearray(), {}, None
                    low = high = None
                    numbers = 0
                if turn is not None and turn != high:
                    low, high, numbers = turn if low is None else low, turn, numbers + 1
                seen[fault] = seen.get(fault, 0) + 1
                if previous is not None and previous + initial not in ("su", "ua", "au"):
                    seen["illegal"] = seen.get("illegal", 0) + 1
                previous = initial
                whole = initial if initial in ("s", "u", "a") else "?"
                codes.append(TURNS.index("x" if fault in ("blank", "duplicate") else
                                         whole + "-" * (fault == "truncated")))
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*done), schema)] if done else
                                  [pa.array([], f.type) for f in schema], schema=schema)
        if codes is not None:
            yield pa.record_batch([pa.array([v], f.type) for v, f in zip(
                close(current, codes, seen, low, high, numbers), schema)], schema=schema)

    return light.drop("role", "digest", "copy").mapInArrow(plan, PLAN.format(kind=kind))


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the repaired conversations as ``conv_id, place, edit, turn, role, text``.

    ``place`` counts from 0; an inserted turn has no number and an empty text.
    The rows of a conversation are neighbours and in order.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, place long, edit string, turn long, role string, text string"
    rows = ordered_turns(turns).withColumns({"edits": F.lit(None).cast("string"), "is_turn": F.lit(True)})
    # The edits of a conversation come right before its turns.
    merged = (rows.unionByName(plans.select("conv_id", "edits", F.lit(False).alias("is_turn")), allowMissingColumns=True)
              .repartition("conv_id")
              .sortWithinPartitions("conv_id", "is_turn", F.col("turn").asc_nulls_first(), "role", "digest"))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("conv_id", "place", "edit", "turn", "role", "text")
        current, edits, at, state, place = None, "", 0, START, 0
        for batch in batches:
            types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string()]
            for part in slices(batch, "text"):
                out: list[tuple] = []

                def insert() -> None:
                    nonlocal at, state, place
                    while edits[at:at + 1] == "I":
                        state = AFTER[state]
                        out.append((current, place, "I", None, ROLE_OF[state], ""))
                        at, place = at + 1, place + 1

                for conv_id, plan, turn, role, text in zip(*(part[c].to_pylist() for c in (
                        "conv_id", "edits", "turn", "role", "text"))):
                    if plan is not None:
                        current, edits, at, state, place = conv_id, plan, 0, START, 0
                        insert()
                        continue
                    letter, at = edits[at], at + 1
                    if letter != "D":
                        state = AFTER[state] if letter == "R" else KEPT[state, role[0]]
                        out.append((conv_id, place, letter, turn, ROLE_OF[state] if letter == "R" else role, text))
                        place += 1
                    insert()
                columns = zip(*out) if out else [[]] * len(names)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return merged.select("conv_id", "edits", "turn", "role", "text").mapInArrow(edit, schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, its turns as ``role:text`` with newlines between them."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, current = None, None
        for batch in batches:
            ids, digests = [], []
            for conv_id, place, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if place == 0:
                    if state is not None:
                        ids.append(current)
                        digests.append(state.hexdigest())
                    state, current = hashlib.sha256(), conv_id
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            kept = batch.schema.field("conv_id").type
            yield pa.record_batch([pa.array(ids, kept), pa.array(digests, pa.string())], names=["conv_id", "repaired_sha256"])
        if state is not None:
            yield pa.record_batch([pa.array([current], kept), pa.array([state.hexdigest()])],
                                  names=["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, edits and the digest of the repaired text of each conversation; an empty one has the empty text's."""
    plans = staged(plan_repairs(turns), "conversation-plans")
    digests = conversation_digests(apply_repairs(turns, plans)).withColumnRenamed("conv_id", "of")
    return (plans.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))))
