"""The rule-driven pattern job as a stream, and reading its keyed state back as a table.

Actions are keyed by user; the keyed state holds the user's previous action
(and its seq).  Each micro-batch emits (previous, current) pairs, which
``foreachBatch`` joins to the rule versions stored so far and appends the
matches to the output.  Rules are read fresh for every micro-batch, so a
rule stored before a batch governs the actions in it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import attach_versions
from tidewater.streaming.keyed_state import keyed_flat_map

PAIR_OUTPUT = "seq BIGINT, user_id BIGINT, prev_action STRING, action STRING"
PREVIOUS_STATE = "last_action STRING, last_seq BIGINT"


def previous_action_step(key, state, row):
    """Keep the user's last action; emit (seq, user, previous action, action) for every action."""
    prev = state[0] if state is not None else None
    out = [(row["seq"], key, prev, row["action"])] if state is not None else []
    return (row["action"], row["seq"]), out


def action_pairs(actions: DataFrame) -> DataFrame:
    """Consecutive (previous, current) actions per user, from keyed state."""
    return keyed_flat_map(actions, "user_id", "seq", previous_action_step, PAIR_OUTPUT, PREVIOUS_STATE)


def match_batch(rules: Callable[[], DataFrame], out_path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch``: attach the rule in force to each pair and append the matches.

    Output rows are keyed by ``seq``; a replayed batch overwrites its own
    files (one folder per batch id), so nothing is appended twice.
    """
    def handle(pairs: DataFrame, batch_id: int) -> None:
        attached = attach_versions(pairs, rules(), "seq", "valid_until_seq",
                                   ["first_action", "second_action"], prefix="rule_")
        hits = attached.where((F.col("prev_action") == F.col("rule_first_action"))
                              & (F.col("action") == F.col("rule_second_action")))
        hits.select("seq", "user_id", F.col("rule_first_action").alias("first_action"),
                    F.col("rule_second_action").alias("second_action"), "rule_seq") \
            .write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    return handle


def read_keyed_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The keyed state of a stateful query, read from its checkpoint as a table."""
    return spark.read.format("statestore").load(checkpoint)
