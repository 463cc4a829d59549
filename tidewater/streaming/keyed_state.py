"""Keyed state for caller-supplied functions, in batch and in Structured Streaming.

``keyed_flat_map`` runs ``step(key, state, row) -> (state, outputs)`` over each
key's rows in arrival order.  ``state`` is a nullable value the function
reads, replaces or clears (by returning ``None``); ``outputs`` is a list of
output tuples.  This is the general escape hatch for per-key logic that no
built-in aggregate expresses; operators that have an associative form (the
rolling aggregates, count windows) use the parallel scan instead.

* Batch: rows are hash-partitioned by key, sorted by ``(key, order)`` inside
  each partition and streamed through ``mapInPandas`` in Arrow batches, so a
  key's rows are never materialised as one group; the state is carried
  across batches of the same partition.
* Stream: ``groupBy(key).applyInPandasWithState`` keeps the state in Spark's
  state store between micro-batches; rows of one key within a micro-batch
  are processed in ``order``.  The state survives restarts through the
  query's checkpoint.  Spark hands a key's rows of one micro-batch over in
  no particular order, so they are gathered and sorted in the Python
  worker: bound the micro-batch size (``maxFilesPerTrigger``,
  ``maxOffsetsPerTrigger``) so that a hot key's share of one batch fits in
  memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import IntegralType, StructType

Step = Callable[[Any, Any, dict], "tuple[Any, list[tuple]]"]


def with_null_marks(df: DataFrame, key: str) -> DataFrame:
    """``key``, a copy of every column and a text that marks the null ones, for ``exact_records``.

    pandas turns an integer column that holds a null into floats, which lose
    digits beyond 2**53; the copies of integer columns therefore hold 0 for null.
    """
    copies = [F.coalesce(f.name, F.lit(0).cast(f.dataType)) if isinstance(f.dataType, IntegralType) else F.col(f.name)
              for f in df.schema.fields]
    marks = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in df.columns])
    return df.select(key, *[c.alias(f"__copy{i}") for i, c in enumerate(copies)], marks.alias("__nulls"))


def exact_records(batches: Iterator[pd.DataFrame], columns: list[str], order: list[str]) -> list[dict]:
    """The rows that ``with_null_marks`` prepared as records in ``order``: integers exact, nulls ``None``."""
    records = []
    for batch in batches:
        # Most keys have few rows in a batch, so the cost of each pandas call counts: one a column, none a frame.
        copies = [batch[f"__copy{i}"].tolist() for i in range(len(columns))]
        for marks, *values in zip(batch["__nulls"].tolist(), *copies):
            records.append({c: None if null == "1" else value for c, null, value in zip(columns, marks, values)})
    # Nulls first, as Spark sorts them.
    return sorted(records, key=lambda rec: [(rec[c] is not None, rec[c]) for c in order])


def keyed_flat_map(df: DataFrame, key: str, order: str | list[str], step: Step, output_schema: str | StructType,
                   state_schema: str | StructType, *, partitions: int | None = None) -> DataFrame:
    """Run ``step`` per key over rows in ``order``; works on batch and streaming DataFrames.

    ``state_schema`` describes the state value (a tuple of its fields); it is
    used by the streaming form, where Spark stores it between micro-batches.
    """
    out_schema = StructType.fromDDL(output_schema) if isinstance(output_schema, str) else output_schema
    st_schema = StructType.fromDDL(state_schema) if isinstance(state_schema, str) else state_schema
    out_cols = [f.name for f in out_schema.fields]
    order_cols = [order] if isinstance(order, str) else list(order)

    if df.isStreaming:
        columns = df.columns

        def per_group(keys: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
            current = tuple(state.get) if state.exists else None
            emitted: list[tuple] = []
            for rec in exact_records(batches, columns, order_cols):
                current, outs = step(rec[key], current, rec)
                emitted.extend(outs)
            if current is None:
                if state.exists:
                    state.remove()
            else:
                state.update(tuple(current))
            yield pd.DataFrame(emitted, columns=out_cols, dtype=object)

        return with_null_marks(df, key).groupBy(key).applyInPandasWithState(
            per_group, out_schema, st_schema, "append", GroupStateTimeout.NoTimeout)

    arrow_schema = to_arrow_schema(out_schema)

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Arrow rows keep 64-bit integers exact and nulls as None.
        current_key: Any = object()
        current = None
        for batch in batches:
            emitted: list[dict] = []
            for rec in batch.to_pylist():
                k = rec[key]
                if k != current_key:
                    current_key, current = k, None
                current, outs = step(k, current, rec)
                emitted.extend(dict(zip(out_cols, o)) for o in outs)
            yield pa.RecordBatch.from_pylist(emitted, schema=arrow_schema)

    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ordered = df.repartition(int(n), key).sortWithinPartitions(key, *order_cols)
    return ordered.mapInArrow(per_partition, out_schema)


def pair_mean_step(key, state, row) -> tuple[Any, list[tuple]]:
    """Keyed-state count window of two: store the first value, emit the truncated mean of the pair.

    State: ``(count, total, group_no)``; output: ``(key, group_no, seq, mean)``.
    Null readings are skipped.
    """
    value = row["reading"]
    if value is None:
        return state, []
    count, total, groups = state if state is not None else (0, 0, 0)
    count, total = count + 1, total + value
    if count < 2:
        return (count, total, groups), []
    mean = abs(total) // 2 * (1 if total >= 0 else -1)
    return (0, 0, groups + 1), [(int(key), groups + 1, int(row["seq"]), mean)]


PAIR_MEAN_OUTPUT = "sensor_key BIGINT, group_no BIGINT, last_seq BIGINT, avg_reading BIGINT"
PAIR_MEAN_STATE = "count BIGINT, total BIGINT, groups BIGINT"


def running_sum_step(value: str):
    """A keyed step emitting ``(key, seq, running sum)`` per row; a null adds nothing to the sum.

    As in the batch form, the sum is null until the key's first value.
    """
    def step(key, state, row):
        v = row[value]
        if v is not None:
            state = ((state[0] if state is not None else 0) + v,)
        return state, [(key, row["seq"], state[0] if state is not None else None)]

    return step


def three_step_sequence_step(pattern: tuple[str, str, str]):
    """A keyed step keeping the last two actions; emits ``(key, first_seq, last_seq)`` on a match."""
    a, b, c = pattern

    def step(key, state, row):
        prev2, prev2_seq, prev1, prev1_seq = state if state is not None else (None, None, None, None)
        out = [(key, prev2_seq, row["seq"])] if (prev2, prev1, row["action"]) == (a, b, c) else []
        return (prev1, prev1_seq, row["action"], row["seq"]), out

    return step


THREE_STEP_OUTPUT = "user_id BIGINT, first_seq BIGINT, last_seq BIGINT"
THREE_STEP_STATE = "a2 STRING, s2 BIGINT, a1 STRING, s1 BIGINT"
