"""Record transforms: map, filter, route labels, union, co-map and bounded iteration.

All of them are narrow (no shuffle) except where noted, so they fuse into
one whole-stage-codegen span with the scan that feeds them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Exactly one output row per input row, with the given columns replaced or added."""
    return df.withColumns(columns)


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is true (null counts as false)."""
    return df.where(predicate)


def add_routes(df: DataFrame, routes: dict[str, Column], out: str = "routes") -> DataFrame:
    """Label each row with every route whose condition holds, without separating rows."""
    labels = F.array(*[F.when(cond, F.lit(name)) for name, cond in routes.items()])
    return df.withColumn(out, F.array_compact(labels))


def select_route(df: DataFrame, label: str, col: str = "routes") -> DataFrame:
    """Rows carrying ``label``; a label no row carries gives no rows."""
    return df.where(F.array_contains(F.col(col), F.lit(label)))


def union_all(frames: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """Concatenate inputs of one identical schema, keeping duplicates, tagging the origin.

    A mismatch in column names or types is an error; types are never widened.
    """
    items = list(frames.items())
    first_schema = items[0][1].schema
    for name, frame in items[1:]:
        if frame.schema.simpleString() != first_schema.simpleString():
            raise ValueError(f"input {name!r} has schema {frame.schema.simpleString()}, "
                             f"expected {first_schema.simpleString()}")
    tagged = [frame.select(F.lit(name).alias(tag), *frame.columns) for name, frame in items]
    out = tagged[0]
    for frame in tagged[1:]:
        out = out.unionByName(frame)
    return out


def co_map(left: DataFrame, left_map: list[Column], right: DataFrame, right_map: list[Column]) -> DataFrame:
    """Map two differently typed inputs into one output type; rows are never matched."""
    return left.select(*left_map).unionByName(right.select(*right_map))


def iterate(df: DataFrame, *, step: Callable[[DataFrame], DataFrame] | None,
            leaves: Column, max_rounds: int, round_col: str = "rounds",
            checkpoint_every: int = 4) -> tuple[DataFrame, DataFrame]:
    """A feedback loop: each round emits rows where ``leaves`` holds and feeds the rest back.

    ``step`` transforms the fed-back rows before the next round; ``None`` means
    they return unchanged, in which case nothing can change after the first
    round and the loop stops there.  Returns ``(emitted, unfinished)``:
    emitted rows carry the round that released them, unfinished rows carry
    ``max_rounds``.  Long loops cut their lineage with reliable checkpoints.
    """
    emitted = []
    current = df
    rounds = 1 if step is None else max_rounds
    for r in range(1, rounds + 1):
        emitted.append(current.where(leaves).withColumn(round_col, F.lit(r)))
        current = current.where(~leaves)
        if step is not None:
            current = step(current)
            if r % checkpoint_every == 0:
                current = current.checkpoint()
    out = emitted[0]
    for frame in emitted[1:]:
        out = out.unionByName(frame)
    return out, current.withColumn(round_col, F.lit(max_rounds))


def iterate_sql(df: DataFrame, *, step: dict[str, str], leaves: str, round_col: str = "rounds",
                most_rounds: int = 100) -> DataFrame:
    """A feedback loop as one recursive query: rows change by ``step`` until ``leaves`` holds.

    ``step`` gives the new value of each column that a round changes, as SQL over
    the row's columns.  Every row leaves once, with the number of its rounds (0 if
    it left at once).  Rows that still circulate after ``most_rounds`` are an error.
    """
    spark = df.sparkSession
    # Every row takes part; Spark would otherwise stop a recursion at a million rows.
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    columns = ", ".join(f"`{c}`" for c in df.columns)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    changed = ", ".join(f"cast({step[c]} as {types[c]})" if c in step else f"`{c}`" for c in df.columns)
    return spark.sql(f"""
        WITH RECURSIVE loop({columns}, `{round_col}`) MAX RECURSION LEVEL {most_rounds} AS (
          SELECT {columns}, 0 FROM {{start}}
          UNION ALL SELECT {changed}, `{round_col}` + 1 FROM loop WHERE NOT coalesce({leaves}, false)
        ) SELECT * FROM loop WHERE {leaves}""", start=df)
