"""Keyed operators over arrival order: rolling aggregates and count windows.

A streaming runtime folds each key's records one at a time and emits a
result per record.  These batch forms produce the same rows with the
parallel scan in ``tidewater.operators.scan``, so a key holding a large share
of the input is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scan import DEFAULT_BLOCK_ROWS, Agg, previous, row_count, running


def rolling_sum(df: DataFrame, key: str, order: str, value: str, out: str, **kw) -> DataFrame:
    """Running sum per key, one row per input row (a left fold with addition)."""
    return running(df, [key], [order], [Agg(out, "sum", F.col(value))], **kw)


def rolling_extreme(df: DataFrame, key: str, order: str, value: str, out: str, *, largest: bool,
                    first_of: list[str] = (), **kw) -> DataFrame:
    """Running min or max of ``value``; ``first_of`` columns come from the key's first row."""
    aggs = [Agg(out, "max" if largest else "min", F.col(value))]
    if first_of:
        aggs.append(Agg("__first", "min", F.struct(F.col(order).alias("o"),
                                                   *[F.col(c).alias(c) for c in first_of])))
    scanned = running(df, [key], [order], aggs, **kw)
    for c in first_of:
        scanned = scanned.withColumn(f"first_{c}", F.col(f"__first.{c}"))
    return scanned.drop("__first") if first_of else scanned


def rolling_extreme_by(df: DataFrame, key: str, order: str, value: str, record: list[str], *,
                       largest: bool, out: str = "best", **kw) -> DataFrame:
    """The whole record holding the running min or max of ``value``; the earliest wins ties.

    Adds a struct column ``out`` with ``value``, ``order`` and ``record`` fields.
    """
    if largest:
        # Larger value first, then the smaller order value on ties.
        ranked = F.struct(F.col(value).alias("v"), (-F.col(order)).alias("o"),
                          *[F.col(c).alias(c) for c in record])
        scanned = running(df, [key], [order], [Agg("__best", "max", ranked)], **kw)
        seq_of = -F.col("__best.o")
    else:
        ranked = F.struct(F.col(value).alias("v"), F.col(order).alias("o"), *[F.col(c).alias(c) for c in record])
        scanned = running(df, [key], [order], [Agg("__best", "min", ranked)], **kw)
        seq_of = F.col("__best.o")
    best = F.struct(F.col("__best.v").alias(value), seq_of.alias(order), *[F.col(f"__best.{c}").alias(c) for c in record])
    return scanned.withColumn(out, best).drop("__best")


def count_window_pairs(df: DataFrame, key: str, order: str, value: str, *, size: int = 2,
                       block_rows: int = DEFAULT_BLOCK_ROWS, total_rows: int | None = None) -> DataFrame:
    """Per key, consecutive groups of ``size`` rows in order; a final partial group emits nothing.

    Returns one row per full group: key, ``group_no`` (1, 2, ...), ``last_order``
    (order value of the group's last row) and ``total`` (exact sum of values).
    For ``size == 2`` the pair is read from the previous row directly, with no
    extra shuffle; larger sizes group by ``(key, group_no)``.
    """
    if size == 2:
        scanned = running(df, [key], [order], [row_count("__n"), previous("__prev", [order], F.col(value))],
                          block_rows=block_rows, total_rows=total_rows)
        full = scanned.where(F.col("__n") % 2 == 0)
        return full.select(F.col(key), (F.col("__n") / 2).cast("bigint").alias("group_no"),
                           F.col(order).alias("last_order"), (F.col("__prev.v") + F.col(value)).alias("total"))
    scanned = running(df, [key], [order], [row_count("__n")], block_rows=block_rows, total_rows=total_rows)
    grouped = (scanned.withColumn("group_no", ((F.col("__n") - 1) / size).cast("bigint") + 1)
               .groupBy(key, "group_no")
               .agg(F.count(F.lit(1)).alias("__c"), F.max(order).alias("last_order"), F.sum(value).alias("total")))
    return grouped.where(F.col("__c") == size).drop("__c")


def expiring_pairs(df: DataFrame, key: str, order: str, clock: str, value: str, ttl_us: int) -> DataFrame:
    """Pairs of consecutive values per key where a stored value expires after ``ttl_us``.

    A pending first value is discarded when the key's next row comes more than
    ``ttl_us`` later on ``clock``, which never falls along ``order``; that row then
    starts a new pair.  Returns key, ``last_order`` and ``total`` per completed pair.

    Nothing expires within one stretch of ``ttl_us``.  Stretches are summed up where
    the rows lie, and only these summaries, whose number is bounded by time, are put
    in order by key.  They tell how many values of an unbroken run came before a
    stretch, so the rows themselves are shuffled once, by key and stretch.
    """
    stretch = F.floor(F.unix_micros(clock) / F.lit(ttl_us))
    rows = df.select(F.col(key).alias("k"), stretch.alias("stretch"), F.col(order).alias("o"), F.col(value).alias("x"),
                     F.unix_micros(clock).alias("t"))
    by_key = Window.partitionBy("k").orderBy("stretch")
    summary = rows.groupBy("k", "stretch").agg(F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("n"),
                                               F.max(F.struct("o", "x")).alias("pending"))
    broken = F.coalesce(F.col("first") - F.lag("last").over(by_key) > F.lit(ttl_us), F.lit(True))
    runs = summary.select("k", "stretch", "n", broken.cast("int").alias("starts"), F.lag("pending").over(by_key).alias("pending")) \
        .withColumn("run", F.sum("starts").over(by_key))
    earlier = Window.partitionBy("k", "run").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = runs.select("k", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                         F.col("pending.x").alias("waiting"))
    within = Window.partitionBy("k", "stretch").orderBy("o")
    placed = rows.join(before, ["k", "stretch"]).select(
        "k", "o", "x", (F.col("before") + F.row_number().over(within)).alias("place"),
        F.lag("x").over(within).alias("previous"), "waiting")
    return placed.where(F.col("place") % 2 == 0).select(
        F.col("k").alias(key), F.col("o").alias("last_order"), (F.coalesce("previous", "waiting") + F.col("x")).alias("total"))


def half_toward_zero(column: str) -> Column:
    """``column / 2`` truncated toward zero, exact in 64-bit integers (7+4 -> 5, -7-4 -> -5)."""
    return F.expr(f"`{column}` div 2")


def rolling_reduce(df: DataFrame, key: str, order: str, value: str, fn, out_type: str = "BIGINT") -> DataFrame:
    """Left fold of ``fn(acc, value)`` per key in ``order``, emitting every step.

    For arbitrary Python reducers; built-in associative reducers (sum, min,
    max) should use ``rolling_sum`` / ``rolling_extreme``, which run as a
    parallel scan.  Output: key, order and ``reduced``.
    """
    from tidewater.streaming.keyed_state import keyed_flat_map

    def step(k, state, row):
        acc = row[value] if state is None else fn(state[0], row[value])
        return (acc,), [(k, row[order], acc)]

    key_type = df.schema[key].dataType.simpleString()
    order_type = df.schema[order].dataType.simpleString()
    return keyed_flat_map(df, key, order, step, f"`{key}` {key_type}, `{order}` {order_type}, reduced {out_type}",
                          f"acc {out_type}")
