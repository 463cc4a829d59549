"""Keyed running aggregates in arrival order that stay parallel under skew.

A streaming runtime computes a keyed running aggregate by folding each key's
records one by one.  The batch equivalent is a window function
``agg(x) over (partition by key order by seq rows unbounded preceding)``,
but that puts every row of a key into one task: a key holding a third of
the data, or a scan with no key at all (a global watermark, a global
changelog), would run on a single core.

``running`` evaluates the same result as a two-level parallel prefix scan:

1. Split the order column into as many ranges as there are shuffle partitions
   (approximate quantiles, so uneven order values still give even blocks).
2. Keys with more rows than such a range ("hot" keys) are split by the
   ranges; every other key stays whole.  There are fewer hot keys than ranges,
   so their list is broadcast.
3. Each (key, block) group computes its local running aggregate with a
   window function; each hot group also contributes one total row.
4. The totals of earlier blocks of the same key are combined into a carry,
   joined back, and merged into the local values.

The rows are shuffled once.  As several steps read them, they are first written to
the shared folder, so that what made them, such as parsing, runs once.  An input of
up to ``block_rows`` rows isn't split and isn't written.

Only associative aggregates are supported: ``sum``, ``min`` and ``max`` over
any orderable expression (structs included).  With them one can express
counts, running extrema, arg-min/arg-max with tie rules, "previous row"
(the max of ``struct(order..., value)`` over an exclusive frame), first
values and segment numbers.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import staged

DEFAULT_BLOCK_ROWS = None
# Rows up to which an input stays whole when the caller does not say; the session setting below overrides it.
BLOCK_ROWS = 1_000_000
BLOCK_ROWS_CONF = "spark.tidewater.scan.blockRows"

_BLK = "__blk"
_HOT = "__hot"


@dataclass(frozen=True)
class Agg:
    """One running aggregate: output column, operator and input expression.

    ``inclusive`` overrides the frame of the scan for this aggregate.
    """

    name: str
    op: str  # "sum", "min" or "max"
    expr: Column
    inclusive: bool | None = None

    def __post_init__(self):
        if self.op not in ("sum", "min", "max"):
            raise ValueError(f"unsupported running aggregate {self.op!r}")


def _apply(op: str, col: Column) -> Column:
    return {"sum": F.sum, "min": F.min, "max": F.max}[op](col)


def _combine(op: str, carry: Column, local: Column) -> Column:
    if op == "sum":
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    if op == "min":
        return F.least(carry, local)
    return F.greatest(carry, local)


def _numeric(col: str, df: DataFrame) -> Column:
    """The order column as a double, for range splitting."""
    dtype = df.schema[col].dataType.typeName()
    if dtype in ("timestamp", "timestamp_ntz"):
        return F.unix_micros(F.col(col).cast("timestamp")).cast("double")
    if dtype == "date":
        return F.unix_date(F.col(col)).cast("double")
    return F.col(col).cast("double")


def _range_splits(df: DataFrame, order_col: str, blocks: int) -> list[float]:
    """Approximate quantile boundaries of the order column (at most ``blocks - 1``)."""
    probs = [i / blocks for i in range(1, blocks)]
    # The sketch must resolve ranks finer than one block.
    accuracy = max(10_000, 20 * blocks)
    row = df.select(F.percentile_approx(_numeric(order_col, df), probs, accuracy).alias("q")).first()
    values = sorted({float(v) for v in (row["q"] or []) if v is not None})
    return values


def _with_block(df: DataFrame, order_col: str, splits: list[float]) -> DataFrame:
    """Add the index of the order range holding each row (binary search in the JVM)."""
    if not splits:
        return df.withColumn(_BLK, F.lit(0))
    from pyspark.ml.feature import Bucketizer

    bucketizer = Bucketizer(splits=[float("-inf"), *splits, float("inf")],
                            inputCol="__blk_in", outputCol="__blk_out", handleInvalid="keep")
    with_in = df.withColumn("__blk_in", _numeric(order_col, df))
    return bucketizer.transform(with_in).withColumn(_BLK, F.col("__blk_out").cast("int")) \
        .drop("__blk_in", "__blk_out")


def running(df: DataFrame, keys: list[str], order: list[str], aggs: list[Agg], *,
            inclusive: bool = True, block_rows: int | None = DEFAULT_BLOCK_ROWS,
            total_rows: int | None = None) -> DataFrame:
    """Add running aggregates per key in ``order``; one output row per input row.

    ``inclusive`` selects the frame: up to and including the current row, or
    strictly earlier rows only (then the first row of a key gets null, and a
    ``sum`` over no rows is null).  ``order`` must be a unique ordering within
    a key; its first column is used to cut blocks.  Inputs of up to ``block_rows``
    rows are not cut; it defaults to the session setting ``spark.tidewater.scan.blockRows`` (1,000,000).
    """
    keys = list(keys)
    order = list(order)
    if block_rows is None:
        block_rows = int(df.sparkSession.conf.get(BLOCK_ROWS_CONF, str(BLOCK_ROWS)))
    if total_rows is None:
        total_rows = df.count()

    def local(agg: Agg, part: list[str]) -> Column:
        """The aggregate within one group of rows."""
        last = Window.currentRow if (inclusive if agg.inclusive is None else agg.inclusive) else -1
        window = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
        return _apply(agg.op, agg.expr).over(window)

    if total_rows <= block_rows:
        return df.select("*", *[local(a, keys).alias(a.name) for a in aggs])

    df = staged(df, "scan")
    blocks = max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    splits = _range_splits(df, order[0], blocks)
    blocked = _with_block(df, order[0], splits)

    # Keys as plain non-null columns (value or type default, plus a null flag), so the
    # carry join and the window share one hash partitioning and need one shuffle.
    surrogate = []
    for i, k in enumerate(keys):
        dtype = blocked.schema[k].dataType
        blocked = blocked.withColumn(f"__sk{i}", F.coalesce(F.col(k), _default(dtype))) \
            .withColumn(f"__sn{i}", F.col(k).isNull())
        surrogate += [f"__sk{i}", f"__sn{i}"]

    if keys:
        # Fewer keys than blocks can be hot, so this side is small.
        hot = (blocked.groupBy(*surrogate).count().where(F.col("count") > total_rows // blocks)
               .select(*[F.col(c).alias(f"__h{c}") for c in surrogate], F.lit(True).alias("__hm")))
        on = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"__h{c}") for c in surrogate])
        tagged = (blocked.join(F.broadcast(hot), on=on, how="left")
                  .withColumn(_HOT, F.coalesce(F.col("__hm"), F.lit(False)))
                  .drop("__hm", *[f"__h{c}" for c in surrogate]))
        tagged = tagged.withColumn(_BLK, F.when(F.col(_HOT), F.col(_BLK)).otherwise(F.lit(0)))
    else:
        tagged = blocked.withColumn(_HOT, F.lit(True))

    part = surrogate + [_BLK]
    totals = (tagged.where(F.col(_HOT)).groupBy(*part)
              .agg(*[_apply(a.op, a.expr).alias(f"__tot_{i}") for i, a in enumerate(aggs)]))
    carry_window = (Window.partitionBy(*surrogate) if keys else Window.partitionBy()).orderBy(_BLK) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*[F.col(c).alias(f"__ck{i}") for i, c in enumerate(part)],
                          *[_apply(a.op, F.col(f"__tot_{i}")).over(carry_window).alias(f"__carry_{i}")
                            for i, a in enumerate(aggs)])
    if not keys:
        # One row per block, and no more blocks than shuffle partitions.
        carry = F.broadcast(carry)
    on = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"__ck{i}") for i, c in enumerate(part)])
    joined = tagged.join(carry, on=on, how="left").drop(*[f"__ck{i}" for i in range(len(part))])

    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[_combine(a.op, F.col(f"__carry_{i}"), local(a, part)).alias(a.name)
          for i, a in enumerate(aggs)],
    )
    return out


def _default(dtype) -> Column:
    """A non-null stand-in value of ``dtype`` for null keys (the null flag tells them apart)."""
    name = dtype.typeName()
    if name in ("string", "varchar", "char"):
        return F.lit("")
    if name == "binary":
        return F.lit(bytearray())
    if name == "boolean":
        return F.lit(False)
    if name in ("timestamp", "timestamp_ntz", "date"):
        return F.lit(0).cast("timestamp").cast(dtype)
    return F.lit(0).cast(dtype)


def previous(name: str, order: list[str], value: Column) -> Agg:
    """The value of the previous row as ``max(struct(order, value))`` over earlier rows."""
    return Agg(name, "max", F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], value.alias("v")), False)


def row_count(name: str) -> Agg:
    """Running row number (inclusive) or number of earlier rows (exclusive)."""
    return Agg(name, "sum", F.lit(1).cast("bigint"))
