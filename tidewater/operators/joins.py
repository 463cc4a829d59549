"""Joins a streaming application needs and Spark lacks as one operator.

* ``attach_versions``: give each fact the one versioned row in force at its
  position on a global order (a rule broadcast to all keys, replaced by the
  next version).  Small version tables are broadcast after a size check;
  larger ones use a global running "last version" over the merged stream.
* ``asof_join``: per key, the version with the largest (time, tiebreak) at or
  before each fact's time (temporal table join).  Runs as a keyed running
  maximum over the merged stream, so hot keys are split like any scan.
* ``interval_join``: equi-join with a bounded time difference.  Rows are
  bucketed by time so a hot key is spread over many join tasks.
* ``lookup_join``: enrich facts from a dimension table.  Adaptive execution
  broadcasts the dimension once its size in bytes is known to be small, and
  otherwise splits skewed keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import Agg, running

# Broadcast a version table for a range join only up to this many rows.
MAX_BROADCAST_VERSIONS = 1_000


def attach_versions(facts: DataFrame, versions: DataFrame, order: str, until: str,
                    payload: list[str], prefix: str = "") -> DataFrame:
    """Attach the version in force at each fact's ``order`` value.

    ``versions`` holds ``order`` (where the version starts; unique integer
    positions such as arrival sequence numbers), ``until`` (where the next
    one starts, null for the last) and ``payload`` columns.  A version
    starting at ``v`` governs facts with ``v < order < until``.
    Output: the fact columns, then ``prefix + order`` and the payload of the
    version (nulls when none precedes the fact).
    """
    vcount = versions.count()
    renamed = versions.select(F.col(order).alias(f"{prefix}{order}"), F.col(until).alias("__until"),
                              *[F.col(c).alias(f"{prefix}{c}") for c in payload])
    out_cols = [f"{prefix}{order}", *[f"{prefix}{c}" for c in payload]]
    if vcount <= MAX_BROADCAST_VERSIONS:
        # Few versions: find each fact's version by binary search over the sorted
        # version starts (JVM-side), then an equi-join on the version index with
        # the broadcast version table; no nested-loop comparison per fact.
        starts = sorted(r[0] for r in renamed.select(f"{prefix}{order}").collect())
        if not starts:
            return facts.select("*", *[F.lit(None).cast(renamed.schema[c].dataType).alias(c) for c in out_cols])
        ranks = F.create_map(*[x for i, v in enumerate(starts) for x in (F.lit(v), F.lit(i + 1))])
        indexed = renamed.withColumn("__vi", ranks[F.col(f"{prefix}{order}")])
        located = _locate(facts, order, starts)
        joined = located.join(F.broadcast(indexed), located["__vi"] == indexed["__vi"], "left")
        inside = indexed["__until"].isNull() | (located[order] < indexed["__until"])
        return joined.select(*[located[c] for c in facts.columns],
                             *[F.when(inside, indexed[c]).alias(c) for c in out_cols])
    # Merged stream: every row sees the latest version at or before it.
    version_struct = F.struct(F.col(f"{prefix}{order}").cast("bigint").alias("o"),
                              *[F.col(f"{prefix}{c}").alias(c) for c in payload])
    version_rows = renamed.select(F.col(f"{prefix}{order}").alias(order), version_struct.alias("__v"),
                                  F.lit(True).alias("__is_v"))
    vtype = version_rows.schema["__v"].dataType
    fact_rows = facts.select("*", F.lit(None).cast(vtype).alias("__v"), F.lit(False).alias("__is_v"))
    merged = fact_rows.unionByName(version_rows, allowMissingColumns=True)
    scanned = running(merged, [], [order], [Agg("__in_force", "max", F.col("__v"))])
    kept = scanned.where(~F.col("__is_v"))
    return kept.select(*facts.columns, F.col("__in_force.o").alias(f"{prefix}{order}"),
                       *[F.col(f"__in_force.{c}").alias(f"{prefix}{c}") for c in payload])


def _locate(facts: DataFrame, order: str, starts: list) -> DataFrame:
    """Add ``__vi``: how many version starts lie strictly below each fact's ``order`` value."""
    if not starts:
        return facts.withColumn("__vi", F.lit(0))
    from pyspark.ml.feature import Bucketizer

    # A version starting at v governs values above v, so each split sits just above its start.
    splits = [float("-inf")] + [float(v) + 0.5 for v in starts] + [float("inf")]
    with_in = facts.withColumn("__vi_in", F.col(order).cast("double"))
    out = Bucketizer(splits=splits, inputCol="__vi_in", outputCol="__vi_out").transform(with_in)
    return out.withColumn("__vi", F.col("__vi_out").cast("int")).drop("__vi_in", "__vi_out")


def asof_join(facts: DataFrame, versions: DataFrame, *, fact_key: str, version_key: str,
              fact_time: str, version_time: str, version_tiebreak: str, fact_order: list[str],
              payload: list[str], recorded_time: str | None = None, total_rows: int | None = None) -> DataFrame:
    """Left as-of join: per key, the version with the largest (time, tiebreak) at or before the fact.

    A version starting exactly at the fact's time counts.  ``fact_order``
    columns make fact rows unique within a key.  Adds a struct column
    ``version`` with ``version_time``, ``version_tiebreak`` and ``payload``
    fields (null when no version precedes the fact).

    With ``recorded_time``, the time at which a version became known, a second
    struct ``known_version`` is the version that this join would have found at the
    fact's time, when later recorded ones didn't exist yet.  Both come from one
    pass: a version takes part from the later of its two times on, but still
    ranks by ``version_time``.
    """
    key = "__k"
    vstruct = F.struct(F.unix_micros(F.col(version_time)).alias("t"), F.col(version_tiebreak).alias("tb"),
                       *[F.col(c).alias(c) for c in payload])
    starts = F.unix_micros(F.col(version_time))
    if recorded_time is not None:
        # Two rows a version: one where it becomes valid and one where it is known as well.
        known = F.greatest(starts, F.unix_micros(F.col(recorded_time)))
        versions = versions.withColumn("__start", F.explode(F.array(
            F.struct(starts.alias("t"), F.lit(False).alias("known")), F.struct(known.alias("t"), F.lit(True).alias("known")))))
        starts = F.col("__start.t")
    ver = versions.select(F.col(version_key).alias(key), starts.alias("__t"), F.lit(0).alias("__side"),
                          F.array(F.col(version_tiebreak).cast("bigint")).alias("__i"), vstruct.alias("__v"),
                          *([F.col("__start.known").alias("__known")] if recorded_time is not None else []))
    fact = facts.select(*[F.col(c) for c in facts.columns], F.col(fact_key).alias(key),
                        F.unix_micros(F.col(fact_time)).alias("__t"), F.lit(1).alias("__side"),
                        F.array(*[F.col(c).cast("bigint") for c in fact_order]).alias("__i"),
                        F.lit(None).cast(vstruct_type(versions, version_time, version_tiebreak, payload)).alias("__v"))
    merged = fact.unionByName(ver, allowMissingColumns=True)
    found = [Agg("version", "max", F.col("__v"))]
    if recorded_time is not None:
        found.append(Agg("known_version", "max", F.when(F.col("__known"), F.col("__v"))))
    scanned = running(merged, [key], ["__t", "__side", "__i"], found, total_rows=total_rows)
    return scanned.where(F.col("__side") == 1).select(*facts.columns, *[agg.name for agg in found])


def vstruct_type(versions: DataFrame, version_time: str, tiebreak: str, payload: list[str]) -> str:
    fields = ["t:bigint", f"tb:{versions.schema[tiebreak].dataType.simpleString()}"]
    fields += [f"`{c}`:{versions.schema[c].dataType.simpleString()}" for c in payload]
    return "struct<" + ",".join(fields) + ">"


def interval_join(left: DataFrame, right: DataFrame, *, key: str, left_time: str, right_time: str,
                  lower_us: int, upper_us: int) -> DataFrame:
    """Inner join on ``key`` with ``left_time + lower <= right_time <= left_time + upper``.

    Left rows fall in one time bucket of width ``upper - lower``; each right
    row is copied into the (at most two) buckets its matching left rows can
    occupy, and the join runs on ``(key, bucket)``.  Column names of the two
    sides must differ except for ``key``.
    """
    width = max(1, upper_us - lower_us)
    lt = F.unix_micros(F.col(left_time))
    rt = F.unix_micros(F.col(right_time))
    lb = left.withColumn("__b", F.floor(lt / F.lit(width)).cast("bigint"))
    first = F.floor((rt - F.lit(upper_us)) / F.lit(width)).cast("bigint")
    last = F.floor((rt - F.lit(lower_us)) / F.lit(width)).cast("bigint")
    rb = right.withColumn("__b", F.explode(F.sequence(first, last))).withColumnRenamed(key, "__rk")
    cond = (lb[key] == rb["__rk"]) & (lb["__b"] == rb["__b"])
    joined = lb.join(rb, on=cond, how="inner")
    diff = F.unix_micros(rb[right_time]) - F.unix_micros(lb[left_time])
    joined = joined.where((diff >= F.lit(lower_us)) & (diff <= F.lit(upper_us)))
    return joined.select(*[lb[c] for c in left.columns], *[rb[c] for c in right.columns if c != key])


def lookup_join(facts: DataFrame, dim: DataFrame, on: list[tuple[str, str]], how: str = "left") -> DataFrame:
    """Join facts to a dimension by pairs of column names."""
    return facts.join(dim, on=reduce(lambda a, b: a & b, [facts[f] == dim[d] for f, d in on]), how=how)


def latest_per_key(df: DataFrame, keys: list[str], rank: list[Column | str], cols: list[str]) -> DataFrame:
    """Per key, the row with the largest ``rank`` (two-phase aggregate, no sort)."""
    ranks = [(F.col(r) if isinstance(r, str) else r).alias(f"__r{i}") for i, r in enumerate(rank)]
    best = F.max(F.struct(*ranks, *[F.col(c).alias(c) for c in cols])).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in cols])
