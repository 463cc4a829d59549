"""The parallel running-aggregate scan against a direct, single-task evaluation."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators.changelog import materialize, retract_changelog
from tidewater.operators.joins import asof_join
from tidewater.operators.scan import Agg, previous, row_count, running


def _data(spark, n: int = 600, seed: int = 7):
    rng = random.Random(seed)
    rows = []
    for seq in rng.sample(range(10 * n), n):
        # One hot key with about a third of the rows, a few cold keys, a null key and null values.
        key = 1 if rng.random() < 0.35 else rng.choice([2, 3, 4, 5, None])
        value = None if rng.random() < 0.1 else rng.randint(-50, 50)
        rows.append((seq, key, value))
    return spark.createDataFrame(rows, "seq BIGINT, k BIGINT, v BIGINT")


def _aggs():
    return [Agg("s", "sum", F.col("v")), Agg("lo", "min", F.col("v")), Agg("hi", "max", F.col("v")),
            row_count("n"), previous("p", ["seq"], F.col("v"))]


def _direct(df, keys, inclusive):
    def over(agg):
        # The previous row is an earlier one whatever the frame of the scan.
        last = 0 if inclusive and agg.inclusive is None else -1
        w = Window.partitionBy(*keys).orderBy("seq").rowsBetween(Window.unboundedPreceding, last)
        return {"sum": F.sum, "min": F.min, "max": F.max}[agg.op](agg.expr).over(w).alias(agg.name)

    return df.select("*", *[over(a) for a in _aggs()])


def _rows(df):
    return sorted(tuple(r) for r in df.select("seq", "s", "lo", "hi", "n", F.col("p.v")).collect())


def test_keyed_and_global_scans_match_direct_windows(spark):
    df = _data(spark)
    for keys in (["k"], []):
        for inclusive in (True, False):
            for block_rows in (50, 10_000):
                got = running(df, keys, ["seq"], _aggs(), inclusive=inclusive, block_rows=block_rows)
                assert _rows(got) == _rows(_direct(df, keys, inclusive)), (keys, inclusive, block_rows)


def test_scan_result_does_not_depend_on_partitioning(spark):
    df = _data(spark, seed=11)
    base = _rows(running(df, ["k"], ["seq"], _aggs(), block_rows=40))
    for parts in (1, 5, 13):
        assert _rows(running(df.repartition(parts), ["k"], ["seq"], _aggs(), block_rows=40)) == base


@pytest.mark.parametrize("job", ["scan", "as-of join", "folded changelog"])
def test_input_of_a_split_scan_is_computed_once(spark, job):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(4000).selectExpr("id % 3 as k", "id as o", "timestamp_seconds(id) as t", "1L as x") \
        .mapInArrow(count, "k long, o long, t timestamp, x long")
    if job == "scan":
        out = running(rows, ["k"], ["o"], [Agg("s", "sum", F.col("x"))], block_rows=500, total_rows=4000)
        assert out.agg(F.sum("s")).first()[0] == sum(i // 3 + 1 for i in range(4000))
    elif job == "as-of join":
        spark.conf.set("spark.tidewater.scan.blockRows", "500")
        try:
            versions = spark.range(3).selectExpr("id as a", "timestamp_seconds(id * 1000) as f", "id as v", "'n' as name")
            out = asof_join(rows, versions, fact_key="k", version_key="a", fact_time="t", version_time="f",
                            version_tiebreak="v", fact_order=["o"], payload=["name"], total_rows=4003)
            assert out.where("version is not null").count() == sum(i >= 1000 * (i % 3) for i in range(4000))
        finally:
            spark.conf.unset("spark.tidewater.scan.blockRows")
    else:
        changes = retract_changelog(rows, ["k"], ["o"], F.col("x"), "s", block_rows=500, total_rows=4000)
        assert sorted(map(tuple, materialize(changes, ["k", "s"]).collect())) == [(0, 1334), (1, 1333), (2, 1333)]
    assert seen.value == 4000
