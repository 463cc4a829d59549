"""Interval and as-of joins against brute-force evaluation on random inputs."""

from __future__ import annotations

import datetime
import random

from conftest import ts
from pyspark.sql import functions as F

from tidewater.operators.joins import asof_join, interval_join

T0 = ts("2026-05-04 00:00:00")
MIN_US = 60_000_000


def test_interval_join_matches_all_pairs_filter(spark):
    rng = random.Random(3)
    carts = [(rng.choice([1, 1, 1, 2, 3]), i, rng.randint(0, 240) * MIN_US // 2) for i in range(120)]
    pays = [(rng.choice([1, 1, 2, 3, 4]), 1000 + i, rng.randint(0, 240) * MIN_US // 2) for i in range(120)]
    left = spark.createDataFrame([(u, s, T0 + datetime.timedelta(microseconds=t)) for u, s, t in carts],
                                 "user_id BIGINT, cart_seq BIGINT, cart_at TIMESTAMP")
    right = spark.createDataFrame([(u, s, T0 + datetime.timedelta(microseconds=t)) for u, s, t in pays],
                                  "user_id BIGINT, pay_seq BIGINT, pay_at TIMESTAMP")
    got = {(r["cart_seq"], r["pay_seq"]) for r in interval_join(
        left, right, key="user_id", left_time="cart_at", right_time="pay_at", lower_us=0,
        upper_us=30 * MIN_US).collect()}
    expected = {(c, p) for cu, c, ct in carts for pu, p, pt in pays if cu == pu and ct <= pt <= ct + 30 * MIN_US}
    assert got == expected


def test_asof_join_matches_latest_earlier_version(spark):
    rng = random.Random(5)
    versions = []
    for vid in range(60):
        acct = rng.choice(["a", "a", "a", "b", "c"])
        versions.append((vid, acct, rng.choice(["upsert", "upsert", "delete"]), rng.randint(0, 50) * MIN_US))
    facts = [(i, rng.choice(["a", "b", "c", "d"]), rng.randint(-5, 55) * MIN_US) for i in range(150)]
    vdf = spark.createDataFrame([(v, a, op, T0 + datetime.timedelta(microseconds=t)) for v, a, op, t in versions],
                                "version_id BIGINT, account_id STRING, op STRING, valid_from TIMESTAMP")
    fdf = spark.createDataFrame([(0, i, a, T0 + datetime.timedelta(microseconds=t)) for i, a, t in facts],
                                "partition INT, offset BIGINT, id STRING, timestamp TIMESTAMP")
    for block_rows in (20, 1_000_000):
        spark.conf.set("spark.tidewater.scan.blockRows", str(block_rows))
        try:
            joined = asof_join(fdf, vdf, fact_key="id", version_key="account_id", fact_time="timestamp",
                               version_time="valid_from", version_tiebreak="version_id",
                               fact_order=["partition", "offset"], payload=["op"], total_rows=None)
            got = {r["offset"]: r["vid"] for r in joined.select("offset", F.col("version.tb").alias("vid")).collect()}
        finally:
            spark.conf.unset("spark.tidewater.scan.blockRows")
        for i, acct, t in facts:
            earlier = [(vt, v) for v, a, _, vt in versions if a == acct and vt <= t]
            assert got[i] == (max(earlier)[1] if earlier else None)
