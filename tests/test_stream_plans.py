"""The streamed jobs registered without check SQL, against brute-force equivalents."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from tidewater.plans import meters, streams, visits, words
from tidewater.streaming.files import stream_by_arrival


def test_microbatch_window_count_equals_brute_force(spark, small):
    # In one micro-batch nothing is late, and the final
    # watermark (highest event time minus 5 s) closes every window ending at or before it.
    got = streams.visit_window_count_microbatch(spark, small, batches=1)
    rows = visits.parse_visit_lines(spark, small)
    wm = rows.agg(F.max("event_time")).first()[0]
    start = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 10) * 10)
    brute = (rows.groupBy("name", start.alias("window_start")).agg(F.count("*").alias("cnt"))
             .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 10 SECONDS"))
             .where(F.col("window_end") <= F.lit(wm) - F.expr("INTERVAL 5 SECONDS"))
             .select("name", "window_start", "window_end", "cnt"))
    assert got.count() == brute.count()
    assert got.select(*brute.columns).exceptAll(brute).count() == 0


def test_wall_clock_word_count_totals(spark, small):
    got = streams.processing_time_word_count_wall_clock(spark, small).groupBy("word").agg(F.sum("cnt").alias("cnt"))
    total = words.word_count_total(spark, small)
    assert got.exceptAll(total).count() == 0 and total.exceptAll(got).count() == 0


def test_waiting_readings_pair_like_count_windows_unless_they_expire(spark, small, tmp_path):
    readings = stream_by_arrival(spark, small, "meter_readings", f"{tmp_path}/arrivals", 3, "read_at")
    streams.run_expiring_pairs(spark, readings, str(tmp_path), ttl_ms=3_600_000)
    got = spark.read.parquet(f"{tmp_path}/table").select("sensor_key", "last_seq", "avg_reading")
    expected = meters.count_window_average(spark, small).select("sensor_key", "last_seq", "avg_reading")
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0


def test_idle_state_expires_and_live_state_survives_a_restart(spark, tmp_path):
    schema = "sensor_key BIGINT, seq BIGINT, reading BIGINT"

    def run(rows: list[tuple], ttl_ms: int) -> tuple[list, set]:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        streams.run_expiring_pairs(spark, spark.readStream.schema(schema).parquet(f"{tmp_path}/in"), str(tmp_path), ttl_ms)
        state = spark.read.format("statestore").option("path", f"{tmp_path}/checkpoint").option("stateVarName", "pending").load()
        return sorted(map(tuple, spark.read.parquet(f"{tmp_path}/table").collect())), {r["key"]["key"] for r in state.collect()}

    assert run([(1, 1, 10), (2, 2, 5), (2, 3, -8), (3, 4, 1), (3, 5, None)], 15_000) == ([(2, 3, -1)], {1, 3})
    # Sensor 1 waited through the restart.
    assert run([(1, 6, 21)], 15_000) == ([(1, 6, 15), (2, 3, -1)], {3})
    time.sleep(15)
    # Sensor 3 waited too long: the batch that brings only sensor 4 drops its state.
    assert run([(4, 7, 2)], 15_000) == ([(1, 6, 15), (2, 3, -1)], {4})
