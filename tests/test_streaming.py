"""Streams replayed from files: batch/stream agreement, restarts and keyed state."""

from __future__ import annotations

import datetime
import os
import tempfile
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from conftest import ts
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql import functions as F

from tidewater.plans import ingest
from tidewater.sources.lines import parse_visits
from tidewater.sources.tables import schema_of
from tidewater.streaming.files import run_to_completion, stream_table, write_files
from tidewater.streaming.keyed_state import (PAIR_MEAN_OUTPUT, PAIR_MEAN_STATE, exact_records, keyed_flat_map,
                                             pair_mean_step, running_sum_step)
from tidewater.streaming.windows import windowed_counts

T0 = ts("2019-12-09 05:00:00")


def _one_file_per_row(spark, name: str, rows: list[tuple]) -> str:
    """Write each row as its own file, with rising modification times, so each is one micro-batch."""
    folder = tempfile.mkdtemp(prefix="stream-in-")
    schema = schema_of(name)
    arrow = to_arrow_schema(schema)
    for i, row in enumerate(rows):
        path = os.path.join(folder, f"{name}-{i:04d}.parquet")
        pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, row))], schema=arrow), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
    return folder


def test_native_stream_one_record_per_batch_reproduces_window_counts(spark):
    seconds = "02 01 09 08 04 12 17 16 25".split()
    rows = [(i, T0 + datetime.timedelta(seconds=i), f"zhangsan,2019-12-9 13:00:{s}.888") for i, s in enumerate(seconds)]
    folder = _one_file_per_row(spark, "visit_lines", rows)
    out = tempfile.mkdtemp(prefix="stream-out-")
    lines = spark.readStream.schema(schema_of("visit_lines")).option("maxFilesPerTrigger", "1").parquet(folder)
    counts = windowed_counts(parse_visits(lines).rows, "name", "event_time", "10 seconds", "5 seconds")
    run_to_completion(write_files(counts, f"{out}/t", f"{out}/c"))
    got = {r["window_start"].second: r["cnt"] for r in spark.read.parquet(f"{out}/t").collect()}
    # The stream's last watermark includes the last record itself, so [10, 20) closes too.
    assert got == {0: 5, 10: 3}


def test_keyed_state_stream_equals_batch_and_resumes(spark):
    rows = [(i, 1, v, "t", T0 + datetime.timedelta(seconds=i)) for i, v in enumerate([3, 5, 7, 4, 2, 9])]
    folder = _one_file_per_row(spark, "meter_readings", rows[:4])
    out = tempfile.mkdtemp(prefix="state-out-")

    def run():
        readings = spark.readStream.schema(schema_of("meter_readings")).option("maxFilesPerTrigger", "1") \
            .parquet(folder)
        pairs = keyed_flat_map(readings, "sensor_key", "seq", pair_mean_step, PAIR_MEAN_OUTPUT, PAIR_MEAN_STATE)
        run_to_completion(write_files(pairs, f"{out}/t", f"{out}/c"))

    run()
    # New captures arrive while the job is stopped; the restart continues from the stored state.
    extra = _one_file_per_row(spark, "meter_readings", rows[4:])
    for f in os.listdir(extra):
        os.replace(os.path.join(extra, f), os.path.join(folder, f"late-{f}"))
    run()
    got = sorted((r["group_no"], r["last_seq"], r["avg_reading"]) for r in spark.read.parquet(f"{out}/t").collect())
    assert got == [(1, 1, 4), (2, 3, 5), (3, 5, 5)]


def _move_files(source: str, folder: str) -> None:
    for f in os.listdir(source):
        os.replace(os.path.join(source, f), os.path.join(folder, f.replace("-", "-later-", 1)))


def test_records_of_a_key_need_its_columns_only():
    # Plain columns, as no frame has to be built for each key; the second row is null but for its key.
    seen = pd.Timestamp("2019-12-09 05:00:00")
    columns = {"__copy0": pd.Series([2**53 + 1, 0, 4]), "__copy1": pd.Series(["b", None, "a"]), "__copy2": pd.Series([seen, None, seen]),
               "__copy3": pd.Series([7, 7, 7]), "__nulls": pd.Series(["0000", "1110", "0000"])}
    records = exact_records([columns], ["seq", "action", "at", "user_id"], ["seq"])
    assert records == [{"seq": None, "action": None, "at": None, "user_id": 7}, {"seq": 4, "action": "a", "at": seen, "user_id": 7},
                       {"seq": 2**53 + 1, "action": "b", "at": seen, "user_id": 7}]
    assert all(type(r["user_id"]) is int for r in records)


def test_streamed_running_sum_keeps_nulls_and_large_integers_across_a_restart(spark):
    from tidewater.operators.keyed import rolling_sum

    big = 2**53 + 1
    values = [(7, None), (7, big), (big, 1), (None, 4), (7, None), (7, 2), (None, 5), (big, None)]
    rows = [(i, k, v, "t", T0 + datetime.timedelta(seconds=i)) for i, (k, v) in enumerate(values)]
    folder = _one_file_per_row(spark, "meter_readings", rows[:4])
    out = tempfile.mkdtemp(prefix="sums-out-")

    def run():
        sums = keyed_flat_map(stream_table(spark, folder, "meter_readings"), "sensor_key", "seq",
                              running_sum_step("reading"), "sensor_key BIGINT, seq BIGINT, total BIGINT", "total BIGINT")
        run_to_completion(write_files(sums, f"{out}/t", f"{out}/c"))

    run()
    _move_files(_one_file_per_row(spark, "meter_readings", rows[4:]), folder)
    run()
    got = {r["seq"]: (r["sensor_key"], r["total"]) for r in spark.read.parquet(f"{out}/t").collect()}
    assert got == {0: (7, None), 1: (7, big), 2: (big, 1), 3: (None, 4), 4: (7, big), 5: (7, big + 2), 6: (None, 9),
                   7: (big, 1)}
    batch = rolling_sum(spark.read.schema(schema_of("meter_readings")).parquet(folder), "sensor_key", "seq", "reading", "total")
    assert got == {r["seq"]: (r["sensor_key"], r["total"]) for r in batch.collect()}


def test_streamed_word_count_writes_closed_windows_once_and_resumes(spark):
    from tidewater.plans.streams import run_word_count_job

    names = schema_of("word_lines").names
    lines = [(0, "a B"), (4, "b"), (6, "ΟΔΟΣ"), (7, ""), (8, "a a"), (13, "c"), (30, "end")]
    rows = [tuple({"seq": i, "arrived_at": T0 + datetime.timedelta(seconds=s), "line": line}.get(c) for c in names)
            for i, (s, line) in enumerate(lines)]
    folder = _one_file_per_row(spark, "word_lines", rows[:4])
    out = tempfile.mkdtemp(prefix="words-out-")
    run_word_count_job(spark, folder, out)
    _move_files(_one_file_per_row(spark, "word_lines", rows[4:]), folder)
    run_word_count_job(spark, folder, out)
    got = sorted((r["window_start"].second, r["word"], r["cnt"]) for r in spark.read.parquet(f"{out}/table").collect())
    # The window of the last line stays open.
    assert got == [(0, "a", 1), (0, "b", 2), (5, "a", 2), (5, "οδοσ", 1), (10, "c", 1)]


def test_partitioned_sink_restart_adds_nothing(spark, small):
    base = tempfile.mkdtemp(prefix="sink-")
    for _ in range(2):
        ingest.write_balance_partitions(spark, small, f"{base}/t", f"{base}/c")
    df = spark.read.parquet(f"{base}/t")
    assert df.count() == df.select("partition", "offset").distinct().count()
    assert df.count() == ingest.partitioned_file_sink(spark, small).count()
    assert df.where(F.col("event_date") != F.to_date("timestamp")).count() == 0


def test_line_ingest_restart_is_exactly_once(spark, small):
    base = tempfile.mkdtemp(prefix="ingest-")
    for _ in range(2):
        ingest.ingest_lines(spark, small, f"{base}/t", f"{base}/c")
    df = spark.read.parquet(f"{base}/t")
    assert df.count() == df.select("source", "seq").distinct().count()
    expected = sum(spark.read.parquet(f"{small}/{t}.parquet").count() for t in ingest.LINE_TABLES)
    assert df.count() == expected


def test_stream_table_reads_only_its_table(spark, small):
    stream = stream_table(spark, small, "rule_lines")
    out = tempfile.mkdtemp(prefix="rules-")
    run_to_completion(write_files(stream, f"{out}/t", f"{out}/c"))
    assert spark.read.parquet(f"{out}/t").count() == spark.read.parquet(f"{small}/rule_lines.parquet").count()


def test_exact_window_job_matches_batch_for_any_batching(spark, small):
    from tidewater.plans import visits
    from tidewater.streaming.event_time_job import WindowJobPaths, read_counters, read_outputs, window_batch

    lines = spark.read.parquet(f"{small}/visit_lines.parquet").orderBy("seq").collect()
    # Split the capture into three files of consecutive arrivals.
    chunks = [lines[j * len(lines) // 3:(j + 1) * len(lines) // 3] for j in range(3)]
    folder = tempfile.mkdtemp(prefix="visits-in-")
    schema = schema_of("visit_lines")
    arrow = to_arrow_schema(schema)
    for j, chunk in enumerate(chunks):
        path = os.path.join(folder, f"visit_lines-{j}.parquet")
        pq.write_table(pa.Table.from_pylist([r.asDict() for r in chunk], schema=arrow), path)
        stamp = time.time() - 1000 + j
        os.utime(path, (stamp, stamp))
    base = tempfile.mkdtemp(prefix="visits-job-")
    paths = WindowJobPaths(f"{base}/counts", f"{base}/late", f"{base}/state", f"{base}/rejects", f"{base}/counters")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folder)
    handle = window_batch(paths, size_us=10_000_000, delay_us=5_000_000, parse=parse_visits)
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{base}/ckpt").trigger(availableNow=True).start())
    run_to_completion(query)
    counts, late = read_outputs(spark, paths)
    counters = {r["counter"]: r["rows"] for r in read_counters(spark, paths).collect()}
    expected_counters = {r["counter"]: r["rows"] for r in visits.stage_counters(spark, small).collect()}
    assert counters == expected_counters
    expected_counts = visits.visit_window_count(spark, small)
    expected_late = visits.visit_late_side_output(spark, small)
    assert counts.count() == expected_counts.count()
    assert counts.select(*expected_counts.columns).exceptAll(expected_counts).count() == 0
    assert late.select(*expected_late.columns).exceptAll(expected_late).count() == 0
    assert late.count() == expected_late.count()


def test_ttl_pairs_on_the_data_clock_match_batch(spark, small):
    from tidewater.plans import meters
    from tidewater.streaming.ttl import ttl_pair_means

    readings = stream_table(spark, small, "meter_readings").where(F.col("reading").isNotNull())
    pairs = ttl_pair_means(readings, "sensor_key", "seq", "reading", ttl_ms=1_000, clock="read_at")
    out = tempfile.mkdtemp(prefix="ttl-")
    run_to_completion(write_files(pairs, f"{out}/t", f"{out}/c"))
    got = spark.read.parquet(f"{out}/t").select("sensor_key", "last_seq", "avg_reading")
    expected = meters.count_window_average_ttl(spark, small)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_interval_join_stream_matches_batch(spark, small):
    from tidewater.plans import actions
    from tidewater.sources.lines import parse_actions
    from tidewater.streaming.joins import interval_join_stream

    parsed = parse_actions(stream_table(spark, small, "action_lines"), keep=("arrived_at",)).rows
    carts = parsed.where("action = 'CartAdd'").select("user_id", F.col("seq").alias("cart_seq"),
                                                      F.col("arrived_at").alias("cart_at"))
    pays = parsed.where("action = 'PaymentDone'").select("user_id", F.col("seq").alias("pay_seq"),
                                                         F.col("arrived_at").alias("pay_at"))
    joined = interval_join_stream(carts, pays, key="user_id", left_time="cart_at", right_time="pay_at",
                                  upper="30 minutes", delay="1 hour")
    out = tempfile.mkdtemp(prefix="ij-")
    run_to_completion(write_files(joined.select("user_id", "cart_seq", "pay_seq"), f"{out}/t", f"{out}/c"))
    got = spark.read.parquet(f"{out}/t")
    expected = actions.interval_join_cart_payment(spark, small).select("user_id", "cart_seq", "pay_seq")
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0


def test_three_step_sequence_as_keyed_state_stream(spark, small):
    from tidewater.plans import actions
    from tidewater.sources.lines import parse_actions
    from tidewater.streaming.keyed_state import (THREE_STEP_OUTPUT, THREE_STEP_STATE, keyed_flat_map,
                                                 three_step_sequence_step)

    parsed = parse_actions(stream_table(spark, small, "action_lines")).rows
    step = three_step_sequence_step(("BrowseItem", "CartAdd", "PaymentDone"))
    matches = keyed_flat_map(parsed, "user_id", "seq", step, THREE_STEP_OUTPUT, THREE_STEP_STATE)
    out = tempfile.mkdtemp(prefix="seq3-")
    run_to_completion(write_files(matches, f"{out}/t", f"{out}/c"))
    got = spark.read.parquet(f"{out}/t")
    expected = actions.sequence_match_three_steps(spark, small)
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0


def test_visit_window_job_runner_matches_batch(spark, small):
    from tidewater.plans import streams, visits
    from tidewater.streaming.event_time_job import WindowJobPaths, read_counters, read_outputs

    base = tempfile.mkdtemp(prefix="visit-job-")
    streams.run_visit_window_job(spark, small, base)
    streams.run_visit_window_job(spark, small, base)  # a restart with nothing new adds nothing
    paths = WindowJobPaths(f"{base}/counts", f"{base}/late", f"{base}/state", f"{base}/rejects", f"{base}/counters")
    counts, late = read_outputs(spark, paths)
    expected = visits.visit_window_count(spark, small)
    assert counts.count() == expected.count() and counts.select(*expected.columns).exceptAll(expected).count() == 0
    assert late.count() == visits.visit_late_side_output(spark, small).count()
    counters = {r["counter"]: r["rows"] for r in read_counters(spark, paths).collect()}
    assert counters["read"] == spark.read.parquet(f"{small}/visit_lines.parquet").count()
