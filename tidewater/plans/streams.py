"""Jobs that run as real Structured Streaming queries over the captured tables.

Each job replays a captured table as a file stream, runs until the input is
drained (``availableNow``), and returns the sink's final contents.  Output
and checkpoint folders are fresh under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import tokens_lower
from tidewater.session import fresh_path
from tidewater.sinks.files import overwrite_each_batch
from tidewater.sources.lines import parse_visits
from tidewater.streaming.files import run_to_completion, stream_by_arrival, stream_table, write_files
from tidewater.streaming.ttl import expiring_pair_means, expiring_state
from tidewater.streaming.windows import (arrival_windowed_token_counts, clock_windowed_token_counts,
                                         windowed_counts)


# Micro-batches that a capture is replayed in, so that no task sorts a hot key's whole history.
BATCHES = 4


def visit_window_count_microbatch(spark: SparkSession, folder: str, batches: int = BATCHES) -> DataFrame:
    """Visit counts per name and 10 s window from a micro-batch stream with a 5 s watermark.

    The watermark moves only between micro-batches, so the result depends on
    how the input is batched.  Each of the ``batches`` holds the lines that arrived
    next, however the captured files were written.
    """
    base = fresh_path(spark, "visit_window_count_microbatch")
    lines = stream_by_arrival(spark, folder, "visit_lines", f"{base}/arrivals", batches)
    rows = parse_visits(lines).rows
    counts = windowed_counts(rows, "name", "event_time", "10 seconds", "5 seconds")
    run_to_completion(write_files(counts, f"{base}/table", f"{base}/checkpoint", name="visit_windows"))
    return spark.read.parquet(f"{base}/table")


def processing_time_word_count_wall_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased word counts per 5 s window of the job's own clock, as a complete-mode stream."""
    base = fresh_path(spark, "processing_time_word_count")
    lines = stream_table(spark, folder, "word_lines")
    counts = clock_windowed_token_counts(lines, tokens_lower(F.col("line")), "5 seconds")
    # Complete mode: every micro-batch carries the whole result and replaces the table.
    query = (counts.writeStream.outputMode("complete").foreachBatch(overwrite_each_batch(f"{base}/table"))
             .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    run_to_completion(query)
    return spark.read.parquet(f"{base}/table")


def run_word_count_job(spark: SparkSession, folder: str, base: str, delay: str = "5 seconds",
                       max_files_per_trigger: int | None = None) -> None:
    """Count lower-cased words per 5 s window of the capture clock; closed windows go to ``base/table``.

    Progress and open windows live in ``base/checkpoint``: a later run with the
    same ``base`` goes on with the lines captured since.
    """
    lines = stream_table(spark, folder, "word_lines", max_files_per_trigger)
    counts = arrival_windowed_token_counts(lines, tokens_lower(F.col("line")), "5 seconds", delay)
    run_to_completion(write_files(counts, f"{base}/table", f"{base}/checkpoint", name="word_windows"))


def run_expiring_pairs(spark: SparkSession, readings: DataFrame, base: str, ttl_ms: int = 1_000) -> None:
    """Pairwise means of a stream of readings in ``base/table``; one that waits for its pair expires after the TTL.

    Waiting readings live in ``base/checkpoint``: a later run with the same
    ``base`` pairs them with readings captured since, unless they expired.
    """
    with expiring_state(spark):
        query = write_files(expiring_pair_means(readings, "sensor_key", "seq", "reading", ttl_ms),
                            f"{base}/table", f"{base}/checkpoint", name="ttl_pairs")
    run_to_completion(query)


def state_ttl_wall_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise reading means per sensor from a stream whose pending state expires after 1 s of wall time."""
    base = fresh_path(spark, "state_ttl_wall_clock")
    run_expiring_pairs(spark, stream_by_arrival(spark, folder, "meter_readings", f"{base}/arrivals", BATCHES, "read_at"), base)
    return spark.read.parquet(f"{base}/table")


def run_pattern_job(spark: SparkSession, folder: str, base: str, lines: DataFrame | None = None) -> None:
    """Run the streaming pattern job over the captured actions; matches go to ``base/matches``.

    ``lines`` is the stream of action lines and defaults to the captured files.
    """
    from tidewater.plans.actions import rules
    from tidewater.sources.lines import parse_actions
    from tidewater.streaming.patterns import action_pairs, match_batch

    acts = parse_actions(lines if lines is not None else stream_table(spark, folder, "action_lines")).rows
    query = (action_pairs(acts).writeStream
             .foreachBatch(match_batch(lambda: rules(spark, folder), f"{base}/matches"))
             .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    run_to_completion(query)


def read_job_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's last action, read from the keyed state in the pattern job's checkpoint."""
    from tidewater.streaming.patterns import read_keyed_state

    base = fresh_path(spark, "pattern_job")
    run_pattern_job(spark, folder, base, stream_by_arrival(spark, folder, "action_lines", f"{base}/arrivals", BATCHES))
    state = read_keyed_state(spark, f"{base}/checkpoint")
    return state.select(F.col("key.user_id").alias("user_id"),
                        F.col("value.groupState.last_action").alias("last_action"),
                        F.col("value.groupState.last_seq").alias("last_seq"))


def _job_state_sql() -> str:
    from tidewater.plans.actions import READ_JOB_STATE_SQL

    return READ_JOB_STATE_SQL


# Check SQL (DuckDB): the state equals each user's last parsed action.
READ_JOB_STATE_SQL = _job_state_sql()


def run_visit_window_job(spark: SparkSession, folder: str, base: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True):
    """Run the exact event-time window job over the captured visit lines.

    Writes closed window counts to ``base/counts``, late visits to
    ``base/late``, rejected lines to ``base/rejects`` and stage counters to
    ``base/counters``; progress and carried state live in ``base/checkpoint``
    and ``base/state``, so the job can be stopped and restarted at any time.
    Returns the query (finished when ``available_now``).
    """
    from tidewater.sources.lines import parse_visits
    from tidewater.streaming.event_time_job import WindowJobPaths, window_batch

    paths = WindowJobPaths(f"{base}/counts", f"{base}/late", f"{base}/state", f"{base}/rejects", f"{base}/counters")
    lines = stream_table(spark, folder, "visit_lines", max_files_per_trigger)
    handle = window_batch(paths, size_us=10_000_000, delay_us=5_000_000, parse=parse_visits)
    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", f"{base}/checkpoint")
    if available_now:
        query = writer.trigger(availableNow=True).start()
        run_to_completion(query)
        return query
    return writer.start()
