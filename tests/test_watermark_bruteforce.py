"""Window counts and lateness against a record-at-a-time simulation on random inputs."""

from __future__ import annotations

import datetime
import random

from conftest import ts
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.operators.event_time import classify, closed_window_counts

BASE = ts("2026-05-04 00:00:00")
SIZE_MS, DELAY_MS = 10_000, 5_000


def simulate(events: list[tuple[int, str, int]]):
    """Process (seq, name, ms) one at a time: watermark from earlier rows, windows fire once.

    A row counts first; then its own time can close windows.
    """
    max_seen = None
    late, counts, fired = set(), {}, {}
    for seq, name, ms in events:
        wm = None if max_seen is None else max_seen - DELAY_MS
        start = ms - ms % SIZE_MS
        if wm is not None and start + SIZE_MS - 1 <= wm:
            late.add(seq)
        else:
            counts[(name, start)] = counts.get((name, start), 0) + 1
        max_seen = ms if max_seen is None else max(max_seen, ms)
        for (n, s), c in counts.items():
            if s + SIZE_MS - 1 <= max_seen - DELAY_MS and (n, s) not in fired:
                fired[(n, s)] = c
    return late, fired


@settings(max_examples=12, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_matches_record_at_a_time_simulation(spark, seed):
    rng = random.Random(seed)
    t, events = 0, []
    for seq in range(rng.randint(1, 60)):
        t += rng.randint(0, 3_000)
        jitter = rng.choice([0, 0, 0, rng.randint(0, 8_000), rng.randint(0, 30_000)])
        events.append((seq * 3, rng.choice(["a", "b", "a "]), max(0, t - jitter)))
    df = spark.createDataFrame(
        [(s, n, BASE + datetime.timedelta(milliseconds=ms)) for s, n, ms in events],
        "seq BIGINT, name STRING, event_time TIMESTAMP")
    for block_rows in (7, 1_000):
        marked = classify(df, "seq", "event_time", size_us=SIZE_MS * 1000, delay_us=DELAY_MS * 1000,
                          block_rows=block_rows)
        late, fired = simulate(events)
        assert {r["seq"] for r in marked.where("is_late").collect()} == late
        got = {(r["name"], int((r["window_start"].replace(tzinfo=datetime.timezone.utc) - BASE).total_seconds() * 1000)):
               r["cnt"] for r in closed_window_counts(marked, "name").collect()}
        assert got == fired
