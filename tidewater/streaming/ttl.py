"""Keyed state that expires on a clock, as a runtime state TTL does.

``expiring_pair_means`` leaves expiry to Spark's state store: a value that was
written at wall-clock time ``t`` is gone from ``t + ttl`` on, and the store drops
the state of idle keys by itself.  The clock of a micro-batch is its start, so
nothing expires within one.

``ttl_pair_means`` reads the clock from the data instead (a processing timestamp
captured with each row), so that replays give the same pairs.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.streaming.keyed_state import exact_records, with_null_marks

TTL_PAIR_OUTPUT = "sensor_key BIGINT, last_seq BIGINT, avg_reading BIGINT, expired_before BOOLEAN"
TTL_PAIR_STATE = "first BIGINT, written_us BIGINT"
EXPIRING_PAIR_OUTPUT = "sensor_key BIGINT, last_seq BIGINT, avg_reading BIGINT"
PENDING = "pending"


def ttl_pair_means(df: DataFrame, key: str, order: str, value: str, ttl_ms: int = 1_000,
                   clock: str | None = None) -> DataFrame:
    """Pair consecutive values per key; a stored first value expires ``ttl_ms`` after its write.

    The write time is the wall clock when ``clock`` is None; otherwise it is
    the row's ``clock`` column (a processing timestamp captured with the
    data), and a stored value expires when the next row's clock is more than
    ``ttl_ms`` later, so replays give the same pairs.  Emits
    ``(key, last_seq, truncated mean, expired_before)`` per completed pair,
    where ``expired_before`` tells that an expired value was dropped just
    before this pair started.
    """
    columns = df.columns

    def per_group(keys: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now_us = int(time.time() * 1_000_000)
        ttl_us = ttl_ms * 1_000
        first, written = (state.get if state.exists else (None, None))
        expired = False
        if clock is None and first is not None and now_us - written >= ttl_us:
            first, expired = None, True
        out = []
        for rec in exact_records(batches, columns, [order]):
            v = rec[value]
            if v is None:
                continue
            at = rec[clock].value // 1_000 if clock else now_us
            if first is not None and clock is not None and at - written > ttl_us:
                first, expired = None, True
            if first is None:
                first, written = v, at
                continue
            total = first + v
            out.append((rec[key], rec[order], abs(total) // 2 * (1 if total >= 0 else -1), expired))
            first, expired = None, False
        if first is None:
            if state.exists:
                state.remove()
        else:
            state.update((first, written))
        yield pd.DataFrame(out, columns=["sensor_key", "last_seq", "avg_reading", "expired_before"])

    return with_null_marks(df, key).groupBy(key).applyInPandasWithState(per_group, TTL_PAIR_OUTPUT, TTL_PAIR_STATE, "append",
                                                  GroupStateTimeout.NoTimeout)


@contextmanager
def expiring_state(spark: SparkSession) -> Iterator[None]:
    """Start queries with expiring state inside this block; a query keeps the settings it started with.

    They need the store that can expire state, and no batches without new rows:
    Spark plans another batch for as long as state may expire, so a query that
    should stop at the end of its input (``availableNow``) never would otherwise.
    """
    settings = {"spark.sql.streaming.stateStore.providerClass":
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
                "spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


class PairMeans(StatefulProcessor):
    """Truncated means of consecutive pairs per key; a first value that waits longer than the TTL is forgotten."""

    def __init__(self, ttl_ms: int):
        self.ttl_ms = ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.pending = handle.getValueState(PENDING, "first BIGINT", self.ttl_ms)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timer_values: object) -> Iterator[pd.DataFrame]:
        before = self.pending.get()
        first = before[0] if before is not None else None
        out = []
        for at, value in sorted(pair for frame in rows for pair in zip(frame["at"].tolist(), frame["value"].tolist())):
            if first is None:
                first = value
                continue
            total, first = first + value, None
            out.append((key[0], at, abs(total) // 2 * (1 if total >= 0 else -1)))
        if first is not None:
            self.pending.update((first,))
        elif before is not None:
            self.pending.clear()
        yield pd.DataFrame(out, columns=["sensor_key", "last_seq", "avg_reading"])

    def close(self) -> None:
        pass


def expiring_pair_means(df: DataFrame, key: str, order: str, value: str, ttl_ms: int = 1_000) -> DataFrame:
    """Pair consecutive values per key in a stream whose waiting values expire ``ttl_ms`` after they were written.

    Emits ``(sensor_key, last_seq, avg_reading)`` for each pair; null values are
    skipped.  Start the query within ``expiring_state``.  The rows that one micro-batch
    brings for a key are sorted in memory, so bound the files or rows per trigger.
    """
    present = df.where(df[value].isNotNull()).select(df[key].alias("key"), df[order].alias("at"), df[value].alias("value"))
    return present.groupBy("key").transformWithStateInPandas(PairMeans(ttl_ms), EXPIRING_PAIR_OUTPUT, "Append",
                                                             "ProcessingTime")
