"""Shared fixtures: one local Spark session, the test-table folder and result comparison."""

from __future__ import annotations

import datetime
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from tidewater.session import build_session

TABLES = ("topic_records", "account_versions", "visit_lines", "action_lines", "rule_lines",
          "word_lines", "meter_readings")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidewater-test-")
    session = build_session("local[4]", "tidewater-tests", 8, {
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def duck(sql: str, folder: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _plain(v):
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return (v - datetime.date(1970, 1, 1)).days * 86_400_000_000
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "__len__") and not isinstance(v, str):
        return tuple(_plain(x) for x in v)
    return v


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for col in out.columns:
        series = out[col]
        if pd.api.types.is_datetime64_any_dtype(series):
            if getattr(series.dt, "tz", None) is not None:
                series = series.dt.tz_convert("UTC").dt.tz_localize(None)
            out[col] = series.astype("datetime64[us]").astype("int64").where(series.notna(), None)
        elif series.dtype == object:
            out[col] = series.map(_plain)
    return out


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    norm = _normalise(frame)
    rows = [tuple(None if (not isinstance(v, (tuple, bytes, str)) and pd.isna(v)) else v for v in r)
            for r in norm.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, float_cols: tuple[str, ...] = ()) -> None:
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    for col in float_cols:
        actual[col] = actual[col].round(6)
        expected[col] = expected[col].round(6)
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"{len(a)} rows against {len(e)} expected"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"


@pytest.fixture
def tables(spark):
    """Write small tables (name -> list of row tuples) with their declared schemas to a new folder."""
    from tidewater.sources.tables import schema_of

    def make(content: dict[str, list[tuple]]) -> str:
        folder = tempfile.mkdtemp(prefix="tables-")
        for name, rows in content.items():
            spark.createDataFrame(rows, schema_of(name)).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return make


def ts(text: str) -> datetime.datetime:
    """A UTC instant from ``YYYY-MM-DD HH:MM:SS[.ffffff]``."""
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)
