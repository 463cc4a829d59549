"""Relational sinks with exactly-once effect, through a connection the caller supplies.

Rows are written from the executors, one database connection per partition,
with statements that are idempotent by key:

* ``append_sink``: insert each row once, ignoring rows whose key is already
  present.  Replaying a micro-batch, or restarting from a checkpoint that
  repeats one, adds nothing.
* ``upsert_sink``: insert or replace the row of each key with absolute
  values (for example a running total), so a replay leaves the same table.

``connect`` is a picklable zero-argument callable returning a DB-API
connection (``functools.partial(psycopg.connect, dsn)``,
``functools.partial(sqlite3.connect, path)``, ...); credentials come from
the caller, never from this module.  ``dialect`` picks the SQL form of
"ignore" and "replace": ``"sqlite"`` and ``"postgres"`` use
``ON CONFLICT``, ``"mysql"`` uses ``ON DUPLICATE KEY UPDATE``.

``create_table`` makes a keyed table from a declared schema, and ``read_rows``
reads one back, split by predicates over several tasks.
"""

from __future__ import annotations

import functools
import os
import sqlite3
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewater.session import fresh_path

_PLACEHOLDER = {"sqlite": "?", "postgres": "%s", "mysql": "%s"}
BATCH_ROWS = 1_000
# Column types by dialect; MySQL compares key text exactly only with a binary collation.
_TYPES = {
    "sqlite": {"string": "TEXT", "long": "BIGINT", "integer": "INTEGER", "double": "REAL", "boolean": "BOOLEAN"},
    "postgres": {"string": "TEXT", "long": "BIGINT", "integer": "INTEGER", "double": "DOUBLE PRECISION",
                 "boolean": "BOOLEAN"},
    "mysql": {"string": "VARCHAR(255) CHARACTER SET utf8mb4 COLLATE utf8mb4_bin", "long": "BIGINT",
              "integer": "INTEGER", "double": "DOUBLE", "boolean": "BOOLEAN"},
}


def _quote(name: str, dialect: str) -> str:
    return f"`{name}`" if dialect == "mysql" else f'"{name}"'


def insert_ignore_sql(table: str, cols: list[str], keys: list[str], dialect: str) -> str:
    names = ", ".join(_quote(c, dialect) for c in cols)
    marks = ", ".join(_PLACEHOLDER[dialect] for _ in cols)
    if dialect == "mysql":
        # INSERT IGNORE would also hide bad values; this keeps the stored row and reports them.
        same = _quote(keys[0], dialect)
        return f"INSERT INTO {table} ({names}) VALUES ({marks}) ON DUPLICATE KEY UPDATE {same} = {same}"
    conflict = ", ".join(_quote(k, dialect) for k in keys)
    return f"INSERT INTO {table} ({names}) VALUES ({marks}) ON CONFLICT ({conflict}) DO NOTHING"


def upsert_sql(table: str, cols: list[str], keys: list[str], dialect: str, newer: list[str] = ()) -> str:
    """Insert or replace by key; with ``newer``, replace only when the incoming row is newer.

    ``newer`` names the columns whose tuple orders versions of a key (for
    example ``as_of, partition, offset``): an older row arriving late never
    overwrites a newer one.
    """
    names = ", ".join(_quote(c, dialect) for c in cols)
    marks = ", ".join(_PLACEHOLDER[dialect] for _ in cols)
    values = [c for c in cols if c not in keys]
    if dialect == "mysql":
        if newer:
            incoming = "(" + ", ".join(f"VALUES({_quote(c, dialect)})" for c in newer) + ")"
            stored = "(" + ", ".join(_quote(c, dialect) for c in newer) + ")"
            # MySQL assigns from left to right, so the columns that are compared change last,
            # the most significant one at the very end.
            ordered = [c for c in values if c not in newer] + [c for c in reversed(newer) if c in values]
            sets = ", ".join(f"{_quote(c, dialect)} = IF({incoming} > {stored}, VALUES({_quote(c, dialect)}), "
                             f"{_quote(c, dialect)})" for c in ordered)
        else:
            sets = ", ".join(f"{_quote(c, dialect)} = VALUES({_quote(c, dialect)})" for c in values)
        return f"INSERT INTO {table} ({names}) VALUES ({marks}) ON DUPLICATE KEY UPDATE {sets}"
    conflict = ", ".join(_quote(k, dialect) for k in keys)
    sets = ", ".join(f"{_quote(c, dialect)} = excluded.{_quote(c, dialect)}" for c in values)
    sql = f"INSERT INTO {table} ({names}) VALUES ({marks}) ON CONFLICT ({conflict}) DO UPDATE SET {sets}"
    if newer:
        incoming = "(" + ", ".join(f"excluded.{_quote(c, dialect)}" for c in newer) + ")"
        stored = "(" + ", ".join(f"{table}.{_quote(c, dialect)}" for c in newer) + ")"
        sql += f" WHERE {incoming} > {stored}"
    return sql


def _values(column: pa.Array) -> list:
    """Python values as in Spark rows: timestamps are in local time, without a zone."""
    plain = pa.types.is_integer(column.type) or pa.types.is_floating(column.type)
    if pa.types.is_string(column.type) or (plain and not column.null_count):
        # Many times faster than value by value; numbers with nulls among them would turn into floats.
        return column.to_numpy(zero_copy_only=False).tolist()
    values = column.to_pylist()
    if pa.types.is_timestamp(column.type) and column.type.tz:
        return [v and v.astimezone().replace(tzinfo=None) for v in values]
    return values


def write_rows(df: DataFrame, connect: Callable, statement: str, keys: list[str]) -> None:
    """Write every row of a batch DataFrame with ``statement`` from the executors.

    Each task writes in the order of ``keys``, which suits a table stored by key.
    Sorting also ends all other work on the rows before the first one is written, so
    no task computes while it holds a lock on the table.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conn = None
        try:
            for batch in batches:
                conn = conn or connect()
                if batch.num_rows:
                    conn.cursor().executemany(statement, zip(*map(_values, batch.columns)))
            if conn is not None:
                conn.commit()
        finally:
            if conn is not None:
                conn.close()
        yield pa.record_batch([pa.array([], pa.int32())], names=["none"])

    df.sortWithinPartitions(*keys).mapInArrow(write, "none int") \
        .write.format("noop").mode("overwrite").save()


def append_sink(connect: Callable, table: str, keys: list[str], dialect: str = "postgres"
                ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending rows once per key (idempotent on replay)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # One range of keys a task, so that the table mostly grows at one place.
        write_rows(batch.repartitionByRange(*keys), connect, insert_ignore_sql(table, batch.columns, keys, dialect), keys)

    return write


def upsert_sink(connect: Callable, table: str, keys: list[str], dialect: str = "postgres",
                newer: list[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function keeping one current row per key (absolute values).

    With ``newer``, the newest row of each key in the batch is written and
    replaces the stored row only if it is newer (late rows never win).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        # One row per key per batch, so a partition never races another for a key.
        if newer:
            from tidewater.operators.joins import latest_per_key

            others = [c for c in batch.columns if c not in keys]
            latest = latest_per_key(batch, keys, list(newer), others).select(*batch.columns)
        else:
            latest = batch.dropDuplicates(keys)
        write_rows(latest, connect, upsert_sql(table, batch.columns, keys, dialect, newer), keys)

    return write


def file_database(spark: SparkSession, job: str) -> Callable:
    """A connection to a new SQLite file in the shared folder, for jobs run without a database of their own."""
    path = fresh_path(spark, job).removeprefix("file:")
    if "://" in path:
        raise ValueError(f"a SQLite file can't lie in {path}; pass a connection to a database")
    os.makedirs(path)
    # SQLite takes one writer at a time, so the last task waits until all others have written.
    return functools.partial(sqlite3.connect, f"{path}/tables.db", timeout=86_400)


def create_table(connect: Callable, table: str, schema: StructType, keys: list[str], dialect: str = "postgres") -> None:
    """Create the table with ``keys`` as its primary key unless it exists."""
    columns = [f"{_quote(f.name, dialect)} {_TYPES[dialect][f.dataType.typeName()]}"
               + (" NOT NULL" if f.name in keys else "") for f in schema.fields]
    key = ", ".join(_quote(k, dialect) for k in keys)
    conn = connect()
    try:
        # SQLite would otherwise keep the rows apart from their key, in a second tree.
        stored = " WITHOUT ROWID" if dialect == "sqlite" else ""
        conn.cursor().execute(f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(columns)}, PRIMARY KEY ({key})){stored}")
        conn.commit()
    finally:
        conn.close()


def read_rows(spark: SparkSession, connect: Callable, table: str, schema: StructType, dialect: str = "postgres",
              predicates: Iterable[str] = ("1 = 1",)) -> DataFrame:
    """Read a table with one task and connection per predicate; together they must cover each row once."""
    columns = ", ".join(_quote(f.name, dialect) for f in schema.fields)
    arrow = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for predicate in batch["predicate"].to_pylist():
                conn = connect()
                try:
                    cursor = conn.cursor()
                    cursor.execute(f"SELECT {columns} FROM {table} WHERE {predicate}")
                    while rows := cursor.fetchmany(10 * BATCH_ROWS):
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), arrow.types)], schema=arrow)
                finally:
                    conn.close()

    parts = [(p,) for p in predicates]
    one_each = spark.sparkContext.parallelize(parts, len(parts))
    return spark.createDataFrame(one_each, "predicate STRING").mapInArrow(read, schema)
