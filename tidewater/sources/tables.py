"""Declared schemas of the captured input tables and a reader that enforces them.

Schemas are fixed before a job starts and never inferred from the data, so a
changed upstream file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewater.session import prepare_session

LINE_SCHEMA = "seq BIGINT, arrived_at TIMESTAMP, line STRING"

SCHEMAS: dict[str, str] = {
    # Records as a message-broker source delivers them.
    "topic_records": ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                      "timestamp TIMESTAMP, timestampType INT"),
    # Full account profile versions with validity start and capture time.
    "account_versions": ("version_id BIGINT, account_id STRING, name STRING, tier STRING, region STRING, "
                         "op STRING, valid_from TIMESTAMP, recorded_at TIMESTAMP"),
    "visit_lines": LINE_SCHEMA,
    "action_lines": LINE_SCHEMA,
    "rule_lines": LINE_SCHEMA,
    "word_lines": LINE_SCHEMA,
    "meter_readings": "seq BIGINT, sensor_key BIGINT, reading BIGINT, tag STRING, read_at TIMESTAMP",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stored_rows(spark: SparkSession, folder: str, name: str) -> int:
    """Row count of a stored table, answered from file metadata without decoding rows.

    Used as an upper bound for sizing the blocks of parallel scans over rows
    parsed from the table.
    """
    return spark.read.schema(schema_of(name)).parquet(table_path(folder, name)).count()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one captured table from ``folder`` with its declared schema."""
    prepare_session(spark)
    return spark.read.schema(schema_of(name)).parquet(table_path(folder, name))
