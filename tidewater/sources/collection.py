"""Small in-memory inputs, numbered in the order given.

For fixtures, fixed inputs and demos: the rows pass through the driver,
so this is meant for a handful of rows, never for data that grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType


def from_rows(spark: SparkSession, rows: list[tuple], schema: str | StructType, order: str = "seq") -> DataFrame:
    """A DataFrame of ``rows`` with an ``order`` column counting from 0 in list order."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    numbered = StructType([StructField(order, LongType(), False), *struct.fields])
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], numbered)
