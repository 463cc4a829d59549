"""Helpers that the document operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidewater.session import prepare_session


def read_documents(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """Read one table of a data folder with the columns it was written with."""
    prepare_session(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use yet (names are compared without case)."""
    taken, name = {c.lower() for c in df.columns}, base
    while name.lower() in taken:
        name += "_"
    return name


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def slices(batch: pa.RecordBatch, text: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices with at most ``most_bytes`` of text each, or a single row."""
    sizes = np.cumsum([0, *(len(x.as_buffer()) if x.is_valid else 0 for x in batch[text])])
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + most_bytes, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end
