"""Printed output: one text line per record, to the console or to text files at scale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def render(cols: list[Column | str], label: str | None = None, sep: str = ",") -> Column:
    """``label> a,b,c`` (or ``a,b,c`` without a label), values written as text."""
    body = F.concat_ws(sep, *[F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in cols])
    return F.concat(F.lit(f"{label}> "), body) if label is not None else body


def print_stream(df: DataFrame, line: Column, *, path: str | None = None, checkpoint: str | None = None):
    """Start a query printing ``line`` per row: console when no ``path``, else text files."""
    lines = df.select(line.alias("value"))
    writer = lines.writeStream.outputMode("append")
    if path is None:
        writer = writer.format("console").option("truncate", "false")
    else:
        writer = writer.format("text").option("path", path)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer
