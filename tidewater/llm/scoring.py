"""Shared steps of the document classifiers: labelled samples, held-out rows and scoring in place."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tidewater.llm.common import slices


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a row belongs to the part of the ids that no classifier learns from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(parts)) == part, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Up to ``most`` rows ``text, label`` of documents with a label, drawn evenly by a hash of the id."""
    drawn = (labels.select(F.col(id_col).alias("sample_id"), F.col(label).cast("int").alias("label"))
             .filter("sample_id is not null and label is not null").distinct()
             .orderBy(F.xxhash64("sample_id"), "label").limit(most))
    # At most ``most`` ids and labels are broadcast.
    return docs.join(F.broadcast(drawn), F.col(id_col) == F.col("sample_id")).select(
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), "label")


def add_score(docs: DataFrame, text_col: str, make: Callable[[], Callable[[pa.Array], np.ndarray]]) -> DataFrame:
    """Add ``score``; all other columns pass unchanged.

    Each task calls ``make`` once for a function from texts (null: empty) to numbers.
    """
    plain = docs.drop("score")
    schema = plain.select("*", F.lit(0.0).alias("score")).schema
    for field in schema:
        field.nullable = True

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = make()
        for batch in batches:
            for part in slices(batch, text_col):
                scores = scorer(part[text_col].cast(pa.string()).fill_null(""))
                yield pa.record_batch([*part.columns, pa.array(scores, pa.float64())], names=schema.names)

    return plain.mapInArrow(score, schema)
