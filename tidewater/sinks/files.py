"""File sinks for streaming results that are rewritten as a whole."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def overwrite_each_batch(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that replaces the table at ``path`` with each batch.

    Suited to complete-mode aggregates, whose every batch is the whole
    result; replaying a batch writes the same contents again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(path)

    return write
