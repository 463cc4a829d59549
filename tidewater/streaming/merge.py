"""Merging a stream of profile changes into a current-profile table.

Each micro-batch keeps, per account, the change with the largest
``(valid_from, version_id)`` among the stored row and the batch's changes, so
a late, older change never overwrites a newer one.  Deletes are kept as
tombstones in the stored table (a later, older upsert must not resurrect
the account) and are filtered out when the table is read.

The table is written as one immutable version per micro-batch
(``<path>/version=<batch id>``); a replayed batch rewrites exactly its own
version from the previous one, so replays and restarts leave the same
table.  Every batch rewrites the table; for very large dimensions, bucket
the table by key and rewrite only the touched buckets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidewater.operators.joins import latest_per_key
from tidewater.sources.tables import schema_of

STORED = ["version_id", "account_id", "name", "tier", "region", "op", "valid_from", "recorded_at"]


def _stored(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    for earlier in range(batch_id - 1, -1, -1):
        try:
            return spark.read.schema(schema_of("account_versions")).parquet(f"{path}/version={earlier}")
        except AnalysisException:
            continue
    return spark.createDataFrame([], schema_of("account_versions"))


def merge_batch(path: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function merging one micro-batch of changes into ``path``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = _stored(spark, path, batch_id)
        changes = batch.select(*STORED).dropDuplicates(["version_id"])
        merged = latest_per_key(previous.unionByName(changes), ["account_id"], ["valid_from", "version_id"],
                                [c for c in STORED if c != "account_id"]).select(*STORED)
        merged.write.mode("overwrite").parquet(f"{path}/version={batch_id}")

    return handle


def current_profiles_table(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The merged table after ``batch_id``, without deleted accounts."""
    return (_stored(spark, path, batch_id + 1).where(F.col("op") == F.lit("upsert"))
            .select("account_id", "version_id", "name", "tier", "region", "valid_from"))
