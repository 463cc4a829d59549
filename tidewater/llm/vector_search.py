"""Exact top-k search by inner product, reading sorted lists without random access.

Each dimension of a tile of vectors is a sorted list, which a query reads from
the end that its own component favours.  After each stretch, what was read gives
every vector a lower and an upper bound: an unread component lies between the
last value that was read and the far end of the list.  A query stops once few
vectors can still reach its k-th best lower bound, and only those are scored in
full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tidewater.llm.common import read_documents
from tidewater.session import staged

#: Vectors and queries that one task compares at once.
TILE, QUERY_TILE = 4096, 1024
#: Parts of each list after which the bounds are compared.
DEPTHS = (0.5, 0.75, 0.9)
#: Sums up to this size are exact in double precision.
EXACT = 2 ** 53


def bounds(queries: np.ndarray, vectors: np.ndarray, lists: np.ndarray, read: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible score of each vector after ``read`` entries of every list.

    ``lists`` holds the sorted components.  Positive query components read them
    from the top, negative ones from the bottom.
    """
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    top, bottom = lists[len(lists) - read], lists[read - 1]
    lower = up @ np.where(vectors >= top, vectors, lists[0]).T + down @ np.where(vectors <= bottom, vectors, lists[-1]).T
    upper = up @ np.maximum(vectors, top).T + down @ np.minimum(vectors, bottom).T
    return lower, upper


def best_of_tile(queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, rows: np.ndarray,
                 k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield positions of queries and vectors and their scores: all that can be among a query's ``k`` best.

    The vectors come in the order that decides ties.  A query's own row, known by
    its row number, is never a candidate.
    """
    largest = max(1.0, np.abs(queries).max()) * max(1.0, np.abs(vectors).max()) * vectors.shape[1]
    if largest >= EXACT:  # whole numbers of any size
        queries, vectors = (np.vectorize(int, otypes=[object])(m) for m in (queries, vectors))
    lists = np.sort(vectors, axis=0)
    waiting = np.arange(len(queries))
    for depth in DEPTHS if len(vectors) > 4 * k + 1 else ():
        lower, upper = bounds(queries[waiting], vectors, lists, max(1, int(len(vectors) * depth)))
        own = query_rows[waiting, None] == rows
        lower[own] = -np.inf
        reached = np.partition(lower, -k, axis=1)[:, -k]
        possible = (upper >= reached[:, None]) & ~own
        done = possible.sum(1) <= 4 * k
        at, of = np.nonzero(possible & done[:, None])
        yield waiting[at], of, (queries[waiting[at]] * vectors[of]).sum(1)
        waiting = waiting[~done]
        if not len(waiting):
            return
    # The lists are read to their ends, where both bounds are the score.  Of equal scores the first vectors stay.
    scores = queries[waiting] @ vectors.T
    own = query_rows[waiting, None] == rows
    ranked = np.where(own, -np.inf, scores)
    if len(vectors) > k:
        reached = np.partition(ranked, -k, axis=1)[:, -k][:, None]
        tied = ranked == reached
        room = k - (ranked > reached).sum(1)[:, None]
        best = (ranked > reached) | (tied & (np.cumsum(tied, axis=1) <= room))
    else:
        best = ranked == ranked
    at, of = np.nonzero(best & ~own)
    yield waiting[at], of, scores[at, of]


def search(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Return ``query_id, rank, vec_id, score``: the ``k`` highest scores of each query, ties by smaller id.

    Components become whole numbers, ``floor(scale * x)``.  Every row but the
    query's own is a candidate, other rows with the same id included; rows that
    repeat a query are queries too.  A null id, and a vector that is null, empty
    or holds null or non-finite components, takes no part.  Vectors of different
    lengths are not compared.  A score beyond 64 bits is an error.
    """
    vector = F.col(vector_col).cast(ArrayType(DoubleType()))
    usable = F.col(id_col).isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    points = staged(vectors.filter(usable).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.col(vector_col).alias("vector"), F.size(vector_col).alias("size"),
        F.monotonically_increasing_id().alias("row")), "search-vectors")
    counts = points.agg(F.count("*"), F.count_if("is_query")).first()
    tiles, query_tiles = -(-counts[0] // TILE) or 1, -(-counts[1] // QUERY_TILE) or 1

    def spread(of: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        """Each row in its own tile, once for every tile of the other side."""
        return (of.select("id", "row", "vector", "size", F.pmod(F.xxhash64("row"), F.lit(n)).cast("int").alias(own),
                          F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)))

    def matrix(table: pa.Table, column: str) -> np.ndarray:
        flat = table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        return np.floor(flat.reshape(table.num_rows, -1) * scale)

    def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 4]
        if queries.num_rows and candidates.num_rows:
            candidates = candidates.sort_by([("id", "ascending"), ("row", "ascending")])
            query_rows, rows = queries["asked_row"].to_numpy(), candidates["row"].to_numpy()
            ids = candidates["id"].to_numpy()
            for of, at, scores in best_of_tile(
                    matrix(queries, "asked_vector"), query_rows, matrix(candidates, "vector"), rows, k):
                found.append((query_rows[of], queries["asked_id"].to_numpy()[of], ids[at], scores.astype(np.int64)))
        return pa.table(dict(zip(("query", "query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    keys = ["size", "query_tile", "tile"]
    # Both sides come from one table; with names of their own, Spark doesn't take the columns of one for the other's.
    asked = spread(points.filter("is_query"), "query_tile", query_tiles, "tile", tiles).select(
        *[F.col(c).alias(f"asked_{c}") for c in ("id", "row", "vector", *keys)])
    found = (asked.groupBy(*[f"asked_{c}" for c in keys])
             .cogroup(spread(points, "tile", tiles, "query_tile", query_tiles).groupBy(*keys))
             .applyInArrow(compare, "query long, query_id long, vec_id long, score long"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every vector whose id is divisible by 50, among all vectors."""
    return search(read_documents(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
