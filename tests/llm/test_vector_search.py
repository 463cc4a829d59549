"""Exact vector search against comparing all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank string, row string, size string"


def brute_force(rows, k):
    able = [(i, row[0], np.floor(256 * np.array(row[1], np.float32).astype(float)).astype(int)) for i, row in enumerate(rows)
            if row[0] is not None and row[1] and all(x is not None and math.isfinite(x) for x in row[1])]
    found = []
    for i, query_id, query in able:
        if query_id % 50 == 0:
            scores = sorted((-int(query @ v), vec_id) for j, vec_id, v in able if j != i and len(v) == len(query))
            found += [(query_id, rank + 1, vec_id, -score) for rank, (score, vec_id) in enumerate(scores[:k])]
    return sorted(found)


def made_up_vectors(n):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(n)]
    rows += [(1000 + i, rows[100][1]) for i in range(40)]  # one common vector
    rows += [rows[50], (50, rows[7][1])]  # a repeated row, and its id again
    rows += [(2000, None), (2050, []), (2100, [0.0] * 6), (2150, [None] * 6), (2200, [math.nan] * 6), (None, [1.0] * 6),
             (2250, [math.inf] * 6), (2300, [1.0, 2.0]), (2301, [2.0, 1.0])]
    return rows


@pytest.mark.parametrize("tile", [4096, 60])
def test_equals_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_search, "TILE", tile)
    monkeypatch.setattr(vector_search, "QUERY_TILE", 5)
    rows = made_up_vectors(300)
    vectors = spark.createDataFrame([(*row, None, *["kept"] * 4) for row in rows], SCHEMA).repartition(3)
    found = vector_search.search(vectors, F.col("vec_id") % 50 == 0)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 5)
    assert found.count() == len(brute_force(rows, 5))  # also when no column is read


def test_bounds_hold_the_score_and_stop_early():
    rng = np.random.default_rng(4)
    queries, vectors = np.floor(rng.normal(size=(5, 8)) * 256), np.floor(rng.normal(size=(400, 8)) * 256)
    exact, lists = queries @ vectors.T, np.sort(vectors, axis=0)
    for read in (1, 100, 399, 400):
        lower, upper = vector_search.bounds(queries, vectors, lists, read)
        assert (lower <= exact).all() and (exact <= upper).all()
    assert (lower == exact).all() and (upper == exact).all()
    vectors[:5] = queries * 9  # one match far ahead of the others
    at, of, scores = next(vector_search.best_of_tile(queries, np.arange(5) - 9, vectors, np.arange(400), 1))
    assert len(at) and len(of) < 5 * 5 and (scores == (queries[at] * vectors[of]).sum(1)).all()


def test_numbers_beyond_double_precision_stay_exact(spark):
    big = float(2 ** 22)
    rows = [(0, [big, 1.0]), (1, [big, 1.0]), (2, [big, 1.0 + 2 ** -8])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.search(vectors, F.col("vec_id") == 0).collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(2, 2 ** 60 + 256 * 257), (1, 2 ** 60 + 256 * 256)]


def test_no_vectors(spark):
    assert vector_search.search(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
