"""Near duplicates among embeddings, found by a range join in each of several subspaces.

Unit vectors are rotated and cut into blocks of a few dimensions.  The squared
distance of two vectors is the sum over the blocks, so two near vectors must be
near, in proportion, in at least one block.  Each block is joined by ranges of
its first coordinate; pairs within the block's share of the squared distance are
candidates, and the whole vectors decide.  A pair that an earlier block finds as
well is left to that block, so every link counts once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tidewater.llm.common import read_documents
from tidewater.llm.components import connected_components
from tidewater.session import staged

BLOCK = 8
#: Vectors of one range that are compared at once; larger ranges are cut into tiles.
TILE = 2000


def matrix_of(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix, without a Python object for every number."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation, which spreads every direction evenly over the blocks."""
    return np.linalg.qr(np.random.default_rng(7).normal(size=(dimensions, dimensions)))[0]


def blocks_of(dimensions: int, cosine: float) -> list[tuple[int, int, float]]:
    """Start, end and squared-distance budget of each block."""
    return [(i, min(i + BLOCK, dimensions), 2 * (1 - cosine) * (min(i + BLOCK, dimensions) - i) / dimensions + 1e-9)
            for i in range(0, dimensions, BLOCK)]


def links_of(near: np.ndarray, upper: np.ndarray, block: int, cosine: float) -> Iterator[np.ndarray]:
    """Pairs of positions with at least the given cosine that this block is the first to find.

    ``upper`` marks vectors of the next range; they are not compared with each other.
    """
    unit = near / np.linalg.norm(near, axis=1)[:, None]
    turned = unit @ rotation(unit.shape[1])
    blocks = blocks_of(unit.shape[1], cosine)
    start, end, budget = blocks[block]
    part = turned[:, start:end]
    squares = (part ** 2).sum(1)
    own = np.flatnonzero(~upper)
    for rows in np.split(own, range(128, len(own), 128)):
        distance = squares[rows, None] + squares - 2 * part[rows] @ part.T
        # Few pairs are near, and a flat search skips the others several times faster than one by row and column.
        a, b = np.divmod(np.flatnonzero(distance <= budget + 1e-9), len(part))
        a = rows[a]
        a, b = a[(a < b) | upper[b]], b[(a < b) | upper[b]]
        for pairs in np.split(np.stack([a, b]), range(100_000, len(a), 100_000), axis=1):
            a, b = pairs
            gap = (turned[a] - turned[b]) ** 2
            first = gap[:, start:end].sum(1) <= budget
            for s, e, limit in blocks[:block]:
                first &= gap[:, s:e].sum(1) > limit
            a, b = a[first], b[first]
            yield np.stack([a, b])[:, (unit[a] * unit[b]).sum(1) >= cosine]


def link_vectors(vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for every row.

    Vectors with equal labels link when their cosine is at least ``cosine``.  A
    null label or vector, a vector of zeros and one with a null or non-finite
    component link with nothing; neither do vectors of different lengths.
    ``n_links`` counts the other rows that link directly, copies included.
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks
    the rows that have it as their id.  Other columns are ignored.
    """
    vector = F.col(vector_col).cast(ArrayType(DoubleType()))
    usable = (F.col(label_col).isNotNull() & F.exists(vector, lambda x: x != 0)
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)))
    rows = staged(vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.when(usable, F.struct(
        F.col(label_col).alias("label"), vector.alias("vector"))).alias("point")), "vectors")
    copies = staged(rows.filter("point is not null and vec_id is not null").groupBy("point").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "distinct-vectors")

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once in the range of its first coordinate in each block, and once in the range below."""
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"]).to_numpy()
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                values = matrix_of(batch["vector"].take(pa.array(at)))
                turned = values / np.linalg.norm(values, axis=1)[:, None] @ rotation(length)
                for block, (start, _, budget) in enumerate(blocks_of(length, cosine)):
                    cell = np.floor(turned[:, start] / (math.sqrt(budget) + 1e-6)).astype(np.int32)
                    for below in (0, 1):
                        yield pa.record_batch([
                            *(batch[c].take(pa.array(at)) for c in ("label", "vector", "first_id", "copies")),
                            pa.array(np.full(len(at), block, np.int32)), pa.array(cell - below),
                            pa.array(np.full(len(at), below == 1))],
                            names=["label", "vector", "first_id", "copies", "block", "cell", "upper"])

    kind = rows.schema["point"].dataType["label"].dataType.simpleString()
    columns = f"label {kind}, vector array<double>, first_id long, copies long, block int, cell int, upper boolean"
    placed = copies.select("point.*", "first_id", "copies").mapInArrow(ranges, columns) \
        .withColumn("length", F.size("vector"))
    keys = ["label", "length", "block", "cell"]
    tiles = placed.groupBy(*keys).agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tiled = (placed.join(tiles, keys).withColumn("tile", F.pmod(F.xxhash64("first_id"), "tiles").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .withColumns({"one": F.least("tile", "other"), "two": F.greatest("tile", "other")}))

    def verify(table: pa.Table) -> pa.Table:
        ids, weights = table["first_id"].to_numpy(), table["copies"].to_numpy()
        tile, upper = table["tile"].to_numpy(), table["upper"].to_numpy()
        block, across = table["block"][0].as_py(), table["one"][0].as_py() != table["two"][0].as_py()
        counts, parent, forest = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
        for a, b in links_of(matrix_of(table["vector"]), upper, block, cosine):
            if across:  # pairs within one tile belong to that tile's own task
                a, b = a[tile[a] != tile[b]], b[tile[a] != tile[b]]
            np.add.at(counts, a, weights[b])
            np.add.at(counts, b, weights[a])
            for x, y in zip(a.tolist(), b.tolist()):
                while parent[x] != x:
                    parent[x] = x = parent[parent[x]]
                while parent[y] != y:
                    parent[y] = y = parent[parent[y]]
                if x != y:
                    parent[y] = x
                    forest.append((ids[x], ids[y]))
        hit = np.flatnonzero(counts)
        return pa.table({"a": pa.array([*ids[hit].tolist(), *(int(x) for x, _ in forest)], pa.int64()),
                         "b": pa.array([*[None] * len(hit), *(int(y) for _, y in forest)], pa.int64()),
                         "n": pa.array([*counts[hit].tolist(), *[0] * len(forest)], pa.int64())})

    links = staged(tiled.groupBy(*keys, "one", "two").applyInArrow(verify, "a long, b long, n long"), "vector-links")
    counts = links.groupBy("a").agg(F.sum("n").alias("n"))
    # Both the edges and the result need these rows; the join deals out whole vectors, so it runs once.
    members = staged(rows.join(copies, "point", "left").select("vec_id", "first_id", "copies"), "vector-copies")
    edges = links.filter("b is not null").select("a", "b").union(
        members.filter("vec_id != first_id").select("vec_id", "first_id"))
    components = connected_components(edges)
    component = F.coalesce("component", "vec_id")
    return (members.join(counts, F.col("first_id") == F.col("a"), "left")
            .join(components, F.col("vec_id") == F.col("node"), "left")
            .select("vec_id", (F.coalesce("n", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
                    component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link all embeddings with equal labels and a cosine of 0.93 or more."""
    return link_vectors(read_documents(spark, folder, "embeddings"))
