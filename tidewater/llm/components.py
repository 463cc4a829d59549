"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidewater.session import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node of an edge that joins two different nodes.

    ``edges`` has two columns of one ordered type; ``component`` is the smallest
    node that can be reached.  Each pass turns the neighbourhoods into stars:
    first the larger neighbours of each node are tied to the smallest one
    around it, then the smaller ones.  The passes end when nothing changes; their
    number grows with the logarithm of the longest path.
    """
    a, b = edges.columns
    stars = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).filter("node != to").distinct()
    before = None
    while True:
        stars = staged(stars, "components")
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == before:
            return stars.withColumnRenamed("to", "component")
        before = state
        both = stars.unionByName(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        larger = (both.join(least, "node").filter("to > node")
                  .select(F.col("to").alias("node"), F.least("node", "least").alias("to")).distinct())
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node").filter("to != least").select(F.col("to").alias("node"), "least")
        stars = smaller.union(least).toDF("node", "to").distinct()
