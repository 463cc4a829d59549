"""Sharding by histogram sort: shards of near equal size, with one exchange of the rows.

Each row has a 64-bit sort key whose upper half comes from its text and whose
lower half comes from its id.  Equal texts are therefore neighbours, yet a
large group of copies can be cut between any two ids.  The splitters between
shards are found by counting: each pass sums the exact bytes below candidate
keys and narrows the range of every splitter that is not yet near enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, Window

from tidewater.llm.common import fresh_name, read_documents
from tidewater.session import staged

CELLS = 1024
LOWEST, SPAN = -(1 << 63), 1 << 64


def sort_key(doc_id: Column, text: Column) -> Column:
    """Upper 32 bits from the text, lower 32 bits from the id."""
    return F.shiftleft(F.xxhash64(text), 32).bitwiseOR(F.shiftrightunsigned(F.xxhash64(doc_id), 32))


def find_splitters(sizes: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys at which shards 1, 2, ... start, from a table of ``key`` and ``size``.

    Each splitter has, within ``tolerance`` of a shard's share, its exact share
    of the bytes below it, or else is the nearest key boundary there is.  A pass
    returns at most ``shards * CELLS`` sums to the driver, whatever the input.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    wanted = [total * (i + 1) / shards for i in range(shards - 1)]
    found: dict[int, int] = {}
    #: Start of each open range -> the bytes below it.  All ranges have the same width.
    ranges, width = {LOWEST: 0}, SPAN
    while len(found) < shards - 1:
        step = max(1, width // CELLS)
        starts = sorted(ranges)
        cell = F.lit(None).cast("long")
        for i, start in enumerate(starts):
            inside = F.col("key").between(start, start + width - 1)
            shifted = F.shiftrightunsigned(F.col("key").bitwiseXOR(F.lit(LOWEST)), step.bit_length() - 1)
            cell = F.when(inside, shifted.bitwiseAND(F.lit(width // step - 1)) + i * CELLS).otherwise(cell)
        sums = dict(map(tuple, sizes.select(cell.alias("cell"), "size").filter("cell is not null")
                        .groupBy("cell").agg(F.sum("size")).collect()))
        narrowed = {}
        for i, start in enumerate(starts):
            below = [ranges[start]]
            for c in range(CELLS):
                below.append(below[-1] + sums.get(i * CELLS + c, 0))
            for k, want in enumerate(wanted):
                if k in found or not (below[0] <= want <= below[-1]):
                    continue
                c = next(c for c in range(CELLS) if want <= below[c + 1])
                near = c if want - below[c] <= below[c + 1] - want else c + 1
                if abs(below[near] - want) <= tolerance * total / shards or step == 1:
                    found[k] = start + near * step
                else:
                    narrowed[start + c * step] = below[c]
        ranges, width = narrowed, step
    return [min(found[k], -LOWEST - 1) for k in range(shards - 1)]


def shard_documents(docs: DataFrame, shards: int = 8, tolerance: float = 0.002, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Add ``size``, ``text_crc32``, ``shard`` (0 to ``shards - 1``) and ``slot`` to every row.

    ``size`` is the UTF-8 length of the text plus 1; a null text counts as no
    text.  The shards hold near equal sums of sizes.  Slots number the rows of a
    shard from 0 without gaps.  Rows that repeat id and text share a shard.
    Columns of ``docs`` with the same names are replaced.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    key, part = fresh_name(docs, "key"), fresh_name(docs, "part")
    rows = docs.withColumns({
        key: sort_key(F.col(id_col), text), "size": F.octet_length(text).cast("long") + 1,
        "text_crc32": F.crc32(text.cast("binary"))})
    blocks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    sizes = staged(rows.select(F.col(key).alias("key"), "size"), "shard-sizes")
    splitters = find_splitters(sizes, shards, tolerance)

    def shard_of(column: Column) -> Column:
        return sum((F.when(column >= s, 1).otherwise(0) for s in splitters), F.lit(0))

    def part_of(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")

    counts = sizes.groupBy(shard_of(F.col("key")).alias("shard"), part_of(F.col("key")).alias(part)).count()
    before = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", part, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("slots_before"))
    in_part = Window.partitionBy("shard", part).orderBy(key, id_col)
    placed = (rows.drop("shard", "slot", "slots_before")
              .withColumns({"shard": shard_of(F.col(key)), part: part_of(F.col(key))})
              .withColumn("slot", F.row_number().over(in_part).cast("long") - 1))
    return (placed.join(F.broadcast(offsets), ["shard", part])
            .withColumn("slot", F.col("slot") + F.col("slots_before")).drop(key, part, "slots_before"))


def size_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into eight shards of near equal bytes."""
    return shard_documents(read_documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
