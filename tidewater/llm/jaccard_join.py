"""Similarity join of documents on word shingles, by groups of equal prefixes.

Shingles are ordered by how often the corpus may repeat them, rarest first.  Two
similar documents must then share a shingle within their prefixes.  A document
whose prefix holds only shingles that occur once has no partner and leaves at
once.  The others are collapsed: equal sets first, then sets with equal
prefixes and sizes.  Groups pair up if they share a prefix shingle and pass two
filters: their sizes must be close enough, and the smaller one must hold the
shingle so early that enough of it is left to share.  Groups that pairs connect
form a family, and only within a family are the members expanded and compared
exactly.  Large families are cut into tiles, so that no task holds more than two
tiles, and each tile returns a spanning forest of the links it finds instead of
all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewater.llm.common import fresh_name, read_documents, slices
from tidewater.llm.components import connected_components
from tidewater.llm.repeat_sketch import level, repeat_levels
from tidewater.llm.word_hashes import FIRST, words_of
from tidewater.session import staged

#: Shingles in one tile of a family.
TILE = 500_000
SIGNATURE_BITS = 4096


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and where those of each text start."""
    found = words_of(texts, lower=True)
    sums, counts = FIRST.sums(found.hashes), np.diff(found.first)
    start, text = found.sequences(words)
    short = np.flatnonzero((counts > 0) & (counts < words))
    hashes = np.concatenate([FIRST.between(sums, start, start + words),
                             FIRST.between(sums, found.first[short], found.first[short + 1])])
    text = np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = (np.diff(hashes, prepend=np.uint64(0)) != 0) | (np.diff(text, prepend=-1) != 0)
    return hashes[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def links_in_tile(sets: list[np.ndarray], percent: int, first: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the similar pairs of ``sets``.

    Pairs are formed between the first ``first`` sets and all sets after them,
    or among all sets if ``first`` is 0.  Bitmaps of set parity bound the
    difference of two sets from below and rule out most pairs at once.  Sets come
    by size, so that blocks of too different sizes are passed over.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    bits = (np.concatenate(sets) & np.uint64(SIGNATURE_BITS - 1)).astype(np.int64)
    parent = list(range(len(sets)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    def signatures(start: int, end: int) -> np.ndarray:
        inside = (owner >= start) & (owner < end)
        counts = np.bincount((owner[inside] - start) * SIGNATURE_BITS + bits[inside],
                             minlength=(end - start) * SIGNATURE_BITS)
        return (counts & 1).reshape(-1, SIGNATURE_BITS).astype(np.float32)

    step = 512
    for i in range(0, first or len(sets), step):
        end = min(i + step, first or len(sets))
        left = signatures(i, end)
        for j in range(first or i, len(sets), step):
            last = min(j + step, len(sets)) - 1
            if 100 * sizes[last] < percent * sizes[i] or 100 * sizes[end - 1] < percent * sizes[j]:
                continue
            right = signatures(j, min(j + step, len(sets)))
            differ = left.sum(1)[:, None] + right.sum(1) - 2 * left @ right.T
            both = sizes[i:i + len(left), None] + sizes[j:j + len(right)]
            # With u = |A or B| and d = |A| + |B| - u shared: 100 d >= percent u, as a bound on the difference.
            for x, y in zip(*np.nonzero(differ * (100 + percent) <= both * (100 - percent))):
                a, b = i + int(x), j + int(y)
                if a < b and root(a) != root(b):
                    shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                    if 100 * shared >= percent * (int(both[x, y]) - shared):
                        parent[root(b)] = root(a)
                        yield a, b


def group_pairs(groups: DataFrame, percent: int) -> DataFrame:
    """Connect the ``groups`` (group, n, prefix) that may hold similar sets; one edge a group and shingle, not all pairs.

    Of two similar sets, the smaller one has their first common shingle among its
    first ``n - 2 n p / (1 + p) + 1`` ones, for a similarity ``p``.  Such an early shingle
    draws groups of its own or the next band of sizes; a band is as wide as the
    sizes of similar sets can differ.  Shingles that no group holds early draw none.
    """
    # The prefix lists only shingles that may repeat; the others come before them.
    length = F.expr(f"n - (n * {percent} + 99) div 100 + 1")
    early = F.expr(f"n - (2 * n * {percent} + {99 + percent}) div {100 + percent} + 1") - (length - F.size("prefix"))
    width = math.log(100 / percent) * (1 + 1e-9) + 1e-12
    band = F.floor(F.log("n") / width)
    postings = groups.select("group", band.alias("band"), early.alias("early"), F.posexplode("prefix").alias("at", "shingle")) \
        .withColumn("place", F.explode(F.array(F.struct("band", (F.col("at") < F.col("early")).alias("draws")),
                                               F.struct((F.col("band") - 1).alias("band"), F.lit(False).alias("draws"))))) \
        .select("group", "shingle", "place.*")
    heads = postings.groupBy("shingle", "band").agg(F.min(F.when(F.col("draws"), F.col("group"))).alias("head"),
                                                    F.count("*").alias("n")).filter("n > 1 and head is not null")
    return postings.join(heads, ["shingle", "band"]).select("group", "head")


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for every row.

    A document's set holds its distinct sequences of ``words`` words, with A to
    Z lower-cased; a shorter text is one sequence, and a text without words (or
    a null) has an empty set.  Documents link when their sets have a Jaccard
    similarity of at least ``percent`` in a hundred; an empty set never links.
    ``component_id`` is the smallest id reachable by links.  Rows that share an
    id count as one document with several texts.  A null id links with nothing
    and has a null component.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield shingle_sets(part["text"], words)[0]

    sketch = repeat_levels(rows.select("text"), hashes, bytes_per_hash=4)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets, start = shingle_sets(part["text"], words)
                size = np.diff(start)
                text = np.repeat(np.arange(len(size)), size)
                levels = level(sketch.value, sets)
                order = np.lexsort((sets, levels, text))
                prefix = size - (size * percent + 99) // 100 + 1
                in_prefix = np.arange(len(sets)) - start[text] < prefix[text]
                shared = order[in_prefix & (levels[order] > 0)]
                tokens = np.searchsorted(text[shared], np.arange(len(size) + 1))
                partners = np.diff(tokens) > 0
                data = sets.tobytes()
                yield pa.record_batch([
                    part["doc_id"], pa.array(size, pa.int64()),
                    pa.array([data[8 * a:8 * b] if p else None for a, b, p in zip(start, start[1:], partners)], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(tokens, pa.int32()), pa.array(sets[shared].view(np.int64)))],
                    names=["doc_id", "n", "shingles", "prefix"])

    found = staged(rows.mapInArrow(prefixes, "doc_id long, n long, shingles binary, prefix array<long>")
                   .withColumn("digest", F.sha2("shingles", 256)), "shingle-prefixes")
    sketch.destroy()  # all that needs it is written
    open_sets = found.filter("shingles is not null and doc_id is not null")

    # Equal sets, then equal prefixes and sizes, are one node each.
    classes = open_sets.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.first("n").alias("n"),
                                              F.first("prefix").alias("prefix"))
    nodes = staged(classes.withColumn("group", F.xxhash64("prefix", "n")), "prefix-groups")
    families = connected_components(group_pairs(nodes.select("group", "n", "prefix").distinct(), percent))
    members = nodes.join(families, nodes["group"] == families["node"], "left").select(
        "digest", "first_id", "n", F.coalesce("component", "group").alias("family"))
    tiles = members.groupBy("family").agg(F.count("*").alias("sets"), F.ceil(F.sum("n") / TILE).cast("int").alias("tiles")) \
        .filter("sets > 1")
    members = members.join(tiles, "family").select("digest", "first_id", "family", "tiles",
                                                   F.pmod(F.xxhash64("digest"), "tiles").cast("int").alias("tile"))
    sets = (open_sets.select("digest", F.col("doc_id").alias("first_id"), "shingles").join(members, ["digest", "first_id"])
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .select("family", F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two"),
                    "tile", "first_id", "shingles"))

    def verify(table: pa.Table) -> pa.Table:
        table = table.append_column("size", pc.binary_length(table["shingles"])) \
            .sort_by([("tile", "ascending"), ("size", "ascending")])
        tile, ids = table["tile"].to_numpy(), table["first_id"].to_numpy()
        arrays = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        first = int((tile == tile[0]).sum()) if tile[0] != tile[-1] else 0
        pairs = [(ids[a], ids[b]) for a, b in links_in_tile(arrays, percent, first)]
        return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()),
                         "b": pa.array([p[1] for p in pairs], pa.int64())})

    links = sets.groupBy("family", "one", "two").applyInArrow(verify, "a long, b long")
    copies = open_sets.join(classes.select("digest", "first_id"), "digest").filter("doc_id != first_id") \
        .select("doc_id", "first_id")
    components = connected_components(links.union(copies))
    return (found.select("doc_id", "n").join(components, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep, with all its columns, the document with the smallest id of each group of near duplicates.

    Rows with a null id stay.  If rows share the id that stays, one of them stays.
    """
    groups = similar_groups(docs, id_col=id_col, text_col=text_col)
    dropped, place = fresh_name(docs, "dropped_id"), fresh_name(docs, "place")
    others = groups.filter("doc_id != component_id").select(F.col("doc_id").alias(dropped)).distinct()
    first = Window.partitionBy(id_col).orderBy(F.xxhash64(text_col))
    return (docs.join(others, F.col(id_col) == F.col(dropped), "left_anti")
            .withColumn(place, F.when(F.col(id_col).isNotNull(), F.row_number().over(first)))
            .filter(F.coalesce(place, F.lit(1)) == 1).drop(place))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share nine tenths of their three-word shingles."""
    return similar_groups(read_documents(spark, folder), words=3, percent=90)
