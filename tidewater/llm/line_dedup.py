"""Removal of line runs that repeat across (and within) documents, found by winnowing.

Every two neighbouring lines have a hash.  Of each window of two such hashes, the
smaller one is kept as a fingerprint, so any three lines that two texts share
hold a fingerprint that both texts keep.  Only around fingerprints that repeat
are matches extended, by one line each way: of the three-line groups found there,
the first occurrence stays and the lines of all later ones are deleted.  Longer
runs are covered by their groups, so the work grows with the number of lines,
however long the runs are and however often they repeat.

A line of ``LONG_LINE`` characters or more is a passage of its own; shorter ones,
such as stock phrases and headings, count only in groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidewater.llm.common import fresh_name, read_documents
from tidewater.session import staged

GROUP = 3
#: About 20 words. Characters also measure lines of languages that put no spaces between words.
LONG_LINE = 100


def fingerprints(lines: Column, pairs: Column) -> Column:
    """Fingerprints among the hashes of neighbouring lines, each with the groups that extend it.

    ``pairs[i]`` is the hash of lines ``i`` and ``i + 1``.  A fingerprint is a
    struct of its ``hash`` and ``groups``, an array of ``(group, start)``.
    """
    def group(start: Column) -> Column:
        found = F.struct(F.xxhash64(*[F.get(lines, start + k) for k in range(GROUP)]).alias("group"), start.alias("start"))
        return F.when((start >= 0) & (start + GROUP <= F.size(lines)), found)

    def mark(pair: Column, i: Column) -> Column:
        least = F.coalesce(pair <= F.get(pairs, i - 1), F.lit(False)) | F.coalesce(pair <= F.get(pairs, i + 1), F.lit(False))
        return F.when(least, F.struct(pair.alias("hash"), F.array_compact(F.array(group(i - 1), group(i))).alias("groups")))

    return F.array_compact(F.transform(pairs, mark))


def repeated_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Positions of the lines to delete: ``doc, text_hash, gone``, with ``gone`` in order."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    hashed = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text).alias("text_hash"), F.split(text, "\n").alias("texts")) \
        .withColumn("lines", F.transform("texts", lambda x: F.xxhash64(x)))
    paired = hashed.withColumn("pairs", F.transform(
        F.slice("lines", F.lit(1), F.size("lines") - 1), lambda x, i: F.xxhash64(x, F.get("lines", i + 1))))
    long = F.array_compact(F.transform("texts", lambda x, i: F.when(
        F.length(x) >= LONG_LINE, F.struct(F.get("lines", i).alias("group"), i.alias("start")))))
    found = staged(paired.select("doc", "text_hash", fingerprints(F.col("lines"), F.col("pairs")).alias("marks"),
                                 long.alias("long")), "line-fingerprints")

    marks = found.select("doc", "text_hash", F.explode("marks").alias("mark")).select("doc", "text_hash", "mark.*")
    repeated = marks.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash")
    groups = marks.join(repeated, "hash").select("doc", "text_hash", F.explode("groups").alias("at"), F.lit(GROUP).alias("size"))
    alone = found.select("doc", "text_hash", F.explode("long").alias("at"), F.lit(1).alias("size"))
    places = groups.union(alone).select("size", "at.group", F.struct("doc", "text_hash", "at.start").alias("place"))
    first = places.groupBy("size", "group").agg(F.min("place").alias("first"), F.max("place").alias("last")) \
        .filter(~F.col("first").eqNullSafe(F.col("last"))).drop("last")
    later = places.join(first, ["size", "group"]).filter(~F.col("place").eqNullSafe(F.col("first")))
    gone = later.select("place.doc", "place.text_hash", F.explode(
        F.sequence("place.start", F.col("place.start") + F.col("size") - 1)).alias("line"))
    return gone.groupBy("doc", "text_hash").agg(F.sort_array(F.collect_set("line")).alias("gone"))


def without(lines: Column, gone: Column) -> Column:
    """The elements of ``lines`` whose positions are not in the sorted array ``gone``: the stretches between them."""
    def stretch(end: Column, i: Column) -> Column:
        start = F.when(i > 0, F.get(gone, i - 1) + 1).otherwise(0)
        return F.slice(lines, start + 1, end - start)

    return F.flatten(F.transform(F.concat(gone, F.array(F.size(lines))), stretch))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Delete later repeats of line runs; add ``n_lines`` and ``n_removed``.

    A line goes if it lies in a group of ``GROUP`` lines, or has ``LONG_LINE``
    characters, and that group or line also stands earlier: in a smaller id, or
    further up in the same text.  One or two short lines stay.  A null text stays
    null and has no lines.  Rows that repeat id and text count as one document
    and are treated alike.  Columns of ``docs`` named like the added ones are
    replaced.
    """
    found = repeated_lines(docs, id_col, text_col)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    key, gone, lines = (fresh_name(docs, c) for c in ("text_hash", "gone", "split_lines"))
    found = found.select(F.col("doc").alias(f"{key}_doc"), F.col("text_hash").alias(f"{key}_of"), F.col("gone").alias(gone))
    rows = docs.withColumn(key, F.xxhash64(text))
    joined = rows.join(found, rows[id_col].eqNullSafe(found[f"{key}_doc"]) & (rows[key] == found[f"{key}_of"]), "left") \
        .withColumn(lines, F.split(text, "\n"))
    return (joined.withColumns({
        "n_lines": F.when(F.col(text_col).isNull(), 0).otherwise(F.size(lines)),
        "n_removed": F.coalesce(F.size(gone), F.lit(0)),
        text_col: F.when(F.col(gone).isNull(), F.col(text_col))
                   .otherwise(F.array_join(without(F.col(lines), F.col(gone)), "\n"))})
            .drop(key, gone, lines, f"{key}_doc", f"{key}_of"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the line runs that an earlier document has, as counts and a digest of what is left."""
    return drop_repeated_lines(read_documents(spark, folder)).select(
        "doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
