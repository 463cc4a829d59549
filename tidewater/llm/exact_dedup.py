"""Exact de-duplication of documents by recipes of content-defined chunks.

A text is cut where its own content says so (a sentence or line end after a
minimum length), so equal texts always have equal chunks.  Each distinct chunk
gets an identifier: its 64-bit fingerprint plus a number that tells apart
different chunks with the same fingerprint, found by comparing SHA-256 digests.
Two texts are equal when their ordered lists of identifiers are equal.  Only
fingerprints, digests and identifiers are shuffled, never the texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidewater.llm.common import lower_ascii, read_documents
from tidewater.session import staged

MIN_CHUNK = 1024
MAX_CHUNK = 16384


def chunks_of(text: Column, least: int = MIN_CHUNK, most: int = MAX_CHUNK) -> Column:
    """Cut ``text`` after the first sentence or line end past ``least`` characters, at ``most`` at the latest.

    The chunks, put together, are the text again; an empty text has none.
    """
    pattern = rf"(?s).{{{least - 1},{most - 1}}}?(?:[.!?\n](?=\s)|\z)|.{{1,{most}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                fingerprint: Callable[[Column], Column] = F.xxhash64, least: int = MIN_CHUNK) -> DataFrame:
    """Return one row per input row: ``doc_id, keep_id, group_size, kept, text_sha256, n_chunks``.

    Texts are equal when identical after lower-casing A to Z; a null text is an
    empty one.  Of equal texts, the row with the largest id stays; a null id
    counts as smaller than any other.  If rows repeat id and text, one of them
    stays.  Other columns of ``docs`` are ignored.
    """
    text = lower_ascii(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    pieces = staged(
        rows.select("doc_id", F.sha2("text", 256).alias("text_sha256"),
                    F.posexplode_outer(F.transform(chunks_of(F.col("text"), least), lambda c: F.struct(
                        fingerprint(c).alias("fp"), F.sha2(c, 256).alias("digest")))).alias("pos", "piece"))
        .select("doc_id", "text_sha256", F.coalesce("pos", F.lit(0)).alias("pos"), "piece.fp", "piece.digest"),
        "chunk-recipes")

    clashes = (pieces.groupBy("fp").agg(F.min("digest").alias("least"), F.max("digest").alias("most"))
               .filter("least < most").select("fp"))
    variants = (pieces.join(clashes, "fp", "left_semi").groupBy("fp")
                .agg(F.sort_array(F.collect_set("digest")).alias("digests")))
    identified = pieces.join(variants, "fp", "left").select(
        "doc_id", "text_sha256", "pos", "fp",
        F.coalesce(F.array_position("digests", F.col("digest")).cast("int"), F.lit(0)).alias("variant"))

    recipes = identified.groupBy("doc_id", "text_sha256").agg(
        F.transform(F.sort_array(F.collect_set(F.struct("pos", "fp", "variant"))),
                    lambda x: F.struct(x["fp"].alias("fp"), x["variant"].alias("variant"))).alias("recipe"),
        F.count_if(F.col("pos") == 0).alias("copies"))
    recipes = staged(recipes, "document-recipes")
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    return (recipes.join(groups, "recipe")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                    "text_sha256",
                    F.size(F.filter("recipe", lambda x: x["fp"].isNotNull())).alias("n_chunks")))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by equal text and tell which one of each group stays."""
    return find_copies(read_documents(spark, folder))
