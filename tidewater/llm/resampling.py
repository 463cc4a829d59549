"""Importance resampling of documents towards a target text distribution.

Documents and target texts are described by hashed runs of one or two words.
A bucket's gain says how much more frequent it is in the target than in the
corpus; a document's weight is the mean gain of its features.  Drawing the
highest sums of weight and seeded Gumbel noise samples without replacement in
proportion to the exponential of the weight.

The texts of a batch are joined with separators, and one regex pass finds all
words.  Their places are then searched among the starts of the documents, which
tells the runs that would cross from one document into the next.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewater.llm.common import fresh_name, read_documents, slices
from tidewater.session import staged

BUCKETS = 10_000
#: A word is a run of ASCII letters, digits and bytes of other characters; the group keeps words when splitting.
WORD = re.compile(rb"([0-9a-z\x80-\xff]+)")
#: Joined text that is split at once.
PIECE = 4 << 20
MIN_WORDS, PERCENT, SEED = 20, 25, 7


def batch_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document and bucket of every feature, and the number of words of every document."""
    joined = b"\0".join(texts).lower()
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    documents, buckets, words_of = [], [], np.zeros(len(texts), np.int64)
    at, last_hash, last_document = 0, 0, -1
    while at < len(joined):
        # A piece ends between two words, however long the texts are.
        end = min(at + PIECE, len(joined))
        if end < len(joined):
            rest = WORD.match(joined, end)
            end = rest.end() if rest else end
        parts = WORD.split(joined[at:end])
        words = parts[1::2]
        if words:
            lengths = np.fromiter(map(len, parts), np.int64, len(parts))
            places = at + np.cumsum(lengths)[:-1:2]
            document = np.searchsorted(starts, places, "right") - 1
            single = list(map(crc32, words))
            before = [last_hash, *single[:-1]]
            pairs = np.fromiter(map(crc32, [b" " + w for w in words], before), np.int64, len(words))
            inside = document == np.concatenate([[last_document], document[:-1]])
            documents += [document, document[inside]]
            buckets += [np.array(single, np.int64) % BUCKETS, pairs[inside] % BUCKETS]
            words_of += np.bincount(document, minlength=len(texts))
            last_hash, last_document = single[-1], document[-1]
        at = end
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *documents]), np.concatenate([none, *buckets]), words_of


def texts_of(batch: pa.RecordBatch, column: str) -> list[bytes]:
    return batch[column].cast(pa.binary()).fill_null(b"").to_pylist()


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Features of all texts, counted by bucket; each task adds up its own texts first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, text_col):
                total += np.bincount(batch_features(texts_of(part, text_col))[1], minlength=BUCKETS)
        kept = np.flatnonzero(total)
        yield pa.record_batch([pa.array(kept), pa.array(total[kept])], names=["bucket", "n"])

    found = (docs.select(F.col(text_col).cast("string").alias(text_col)).mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).collect())  # at most BUCKETS rows
    counts = np.zeros(BUCKETS, np.int64)
    for row in found:
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to corpus frequency, with one added to each count."""
    all_corpus, all_target = int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + BUCKETS) / ((s + 1) * (all_target + BUCKETS))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh_documents(docs: DataFrame, target: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_features, n_words, weight`` to the documents; columns of these names are replaced.

    A null text has no features, like an empty one, and a document without
    features weighs 0.  Without target texts every bucket still has its gain.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    plain = docs.drop("n_features", "n_words", "weight")
    added = ("n_features", "n_words", "weight")
    schema = plain.select("*", *[F.lit(0).cast("long").alias(c) for c in added]).schema
    for field in schema:
        field.nullable = True

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                document, bucket, words = batch_features(texts_of(part, text_col))
                features = np.bincount(document, minlength=part.num_rows)
                sums = np.zeros(part.num_rows, np.int64)
                np.add.at(sums, document, gains[bucket])
                yield pa.record_batch([*part.columns, pa.array(features), pa.array(words),
                                       pa.array(sums // np.maximum(features, 1))], names=schema.names)

    return plain.mapInArrow(weigh, schema)


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents that have at least ``min_words`` words, those most like ``target``.

    Returns every document's columns with ``n_features, n_words, weight, score,
    rank`` added; columns of these names are replaced.
    """
    return draw(weigh_documents(docs, target, text_col), percent, min_words, seed, id_col)


def draw(weighed: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED,
         id_col: str = "doc_id") -> DataFrame:
    """Add ``score`` and ``rank`` to weighed documents.

    Ranks count from 1 in the order of falling scores, ties by id, and are null
    for documents that are not drawn.  Documents that share an id share its
    noise; a null id counts as the empty text.
    """
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256),
                               1, 8), 16, 10).cast("long")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))
    row = fresh_name(weighed, "row_")
    weighed = weighed.drop("score", "rank").withColumns({"score": F.col("weight") + gumbel,
                                                         row: F.monotonically_increasing_id()})
    weighed = staged(weighed, "resampling")
    eligible = weighed.filter(F.col("n_words") >= min_words).select(
        F.col(row).alias("row"), F.col(id_col).alias("id"), "score")

    # Ranks without one global sort: documents with a higher score are counted by score.
    by_score = eligible.groupBy("score").agg(F.count("*").alias("n")).withColumn("block", F.floor(F.col("score") / 1000))
    above_block = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = by_score.groupBy("block").agg(F.sum("n").alias("n")).withColumn(
        "higher", F.coalesce(F.sum("n").over(above_block), F.lit(0))).drop("n")
    above = Window.partitionBy("block").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    higher = by_score.join(blocks, "block").select(
        "score", (F.col("higher") + F.coalesce(F.sum("n").over(above), F.lit(0))).alias("higher"))
    drawn = eligible.count() * percent // 100
    within = F.row_number().over(Window.partitionBy("score").orderBy("id", "row"))
    ranked = (eligible.join(higher.filter(F.col("higher") < drawn), "score")
              .select(F.col("row").alias(row), (F.col("higher") + within).cast("long").alias("rank"))
              .filter(F.col("rank") <= drawn))
    return weighed.join(ranked, row, "left").drop(row)


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents, those whose words are most like the benchmark's."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    weighed = weigh_documents(docs, read_documents(spark, folder, "benchmark")).drop("text")
    return draw(weighed).select("doc_id", "n_features", "weight", "score", "rank")
