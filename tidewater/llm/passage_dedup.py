"""Removal of passages that stand in an earlier document, with a count sketch as a first filter.

A window is a run of ``WINDOW`` consecutive words.  Each window has an anchor:
the group of ``GRAM`` words in it with the smallest hash, which is the same
wherever the window stands.  A first pass counts the documents of each anchor in
a merged sketch.  Its counts are never too low, so a window whose anchor occurs
once can't repeat.  A second pass groups the other windows by 95 bits of two
independent hashes, and finds the earliest document of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewater.llm.common import read_documents, slices
from tidewater.llm.repeat_sketch import level, repeat_levels
from tidewater.llm.word_hashes import FIRST, SECOND, Words, mixed, words_of

WINDOW = 50
GRAM = 8


def anchors(words: Words, starts: np.ndarray) -> np.ndarray:
    """The smallest hash of ``GRAM`` words within each window, spread evenly over 64 bits again."""
    at = np.arange(max(0, len(words.hashes) - GRAM + 1))
    least = FIRST.between(FIRST.sums(words.hashes), at, at + GRAM)
    covered, wanted = 1, WINDOW - GRAM + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        covered += step
    return mixed(least[starts])


def repeated_windows(rows: DataFrame) -> DataFrame:
    """Start positions, by ``doc_id`` and ``text_hash``, of windows that a smaller ``doc_id`` has too."""
    def anchors_of(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part["text"])
                starts, text = words.sequences(WINDOW)
                found = anchors(words, starts)
                # Neighbouring windows mostly share their anchor: count it once, then once for each document.
                new = (np.diff(found, prepend=np.uint64(0)) != 0) | (np.diff(text, prepend=-1) != 0)
                order = np.lexsort((found[new], text[new]))
                found, text = found[new][order], text[new][order]
                yield found[(np.diff(found, prepend=np.uint64(0)) != 0) | (np.diff(text, prepend=-1) != 0)]

    sketch = repeat_levels(rows.select("text"), anchors_of, bytes_per_hash=16)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part["text"])
                starts, text = words.sequences(WINDOW)
                open_ = level(sketch.value, anchors(words, starts)) > 0
                starts, text = starts[open_], text[open_]
                one, two = (p.between(p.sums(words.hashes), starts, starts + WINDOW) for p in (FIRST, SECOND))
                two >>= np.uint64(33)
                ids = part["doc_id"].to_numpy()[text]
                order = np.lexsort((ids, two, one))
                starts, text, one, two, ids = starts[order], text[order], one[order], two[order], ids[order]
                new = (np.diff(one, prepend=np.uint64(0)) != 0) | (np.diff(two, prepend=np.uint64(0)) != 0)
                new[:1] = True
                # What repeats within the slice is settled here, so a frequent window leaves each slice few times.
                earlier = ids > ids[new][np.cumsum(new) - 1] if len(ids) else np.zeros(0, bool)
                yield pa.record_batch([
                    pa.array(np.where(earlier, 0, one.view(np.int64))), pa.array(two.astype(np.int32)),
                    pa.array(ids), part["text_hash"].take(pa.array(text)),
                    pa.array((starts - words.first[text]).astype(np.int32)), pa.array(earlier)],
                    names=["one", "two", "doc_id", "text_hash", "pos", "earlier"])

    found = rows.mapInArrow(windows, "one long, two int, doc_id long, text_hash int, pos int, earlier boolean")
    # Settled windows need no group; a hash of their document spreads them over the partitions.
    spread = found.withColumn("one", F.when(F.col("earlier"), F.xxhash64("doc_id")).otherwise(F.col("one")))
    first = F.min("doc_id").over(Window.partitionBy("one", "two"))
    return (spread.withColumn("first_id", first).filter("earlier or doc_id > first_id")
            .select("doc_id", "text_hash", "pos"))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id, n_words, n_removed, text`` for every row, without passages of earlier documents.

    Words are runs of anything but space, tab and line, page or carriage breaks,
    and are compared as they are.  A word goes if a window of 50 words covers it
    that also starts in a document with a smaller id.  The rest is joined by
    single spaces.  A null text has no words.  A null id counts as smaller than
    any other.  Rows that share an id never remove words from each other.  Other
    columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    least = -(1 << 63)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(least)).alias("doc_id"), text.alias("text"),
                       F.hash(text).alias("text_hash"))
    starts = repeated_windows(rows).groupBy("doc_id", "text_hash").agg(F.collect_set("pos").alias("starts"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                total, removed, kept = [], [], []
                for text, starts in zip(part["text"], part["starts"]):
                    words = text.as_buffer().to_pybytes().split()
                    total.append(len(words))
                    if starts.is_valid:
                        change = np.zeros(len(words) + 1, np.int64)
                        at = starts.values.to_numpy()
                        np.add.at(change, at, 1)
                        np.add.at(change, at + WINDOW, -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                    removed.append(total[-1] - len(words))
                    kept.append(b" ".join(words))
                yield pa.record_batch([part["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                       pa.array(kept, pa.binary()).cast(pa.string())],
                                      names=["doc_id", "n_words", "n_removed", "text"])

    return (rows.join(starts, ["doc_id", "text_hash"], "left").select("doc_id", "text", "starts")
            .mapInArrow(remove, "doc_id long, n_words long, n_removed long, text string")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(least))))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages of 50 words and more that an earlier document has."""
    return drop_repeated_passages(read_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
