"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the documents that the stage before it kept.  All but the last
return the columns that they got, so stages can be left out or run alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm import byte_bpe, jaccard_join, line_dedup, mixing, quality
from tidewater.llm.common import read_documents
from tidewater.session import staged


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects (a score under 0.5)."""
    scored = quality.score_quality(docs, quality.quality_sample(spark, sf_dir))
    return scored.filter("score >= 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete line runs that an earlier document has, and documents of which nothing is left."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.filter("n_removed = 0 or n_removed < n_lines").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles, similarity 0.8)."""
    return jaccard_join.keep_one_of_each_group(docs).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a scarce source repeats."""
    return mixing.mix_sources(docs, weights=mixing.LANGUAGE_WEIGHTS).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts to token ids, as little-endian 32-bit integers."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.encode_texts(docs, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing sources", mix_sources),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next stage reads it."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "corpus-pipeline")
    return docs
