"""Document quality by a vote of the nearest labelled documents in a latent space.

The terms of a document are patterns, not words, so they mean the same in every
language: groups of three character kinds (letter, capital, digit, space, each
common sign), and words that repeat the word before them.  Weighted term
frequencies are reduced to a few latent dimensions by a singular value
decomposition of the labelled sample.  Each document is compared with all
labelled vectors, block by block, and the most similar ones vote by similarity.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm.common import read_documents
from tidewater.llm.scoring import add_score, held_out, labelled_sample
from tidewater.llm.word_hashes import words_of

#: Labelled documents that the classifier is fitted on, at most.
SAMPLE = 2000
DIMENSIONS = 32
VOTERS = 15

#: Character kinds: 0 letters (and all bytes beyond ASCII), 1 capitals, 2 digits, 3 space, 4 line end, then signs.
KINDS = np.zeros(256, np.int64)
KINDS[ord("A"):ord("Z") + 1], KINDS[ord("0"):ord("9") + 1] = 1, 2
KINDS[[0x20, 0x09]], KINDS[[0x0A, 0x0D]] = 3, 4
for number, sign in enumerate([*b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"]):
    KINDS[sign] = 5 + number % 11
TERMS = 16 ** 3 + 1


def term_counts(texts: pa.Array) -> np.ndarray:
    """Counts of all terms for each text; the last term is a word like the one before."""
    found, count = words_of(texts), len(texts)
    sizes = np.array([len(x.as_buffer()) for x in texts], np.int64)
    kinds, owner = KINDS[found.data], np.repeat(np.arange(count), sizes)
    triples = kinds[:-2] * 256 + kinds[1:-1] * 16 + kinds[2:]
    inside = owner[:-2] == owner[2:]
    counts = np.bincount(owner[:-2][inside] * TERMS + triples[inside], minlength=count * TERMS).reshape(count, TERMS)
    word_owner = np.repeat(np.arange(count), np.diff(found.first))
    again = (found.hashes[1:] == found.hashes[:-1]) & (word_owner[1:] == word_owner[:-1])
    counts[:, -1] = np.bincount(word_owner[1:][again], minlength=count)
    return counts


@dataclass
class NeighbourVote:
    """Labelled latent vectors and the projection that brings other documents to them."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], labels: np.ndarray) -> NeighbourVote:
        counts = np.zeros((len(texts), TERMS), np.float32)
        for i in range(0, len(texts), 100):
            counts[i:i + 100] = term_counts(pa.array(texts[i:i + 100], pa.string()))
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0)))  + 0.1
        matrix = cls.frequencies(counts, weights)
        # The singular vectors of the matrix are the leading eigenvectors of the smaller of its two products.
        strongest = np.argsort(-np.einsum("ij,ij->j", matrix, matrix), kind="stable")[:1024]
        leading = matrix[:, strongest].astype(float)
        _, axes = np.linalg.eigh(leading.T @ leading)
        projection = np.zeros((TERMS, DIMENSIONS))
        projection[strongest] = axes[:, ::-1][:, :DIMENSIONS]
        return cls(weights, projection, cls.unit(matrix @ projection), labels.astype(float))

    @staticmethod
    def frequencies(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        out = counts / np.maximum(counts.sum(1), 1)[:, None].astype(np.float32)
        np.sqrt(out, out=out)
        out *= weights
        return out

    @staticmethod
    def unit(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-12)[:, None]

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """The share of label 1 among the nearest labelled documents, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        scores = []
        for start in range(0, len(texts), 250):
            counts = term_counts(texts.slice(start, 250)).astype(np.float32)
            vectors = self.unit(self.frequencies(counts, self.weights) @ self.projection)
            cosines = vectors @ self.vectors.T
            voters = min(VOTERS, cosines.shape[1])
            near = np.argpartition(-cosines, voters - 1, axis=1)[:, :voters]
            weight = np.maximum(np.take_along_axis(cosines, near, 1), 0) ** 8 + 1e-9
            voted = (weight * self.labels[near]).sum(1) / weight.sum(1)
            scores.append(np.where(np.any(vectors, axis=1), voted, self.labels.mean()))
        return np.clip(np.concatenate(scores or [np.zeros(0)]), 0, 1)


def score_quality(docs: DataFrame, labelled: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to every row of ``docs``.

    ``labelled`` has ``text`` and ``label``; one task fits the classifier on it, so
    it must be a bounded sample.  A text without any term gets the sample's share
    of label 1, and without labelled rows every score is 0.5.  A null text is an
    empty one.
    """
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        fitted = NeighbourVote.fit([row["text"] for row in rows], np.array([row["label"] for row in rows], float))
        yield pa.record_batch([pa.array([pickle.dumps(vars(fitted))], pa.binary())], names=["model"])

    fitted = labelled.select("text", "label").repartition(1).mapInArrow(fit, "model binary").first()
    model = docs.sparkSession.sparkContext.broadcast(bytes(fitted["model"]) if fitted else None)

    def make() -> NeighbourVote:
        if model.value is None:
            return NeighbourVote.fit([], np.zeros(0))
        return NeighbourVote(**pickle.loads(model.value))

    return add_score(docs, text_col, make)


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled documents that the quality score learns from."""
    labels = read_documents(spark, folder, "labels").filter(~held_out(F.col("doc_id"), 3, 1))
    return labelled_sample(read_documents(spark, folder), labels, "quality", SAMPLE)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for quality."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return score_quality(docs, quality_sample(spark, folder)).select(
        "doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
