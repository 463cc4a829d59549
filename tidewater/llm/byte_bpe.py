"""Byte-level BPE: texts to token ids and back.

The distinct words of each batch of texts are encoded together.  Words of equal
length form one array of token ids, and the ranked merges are folded over it:
each step joins, in every word, the neighbouring pair whose joined bytes have
the lowest rank, until no word has such a pair.  Decoding puts the byte pieces
of the ids together.  The rank file is read once on the driver and sent to the
tasks; its size is fixed by the tokenizer.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm.common import read_documents, slices

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_MERGE = np.int32(2**31 - 1)
#: Longer words are merged one by one, in time n log n.
LONGEST_TOGETHER = 40
#: Encoded words that a task remembers at most.
REMEMBERED = 150_000


def read_ranks(path: str) -> list[bytes]:
    """The byte pieces of a ``.tiktoken`` file; a piece's position is its rank and id."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, lines)}
    return [ranked[i] for i in range(len(ranked))]


class Encoder:
    """Encodes words with one rank table."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        ids = {piece: i for i, piece in enumerate(pieces)}
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], np.int32)
        #: (left id, right id) -> id of the joined bytes
        self.merges = {(ids[p[:k]], ids[p[k:]]): i for i, p in enumerate(pieces)
                       for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids}
        keys = np.array([(a << 32) | b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.joined = keys[order], np.array(list(self.merges.values()), np.int32)[order]
        each = np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256)
        self.joined_bytes = self.join_ids(*each).reshape(256, 256)
        self.words: dict[str, bytes] = {}

    def join_ids(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of joined pairs; NO_MERGE where the joined bytes are no piece or a side is missing."""
        pairs = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, self.joined[at], NO_MERGE)

    def encode_together(self, words: np.ndarray) -> list[bytes]:
        """Encode an array of equally long words (words x bytes) to little-endian 32-bit ids."""
        ids = self.byte_ids[words]
        count = len(ids)
        out: list[bytes] = [b""] * count
        rows = np.arange(count)
        joined = self.joined_bytes[words[:, :-1], words[:, 1:]]
        while len(rows):
            width = ids.shape[1]
            at = joined.argmin(axis=1) if width > 1 else np.zeros(len(rows), int)
            best = joined[np.arange(len(rows)), at] if width > 1 else np.full(len(rows), NO_MERGE)
            done = best == NO_MERGE
            for row, word in zip(rows[done], ids[done]):
                out[row] = word.astype("<u4").tobytes()
            rows, ids, joined, at, best = rows[~done], ids[~done], joined[~done], at[~done], best[~done]
            if not len(rows):
                break
            # Every word that is left loses one id, so the words stay equally long.
            each, places = np.arange(len(rows)), np.arange(width - 1)
            ids = np.take_along_axis(ids, places + (places > at[:, None]), axis=1)
            ids[each, at] = best
            places = places[:-1]
            joined = np.take_along_axis(joined, places + (places >= at[:, None]), axis=1)
            for beside in (at - 1, at):
                inside = (beside >= 0) & (beside < width - 2)
                who, where = each[inside], beside[inside]
                joined[who, where] = self.join_ids(ids[who, where], ids[who, where + 1])
        return out

    def encode_long(self, word: bytes) -> bytes:
        """Encode one word by a heap of the pairs that could be joined."""
        ids = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(self.merges[pair], i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (ids[a], ids[b]) in self.merges:
                    heapq.heappush(heap, (self.merges[ids[a], ids[b]], a, ids[a], ids[b]))
        return np.array([x for x in ids if x >= 0], "<u4").tobytes()

    def learn(self, words: Iterable[str]) -> None:
        """Encode the words that are not remembered yet."""
        by_length = defaultdict(list)
        for word in words:
            by_length[len(word.encode())].append(word)
        for length, same in by_length.items():
            if length > LONGEST_TOGETHER:
                self.words.update((word, self.encode_long(word.encode())) for word in same)
            else:
                data = np.frombuffer("".join(same).encode(), np.uint8).reshape(len(same), length)
                self.words.update(zip(same, self.encode_together(data)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        split = [regex.findall(PATTERN, text) for text in texts]
        if len(self.words) > REMEMBERED:
            self.words.clear()
        self.learn(set().union(*split) - self.words.keys())
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> bytes:
        """Bytes of the text that the ids stand for."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text; return ``doc_id, ids, decoded``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, and
    ``decoded`` the bytes that they decode to.  A null text is an empty one and
    has no ids.  Special tokens are ordinary text.  Other columns are ignored.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(pieces.value)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = encoder.encode(part["text"].to_pylist())
                yield pa.record_batch([part["doc_id"], pa.array(ids, pa.binary()),
                                       pa.array(map(encoder.decode, ids), pa.binary())],
                                      names=["doc_id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, ids binary, decoded binary")


def token_digests(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Encode all documents and decode them again; digests of the ids and of the decoded bytes.

    ``rank_file`` defaults to the 50k byte-level vocabulary in ``$TOKENIZER_DIR``.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_texts(read_documents(spark, folder), path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
