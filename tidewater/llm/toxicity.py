"""Toxicity of documents, scored after undoing disguised spellings.

A disguised word is read as the output of a noisy channel.  Its characters form
a lattice: a digit or sign may stand for a letter that it resembles, a repeated
letter may be meant once or twice, and single letters set apart may be one word or several.
The Viterbi algorithm finds the likeliest reading under a character language
model of the corpus.  Plain words have one reading, so only suspicious ones are
decoded.  The restored words then score the document by weights learned from
labelled documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm.common import read_documents, slices
from tidewater.llm.scoring import add_score, held_out, labelled_sample
from tidewater.llm.word_hashes import LOWER, SPACE, words_of

#: Labelled documents that the word weights are learned from, at most.
SAMPLE = 20_000
#: Toxic texts that a word must explain beyond those of stronger words.
LEAST_TEXTS = 3
#: Share of a word's toxic texts that one stronger word may explain, if the word counts beside it.
MOST_SHARED = 0.75
#: Letters that a digit or sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}
SIGNS = re.escape("".join(LOOKALIKES))
#: What may stand between letters that are set apart.
APART = " .-_*"
#: Letters or lookalikes set apart within a word, or else a run of letters and lookalikes.
PIECES = re.compile(rf"(?<![^\W_])(?:[^\W\d_]|[{SIGNS}])(?:[.\-_*](?:[^\W\d_]|[{SIGNS}])){{2,}}(?![^\W_])|(?:[^\W\d_]|[{SIGNS}])+")
#: A letter next to a lookalike, a letter three times in a row, or letters set apart.
SUSPICIOUS = re.compile(rf"[^\W\d_][{SIGNS}]|[{SIGNS}][^\W\d_]|([^\W\d_])\1\1|[^\W\d_][.\-_*]|[.\-_*][^\W\d_]")
CODES = np.zeros(256, np.int64)
CODES[ord("a"):ord("z") + 1] = range(1, 27)
SIGN = np.isin(np.arange(256), [ord(c) for c in LOOKALIKES])
SEPARATOR = np.isin(np.arange(256), [ord(c) for c in APART[1:]])
LETTERS = ~SPACE & ~np.isin(np.arange(256), [*b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~0123456789"])


def trigram_counts(rows: DataFrame) -> np.ndarray:
    """Counts of letter trigrams over all texts; 0 stands for anything but a to z."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros(27 ** 3, np.int64)
            for part in slices(batch, "text"):
                codes = CODES[LOWER[np.frombuffer("\n".join(["", *part["text"].to_pylist(), ""]).encode(), np.uint8)]]
                total += np.bincount(codes[:-2] * 729 + codes[1:-1] * 27 + codes[2:], minlength=27 ** 3)
            seen = np.flatnonzero(total)
            yield pa.record_batch([pa.array(seen.astype(np.int32)), pa.array(total[seen])], names=["trigram", "n"])

    counts = np.zeros(27 ** 3)
    for trigram, n in rows.select("text").mapInArrow(count, "trigram int, n long").groupBy("trigram").agg(F.sum("n")).collect():
        counts[trigram] = n
    return counts


@dataclass
class Decoder:
    """Reads disguised words by a character language model."""

    logs: np.ndarray
    known: dict[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, counts: np.ndarray) -> Decoder:
        table = counts.reshape(27, 27, 27)
        pairs = (table.sum(0) + 0.5) / (table.sum((0, 2))[:, None] + 13.5)
        return cls(np.log((table + 5 * pairs) / (table.sum(2, keepdims=True) + 5)))

    def __post_init__(self) -> None:
        self.costs = (-self.logs).tolist()

    def readings(self, piece: str) -> str:
        """The likeliest reading as one word, the one that keeps double letters, and the one with word ends placed."""
        if piece not in self.known:
            if len(self.known) > 200_000:
                self.known.clear()
            text = joined(piece)
            found = {self.restore(piece), self.decode(text, signs=True, ends=piece[1:2] in tuple(APART), doubles=True)}
            if re.search(r"(.)\1", text, re.S):
                found.add(self.decode(re.sub(r"(.)\1+", r"\1\1", text, flags=re.S), doubles=True))
            self.known[piece] = " ".join(sorted(found))
        return self.known[piece]

    def restore(self, text: str) -> str:
        """The likeliest reading as one word; characters beyond a to z and the lookalikes stand for themselves."""
        return self.decode(joined(text))

    def decode(self, text: str, signs: bool = False, ends: bool = False, doubles: bool = False) -> str:
        """The likeliest reading.

        With ``signs``, a lookalike may also be a plain sign, which ends a word.
        With ``ends``, a word may end after any letter.  With ``doubles``, a
        letter that stands exactly twice is meant twice.
        """
        costs = self.costs
        # State: the last two letters' codes -> (cost so far, reading as a chain of its parts).
        states: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for run in re.finditer(r"(.)\1*", text, re.S):
            sign, length = run[1], len(run[0])
            options = []
            for letter in LOOKALIKES.get(sign, sign):
                code = ord(letter) - 96 if "a" <= letter <= "z" else 0
                if length != 2 or not doubles:
                    options.append((letter, (code,), 0.5 if length > 1 else 0.0))
                if length > 1:
                    options.append((letter * 2, (code, code), 0.5 if length > 2 else 0.0))
                    if ends:
                        options.append((f"{letter} {letter}", (code, 0, code), 0.5 if length > 2 else 0.0))
            if ends:
                options += [(f" {part}", (0, *codes), extra) for part, codes, extra in options]
            if signs and sign in LOOKALIKES:
                options.append((" ", (0,), 0.0))
            after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (first, second), (before, reading) in states.items():
                for part, codes, extra in options:
                    cost, one, two = before + extra, first, second
                    for code in codes:
                        cost, one, two = cost + costs[one][two][code], two, code
                    if (one, two) not in after or cost < after[one, two][0]:
                        after[one, two] = cost, (reading, part)
            states = after
        _, reading = min(((cost + costs[one][two][0], reading) for (one, two), (cost, reading) in states.items()),
                         key=lambda x: x[0])
        parts = []
        while reading:
            reading, part = reading
            parts.append(part)
        return "".join(reversed(parts))


def joined(piece: str) -> str:
    """A piece in lower case, with letters that were set apart put together."""
    return re.sub(r"[ .\-_*]", "", piece.lower())


def suspicious_pieces(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Pieces that may be disguised words, with the position of their text.

    Array operations find the few words with something odd; only those are searched by pattern.
    """
    words = words_of(texts)
    data, owner = words.data, np.repeat(np.arange(len(texts)), np.diff(words.first))
    letter = np.concatenate([LETTERS[data], np.zeros(4, bool)])
    after = [letter[k:len(data) + k] for k in range(5)]
    odd = SIGN[data] & (after[1] | np.concatenate([[False], after[0][:-1]]))
    same = data[1:] == data[:-1]
    odd[:-2] |= after[0][:-2] & same[1:] & same[:-1]
    sign, apart = (np.concatenate([kind[data], np.zeros(4, bool)]) for kind in (SIGN, SEPARATOR))
    either = letter | sign
    spelled = either[:-4] & apart[1:-3] & either[2:-2] & apart[3:-1] & either[4:]
    odd |= np.concatenate([spelled, np.zeros(len(data) - len(spelled), bool)]) & (after[0] | after[2] | after[4])
    at = np.searchsorted(words.start, np.flatnonzero(odd), "right") - 1
    for i in np.unique(at[at >= 0]).tolist():
        word = data[words.start[i]:words.end[i]].tobytes().decode(errors="ignore")
        yield from ((int(owner[i]), match[0]) for match in PIECES.finditer(word) if SUSPICIOUS.search(match[0]))
    single = (words.end - words.start == 1) & (data[words.start] < 128) & either[words.start]
    change = np.flatnonzero(np.diff(single, prepend=False, append=False) | np.diff(owner, prepend=-1, append=-1) != 0)
    for a, b in zip(change, change[1:]):
        if single[a] and b - a >= 3 and letter[words.start[a:b]].any():
            spelled_out = " ".join(data[words.start[a:b]].tobytes().decode())
            # A one-letter word may stand before or after the letters.
            yield from ((int(owner[a]), piece) for piece in (spelled_out, spelled_out[2:], spelled_out[:-2]))


def restored_words(texts: pa.Array, decoder: Decoder) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct words of each text, restored ones included, and the text of each."""
    plain = words_of(texts, lower=True, inside=LETTERS)
    owner = np.repeat(np.arange(len(texts)), np.diff(plain.first))
    extra = [(i, decoder.readings(piece)) for i, piece in suspicious_pieces(texts)]
    restored = words_of(pa.array([word for _, word in extra], pa.string()), lower=True, inside=LETTERS)
    position = np.repeat(np.arange(len(extra)), np.diff(restored.first))
    hashes = np.concatenate([plain.hashes, restored.hashes])
    owner = np.concatenate([owner, np.array([i for i, _ in extra], np.int64)[position]])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = (np.diff(hashes, prepend=np.uint64(0)) != 0) | (np.diff(owner, prepend=-1) != 0)
    return hashes[new], owner[new]


@dataclass
class WordScorer:
    """Scores texts by the telling words in them: each one leaves a chance that the text is clean."""

    decoder: Decoder
    words: np.ndarray
    clean: np.ndarray
    base: float

    def __call__(self, texts: pa.Array) -> np.ndarray:
        hashes, owner = restored_words(texts, self.decoder)
        at = np.minimum(np.searchsorted(self.words, hashes), max(len(self.words) - 1, 0))
        hit = self.words[at] == hashes if len(self.words) else np.zeros(len(hashes), bool)
        logs = np.bincount(owner[hit], np.log(self.clean[at[hit]]), len(texts)) if hit.any() else np.zeros(len(texts))
        return 1 - (1 - self.base) * np.exp(logs)


def telling_words(labelled: DataFrame, decoder: Decoder) -> tuple[np.ndarray, np.ndarray, float]:
    """Words that mark toxic texts, and the share of clean texts left among those with each.

    Candidates are words with more toxic texts than chance allows.  They are taken
    one by one, each time the one that explains most of the toxic texts left, so a
    harmless word that copies of a toxic text share explains nothing new.  A word
    that adds nothing is telling all the same if no clean text has it and its texts
    were explained by several others, none of them with more than ``MOST_SHARED``: copies share one explanation.
    """
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, owner = restored_words(part["text"], decoder)
                at = pa.array(owner)
                yield pa.record_batch([pa.array(hashes.view(np.int64)), part["row"].take(at), part["label"].take(at)],
                                      names=["word", "row", "label"])

    texts = labelled.select("text", F.xxhash64("text").alias("row"), "label")
    total, toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = (toxic + 0.5) / (total + 1)
    found = texts.mapInArrow(words, "word long, row long, label int")
    rate = F.sum("label") / F.count("*")
    # The Chernoff bound on the chance of so many toxic texts by accident must be far below one in all words.
    surprise = F.count("*") * (rate * F.log(rate / share) + F.when(rate < 1, (1 - rate) * F.log((1 - rate) / (1 - share)))
                               .otherwise(0.0))
    candidates = found.groupBy("word").agg(rate.alias("rate"), surprise.alias("surprise")).filter(
        (F.col("rate") > 0.5) & (F.col("surprise") > math.log(100 * max(total, 1))))
    pairs = found.join(candidates, "word", "left_semi").distinct().toPandas()
    names, word = np.unique(pairs["word"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    _, row = np.unique(pairs["row"].to_numpy(np.int64), return_inverse=True)
    label = pairs["label"].to_numpy(np.int64)
    chosen: dict[int, float] = {}
    bad_texts, good_texts = (np.bincount(word[label == x], minlength=len(names)) for x in (1, 0))
    all_words, all_rows, explained = word[label == 1], row[label == 1], np.full(row.max(initial=0) + 1, -1)
    while len(word):
        bad, good = (np.bincount(word[label == x], minlength=len(names)) for x in (1, 0))
        best = int(np.argmax(bad - 4 * good))
        if bad[best] - 4 * good[best] < LEAST_TEXTS:
            break
        chosen[best] = (good[best] + 1 - share) / (good[best] + bad[best] + 1)
        explained[row[word == best]] = best
        left = ~np.isin(row, row[word == best])
        word, row, label = word[left], row[left], label[left]
    for other in set(np.flatnonzero((bad_texts >= LEAST_TEXTS) & (good_texts == 0)).tolist()) - set(chosen):
        by, texts_by = np.unique(explained[all_rows[all_words == other]], return_counts=True)
        if (by >= 0).sum() >= LEAST_TEXTS and texts_by.max() <= MOST_SHARED * texts_by.sum():
            chosen[other] = (1 - share) / (bad_texts[other] + 1)
    order = sorted(chosen)
    return names[order], np.array([chosen[i] for i in order]), share


def score_toxicity(docs: DataFrame, labelled: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is more toxic) to every row of ``docs``.

    ``labelled`` has ``text`` and ``label`` (1: toxic) and should be a bounded
    sample, since the words that it finds telling are sent to all tasks.  A text
    without telling words, an empty one and a null get the same low score.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    decoder = Decoder.of(trigram_counts(rows))
    words, clean, share = telling_words(labelled, decoder)
    model = spark.sparkContext.broadcast((decoder.logs, words, clean))
    return add_score(docs, text_col, lambda: WordScorer(Decoder(model.value[0]), *model.value[1:], share / 10))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    labels = read_documents(spark, folder, "labels").filter(~held_out(F.col("doc_id"), 4, 2))
    return score_toxicity(docs, labelled_sample(docs, labels, "toxic", SAMPLE)).select(
        "doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
