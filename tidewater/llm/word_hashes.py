"""Hashes of words and of word sequences for a whole slice of texts at once.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Polynomial prefix sums modulo 2**64 give the hash of
any word or word sequence by one subtraction, so the cost per word does not
depend on the length of the sequences.  Such sums can't tell some very long
sequences apart, so long words get a cryptographic hash instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
#: Bytes up to which a word is hashed by its polynomial.
LONGEST_SUM = 32


class Polynomial:
    """Hashes of consecutive elements as a polynomial with an odd base, which has an inverse."""

    def __init__(self, seed: int):
        random = np.random.default_rng(seed)
        self.bytes = random.integers(0, 2**64, 256, np.uint64)
        self.base = int(random.integers(0, 2**63, dtype=np.uint64)) * 8 % 2**64 + 5
        self.inverse = pow(self.base, -1, 2**64)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def grow(self, n: int) -> None:
        """Have the powers of the base and of its inverse up to ``n``."""
        if len(self.powers) <= n:
            def powers(x: int) -> np.ndarray:
                factors = np.full(n * 5 // 4 + 1, x, np.uint64)
                factors[0] = 1
                return np.cumprod(factors, dtype=np.uint64)
            self.powers, self.inverses = powers(self.base), powers(self.inverse)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Prefix sums from which ``between`` gets the hash of any range of ``values``."""
        self.grow(len(values))
        out = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[:len(values)], out=out[1:])
        return out

    def between(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the ranges from ``start`` up to ``end``."""
        return mixed((sums[end] - sums[start]) * self.inverses[start] + (end - start).astype(np.uint64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


FIRST, SECOND = Polynomial(1), Polynomial(2)


@dataclass
class Words:
    """All words of a slice of texts: byte ranges in ``data``, and each text's range of words."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # of each text, and the number of words at the end
    hashes: np.ndarray

    def sequences(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where a sequence of ``length`` words of one text starts, and that text's position."""
        counts = np.diff(self.first)
        text = np.repeat(np.arange(len(counts)), counts)
        at = np.arange(len(text))
        whole = at + length <= self.first[1:][text]
        return at[whole], text[whole]


def words_of(texts: pa.Array, lower: bool = False, inside: np.ndarray = ~SPACE) -> Words:
    """Find and hash the words of a string array without nulls.

    ``lower`` maps A to Z to a to z first; ``inside`` tells for each byte whether it can be part of a word.
    """
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = LOWER[data]
    letter = inside[data]
    # A word starts at a letter after a space or at the start of a text, and ends likewise.
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    previous = np.concatenate([[False], letter])
    current = np.concatenate([letter, [False]])
    start = np.flatnonzero(current & (~previous | cut))
    end = np.flatnonzero(previous & (~current | cut))
    hashes = FIRST.between(FIRST.sums(FIRST.bytes[data]), start, end)
    for i in np.flatnonzero(end - start > LONGEST_SUM).tolist():
        hashes[i] = int.from_bytes(blake2b(data[start[i]:end[i]], digest_size=8).digest(), "little")
    return Words(data, start, end, np.searchsorted(start, offsets), hashes)
