"""A merged count sketch that tells which hashes may occur more than once in a corpus.

Each task counts the hashes of its texts in the cells of one large table.  The
partial tables travel as packed cell numbers, are added up block by block, and
only a few bits per cell come back.  Counts are never too low, so a hash that does
repeat is never missed.

The table grows with the texts, since most hashes would share a cell in a small one
and seem to repeat.  One bit per cell tells whether its count is above one.  How far
above, on a logarithmic scale, is kept for runs of neighbouring cells.  The table stops
growing at ``MOST_BITS``, which keeps it safe to broadcast.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from tidewater.session import staged

#: Cells that have a level of their own, as a power of two: 16 MB for each of the three bitmaps.
LEVEL_BITS = 27
#: The largest number of cells, as a power of two: 128 MB for the bitmap of repeats.
MOST_BITS = 30
BLOCK_BITS = 16
#: The largest counts of levels 0 to 6; level 7 is beyond them.
LEVELS = np.array([4 ** i for i in range(7)])


def bits_for(hashes: int, least: int = LEVEL_BITS) -> int:
    """The table size, as a power of two, that gives each of ``hashes`` a cell."""
    return min(MOST_BITS, max(least, hashes.bit_length()))


def cells_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def packed(hashes: np.ndarray, bits: int) -> pa.RecordBatch:
    """Rows of block number and packed 16-bit cell numbers; a hash that is given twice counts twice."""
    cells = np.sort(cells_of(hashes, bits))
    blocks = cells >> BLOCK_BITS
    cut = np.flatnonzero(np.diff(blocks, prepend=-1))
    offsets = np.append(cut, len(cells)).astype(np.int32) * 2
    data = (cells & ((1 << BLOCK_BITS) - 1)).astype("<u2")
    return pa.record_batch([pa.array(blocks[cut].astype(np.int32)), pa.Array.from_buffers(
        pa.binary(), len(cut), [None, pa.py_buffer(offsets), pa.py_buffer(data)])], names=["block", "cells"])


def merge(batches: Iterator[pa.RecordBatch], run: int) -> Iterator[pa.RecordBatch]:
    """Add up sorted blocks of packed cells, with one level for each ``run`` of cells; one block is in memory at a time."""
    current, counts = None, np.zeros(1 << BLOCK_BITS, np.int64)

    def bitmap(flags: np.ndarray) -> pa.Array:
        return pa.array([zlib.compress(np.packbits(flags, bitorder="little"), 1)], pa.binary())

    def bits() -> pa.RecordBatch:
        levels = np.searchsorted(LEVELS, counts)
        highest = levels.reshape(-1, run).max(axis=1)
        return pa.record_batch([pa.array([current], pa.int32()), bitmap(levels > 0),
                                *(bitmap(highest >> bit & 1) for bit in range(3))],
                               names=["block", "repeats", "ones", "twos", "fours"])

    for batch in batches:
        blocks, cells = batch["block"].to_numpy(), batch["cells"]
        for rows in np.split(np.arange(len(blocks)), np.flatnonzero(np.diff(blocks)) + 1) if len(blocks) else []:
            if blocks[rows[0]] != current:
                if current is not None:
                    yield bits()
                current, counts = blocks[rows[0]], np.zeros(1 << BLOCK_BITS, np.int64)
            hit = np.frombuffer(b"".join(cells.slice(rows[0], len(rows)).to_pylist()), "<u2")
            counts += np.bincount(hit, minlength=1 << BLOCK_BITS)
    if current is not None:
        yield bits()


def repeat_levels(rows: DataFrame, hashes_of: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
                  bytes_per_hash: int, level_bits: int = LEVEL_BITS) -> Broadcast:
    """Sketch the hashes that ``hashes_of`` yields for batches of ``rows``; the broadcast value is for ``level``.

    ``rows`` has one column, ``text``, with a hash for about every ``bytes_per_hash`` bytes.
    """
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    bits = bits_for(size // bytes_per_hash, level_bits)
    run = 1 << (bits - level_bits)
    # Enough hashes at a time that a block gets many of them, in one row.
    at_once = 100 << (bits - BLOCK_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for hashes in hashes_of(batches):
            waiting.append(hashes)
            if sum(map(len, waiting)) >= at_once:
                yield packed(np.concatenate(waiting), bits)
                waiting = []
        if waiting:
            yield packed(np.concatenate(waiting), bits)

    merged = (rows.mapInArrow(count, "block int, cells binary").repartition("block").sortWithinPartitions("block")
              .mapInArrow(lambda batches: merge(batches, run),
                          "block int, repeats binary, ones binary, twos binary, fours binary"))
    repeats = np.zeros(1 << (bits - 3), np.uint8) if run > 1 else None
    levels = np.zeros((3, 1 << (level_bits - 3)), np.uint8)

    def put(bitmap: np.ndarray, block: int, data: bytes) -> None:
        part = np.frombuffer(zlib.decompress(data), np.uint8)
        bitmap[block * len(part):(block + 1) * len(part)] = part

    # Written first, all blocks are merged side by side; an iterator alone would merge one partition after another.
    for row in staged(merged, "repeat-sketch").toLocalIterator():
        if repeats is not None:
            put(repeats, row["block"], row["repeats"])
        for bitmap, data in zip(levels, row[2:]):
            put(bitmap, row["block"], data)
    return rows.sparkSession.sparkContext.broadcast((repeats, levels))


def level(sketch: tuple[np.ndarray | None, np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """0 for hashes that occur once, and up to 7 for those that may be most frequent."""
    def look_up(bitmap: np.ndarray) -> np.ndarray:
        cells = cells_of(hashes, len(bitmap).bit_length() + 2)
        return (bitmap[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1

    repeats, levels = sketch
    found = sum(look_up(bitmap) << i for i, bitmap in enumerate(levels))
    return found if repeats is None else found * look_up(repeats)
