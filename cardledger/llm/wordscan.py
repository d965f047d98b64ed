"""Words and runs of words over whole Arrow columns of text, for any set of separators.

A run's hash is the sum of its words' hashes, each times a power of ``STEP``
for its place, so longer runs follow from shorter ones by one array operation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.textscan import byte_sums, chunks, mixed, utf8_column

STEP = 0xD1342543DE82EF95
SCAN_BYTES = 1 << 21
#: Bits of a filter of hashes; its size is the same for every corpus.
FILTER_BITS = 1 << 26

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words:
    """The words of several texts: hashes, bounds in ``data``, and the text of each."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, between: np.ndarray):
        """``between`` says for each byte value whether it stands between words."""
        gap = between[data]
        inside = np.concatenate([[False], ~gap, [False]])
        change = inside[1:] != inside[:-1]
        first = np.zeros(len(data) + 1, bool)
        first[starts] = True
        self.begins = np.flatnonzero((change | first)[:-1] & ~gap)
        self.ends = np.flatnonzero((change | first)[1:] & ~gap) + 1
        sums, factors = byte_sums(_LOWER[data])
        self.hashes = mixed((sums[self.ends] - sums[self.begins]) * factors[self.begins])
        self.counts = np.diff(np.searchsorted(self.begins, starts))
        self.texts = np.repeat(np.arange(len(starts) - 1), self.counts)
        self.gap = gap

    def runs(self, most: int) -> Iterator[np.ndarray]:
        """Hashes of the runs of 1, 2, ... ``most`` words that begin at each word; the last words have none."""
        total, factor = self.hashes.copy(), 1
        yield total
        for n in range(1, most):
            factor = factor * STEP % (1 << 64)
            total = total[:-1] + self.hashes[n:] * np.uint64(factor) if len(total) else total
            yield total


def scans(batch: pa.RecordBatch, between: np.ndarray) -> Iterator[tuple[int, np.ndarray, Words]]:
    """Scan the column ``text`` in parts of bounded size: first row, bytes and words of each part."""
    data, starts = utf8_column(batch.column("text"))
    for a, b in chunks(starts, SCAN_BYTES):
        part = data[starts[a]:starts[b]]
        yield a, part, Words(part, starts[a:b + 1] - starts[a], between)


def hash_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits that holds every hash of a column.

    Tasks build it in pieces of 4 KiB, so the driver never receives more than
    the whole bitmap, however many hashes there are.
    """
    place = F.col(column).bitwiseAND(F.lit(FILTER_BITS - 1))
    pieces = (hashes.groupBy(F.shiftright(place, 15).alias("piece"))
              .agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits")))
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in pieces.toLocalIterator():
        bitmap[row.piece * 4096:(row.piece + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in a bitmap: never false for one that is."""
    place = hashes & np.uint64(FILTER_BITS - 1)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 != 0
