"""Hashes of words and word shingles over whole Arrow columns of text.

The scan works on the UTF-8 bytes of many texts at once, so its cost is a few
array operations per byte and no Python work per word.  Words are runs of
bytes other than ASCII white space; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_POSITION = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                      0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class _Powers:
    """Powers of an odd number modulo 2**64, and of its inverse, grown as needed."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            size = 1 << max(n, CHUNK_BYTES).bit_length()
            grown = []
            for base in (_BASE, pow(_BASE, -1, 1 << 64)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                grown.append(np.multiply.accumulate(factors))
            cls.up, cls.down = grown
        return cls.up, cls.down


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and each text's start among them; null is empty."""
    column = column.cast(pa.large_string())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def chunks(starts: np.ndarray, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``most`` bytes each; a longer text stands alone."""
    first = 0
    while first < len(starts) - 1:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + most, "right")) - 1)
        yield first, last
        first = last


def byte_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums from which the hash of any run of bytes follows, and the factors for it.

    The hash of ``data[i:j]`` is ``(sums[j] - sums[i]) * factors[i]``.
    """
    up, down = _Powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return sums, down


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the number of words of each text."""
    space = _SPACE[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = space[:-1]
    edge[starts] = True
    begins = np.flatnonzero(edge[:-1] & ~space)
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = space[1:]
    edge[starts] = True
    ends = np.flatnonzero(edge[1:] & ~space) + 1
    sums, factors = byte_sums(_LOWER[data])
    counts = np.diff(np.searchsorted(begins, starts))
    return mixed((sums[ends] - sums[begins]) * factors[begins]), counts


def shingle_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of five words, and the number of runs of each text.

    A text of one to four words has one run, the whole text.
    """
    words, counts = word_hashes(data, starts)
    runs = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    first = np.repeat(np.cumsum(counts) - counts - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
    length = np.repeat(np.minimum(counts, SHINGLE_WORDS), runs)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    total = length.astype(np.uint64)
    short = len(length) and length.min() < SHINGLE_WORDS
    for i, factor in enumerate(_POSITION):
        part = padded[first + i] * factor
        total += np.where(length > i, part, np.uint64(0)) if short else part
    return mixed(total), runs
