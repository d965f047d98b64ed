"""Mergeable fingerprints of documents: bottom-k sketches of their word shingles.

A sketch is the sorted array of the ``SKETCH_SIZE`` smallest 64-bit hashes
among a text's distinct five-word shingles.  Everything here is a column
expression or a grouped aggregation, so no Python runs in the tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def shingles(text: Column) -> Column:
    """A hash for each run of five words; a text of one to four words has one run.

    Words are what lies between white space, in lower case.  A null or blank
    text has no run.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")

    def runs(hashes: Column) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.size(hashes) - SHINGLE_WORDS),
                           lambda i: F.xxhash64(*[F.get(hashes, i + j if j else i) for j in range(SHINGLE_WORDS)]))
        return F.when(F.size(hashes) >= SHINGLE_WORDS, each).when(F.size(hashes) > 0, F.array(F.xxhash64(hashes))).otherwise(F.array().cast("array<bigint>"))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def sketch(text: Column, size: int = SKETCH_SIZE) -> Column:
    """The bottom-k sketch of a text."""
    return F.slice(F.sort_array(F.array_distinct(shingles(text))), 1, size)


def merged(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merge_sketches(sketches: DataFrame, keys: list[str], column: str = "sketch", size: int = SKETCH_SIZE) -> DataFrame:
    """One sketch per group of rows, whatever the group's size.

    Equal hashes are merged before they are ranked, and each task ranks its
    own first, so a group with most of the rows sends few of them on.
    """
    hashes = sketches.select(*keys, F.explode(column).alias("hash")).distinct()
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("hash"))
    least = hashes.withColumn("_rank", rank).filter(F.col("_rank") <= size)
    return least.groupBy(*keys).agg(F.sort_array(F.collect_list("hash")).alias(column))


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity of two texts' shingle sets, from 0 to 1.

    Exact where both sets fit their sketches.  Two empty sketches are alike.
    """
    def share(both: Column) -> Column:
        whole = (F.size(a) < size) & (F.size(b) < size)
        least = F.when(whole, both).otherwise(F.slice(F.sort_array(both), 1, size))
        return _let(least, lambda u: F.size(F.array_intersect(u, F.array_intersect(a, b))) / F.size(u))

    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(_let(F.array_union(a, b), share))


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below the sketch's size."""
    reach = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / reach)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has, from 0 to 1."""
    alike, of_a, of_b = resemblance(a, b, size), distinct_shingles(a, size), distinct_shingles(b, size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), alike * (of_a + of_b) / ((1 + alike) * of_a)))


def as_text(a: Column) -> Column:
    """A sketch as a string of hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
