"""Find documents that hold passages of a benchmark, by winnowing.

A passage is a window of ten consecutive words of an item; an item of fewer
words is one window.  Of the five-word runs in a window, the one with the
smallest hash is its fingerprint, so equal windows have equal fingerprints and
no shared passage of ten words or more is missed.  Documents keep the windows
whose fingerprint a benchmark window may have; a join on fingerprints then
extends each hit to the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.common import read_table, share_package, store
from cardledger.llm.textscan import mixed
from cardledger.llm.wordscan import Words, hash_filter, may_hold, scans

WINDOW_WORDS, RUN_WORDS = 10, 5

#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
BETWEEN = np.ones(256, bool)
BETWEEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def windows(words: Words, sizes: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each size, the windows of so many words: the size, first words, hashes and fingerprints."""
    short = RUN_WORDS
    for n, run in enumerate(words.runs(WINDOW_WORDS), 1):
        if n == short:
            least = mixed(run)
        if n not in sizes or not len(run):
            continue
        at = np.flatnonzero(words.texts[:len(run)] == words.texts[n - 1:])
        if n < WINDOW_WORDS:
            prints = mixed(run + np.uint64(n))
        else:
            prints = least[:len(run)]
            for i in range(1, WINDOW_WORDS - RUN_WORDS + 1):
                prints = np.minimum(prints, least[i:i + len(run)])
        yield n, at, run[at], prints[at]


def _lists(rows: np.ndarray, count: int, *columns: np.ndarray) -> list[pa.Array]:
    """Columns of values as one list for each of ``count`` rows, where ``rows`` says whose each value is."""
    order = np.argsort(rows, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=count))]).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(ends), pa.array(c[order])) for c in columns]


FOUND = "n_words long, sizes array<int>, starts array<int>, prints array<long>, windows array<long>"


def _scan(batches: Iterator[pa.RecordBatch], sizes: list[int] | None, known: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """All windows of items, or those windows of documents whose fingerprint may be ``known``."""
    for batch in batches:
        for first, _, words in scans(batch, BETWEEN):
            found = [(np.zeros(0, np.int64),) * 5]
            for n, at, run, prints in windows(words, sizes or [*range(1, WINDOW_WORDS + 1)]):
                if known is None:  # a short item is one window
                    keep = (words.counts[words.texts[at]] == n) | (n == WINDOW_WORDS)
                else:
                    keep = may_hold(known, prints)
                at = at[keep]
                found.append((words.texts[at], np.full(len(at), n), at, prints[keep].view(np.int64), run[keep].view(np.int64)))
            text, size, at, prints, run = (np.concatenate(c) for c in zip(*found, strict=True))
            begins = np.cumsum(words.counts) - words.counts
            lists = _lists(text, len(words.counts), size.astype(np.int32), (at - begins[text]).astype(np.int32), prints, run)
            own = batch.slice(first, len(words.counts)).column(0)
            yield pa.RecordBatch.from_arrays([own, pa.array(words.counts), *lists], names=["row", "n_words", "sizes", "starts", "prints", "windows"])


def _found(table: DataFrame, sizes: list[int] | None = None, known: np.ndarray | None = None) -> DataFrame:
    """Rows of ``table`` (``row, text``) with the windows found in each."""
    context = table.sparkSession.sparkContext
    shared = context.broadcast(known) if known is not None else None
    row = table.schema["row"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _scan(batches, sizes, shared.value if shared else None)

    return table.select("row", "text").mapInArrow(scan, f"row {row}, {FOUND}")


def _covered(spans: Column) -> Column:
    """Number of places that lie in any of the spans (``start, size``)."""
    def step(so_far: Column, span: Column) -> Column:
        end = span["start"] + span["size"]
        new = F.greatest(F.lit(0), end - F.greatest(span["start"], so_far["end"]))
        return F.struct(F.greatest(end, so_far["end"]).alias("end"), (so_far["n"] + new).alias("n"))

    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(F.sort_array(spans), zero, step)["n"].cast("long")


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How far each document (``doc_id, text``) repeats items (``item_id, text``).

    Returns ``doc_id, n_words, n_hit, item_ids`` with one row per row of
    ``docs``: the number of words, the number of them that lie in any
    occurrence of a window, and the items whose windows occur, as sorted
    strings.  A null or empty text has no words and matches nothing.  Repeated
    rows give repeated results.  An item without an id marks words but is not
    listed, and rows that share an ``item_id`` are one item.  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    share_package(spark)
    numbered = items.select(F.col("item_id").cast("string").alias("row"), "text")
    pairs = F.explode(F.arrays_zip("sizes", "prints", "windows")).alias("at")
    taught = store(_found(numbered).select("row", pairs).select(F.col("row").alias("item"), "at.*").distinct(), "windows")
    sizes = sorted(r.sizes for r in taught.select("sizes").distinct().collect())
    known = hash_filter(taught, "prints")

    # A window is known by its set of items, which neighbouring windows and copies of a document share.
    window = ["sizes", "prints", "windows"]
    owned = store(taught.groupBy(*window).agg(F.sort_array(F.collect_set("item")).alias("items"))
                  .withColumn("set", F.xxhash64("items")), "window-items")
    sets = owned.select("set", "items").distinct()

    # The text's hash tells apart different texts of one id.
    row = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    scanned = store(_found(docs.select(row.alias("row"), "text"), sizes, known), "document-windows")
    seen = scanned.filter(F.size("windows") > 0).select("row", F.explode(F.arrays_zip(*window, "starts")).alias("at")).select("row", "at.*")
    hits = seen.join(owned.select(*window, "set"), window)
    hit = store(hits.groupBy("row").agg(
        _covered(F.collect_set(F.struct(F.col("starts").alias("start"), F.col("sizes").alias("size")))).alias("n_hit"),
        F.sort_array(F.collect_set("set")).alias("sets")), "hits")
    listed = (hit.select("sets").distinct().select("sets", F.explode("sets").alias("set")).join(sets, "set")
              .select("sets", F.explode("items").alias("item")).groupBy("sets").agg(F.sort_array(F.collect_set("item")).alias("item_ids")))
    found = hit.join(listed, "sets", "left").select("row", "n_hit", "item_ids")
    return scanned.select("row", "n_words").join(found, "row", "left").select(
        "row.doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its share of benchmark words and a digest of the items that it repeats."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
