"""Mine each language's strongest phrases of two to four words.

A phrase scores ``2000000 * a / (l + r)``, where ``a`` counts the phrase and
``l`` and ``r`` its two parts at the cut that gives the least.  Growing a
phrase only lowers its count, so the counts of a run and of its outer word
bound the score of every phrase that begins or ends with the run.  The search
therefore grows the most promising runs first: it takes a limit from the best
pairs, grows only runs whose bound reaches it, and is done with a language once
enough phrases at or above the limit survive.  Other languages go on with a
lower limit, down to none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.llm.common import read_table, share_package, store
from cardledger.llm.textscan import mixed
from cardledger.llm.wordscan import Words, hash_filter, may_hold, scans

LONGEST, LEAST_COUNT, TOP = 4, 30, 2000
SCALE = 2_000_000
#: A phrase goes if a longer one has this share of its count, in hundredths.
COVERED = 80

ENDS = np.zeros(256, bool)
ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
BETWEEN = ENDS.copy()
BETWEEN[[0x20, 0x09]] = True
_TURN = 17


def _key(words: list[np.ndarray]) -> np.ndarray:
    """A hash for each run, given its first words, its second words, and so on; ``_key_of`` gives the same."""
    turned = [w if not i else (w << np.uint64(i * _TURN)) | (w >> np.uint64(64 - i * _TURN)) for i, w in enumerate(words)]
    return reduce(np.bitwise_xor, turned)


def _key_of(run: Column, size: int) -> Column:
    turned = [run[0], *(F.shiftleft(run[i], i * _TURN).bitwiseOR(F.shiftrightunsigned(run[i], 64 - i * _TURN)) for i in range(1, size))]
    return reduce(lambda a, b: a.bitwiseXOR(b), turned)


def _own_words(batch: pa.RecordBatch, first: int, part: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, different in each language, and a number for the piece of text that each stands in."""
    languages = batch.column("language").to_numpy()[first:first + len(words.counts)].view(np.uint64)
    return mixed(words.hashes ^ languages[words.texts]), np.cumsum(ENDS[part])[words.begins] + words.texts


def _runs(own: np.ndarray, piece: np.ndarray, size: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """First words of all runs of ``size`` words within a piece, and a view of each word of every run."""
    count = max(0, len(own) - size + 1)
    return piece[:count] == piece[size - 1:][:count], [own[i:i + count] for i in range(size)]


def _count(batches: Iterator[pa.RecordBatch], size: int, heads: np.ndarray | None, tails: np.ndarray | None, both: bool) -> Iterator[pa.RecordBatch]:
    names = ["language", *(f"w{i}" for i in range(size)), "n"]
    for batch in batches:
        for first, part, words in scans(batch, BETWEEN):
            own, piece = _own_words(batch, first, part, words)
            keep, run = _runs(own, piece, size)
            if heads is not None:
                head, tail = may_hold(heads, _key(run[:-1])), may_hold(tails, _key(run[1:]))
                keep &= head & tail if both else head | tail
            at = np.flatnonzero(keep)
            _, one, n = np.unique(_key([w[at] for w in run]), return_index=True, return_counts=True)
            at = at[one]
            language = batch.column("language").to_numpy()[first + words.texts[at]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (language, *(w[at].view(np.int64) for w in run), n)], names=names)


def count_runs(texts: DataFrame, size: int, least: int, heads: DataFrame | None = None, tails: DataFrame | None = None, both: bool = False) -> DataFrame:
    """Runs of ``size`` words that occur ``least`` times: ``language, run, n``.

    With ``heads`` and ``tails``, at least the runs that begin with one of the
    first or (with ``both``: and) end with one of the second are counted.
    """
    context = texts.sparkSession.sparkContext
    filters = [context.broadcast(hash_filter(t.select(_key_of(F.col("run"), size - 1).alias("key")), "key")) if t is not None else None for t in (heads, tails)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count(batches, size, *(f and f.value for f in filters), both)

    words = [f"w{i}" for i in range(size)]
    counted = texts.mapInArrow(count, f"language long, {', '.join(f'{w} long' for w in words)}, n long")
    return counted.groupBy("language", *words).agg(F.sum("n").alias("n")).filter(F.col("n") >= least).select("language", F.array(*words).alias("run"), "n")


def _score(n: Column, parts: Column) -> Column:
    """``floor(SCALE * n / parts)``, exact beyond 64 bits."""
    return F.call_function("div", F.lit(SCALE).cast("decimal(8,0)") * n.cast("decimal(19,0)"), parts.cast("decimal(20,0)"))


def _bounded(runs: DataFrame, words: DataFrame) -> DataFrame:
    """Add the greatest scores of phrases that begin with a run (``as_head``) and that end with it (``as_tail``)."""
    for end, place in (("head", 1), ("tail", -1)):
        outer = words.select(F.col("run")[0].alias("word"), F.col("n").alias(f"n_{end}"))
        runs = runs.withColumn("word", F.element_at("run", place)).join(outer, "word").drop("word")
    n = F.col("n")
    return runs.select("*", _score(n, n + F.col("n_head")).alias("as_head"), _score(n, n + F.col("n_tail")).alias("as_tail"))


def _scored(runs: DataFrame) -> DataFrame:
    """Phrases among counted ``runs`` with ``l``, ``r`` and score at their lowest cut, without those that a longer one covers."""
    size, counts = F.size("run"), runs.select("run", "n")
    cuts = runs.filter(size > 1).select("language", "run", "n", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    parts = (cuts.select("*", F.slice("run", F.lit(1), F.col("cut")).alias("left"), F.slice("run", F.col("cut") + 1, size).alias("right"))
             .join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right"))
    lowest = F.min(F.struct(_score(F.col("n"), F.col("l") + F.col("r")).alias("score"), "cut", "l", "r"))
    scored = parts.groupBy("language", "run", "n").agg(lowest.alias("low"), F.count("*").alias("cuts")).filter(F.col("cuts") == size - 1)
    inner = F.explode(F.array(F.slice("run", F.lit(1), size - 1), F.slice("run", F.lit(2), size - 1)))
    longer = runs.filter(size > 2).select(inner.alias("run"), "n").groupBy("run").agg(F.max("n").alias("longer"))
    hundred = F.lit(100).cast("decimal(3,0)")
    covered = F.coalesce(hundred * F.col("longer").cast("decimal(19,0)") >= F.lit(COVERED).cast("decimal(3,0)") * F.col("n").cast("decimal(19,0)"), F.lit(False))
    return scored.join(longer, "run", "left").filter(~covered).select("language", "run", F.col("n").alias("a"), "low.l", "low.r", "low.score")


def strongest_runs(texts: DataFrame, words: DataFrame, top: int, least: int) -> DataFrame:
    """Phrases that may be among the ``top`` of their language, ties included: ``language, run, a, l, r, score``."""
    words = store(words.filter(F.col("n") >= least), "common-words")
    pairs = store(_bounded(count_runs(texts, 2, least, words, words, both=True), words), "pairs")
    found, reach = [], 4 * top
    while True:
        best = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("score")))
        ranked = pairs.select("language", _score(F.col("n"), F.col("n_head") + F.col("n_tail")).alias("score")).withColumn("best", best).filter(F.col("best") <= reach)
        limits = store(ranked.groupBy("language").agg(F.when(F.count("*") == reach, F.min("score")).otherwise(0).alias("limit")), "limits")

        def promising(runs: DataFrame, bound: str) -> DataFrame:
            return runs.join(limits, "language").filter(F.col(bound) >= F.col("limit"))

        grown = [pairs]
        for size in range(3, LONGEST + 1):
            longer = count_runs(texts, size, least, promising(grown[-1], "as_head"), promising(grown[-1], "as_tail"))
            grown.append(store(_bounded(longer, words), f"runs-of-{size}"))
        counted = reduce(DataFrame.union, [t.select("language", "run", "n") for t in (words, *grown)])
        survivors = store(_scored(counted).join(limits, "language").filter(F.col("score") >= F.col("limit")), "survivors")
        enough = survivors.groupBy("language").count().filter(F.col("count") >= top)
        unsettled = store(limits.filter("limit > 0").join(enough, "language", "left_anti").select("language"), "unsettled")
        found.append(survivors.join(unsettled, "language", "left_anti").drop("limit"))
        if unsettled.isEmpty():
            return reduce(DataFrame.union, found)
        texts, pairs = (t.join(unsettled, "language", "left_semi") for t in (texts, pairs))
        reach *= 16


def _spell(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, part, words in scans(batch, BETWEEN):
            own, piece = _own_words(batch, first, part, words)
            runs, phrases = [], []
            for size in range(2, LONGEST + 1):
                keep, run = _runs(own, piece, size)
                key = _key(run)
                at = np.flatnonzero(keep & may_hold(wanted, key))
                for i in at[np.unique(key[at], return_index=True)[1]]:
                    runs.append(own[i:i + size].view(np.int64))
                    phrases.append(b" ".join(part[a:b].tobytes().lower() for a, b in zip(words.begins[i:i + size], words.ends[i:i + size], strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array(runs, pa.list_(pa.int64())), pa.array(phrases, pa.binary()).cast(pa.string())], names=["run", "phrase"])


def phrases_of(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """The words of each run as text: ``run, phrase``."""
    keys = F.when(F.size("run") == 2, _key_of(F.col("run"), 2)).when(F.size("run") == 3, _key_of(F.col("run"), 3)).otherwise(_key_of(F.col("run"), 4))
    wanted = texts.sparkSession.sparkContext.broadcast(hash_filter(runs.select(keys.alias("key")), "key"))
    spelt = texts.mapInArrow(lambda batches: _spell(batches, wanted.value), "run array<long>, phrase string")
    return spelt.join(runs.select("run"), "run", "left_semi").distinct()


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST_COUNT) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (``text, lang``).

    Returns ``lang, rank, phrase, a, l, r, n, score``; ``n`` is the number of
    words of the language.  Words are lower-cased in A-Z, and phrases never
    cross a sign of punctuation or a line end.  Every occurrence counts, so
    repeated rows do.  A phrase counts if it occurs ``least`` times, and goes
    if a longer one that holds it occurs four fifths as often.  Equal scores
    rank by count, then by the phrase's bytes.  A null language is ``und``, a
    null text is empty, and a language without phrases has no row.  Other
    columns are ignored.
    """
    share_package(docs.sparkSession)
    named = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    texts = named.select("text", F.xxhash64("lang").alias("language"))
    languages = store(named.select("lang", F.xxhash64("lang").alias("language")).distinct(), "languages")
    words = store(count_runs(texts, 1, 1), "words")
    totals = words.groupBy("language").agg(F.sum("n").alias("n"))
    order = [F.desc("score"), F.desc("a")]
    runs = strongest_runs(texts, words, top, least).withColumn("tied", F.rank().over(Window.partitionBy("language").orderBy(*order)))
    runs = store(runs.filter(F.col("tied") <= top).drop("tied"), "strongest")
    ranked = runs.join(phrases_of(texts, runs), "run").withColumn("rank", F.row_number().over(Window.partitionBy("language").orderBy(*order, "phrase")))
    return ranked.filter(F.col("rank") <= top).join(totals, "language").join(languages, "language").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
