"""Identify the language of texts with Kneser-Ney character models.

Each language has an interpolated Kneser-Ney model of character 4-grams,
learned from labelled documents.  A text gets the language whose model gives
it the lowest cross-entropy per character, and is rejected where even that is
nearer to what that model gives other languages.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from cardledger.llm.common import read_table, store
from cardledger.llm.textscan import chunks, mixed, utf8_column

ORDER = 4
DISCOUNT = 0.75
#: A language's model keeps so many n-grams of each order, times the square root of the language's number of characters.
GRAMS_PER_ROOT = 512
#: Shorter texts may stray further from their language's mean before they are rejected.
SETTLED_LETTERS = 100
UNKNOWN = "und"
#: Texts are scored in parts of about so many bytes; each byte takes some hundred bytes of memory meanwhile.
PART_BYTES = 1 << 18
#: The first byte of a combining accent.
COMBINING = re.compile(b"[\xcc\xcd]")
_BITS = np.uint64(16)


class Grams(NamedTuple):
    """Sorted hashes of n-grams with a value per language, found through the hashes' first bits."""

    hashes: np.ndarray
    values: np.ndarray
    first: np.ndarray
    shift: np.uint64

    @classmethod
    def of(cls, grams: np.ndarray, values: np.ndarray) -> Grams:
        hashes = mixed(grams)
        order = np.argsort(hashes)
        hashes = hashes[order]
        bits = max(4, len(grams).bit_length() + 2)
        first = np.searchsorted(hashes, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
        return cls(np.append(hashes, np.uint64(0)), values[order], first, np.uint64(64 - bits))

    def find(self, grams: np.ndarray) -> np.ndarray:
        """The row of each n-gram, or -1."""
        hashes = mixed(grams)
        at = self.first[(hashes >> self.shift).astype(np.int64)]
        last = len(self.hashes) - 1
        found = np.where((self.hashes[at] == hashes) & (at < last), at, -1)
        rest = np.flatnonzero((found < 0) & (self.hashes[at] < hashes) & (at < last))
        while len(rest):
            at[rest] += 1
            there = self.hashes[at[rest]]
            hit = (there == hashes[rest]) & (at[rest] < last)
            found[rest[hit]] = at[rest[hit]]
            rest = rest[(there < hashes[rest]) & (at[rest] < last)]
        return found


class LanguageModel(NamedTuple):
    """For each order, log-probabilities of the n-grams and log-weights of the contexts."""

    languages: list[str]
    grams: list[Grams]
    weights: list[Grams]
    unseen: float

    def log_probability(self, codes: np.ndarray, order: int) -> np.ndarray:
        """Natural logarithm of each n-gram's last character after the others, per language."""
        if order == 0:
            return np.full((len(codes), len(self.languages)), self.unseen, np.float32)
        here = codes & np.uint64((1 << 16 * order) - 1)
        rows = self.grams[order - 1].find(here)
        out = self.grams[order - 1].values[rows]
        missing = np.flatnonzero(rows < 0)
        if len(missing):
            context = self.weights[order - 1].find(here[missing] >> _BITS)
            weight = np.where(context[:, None] < 0, np.float32(0), self.weights[order - 1].values[context])
            out[missing] = weight + self.log_probability(here[missing], order - 1)
        return out


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """The symbol of every code point: a letter in lower case, or a space for anything else.

    Letters beyond the first 65,535 code points share one symbol.
    """
    plain = map(chr, range(0x110000))
    return np.fromiter((min(ord(c.lower()[0]), 0xFFFF) if c.isalpha() else 32 for c in plain), np.uint16, 0x110000)


def gram_codes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every character 4-gram of the texts as one number, and each text's start among them.

    Runs of characters other than letters count as one space, and each text
    begins after spaces.  Letters with separate accents are composed first.
    """
    if COMBINING.search(data):
        texts = [unicodedata.normalize("NFC", data[a:b].tobytes().decode("utf-8", "replace")).encode() for a, b in zip(starts, starts[1:], strict=False)]
        starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        data = np.frombuffer(b"".join(texts), np.uint8)
    firsts = (data & 0xC0) != 0x80
    begin = np.concatenate([[0], np.cumsum(firsts)])[starts]
    symbols = _symbols()[np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)]
    kept = symbols != 32
    kept[1:] |= kept[:-1].copy()
    opening = begin[:-1][begin[:-1] < len(kept)]
    kept[opening] = symbols[opening] != 32
    begin = np.concatenate([[0], np.cumsum(kept)])[begin]
    symbols = symbols[kept].astype(np.uint64)
    place = np.arange(len(symbols)) - np.repeat(begin[:-1], np.diff(begin))
    codes = symbols.copy()
    for back in range(1, ORDER):
        earlier = np.full(len(symbols), 32, np.uint64)
        earlier[back:] = symbols[:-back] if back < len(symbols) else symbols[:0]
        earlier[place < back] = 32
        codes |= earlier << np.uint64(16 * back)
    return codes, begin


def count_grams(labelled: DataFrame) -> DataFrame:
    """How often each 4-gram occurs in each language: ``lang, gram, n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}

        def merged(parts: list) -> tuple[np.ndarray, np.ndarray]:
            grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            return grams, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)

        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            data, starts = utf8_column(batch.column(0))
            for a, b in chunks(starts):
                codes, begin = gram_codes(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])
                names, of = np.unique(langs[a:b].astype(str), return_inverse=True)
                of = np.repeat(of, np.diff(begin))
                for i, name in enumerate(names):
                    parts = held.setdefault(name, [])
                    parts.append(np.unique(codes[of == i], return_counts=True))
                    if len(parts) > 16:
                        held[name] = [merged(parts)]
        for name, parts in held.items():
            grams, n = merged(parts)
            for at in range(0, len(grams), 1 << 16):
                part = grams[at:at + (1 << 16)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(part)), pa.array(part.view(np.int64)), pa.array(n[at:at + (1 << 16)])], names=["lang", "gram", "n"])

    counted = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).filter("text is not null and lang is not null")
    return counted.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def gram_levels(counted: DataFrame) -> DataFrame:
    """The n-grams of every order with what Kneser-Ney models count: ``lang, order, gram, n, total``.

    ``n`` is how often a 4-gram occurs and, below that order, in how many
    contexts an n-gram was seen.  ``total`` sums ``n`` over all n-grams with
    the same characters before the last.
    """
    levels = [counted]
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 16 * order) - 1))
        levels.append(levels[-1].groupBy("lang", shorter.alias("gram")).agg(F.count("*").alias("n")))
    parts = [level.select("lang", F.lit(ORDER - i).alias("order"), "gram", "n") for i, level in enumerate(levels)]
    context = Window.partitionBy("lang", "order", F.shiftrightunsigned("gram", 16))
    return reduce(DataFrame.union, parts).withColumn("total", F.sum("n").over(context))


def frequent_grams(levels: DataFrame, per_root: float = GRAMS_PER_ROOT) -> DataFrame:
    """The most frequent n-grams of each language and order, as many as ``per_root`` allows, and those equal to the last."""
    same = levels.groupBy("lang", "order", "n").agg(F.count("*").alias("_grams"))
    size = levels.filter(F.col("order") == ORDER).groupBy("lang").agg((F.sqrt(F.sum("n")) * per_root).alias("_room"))
    above = F.sum("_grams").over(Window.partitionBy("lang", "order").orderBy(F.desc("n"))) - F.col("_grams")
    least = same.withColumn("_above", above).join(F.broadcast(size), "lang").filter("_above < _room").groupBy("lang", "order").agg(F.min("n").alias("_least"))
    return levels.join(F.broadcast(least), ["lang", "order"]).filter("n >= _least").select(levels.columns)


def kneser_ney(counts: dict[str, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]) -> LanguageModel:
    """Interpolated Kneser-Ney models from each language's n-grams, their counts and their contexts' totals, by order.

    What a context's missing n-grams had goes to the lower order.
    """
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], [], [], 0.0)
    symbols = np.unique(np.concatenate([levels[0][0] for levels in counts.values()]))
    model = LanguageModel(languages, [], [], float(-np.log(len(symbols) + 1)))
    for order in range(1, ORDER + 1):
        seen, weights = [], []
        for name in languages:
            grams, n, total = counts[name][order - 1]
            contexts, first, at = np.unique(grams >> _BITS, return_index=True, return_inverse=True)
            seen.append((grams, (n - DISCOUNT) / total))
            weights.append((contexts, (total[first] - np.bincount(at, n) + DISCOUNT * np.bincount(at)) / total[first]))

        def aligned(parts: list, default: float) -> tuple[np.ndarray, np.ndarray]:
            keys = np.unique(np.concatenate([k for k, _ in parts]))
            values = np.full((len(keys), len(parts)), default)
            for i, (k, v) in enumerate(parts):
                values[np.searchsorted(keys, k), i] = v
            return keys, values

        grams, own = aligned(seen, 0.0)
        contexts, weight = aligned(weights, 1.0)
        lower = np.exp(model.log_probability(grams, order - 1).astype(np.float64))
        share = own + weight[np.searchsorted(contexts, grams >> _BITS)] * lower
        model.grams.append(Grams.of(grams, np.log(share).astype(np.float32)))
        model.weights.append(Grams.of(contexts, np.log(weight).astype(np.float32)))
    return model


def fit(labelled: DataFrame, per_root: float = GRAMS_PER_ROOT) -> LanguageModel:
    """Learn a model per language from all documents with a ``text`` and a ``lang``.

    Every n-gram is counted.  Only ``frequent_grams`` reach the driver and the
    tasks; their number grows with the text, but more slowly.
    """
    levels = store(gram_levels(store(count_grams(labelled), "grams")), "gram-levels")
    table = frequent_grams(levels, per_root).toArrow()
    langs, orders = np.array(table["lang"].to_pylist(), object), table["order"].to_numpy()
    grams, n, total = table["gram"].to_numpy().astype(np.int64).view(np.uint64), table["n"].to_numpy(), table["total"].to_numpy()
    rows = {name: [np.flatnonzero((langs == name) & (orders == i)) for i in range(1, ORDER + 1)] for name in sorted(set(langs))}
    return kneser_ney({name: [(grams[at], n[at], total[at]) for at in levels] for name, levels in rows.items()})


def score(docs: DataFrame, model: LanguageModel | None, payload: list[str]) -> DataFrame:
    """Best language of every text: ``payload`` columns and ``lang_pred, score, entropies, n_letters``.

    ``entropies`` has each language's cross-entropy, in nats per character;
    the lowest wins.  ``score`` weighs it against the others.  A text without
    a letter, or null, is ``und`` with score 0.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            data, starts = utf8_column(batch.column(0))
            best, share, entropies, letters = [], [], [], []
            for a, b in chunks(starts, PART_BYTES):
                codes, begin = gram_codes(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])
                values = model.log_probability(codes, ORDER) if model.languages else np.zeros((len(codes), 1))
                sums = np.zeros((len(codes) + 1, values.shape[1]))
                np.cumsum(values, axis=0, dtype=np.float64, out=sums[1:])
                n = np.diff(begin)
                mean = -(sums[begin[1:]] - sums[begin[:-1]]) / np.maximum(n, 1)[:, None]
                least = mean.min(1)
                best.append(np.where(n > 0, mean.argmin(1), -1))
                share.append(np.where(n > 0, 1 / np.exp((least[:, None] - mean) * np.minimum(n, 50)[:, None]).sum(1), 0.0))
                entropies.append(mean)
                letters.append(n)
            if not best:
                continue
            names = np.array([*(model.languages or [UNKNOWN]), UNKNOWN], object)
            entropies = np.concatenate(entropies)
            width = np.arange(len(entropies) + 1, dtype=np.int32) * entropies.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(share)),
                 pa.ListArray.from_arrays(width, entropies.ravel()), pa.array(np.concatenate(letters).astype(np.int64))],
                names=[*batch.schema.names[1:], "lang_pred", "score", "entropies", "n_letters"])

    rows = docs.select(F.col("text").cast("string").alias("_text"), *payload)
    schema = rows.drop("_text").schema.add("lang_pred", "string").add("score", "double").add("entropies", ArrayType(DoubleType())).add("n_letters", "long")
    return rows.mapInArrow(run, schema)


def calibration_documents(labelled: DataFrame) -> DataFrame:
    """The documents that set the limits of rejection: all that have a text and a language."""
    return labelled.filter("text is not null and lang is not null").select("text", "lang")


def rejection_limits(labelled: DataFrame, model: LanguageModel) -> list[float]:
    """The cross-entropy at which each language's model stops claiming a text.

    It lies halfway between what the model gives documents of its language and
    what it gives those of the others, measured on all
    ``calibration_documents``.  A model without others is measured against
    characters it never saw.
    """
    scored = score(calibration_documents(labelled), model, ["lang"]).filter("n_letters > 0")
    columns = [F.col("entropies")[i] for i in range(len(model.languages))]
    own = [F.avg(F.when(F.col("lang") == name, c)) for name, c in zip(model.languages, columns, strict=True)]
    other = [F.avg(F.when(F.col("lang") != name, c)) for name, c in zip(model.languages, columns, strict=True)]
    found = scored.agg(F.array(*own).alias("own"), F.array(*other).alias("other")).first()
    return [((a or 0.0) + (b or -model.unseen)) / 2 for a, b in zip(found.own, found.other, strict=True)]


def identify(docs: DataFrame, labelled: DataFrame, payload: list[str]) -> DataFrame:
    """Language of every row of ``docs``, learned from ``labelled`` (``text, lang``).

    Returns the ``payload`` columns and ``lang_pred``, ``score`` (0 to 1) and
    ``rejected``.  A null text or one without a letter is ``und`` and
    rejected.  So is, with the nearest language named, a text whose
    cross-entropy lies beyond that language's limit.  Without any labelled row
    every text is ``und``.
    """
    labelled = labelled.filter("text is not null and lang is not null")
    model = fit(labelled)
    far = F.lit(False)
    if model.languages:
        slack = F.greatest(F.lit(1.0), F.sqrt(SETTLED_LETTERS / F.col("n_letters")))
        limits = F.array(*map(F.lit, rejection_limits(labelled, model)))
        far = F.array_min("entropies") > F.get(limits, (F.array_position("entropies", F.array_min("entropies")) - 1).cast("int")) * slack
    judged = score(docs, model, payload).withColumn("rejected", (F.col("lang_pred") == UNKNOWN) | far)
    return judged.select(*payload, "lang_pred", "score", "rejected")


def held_out_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them by a checksum of the id.

    ``held_out`` marks the third that the models never saw, for measuring accuracy.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    learned = docs.filter(~held_out).select("text", "lang")
    return identify(docs.withColumn("held_out", held_out), learned, ["doc_id", "held_out"])
