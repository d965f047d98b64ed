"""Weigh documents so that the corpus reaches target shares of domains.

A classifier, learned from a labelled table, gives every document a degree of
membership in each domain.  Nonnegative rates per document are then fitted so
that the expected number of tokens of each domain meets its target.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from cardledger.llm.common import read_table, store
from cardledger.llm.language import Grams
from cardledger.llm.packing import encoder
from cardledger.llm.textscan import byte_sums, chunks, mixed, utf8_column

#: The classifier learns from at most about so many labelled documents.
TRAINING_DOCUMENTS = 6_000
#: It knows the tokens that occur in at least so many of them.
LEAST_DOCUMENTS = 10
#: Only tokens more frequent in a domain than chance allows, by so many standard deviations, get a weight.
LEAST_DEVIATION = 5.0
TRAINING_STEPS = 200
#: Words also count by their first bytes, which related forms share.
STEM_BYTES = 4
FIT_STEPS = 40
FIT_TOLERANCE = 1e-4
#: Share of each domain among the tokens of the mixed corpus.
TARGET_WEIGHTS = {"good": 0.9, "poor": 0.1, "toxic": 0.0}

#: Kinds of bytes: white space, letters and digits with all beyond ASCII, other signs.
_KIND = np.full(256, 2, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


#: The vocabulary whose tokens are counted: the one that packing uses.
VOCABULARY = "byte_bpe_50k"


class DomainModel(NamedTuple):
    """Weights of known tokens in each domain, and the domains' own."""

    domains: list[str]
    tokens: Grams
    bias: np.ndarray


def token_sets(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, word beginnings and runs of signs in each text, and the text of each."""
    kind = _KIND[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[starts] = True
    cuts = np.flatnonzero(edge)
    full = kind[cuts[:-1]] > 0 if len(data) else np.zeros(0, bool)
    begins, ends = cuts[:-1][full], cuts[1:][full]
    sums, factors = byte_sums(_LOWER[data])
    text = np.searchsorted(starts, begins, "right") - 1
    whole = mixed((sums[ends] - sums[begins]) * factors[begins])
    stems = np.minimum(ends, begins + STEM_BYTES)
    return np.concatenate([whole, ~mixed((sums[stems] - sums[begins]) * factors[begins])]), np.concatenate([text, text])


def _active(model: Grams, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Known tokens of each text, each counted once: text, row in the model."""
    tokens, text = token_sets(data, starts)
    rows = model.find(tokens)
    known = rows >= 0
    size = len(model.values)
    pairs = np.unique(text[known] * size + rows[known])
    return pairs // size, pairs % size


def _posteriors(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def learn_domains(labelled: DataFrame, domains: list[str]) -> DomainModel:
    """Softmax regression on the presence of tokens, from ``text, domain``.

    A labelled table of more than ``TRAINING_DOCUMENTS`` rows is sampled by a
    hash of its texts.
    """
    labelled = labelled.filter(F.col("text").isNotNull() & F.col("domain").isin(domains))
    share = min(1.0, TRAINING_DOCUMENTS / max(1, labelled.count()))
    sample = labelled.select(F.col("text").cast("string"), "domain").filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, text = token_sets(*utf8_column(batch.column(0)))
            order = np.lexsort([tokens, text])
            cuts = np.searchsorted(text[order], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.ListArray.from_arrays(cuts, tokens[order].view(np.int64))], names=["domain", "tokens"])

    table = store(sample.mapInArrow(run, "domain string, tokens array<long>"), "training-tokens")
    known = (table.select(F.explode(F.array_distinct("tokens")).alias("token")).groupBy("token").count()
             .filter(F.col("count") >= LEAST_DOCUMENTS).select("token").toArrow()["token"].to_numpy().view(np.uint64))
    vocabulary = Grams.of(known, np.arange(len(known)))
    rows = table.select("domain", F.array_distinct("tokens").alias("tokens")).toArrow().combine_chunks()
    truth = np.array([domains.index(d) for d in rows["domain"].to_pylist()], np.int64)
    lengths = np.array([len(t) for t in rows["tokens"]], np.int64)
    tokens = np.concatenate([np.zeros(0, np.int64), *[t.values.to_numpy() for t in rows["tokens"]]]).view(np.uint64)
    at = vocabulary.find(tokens)
    at = np.where(at >= 0, vocabulary.values[at], -1) if len(known) else at
    text, at = np.repeat(np.arange(len(truth)), lengths)[at >= 0], at[at >= 0]
    wanted = np.eye(len(domains))[truth]
    found = np.stack([np.bincount(at, wanted[text, d], len(known)) for d in range(len(domains))], 1)
    chance = found.sum(1, keepdims=True) * wanted.mean(0) if len(truth) else found
    telling = ((found - chance) / np.sqrt(np.maximum(chance, 0.1)) > LEAST_DEVIATION).any(1)
    text, at = text[telling[at]], at[telling[at]]
    weights, bias = np.zeros((len(known), len(domains))), np.log(np.bincount(truth, minlength=len(domains)) + 1.0)
    bias -= bias.max()
    moment, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, TRAINING_STEPS + 1 if len(truth) else 1):
        scores = np.stack([np.bincount(text, weights[at, d], len(truth)) for d in range(len(domains))], 1) + bias
        error = (_posteriors(scores) - wanted) / len(truth)
        slope = np.stack([np.bincount(at, error[text, d], len(known)) for d in range(len(domains))], 1) + 1e-5 * weights
        bias = bias - 2.0 * error.sum(0)
        moment, spread = 0.9 * moment + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights -= 0.1 * (moment / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    order = np.flatnonzero(telling)
    return DomainModel(domains, Grams.of(known[order], weights[order]), bias)


def memberships(docs: DataFrame, model: DomainModel, tokenizer_dir: str) -> DataFrame:
    """``doc_id, n_tokens`` (as packed, with the separator) and ``membership``, the posterior of each domain."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, encode = shared.value, encoder(tokenizer_dir, VOCABULARY)
        for batch in batches:
            data, starts = utf8_column(batch.column(1))
            for a, b in chunks(starts):
                text, rows = _active(model.tokens, data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])
                scores = np.stack([np.bincount(text, v[rows], b - a) for v in model.tokens.values.T], 1) + model.bias
                sizes = [len(encode(t.as_py() or "")) + 1 for t in batch.column(1).slice(a, b - a)]
                places = np.arange(b - a + 1, dtype=np.int32) * len(model.domains)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(places, _posteriors(scores).ravel())],
                    names=["doc_id", "n_tokens", "membership"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, rows.drop("text").schema.add("n_tokens", "long").add("membership", ArrayType(DoubleType())))


def fit_rates(members: DataFrame, weights: dict[str, float], domains: list[str]) -> DataFrame:
    """Add ``rate``: how often each document should occur for the domains to meet their weights.

    Projected gradient descent on the squared gaps between expected and target
    tokens, each relative to what the domain has.  One step is one aggregation
    over the documents; a document's rate follows from its membership and the
    steps so far, so nothing is kept per document.  The total stays as it is.
    """
    steps: list[list[float]] = []
    every = range(len(domains))

    def rate() -> F.Column:
        path = F.array(*[F.array(*map(F.lit, s)) for s in steps]) if steps else F.array().cast("array<array<double>>")
        dot = lambda s: sum((F.col("membership")[d] * s[d] for d in every), F.lit(0.0))
        return F.aggregate(path, F.lit(1.0), lambda r, s: F.greatest(F.lit(0.0), r - dot(s)))

    target = now = None
    for _ in range(FIT_STEPS):
        sums = members.select("n_tokens", "membership", rate().alias("rate")).agg(
            *[F.sum(F.col("n_tokens") * F.col("rate") * F.col("membership")[d]) for d in every]).first()
        have = np.array([x or 0.0 for x in sums])
        if target is None:
            now = np.maximum(have, 1e-9 * max(have.sum(), 1.0))
            target = have.sum() * np.array([weights[d] for d in domains]) / sum(weights.values())
        if np.abs(have - target).sum() <= FIT_TOLERANCE * target.sum():
            break
        steps.append([float(x) for x in (have - target) / now])
    return members.withColumn("rate", rate())


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None,
        tokenizer_dir: str | None = None) -> DataFrame:
    """Rates that bring ``docs`` to target ``weights`` of domains.

    ``labelled`` has ``text, domain``.  Returns ``doc_id, n_tokens,
    membership, rate, copies``: the posterior of each domain in the order of
    ``weights``, the fitted rate, and a whole number of copies that equals it
    on average.  Texts that are null or have no known token get the shares
    that such texts have among the labelled ones.  Without labelled rows all domains count as equally likely.
    Tokens are those that packing makes; ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    weights = weights or TARGET_WEIGHTS
    domains = list(weights)
    rated = fit_rates(store(memberships(docs, learn_domains(labelled, domains), tokenizer_dir or os.environ["TOKENIZER_DIR"]), "memberships"), weights, domains)
    dice = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    return rated.withColumn("copies", F.floor(F.col("rate") + dice).cast("int"))


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of the labelled documents with their domain: toxic, good or poor."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return docs.select("doc_id", "text").join(labels.select("doc_id", domain.alias("domain")), "doc_id").select("text", "domain")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rate and number of copies of every document of the table in the mixed corpus."""
    docs = read_table(spark, folder, "documents")
    return mix(docs, labelled_domains(docs, read_table(spark, folder, "labels")))
