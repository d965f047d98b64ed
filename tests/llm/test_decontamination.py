"""Contamination against a plain search for every window, on texts made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from cardledger.llm.decontamination import contamination

DOCS, ITEMS = "doc_id long, text string, n_hit string, row string", "item_id string, text string, items string"


def words(text: str | None) -> list[str]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def searched(text: str | None, items: list[tuple[str | None, str | None]]) -> tuple[int, int, list[str]]:
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        theirs = words(item_text)
        n = min(10, len(theirs))
        for i in range(len(theirs) - n + 1 if n else 0):
            for at in range(len(own) - n + 1):
                if own[at:at + n] == theirs[i:i + n]:
                    hit.update(range(at, at + n))
                    found.add(item)
    return len(own), len(hit), sorted(found - {None})


def test_matches_a_plain_search(spark):
    rng = random.Random(5)
    vocabulary = ["ab", "Ño", "x1", "été", "zz", "q", "7"] + [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    long_items = [text(rng.randint(10, 60)) for _ in range(12)]
    items = [(str(i), t) for i, t in enumerate(long_items)]
    items += [("10", long_items[0]), ("2", text(15)), (None, text(12)), ("short", "only  three-words"), ("one", "Unique"), ("six", text(6)), ("nine", "q " * 9),
              ("blank", " .,"), ("empty", ""), ("null", None)]
    pieces = [" ".join(words(t)[a:a + n]) for _, t in items for a, n in ((0, 9), (1, 10), (3, 25)) if t]
    texts = [f"{text(rng.randint(0, 30))}, {rng.choice(pieces).upper()}!\n{text(5)} {rng.choice(pieces)}" for _ in range(80)]
    texts += [None, "", "...", "unique", "only three words", "only three", "q " * 40, "x" * 50_000, " ".join(long_items) * 40, long_items[3], long_items[3]]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    rows += [rows[-1], (0, long_items[5], None, None)]  # a repeated row, and a second text under one id
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    got = contamination(docs, spark.createDataFrame([(*i, "clash") for i in items], ITEMS)).collect()
    want = sorted((i, *searched(t, items)) for i, t, *_ in rows)
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got) == want
    assert sum(n > 0 for _, _, n, _ in want) > 60


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c")], "doc_id long, text string"), spark.createDataFrame([("i", "b")], "item_id string, text string")
    assert contamination(docs.limit(0), items).count() == 0
    assert contamination(docs, items.limit(0)).collect() == [(1, 3, 0, [])]


def test_a_shared_phrase_does_not_multiply(spark):
    """Many items and many documents that share one window meet once per set of items."""
    phrase = "choose the best answer to the question about this text"
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit(f"{phrase} "), F.col("id").cast("string")).alias("text"))
    items = spark.range(500).select(F.col("id").alias("item_id"), F.concat(F.lit(f"{phrase} item"), F.col("id").cast("string")).alias("text"))
    found = contamination(docs, items).select("n_hit", F.size("item_ids").alias("n")).distinct().collect()
    assert found == [(10, 500)]
