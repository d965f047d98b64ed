"""Phrases against a plain count of all of them, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from cardledger.llm.collocations import collocations

DOCS = "text string, lang string, n string, run string"


def counted(rows, top: int, least: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:i + n] for p, a in phrases.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= 80 * f[p[i:i + n]]}
        scored = []
        for p, a in phrases.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("top", "least"), [(5, 3), (40, 3), (2000, 30)])
def test_matches_a_plain_count(spark, top, least):
    rng = random.Random(top)
    vocabulary = ["The", "of", "été", "Zq", "x-y", "a"] * 6 + [f"w{i}" for i in range(70)]
    fixed = [" ".join(rng.choices(vocabulary, k=rng.randint(2, 6))) for _ in range(25)]
    texts = ["".join(rng.choice([*fixed, *vocabulary]) + rng.choice([" "] * 9 + ["\t", ", ", ". ", "\n", "  ", "\x0b"]) for _ in range(rng.randint(1, 60))) for _ in range(500)]
    rows = [(t, rng.choice(["en", "en", "en", "de", None, "und"]), "clash", "clash") for t in texts]
    rows += [(None, "en", None, None), ("", "xx", None, None), (" .\n", "yy", None, None), ("same same " * 50, "zz", None, None), *rows[:40]]
    got = collocations(spark.createDataFrame(rows, DOCS).repartition(3), top, least).collect()
    want = counted(rows, top, least)
    assert sorted(map(tuple, got)) == want and len(want) > 10


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], DOCS)).count() == 0
