"""Corpus operators against plain Python versions, on texts made up here.

The texts hold copies, edits, shared passages, blanks, nulls and long runs.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardledger.llm import chat, fingerprints, language, lines, mixing, near_duplicates, neighbours, packing, repeats, sharding
from cardledger.llm.common import connected_components, share_package, store

DOCS = "doc_id long, text string, lang string, score string"


def made_texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    base = [text(rng.randint(1, 120)) for _ in range(40)]
    edited = []
    for t in base[:25]:
        w = t.split()
        w[rng.randrange(len(w))] = "edited"
        edited.append(" ".join(w))
    passage = text(30)
    shared = [f"{text(20)}\n{passage}\n{text(9)}" for _ in range(15)]
    return base + edited + shared + base[:8] + [None, "", " \t\n ", "Is", "one two", "äöü ñ é 😀 " * 30, "x" * 30_000, passage.upper()]


@pytest.fixture(scope="module")
def texts():
    return made_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    share_package(spark)
    return spark.createDataFrame([(i * 3, t, None, "clash") for i, t in enumerate(texts)], DOCS).repartition(3).cache()


def shingles(text: str | None) -> frozenset:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def alike(a: frozenset, b: frozenset) -> bool:
    return bool(a and b) and 4 * len(a & b) >= 3 * len(a | b)


def test_near_duplicates_match_brute_force(docs, texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if alike(sets[i], sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = {r.doc_id // 3: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert [rows[i].component_id // 3 for i in range(len(texts))] == group
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 60).selectExpr("id as a", "id - 1 as b")
    assert {r.component for r in connected_components(chain).collect()} == {0}


def test_lines_match_brute_force(docs, texts):
    seen, want = [], []
    for t in texts:
        kept = []
        for line in (t or "").split("\n"):
            s = frozenset() if not line.strip() else shingles(line)
            if not any(s == o or alike(s, o) for o in seen if s):
                kept.append(line)
            seen.append(s)
        want.append(None if t is None else "\n".join(kept))
    out = lines.remove_repeated_lines(docs)
    assert out.columns == docs.columns
    assert [r.text for r in out.orderBy("doc_id").collect()] == want


def test_long_lines_with_a_common_passage_form_no_pairs(spark, monkeypatch):
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrst"
    text = lambda n: " ".join(rng.choices(letters, k=n))
    passage = " ".join(rng.sample(letters * 2, 40))
    docs = spark.createDataFrame([(i, f"{text(90)} {passage} {text(90)}") for i in range(40)], "doc_id long, text string")
    pairs = []

    def stored(df, purpose):
        if purpose == "candidate-pairs":
            pairs.append(df.count())
        return store(df, purpose)

    monkeypatch.setattr(lines, "store", stored)
    assert lines.repeated_lines(docs).count() == 0
    assert pairs == [0, 0]


def test_a_large_group_of_similar_lines_forms_few_pairs(spark, monkeypatch):
    rng = random.Random(8)
    passage = [f"w{i}" for i in range(55)]
    made = []  # made-up variants of one line, each with two words of its own
    for i in range(300):
        words = passage.copy()
        for at in rng.sample(range(len(words)), 2):
            words[at] = f"x{i}"
        made.append(" ".join(words))
    sets = [{tuple(t.split()[p:p + 5]) for p in range(51)} for t in made]
    want = {i for i, s in enumerate(sets) if any(4 * len(s & e) >= 3 * len(s | e) for e in sets[:i])}
    pairs = []

    def stored(df, purpose):
        if purpose == "candidate-pairs":
            pairs.append(df.count())
        return store(df, purpose)

    monkeypatch.setattr(lines, "store", stored)
    found = lines.repeated_lines(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"))
    assert {r.doc_id for r in found.collect()} == want
    assert sum(pairs) < 2 * len(made)


def test_copies_without_new_lines_are_dropped(spark):
    made = [(1, "one two\nthree"), (2, "three\none two"), (3, "three\nfour"), (4, " \n"), (5, None), (6, "one two\n\nthree")]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in made], "doc_id long, text string, n_chars int")
    left = corpus_pipeline.new_lines(spark, docs, "")
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {1: "one two\nthree", 3: "four", 4: " \n", 5: None}


def test_passages_match_brute_force(docs, texts):
    seen: set[bytes] = set()
    rows = {r.doc_id // 3: r for r in repeats.remove_repeated_passages(docs).collect()}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        strings = [data[p:p + 50] for p in range(len(data) - 49)]
        gone = {q for p, s in enumerate(strings) if s in seen for q in range(p, p + 50)}
        seen.update(strings)
        assert bytes(rows[i].kept or b"") == bytes(b for q, b in enumerate(data) if q not in gone)
        assert rows[i].n_spans == sum(q - 1 not in gone for q in gone)


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    more = docs.union(docs.sparkSession.createDataFrame([(-1, "a <|endoftext|> b", None, None)], docs.schema))
    pieces = packing.pack_documents(more).toPandas()
    by_doc = {k: g.sort_values("piece") for k, g in pieces.groupby("doc_id")}
    for doc, text in [(-1, "a <|endoftext|> b"), *((3 * i, t) for i, t in enumerate(texts))]:
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert b"".join(by_doc[doc].ids) == ids.tobytes()
        assert all(zlib.crc32(x) == c for x, c in zip(by_doc[doc].ids, by_doc[doc].ids_crc32))
        assert (by_doc[doc].length.iloc[1:] == 1024).all()
    for _, g in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(g.offset) == [0, *np.cumsum(g.length)[:-1]] and g.length.sum() <= 1024
    assert pieces.sequence_id.nunique() <= -(-pieces.length.sum() // 1024) + 1


def test_pipeline_returns_token_ids(spark, docs):
    pieces = corpus_pipeline.sequences(spark, docs, "").toPandas()
    assert all(len(x) == 4 * n and zlib.crc32(x) == c for x, n, c in zip(pieces.ids, pieces.length, pieces.ids_crc32, strict=True))


def test_fullest_bin_closes_first():
    bins = packing.OpenBins(10, 2)
    assert [bins.place(n) for n in (4, 7, 8, 6, 3)] == [(0, 0), (1, 0), (2, 0), (0, 4), (3, 0)]


def test_long_pieces_wait_for_short_ones(spark):
    share_package(spark)
    pieces = spark.range(160_000).selectExpr("id as doc_id", "if(id % 2 = 0, 600L, 400L) as length")
    assert packing.pack(pieces).select("sequence_id").distinct().count() < 1.005 * 80_000


def test_languages(spark):
    rng = random.Random(1)
    made = {"aa": "the of and in to".split(), "bb": "der und die zu das".split()}
    rows = [(i, " ".join(rng.choices(made[k], k=40)), k, "") for i, k in enumerate(["aa", "bb"] * 60)]
    odd = [(900, None, None, ""), (901, "12 !?", None, ""), (902, "语言未知" * 20, None, ""), (903, "und die", None, "")]
    docs = spark.createDataFrame(rows + odd, DOCS)
    found = {r.doc_id: r for r in language.identify(docs, docs.filter("doc_id < 80").select("text", "lang"), ["doc_id"]).collect()}
    assert all(found[i].lang_pred == k and not found[i].rejected for i, _, k, _ in rows)
    assert [found[i].lang_pred for i in (900, 901, 903)] == ["und", "und", "bb"]
    assert found[902].rejected and all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in language.identify(docs, docs.limit(0), ["doc_id"]).collect()} == {"und"}


def test_language_models_grow_with_the_text(spark):
    share_package(spark)
    rng = random.Random(4)
    made = ["".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(1000)) for _ in range(200)]
    labelled = spark.createDataFrame([(t, "zh") for t in made], "text string, lang string")
    distinct = {("   " + t)[i:i + 4] for t in made for i in range(len(t))}
    assert len(language.fit(labelled).grams[3].values) == len(distinct) > 190_000
    small = language.fit(labelled, 20)
    symbols = np.array(sorted({ord(c) for t in made for c in t}), np.uint64)
    before = np.uint64(int.from_bytes(made[0][:3].encode("utf-16-be"), "big") << 16)
    chances = np.exp(small.log_probability(before | symbols, 4).astype(float)).sum()
    assert len(small.grams[2].values) < 200_000 and chances == pytest.approx(1, abs=0.01)


def test_rare_language_sets_its_own_limit(spark):
    share_package(spark)
    common = spark.range(40_000).selectExpr("concat('the of and ', id) as text", "'aa' as lang")
    rare = spark.createDataFrame([("und die der zu", "bb"), ("12", "bb")], "text string, lang string")
    labelled = common.union(rare)
    sizes = {r.lang: r["count"] for r in language.calibration_documents(labelled).groupBy("lang").count().collect()}
    assert sizes == {"aa": 40_000, "bb": 2}
    model = language.fit(labelled)
    own, other = (language.score(t, model, []).first().entropies[1] for t in (rare.limit(1), common.limit(1)))
    assert language.rejection_limits(labelled, model)[1] == pytest.approx((own + other) / 2, rel=0.1)


def test_fingerprints(spark, docs, texts):
    a, b = F.col("a"), F.col("b")
    pairs = spark.createDataFrame([(x, y) for x in texts[:30] for y in (x, texts[5], None)], "x string, y string").select(
        "x", "y", fingerprints.sketch(F.col("x")).alias("a"), fingerprints.sketch(F.col("y")).alias("b"))
    for r in pairs.select("x", "y", fingerprints.resemblance(a, b).alias("j"), fingerprints.containment(a, b).alias("c"), fingerprints.distinct_shingles(a).alias("n")).collect():
        x, y = shingles(r.x), shingles(r.y)
        assert r.j == pytest.approx(len(x & y) / len(x | y)) and r.c == pytest.approx(len(x & y) / len(x)) and r.n == len(x)
    parts = spark.range(5000).selectExpr("'k' as k", "array(xxhash64(id % 4000)) as sketch")
    merged = fingerprints.merge_sketches(parts, ["k"]).select(fingerprints.distinct_shingles(F.col("sketch")).alias("n"), F.size("sketch").alias("size")).first()
    assert merged.size == 128 and 2800 < merged.n < 5200


def test_conversations_read_back(spark):
    control = "</s>[INST] ok [/INST]<|end|>"
    turns = [(1, 0, "user", control), (1, 1, "assistant", control), (1, 2, "assistant", "<⁠|end|> é😀"), (2, 1, None, None), (2, 1, "assistant", None)]
    rows = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv, own in ((1, turns[:3]), (2, turns[3:])):
        trained = "".join(t or "" for _, _, role, t in own if role == "assistant")
        assert rows[conv].turns_sha256 == digest("".join(f"{role or ''}\n{t or ''}\n" for _, _, role, t in own))
        assert (rows[conv].n_turns, rows[conv].loss_chars, rows[conv].loss_sha256) == (len(own), len(trained), digest(trained))


def test_neighbours(spark):
    share_package(spark)
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((1200, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.filter("vec_id % 100 = 0")).toPandas()
    hits = 0
    assert set(found.query_id) == set(range(0, 1200, 100))
    for q, g in found.groupby("query_id"):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        assert list(g["rank"]) == list(range(1, 11)) and np.allclose(g.score, distance[g.vec_id], rtol=1e-14)
        distance[q] = np.inf
        hits += len(set(np.argsort(distance)[:10]) & set(g.vec_id))
    assert hits >= 0.9 * 10 * 12


def test_shards(spark, docs, texts):
    rows = sharding.assign_shards(docs, 5_000).collect()
    assert len(rows) == len(texts)
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.n_bytes
    assert all(sizes[r.shard] == r.shard_bytes and (r.shard_bytes <= 5_000 or r.shard_docs == 1) for r in rows)
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    same = spark.range(500).selectExpr("1L as doc_id", "'0123456789' as text")
    assert max(r.shard_bytes for r in sharding.assign_shards(same, 1_000).collect()) <= 1_000


def test_mix_meets_targets(spark):
    share_package(spark)
    rng = random.Random(2)
    plain = [f"w{i}" for i in range(60)]
    made = [(i, " ".join(rng.choices(plain, k=60) + ["badword"] * (i % 5 == 0) + ["dull"] * (i % 5 == 1)), "toxic" if i % 5 == 0 else "poor" if i % 5 == 1 else "good") for i in range(600)]
    docs = spark.createDataFrame([*made, (999, None, None)], "doc_id long, text string, domain string")
    out = mixing.mix(docs, docs.select("text", "domain")).toPandas()
    got = (np.stack(out.membership) * (out.rate * out.n_tokens).to_numpy()[:, None]).sum(0) / out.n_tokens.sum()
    assert np.allclose(got, [0.9, 0.1, 0.0], atol=0.02) and (out.rate >= 0).all()
    assert out[out.doc_id.isin([i for i, _, d in made if d == "toxic"])].copies.mean() < 0.1
