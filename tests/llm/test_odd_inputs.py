"""Repeated rows and extreme texts, all made up for the test."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from cardledger.llm import mixing, neighbours, packing
from cardledger.llm.common import share_package


def test_a_million_spaces_are_tokenized(spark):
    share_package(spark)
    docs = spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b"), (2, "a b")], "doc_id long, text string")
    pieces = packing.pack_documents(docs).collect()
    encode = packing.encoder(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    for r in docs.collect():
        ids = b"".join(p.ids for p in sorted(pieces, key=lambda p: p.piece) if p.doc_id == r.doc_id)
        assert list(np.frombuffer(ids, "<u4")) == [*encode(r.text), packing.SEPARATOR_ID]


def test_repeated_vectors_leave_ten_neighbours(spark):
    share_package(spark)
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(3).standard_normal((300, 8)))]
    table = spark.createDataFrame(rows * 2, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.filter("vec_id = 0")).collect()
    assert [r["rank"] for r in found] == list(range(1, 11)) and len({r.vec_id for r in found}) == 10


def test_mixing_counts_the_tokens_that_are_packed(spark):
    share_package(spark)
    texts = ["三个英文单词" * 200, "three plain words", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counted = {r.doc_id: r.n_tokens for r in mixing.mix(docs, docs.limit(0).select("text", F.lit("good").alias("domain"))).collect()}
    packed = packing.pack_documents(docs).groupBy("doc_id").agg(F.sum("length")).collect()
    assert counted == dict(packed)


def test_a_document_given_twice_stays_twice(spark, tmp_path):
    share_package(spark)
    docs = spark.createDataFrame([(1, "some good text", "en", "web", 14)] * 2, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    mixed = corpus_pipeline.target_mix(spark, docs, str(tmp_path))
    copies = mixing.mix(docs, docs.limit(0).select("text", F.lit("good").alias("domain"))).first().copies
    assert mixed.count() == 2 * copies and mixed.columns == docs.columns
