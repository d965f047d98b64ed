"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import language, lines, mixing, near_duplicates, packing
from cardledger.llm.common import read_table, share_package, store


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are in no language the labelled documents teach, or have no letter."""
    share_package(spark)
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    return language.identify(rows, docs.select("text", "lang"), ["row"]).filter("not rejected").select("row.*")


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that repeat earlier ones out of the texts, and drop documents that lose all their words by it."""
    has_words = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    left = lines.remove_repeated_lines(docs.withColumn("_had_words", has_words)).filter(has_words | ~F.col("_had_words"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    share_package(spark)
    kept = near_duplicates.near_duplicate_groups(docs).filter("kept").select("doc_id").hint("merge")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def target_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that domains reach their target shares of tokens.

    Rows that repeat a ``doc_id`` are each repeated as often as one of them.
    """
    share_package(spark)
    labelled = mixing.labelled_domains(docs, read_table(spark, folder, "labels"))
    copies = mixing.mix(docs, labelled).filter("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    repeated = docs.join(copies.hint("merge"), "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences: the token ids of every piece of a document, with its place."""
    share_package(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("line removal", new_lines),
    ("near-duplicate removal", one_of_each_group),
    ("mixing to targets", target_mix),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
