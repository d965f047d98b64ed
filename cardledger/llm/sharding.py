"""Deal documents to shards of bounded size by extendible hashing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.common import read_table, store

SHARD_BYTES = 64 << 20
#: Bits that one round of splitting adds at most to those that the total size asks for.
SPARE_BITS = 4
HASH_BITS = 64


def slots(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes`` and the hash bits that place each row.

    The first 40 bits hash the id.  The other 24 differ between rows of one
    id, so that a much repeated id can be split, too.
    """
    key = F.shiftleft(F.shiftright(F.xxhash64("doc_id"), 24), 24)
    row = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 40)
    bits = F.lpad(F.bin(key.bitwiseOR(row)), HASH_BITS, "0")
    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), bits.alias("bits"))


def split_buckets(placed: DataFrame, known_bits: int, more_bits: int, limit: int) -> DataFrame:
    """Directory entries for buckets of ``known_bits`` that are over the limit.

    Returns, for each hash prefix ``cell`` with ``more_bits`` more, the
    ``depth`` of the shortest prefix whose rows fit ``limit`` or are a single
    row, or null if none does yet, with the size of that bucket.
    """
    cells = placed.groupBy(F.substring("bits", 1, known_bits + more_bits).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n"))
    levels = cells.select("cell", "n_bytes", "n", F.explode(F.sequence(F.lit(known_bits), F.lit(known_bits + more_bits))).alias("depth"))
    levels = levels.withColumn("bucket", F.expr("substring(cell, 1, depth)"))
    sizes = levels.groupBy("bucket").agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n").alias("shard_docs"))
    fits = F.when((F.col("shard_bytes") <= limit) | (F.col("shard_docs") == 1), F.struct("depth", "shard_bytes", "shard_docs"))
    return levels.select("cell", "depth", "bucket").join(sizes, "bucket").groupBy("cell").agg(F.min(fits).alias("found")).select("cell", "found.*")


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """A shard for every document such that no shard's texts exceed ``limit`` bytes.

    Returns ``doc_id, n_bytes, shard, depth, shard_bytes, shard_docs``.
    ``shard`` is the hash prefix that its documents share, as a string of
    ``depth`` bits.  Only buckets over the limit are split, one bit at a time;
    a text that is longer than the limit gets a shard of its own.  Null texts
    count 0 bytes, repeated rows are rows of their own, and an empty table
    gives an empty result.  Splitting is decided on sizes per hash prefix,
    whose number follows the number of shards, not of documents.
    """
    left = store(slots(docs), "slots")
    known, parts = 0, []
    while known < HASH_BITS:
        total = left.agg(F.sum("n_bytes")).first()[0]
        if total is None:
            break
        more = min(HASH_BITS - known, (total // limit).bit_length() + SPARE_BITS)
        directory = store(split_buckets(left, known, more, limit), "directory")
        found = left.withColumn("cell", F.substring("bits", 1, known + more)).join(directory, "cell").drop("cell")
        parts.append(found if known + more == HASH_BITS else found.filter("depth is not null"))
        known += more
        if directory.filter("depth is null").limit(1).count() == 0:
            break
        left = store(found.filter("depth is null").select(left.columns), "slots")
    if not parts:
        parts = [left.selectExpr("*", "0 as depth", "0L as shard_bytes", "0L as shard_docs")]
    depth: Column = F.coalesce("depth", F.lit(HASH_BITS))
    return reduce(DataFrame.unionByName, parts).select(
        "doc_id", "n_bytes", F.substring("bits", F.lit(1), depth).alias("shard"), depth.alias("depth"), "shard_bytes", "shard_docs")


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write documents with distinct ids as one folder of Parquet files per shard."""
    placed = docs.join(assign_shards(docs, limit).select("doc_id", "shard"), "doc_id")
    placed.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document of the table."""
    return assign_shards(read_table(spark, folder, "documents"))
