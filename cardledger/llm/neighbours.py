"""Approximate nearest neighbours by multiprobe p-stable hashing."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.llm.common import read_table, share_package, sorted_runs

NEAREST = 10
TABLES, HASHES, PROBES = 8, 6, 64
#: Width of a hash cell, in root mean square lengths of the vectors about their mean.
CELL_WIDTH = 1.5
#: Expected distance of a near neighbour, in the same measure; it ranks the buckets to visit.
NEAR_DISTANCE = 1.08
#: Rows and queries that one block holds at most on average.
BLOCK_ROWS, BLOCK_QUERIES = 50_000, 2_000


def usable(vector: Column) -> Column:
    """Whether a vector is there, has only finite components, and is not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def candidates(rows: np.ndarray, queries: np.ndarray) -> Iterator[np.ndarray]:
    """For each query, which rows share a visited bucket with it in any table.

    A table hashes a vector to the cells of ``HASHES`` random projections.
    The occupied buckets are visited in order of the chance that a near
    neighbour of the query, whose projections differ from its own by a normal
    error, fell into them.
    """
    random = np.random.default_rng(42)
    centre = rows.mean(0)
    width = CELL_WIDTH * max(math.sqrt(((rows - centre) ** 2).sum(1).mean()), 1e-300)
    tables = []
    for _ in range(TABLES):
        directions, shift = random.standard_normal((rows.shape[1], HASHES)), random.uniform(0, 1, HASHES)
        cells, bucket = np.unique(np.floor((rows - centre) @ directions / width + shift).astype(np.int64), axis=0, return_inverse=True)
        at, chance = (queries - centre) @ directions / width + shift, np.zeros((len(queries), len(cells)))
        for i in range(HASHES):
            values, which = np.unique(cells[:, i], return_inverse=True)
            edge = (np.stack([values, values + 1])[:, None, :] - at[None, :, i, None]) * CELL_WIDTH / NEAR_DISTANCE
            below = 1 / (1 + np.exp(-np.clip(1.702 * edge, -60, 60)))  # close to the normal distribution
            chance += np.log(below[1] - below[0] + 1e-30)[:, which]
        visited = np.zeros(chance.shape, bool)
        most = min(PROBES, len(cells))
        np.put_along_axis(visited, np.argpartition(-chance, most - 1, axis=1)[:, :most], True, axis=1)
        tables.append((visited, bucket.ravel()))
    for i in range(len(queries)):
        yield np.logical_or.reduce([visited[i][bucket] for visited, bucket in tables])


def _nearest_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in sorted_runs(batches):
        table = table.combine_chunks()
        ids, asks = table["vec_id"].to_numpy(), table["asks"].to_numpy()
        vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        rows, row_ids, queries, query_ids = vectors[~asks], ids[~asks], vectors[asks], ids[asks]
        if not len(rows) or not len(queries):
            continue
        out: list[list[np.ndarray]] = [[], [], []]
        lengths = (rows ** 2).sum(1)
        for query, own, near in zip(queries, query_ids, candidates(rows, queries), strict=True):
            near = np.flatnonzero(near & (row_ids != own))
            if len(near) > 4 * NEAREST:  # exact distances only for those that can be among the nearest
                rough = lengths[near] - 2 * (rows[near] @ query)
                limit = np.partition(rough, NEAREST - 1)[NEAREST - 1]
                near = near[rough <= limit + 1e-9 * (abs(limit) + query @ query + lengths[near].max())]
            distance = np.sqrt(((rows[near] - query) ** 2).sum(1))
            best = np.lexsort([row_ids[near], distance])[:NEAREST]
            for column, values in zip(out, (np.full(len(best), own), row_ids[near][best], distance[best]), strict=True):
                column.append(values)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], names=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """The ten nearest rows found for each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``.  ``score`` is the Euclidean
    distance in double precision; ties go to the smaller id, and a query never
    finds its own id.  Vectors that are null or zero, or hold null or
    non-finite components, take no part; only vectors of equal length are
    compared.  Rows that repeat exactly count once.  Every row is indexed.  Rows and queries meet in blocks, each of
    which hashes its rows and hands on ten neighbours per query.
    """
    share_package(vectors.sparkSession)

    def ready(table: DataFrame, asks: bool) -> DataFrame:
        return (table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
                .filter(F.col("vec_id").isNotNull() & usable(F.col("vector"))).distinct().withColumn("asks", F.lit(asks)))

    row_blocks = -(-vectors.count() // BLOCK_ROWS) or 1
    query_blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    turn, every = F.xxhash64("vec_id"), lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = ready(vectors, False).select("*", F.pmod(turn, F.lit(row_blocks)).alias("row_block"), every(query_blocks).alias("query_block"))
    asked = ready(queries, True).select("*", every(row_blocks).alias("row_block"), F.pmod(turn, F.lit(query_blocks)).alias("query_block"))
    task = F.xxhash64(F.size("vector"), "row_block", "query_block").alias("task")
    met = rows.unionByName(asked).select(task, "vec_id", "asks", "vector").repartition("task").sortWithinPartitions("task", "asks", "vec_id")
    found = met.mapInArrow(_nearest_in_blocks, "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= NEAREST).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest neighbours of every hundredth vector of the table among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 100 = 0"))
