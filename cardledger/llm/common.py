"""Helpers shared by the corpus operators: stored intermediates and components."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.session import materialize as store


def share_package(spark: SparkSession) -> None:
    """Let Python workers on this machine import this package from where the driver did.

    A cluster's executors need it installed, or sent with ``--py-files``.
    """
    root = str(Path(__file__).resolve().parents[2])
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [root, *paths]))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    share_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each value of the first column, which must come sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        cuts = [0, *np.flatnonzero(np.diff(keys)) + 1, len(keys)] if len(keys) else [0]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if held and held[-1].column(0)[0].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id can reach.

    ``links`` has two columns of ids, one row per link, in any direction.
    Returns ``id, component`` for every id that occurs.  Each round takes the
    smallest label among the neighbours and then follows that label's own
    label, so long chains settle in a number of rounds that grows with the
    logarithm of their length.
    """
    a, b = links.columns
    both = links.select(F.col(a).alias("id"), F.col(b).alias("other"))
    both = store(both.union(both.select("other", "id")).distinct(), "links")
    labels = store(both.groupBy("id").agg(F.least("id", F.min("other")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.min("component").alias("near"))
        hop = labels.select(F.col("id").alias("component"), F.col("component").alias("hop"))
        following = store(
            labels.join(near, "id").join(hop, "component")
            .select("id", F.least("component", "near", "hop").alias("next"), "component"), "labels")
        changed = following.filter("next != component").limit(1).count()
        labels = following.select("id", F.col("next").alias("component"))
        if not changed:
            return labels
