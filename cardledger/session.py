"""Session defaults and lineage control."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the ledger relies on.  AQE re-plans joins from runtime sizes (a
# checked broadcast when a side turns out small, skew splitting otherwise) and
# coalesces the many small shuffle partitions of the per-account tables.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# SQL settings every job applies to the session it is given.  Requiring all
# clustering keys makes an aggregate or window on (master_code, cycle) or on a
# full duplicate key shuffle on all of its keys, after a map-side partial
# aggregate, instead of reusing a partitioning on master_code or card_code
# alone, which would put a hot account or card (a tenth of all rows) in one
# task.  Adaptive execution re-plans joins from runtime sizes and splits
# skewed join partitions.
JOB_CONF = {
    "spark.sql.requireAllClusterKeysForDistribution": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def apply_job_conf(spark: SparkSession) -> SparkSession:
    """Set the SQL settings the jobs rely on in ``spark``'s session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "cardledger", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the ledger's defaults; ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **JOB_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A local session without one gets a new temporary folder.  A cluster must
    name a folder that all its machines share.
    """
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("spark.checkpoint.dir must name a folder that the whole cluster shares")
        configured = tempfile.mkdtemp(prefix="cardledger-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder for one job's stored output, beside the checkpoints.

    It sits in the shared checkpoint area, never on one machine's disk when a
    cluster names that area, and is unique to this call.
    """
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str = "stored") -> DataFrame:
    """Write a frame that later steps reuse to the shared work folder and read it back.

    This cuts the lineage: later steps read the files, whichever executors are
    lost, and each reads only the columns it needs.  Nothing stays cached in
    the session, so its memory and plans do not grow with the jobs it ran.
    The written plan's shuffle files are of no more use, so Spark is told to
    delete them at once.
    """
    path, conf = work_dir(df.sparkSession, purpose), df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
