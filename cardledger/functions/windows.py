"""Running sums that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.schemas import MONEY

# Rows whose ``seq`` falls in the same block of this many positions share one
# window partition; a block's prefix comes from a small table of block totals.
SEQ_BLOCK = 10_000


def running_sum(df: DataFrame, key: str, order: Sequence[str], seq: str, value: str,
                out: str, block: int = SEQ_BLOCK) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``value`` per ``key``.

    Rows are ordered by ``order`` and then ``seq``.  A plain window over ``key``
    would send every row of a hot account to one task; instead rows are split
    into blocks ``(key, *order, seq div block)``.  Block totals (one row per
    block, pre-aggregated before the shuffle) get an exclusive prefix per key,
    and each row adds its running sum inside its block.
    """
    block_cols = [key, *order, "_block"]
    with_block = df.withColumn("_block", F.floor(F.col(seq) / F.lit(block)))
    totals = with_block.groupBy(*block_cols).agg(F.sum(value).alias("_block_total"))
    before = Window.partitionBy(key).orderBy(*order, "_block").rowsBetween(
        Window.unboundedPreceding, -1)
    prefix = totals.select(
        *block_cols,
        F.coalesce(F.sum("_block_total").over(before), F.lit(0)).alias("_prefix"))
    inside = Window.partitionBy(*block_cols).orderBy(seq).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (with_block.join(prefix, block_cols)
            .withColumn(out, (F.col("_prefix") + F.sum(value).over(inside)).cast(MONEY))
            .drop("_block", "_prefix"))
