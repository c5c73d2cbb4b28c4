"""Ordered computations that stay parallel when one group is huge.

A window partitioned by a capture file or by a binary class puts each group in
one task, so a file holding a third of all rows, or the benign class, would be
sorted by a single core.  These helpers split each group into blocks of a
monotone block key (an id range, a hash prefix, a score range), work inside each
block in parallel, and combine blocks through a small per-block table whose
size is the number of blocks, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _block_col(block: Column | str) -> Column:
    return F.col(block) if isinstance(block, str) else block


def rank_in_blocks(df: DataFrame, part: Sequence[str], block: Column | str, order: Sequence[Column | str],
                   out: str = "position", max_position: int | None = None) -> DataFrame:
    """1-based position of each row within ``part`` by ``order``.

    ``block`` must be non-decreasing along ``order`` (for instance ``id div 65536``
    when ordering by id).  Rows are numbered inside each (part, block) and shifted
    by the row count of earlier blocks.  With ``max_position``, blocks that start
    beyond it are pruned before any sorting, which keeps head-of-group queries cheap.
    """
    d = df.withColumn("_blk", _block_col(block))
    counts = d.groupBy(*part, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long")).drop("_n")
    if max_position is not None:
        counts = counts.filter(F.col("_off") < F.lit(max_position))
        d = d.join(counts, [*part, "_blk"], "inner")
    else:
        d = d.join(counts, [*part, "_blk"], "left")
    w = Window.partitionBy(*part, "_blk").orderBy(*order)
    d = d.withColumn(out, F.row_number().over(w) + F.col("_off"))
    if max_position is not None:
        d = d.filter(F.col(out) <= F.lit(max_position))
    return d.drop("_blk", "_off")


def running_before(df: DataFrame, part: Sequence[str], block: Column | str, order: str, value: str,
                   out: str, how: str = "max") -> DataFrame:
    """Aggregate of ``value`` over rows of the same ``part`` with a strictly smaller ``order``.

    ``order`` must be unique within ``part`` (aggregate to one row per order value
    first).  ``how`` is ``max`` or ``sum``.  NULL values are ignored; the result
    is NULL (for max) or 0 (for sum) when no earlier row has a value.
    """
    agg = {"max": F.max, "sum": F.sum}[how]
    d = df.withColumn("_blk", _block_col(block))
    inside = Window.partitionBy(*part, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in", agg(value).over(inside))
    blocks = d.groupBy(*part, "_blk").agg(agg(value).alias("_b"))
    earlier = Window.partitionBy(*part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", agg("_b").over(earlier)).drop("_b")
    d = d.join(blocks, [*part, "_blk"], "left")
    if how == "max":
        combined = F.greatest("_in", "_before")
    else:
        combined = F.coalesce(F.col("_in"), F.lit(0)) + F.coalesce(F.col("_before"), F.lit(0))
    return d.withColumn(out, combined).drop("_blk", "_in", "_before")


def previous_in_order(df: DataFrame, part: Sequence[str], block: Column | str, order: str,
                      cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Attach the previous row's ``order`` and ``cols`` within ``part`` (like ``lag``).

    ``order`` must be unique within ``part``.  Inside a block the previous row
    comes from ``lag``; the first row of a block takes the last row of the
    nearest earlier non-empty block.
    """
    d = df.withColumn("_blk", _block_col(block))
    w = Window.partitionBy(*part, "_blk").orderBy(order)
    carried = [order, *cols]
    for c in carried:
        d = d.withColumn(prefix + c, F.lag(c).over(w))
    last = d.groupBy(*part, "_blk").agg(
        F.max_by(F.struct(*[F.col(c) for c in carried]), F.col(order)).alias("_last"))
    earlier = Window.partitionBy(*part).orderBy("_blk")
    last = last.withColumn("_prev_last", F.lag("_last").over(earlier)).drop("_last")
    d = d.join(last, [*part, "_blk"], "left")
    d = d.withColumn("_first", F.col(prefix + order).isNull())
    for c in carried:
        d = d.withColumn(prefix + c, F.when(F.col("_first"), F.col("_prev_last." + c)).otherwise(F.col(prefix + c)))
    return d.drop("_blk", "_prev_last", "_first")
