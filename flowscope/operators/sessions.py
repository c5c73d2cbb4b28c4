"""Events of a key joined into sessions: a gap longer than a limit starts a new one.

Time is cut into blocks as long as the gap, so all events of a block belong to one session
and collapse map-side into one row for each combination of what is counted.  Only these
blocks are then ordered and joined where the last event of one and the first of the next lie
close enough.  A key that holds most events, or a session that lasts for days, costs no task
more than its number of blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(events: DataFrame, key: str, time: str, gap_seconds: int, distinct: Sequence[str] = ()) -> DataFrame:
    """One row for each session: ``key``, ``start``, ``end``, ``events`` and the number of distinct values of each column in ``distinct``.

    An event belongs to the session of the one before it if it comes at most
    ``gap_seconds`` later.  NULL values are not counted as distinct ones.
    """
    block = F.floor(F.unix_micros(F.col(time)) / F.lit(gap_seconds * 1_000_000)).cast("long").alias("block")
    cells = events.groupBy(key, block, *distinct).agg(F.min(time).alias("first"), F.max(time).alias("last"), F.count(F.lit(1)).alias("n"))
    blocks = cells.groupBy(key, "block").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy(key).orderBy("block")
    apart = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.when(F.coalesce(apart, F.lit(gap_seconds * 1_000_000 + 1)) > gap_seconds * 1_000_000, F.col("first"))
    session = blocks.withColumn("begins", begins).select(key, "block", F.last("begins", ignorenulls=True).over(in_order).alias("start"))
    return cells.join(session, [key, "block"]).groupBy(key, "start").agg(
        F.max("last").alias("end"), F.sum("n").alias("events"), *[F.count_distinct(c).alias(c) for c in distinct])
