"""Time-series queries over stored metric points, as the monitoring dashboard draws them.

Points are one row per non-empty micro-batch.  A replayed batch may store its
point twice; :func:`distinct_points` keeps the first write.  Series are bucketed
into epoch-aligned tumbling buckets over an explicit [start, end) range, and a
spine of bucket starts makes empty buckets appear as NULL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions import floor_time
from flowscope.schema import COUNT_METRICS, METRICS, POINT_COLUMNS


def epoch_micros(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    delta = t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def distinct_points(points: DataFrame, key: Sequence[str] = ("run_id", "batch_id"), time: str = "time") -> DataFrame:
    """One point per (run, batch): the earliest write; later rewrites of a replayed batch are dropped.

    ``min_by`` is an aggregate, so duplicates collapse map-side before the shuffle.
    """
    cols = [c for c in points.columns]
    kept = points.groupBy(*key).agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(time)).alias("_p"))
    return kept.select(*[F.col("_p." + c).alias(c) for c in cols])


def bucket_spine(spark: SparkSession, start: dt.datetime, end: dt.datetime, every_seconds: int) -> DataFrame:
    """Every epoch-aligned bucket start b with start ≤ b < end, one row each."""
    step = every_seconds * 1_000_000
    first = -(-epoch_micros(start) // step)
    last = -(-epoch_micros(end) // step)
    return spark.range(first, last).select(F.timestamp_micros(F.col("id") * F.lit(step)).alias("bucket_start"))


def bucket_series(points: DataFrame, aggs: Sequence[Column], start: dt.datetime, end: dt.datetime,
                  every_seconds: int, time: str = "time") -> DataFrame:
    """Aggregate points per tumbling bucket over [start, end), empty buckets as NULL, ascending."""
    spark = points.sparkSession
    lo, hi = epoch_micros(start), epoch_micros(end)
    step = every_seconds * 1_000_000
    b = floor_time(time, every_seconds)
    bm = F.unix_micros(b)
    first = -(-lo // step) * step
    inside = points.filter((bm >= F.lit(first)) & (bm < F.lit(hi)))
    agg = inside.groupBy(b.alias("bucket_start")).agg(*aggs)
    spine = bucket_spine(spark, start, end, every_seconds)
    return spine.join(agg, "bucket_start", "left").orderBy("bucket_start")


def last_in_bucket(col: str) -> Column:
    """The value of the bucket's last point: greatest time, then batch id, then run id."""
    return F.max_by(F.col(col), F.struct("time", "batch_id", "run_id")).alias(col)


def mean_in_bucket(col: str) -> Column:
    return F.avg(col).alias(col)


def latest_values(series: DataFrame, cols: Sequence[str], time: str = "bucket_start") -> DataFrame:
    """Per series column: the last bucket where it is not NULL and its value (both NULL if none)."""
    aggs = []
    for c in cols:
        when_present = F.when(F.col(c).isNotNull(), F.col(time))
        aggs.append(F.max(when_present).alias(c + "__t"))
        aggs.append(F.max_by(F.col(c), when_present).alias(c + "__v"))
    one = series.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("series"), F.col(c + "__t").alias(time), F.col(c + "__v").alias("value"))
                        for c in cols])
    return one.select(F.explode(entries).alias("e")).select("e.*")


def threshold_bands(series: DataFrame, col: str, steps: Sequence[tuple[float, str]] = ((0, "green"), (80, "red")),
                    out: str = "band") -> DataFrame:
    """Colour each value by threshold steps (value ≥ step → that colour, highest step wins); NULL stays NULL."""
    x = F.col(col)
    expr = None
    for threshold, colour in sorted(steps, key=lambda s: -s[0]):
        cond = x >= F.lit(threshold)
        expr = F.when(cond, F.lit(colour)) if expr is None else expr.when(cond, F.lit(colour))
    lowest = sorted(steps)[0][1]
    expr = F.when(x.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(lowest)))
    return series.withColumn(out, expr)


def filled_point_metrics(points: DataFrame) -> DataFrame:
    """Point columns with NULL counts as 0 and NULL rates as 0.0, as alerts carry them."""
    out = []
    for c in POINT_COLUMNS:
        if c in COUNT_METRICS:
            out.append(F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c))
        elif c in METRICS:
            out.append(F.coalesce(F.col(c), F.lit(0.0)).alias(c))
        else:
            out.append(F.col(c))
    return points.select(*out)
