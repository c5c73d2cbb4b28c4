"""The exact distance between the distributions of a feature in two sets of rows.

The distance is the largest difference between the two shares of values up to x, over all x
(the Kolmogorov-Smirnov statistic).  It needs running counts over all values in order.  Equal
values collapse first; the rest is range-partitioned, so a feature with very many values is
spread over tasks.  A task reports, for each feature it meets, its counts and where in its
range the difference is greatest and least; the counts of the ranges before shift both alike,
so these two places are all that is needed from a range.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.functions import finite_or_null

RANGE = "position int, range int, one long, two long, places array<struct<one:bigint,two:bigint>>"


def _cells(rows: DataFrame, features: str, one: int, two: int) -> DataFrame:
    cells = rows.select(F.posexplode(F.transform(features, finite_or_null)).alias("position", "x"))
    return cells.select("position", "x", F.lit(one).cast("long").alias("one"), F.lit(two).cast("long").alias("two"))


def _extremes(batches: Iterable[pa.RecordBatch]):
    """One row for each feature of a range: counts of both sets, and running counts where their difference is greatest and least."""
    number, known = TaskContext.get().partitionId(), {}
    for batch in batches:
        position, one, two, all_one, all_two = (c.to_numpy() for c in batch.columns)
        borders = [0, *(np.flatnonzero(position[1:] != position[:-1]) + 1).tolist(), len(position)]
        for a, b in zip(borders, borders[1:]):
            if a == b:
                continue
            state = known.setdefault(int(position[a]), {"one": 0, "two": 0, "high": (-np.inf, 0, 0), "low": (np.inf, 0, 0)})
            up_one, up_two = state["one"] + np.cumsum(one[a:b]), state["two"] + np.cumsum(two[a:b])
            difference = up_one / max(all_one[a], 1) - up_two / max(all_two[a], 1)
            for name, at, better in (("high", difference.argmax(), max), ("low", difference.argmin(), min)):
                state[name] = better(state[name], (float(difference[at]), int(up_one[at]), int(up_two[at])))
            state["one"], state["two"] = int(up_one[-1]), int(up_two[-1])
    rows = [{"position": p, "range": number, "one": s["one"], "two": s["two"], "places": [{"one": s[k][1], "two": s[k][2]} for k in ("high", "low")]}
            for p, s in known.items()]
    place = pa.struct([("one", pa.int64()), ("two", pa.int64())])
    yield pa.RecordBatch.from_pylist(rows, pa.schema([("position", pa.int32()), ("range", pa.int32()), ("one", pa.int64()), ("two", pa.int64()), ("places", pa.list_(place))]))


def distribution_distances(one: DataFrame, two: DataFrame, features: str = "features") -> DataFrame:
    """Per array position: finite values and other rows of both sets, and the distance of their distributions.

    Columns: position, one_values, two_values, one_missing, two_missing, distance.
    −0.0 equals 0.0.  The distance is NULL if a set has no finite value.  Without any row in
    either set there is no position to report.
    """
    counted = _cells(one, features, 1, 0).unionByName(_cells(two, features, 0, 1)).groupBy("position", "x").agg(F.sum("one").alias("one"), F.sum("two").alias("two"))
    known = F.col("x").isNotNull()
    totals = counted.groupBy("position").agg(*[
        F.coalesce(F.sum(F.when(which, F.col(c))), F.lit(0)).alias(f"{c}_{name}") for name, which in (("values", known), ("missing", ~known)) for c in ("one", "two")])
    # One row for each feature.
    ordered = counted.filter(known).join(F.broadcast(totals), "position").repartitionByRange("position", "x").sortWithinPartitions("position", "x")
    ranges = ordered.select("position", "one", "two", "one_values", "two_values").mapInArrow(_extremes, RANGE)
    # One row for each feature and range.
    before = Window.partitionBy("position").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifted = ranges.select("position", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("one", "two")], "places")
    places = shifted.select("position", "one", "two", F.explode("places").alias("place")).join(F.broadcast(totals), "position")
    share = [(F.col(c) + F.col(f"place.{c}")) / F.col(f"{c}_values") for c in ("one", "two")]
    largest = places.filter("one_values > 0 and two_values > 0").groupBy("position").agg(F.max(F.abs(share[0] - share[1])).alias("distance"))
    return totals.join(F.broadcast(largest), "position", "left").select("position", "one_values", "two_values", "one_missing", "two_missing", "distance")
