"""Blocked ordering helpers give the same answers as one window per group, whatever the block size."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from flowscope.operators.ordering import previous_in_order, rank_in_blocks, running_before
from flowscope.operators.sampling import head_per_group


def _table(spark):
    # made-up rows: one large group, one small group, NULL values and gaps in the order key
    rng = random.Random(3)
    rows = []
    for i in range(400):
        rows.append(("big", i * 3, rng.choice([None, rng.randint(0, 1000)])))
    for i in range(7):
        rows.append(("small", 1000 + i * 50, rng.randint(0, 1000)))
    return spark.createDataFrame(rows, "g string, k long, v long")


def test_rank_in_blocks_matches_row_number(spark):
    df = _table(spark)
    want = {(r.g, r.k): r.p for r in df.withColumn("p", F.row_number().over(Window.partitionBy("g").orderBy("k")))
            .collect()}
    for block in (1, 7, 64, 10_000):
        got = rank_in_blocks(df, ["g"], F.floor(F.col("k") / block), [F.col("k")], "p").collect()
        assert {(r.g, r.k): r.p for r in got} == want
        head = rank_in_blocks(df, ["g"], F.floor(F.col("k") / block), [F.col("k")], "p", max_position=5).collect()
        assert {(r.g, r.k): r.p for r in head} == {key: p for key, p in want.items() if p <= 5}


def test_head_per_group_keeps_first_n(spark):
    df = _table(spark)
    got = head_per_group(df, 10, ["g"], "k", block=16).collect()
    assert len([r for r in got if r.g == "big"]) == 10
    assert len([r for r in got if r.g == "small"]) == 7
    assert max(r.k for r in got if r.g == "big") == 27


def test_running_before_max_and_sum(spark):
    df = _table(spark)
    earlier = Window.partitionBy("g").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    want = {(r.g, r.k): (r.m, r.s) for r in df.select(
        "g", "k", F.max("v").over(earlier).alias("m"), F.coalesce(F.sum("v").over(earlier), F.lit(0)).alias("s")
    ).collect()}
    for block in (1, 5, 1000):
        b = F.floor(F.col("k") / block)
        got_max = {(r.g, r.k): r.m for r in running_before(df, ["g"], b, "k", "v", "m", "max").collect()}
        got_sum = {(r.g, r.k): r.s for r in running_before(df, ["g"], b, "k", "v", "s", "sum").collect()}
        assert got_max == {key: m for key, (m, _) in want.items()}
        assert got_sum == {key: s for key, (_, s) in want.items()}


def test_previous_in_order_matches_lag(spark):
    df = _table(spark)
    w = Window.partitionBy("g").orderBy("k")
    want = {(r.g, r.k): (r.pk, r.pv) for r in df.select(
        "g", "k", F.lag("k").over(w).alias("pk"), F.lag("v").over(w).alias("pv")).collect()}
    for block in (1, 4, 100_000):
        got = previous_in_order(df, ["g"], F.floor(F.col("k") / block), "k", ["v"]).collect()
        assert {(r.g, r.k): (r.prev_k, r.prev_v) for r in got} == want
