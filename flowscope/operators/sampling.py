"""Sampling, splitting and head-of-group selection, reproducible by seed.

Every random choice is a hash of the row key (see :func:`flowscope.functions.uniform`),
so a sample or split is the same on 2 or 2,000 partitions and when a lost task is
recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.functions import uniform
from flowscope.operators.ordering import rank_in_blocks

HASH_BUCKETS = 1 << 16
ID_BLOCK = 1 << 16


def sample_flows(df: DataFrame, fraction: float = 0.1, seed: int = 42, key: str = "flow_id") -> DataFrame:
    """Bernoulli sample without replacement: each key is kept with probability ``fraction``.

    All rows of a kept key stay; no shuffle is needed.
    """
    return df.filter(uniform(key, seed, "sample") < F.lit(float(fraction)))


def random_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), names: Sequence[str] = ("train", "test"),
                 seed: int = 42, key: str = "flow_id", out: str = "split") -> DataFrame:
    """Unstratified split: each key goes to one named part with probability proportional to its weight."""
    total = float(sum(weights))
    u = uniform(key, seed, "split")
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = None
    for b, name in zip(bounds, names):
        expr = F.when(u < F.lit(b), F.lit(name)) if expr is None else expr.when(u < F.lit(b), F.lit(name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(out, expr)


def class_positions(df: DataFrame, label: str = "target", seed: int = 42, key: str = "flow_id",
                    purpose: str = "stratify", out: str = "class_position") -> DataFrame:
    """A shuffled 1-based position of each row within its class, plus the class size ``class_rows``.

    The shuffle order is (hash of key, key).  Positions are computed in hash-prefix
    blocks so that the majority class is ranked by many tasks, not one.
    """
    u = uniform(key, seed, purpose)
    d = df.withColumn("_u", u)
    ranked = rank_in_blocks(d, [label], F.floor(F.col("_u") * F.lit(HASH_BUCKETS)), [F.col("_u"), F.col(key)], out)
    # One row per class: a classification target has few classes, so this side is broadcast.
    sizes = d.groupBy(label).agg(F.count(F.lit(1)).alias("class_rows"))
    return ranked.join(F.broadcast(sizes), label, "left").drop("_u")


def stratified_split(df: DataFrame, label: str = "target", test_size: float = 0.2, seed: int = 42,
                     key: str = "flow_id", out: str = "split") -> DataFrame:
    """Shuffled split keeping class proportions exactly: ceil(test_size·n) of each class go to test."""
    ranked = class_positions(df, label, seed, key, "stratify", "_pos")
    test = F.col("_pos") <= F.ceil(F.col("class_rows") * F.lit(float(test_size)))
    return ranked.withColumn(out, F.when(test, F.lit("test")).otherwise(F.lit("train"))).drop("_pos", "class_rows")


def stratified_folds(df: DataFrame, folds: int = 5, label: str = "target", seed: int = 42,
                     key: str = "flow_id", out: str = "fold") -> DataFrame:
    """Assign every row one fold 0…folds−1; within a class fold sizes differ by at most one."""
    ranked = class_positions(df, label, seed, key, "folds", "_pos")
    return ranked.withColumn(out, ((F.col("_pos") - 1) % F.lit(folds)).cast("int")).drop("_pos", "class_rows")


def head_per_group(df: DataFrame, n: int, part: Sequence[str] = ("capture_file",), order: str = "flow_id",
                   out: str = "position", block: int = ID_BLOCK) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered from 1.

    Blocks of ``block`` consecutive ids are counted first; blocks that start past
    ``n`` are pruned, so only the head of each group is sorted.
    """
    return rank_in_blocks(df, list(part), F.floor(F.col(order) / F.lit(block)), [F.col(order)], out,
                          max_position=n)
