"""Exact rank correlation between all pairs of features (Spearman's, with mean ranks for ties).

Rows are cut into blocks.  A block sends each different value of a feature once, with the number of
rows that have it, to the task that ranks this range of the feature's values over all rows.  The
ranks return to the block in the same order, where short codes tell which row had which value.  So a
value such as zero, which fills much of a feature, is one number for each block, and no cell travels
as a row of its own.  Last, each block adds up the products of its rows' ranks.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows in a range of values, on average, if all have different values; a task ranks one range of a feature at a time.
RANGE = 1 << 18
#: Rows in a block at most, so that codes fit 16 bits, and values that it names to find the borders of ranges.
_BLOCK, _NAMED = 1 << 16, 16

COLUMNS = "block long, position int, size long, named array<double>, values array<double>, counts array<int>, codes binary"


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays)))


def _columns(batches: Iterable[pa.RecordBatch]):
    """Blocks of rows, each as one row per array position: its different values in order, their counts, and the rows' codes."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in (batch.slice(at, _BLOCK) for at in range(0, batch.num_rows, _BLOCK)):
            columns = part.column(0).flatten().to_numpy().reshape(part.num_rows, -1).T
            values, codes, counts = zip(*(np.unique(x, return_inverse=True, return_counts=True) for x in columns))
            named = [x[np.linspace(0, len(x) - 1, min(len(x), _NAMED)).astype(int)] for x in values]
            n = len(columns)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(n, block)), pa.array(np.arange(n, dtype=np.int32)), pa.array(np.full(n, part.num_rows)), _lists(named), _lists(values),
                                              _lists([c.astype(np.int32) for c in counts]), pa.array([c.astype(np.uint16).tobytes() for c in codes], pa.binary())],
                                             ["block", "position", "size", "named", "values", "counts", "codes"])
            block += 1


def _in_ranges(columns: DataFrame, borders: dict[int, np.ndarray]) -> DataFrame:
    """Each block's values of a feature in pieces, one for each range between ``borders``."""

    def cut(batches):
        for batch in batches:
            for block, position, values, counts in zip(*(batch.column(c) for c in range(4))):
                x, n, position = values.values.to_numpy(), counts.values.to_numpy(), position.as_py()
                ends = [0, *np.searchsorted(x, borders[position]).tolist(), len(x)]
                pieces = [(k, a, b) for k, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
                yield pa.RecordBatch.from_arrays([pa.array([block.as_py()] * len(pieces), pa.int64()), pa.array([position] * len(pieces), pa.int32()), pa.array([k for k, _, _ in pieces], pa.int32()),
                                                  pa.array([int(n[a:b].sum()) for _, a, b in pieces], pa.int64()), _lists([x[a:b] for _, a, b in pieces]), _lists([n[a:b] for _, a, b in pieces])],
                                                 ["block", "position", "range", "rows", "values", "counts"])

    return columns.select("block", "position", "values", "counts").mapInArrow(cut, "block long, position int, range int, rows long, values array<double>, counts array<int>")


def _ranks(pieces: DataFrame, earlier: dict[tuple[int, int], int], n_rows: int) -> DataFrame:
    """The rank of each value in ``pieces``, in the same order: twice the distance from the middle, so that it is whole.

    ``earlier`` has the number of rows before each range.  Equal values share the mean of their ranks.
    """
    whole = np.int32 if n_rows < 1 << 31 else np.int64

    def rank(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        values, counts = (table.column(c).combine_chunks() for c in ("values", "counts"))
        _, place = np.unique(values.flatten().to_numpy(), return_inverse=True)
        n = np.bincount(place, counts.flatten().to_numpy()).astype(np.int64)
        ranks = (2 * (earlier[key[0].as_py(), key[1].as_py()] + np.cumsum(n) - n) + n - n_rows).astype(whole)[place]
        ends = np.cumsum([0, *values.value_lengths().to_pylist()]).astype(np.int32)
        return pa.table([table.column("block"), table.column("position"), table.column("range"), pa.ListArray.from_arrays(pa.array(ends), pa.array(ranks))], ["block", "position", "range", "ranks"])

    kind = "int" if whole is np.int32 else "long"
    return pieces.groupBy("position", "range").applyInArrow(rank, f"block long, position int, range int, ranks array<{kind}>")


def _products(ranks: DataFrame, columns: DataFrame, n_rows: int) -> DataFrame:
    """The sums of products of all pairs of ranks over the rows of each block, with ranks within −1 and 1."""

    def multiply(table: pa.Table) -> pa.Table:
        table = table.sort_by([("position", "ascending"), ("range", "ascending")])
        pieces, codes = {}, {}
        for position, piece, code in zip(table.column("position").to_pylist(), table.column("ranks"), table.column("codes")):
            if code.is_valid:
                codes[position] = np.frombuffer(code.as_buffer(), np.uint16)
            else:
                pieces.setdefault(position, []).append(piece.values.to_numpy())
        rows = np.stack([np.concatenate(pieces[p])[codes[p]] / n_rows for p in sorted(codes)])
        one, two = np.triu_indices(len(rows))
        return pa.table([pa.array(one, pa.int32()), pa.array(two, pa.int32()), pa.array((rows @ rows.T)[one, two])], ["one", "two", "product"])

    both = ranks.unionByName(columns.select("block", "position", "codes"), allowMissingColumns=True)
    return both.groupBy("block").applyInArrow(multiply, "one int, two int, product double")


def rank_correlations(rows: DataFrame, key: str, features: str = "features") -> DataFrame:
    """``one``, ``two`` (array positions, the smaller first) and their ``correlation`` over all rows.

    ``key`` names each row; arrays are of one length and without NULL.  −0.0 equals 0.0, infinities
    come first and last.  Pairs with a constant feature have no correlation and are left out, so a
    table of fewer than two rows gives none.
    """
    # Stored, because rows may be dealt to other blocks when they are computed again.
    columns = rows.select(F.transform(features, lambda x: x + F.lit(0.0)).alias("features")).mapInArrow(_columns, COLUMNS).checkpoint()
    n_rows = columns.filter("position = 0").agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    ranges = max(2, -(-n_rows // RANGE))
    named = columns.select("position", F.explode("named").alias("x")).groupBy("position")
    # A few numbers for each feature and range pass through the driver.
    borders = named.agg(F.percentile_approx("x", [k / ranges for k in range(1, ranges)], 10_000).alias("x")).collect()
    pieces = _in_ranges(columns, {r.position: np.unique(r.x) for r in borders})
    earlier, before = {}, {}
    for r in pieces.groupBy("position", "range").agg(F.sum("rows").alias("rows")).orderBy("position", "range").collect():
        earlier[r.position, r.range] = before.get(r.position, 0)
        before[r.position] = before.get(r.position, 0) + r.rows
    products = _products(_ranks(pieces, earlier, n_rows), columns, n_rows).groupBy("one", "two").agg(F.sum("product").alias("product")).checkpoint()
    # One row for each pair of features from here on.
    own = products.filter("one = two and product > 0")
    first, second = (F.broadcast(own.select(F.col("one").alias(c), F.col("product").alias(f"{c}_own"))) for c in ("one", "two"))
    pairs = products.filter("one < two").join(first, "one").join(second, "two")
    return pairs.select("one", "two", (F.col("product") / F.sqrt(F.col("one_own") * F.col("two_own"))).alias("correlation"))
