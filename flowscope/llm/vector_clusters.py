"""Clusters of vectors around centroids, found by way of compressed vectors (a VA-file).

Each vector is stored whole and as cells: every component becomes a 4-bit number, two to a
byte.  A pass over the vectors adds up, from lookup tables of one entry for each byte
value, the least and the greatest distance that any vector of these cells can have from
each centroid.  Only centroids whose interval reaches below the smallest upper end are
compared with the whole vector; the result is the same as from comparing all.

Components are scaled to whole numbers first, and everything is computed in whole numbers,
so results do not depend on how rows are spread over tasks.

Vectors of another length, or with a NULL, NaN or infinite component, and NULL vectors are
left out.  Repeated rows count each.  With fewer vectors than clusters there are as many
clusters as vectors.  A component beyond :data:`LARGEST` after scaling fails the job, as
squared distances would no longer fit a long.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.functions import is_finite
from flowscope.llm.staging import stored

LARGEST = 1 << 27
CELLS = 16
#: Vectors from which the cell borders are taken: those of smallest hash.
SAMPLE = 4096
_ROWS = 1024


def whole_vectors(vectors: DataFrame, size: int, scale: int, column: str) -> DataFrame:
    """``vec_id`` and ``vector``: the usable vectors, each component x as floor(scale * x)."""
    usable = (F.size(column) == size) & F.forall(column, is_finite)
    scaled = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall("vector", lambda x: F.abs(x) <= LARGEST)
    error = F.raise_error(F.concat(F.lit("component too large in vector "), F.coalesce(F.col("vec_id").cast("string"), F.lit("NULL"))))
    rows = vectors.filter(F.coalesce(usable, F.lit(False))).select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("vector"))
    return rows.select("vec_id", F.when(fits, F.col("vector")).otherwise(error).cast("array<int>").alias("vector"))


def cell_borders(sample: np.ndarray) -> np.ndarray:
    """For each component, the least values of cells 1, 2, ...; the first and last cell hold what lies outside the sample."""
    inner = np.quantile(sample, np.linspace(0, 1, CELLS - 1)[1:-1], axis=0, method="nearest").astype(np.int64)
    return np.concatenate([sample.min(0)[None], inner, sample.max(0)[None] + 1]).T.copy()


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.int64)


def compress(rows: DataFrame, borders: np.ndarray) -> DataFrame:
    """The rows with ``cells``: a byte for each two components."""
    size = len(borders)

    def work(batches):
        for batch in batches:
            vectors = _matrix(batch.column(1), size)
            cells = np.stack([np.searchsorted(b, x, side="right") for b, x in zip(borders, vectors.T)], 1).astype(np.uint8) if len(vectors) else np.zeros((0, size), np.uint8)
            if size % 2:
                cells = np.concatenate([cells, np.zeros((len(cells), 1), np.uint8)], 1)
            packed = cells[:, ::2] << 4 | cells[:, 1::2]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([x.tobytes() for x in packed], pa.binary())], ["vec_id", "vector", "cells"])

    return rows.mapInArrow(work, "vec_id long, vector array<int>, cells binary")


def distance_tables(borders: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """By pair of components and byte value: least, then greatest squared distance to each centroid."""
    size = len(borders)
    low = np.concatenate([np.full((size, 1), -LARGEST), borders], 1)[:, :, None]
    high = np.concatenate([borders - 1, np.full((size, 1), LARGEST)], 1)[:, :, None]
    own = centroids.T[:, None, :]
    least = np.maximum(np.maximum(low - own, own - high), 0) ** 2
    greatest = np.maximum(np.abs(own - low), np.abs(own - high)) ** 2
    both = np.concatenate([least, greatest], 2)
    if size % 2:
        both = np.concatenate([both, np.zeros((1, *both.shape[1:]), np.int64)])
    return (both[::2, :, None] + both[1::2, None]).reshape(len(both) // 2, CELLS * CELLS, -1)


def nearest(cells: np.ndarray, vectors: np.ndarray, centroids: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """The nearest centroid of each vector; of equally near ones the first."""
    bounds = np.zeros((len(cells), tables.shape[2]), np.int64)
    for table, column in zip(tables, cells.T):
        bounds += table[column]
    least, greatest = np.split(bounds, 2, axis=1)
    possible = least <= greatest.min(1, keepdims=True)
    open_rows = np.flatnonzero(possible.sum(1) > 1)
    found = possible.argmax(1)
    if len(open_rows):
        row, centroid = np.nonzero(possible[open_rows])
        apart = vectors[open_rows[row]] - centroids[centroid]
        exact = np.full((len(open_rows), len(centroids)), np.iinfo(np.int64).max)
        exact[row, centroid] = (apart * apart).sum(1)
        found[open_rows] = exact.argmin(1)
    return found


def _assigned(batches, borders: np.ndarray, centroids: np.ndarray):
    """Ids, vectors and nearest centroids, some rows at a time."""
    tables = distance_tables(borders, centroids)
    for batch in batches:
        for part in (batch.slice(at, _ROWS) for at in range(0, batch.num_rows, _ROWS)):
            vectors = _matrix(part.column(1), len(borders))
            cells = np.frombuffer(b"".join(part.column(2).to_pylist()), np.uint8).reshape(len(vectors), -1)
            yield part.column(0), vectors, nearest(cells, vectors, centroids, tables)


def move_centroids(rows: DataFrame, borders: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of the vectors nearest to it, rounded down; one without vectors stays."""

    def sums(batches):
        counts, totals = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, vectors, found in _assigned(batches, borders, centroids):
            for k in np.unique(found):
                own = vectors[found == k]
                counts[k] += len(own)
                totals[k] += own.sum(0)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(counts[used]), pa.array(totals[used].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    parts = rows.select("vec_id", "vector", "cells").mapInArrow(sums, "cluster int, n long, total array<long>")
    components = [F.sum(F.col("total")[j].cast("decimal(38,0)")) for j in range(centroids.shape[1])]
    moved = centroids.copy()
    for cluster, n, total in parts.groupBy("cluster").agg(F.sum("n"), F.array(*components)).collect():
        moved[cluster] = [int(x) // n for x in total]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, size: int = 64, scale: int = 256, column: str = "embedding") -> DataFrame:
    """One row for each vector: ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all) and ``centroid_sha256``, the hash of its centroid's components.

    The first centroids are the vectors whose ids have the smallest hash.
    """
    rows = whole_vectors(vectors, size, scale, column)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = rows.orderBy(digest.asc_nulls_last(), "vector").limit(max(SAMPLE, clusters)).select("vector").collect()
    schema = "vec_id long, cluster int, distance long"
    if first:
        sample = np.array([r.vector for r in first], np.int64)
        centroids, borders = sample[:clusters].copy(), cell_borders(sample)
        rows = stored(compress(rows, borders), "vector-cells")
        for _ in range(rounds):
            centroids = move_centroids(rows, borders, centroids)

        def assign(batches):
            for ids, own, found in _assigned(batches, borders, centroids):
                apart = own - centroids[found]
                yield pa.RecordBatch.from_arrays([ids, pa.array(found.astype(np.int32)), pa.array((apart * apart).sum(1))], ["vec_id", "cluster", "distance"])

        found = stored(rows.mapInArrow(assign, schema), "vector-clusters")
        hashes = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    else:
        found, hashes = rows.sparkSession.createDataFrame([], schema), []
    # One row for each cluster.
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    names = found.sparkSession.createDataFrame(hashes, "cluster int, centroid_sha256 string")
    return found.join(F.broadcast(inertia.join(names, "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
