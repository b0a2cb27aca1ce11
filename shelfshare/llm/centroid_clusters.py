"""k-means clusters of vectors in whole numbers, with most centroids ruled out by a short sketch of each vector.

The vectors are turned so that the first axes carry most of their variance
(a principal component analysis).  Of each vector only the leading coordinates
and the length of the rest are kept beside it.  By Cauchy's inequality the
rests of two vectors are at least as far apart as their lengths differ, so
the sketches bound every distance from below; only centroids whose bound does not exceed
the best distance found are compared in whole numbers.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshare.llm.tables import saved

# Leading coordinates kept of each vector.
LEADING = 16
# What rounding may add to a bound, as a share of both squared lengths; it adds less than a tenth of this.
SLACK = 1e-5


def _numbers(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _kept(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``, in whole numbers, of the rows with ``dims`` finite components."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & (F.abs(x) < float("inf"))  # NaN is above every number here

    # Beyond this a squared distance could exceed 64 bits.
    largest = math.isqrt(((1 << 63) - 1) // dims) // 2

    def whole(x: Column) -> Column:
        return F.when(F.abs(x * scale) <= largest, F.floor(x * scale)).otherwise(
            F.raise_error(F.lit(f"a component times {scale} exceeds {largest}")))

    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    rows = rows.where((F.size("x") == dims) & F.forall("x", finite))
    return rows.select("vec_id", F.transform("x", whole).alias("vector"))


def leading_axes(vectors: DataFrame, dims: int, leading: int) -> np.ndarray:
    """The ``leading`` directions in which all of ``vectors`` vary most, as columns."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Products of all pairs of components, with a last component of 1 for the sums and the count.
        total = np.zeros((dims + 1, dims + 1))
        for batch in batches:
            x = np.ones((batch.num_rows, dims + 1))
            x[:, :dims] = _numbers(batch.column("vector"))
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

    sums = vectors.select("vector").mapInArrow(moments, "cell bigint, total double").groupBy("cell").agg(F.sum("total"))
    total = np.zeros((dims + 1) ** 2)
    for cell, value in sums.collect():
        total[cell] = value
    total = total.reshape(dims + 1, dims + 1) / max(total[-1], 1)
    _, axes = np.linalg.eigh(total[:dims, :dims] - np.outer(total[-1, :dims], total[-1, :dims]))
    return axes[:, ::-1][:, :leading]


def sketches(x: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The leading coordinates of each row of ``x`` and the length of what they leave."""
    lead = x @ axes
    rest = (x * x).sum(1) - (lead * lead).sum(1)
    return np.column_stack([lead, np.sqrt(np.maximum(rest, 0))]).astype(np.float32)


def nearest(x: np.ndarray, sketch: np.ndarray, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the centroid nearest to each row of ``x``, the smallest of equals, and its squared distance."""
    def distance(rows: np.ndarray | slice, number: np.ndarray | int) -> np.ndarray:
        apart = x[rows] - centroids[number]
        return (apart * apart).sum(1)

    lengths = (x * x).sum(1)[:, None] + (centroids * centroids).sum(1)
    bound = lengths * (1 - SLACK) - 2.0 * (sketch @ sketches(centroids, axes).T)
    found = bound.argmin(1)
    best = distance(slice(None), found)
    for number in range(len(centroids)):
        rows = np.flatnonzero((bound[:, number] <= best) & (found != number))
        if len(rows):
            far = distance(rows, number)
            closer = (far < best[rows]) | ((far == best[rows]) & (number < found[rows]))
            found[rows[closer]], best[rows[closer]] = number, far[closer]
    return found, best


def _assigned(rows: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, best = nearest(_numbers(batch.column("vector")), _numbers(batch.column("sketch")), centroids, axes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(found.astype(np.int32)), pa.array(best)], ["vec_id", "cluster", "distance"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(assign, f"vec_id {kind}, cluster int, distance bigint")


def _moved(rows: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """``centroids`` moved to the means, rounded down, of the rows nearest to them."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, size = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            x = _numbers(batch.column("vector"))
            found, _ = nearest(x, _numbers(batch.column("sketch")), centroids, axes)
            for number in range(len(centroids)):
                total[number] += x[found == number].sum(0)
            size += np.bincount(found, minlength=len(centroids))
        cell = np.arange(total.size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cell), pa.array(total.ravel()), pa.array(size[cell // total.shape[1]])], ["cell", "total", "size"])

    cells = rows.select("vector", "sketch").mapInArrow(sums, "cell bigint, total bigint, size bigint").groupBy("cell").agg(
        F.sum(F.col("total").cast("decimal(38,0)")), F.sum("size").alias("size")).where("size > 0")
    moved = centroids.copy()
    for cell, total, size in cells.collect():
        moved.flat[cell] = int(total) // size
    return moved


def centroid_clusters(vectors: DataFrame, clusters: int, rounds: int, dims: int, scale: int, seed: int) -> DataFrame:
    """Every vector's nearest centroid after ``rounds`` of k-means.

    ``vectors`` has ``vec_id`` and ``embedding``.  Rows whose embedding is null,
    has another number of components than ``dims``, or holds a null, NaN or
    infinite one are left out.  A component x becomes floor(``scale`` * x);
    from there on all is exact.  The first centroids are the vectors with the
    smallest SHA-256 of ``seed:vec_id``.  In each round every vector goes to
    its nearest centroid, the one with the smallest number among equals, and
    every centroid that has vectors moves to their mean, rounded down.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256`` (of the centroid's components, joined by commas), one
    row for each vector.  Repeated rows count each time; a vector without an
    id is clustered but starts a cluster only if others run out.  With fewer
    vectors than ``clusters``, each starts one.  Without vectors there are no
    rows.  Components too large for exact 64-bit distances raise an error.

    Only the centroids and their sums, ``clusters`` times ``dims`` numbers, pass through the driver.
    """
    spark = vectors.sparkSession
    whole = _kept(vectors, dims, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    axes = leading_axes(whole, dims, min(LEADING, dims))
    centroids = np.array([r.vector for r in first], np.int64).reshape(len(first), dims)

    def with_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketch = sketches(_numbers(batch.column("vector")), axes)
            lists = pa.ListArray.from_arrays(
                np.arange(0, sketch.size + 1, sketch.shape[1], dtype=np.int32), pa.array(sketch.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "vector", "sketch"])

    kind = whole.schema["vec_id"].dataType.simpleString()
    rows = saved(whole.mapInArrow(with_sketches, f"vec_id {kind}, vector array<bigint>, sketch array<float>"), "vectors")
    for _ in range(rounds if len(first) else 0):
        centroids = _moved(rows, centroids, axes)
    if not len(first):
        centroids = np.zeros((1, dims), np.int64)
    assigned = saved(_assigned(rows, centroids, axes), "clusters")
    inertia = {r.cluster: int(r.inertia) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    about = [(number, inertia.get(number, 0), sum(inertia.values()),
              hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for number, c in enumerate(centroids)]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
