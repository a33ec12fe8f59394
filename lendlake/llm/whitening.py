"""Whitening of embeddings from exact integer cross-products.

Entries become whole numbers. In each batch a dimension's numbers are shifted to
start at zero and cut into bit planes, one bit per row, packed into 64-bit words.
The product of two dimensions summed over all rows is then a sum of popcounts of
their planes' ANDs, each weighted by a power of two: exact, and free of the order
in which tasks finish. Only these sums, one number per pair of dimensions, leave the
tasks; the covariance is centred in whole numbers before its eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.sources.tables import stored, table_path

#: Rows packed at once; a dimension's plane of this many rows takes 8 KB.
BLOCK_ROWS = 1 << 16


def usable(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """``vectors`` with ``x``, their whole numbers as bytes, without the rows to leave out."""
    entry = F.col(column)
    good = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < F.lit(float("inf"))))
    return vectors.where(entry.isNotNull() & (F.size(entry) > 0) & good).withColumn(
        "x", F.transform(entry, lambda c: F.floor(F.lit(float(scale)) * c.cast("double"))))


def matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    """The rows of a list column without nulls as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dims)


def bit_planes(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(planes, dimension of each, bit of each) of non-negative whole numbers by row."""
    planes, dims, bits = [], [], []
    for d, most in enumerate(x.max(axis=0).tolist()):
        for bit in range(most.bit_length()):
            packed = np.packbits((x[:, d] >> bit) & 1 != 0)
            planes.append(np.pad(packed, (0, -len(packed) % 8)).view(np.uint64))
            dims.append(d)
            bits.append(bit)
    return np.array(planes, np.uint64), np.array(dims, int), np.array(bits, int)


def cross_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of each dimension, and of the products of each two, over the rows of ``x``."""
    least, size = x.min(axis=0), x.shape[1]
    planes, dims, bits = bit_planes(x - least)
    products = np.zeros((size, size), object)
    if len(planes):
        shared = np.zeros((len(planes), len(planes)), np.int64)
        for k, plane in enumerate(planes):
            shared[k, k:] = np.bitwise_count(planes[k:] & plane).sum(axis=1, dtype=np.int64)
        shared = np.triu(shared, 1).T + shared
        fits = 2 * (int(bits.max()) + 1) + len(x).bit_length() < 63
        weights = np.array([1 << b for b in bits.tolist()], np.int64 if fits else object)
        used, first = np.unique(dims, return_index=True)
        weighted = shared * weights * weights[:, None]
        products[np.ix_(used, used)] = np.add.reduceat(np.add.reduceat(weighted, first, axis=0), first, axis=1)
    low = least.astype(object)
    shifted = (x - least).sum(axis=0).astype(object)
    products += np.outer(low, shifted) + np.outer(shifted, low) + len(x) * np.outer(low, low)
    return shifted + len(x) * low, products


def _moments(dims: int):
    """One row per task and entry: the count (i = j = -1), sums (j = -1) and products."""
    upper = [(i, j) for i in range(dims) for j in range(i, dims)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products, held, rows = 0, np.zeros(dims, object), np.zeros((dims, dims), object), [], 0

        def add() -> None:
            nonlocal n, sums, products, held, rows
            x = np.concatenate(held)
            one, two = cross_products(x)
            n, sums, products, held, rows = n + len(x), sums + one, products + two, [], 0

        for batch in batches:
            if batch.num_rows:
                held.append(matrix(batch["x"], dims))
                rows += batch.num_rows
                if rows >= BLOCK_ROWS:
                    add()
        if held:
            add()
        if n:
            values = [n, *sums.tolist(), *(products[i, j] for i, j in upper)]
            at = [(-1, -1), *((i, -1) for i in range(dims)), *upper]
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in at], pa.int32()), pa.array([j for _, j in at], pa.int32()),
                                              pa.array([str(v) for v in values])], ["i", "j", "value"])

    return run


class Whitening:
    """A fitted whitening: count, exact sums and the directions to project on."""

    def __init__(self, n: int, sums: list[int], products: np.ndarray, components: int):
        self.n, self.sums = n, sums
        s = np.array(sums, object)
        centred = (n * products - np.outer(s, s)).astype(np.float64) / float(n) / float(n)
        values, vectors = np.linalg.eigh(centred)
        order = np.argsort(-values, kind="stable")[:components]
        order = order[values[order] > values.max() * 1e-12] if len(order) else order
        trace = float(np.trace(centred))
        self.mean = np.array([v / n for v in sums])
        self.weights = vectors[:, order] / np.sqrt(values[order])
        self.explained = values[order] / trace if trace else values[order]

    def deviations(self, x: np.ndarray) -> list[int]:
        """The exact squared distance of each row from the mean, times n squared."""
        reach = max(abs(int(x.max())), abs(int(x.min()))) * self.n + max(map(abs, self.sums))
        exact = np.int64 if reach * reach * x.shape[1] < 1 << 63 else object
        away = self.n * x.astype(exact) - np.array(self.sums, exact)
        return (away * away).sum(axis=1).tolist()

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.weights


def fit(distinct: DataFrame, dims: int, components: int) -> Whitening | None:
    """Fits on every row of ``distinct``; None when it has none.

    The driver receives one number per pair of dimensions, however many rows there are.
    """
    parts = distinct.select("x").mapInArrow(_moments(dims), "i int, j int, value string")
    total = {(r["i"], r["j"]): int(r["total"]) for r in
             parts.groupBy("i", "j").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("total")).collect()}
    if not total:
        return None
    products = np.array([[total[min(i, j), max(i, j)] for j in range(dims)] for i in range(dims)], object)
    return Whitening(total[-1, -1], [total[i, -1] for i in range(dims)], products, components)


def _spread(fitted: Whitening, dims: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = fitted.weights.shape[1]
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            if batch.num_rows:
                y = np.hstack([fitted.project(matrix(batch["x"], dims)), np.ones((batch.num_rows, 1))])
                total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(k + 1), k + 1), pa.int32()),
                                          pa.array(np.tile(np.arange(k + 1), k + 1), pa.int32()),
                                          pa.array(total.ravel())], ["i", "j", "value"])

    return run


def identity_error(distinct: DataFrame, fitted: Whitening, dims: int) -> float:
    """How far the covariance of the whitened fit rows is from the identity, at most."""
    k = fitted.weights.shape[1]
    parts = distinct.select("x").mapInArrow(_spread(fitted, dims), "i int, j int, value double")
    total = np.zeros((k + 1, k + 1))
    for r in parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        total[r["i"], r["j"]] = r["value"]
    mean = total[:k, k] / fitted.n
    return float(np.abs(total[:k, :k] / fitted.n - np.outer(mean, mean) - np.eye(k)).max()) if k else 0.0


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """Projects embeddings on the leading directions of their spread, each scaled to variance one.

    Each entry c counts as x = floor(``scale`` * c). The fit covers every distinct
    x vector once, so repeated rows don't weigh more. Returns (vec_id, component, n,
    deviation, whitened, explained, identity_error), one row per vector and
    component, numbered from 1 by falling variance: ``deviation`` is the exact
    sum of (n * x - S)^2 over the dimensions with S the sum of x, ``explained`` the
    component's share of the variance, ``identity_error`` what is measured over the fit rows.

    Null or empty vectors and those with a null or non-finite entry give no row; so do
    vectors whose length is not the most frequent one (the longer one if two tie).
    Directions without variance are left out, so equal vectors alone give no
    rows. Rows that repeat an id are each whitened. Other columns are ignored.
    """
    rows = usable(vectors.select("vec_id", column), column, scale).select("vec_id", "x")
    common = (rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first())
    names = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
             "identity_error double")
    if common is None:
        return vectors.sparkSession.createDataFrame([], names)
    dims = common["dims"]
    rows = rows.where(F.size("x") == dims)
    distinct = stored(rows.select("x").distinct(), "vectors")
    fitted = fit(distinct, dims, components)
    error = identity_error(distinct, fitted, dims)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = fitted.weights.shape[1]
        for batch in batches:
            if not batch.num_rows or not k:
                continue
            x, n = matrix(batch["x"], dims), batch.num_rows
            at = pa.array(np.repeat(np.arange(n), k))
            away = pa.array([str(d) for d in fitted.deviations(x)])
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"].take(at), pa.array(np.tile(np.arange(1, k + 1), n), pa.int32()),
                pa.array(np.full(n * k, fitted.n)), away.take(at), pa.array(fitted.project(x).ravel()),
                pa.array(np.tile(fitted.explained, n)), pa.array(np.full(n * k, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return (rows.mapInArrow(run, names.replace("decimal(38,0)", "string"))
            .withColumn("deviation", F.col("deviation").cast("decimal(38,0)")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``embeddings`` table on its four leading directions.

    A ``deviation`` beyond the range of a long, which takes some ten million distinct vectors, is null.
    """
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return whiten(vectors).withColumn("deviation", F.expr("try_cast(deviation AS long)"))
