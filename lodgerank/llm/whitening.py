"""Embeddings projected on their leading principal components, each with variance 1.

The covariance is summed in tasks; only its entries, one per pair of
dimensions, reach the driver.  There, spectrum slicing finds the components:
an LDL^T factorisation of the covariance less a shift has as many positive
pivots as there are eigenvalues above the shift.  Bisecting by these counts
isolates an eigenvalue, Rayleigh quotient iteration refines it with cubic
convergence, and two more counts certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgerank.sources.files import new_work_dir

#: 2-by-2 pivots are taken where they keep the factors smallest (Bunch and Parlett).
PIVOT = (1 + 17**0.5) / 8
RESULT = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        i = int(np.argmax(size.diagonal()))
        one = size[i, i]
        np.fill_diagonal(size, 0)
        p, q = np.unravel_index(np.argmax(size), size.shape)
        if one == 0 and size[p, q] == 0:
            break  # what is left has eigenvalues equal to the shift
        if one >= PIVOT * size[p, q]:
            pivot = [i]
            above += int(rest[i, i] > 0)
        else:
            pivot = [p, q]
            above += 1  # such a block has a positive and a negative eigenvalue
        others = np.delete(np.arange(len(rest)), pivot)
        below = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - below @ np.linalg.solve(rest[np.ix_(pivot, pivot)], below.T)
    return above


def _refined(matrix: np.ndarray, shift: float, found: np.ndarray, tiny: float) -> tuple[float, np.ndarray]:
    """The eigenpair near ``shift`` by Rayleigh quotient iteration, orthogonal to
    the rows of ``found``."""
    x, value = np.random.default_rng(len(found)).normal(size=len(matrix)), shift
    for step in range(30):
        x = x - found.T @ (found @ x)
        x /= np.linalg.norm(x)
        if step > 2:  # the first steps keep the shift, so that the iteration starts near it
            value = float(x @ matrix @ x)
            if np.linalg.norm(matrix @ x - value * x) <= tiny:
                break
        try:
            x = np.linalg.solve(matrix - value * np.eye(len(matrix)), x)
        except np.linalg.LinAlgError:
            x = np.linalg.solve(matrix - (value + tiny) * np.eye(len(matrix)), x)
    return value, x


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance, falling, and their unit
    eigenvectors as rows.  Eigenvalues that are zero but for rounding are left
    out; equal ones get any orthogonal vectors of their space."""
    top = float(np.abs(matrix).sum(1).max(initial=0))
    tiny = 4 * len(matrix) * np.finfo(float).eps * top
    values, vectors = [], np.zeros((0, len(matrix)))
    for number in range(1, min(count, eigenvalues_above(matrix, tiny)) + 1):
        low, high = tiny, top + tiny
        above_low, above_high = len(matrix), 0
        while True:
            middle = (low + high) / 2
            if above_low - above_high == 1 or high - low <= tiny:
                value, vector = _refined(matrix, middle, vectors, tiny)
                certain = eigenvalues_above(matrix, value + 2 * tiny) < number <= eigenvalues_above(matrix, value - 2 * tiny)
                if certain or high - low <= tiny:
                    break
            above = eigenvalues_above(matrix, middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(fit: DataFrame, products_of, *columns: str) -> np.ndarray:
    """The sum over all tasks of ``products_of(x)``, a small matrix for a batch of
    rows; its rows are added up in separate tasks."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = products_of(_matrix(batch.column("x")))
                total = part if total is None else total + part
        if total is not None:
            rows = pa.array(total.tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), rows], names=["i", "row"])

    def add(key: tuple, table: pa.Table) -> pa.Table:
        total = _matrix(table.column("row").combine_chunks()).sum(0)
        return pa.table({"i": pa.array([key[0].as_py()], pa.int32()), "row": pa.array([total.tolist()])})

    parts = fit.select("x").mapInArrow(products, "i int, row array<double>")
    rows = parts.groupBy("i").applyInArrow(add, "i int, row array<double>").orderBy("i").collect()
    return np.array([r["row"] for r in rows])


def whiten(vectors: DataFrame, *, components: int = 4, scale: int = 256) -> DataFrame:
    """Whiten ``vectors`` (vec_id, embedding, an array of numbers).

    An entry c counts as the integer floor(scale * c).  The components are those
    of the distinct integer vectors, so copies do not weigh more.  One row per
    vector and component:

    * vec_id, and component from 1 in the order of falling variance;
    * n, the number of distinct vectors; deviation, the sum over the dimensions
      of (n * x - sum of all x)^2, exact, null where it exceeds a bigint;
    * whitened, the vector's place along the component, with variance 1 over the
      distinct vectors; explained, the component's share of the total variance;
    * identity_error, the same in all rows: how far the measured covariance of
      the whitened distinct vectors is from the identity.

    Vectors that are null or empty, have a null or non-finite entry, one of 2**54
    / scale or more, or another length than most vectors are left out.
    Directions without variance have no component, so equal vectors give no
    rows, and neither do no vectors.
    """
    spark, path = vectors.sparkSession, new_work_dir(vectors.sparkSession, "whitening")
    usable = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < 2**54 / scale))
    sizes = vectors.where(usable & (F.size("embedding") > 0)).groupBy(F.size("embedding").alias("size")).count()
    usual = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return spark.createDataFrame([], vectors.select("vec_id").schema).select("vec_id", *_nulls(RESULT))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("bigint")).alias("x")
    rows = vectors.where(usable & (F.size("embedding") == usual["size"])).select("vec_id", x)
    rows.select("x").distinct().write.parquet(f"{path}/distinct")
    fit = spark.read.parquet(f"{path}/distinct")

    n = fit.count()
    entries = fit.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum(F.col("x").cast("decimal(20,0)")).alias("s"))
    sums = [int(r["s"]) for r in entries.orderBy("i").collect()]
    mean = np.array([s / n for s in sums])

    def covariance(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    variance = _summed(fit, covariance) / n
    values, basis = leading_eigenpairs(variance, components)
    if not len(values):
        return rows.limit(0).select("vec_id", *_nulls(RESULT))
    basis = basis / np.sqrt(values)[:, None]

    def whitened_products(x: np.ndarray) -> np.ndarray:
        w = (x - mean) @ basis.T
        return w.T @ w

    error = float(np.abs(_summed(fit, whitened_products) / n - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s, square = np.array(sums, object), sum(v * v for v in sums)
        for batch in batches:
            x = _matrix(batch.column("x"))
            exact = x if np.abs(x).max(initial=0) < 2**20 and max(map(abs, sums)) < 2**36 else x.astype(object)
            norms, along = (exact * exact).sum(1).tolist(), (exact @ s.astype(exact.dtype)).tolist()
            deviation = [n * n * int(a) - 2 * n * int(b) + square for a, b in zip(norms, along)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    pa.array([d if d < 2**63 else None for d in deviation], pa.int64()),
                    pa.array(((x - mean) @ basis.T).tolist(), pa.list_(pa.float64())),
                ],
                names=["vec_id", "deviation", "places"],
            )

    kind = rows.schema["vec_id"].dataType.simpleString()
    places = rows.mapInArrow(project, f"vec_id {kind}, deviation bigint, places array<double>")
    shares = F.array(*[F.lit(float(v / np.trace(variance))) for v in values])
    return places.select("vec_id", "deviation", F.posexplode("places").alias("k", "whitened")).select(
        "vec_id",
        (F.col("k") + 1).alias("component"),
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("k")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def _nulls(schema: str) -> list:
    return [F.lit(None).cast(kind).alias(name) for name, kind in (c.split() for c in schema.split(", "))]
