"""Whitening of embeddings by spectral divide and conquer.

Vectors are rounded to whole numbers, so that counts and sums are exact, and
every distinct one counts once.  The covariance is summed by the executors and
has as many rows as a vector has entries; the driver takes it apart: the polar
factor of the covariance less a shift tells the directions of more variance
than the shift from the others, and each part is divided in turn, down to
single components.  Polar factors come from dynamically weighted Halley
iterations by QR decompositions (QDWH).  The few components asked for then
travel to all tasks and whiten every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.session import materialize

SCALE = 256              # vector entries are counted in units of 1 / SCALE
COMPONENTS = 4
_EPS = np.finfo(float).eps
_LARGEST = 2**52         # whole numbers beyond it are not exact as doubles
_LONG = 2**63


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvalues replaced by their signs."""
    n = len(a)
    x, low = a / np.linalg.norm(a), _EPS / 2   # all singular values lie between low and 1
    for _ in range(12):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root)) / 2
        q = (p - 1)**2 / 4
        r = p + q - 1
        basis = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))[0]
        x = q / r * x + (p - q / r) / np.sqrt(r) * basis[:n] @ basis[n:].T
        x = (x + x.T) / 2
        if 1 - low < 10 * _EPS:
            break
        low = min(1.0, low * (p + q * low**2) / (1 + r * low**2))
    return x


def leading_components(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    random = np.random.default_rng(7)

    def divide(part: np.ndarray, basis: np.ndarray, wanted: int) -> list[np.ndarray]:
        """Vectors of the part's components, largest first, in the space that ``basis`` spans."""
        n = len(part)
        shift = np.trace(part) / n          # lies between the least and the largest eigenvalue
        rest = part - shift * np.eye(n)
        if n == 1 or np.linalg.norm(rest) <= 4 * _EPS * scale:
            return list(basis.T[:wanted])   # one eigenvalue: any directions do
        for _ in range(20):
            sign = polar_factor(rest)
            above = (np.trace(sign) + n) / 2
            if abs(above - round(above)) < 1e-6 and 0 < round(above) < n:
                break
            # An eigenvalue on the shift itself has no sign.
            rest = rest - np.eye(n) * np.linalg.norm(rest) / n * random.uniform(-0.3, 0.3)
        else:
            values, vectors = np.linalg.eigh(part)
            return list((basis @ vectors[:, np.argsort(-values)]).T[:wanted])
        count = round(above)
        projector = (sign + np.eye(n)) / 2
        spread = np.linalg.qr(projector @ random.normal(size=(n, count)))[0]
        both = np.linalg.qr(projector @ spread, mode="complete")[0]
        upper, lower = both[:, :count], both[:, count:]
        found = divide(upper.T @ part @ upper, basis @ upper, wanted)
        if len(found) < wanted:
            found += divide(lower.T @ part @ lower, basis @ lower, wanted - len(found))
        return found

    scale = np.linalg.norm(a)
    vectors = np.array(divide(a, np.eye(len(a)), min(most, len(a)))).T
    values = np.einsum("ik,ij,jk->k", vectors, a, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def whole_numbers(vector: Column | str) -> Column:
    """A vector in whole units of 1 / SCALE; null if an entry is null, not finite or beyond 2**52 units."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    fits = lambda c: F.coalesce(F.abs(c.cast("double")) * SCALE < _LARGEST, F.lit(False))
    return F.when(F.forall(vector, fits), F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE)))


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(fit: DataFrame) -> list[int]:
    """The exact sum of each entry over all rows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high = low = np.int64(0)            # halves of 32 bits, so that no sum overflows
        for batch in batches:
            if batch.num_rows:
                x = _rows(batch.column(0))
                high, low = high + (x >> 32).sum(axis=0), low + (x & 0xFFFFFFFF).sum(axis=0)
        if np.ndim(high):
            total = [Decimal((int(h) << 32) + int(l)) for h, l in zip(high, low)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), pa.int32()), pa.array(total, pa.decimal128(38, 0))], ["at", "total"])

    found = fit.mapInArrow(add, "at int, total decimal(38,0)").groupBy("at").agg(F.sum("total").alias("total"))
    return [int(r.total) for r in found.orderBy("at").collect()]


def _covariance(fit: DataFrame, n: int, mean: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the rows, or of their products with ``weights``; each row is centred first."""
    size = len(mean) if weights is None else weights.shape[1]
    upper = np.triu_indices(size)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                x = _rows(batch.column(0)) - mean
                x = x if weights is None else x @ weights
                total += x.T @ x
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(upper[0]), dtype=np.int32)), pa.array(total[upper])], ["cell", "total"])

    found = (fit.mapInArrow(multiply, "cell int, total double").groupBy("cell")
             .agg(F.sum("total").alias("total")).toPandas())
    covariance = np.zeros((size, size))
    covariance[upper] = found.set_index("cell")["total"].sort_index().to_numpy() / n
    return covariance + np.triu(covariance, 1).T


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every row's whitened components: one row for each vector and component.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are
    ignored.  Rows whose vector is null or empty, or holds a null, non-finite
    or huge entry, are left out, and so are vectors of another length than
    most distinct ones have.  Null ids and repeated rows are kept, but
    repeated vectors count once for the mean and the covariance.

    Columns: vec_id; component (from 1, by falling variance); n (distinct
    vectors); deviation (sum over the entries of (n * x - sum)^2, exact; null
    beyond the range of a long); whitened; explained (the component's share
    of the variance); identity_error (largest entry of the whitened vectors'
    covariance less the identity).  Where a component has no variance, as
    with a single distinct vector, the last three are null.
    """
    rows = vectors.select("vec_id", whole_numbers("embedding").alias("x")).where("size(x) > 0")
    fit = materialize(rows.select("x").distinct())
    lengths = fit.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    size, n = (lengths["length"], lengths["count"]) if lengths else (0, 0)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    fit = fit.where(F.size("x") == size)
    sums = _sums(fit)
    mean = np.array([s / n for s in sums])
    covariance = _covariance(fit, n, mean)
    values, directions = leading_components(covariance, components)
    real = values > size * _EPS * max(values[0], 0)
    weights = directions[:, real] / np.sqrt(values[real])
    count, whole = len(values), int(real.sum())
    explained = values[real] / np.trace(covariance)
    error = np.abs(_covariance(fit, n, mean, weights) - np.eye(whole)).max() if whole else None

    def deviations(x: np.ndarray) -> pa.Array:
        largest = n * max(abs(int(x.min())), abs(int(x.max()))) + max(map(abs, sums))
        if size * largest**2 < _LONG:
            return pa.array(((n * x - np.array(sums))**2).sum(axis=1))
        exact = ((n * x.astype(object) - np.array(sums, object))**2).sum(axis=1)
        return pa.array([d if d < _LONG else None for d in exact], pa.int64())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            if not rows:
                continue
            x = _rows(batch.column("x"))
            each = np.repeat(np.arange(rows), count)
            known = np.tile(real, rows)

            def spread(found: np.ndarray) -> pa.Array:
                column = np.zeros(rows * count)
                column[known] = found.ravel()
                return pa.array(column, mask=~known)

            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                 pa.array(np.full(rows * count, n)), deviations(x).take(pa.array(each)),
                 spread((x - mean) @ weights), spread(np.tile(explained, rows)),
                 spread(np.full(rows * whole, error if whole else 0.0))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return (rows.where(F.size("x") == size).select(F.col("vec_id").cast("long"), "x").mapInArrow(apply, schema))
