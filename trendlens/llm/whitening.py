"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors are factored as an orthonormal table times a small
triangular matrix. Each pass over the vectors sums the products of their
columns (the Gram matrix), whose Cholesky factor makes the columns more nearly
orthonormal in the next pass; the first one is shifted, so that it exists for
nearly dependent columns as well. The product of all factors has the singular
values and directions of the whole table. Only sums and square matrices of the
vectors' length reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.session import materialize

#: Vectors are rounded down to multiples of 1 / STEPS, which makes sums exact.
STEPS = 256
PASSES = 3
BATCH_ROWS = 4096


def steps_of(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vectors`` with the whole steps of each entry as ``steps``.

    Rows whose vector is null or empty or holds a null or non-finite entry are left out.
    """
    finite = lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False))
    steps = F.transform(F.col(vector), lambda c: F.floor(c.cast("double") * STEPS).cast("long"))
    return vectors.where(F.forall(vector, finite) & (F.size(vector) > 0)).withColumn("steps", steps)


def _matrix(column: pa.ListArray, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield _matrix(batch.slice(start, BATCH_ROWS).column("steps"), length)


def _sums(vectors: DataFrame, length: int) -> list[int]:
    """The exact sum of each entry of ``steps``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [0] * length
        for steps in _pieces(batches, length):
            high, low = (steps >> 32).sum(axis=0).tolist(), (steps & 0xFFFFFFFF).sum(axis=0).tolist()
            total = [t + (h << 32) + w for t, h, w in zip(total, high, low, strict=True)]
        yield pa.RecordBatch.from_pydict({"i": np.arange(length), "total": pa.array(map(Decimal, total), pa.decimal128(38, 0))})

    rows = vectors.select("steps").mapInArrow(add, "i long, total decimal(38, 0)").groupBy("i").agg(F.sum("total").alias("total"))
    return [int(r.total) for r in rows.orderBy("i").collect()]


def _gram(vectors: DataFrame, mean: np.ndarray, width: int, project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Products of the ``width`` columns that ``project`` makes of the centred vectors, summed over all rows."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for steps in _pieces(batches, len(mean)):
            rows = project(steps - mean)
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"at": np.arange(width * width), "total": total.ravel()})

    rows = vectors.select("steps").mapInArrow(multiply, "at long, total double").groupBy("at").agg(F.sum("total").alias("total"))
    return np.array([r.total for r in rows.orderBy("at").collect()]).reshape(width, width)


def _factor(gram: np.ndarray, rows: int, shifted: bool) -> np.ndarray:
    """An upper triangular factor of ``gram``, shifted by just more than its rounding errors where it must be."""
    width = len(gram)
    size = np.trace(gram)
    shift = 11 * (rows * width + width * (width + 1)) * np.finfo(float).eps * size if shifted else 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(width)).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, width * np.finfo(float).eps * size)


@dataclass(frozen=True)
class Whitening:
    """Centre and leading principal components of a table of distinct vectors, in whole steps."""

    rows: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Learn the whitening of ``vectors`` (steps), in which each distinct vector counts once.

    Vectors of another length than the most frequent one have no part in it.
    There are fewer components if the vectors span fewer directions, and no
    whitening (None) without two different vectors.
    """
    distinct = materialize(vectors.select("steps").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("steps").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None or lengths["count"] < 2:
        return None
    length, rows = lengths["length"], lengths["count"]
    distinct = distinct.where(F.size("steps") == length)
    sums = _sums(distinct, length)
    mean = np.array([total / rows for total in sums])
    triangle = np.eye(length)
    for step in range(PASSES):
        solve = lambda rows, lower=triangle.T: np.linalg.solve(lower, rows.T).T
        gram = _gram(distinct, mean, length, solve)
        triangle = _factor(gram, rows, shifted=step == 0) @ triangle
    _, scale, directions = np.linalg.svd(triangle)
    variances = scale**2 / rows
    kept = min(components, int((scale > scale[0] * length * 1e-13).sum()))
    turn = directions[:kept].T / np.sqrt(variances[:kept])
    error = np.abs(_gram(distinct, mean, kept, lambda rows: rows @ turn) / rows - np.eye(kept)).max()
    return Whitening(rows, tuple(sums), directions[:kept], variances[:kept], variances[:kept] / variances.sum(), float(error))


def _deviations(steps: np.ndarray, rows: int, sums: tuple[int, ...]) -> list[int | None]:
    """Squared distance of ``rows`` times each vector from the sums; None if it needs more than 64 bits."""
    largest = rows * float(np.abs(steps).max(initial=0)) + max(map(abs, sums))
    if len(sums) * largest**2 < 2.0**62:
        return ((rows * steps - np.array(sums)) ** 2).sum(axis=1).tolist()
    exact = (sum((rows * x - s) ** 2 for x, s in zip(row, sums, strict=True)) for row in steps.tolist())
    return [value if value < 1 << 63 else None for value in exact]


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id") -> DataFrame:
    """Each row of ``vectors`` (``key``, steps) projected on the components, with variance 1 in each.

    Returns ``key``, deviation (the squared distance from the centre in units of
    a step over the number of fitted vectors, exact; null beyond 64 bits) and
    whitened, one number for each component. Vectors of another length than the
    model's are left out.
    """
    length = len(model.sums)
    mean = np.array([total / model.rows for total in model.sums])
    turn = model.components.T / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                piece = batch.slice(start, BATCH_ROWS)
                steps = _matrix(piece.column("steps"), length)
                places = pa.array(np.arange(piece.num_rows + 1) * turn.shape[1], pa.int32())
                whitened = pa.ListArray.from_arrays(places, pa.array(((steps - mean) @ turn).ravel()))
                deviations = pa.array(_deviations(steps, model.rows, model.sums), pa.int64())
                yield pa.RecordBatch.from_arrays([piece.column(key), deviations, whitened], [key, "deviation", "whitened"])

    fitting = vectors.where(F.size("steps") == length).select(key, "steps")
    return fitting.mapInArrow(project, f"{key} {dict(fitting.dtypes)[key]}, deviation long, whitened array<double>")
