"""Whitening of embeddings: projections on their principal components, each scaled to unit variance.

Entries are rounded to integers, whose covariance is then exact whatever the order or number of tasks.
Every task packs the bits of its entries, plane by plane, into words across rows; the number of common
bits of two planes, weighted by their places, adds up to the cross-products of two dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.vectors import comparable_vectors, matrix

# An entry's integer is floor(SCALE * entry) + SHIFT. Greater entries than LARGEST are refused.
SCALE, SHIFT = 1024, 100_000
LARGEST = 1 << 20

# Rows whose bits are packed together; a multiple of the 64 bits of a word.
PACKED_ROWS = 4096

# Components with a smaller part of the variance than this are rounding errors of constant directions.
LEAST_VARIANCE = 1e-12


def integers(vectors: np.ndarray) -> np.ndarray:
    """The integers that stand for the entries."""
    if len(vectors) and np.abs(vectors).max() > LARGEST:
        raise ValueError(f"whitening takes entries up to {LARGEST} in size")
    return np.floor(vectors * SCALE).astype(np.int64) + SHIFT


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact sums, over the rows of an integer matrix, of the products of each two columns."""
    low = x.min(axis=0)
    y = (x - low).astype(np.uint64)
    rows, dimensions = y.shape
    padded = np.zeros((-(-rows // 64) * 64, dimensions), dtype=np.uint64)
    padded[:rows] = y
    planes = [
        np.packbits(np.ascontiguousarray((padded >> np.uint64(bit) & np.uint64(1)).T, bool), axis=1).view(np.uint64)
        for bit in range(int(y.max()).bit_length())
    ]
    products = np.zeros((dimensions, dimensions), dtype=np.int64)
    for i, one in enumerate(planes):
        for j, other in enumerate(planes[: i + 1]):
            common = np.bitwise_count(one[:, None] & other[None]).sum(axis=2, dtype=np.int64) << (i + j)
            products += common if i == j else common + common.T
    sums = y.sum(axis=0).astype(np.int64)
    return products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, sums and cross-products of a task's vectors, in few rows that each fit 64-bit integers."""
    rows, total = 0, np.zeros(0, np.int64)
    for batch in batches:
        x = integers(matrix(batch.column("vector"))) if batch.num_rows else np.zeros((0, 0), np.int64)
        for first in range(0, len(x), PACKED_ROWS):
            part = x[first : first + PACKED_ROWS]
            upper = cross_products(part)[np.triu_indices(part.shape[1])]
            found = np.concatenate([part.sum(axis=0), upper])
            if rows and max(abs(found).max(), abs(total).max()) > 1 << 61:
                yield _scatter_row(rows, total)
                rows, total = 0, np.zeros(0, np.int64)
            total = total + found if rows else found
            rows += len(part)
    if rows:
        yield _scatter_row(rows, total)


def _scatter_row(rows: int, total: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([rows]), pa.array([total], pa.list_(pa.int64()))], ["rows", "total"])


class Whitening:
    """The whitening that fits some vectors: their number, integer sums, components and variances."""

    def __init__(self, rows: int, sums: list[int], products: list[int], components: int):
        dimensions = len(sums)
        self.rows, self.sums = rows, np.array(sums, dtype=np.int64)
        covariance = np.zeros((dimensions, dimensions))
        for i, j, product in zip(*np.triu_indices(dimensions), products):
            # Centred as whole numbers; only the quotient is rounded.
            covariance[i, j] = covariance[j, i] = (rows * product - sums[i] * sums[j]) / (rows * rows)
        values, vectors = np.linalg.eigh(covariance)
        total = covariance.trace()
        order = [i for i in np.argsort(-values, kind="stable") if values[i] > LEAST_VARIANCE * total][:components]
        axes = vectors[:, order]
        axes = axes * np.where(axes[np.abs(axes).argmax(axis=0), np.arange(len(order))] < 0, -1, 1)
        self.projection = axes / np.sqrt(values[order])
        self.explained = (values[order] / total).tolist()
        whitened = self.projection.T @ covariance @ self.projection
        self.identity_error = float(np.abs(whitened - np.eye(len(order))).max(initial=0))

    def apply(self, x: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Whitened components, and the exact squared distances of ``rows * x`` from the sums."""
        centred = self.rows * x - self.sums
        if len(x) and np.abs(centred).max() >= 1 << 51:
            raise OverflowError("the deviations from the mean are too large to be exact")
        high, low = centred >> 24, centred & 0xFFFFFF
        parts = ((high * high).sum(axis=1), (2 * high * low).sum(axis=1), (low * low).sum(axis=1))
        squares = [(a << 48) + (b << 24) + c for a, b, c in zip(*(p.tolist() for p in parts))]
        return centred / self.rows @ self.projection, squares


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Fits all rows of ``vectors``; None without any. Only one number per two dimensions reaches the driver."""
    partial = vectors.select("vector").mapInArrow(_scatter, "rows long, total array<long>")
    entries = partial.select(F.posexplode(F.array_prepend("total", F.col("rows"))).alias("place", "value"))
    found = entries.groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).toArrow()
    if not found.num_rows:
        return None
    found = found.sort_by("place").column("value").to_pylist()
    numbers = [int(v) for v in found]
    dimensions = int((2 * len(numbers)) ** 0.5) - 1  # rows, sums, and the products of each two dimensions
    return Whitening(numbers[0], numbers[1 : dimensions + 1], numbers[dimensions + 1 :], components)


def whiten(embeddings: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component: its id, ``component`` (from 1), ``whitened`` and facts of the fit.

    ``n`` is the number of vectors, ``deviation`` the exact sum over dimensions of the squared difference
    between ``n`` times the entry's integer and the sum of these, ``explained`` the component's part of the
    variance, and ``identity_error`` how far the covariance of the whitened components is from the identity.
    Null, empty and non-finite vectors and those of an unusual length are left out. Directions in which all
    vectors agree have no component, so equal vectors give no rows. Repeated rows stay and count each.
    """
    vectors = comparable_vectors(embeddings, id_col, vector_col)
    kind = vectors.schema["id"].dataType.simpleString()
    fit = fit_whitening(vectors, components)
    explained = fit.explained if fit else []

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and fit:
                whitened, squares = fit.apply(integers(matrix(batch.column("vector"))))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id"),
                        pa.array([Decimal(s) for s in squares], pa.decimal128(38, 0)),
                        pa.array(list(whitened), pa.list_(pa.float64())),
                    ],
                    ["id", "deviation", "whitened"],
                )

    rows = vectors.mapInArrow(apply, f"id {kind}, deviation decimal(38,0), whitened array<double>")
    return rows.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("id").alias(id_col),
        (F.col("place") + 1).alias("component"),
        F.lit(fit.rows if fit else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(explained).cast("array<double>"), "place").alias("explained"),
        F.lit(fit.identity_error if fit else 0.0).alias("identity_error"),
    )
