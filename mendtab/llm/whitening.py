"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors are a tall matrix X. One pass over them sums the Gram matrix of X; the Cholesky
factor R of it, plus a small multiple of the identity, makes the rows of X / R nearly orthogonal, by
triangular solves inside each task. Two more passes do the same with what is left. The product of
the factors has the singular values and right singular vectors of X, to full precision, where the
eigenvalues of a single Gram matrix would lose half of the digits.

Entries are turned into integers first, so that sums, means and deviations are exact and the same
whatever the order of rows. Only matrices of the vectors' length reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendtab.llm.columns import let_workers_import, map_batches

#: An entry c counts as the integer floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 1024, 100_000
#: Larger entries would overflow exact sums; their vectors are left out like those with infinite ones.
LARGEST = 2.0 ** 40
#: Passes that make the rows orthogonal: the first with a larger shift.
PASSES = 3
_ROUNDING = 2.0 ** -53


def integers(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and integer entries of the usable vectors: of that length, without NULL or non-finite entries."""
    at = np.flatnonzero(np.asarray(pc.fill_null(pc.equal(pc.list_value_length(column), length), False)))
    rows = column.take(pa.array(at)).flatten().cast(pa.float64()).fill_null(math.nan).to_numpy(zero_copy_only=False)
    rows = rows.reshape(len(at), length)
    usable = (np.abs(rows) <= LARGEST).all(axis=1)
    return at[usable], np.floor(SCALE * rows[usable]).astype(np.int64) + OFFSET


def _total(vectors: DataFrame, length: int, measure: Callable[[np.ndarray], np.ndarray], like: np.ndarray) -> np.ndarray:
    """The sum of ``measure`` over all vectors: within tasks, then over groups of tasks, then here."""
    let_workers_import(vectors.sparkSession)
    dtype, shape = like.dtype, like.shape

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            total += measure(integers(batch.column(0), length)[1])
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            for part in batch.column(0):
                total += np.frombuffer(part.as_py(), dtype).reshape(shape)
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    parts = vectors.mapInArrow(within, "total binary")
    groups = max(1, math.isqrt(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    rows = parts.repartition(groups).mapInArrow(over, "total binary").collect()
    return sum((np.frombuffer(r.total, dtype).reshape(shape) for r in rows), np.zeros(shape, dtype))


def _upper_factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The Cholesky factor of a Gram matrix; the shift keeps directions without variance apart from zero."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift *= 8


@dataclass
class Whitening:
    """What a table's vectors have in common, and their components by falling variance.

    ``axes`` holds a unit vector in each column. ``identity_error`` is the largest entry of the measured
    covariance of all whitened vectors, minus the identity. Components without variance are left out.
    """

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float | None = None

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Integer vectors less their mean; the difference is taken before anything is rounded."""
        return (self.n * x - self.sums) / self.n

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.axes / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int]:
        """The sum of (n * x - sums) ** 2 over the entries of each vector, exactly."""
        away = self.n * x - self.sums
        if away.size and int(np.abs(away).max()) ** 2 * away.shape[1] >= 1 << 63:
            away = away.astype(object)
        return (away * away).sum(axis=1).tolist() if away.size else [0] * len(away)


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitening | None:
    """Find the components of all usable vectors in ``column``; None if there are none.

    The commonest length counts (the larger one in a tie); vectors of other lengths are left out, as are NULL
    vectors and those with NULL, non-finite or huge entries.
    """
    vectors = vectors.select(F.col(f"`{column}`"))
    lengths = vectors.where(F.col(f"`{column}`").isNotNull()).groupBy(F.size(f"`{column}`").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if not common or not common.length:
        return None
    d = common.length
    sums = _total(vectors, d, lambda x: np.append(x.sum(axis=0), len(x)), np.zeros(d + 1, np.int64))
    n = int(sums[-1])
    if not n:
        return None
    found = Whitening(n, sums[:-1], np.zeros((d, 0)), np.zeros(0), 0.0)
    factor = np.eye(d)
    for turn in range(PASSES):
        def gram(x: np.ndarray, so_far: np.ndarray = factor) -> np.ndarray:
            rows = np.linalg.solve(so_far.T, found.centred(x).T)
            return rows @ rows.T

        product = _total(vectors, d, gram, np.zeros((d, d)))
        size = float(np.linalg.norm(product, 2))
        if not turn:
            found.total_variance = float(np.trace(product)) / n
            if not size:  # all vectors are equal
                return found
        shift = min(11 * d * (n + d + 1) * _ROUNDING, 1) if not turn else d * _ROUNDING
        factor = _upper_factor(product, shift * size) @ factor
    _, singular, axes = np.linalg.svd(factor)
    held = min(components, int((singular > singular[0] * 10 * d * _ROUNDING).sum()), d)
    axes = axes[:held].T
    found.axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(held)])
    found.variances = singular[:held] ** 2 / n

    def whitened(x: np.ndarray) -> np.ndarray:
        rows = found.whiten(x)
        return np.vstack([rows.T @ rows, rows.sum(axis=0)])

    measured = _total(vectors, d, whitened, np.zeros((held + 1, held)))
    mean = measured[-1] / n
    found.identity_error = float(np.abs(measured[:-1] / n - np.outer(mean, mean) - np.eye(held)).max())
    return found


def whiten_vectors(vectors: DataFrame, model: Whitening, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``(id, deviation, whitened)`` for each usable vector: its exact squared distance from the mean, in
    units of 1 / n, and its entries along the components, each of variance 1."""
    def run(columns: dict[str, pa.Array]) -> dict:
        at, x = integers(columns["vector"], len(model.sums))
        return {"id": columns["id"].take(pa.array(at)), "deviation": [Decimal(v) for v in model.deviations(x)],
                "whitened": list(model.whiten(x))}

    rows = vectors.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{column}`").alias("vector"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, run, f"id {kind}, deviation decimal(38,0), whitened array<double>")
