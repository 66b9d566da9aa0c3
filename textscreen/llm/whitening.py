"""Principal components and whitened coordinates of embeddings, by Golub-Kahan-Lanczos.

Entries become whole numbers first (256ths, rounded down), so counts, sums and deviations are
exact. Components are fitted on the distinct vectors, so that copies don't weigh more.

The centred matrix ``X`` of these vectors is never formed. Each step of the bidiagonalisation
multiplies it with a vector and its transpose with the outcome in one pass over the rows, and
both sides are made orthogonal to all earlier ones. Every left vector is ``X`` times a short
vector, which is all that is kept of it; so the driver holds a few vectors of the embeddings'
length for each step and no row. The singular vectors of the small bidiagonal matrix give the
components; steps go on until these have settled, at the latest after as many as dimensions.

The distinct vectors are written once to the shared checkpoint folder, and each pass is a job
of its own over that table, so a lost executor costs one pass at most.

Rows whose vector is null, empty, or holds null or non-finite entries are left out. All others
must have one length; another one raises an error. Directions without any variance are no
components, so equal vectors alone, or no rows, give no result. With equal variances any
orthogonal choice of components may come out. Repeated rows and ids are rows of their own.
Deviations beyond the range of a long are null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textscreen.session import materialize

SCALE = 256
SETTLED = 1e-13  # largest residual of a component, relative to the greatest singular value


class Whitening(NamedTuple):
    """``n`` distinct vectors with sums ``sums``; ``axes`` are the components in rows, with
    standard deviations ``deviations`` and shares ``explained`` of the whole variance."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_numbers(vector: Column) -> Column:
    """The entries in 256ths, rounded down; null unless all entries are finite numbers."""
    numbers = vector.cast("array<double>")
    finite = F.forall(numbers, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))  # NaN is the greatest
    return F.when(finite & (F.size(numbers) > 0), F.transform(numbers, lambda c: F.floor(c * SCALE)))


def _rows(batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
    return batch[column].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _total(fit: DataFrame, run: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``run(rows)``, an array of fixed length, over all rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(run(_rows(b).astype(float)) for b in batches if b.num_rows)
        if not isinstance(total, int):
            yield pa.RecordBatch.from_pydict({"part": [total]}, pa.schema([("part", pa.list_(pa.float64()))]))

    parts = fit.select("x").mapInArrow(partial, "part array<double>")
    summed = parts.select(F.posexplode("part").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v")).collect()
    return np.array([r["v"] for r in sorted(summed)])


def _orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):  # once leaves rounding errors behind
        vector = vector - basis.T @ (basis @ vector)
    return vector


def _new_direction(basis: np.ndarray, d: int) -> np.ndarray:
    """A unit vector orthogonal to ``basis``, the same in every run."""
    start = _orthogonal(np.random.default_rng(len(basis)).normal(size=d), basis)
    return start / np.linalg.norm(start)


def bidiagonalise(fit: DataFrame, mean: np.ndarray, scale: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest ``k`` singular values of the centred rows, and their right vectors in rows.

    ``scale`` is the norm of the centred matrix. One step finds ``u = X w`` and ``X'u`` together.
    """
    d = len(mean)
    right, short, image = np.empty((0, d)), np.empty((0, d)), np.empty((0, d))  # v, w and X'u of each step
    diagonal, above = [], []
    v, w_next = _new_direction(right, d), None
    while True:
        w = v if w_next is None else w_next
        for _ in range(2):
            def products(x: np.ndarray, w=w, short=short) -> np.ndarray:
                centred = x - mean
                u = centred @ w
                return np.concatenate([[u @ u], centred.T @ u, (centred @ short.T).T @ u])

            sums = _total(fit, products)
            square, back, overlap = sums[0], sums[1:d + 1], sums[d + 1:]
            w = w - short.T @ overlap
            if np.linalg.norm(overlap) <= 1e-8 * np.sqrt(square):
                break  # so little that the products can be set right without another pass
        alpha = np.sqrt(max(square - overlap @ overlap, 0.0))
        back = back - image.T @ overlap
        if alpha <= 1e-14 * scale:  # no variance is left in this direction
            alpha, w, back = 0.0, np.zeros(d), np.zeros(d)
        else:
            w, back = w / alpha, back / alpha
        right, short, image = np.vstack([right, v]), np.vstack([short, w]), np.vstack([image, back])
        diagonal.append(alpha)
        bidiagonal = np.diag(diagonal) + np.diag(above, 1)
        left, values, rows = np.linalg.svd(bidiagonal)
        if len(right) == d:
            break
        rest = _orthogonal(back - alpha * v, right)
        beta = np.linalg.norm(rest)
        if beta <= 1e-14 * scale:  # the directions so far are closed under X'X: go on outside them
            beta, v, w_next = 0.0, _new_direction(right, d), None
        else:
            if len(right) >= k and np.all(beta * np.abs(left[-1, :k]) <= SETTLED * values[0]):
                break
            v = rest / beta
            w_next = v - beta * w
        above.append(beta)
    return values[:k], rows[:k] @ right


def fit_whitening(vectors: DataFrame, k: int = 4) -> Whitening | None:
    """The first ``k`` components of the distinct rows of ``x array<bigint>``; None without any."""
    fit = materialize(vectors.select("x").distinct(), "distinct-vectors")
    shape = fit.agg(F.count(F.lit(1)), F.min(F.size("x")), F.max(F.size("x"))).first()
    n, d = shape[0], shape[1]
    if n == 0:
        return None
    if shape[1] != shape[2]:
        raise ValueError(f"vectors of different lengths: {shape[1]} to {shape[2]}")
    entries = fit.select(F.posexplode("x").alias("i", "c")).withColumn("c", F.col("c").cast("decimal(19,0)"))
    exact = sorted(entries.groupBy("i").agg(F.sum("c"), F.sum(F.col("c") * F.col("c"))).collect())
    sums = np.array([int(r[1]) for r in exact], dtype=object)
    mean = np.array([int(s) / n for s in sums])
    variance = float(sum(n * int(r[2]) - int(r[1]) ** 2 for r in exact)) / n ** 2  # the whole of it, all dimensions
    if variance == 0:
        return None
    values, axes = bidiagonalise(fit, mean, np.sqrt(n * variance), min(k, d))
    real = values > 1e-10 * np.sqrt(n * variance)
    deviations, axes = values[real] / np.sqrt(n), axes[real]
    whiten = (axes / deviations[:, None]).T
    centre = _total(fit, lambda x: ((x - mean) @ whiten).sum(0)) / n

    def moments(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ whiten - centre
        return (y.T @ y).ravel()

    covariance = _total(fit, moments).reshape(len(axes), -1) / n
    return Whitening(n, sums, axes, deviations, deviations ** 2 / variance, float(np.abs(covariance - np.eye(len(axes))).max()))


def _exact_deviation(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """The sum of ``(n x - sums)^2`` over the dimensions of each row."""
    most = n * int(np.abs(x).max()) + max(abs(int(s)) for s in sums)
    if len(sums) * most ** 2 < 2 ** 63:
        return ((x * n - sums.astype(np.int64)) ** 2).sum(1).tolist()
    exact = ((x.astype(object) * n - sums) ** 2).sum(1)
    return [v if v < 2 ** 63 else None for v in exact]


def whiten(vectors: DataFrame, key: str, vector: str, k: int = 4) -> DataFrame:
    """``key, deviation, whitened`` of every usable row, with the fit's ``n``, ``explained`` and
    ``identity_error``; arrays hold one entry for each component, most variance first."""
    usable = vectors.select(F.col(key).alias("key"), whole_numbers(F.col(vector)).alias("x")).filter("x IS NOT NULL")
    model = fit_whitening(usable, k)
    key_type = usable.schema["key"].dataType.simpleString()
    if model is None:
        rows = usable.limit(0).withColumns({"deviation": F.lit(0).cast("long"), "whitened": F.array(F.lit(0.0))}).drop("x")
        constants = (0, [], 0.0)
    else:
        project = (model.axes / model.deviations[:, None]).T
        mean = np.array([int(s) / model.n for s in model.sums])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x = _rows(batch)
                    yield pa.RecordBatch.from_arrays(
                        [batch["key"], pa.array(_exact_deviation(x, model.n, model.sums), pa.int64()),
                         pa.array(((x - mean) @ project).tolist(), pa.list_(pa.float64()))],
                        names=["key", "deviation", "whitened"])

        rows = usable.mapInArrow(run, f"key {key_type}, deviation bigint, whitened array<double>")
        constants = (model.n, model.explained.tolist(), model.identity_error)
    n, explained, error = constants
    return rows.select(F.col("key").alias(key), "deviation", "whitened", F.lit(n).cast("long").alias("n"),
                       F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
