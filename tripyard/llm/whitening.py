"""Whitening: projections on the main axes of all vectors, each with mean 0 and variance 1.

The axes are eigenvectors of the covariance V, found by subspace iteration. A block of directions Q goes through a
Chebyshev polynomial of V, which damps every axis outside the wanted ones; each step of the polynomial is one pass over
the centred vectors X that adds up XᵀXQ task by task. QR makes the block orthogonal again, and the Rayleigh-Ritz step
turns it into estimates of the axes. This is repeated until the estimates are certified: VQ and the scaled Q agree to
within rounding. V itself is never formed, so wide vectors need no more than the block.

Vectors hold whole numbers. Their sums are exact, so a large value common to all vectors costs no precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.tables import stored

_BLOCK = 1 << 20  # numbers that a task works on at a time
_GROWTH = 1e8  # most by which one filter may amplify an axis, so that rounding leaves the others intact
_DEGREE = 12
_CERTIFIED = 1e-13
_ROUNDING = 1e-10  # errors below this that no longer shrink are due to rounding


@dataclass(frozen=True)
class Centre:
    """Number of vectors and the exact sum of each dimension, split into a whole mean and a rest below ``n``."""

    n: int
    mean: np.ndarray
    rest: np.ndarray

    def centred(self, block: np.ndarray) -> np.ndarray:
        return (block - self.mean) - self.rest / self.n

    def deviations(self, block: np.ndarray) -> list[int | None]:
        """Sum over the dimensions of (n x - sum) squared, exact; None where it exceeds a 64-bit integer."""
        near = block - self.mean
        squares, crossed = (near * near).sum(axis=1).astype(object), (near @ self.rest).astype(object)
        constant = sum(int(rest) ** 2 for rest in self.rest)
        exact = self.n * self.n * squares - 2 * self.n * crossed + constant
        return [value if value < 1 << 63 else None for value in exact]


@dataclass(frozen=True)
class Axes:
    """Unit eigenvectors of the covariance as columns, their eigenvalues in falling order, and the sum of all variances."""

    vectors: np.ndarray
    values: np.ndarray
    trace: float


def _blocks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The vectors of a batch as rows of arrays of bounded size."""
    if batch.num_rows:
        rows = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        step = max(1, _BLOCK // max(rows.shape[1], 1))
        for start in range(0, len(rows), step):
            yield rows[start:start + step]


def _summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], size: int, kind: str = "double") -> np.ndarray:
    """The sum over all vectors of what ``measure`` returns for a block of them: ``size`` numbers.

    Every task adds up its own blocks, and Spark adds up the tasks.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in _blocks(batch):
                part = measure(block).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(size)), "value": pa.array(total)})

    cells = vectors.select("vector").mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value"))
    total = np.zeros(size, np.int64 if kind == "long" else float)
    for cell, value in cells.collect():
        total[cell] = value
    return total


def _lowest(times: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int = 8) -> float:
    """A bound near the smallest eigenvalue from a few Lanczos steps."""
    basis, image = [start / np.linalg.norm(start)], []
    for _ in range(min(steps, len(start))):
        image.append(times(basis[-1][:, None])[:, 0])
        rest = image[-1]
        for _ in range(2):
            rest = rest - np.array(basis).T @ (np.array(basis) @ rest)
        left = float(np.linalg.norm(rest))
        if left <= 1e-12 * np.linalg.norm(image[-1]):
            left = 0.0
            break
        basis.append(rest / left)
    small = np.array(basis[:len(image)]) @ np.array(image).T
    values, turn = np.linalg.eigh((small + small.T) / 2)
    return max(0.0, float(values[0] - left * abs(turn[-1, 0])))


def _filtered(times: Callable, axes: np.ndarray, image: np.ndarray, values: np.ndarray, low: float) -> np.ndarray:
    """A Chebyshev polynomial of V times the axes: small between ``low`` and the least value, large above."""
    centre, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, 1e-9 * values[0])
    degree = int(np.clip(np.log(_GROWTH) / np.arccosh(max((values[0] - centre) / half, 1.001)), 2, _DEGREE))
    before, now = axes, (image - centre * axes) / half
    for _ in range(degree - 1):
        before, now = now, 2 * (times(now) - centre * now) / half - before
    return now


def main_axes(times: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvectors of the ``wanted`` largest eigenvalues of V, and these; ``times`` multiplies a block by V.

    The block is half as wide again as is wanted. If an iteration brings little, as with many equal eigenvalues, it is
    widened; a block as wide as the space gives the answer at once.
    """
    random = np.random.default_rng(seed)
    width = min(size, wanted + max(wanted // 2, 8))
    low = _lowest(times, random.normal(size=size)) if width < size else 0.0
    block, before = random.normal(size=(size, width)), np.inf
    while True:
        basis = np.linalg.qr(block)[0]
        image = times(basis)
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        axes, image = basis @ turn, image @ turn
        error = np.linalg.norm(image - axes * values, axis=0)[:wanted].max()
        stalled = error > before / 4
        if len(values) == size or error <= _CERTIFIED * values[0] or (stalled and error <= _ROUNDING * values[0]):
            return axes[:, :wanted], values[:wanted]
        block = _filtered(times, axes, image, values, low)
        if stalled:
            more = min(size, len(values) + max(len(values) // 2, 1)) - len(values)
            block = np.hstack([block / np.linalg.norm(block, axis=0), random.normal(size=(size, more))])
        before = error


def fit(vectors: DataFrame, components: int) -> tuple[Centre, Axes]:
    """Centre and main axes of all rows of ``vectors`` (``vector``, whole numbers, all of one length).

    Axes without variance are left out, so fewer than ``components`` may come back, and none for equal vectors.
    """
    first = vectors.select(F.size("vector")).first()
    size = first[0] if first else 0
    sums = _summed(vectors, lambda block: np.append(block.sum(axis=0), len(block)), size + 1, "long")
    n = max(int(sums[-1]), 1)
    centre = Centre(n, sums[:-1] // n, sums[:-1] % n)
    trace = float(_summed(vectors, lambda block: np.array([np.square(centre.centred(block)).sum()]), 1)[0]) / n
    if not trace:
        return centre, Axes(np.zeros((size, 0)), np.zeros(0), 0.0)

    def times(block: np.ndarray) -> np.ndarray:
        def multiplied(rows: np.ndarray) -> np.ndarray:
            x = centre.centred(rows)
            return x.T @ (x @ block)

        return _summed(vectors, multiplied, block.size).reshape(block.shape) / n

    axes, values = main_axes(times, size, min(components, size))
    real = values > 1e-12 * trace
    return centre, Axes(axes[:, real], values[real], trace)


def whitened(vectors: DataFrame, carry: list[str], vector: str = "vector", components: int = 32) -> DataFrame:
    """Project every vector on the main axes of all of them, scaled to variance 1.

    ``vector`` is an array of whole numbers. Returns one row per vector: ``document`` (a struct of the columns in
    ``carry``), ``n`` (the number of vectors), ``deviation`` (the sum over dimensions of (n x - sum) squared, exact, null
    where it exceeds a 64-bit integer), ``whitened`` and ``explained`` (one entry per axis: the projection, and the
    axis's share of the variance), and ``identity_error``, the largest entry by which the covariance of ``whitened``
    departs from the identity. Repeated rows count as often as they occur. Vectors that are null, hold a null or do not
    have the most common length are left out. There are fewer entries than ``components`` where the vectors do not vary
    in so many directions, and none if all are equal.
    """
    held = F.col(vector)
    whole = stored(
        vectors.where(held.isNotNull() & (F.size(held) > 0) & ~F.exists(held, lambda entry: entry.isNull())).select(
            F.struct(*[F.col(f"`{name}`") for name in carry]).alias("document"), held.cast("array<long>").alias("vector")
        ),
        "vectors",
    )
    lengths = whole.groupBy(F.size("vector").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    rows = whole.where(F.size("vector") == (usual["length"] if usual else 0))
    centre, axes = fit(rows, components)
    scaled = axes.vectors / np.sqrt(axes.values)
    k = len(axes.values)

    def moments(block: np.ndarray) -> np.ndarray:
        z = centre.centred(block) @ scaled
        return np.concatenate([(z.T @ z).ravel(), z.sum(axis=0)])

    total = _summed(rows, moments, k * k + k) / centre.n if k else np.zeros(0)
    covariance = total[:k * k].reshape(k, k) - np.outer(total[k * k:], total[k * k:])
    error = float(np.abs(covariance - np.eye(k)).max(initial=0.0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in _blocks(batch):
                z = centre.centred(block) @ scaled
                starts = pa.array(np.arange(len(block) + 1, dtype=np.int32) * k)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("document").slice(done, len(block)), pa.array(centre.deviations(block), pa.int64()),
                        pa.ListArray.from_arrays(starts, pa.array(z.ravel())),
                    ],
                    ["document", "deviation", "whitened"],
                )
                done += len(block)

    schema = rows.select("document", F.lit(0).cast("long").alias("deviation"), F.array(F.lit(0.0)).alias("whitened")).schema
    explained = F.lit((axes.values / axes.trace).tolist()) if k else F.array().cast("array<double>")
    return rows.mapInArrow(project, schema).select(
        "document", F.lit(centre.n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"),
        F.lit(error).alias("identity_error"),
    )
