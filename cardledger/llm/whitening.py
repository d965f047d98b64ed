"""Whiten embeddings: uncorrelated components of unit variance, fitted on all vectors.

Every task keeps the spectrum (eigenvalues and eigenvectors) of the scatter
matrix of its own vectors and brings it up to date with each vector by a
centred rank-one update.  Spectra of tasks are combined by successive rank-one
updates, some at a time.  The result is a basis close to the principal axes; a
last pass over all vectors projects them on it and solves the small projected
problem (Rayleigh-Ritz), which removes the rounding of the many updates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.common import read_table, share_package, store

COMPONENTS = 32
#: Components are counted in steps of 1/64 from a base, so sums over them are exact in any order.
STEPS, BASE = 64, 1_000_000
#: Spectra that one task combines.
FAN_IN = 16
#: Share of the greatest value below which a weight or a difference of eigenvalues counts as none.
NEGLIGIBLE = 1e-14


@dataclass
class Spectrum:
    """Number, mean and scatter of some vectors; the scatter is ``axes @ diag(values) @ axes.T``, values ascending."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray) -> None:
        off = vector - self.mean
        if self.n:
            self.raise_by(off, self.n / (self.n + 1))
        self.n += 1
        self.mean = self.mean + off / self.n

    def combine(self, other: Spectrum) -> None:
        off, n = other.mean - self.mean, self.n + other.n
        for value, axis in zip(other.values, other.axes.T, strict=True):
            if value > 0:
                self.raise_by(axis, value)
        self.raise_by(off, self.n * other.n / n)
        self.mean, self.n = self.mean + off * (other.n / n), n

    def raise_by(self, direction: np.ndarray, weight: float) -> None:
        """Add ``weight * direction direction'`` to the scatter."""
        z = (self.axes.T @ direction) * np.sqrt(weight)
        scale = max(self.values[-1], z @ z)
        if not scale:
            return
        # Deflation: of axes with equal values, one is turned towards the direction and the others stay.
        axes, values = self.axes.copy(), self.values
        for i in np.flatnonzero(np.diff(values) <= NEGLIGIBLE * scale):
            length = np.hypot(z[i], z[i + 1])
            if length:
                c, s = z[i + 1] / length, z[i] / length
                axes[:, i], axes[:, i + 1] = c * axes[:, i] - s * axes[:, i + 1], s * axes[:, i] + c * axes[:, i + 1]
                z[i], z[i + 1] = 0, length
        moved = np.abs(z) * np.sqrt(z @ z) > NEGLIGIBLE * scale
        if moved.any():
            new, turn = secular(values[moved], z[moved])
            values = values.copy()
            values[moved], axes[:, moved] = new, axes[:, moved] @ turn
        order = np.argsort(values, kind="stable")
        self.values, self.axes = values[order], axes[:, order]


def secular(poles: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of ``diag(poles) + z z'`` for ascending, distinct poles and no zero in ``z``.

    The eigenvalues are the roots of ``1 + sum(z**2 / (poles - x))``, one
    above each pole.  Each is found as a distance from the pole that is
    nearer, so differences to the poles keep their digits.  A step replaces
    the poles below and above a root by one each, with the same value and
    slope, and solves that exactly; a step that leaves the root's bracket is
    replaced by halving it.
    """
    weights, k = z * z, len(poles)
    last, own = np.arange(k) == k - 1, np.arange(k)
    room = np.append(np.diff(poles), weights.sum())
    middle = 1 + weights @ (1 / (poles[:, None] - (poles + room / 2)))
    above = (middle < 0) & ~last  # the root is nearer to the next pole
    origin = np.where(above, np.append(poles[1:], 0), poles)
    low = np.where(above, -room / 2, np.where(middle < 0, room / 2, 0))
    high = np.where(above, 0, np.where(middle < 0, room, room / 2))
    gaps = poles[:, None] - origin
    below = np.triu(np.broadcast_to(weights[:, None], (k, k)))
    at = (low + high) / 2
    for _ in range(60):
        near = 1 / (gaps - at)
        f, slopes = 1 + weights @ near, near * near
        low, high = np.where(f < 0, at, low), np.where(f < 0, high, at)
        slope_below = np.einsum("ij,ij->j", below, slopes)
        d1, d2 = 1 / near[own, own], 1 / near[np.minimum(own + 1, k - 1), own]
        a, b = slope_below * d1 * d1, np.maximum(weights @ slopes - slope_below, 0) * d2 * d2
        c = f - a / d1 - np.where(last, 0, b / d2)
        half = c * (d1 + d2) + a + b
        root = np.sqrt(np.maximum(half * half - 4 * c * d1 * d2 * f, 0))
        with np.errstate(all="ignore"):
            step = np.where(last, d1 + a / c, np.where(half <= 0, (half - root) / (2 * c), 2 * d1 * d2 * f / (half + root)))
        done = np.abs(step) <= 1e-7 * np.abs(at)  # as digits double with each step, this one is the last
        at = np.where(done | (at + step > low) & (at + step < high), at + step, (low + high) / 2)
        if done.all():
            break
    gaps = gaps - at
    # Weights for which the roots found are exact; they make the eigenvectors orthogonal.
    apart = poles - poles[:, None]
    np.fill_diagonal(apart, 1)
    ratios = -gaps / np.where(np.eye(k, dtype=bool), 1, apart)
    exact = np.sign(z) * np.sqrt(np.abs(np.prod(ratios, axis=1)))
    vectors = exact[:, None] / gaps
    return origin + at, vectors / np.sqrt((vectors ** 2).sum(0))


def on_grid(vector: Column) -> Column:
    """A vector's components in whole steps; null if the vector or any component is null or not finite."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    steps = F.transform(vector, lambda c: (F.floor(STEPS * c.cast("double")) + BASE).cast("long"))
    return F.when(finite & (F.size(vector) > 0), steps)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield batch, batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _summed(vectors: DataFrame, product: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum over all vectors of a square matrix that ``product`` gives for some of them."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(product(x) for _, x in _matrices(batches))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    cells = vectors.select("x").mapInArrow(partial, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(size * size)
    total[cells.cell] = cells.value
    return total.reshape(size, size)


SPECTRUM = "part long, n long, mean array<double>, eigenvalues array<double>, axes array<double>"


def _row(part: int, s: Spectrum) -> pa.RecordBatch:
    columns = [[part], [s.n], [s.mean], [s.values], [s.axes.ravel()]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "n", "mean", "eigenvalues", "axes"])


def _spectrum(row: dict) -> Spectrum:
    mean = np.array(row["mean"])
    return Spectrum(row["n"], mean, np.array(row["eigenvalues"]), np.array(row["axes"]).reshape(len(mean), -1))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spectrum = None
    for _, x in _matrices(batches):
        spectrum = spectrum or Spectrum.empty(x.shape[1])
        for vector in x.astype(float):
            spectrum.add(vector)
    if spectrum:
        yield _row(TaskContext.get().partitionId(), spectrum)


def _combine(table: pa.Table) -> pa.Table:
    first, *others = table.sort_by("part").to_pylist()
    total = _spectrum(first)
    for other in others:
        total.combine(_spectrum(other))
    return pa.Table.from_batches([_row(first["part"], total)])


def spectrum_of(vectors: DataFrame) -> Spectrum:
    """The spectrum of all vectors ``x``, of which there is at least one."""
    spectra = store(vectors.select("x").mapInArrow(_fit, SPECTRUM), "spectra")
    while (left := spectra.count()) > 1:
        turn = F.pmod(F.xxhash64("part"), F.lit(-(-left // FAN_IN)))
        spectra = store(spectra.groupBy(turn).applyInArrow(_combine, SPECTRUM), "spectra")
    return _spectrum(spectra.first().asDict())


WHITENED = "n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of each vector (``vec_id, embedding``), by falling variance.

    Returns one row per usable vector: ``vec_id``; ``n``, the number of such
    vectors; ``deviation``, the exact sum over components of
    ``(n * x - sum of x)**2`` for the components ``x`` on the grid;
    ``whitened``; ``explained``, each component's share of all variance; and
    ``identity_error``, by how much the covariance of ``whitened`` differs
    from the identity at most.

    Vectors that are null or empty, or hold null or non-finite components, are
    left out, and so are those of another length than most.  Repeated rows
    count each time.  Components without variance cannot be scaled and are
    left out, so equal vectors have none.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    share_package(spark)
    ready = store(vectors.select("vec_id", on_grid(F.col("embedding")).alias("x")).filter("x is not null"), "grid-vectors")
    row_type = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, {WHITENED}"
    sizes = ready.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if not sizes:
        return spark.createDataFrame([], row_type)
    size, n = sizes
    ready = ready.filter(F.size("x") == size)
    sums = np.zeros(size, np.int64)
    for r in ready.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum")).collect():
        sums[r.at] = r.sum
    mean = sums / n

    basis = np.linalg.qr(spectrum_of(ready).axes)[0]

    def projected(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ basis
        return y.T @ y

    variances, turn = np.linalg.eigh(_summed(ready, projected, size) / n)
    share = variances[::-1] / max(variances.sum(), np.finfo(float).tiny)
    share = share[:components][share[:components] > NEGLIGIBLE * size]
    scaled = (basis @ turn)[:, ::-1][:, :len(share)] / np.sqrt(variances[::-1][:len(share)])

    def squared(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return white.T @ white

    error = float(np.abs(_summed(ready, squared, len(share)) / n - np.eye(len(share))).max()) if len(share) else 0.0

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _matrices(batches):
            rows = batch.num_rows
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * len(share)), pa.array(v.ravel()))
                     for v in ((x - mean) @ scaled, np.tile(share, (rows, 1)))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(np.full(rows, n)), squared_deviation(n * x - sums), *lists, pa.array(np.full(rows, error))],
                names=["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    return ready.mapInArrow(transform, row_type)


def squared_deviation(off: np.ndarray) -> pa.Array:
    """The exact sum of squares of each row of whole numbers."""
    if float(np.abs(off).max()) ** 2 * off.shape[1] < 2.0 ** 62:
        return pa.array((off * off).sum(1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(v) for v in (off.astype(object) ** 2).sum(1)], pa.decimal128(38, 0))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first components of every usable embedding, one row each; a deviation beyond 64 bits is null."""
    found = whiten(read_table(spark, folder, "embeddings"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    return found.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error", parts).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")
