"""Whitening of embeddings from an incrementally kept eigendecomposition.

Every task follows the spectrum of the vectors it sees: a new vector, centred on
the running mean, is a rank-one update of the covariance, whose eigenvalues are
the roots of a secular equation.  Spectra of tasks are combined a few at a time,
again by rank-one updates, one for each eigenvector and one for the distance
between the means.  A last pass over all vectors refines the result: the exact
covariance inside the basis found (Rayleigh-Ritz) gives eigenpairs to double
precision.  What a task holds or sends depends on the number of dimensions only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .exchange import bound_batches, stored

COMBINED = 16  # spectra that one task combines
EPS = np.finfo(np.float64).eps


def secular_roots(d: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nearest pole, offset from it) of each root of 1 + sum(w / (d - x)) = 0.

    ``d`` ascends strictly and ``w`` is positive, so one root lies above each
    pole and below the next.  Offsets keep the digits that a sum would lose.
    """
    n, above = len(d), np.append(d[1:], d[-1] + 2 * w.sum())
    gap = above - d
    middle = 1 + (w / (d - (d + gap / 2)[:, None])).sum(axis=1)
    pole = np.where((middle >= 0) | (np.arange(n) == n - 1), np.arange(n), np.arange(n) + 1)
    pole = np.minimum(pole, n - 1)
    near = d[None, :] - d[pole][:, None]  # poles as seen from the origin of each root
    left, right = d - d[pole], above - d[pole]
    low = np.where(middle >= 0, left, left + gap / 2)
    high = np.where(middle >= 0, left + gap / 2, right)
    x = (low + high) / 2
    lower = np.arange(n)[None, :] <= np.arange(n)[:, None]
    for _ in range(60):
        ratio = w / (near - x[:, None])
        slope = ratio / (near - x[:, None])
        f = 1 + ratio.sum(axis=1)
        low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
        # Fit a function with the two neighbouring poles to value and slopes, and take its root.
        a, b = left - x, right - x
        under = np.where(lower, slope, 0).sum(axis=1)
        over = slope.sum(axis=1) - under
        c = f - a * under - b * over
        p, q = (a + b) * f - a * b * (under + over), a * b * f
        root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
        found = (np.abs(f) <= 4 * n * EPS * (1 + np.abs(ratio).sum(axis=1))) | (np.abs(step) <= 2 * EPS * np.abs(x))
        if found.all():
            break
        new = x + step
        x = np.where(found, x, np.where((new > low) & (new < high), new, (low + high) / 2))
    return pole, x


def rank_one(values: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs of ``vectors @ diag(values) @ vectors.T + outer(v, v)``; values ascend.

    Directions in which nothing changes are left out of the secular equation
    (deflation): those at right angles to ``v``, and all but one of those that
    share an eigenvalue.
    """
    z = vectors.T @ v
    size = max(values[-1], 0.0) + z @ z
    if z @ z <= EPS * size:
        return values, vectors
    close = np.diff(values) <= 8 * EPS * size
    if close.any():
        vectors = vectors.copy()
        first = np.flatnonzero(close & ~np.append(False, close[:-1]))
        last = np.flatnonzero(close & ~np.append(close[1:], False)) + 2
        for a, b in zip(first, last, strict=True):
            # A reflection turns the shared directions so that one holds all of v.
            part = z[a:b].copy()
            length = np.linalg.norm(part)
            if length > 0:
                part[-1] += np.copysign(length, part[-1])
                part /= np.linalg.norm(part)
                vectors[:, a:b] -= 2 * np.outer(vectors[:, a:b] @ part, part)
                z[a:b] = 0
                z[b - 1] = vectors[:, b - 1] @ v
    moves = np.abs(z) * np.linalg.norm(z) > 8 * EPS * size
    if not moves.any():
        return values, vectors
    d, w = values[moves], z[moves] ** 2
    pole, offset = secular_roots(d, w)
    apart = (d[None, :] - d[pole][:, None]) - offset[:, None]  # pole j minus root i
    # The v for which the roots found are exact keeps the eigenvectors at right angles.
    between = d[None, :] - d[:, None]
    np.fill_diagonal(between, 1)
    ratio = apart / between.T
    own = np.diagonal(apart).copy()
    np.fill_diagonal(ratio, 1)
    exact = np.sqrt(np.abs(own * np.prod(np.abs(ratio), axis=0))) * np.sign(z[moves])
    turn = exact / apart
    turn /= np.linalg.norm(turn, axis=1)[:, None]
    values, vectors = values.copy(), vectors.copy()
    values[moves] = d[pole] + offset
    vectors[:, moves] = vectors[:, moves] @ turn.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number, sums and eigendecomposed scatter (covariance times n) of some vectors."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, rows: np.ndarray) -> None:
        """Take in ``rows``, each as one centred rank-one update.

        More rows than twice the dimensions are first condensed, by a QR
        decomposition around their own mean, to as many rows as dimensions with
        the same scatter.
        """
        size = rows.shape[1]
        if len(rows) > 2 * size:
            sums = rows.sum(axis=0)
            self.shift(len(rows), sums)
            for row in np.linalg.qr(rows - sums / len(rows), mode="r"):
                self.values, self.vectors = rank_one(self.values, self.vectors, row)
        else:
            for row in rows:
                self.shift(1, row)

    def shift(self, n: int, sums: np.ndarray) -> None:
        """Count ``n`` more vectors without scatter of their own: the means' distance is what they add."""
        if self.n:
            apart = (sums / n - self.sums / self.n) * np.sqrt(self.n / (self.n + n) * n)
            self.values, self.vectors = rank_one(self.values, self.vectors, apart)
        self.n, self.sums = self.n + n, self.sums + sums

    def combine(self, other: Spectrum) -> None:
        self.shift(other.n, other.sums)
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            if value > 0:
                self.values, self.vectors = rank_one(self.values, self.vectors, np.sqrt(value) * vector)

    def row(self, part: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"part": part, "n": self.n, "sums": self.sums.tobytes(),
                                            "vals": self.values.tobytes(), "vecs": self.vectors.tobytes()}], STORED)

    @classmethod
    def read(cls, row: dict) -> Spectrum:
        sums, values, vectors = (np.frombuffer(row[c]) for c in ("sums", "vals", "vecs"))
        return cls(row["n"], sums, values, vectors.reshape(len(sums), -1))


STORED = pa.schema([("part", pa.int64()), ("n", pa.int64()), ("sums", pa.binary()), ("vals", pa.binary()),
                    ("vecs", pa.binary())])
STORED_SQL = "part long, n long, sums binary, vals binary, vecs binary"


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is of the table's usual length and holds finite numbers only."""
    fine = F.col(column).isNotNull() & F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c)
                                                & (F.abs(c) < float("inf")))
    rows = vectors.where(F.coalesce(fine, F.lit(False)) & (F.size(column) > 0))
    usual = rows.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size(column) == (usual["size"] if usual else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return flat.reshape(len(column), -1)


def task_spectra(rows: DataFrame) -> DataFrame:
    """The spectrum of each task's vectors, one row per task."""
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            if batch.num_rows:
                matrix = _matrix(batch.column(0))
                found = found or Spectrum.empty(matrix.shape[1])
                found.add(matrix)
        if found:
            yield found.row(TaskContext.get().partitionId())

    return rows.mapInArrow(follow, STORED_SQL)


def combined(spectra: DataFrame) -> Spectrum | None:
    """One spectrum for all tasks; each combines up to COMBINED of the level below."""
    def combine(rows: pa.Table) -> pa.Table:
        first, *others = sorted(rows.to_pylist(), key=lambda r: r["part"])
        total = Spectrum.read(first)
        for other in others:
            total.combine(Spectrum.read(other))
        return pa.Table.from_batches([total.row(first["part"] // COMBINED)])

    spectra = stored(spectra, "spectra")
    while spectra.count() > 1:
        level = spectra.groupBy(F.floor(F.col("part") / COMBINED).alias("next")).applyInArrow(combine, STORED_SQL)
        spectra = stored(level, "spectra")
    last = spectra.first()
    return Spectrum.read(last.asDict()) if last else None


def refined(rows: DataFrame, found: Spectrum) -> Spectrum:
    """``found`` with the eigenpairs of the exact scatter of ``rows`` inside its basis."""
    mean, size = found.sums / found.n, len(found.sums)
    shared = rows.sparkSession.sparkContext.broadcast((mean, found.vectors))

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, basis = shared.value
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if batch.num_rows:
                inside = (_matrix(batch.column(0)) - mean) @ basis
                total += inside.T @ inside
        i, j = np.triu_indices(len(mean))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "s"])

    cells = (rows.mapInArrow(scatter, "i long, j long, s double").groupBy("i", "j").agg(F.sum("s").alias("s"))
             .toPandas())
    exact = np.zeros((size, size))
    exact[cells["i"], cells["j"]] = exact[cells["j"], cells["i"]] = cells["s"]
    values, turn = np.linalg.eigh(exact)
    return Spectrum(found.n, found.sums, values, found.vectors @ turn)


def fit(vectors: DataFrame, column: str) -> Spectrum | None:
    """Spectrum of all ``usable`` vectors of ``column``; None if there are none."""
    bound_batches(vectors.sparkSession)
    rows = vectors.select(F.col(column).cast("array<double>").alias("v"))
    found = combined(task_spectra(rows))
    return found and refined(rows, found)


def whiten(vectors: DataFrame, column: str, components: int = 8) -> tuple[DataFrame, Spectrum | None]:
    """``usable`` rows of ``vectors`` with ``whitened``: their place on the first components, each scaled
    to variance 1; and the spectrum behind it.

    Components are ordered by falling variance and have the same sign for all
    rows.  Directions without variance are left out, so the array can be
    shorter, and is empty if all vectors are equal.  A column named
    ``whitened`` is replaced.  Vectors that are null, empty, of another length
    than most or hold null or non-finite numbers are left out.
    """
    rows = usable(vectors.drop("whitened"), column)
    found = fit(rows, column)
    if found is None:
        return rows.withColumn("whitened", F.array().cast("array<double>")), None
    top = np.argsort(-found.values)[:components]
    top = top[found.values[top] > len(found.values) * EPS * max(found.values.sum(), 0)]
    scale = found.vectors[:, top] / np.sqrt(found.values[top] / found.n)
    shared = rows.sparkSession.sparkContext.broadcast((found.sums / found.n, scale))

    @F.arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        mean, scale = shared.value
        if not len(column):
            return pa.array([], pa.list_(pa.float64()))
        out = (_matrix(column) - mean) @ scale
        ends = np.arange(len(out) + 1) * scale.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(out.ravel()))

    return rows.withColumn("whitened", project(F.col(column).cast("array<double>"))), found


def identity_error(whitened: DataFrame, size: int) -> float:
    """Largest difference between the covariance of ``whitened`` and the identity matrix."""
    w = lambda i: F.get("whitened", F.lit(i))
    cells = [(i, j) for i in range(size) for j in range(i, size)]
    row = whitened.agg(*(F.covar_pop(w(i), w(j)) for i, j in cells)).first() if cells else ()
    return max((abs(c - (i == j)) for c, (i, j) in zip(row, cells, strict=True)), default=0.0)
