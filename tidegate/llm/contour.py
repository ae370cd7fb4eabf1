"""Leading eigenpairs of a covariance matrix, using contour integration (Polizzi's FEAST).

The spectrum is partitioned into intervals, one per Spark task. Integrating the resolvent
``(zI - V)^-1`` along a circle through an interval's endpoints gives the projector onto its
eigenvectors. The eigenvalue count of each interval is known in advance from Sylvester's law of
inertia, and a task returns only when exactly that many have converged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Trapezoidal rule points on the contour. Components at twice its radius are attenuated by 2^16.
_QUADRATURE_POINTS = 16
_SWEEPS = 8
_PER_INTERVAL = 8

# Tolerances relative to an upper bound on the largest eigenvalue: the zero-variance cutoff, the
# width below which an interval is not split, and the eigenpair residual per dimension.
_NEGLIGIBLE = 1e-10
_NARROWEST = 1e-7
_RESIDUAL = 4e-15


@dataclass(frozen=True)
class Interval:
    """A spectral interval with ``count`` eigenvalues, and ``nearby`` within twice its width."""

    low: float
    high: float
    count: int
    nearby: int


class Inertia:
    """Counts the eigenvalues of a symmetric matrix above a shift without computing them."""

    def __init__(self, matrix: np.ndarray) -> None:
        # Tridiagonalize with Householder reflections, which preserve the inertia at every shift.
        submatrix = matrix.copy()
        self._diagonal = []
        self._couplings = [0.0]
        while len(submatrix):
            self._diagonal.append(submatrix[0, 0])
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            self._couplings.append(norm := np.linalg.norm(reflector))
            if norm > np.finfo(float).tiny ** 0.25:
                reflector[0] += np.copysign(norm, reflector[0])
                reflector /= np.linalg.norm(reflector)
                update = submatrix @ reflector
                update -= (reflector @ update) * reflector
                submatrix -= (
                    2
                    * np.column_stack([reflector, update])
                    @ np.stack([update, reflector])
                )

    def above(self, shifts: Iterable[float]) -> np.ndarray:
        """For each shift, count positive pivots in the LDL^T of ``matrix - shift * I``."""
        shifts = np.fromiter(shifts, float)
        pivots = np.ones(len(shifts))
        counts = np.zeros(len(shifts), int)
        min_pivot = np.finfo(float).tiny ** 0.5
        for diagonal, off_diagonal in zip(self._diagonal, self._couplings):
            pivots = diagonal - shifts - off_diagonal**2 / pivots
            pivots[np.abs(pivots) < min_pivot] = -min_pivot
            counts += pivots > 0
        return counts

    def between(self, low: float, high: float) -> int:
        """Count the eigenvalues in the half-open interval ``(low, high]``."""
        return int(np.subtract(*self.above([low, high])))

    def clear_cut(self, low: float, high: float) -> float:
        """Return a split point in the middle half of the interval, away from any eigenvalue."""
        start = (3 * low + high) / 4
        end = (low + 3 * high) / 4
        bin_edges = np.linspace(start, end, self.between(start, end) + 2)
        empty_bin = np.argmax(np.diff(self.above(bin_edges)))
        return (bin_edges[empty_bin] + bin_edges[empty_bin + 1]) / 2


def leading_eigenpairs(
    spark: SparkSession, covariance: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` eigenvalues in descending order, and their unit eigenvectors as rows.

    Fewer are returned if fewer than ``k`` directions have nonzero variance. Repeated eigenvalues
    get an orthonormal basis of their eigenspace. Each vector's largest-magnitude entry is positive.
    """
    upper_bound = np.linalg.norm(covariance) * 1.01
    if not upper_bound or not k:
        return np.zeros(0), np.zeros((0, len(covariance)))
    matrix = covariance / upper_bound
    intervals = partition_spectrum(Inertia(matrix), k)

    def solve_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            values, vectors = solve_interval(matrix, intervals[index])
            yield pa.record_batch(
                {"value": values * upper_bound, "vector": list(vectors.T)}
            )

    interval_ids = spark.range(0, len(intervals), numPartitions=len(intervals))
    eigenpairs = interval_ids.mapInArrow(
        solve_partition, "value double, vector array<double>"
    ).toArrow()
    eigenpairs = eigenpairs.sort_by([("value", "descending")])[:k]
    vectors = np.stack(eigenpairs["vector"].to_numpy())
    signs = np.sign(vectors[np.arange(len(vectors)), np.abs(vectors).argmax(axis=1)])
    return eigenpairs["value"].to_numpy(), vectors * signs[:, None]


def partition_spectrum(inertia: Inertia, k: int) -> list[Interval]:
    """Return disjoint intervals below 1 that cover the top ``k`` eigenvalues, highest first."""
    intervals = []
    stack = [(inertia.clear_cut(0, 2 * _NEGLIGIBLE), 1.0)]
    while stack and k > 0:
        low, high = stack.pop()
        if not (count := inertia.between(low, high)):
            continue
        nearby_count = inertia.between(low - (high - low) / 2, high + (high - low) / 2)
        if nearby_count > _PER_INTERVAL and high - low > _NARROWEST:
            split_point = inertia.clear_cut(low, high)
            stack += [(low, split_point), (split_point, high)]
        else:
            intervals.append(Interval(low, high, count, nearby_count))
            k -= count
    return intervals


def solve_interval(
    matrix: np.ndarray, interval: Interval
) -> tuple[np.ndarray, np.ndarray]:
    """Return all eigenvalues in ``interval``, and their eigenvectors as columns.

    The matrix norm must be below 1. The search subspace is doubled if it is too small to yield
    the expected number of eigenvalues.
    """
    dim = len(matrix)
    subspace_dim = interval.nearby + 2
    while True:
        basis = np.random.default_rng(subspace_dim).standard_normal(
            (dim, min(subspace_dim, dim))
        )
        for _ in range(_SWEEPS):
            values, basis = _rayleigh_ritz(matrix, _project(matrix, interval, basis))
            residuals = np.linalg.norm(matrix @ basis - basis * values, axis=0)
            in_interval = (values > interval.low) & (values <= interval.high)
            converged = in_interval & (residuals <= _RESIDUAL * dim**0.5)
            if converged.sum() == interval.count:
                return values[converged], basis[:, converged]
        if subspace_dim >= dim:
            raise ArithmeticError(f"Found {converged.sum()} eigenvalues in {interval}")
        subspace_dim *= 2


def _project(matrix: np.ndarray, interval: Interval, basis: np.ndarray) -> np.ndarray:
    """Apply the spectral projector to ``basis`` by quadrature of the resolvent.

    By conjugate symmetry, only the upper half of the contour needs to be evaluated.
    """
    centre = (interval.low + interval.high) / 2
    radius = (interval.high - interval.low) / 2
    angles = 2 * np.pi * (np.arange(_QUADRATURE_POINTS // 2) + 0.5) / _QUADRATURE_POINTS
    identity = np.eye(len(matrix))
    terms = (
        offset * np.linalg.solve((centre + offset) * identity - matrix, basis)
        for offset in radius * np.exp(1j * angles)
    )
    return 2 * sum(terms).real / _QUADRATURE_POINTS


def _rayleigh_ritz(
    matrix: np.ndarray, subspace: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    basis, _ = np.linalg.qr(subspace)
    values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
    return values, basis @ rotation
