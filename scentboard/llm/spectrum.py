"""Compute the leading eigenpairs of a covariance matrix by spectrum slicing.

By Sylvester's law of inertia, the LDL^T factorization of ``A - shift * I`` has as many positive
pivots as ``A`` has eigenvalues above the shift. Bisection on these counts isolates each eigenvalue.
Rayleigh quotient iteration, restricted to that interval, then converges cubically, and two more
counts verify that it found the eigenvalue of the expected rank (Parlett, "The Symmetric
Eigenvalue Problem", chapters 3 and 4).
"""

from collections.abc import Callable
from functools import cache

import numpy as np

# The pivot threshold that minimizes the bound on element growth (Bunch and Kaufman, 1977).
_PIVOT_RATIO = (1 + 17**0.5) / 8
# A step that lands outside its interval bisects it, so no eigenvalue needs more steps than this.
_MAX_ITERATIONS = 200


def count_eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """Count a symmetric matrix's eigenvalues above ``shift``, using the inertia of LDL^T factors."""
    size = len(matrix)
    shifted = matrix - shift * np.eye(size)
    active = np.ones(size, bool)
    # The completed columns of L and of L @ D, stored as rows.
    lower, scaled = np.zeros((2, size, size))
    eliminated = num_positive = 0

    def compute_schur_column(index: int) -> np.ndarray:
        return (
            shifted[index] - scaled[:eliminated, index] @ lower[:eliminated]
        ) * active

    while eliminated < size:
        get_column = cache(compute_schur_column)
        pivots = _choose_pivots(get_column, active.argmax())
        columns = np.stack([get_column(index) for index in pivots])
        end = eliminated + len(pivots)
        block = columns[:, pivots]
        if block.any():
            lower[eliminated:end], scaled[eliminated:end] = (
                np.linalg.solve(block, columns),
                columns,
            )
        # A 2x2 pivot block is only chosen when it has one positive and one negative eigenvalue.
        num_positive += int(len(pivots) == 2 or block[0, 0] > 0)
        active[pivots], eliminated = False, end
    return num_positive


def _choose_pivots(get_column: Callable[[int], np.ndarray], first: int) -> list[int]:
    """Choose the next one or two rows to eliminate, using Bunch-Kaufman pivoting for stability."""

    def get_magnitudes(index: int) -> tuple[float, float, int]:
        entries = np.abs(get_column(index))
        diagonal, entries[index] = entries[index], 0
        return diagonal, entries.max(), entries.argmax()

    diagonal, column_max, candidate = get_magnitudes(first)
    if diagonal >= _PIVOT_RATIO * column_max:
        return [first]
    candidate_diagonal, candidate_max, _ = get_magnitudes(candidate)
    if diagonal * candidate_max >= _PIVOT_RATIO * column_max**2:
        return [first]
    return (
        [candidate]
        if candidate_diagonal >= _PIVOT_RATIO * candidate_max
        else [first, candidate]
    )


def leading_eigenpairs(
    covariance: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest eigenvalues in descending order, and their unit eigenvectors as rows.

    Numerically zero eigenvalues are omitted, so fewer than ``num_components`` may be returned.
    Repeated eigenvalues get orthogonal vectors. Each vector's largest-magnitude entry is positive.
    """
    trace = np.trace(covariance)
    values = []
    vectors = np.zeros((0, len(covariance)))
    if trace > 0:
        slicer = _SpectrumSlicer(covariance / trace)
        for _ in range(min(num_components, slicer.above(4 * slicer.resolution))):
            value, vector = slicer.next_pair(vectors)
            values.append(value * trace)
            vectors = np.vstack(
                [vectors, vector * np.sign(vector[np.abs(vector).argmax()])]
            )
    return np.array(values), vectors


class _SpectrumSlicer:
    """Eigensolver for a unit-trace covariance matrix; caches inertia counts across eigenvalues."""

    def __init__(self, matrix: np.ndarray):
        self._matrix = matrix
        bound = np.linalg.norm(matrix)
        self.resolution = 8 * np.sqrt(len(matrix)) * np.finfo(float).eps * bound
        self._counts = {2 * bound: 0}

    def above(self, shift: float) -> int:
        """Return the number of eigenvalues above ``shift``."""
        if shift not in self._counts:
            self._counts[shift] = count_eigenvalues_above(self._matrix, shift)
        return self._counts[shift]

    def next_pair(self, basis: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the next eigenpair, given the converged eigenvectors in ``basis``."""
        rank = len(basis) + 1
        low, high = self._slice(rank)
        while self.above(low) - self.above(high) > 1 and high - low > self.resolution:
            low, high = self._halved(rank)
        vector = np.random.default_rng(rank).standard_normal(len(self._matrix))
        shift, converged = (low + high) / 2, False
        for _ in range(_MAX_ITERATIONS):
            vector = self._inverse_step(vector, shift, basis)
            value = vector @ self._matrix @ vector
            residual = np.linalg.norm(self._matrix @ vector - value * vector)
            if (
                converged
                and residual <= self.resolution
                and self._certifies(rank, value)
            ):
                return value, vector
            converged = residual <= self.resolution
            shift = value
            if not low - self.resolution <= value <= high + self.resolution:
                low, high = self._halved(rank)
                shift = (low + high) / 2
        raise ArithmeticError(f"the counts did not certify eigenvalue {rank}")

    def _slice(self, rank: int) -> tuple[float, float]:
        """Return the tightest known bounds on the eigenvalue at ``rank`` (1 is the largest)."""
        low = max(shift for shift, count in self._counts.items() if count >= rank)
        return low, min(shift for shift in self._counts if shift > low)

    def _halved(self, rank: int) -> tuple[float, float]:
        self.above(sum(self._slice(rank)) / 2)
        return self._slice(rank)

    def _inverse_step(
        self, vector: np.ndarray, shift: float, basis: np.ndarray
    ) -> np.ndarray:
        # Perturb the shift to avoid a singular system and bias among a repeated eigenvalue's vectors.
        shifted = self._matrix - (shift + self.resolution / np.pi) * np.eye(len(vector))
        vector = np.linalg.solve(shifted, vector)
        for _ in range(2):
            vector = vector - basis.T @ (basis @ vector)
        return vector / np.linalg.norm(vector)

    def _certifies(self, rank: int, value: float) -> bool:
        margin = 4 * self.resolution
        return self.above(value + margin) < rank <= self.above(value - margin)
