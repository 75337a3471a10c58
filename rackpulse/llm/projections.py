"""Stable random projections and a chi-square test for early termination of a search.

Scaling vectors into the unit ball and lifting them onto the sphere with an extra coordinate reduces
maximum inner product search to nearest neighbour search (Bachrach et al., 2014). Gaussian
projections are 2-stable: a projected squared distance is the true squared distance times a
chi-square variable. Once a search has covered a large enough radius in the projected space, a
closer vector is therefore unlikely to remain (Sun et al., "SRS", 2014).
"""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Relative tolerance for floating-point error in distances and scores.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class StableProjection:
    """Projects vectors with norm at most ``max_norm`` to a small number of ``dimensions``.

    ``confidence`` is the minimum probability that a true neighbour lies within :meth:`reach`.
    """

    max_norm: float
    dimensions: int
    confidence: float
    seed: int

    def of_points(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.max_norm
        return self._project(
            np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1))), scaled
        )

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return self._project(np.zeros(len(vectors)), unit_vectors)

    def reach(self, scores: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
        """Return the projected squared distance beyond which the test rules out a higher score."""
        lifted_distances = 2 - 2 * scores / (query_norms * self.max_norm)
        return self._critical_value * (lifted_distances + ROUNDING_TOLERANCE)

    @cached_property
    def _critical_value(self) -> float:
        return chi_square_quantile(self.confidence, self.dimensions)

    def _project(self, extra_coords: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        # Matrix rows are generated in order, so zero-padding does not change a vector's projection.
        shape = (1 + vectors.shape[1], self.dimensions)
        projection_matrix = np.random.default_rng(self.seed).standard_normal(shape)
        return np.column_stack([extra_coords, vectors]) @ projection_matrix


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile by bisection on the lower incomplete gamma series."""

    def cdf(value: float) -> float:
        shapes = (dof / 2 + k for k in range(100 + 2 * int(value)))
        log_terms = (
            shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1)
            for shape in shapes
        )
        return sum(map(math.exp, log_terms))

    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def as_matrix(vectors: Collection[np.ndarray], min_width: int = 0) -> np.ndarray:
    """Stack vectors as float64 rows, zero-padded to the longest length or ``min_width`` if larger."""
    lengths = np.fromiter(map(len, vectors), np.intp, len(vectors))
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.concatenate(
        [[], *vectors]
    )
    return matrix
