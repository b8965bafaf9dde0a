"""Group near duplicates into connected components without materializing all pairs."""

import numpy as np


class UnionFind:
    """Track the connected components of a task's rows, one batch of edges at a time.

    This lets a task emit fewer edges than it has rows, however dense the graph is.
    """

    def __init__(self, size: int):
        self._roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union each row in ``left`` with the corresponding row in ``right``."""
        while (roots_differ := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[roots_differ]]
            right = self._roots[right[roots_differ]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def roots(self) -> np.ndarray:
        """Return the smallest row index in each row's component, which may be the row itself."""
        return self._roots
