"""Inverted file index with product-quantised residuals (IVF-PQ; Jegou, Douze and Schmid, 2011).

Used for all-pairs range search. List probing and candidate filtering both use distance bounds that
guarantee no false negatives. A poor fit slows the search but never reduces recall.
"""

from dataclasses import dataclass

import numpy as np

CODES_PER_SUBSPACE = 256

_KMEANS_ITERATIONS = 8
# Number of distance matrix rows held in memory at a time.
_BLOCK_ROWS = 1024
# Allows for rounding error in the single-precision distance lookup tables.
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Quantiser:
    """Coarse centroids for the inverted lists, plus one codebook per residual subspace.

    Lists with nearby IDs are spatially close. Vectors are truncated or zero-padded to the centroid
    dimension. Neither operation increases a distance, so the bounds still hold.
    """

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls, sample: list[np.ndarray], lists: int, subspace_dims: int
    ) -> "Quantiser":
        """Fit the coarse centroids and codebooks with k-means on a randomly ordered sample."""
        subspaces = -(
            -int(np.median([len(vector) for vector in sample])) // subspace_dims
        )
        points = np.stack(
            [_resize_vectors(vector, subspaces * subspace_dims) for vector in sample]
        )
        centroids = _sort_by_kd_tree(
            np.unique(_round_to_grid(_fit_k_means(points, lists)), axis=0)
        )
        residuals = points - centroids[_nearest_centroids(points, centroids)]
        parts = np.split(residuals, subspaces, axis=1)
        return cls(
            centroids,
            np.stack([_fit_k_means(part, CODES_PER_SUBSPACE) for part in parts]),
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's inverted list ID, PQ codes and reconstruction error."""
        vectors = _resize_vectors(vectors, self.centroids.shape[1])
        list_ids = _nearest_centroids(vectors, self.centroids)
        parts = self._residual_parts(vectors, list_ids)
        codes = [
            _nearest_centroids(part, codebook)
            for part, codebook in zip(parts, self.codebooks)
        ]
        reconstructed = [
            codebook[column] for column, codebook in zip(codes, self.codebooks)
        ]
        errors = np.linalg.norm(np.hstack(parts) - np.hstack(reconstructed), axis=1)
        return list_ids, np.column_stack(codes).astype(np.uint8), errors

    def probes(
        self,
        vectors: np.ndarray,
        list_ids: np.ndarray,
        radius: float,
        lists: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return a boolean matrix of the ``lists`` (default: all) that each vector must probe.

        Two nearby vectors in different lists lie on opposite sides of the hyperplane bisecting
        their centroids, so one is within half the radius of it. That one probes the other's list.
        All sums are exact, so a vector's result is deterministic across tasks.
        """
        vectors = _round_to_grid(_resize_vectors(vectors, self.centroids.shape[1]))
        assigned = self.centroids[list_ids]
        targets = self.centroids if lists is None else self.centroids[lists]
        sq_distance_diff = (
            _squared_distances(vectors, targets)
            - ((vectors - assigned) ** 2).sum(axis=1)[:, None]
        )
        return sq_distance_diff <= (radius + _TOLERANCE) * np.sqrt(
            _squared_distances(assigned, targets)
        )

    def shortlist(
        self,
        queries: np.ndarray,
        list_id: int,
        codes: np.ndarray,
        errors: np.ndarray,
        radius: float,
    ) -> np.ndarray:
        """Return a mask of list members (rows) that may be within the radius of queries (columns).

        Uses asymmetric distance computation: each unquantised query is compared with each codebook
        once. A member's distance then comes from a sum of table lookups and is accurate to within
        its reconstruction error.
        """
        parts = self._residual_parts(
            _resize_vectors(queries, self.centroids.shape[1]), list_id
        )
        sq_distances = np.zeros((len(codes), len(queries)), np.float32)
        for part, codebook, column in zip(parts, self.codebooks, codes.T):
            sq_distances += _squared_distances(codebook, part).astype(np.float32)[
                column
            ]
        return sq_distances <= ((radius + errors + _TOLERANCE) ** 2)[:, None]

    def _residual_parts(
        self, vectors: np.ndarray, list_ids: np.ndarray | int
    ) -> list[np.ndarray]:
        return np.split(vectors - self.centroids[list_ids], len(self.codebooks), axis=1)


def _resize_vectors(vectors: np.ndarray, dims: int) -> np.ndarray:
    resized = np.zeros((*vectors.shape[:-1], dims))
    resized[..., : vectors.shape[-1]] = vectors[..., :dims]
    return resized


def _round_to_grid(vectors: np.ndarray) -> np.ndarray:
    """Round so that products of unit vectors, and their sums, are exact in double precision."""
    return np.ldexp(np.rint(np.ldexp(vectors, 24)), -24)


def _sort_by_kd_tree(points: np.ndarray) -> np.ndarray:
    """Sort points in k-d tree leaf order."""
    if len(points) <= 2:
        return points
    halves = np.array_split(points[points[:, points.var(axis=0).argmax()].argsort()], 2)
    return np.concatenate([_sort_by_kd_tree(half) for half in halves])


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.maximum(sq_distances, 0)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    blocks = np.split(points, range(_BLOCK_ROWS, len(points), _BLOCK_ROWS))
    return np.concatenate(
        [(block @ centroids.T - half_sq_norms).argmax(axis=1) for block in blocks]
    )


def _fit_k_means(points: np.ndarray, k: int) -> np.ndarray:
    centroids = points[:k].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        sums = np.column_stack(
            [np.bincount(labels, column, len(centroids)) for column in points.T]
        )
        sizes = np.bincount(labels, minlength=len(centroids))
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
