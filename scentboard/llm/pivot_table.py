"""Find fingerprint pairs within a Hamming radius using pivot-based filtering.

Pivots are fixed reference fingerprints. By the triangle inequality, the difference between two
fingerprints' distances to any pivot is a lower bound on their distance to each other. A pair is
pruned if any such difference exceeds the radius. An unrelated pair passes one pivot with a
probability of about 0.5 and almost never passes 32. Remaining candidates are verified exactly.
"""

from collections.abc import Iterator

import numpy as np

from scentboard.llm.words import mix64

FINGERPRINT_BITS = 64

# Number of rows per batch when generating candidate pairs.
_BLOCK_ROWS = 256


def generate_pivots(count: int, lot: int = 1) -> np.ndarray:
    """Generate pseudorandom unsigned fingerprints. Each ``lot`` seeds a fixed, independent set."""
    return mix64(np.arange(count, dtype=np.uint64), salt=lot)


class PivotTable:
    """Index of Hamming distances from unsigned 64-bit fingerprints to ``pivots`` reference points.

    For each pivot and distance, a bitmap marks the rows whose pivot distance is within ``radius``
    of that value. Intersecting a row's bitmaps gives its candidates, testing 64 pairs at a time.
    """

    def __init__(self, fingerprints: np.ndarray, pivots: int, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        differences = generate_pivots(pivots)[:, None] ^ fingerprints
        self._distances = np.bitwise_count(differences).astype(np.int8)
        distance_range = np.arange(FINGERPRINT_BITS + 1, dtype=np.int8)[:, None]
        self._within = [
            np.packbits(np.abs(column - distance_range) <= radius, axis=1)
            for column in self._distances
        ]

    def survivors(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate row pairs that pass every pivot filter, lower index first."""
        for start in range(0, len(self._fingerprints), _BLOCK_ROWS):
            mask = np.uint8(0xFF)
            for bitmaps, column in zip(self._within, self._distances):
                mask = mask & bitmaps[column[start : start + _BLOCK_ROWS], start // 8 :]
            rows, byte_indices = np.nonzero(mask)
            entries, bits = np.nonzero(
                np.unpackbits(mask[rows, byte_indices][:, None], axis=1)
            )
            left = start + rows[entries]
            right = start + 8 * byte_indices[entries] + bits
            yield left[left < right], right[left < right]

    def close_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate pairs whose exact Hamming distance is within the radius."""
        for left, right in self.survivors():
            distances = np.bitwise_count(
                self._fingerprints[left] ^ self._fingerprints[right]
            )
            yield left[distances <= self._radius], right[distances <= self._radius]
