"""A distributed count-min sketch that finds keys that may occur more than once.

A sketch is only selective while it has more counters than there are keys, so it grows with the
corpus and can be neither collected nor broadcast. Its counters are therefore partitioned into
stripes. Each block of the corpus builds a sparse sketch of its own keys. One task per stripe sums
the blocks' sketches and reports which of each block's counters have saturated at two. Counters are
identified by their rank in the block's own list, which takes a byte each regardless of sketch size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from scentboard.llm import gaps
from scentboard.llm.batches import (
    lengths_to_offsets,
    hash_isin,
    ranges,
    runs,
    iter_slices,
)
from scentboard.llm.words import mix64

# Each row holds one block's counters for one stripe.
SKETCH_SCHEMA = "stripe long, block long, counters binary"
SATURATED_COUNTERS_SCHEMA = "stripe long, block long, ranks binary"


@dataclass(frozen=True)
class CountMin:
    """The shape of a sketch: ``depth`` rows of ``width`` counters, in stripes of equal size."""

    depth: int
    width: int
    stripes: int

    @property
    def stripe_width(self) -> int:
        """The number of counters in a stripe."""
        return -(-self.depth * self.width // self.stripes)

    def sketch(self, block_id: int, keys: np.ndarray) -> pa.Table:
        """Build one block's sketch. Counters saturate at two and are listed once per increment."""
        stripe_ids, counters = np.divmod(self._touched(keys), self.stripe_width)
        stripes, offsets = runs(stripe_ids)
        block_ids = np.full(len(stripes), block_id, np.int64)
        counters = gaps.pack(counters, offsets)
        return pa.table({"stripe": stripes, "block": block_ids, "counters": counters})

    def merge(self, sketches: pa.Table) -> pa.Table:
        """Sum all sketches of one stripe and return the ranks of the saturated counters in each.

        This uses one byte per counter; the sketches are unpacked only a slice at a time.
        """
        batches = list(iter_slices(sketches["counters"].combine_chunks()))
        counts = np.zeros(self.stripe_width, np.uint8)
        for batch in batches:
            counters = np.sort(gaps.unpack(batch)[0])
            counts[counters] = np.minimum(counts[counters], 1) + 1
            counts[counters[1:][counters[1:] == counters[:-1]]] = 2
        ranks = pa.chunked_array(
            [_pack_saturated_ranks(batch, counts) for batch in batches], pa.binary()
        )
        return sketches.select(["stripe", "block"]).append_column("ranks", ranks)

    def may_repeat(self, keys: np.ndarray, merged: pa.Table) -> np.ndarray:
        """Return the positions of a block's keys whose estimated count (minimum counter) is two."""
        counters = self._touched(keys)
        ranks, offsets = gaps.unpack(merged["ranks"])
        stripe_starts = np.searchsorted(
            counters, merged["stripe"].to_numpy() * self.stripe_width
        )
        saturated = counters[ranks + np.repeat(stripe_starts, np.diff(offsets))]
        positions = np.arange(len(keys))
        for row in range(self.depth):
            saturated_in_row = saturated[saturated // self.width == row]
            positions = positions[
                hash_isin(self._counters(keys[positions], row), saturated_in_row)
            ]
        return positions

    def _touched(self, keys: np.ndarray) -> np.ndarray:
        counters = np.sort(
            np.concatenate([self._counters(keys, row) for row in range(self.depth)])
        )
        return np.concatenate(
            [counters[:2], counters[2:][counters[2:] != counters[:-2]]]
        )

    def _counters(self, keys: np.ndarray, row: int) -> np.ndarray:
        return (mix64(keys, row) % np.uint64(self.width)).view(
            np.int64
        ) + row * self.width


def _pack_saturated_ranks(sketches: pa.Array, counts: np.ndarray) -> pa.Array:
    counters, offsets = gaps.unpack(sketches)
    is_saturated = counts[counters] == 2
    lengths = np.diff(offsets)
    return gaps.pack(
        ranges(np.zeros_like(lengths), lengths)[is_saturated],
        lengths_to_offsets(is_saturated)[offsets],
    )
