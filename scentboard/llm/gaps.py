"""Encode sorted integer lists for the shuffle as LEB128 deltas of one to three bytes each."""

import numpy as np
import pyarrow as pa

from scentboard.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    flatten_binary_array,
)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each list as one binary value. ``offsets`` delimits the lists in ``values``."""
    deltas = np.diff(values, prepend=0)
    list_starts = offsets[offsets < len(values)]
    deltas[list_starts] = values[list_starts]
    byte_lengths = np.ones(len(deltas), np.int8)
    for bits in range(7, int(deltas.max(initial=0)).bit_length(), 7):
        byte_lengths += deltas >= 1 << bits
    byte_offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        has_more = deltas > 0x7F
        data[positions] = deltas.astype(np.uint8) | has_more.view(np.uint8) << 7
        positions = positions[has_more] + 1
        deltas = deltas[has_more] >> 7
    return to_binary_array(data, byte_offsets[offsets])


def unpack(encoded: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack`` into the original values and list offsets."""
    data, byte_offsets = flatten_binary_array(encoded)
    last_bytes = np.flatnonzero(data <= 0x7F)
    byte_lengths = np.diff(last_bytes, prepend=-1)
    deltas = data[last_bytes].astype(np.int64)
    for i in range(1, byte_lengths.max(initial=0)):
        pending = np.flatnonzero(byte_lengths > i)
        deltas[pending] = deltas[pending] << 7 | data[last_bytes[pending] - i] & 0x7F
    offsets = np.searchsorted(last_bytes, byte_offsets)
    totals = lengths_to_offsets(deltas)
    return totals[1:] - np.repeat(totals[offsets[:-1]], np.diff(offsets)), offsets
