"""Vectorized batch tokenization and Karp-Rabin rolling hashes of word n-grams."""

from collections.abc import Sequence

import numpy as np

from scentboard.llm.batches import lengths_to_offsets, ranges

WHITE_SPACE = b" \t\n\v\f\r"

# The multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def mix64(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Mix uint64 values so that each output bit depends on every input bit and on the salt."""
    values = values + np.atleast_1d(salt).astype(np.uint64) * np.uint64(_GOLDEN)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_MIX_1)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(_MIX_2)
    return values ^ (values >> np.uint64(31))


class TokenizedTexts:
    """A batch of UTF-8 texts split into words, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``text_starts[t]`` and
    contains words ``first[t]`` (inclusive) to ``first[t + 1]`` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITE_SPACE):
        translation_table = bytes.maketrans(separators, b" " * len(separators))
        # Pad the end so that an 8-byte read from any position in a word stays in bounds.
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(self.data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
        self.first = np.searchsorted(self.starts, self.text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    def of_text(self, text_index: int) -> list[bytes]:
        """Return the words of the text at the given index."""
        return self.data[
            self.text_starts[text_index] : self.text_starts[text_index + 1]
        ].split()

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.first, word_indices, side="right") - 1

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its 8-byte chunks."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        offsets = ranges(self.starts, chunk_counts, step=8)
        remaining = np.repeat(self.ends, chunk_counts) - offsets
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        surplus_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
        chunk_hashes = mix64(uint64_view[offsets] << surplus_bits, remaining)
        return np.add.reduceat(chunk_hashes, lengths_to_offsets(chunk_counts)[:-1])

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words within a single text."""
        return ranges(self.first[:-1], np.maximum(np.diff(self.first) - length + 1, 0))

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and their byte offsets."""
        data = np.frombuffer(self.data, np.uint8)
        keep_mask = data != ord(" ")
        keep_mask[self.ends] = True
        return data[keep_mask].tobytes(), lengths_to_offsets(
            self.ends - self.starts + 1
        )


class RollingHash:
    """Polynomial rolling hash modulo 2**64 over word hashes, for n-grams of any length."""

    def __init__(self, word_hashes: np.ndarray):
        powers = np.cumprod(np.full(len(word_hashes), _GOLDEN, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(powers), pow(_GOLDEN, -1, 2**64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(word_hashes * powers)]
        )

    def of(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a position-independent hash of the ``length`` words from each start index."""
        return (
            self._sums[starts + length] - self._sums[starts]
        ) * self._inverse_powers[starts]
