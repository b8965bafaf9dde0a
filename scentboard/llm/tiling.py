"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

Repeatedly marks the longest unmarked word sequence common to two texts as a tile. Tiles never
overlap and may appear in any order, so reordered passages are still detected.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from scentboard.llm.batches import lengths_to_offsets, hash_isin, runs
from scentboard.llm.words import RollingHash

# Search for matches of this many words first, then halve the length down to the minimum.
_INITIAL_SEARCH_LENGTH = 16


class Tile(NamedTuple):
    """A word sequence common to both texts, with its start index in each."""

    item_start: int
    doc_start: int
    length: int


class Passage:
    """A text's words and their offset into the rolling hash shared by its batch."""

    def __init__(self, words: Sequence[bytes], hashes: RollingHash, offset: int = 0):
        self.words = words
        self._hashes = hashes
        self._offset = offset

    def free_windows(
        self, marked: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and hashes of all windows of ``length`` unmarked words."""
        cumulative_marks = lengths_to_offsets(marked)
        starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
        return starts, self._hashes.of(self._offset + starts, length)


def greedy_tiles(item: Passage, doc: Passage, min_match: int) -> list[Tile]:
    """Return the tiles of at least ``min_match`` words, longest first.

    Ties are broken by earliest position in the item, then in the document.
    """
    state = _TilingState(item, doc)
    search_length = max(_INITIAL_SEARCH_LENGTH, min_match)
    while search_length > min_match:
        state.lay_tiles(search_length)
        search_length = max(search_length // 2, min_match)
    state.lay_tiles(min_match)
    return state.tiles


class _TilingState:
    """Tracks the tiles and marked words for a pair of texts."""

    def __init__(self, item: Passage, doc: Passage):
        self.tiles: list[Tile] = []
        self._item, self._doc = item, doc
        self._item_marks = np.zeros(len(item.words), bool)
        self._doc_marks = np.zeros(len(doc.words), bool)

    def lay_tiles(self, min_length: int) -> None:
        """Tile matches of at least ``min_length`` words; split and requeue partly marked ones."""
        queue = [
            (-length, item_start, doc_start)
            for item_start, doc_start, length in self._matches(min_length)
        ]
        heapq.heapify(queue)
        while queue:
            priority, item_start, doc_start = heapq.heappop(queue)
            length = -priority
            item_marks = self._item_marks[item_start : item_start + length]
            doc_marks = self._doc_marks[doc_start : doc_start + length]
            marked = item_marks | doc_marks
            if not marked.any():
                item_marks[:] = doc_marks[:] = True
                self.tiles.append(Tile(item_start, doc_start, length))
            elif not marked.all():
                run_is_marked, offsets = runs(marked)
                for start, end in zip(
                    offsets[:-1][~run_is_marked].tolist(),
                    offsets[1:][~run_is_marked].tolist(),
                ):
                    if end - start >= min_length:
                        heapq.heappush(
                            queue, (start - end, item_start + start, doc_start + start)
                        )

    def _matches(self, min_length: int) -> Iterator[Tile]:
        """Yield maximal matches among unmarked words, found by hash and verified word by word."""
        item_starts, item_hashes = self._item.free_windows(self._item_marks, min_length)
        if not len(item_starts):
            return
        doc_starts, doc_hashes = self._doc.free_windows(self._doc_marks, min_length)
        is_candidate = hash_isin(doc_hashes, item_hashes)
        # Windows preceded by the same word in both texts are part of a match that starts earlier.
        # Indexing by the preceding word skips them all at once, however repetitive the texts are.
        index = defaultdict(lambda: defaultdict(list))
        for start, window_hash in zip(
            doc_starts[is_candidate].tolist(), doc_hashes[is_candidate].tolist()
        ):
            index[window_hash][
                _previous_unmarked_word(self._doc, self._doc_marks, start)
            ].append(start)
        for item_start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
            prev_item_word = _previous_unmarked_word(
                self._item, self._item_marks, item_start
            )
            for prev_doc_word, starts in index[window_hash].items():
                if prev_doc_word is None or prev_doc_word != prev_item_word:
                    matches = (
                        self._extend(item_start, doc_start) for doc_start in starts
                    )
                    yield from (
                        match for match in matches if match.length >= min_length
                    )

    def _extend(self, item_start: int, doc_start: int) -> Tile:
        length = 0
        max_length = min(
            len(self._item.words) - item_start, len(self._doc.words) - doc_start
        )
        while (
            length < max_length
            and self._item.words[item_start + length]
            == self._doc.words[doc_start + length]
            and not (
                self._item_marks[item_start + length]
                or self._doc_marks[doc_start + length]
            )
        ):
            length += 1
        return Tile(item_start, doc_start, length)


def _previous_unmarked_word(
    passage: Passage, marked: np.ndarray, start: int
) -> bytes | None:
    return passage.words[start - 1] if start and not marked[start - 1] else None
