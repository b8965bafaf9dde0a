"""Find the documents that hold benchmark items, also with their passages reordered.

Every tile starts with a seed: a run of ``min_match`` words. The benchmark's seeds are broadcast and
joined to those of the documents as they are scanned, so the corpus is never shuffled. The shared
seeds bound how much of an item a document can cover, and only pairs whose bound reaches the
threshold are tiled (see ``tiling``). A benchmark too large for one broadcast is taken in blocks.

A phrase that many items have, such as the template of a question, would pair each document that
holds it with all of them. So pairs arise only from an item's rarer seeds (see ``telling_seeds``).
"""

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, pmod, struct, xxhash64

from scentboard.llm.batches import in_slices, is_among, ranges
from scentboard.llm.rows import document_key, packed, unpacked, utf8
from scentboard.llm.tiling import Passage, greedy_tiles
from scentboard.llm.words import RollingHash, Words
from scentboard.operators.skew import look_up
from scentboard.sources.scratch import (
    materialize,
    materialize_measured,
    materialize_tidily,
)

# Words are runs of letters, digits and combining marks.
_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_OTHER_SEPARATORS = r"[^\x00-\x7F\p{L}\p{N}\p{M}]"
# In the scripts that are written without spaces, each character counts as a word.
_UNSPACED = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Yi}]"
)

# The most leading bits of a seed's hash by which a table turns most seeds away before the search.
_SCREEN_BITS = 24

_LEAKS = """array<struct<
    item_hash: long, coverage: double,
    tiles: array<struct<item_start: long, doc_start: long, length: long>>
>>"""
_TILE_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("item_start", "doc_start", "length")]
)
_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_hash": pa.int64(),
            "coverage": pa.float64(),
            "tiles": pa.list_(_TILE_TYPE),
        }
    )
)


@dataclass(frozen=True)
class LeakRule:
    """A document leaks an item if tiles cover ``min_coverage`` of the item's words.

    Tiles are at least ``min_match`` words long; case and punctuation do not count. A shorter item
    must stand in the document whole. One of under ``min_phrase`` words is too common a phrase to
    prove anything inside a text, so it leaks only where it is the whole document. The benchmark is
    broadcast in blocks of about ``block_bytes``, and the corpus is scanned once for each.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    block_bytes: int = 16 << 20
    min_phrase: int = 3

    def __post_init__(self):
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_match must be at least 1, and min_coverage above 0 and up to 1"
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The evidence: a row per document and leaked ``item_id``, with ``coverage`` and ``tiles``.

    ``benchmark`` has ``item_id`` and ``text``. Every item with a word is sought; null and empty
    texts have none, and match nothing on either side. Long ones are read whole. Ids may be null.
    Repeated rows of either table are reported once, other columns are ignored, and an empty table
    on either side gives no rows.
    """
    leaks = _leaks(docs, benchmark, rule, id_column, text_column).distinct()
    return leaks.select(col("key.id").alias(id_column), "item_id", "coverage", "tiles")


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add to every row ``contaminated``, and the ``item_id`` and ``coverage`` of its worst leak.

    Those two are null in clean rows. Of equally covered items, that with the least id is named.
    Odd rows are treated as in ``find_leaks``; repeated documents each keep their row.
    """
    order = struct((-col("coverage")).alias("lack"), col("item_id").isNull(), "item_id")
    leaks = _leaks(docs, benchmark, rule, id_column, text_column)
    worst = leaks.groupBy("key").agg(F.min(order).alias("worst"))
    rows = packed(docs, key=document_key(id_column, text_column))
    return unpacked(
        look_up(rows, worst, "key", how="left"),
        contaminated=col("worst").isNotNull(),
        item_id=col("worst.item_id"),
        coverage=-col("worst.lack"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The rows in which ``find_leaks`` finds nothing, with their columns unchanged."""
    leaks = _leaks(docs, benchmark, rule, id_column, text_column)
    rows = packed(docs, key=document_key(id_column, text_column))
    return unpacked(
        look_up(rows, leaks.select("key").distinct(), "key", how="left_anti")
    )


def telling_seeds(
    items: Words, starts: np.ndarray, seeds: np.ndarray, rule: LeakRule
) -> np.ndarray:
    """Which of the items' seeds are telling: no document leaks an item without one of these.

    An item's most frequent seeds are left out for as long as they cover too little of it together.
    """
    _, numbers, counts = np.unique(seeds, return_inverse=True, return_counts=True)
    frequency = counts[numbers]
    highest = np.zeros(len(items), np.int64)
    for step in range(rule.min_match):
        highest[starts + step] = np.maximum(highest[starts + step], frequency)
    falling = highest[np.lexsort([-highest, items.text_of(np.arange(len(items)))])]
    needed = np.maximum((np.diff(items.first) * rule.min_coverage).astype(np.int64), 1)
    return frequency <= falling[(items.first[:-1] + needed - 1)[items.text_of(starts)]]


class SeedIndex:
    """Some items' seeds of one length. The telling ones, sorted, are the join's build side."""

    def __init__(
        self, item_hashes: list[int], texts: list[bytes], length: int, rule: LeakRule
    ):
        self._whole_texts_only = length < min(rule.min_phrase, rule.min_match)
        rule = replace(rule, min_match=length)
        self._item_hashes, self._rule = item_hashes, rule
        self._words = _plain_words(texts)
        self._hashes = RollingHash(self._words.hashes())
        starts = self._words.windows(rule.min_match)
        seeds = self._hashes.of(starts, rule.min_match)
        self._seeds, self._starts = seeds, starts
        self._first_seed = np.searchsorted(starts, self._words.first)
        telling = np.flatnonzero(telling_seeds(self._words, starts, seeds, rule))
        telling = telling[np.argsort(seeds[telling])]
        self._telling, self._told_items = seeds[telling], self._words.text_of(
            starts[telling]
        )
        self._screen_bits = min(len(seeds).bit_length() + 10, _SCREEN_BITS)
        self._screen = np.zeros(1 << self._screen_bits, bool)
        self._screen[self._screen_slots(seeds)] = True

    def leaks(self, words: Words, hashes: RollingHash) -> Iterator[tuple[int, tuple]]:
        """For each leak in some texts: the text's number; the item's hash, coverage and tiles."""
        length = self._rule.min_match
        starts = words.windows(length)
        if self._whole_texts_only:
            starts = words.first[:-1][np.diff(words.first) == length]
        seeds = hashes.of(starts, length)
        passed = self._screen[self._screen_slots(seeds)]
        seeds = seeds[passed]
        bounds = np.searchsorted(starts[passed], words.first)
        for text in np.flatnonzero(np.diff(bounds)):
            if len(items := self._candidates(seeds[bounds[text] : bounds[text + 1]])):
                doc = Passage(words.of_text(text), hashes, words.first[text])
                yield from ((text, leak) for leak in self._tiled(doc, items))

    def _screen_slots(self, seeds: np.ndarray) -> np.ndarray:
        return (seeds >> np.uint64(64 - self._screen_bits)).view(np.int64)

    def _candidates(self, seeds: np.ndarray) -> np.ndarray:
        """The items of which these seeds cover enough. Tiles can only cover less."""
        seeds = np.unique(seeds)
        low, high = (
            np.searchsorted(self._telling, seeds, side) for side in ("left", "right")
        )
        items = np.unique(self._told_items[ranges(low, high - low)])
        if not len(items):
            return items
        own = ranges(
            self._first_seed[items],
            self._first_seed[items + 1] - self._first_seed[items],
        )
        starts = self._starts[own[is_among(self._seeds[own], seeds)]]
        covered = np.unique(starts[:, None] + np.arange(self._rule.min_match))
        items, counts = np.unique(self._words.text_of(covered), return_counts=True)
        lengths = self._words.first[items + 1] - self._words.first[items]
        return items[counts / lengths >= self._rule.min_coverage]

    def _tiled(self, doc: Passage, items: np.ndarray) -> Iterator[tuple]:
        for number in items:
            item = Passage(
                self._words.of_text(number), self._hashes, self._words.first[number]
            )
            tiles = greedy_tiles(item, doc, self._rule.min_match)
            coverage = sum(tile.length for tile in tiles) / len(item.words)
            if coverage >= self._rule.min_coverage:
                yield self._item_hashes[number], coverage, tiles


def seed_indexes(items: pa.Table, rule: LeakRule) -> list[SeedIndex]:
    """An index for each length of seed; an item shorter than ``min_match`` is its own seed."""
    lengths = np.minimum(
        np.diff(_plain_words(items["text"].to_pylist()).first), rule.min_match
    )
    lots = {
        n: items.filter(lengths == n).to_pydict()
        for n in np.unique(lengths).tolist()
        if n
    }
    return [
        SeedIndex(lot["item_hash"], lot["text"], length, rule)
        for length, lot in lots.items()
    ]


def leaks_of_texts(texts: list[bytes], indexes: list[SeedIndex]) -> pa.Array:
    """Each text's list of leaks, over all the ``seed_indexes`` of a block."""
    words = _plain_words(texts)
    found = [[] for _ in texts]
    hashes = RollingHash(words.hashes())
    for index in indexes:
        for text, leak in index.leaks(words, hashes):
            found[text].append(leak)
    return pa.array(found, _LEAKS_TYPE)


def _plain_words(texts: list[bytes]) -> Words:
    decoded = pa.array(
        [text.decode(errors="replace") for text in texts], pa.large_string()
    )
    plain = pc.replace_substring_regex(pc.utf8_lower(decoded), _OTHER_SEPARATORS, " ")
    spaced = pc.replace_substring_regex(plain, _UNSPACED, r" \0 ")
    return Words(spaced.cast(pa.large_binary()).to_pylist(), _ASCII_SEPARATORS)


def _leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """The ``key`` of a document, with ``item_id``, ``coverage`` and ``tiles``."""
    texts = docs.select(
        document_key(id_column, text_column).alias("key"),
        utf8(text_column).alias("text"),
    )

    def compute() -> DataFrame:
        hashed = benchmark.select(
            "item_id", xxhash64("text").alias("item_hash"), utf8("text").alias("text")
        )
        items, measured = materialize_measured(
            hashed, "benchmark", size=F.sum(F.length("text"))
        )
        blocks = (measured["size"] or 0) // rule.block_bytes + 1
        block_of = pmod("item_hash", lit(blocks))
        found = [
            _scan(texts, items.filter(block_of == block), rule)
            for block in range(blocks)
        ]
        ids = items.select("item_hash", "item_id").distinct()
        return look_up(reduce(DataFrame.union, found), ids, "item_hash").drop(
            "item_hash"
        )

    return materialize_tidily(docs.sparkSession, "leaks", compute)


def _scan(texts: DataFrame, items: DataFrame, rule: LeakRule) -> DataFrame:
    """Match all texts against one block of the benchmark, and let go of that block."""
    built = seed_indexes(items.select("item_hash", "text").distinct().toArrow(), rule)
    arrays = []
    # The arrays travel beside the pickle, so tasks use them in place and build or copy nothing.
    frame = cloudpickle.dumps(built, protocol=5, buffer_callback=arrays.append)
    shared = texts.sparkSession.sparkContext.broadcast((frame, arrays))

    def of_slices(slices: Iterable[pa.Array]) -> Iterator[pa.Array]:
        indexes = pickle.loads(shared.value[0], buffers=shared.value[1])
        return (leaks_of_texts(piece.to_pylist(), indexes) for piece in slices)

    matched = texts.select(
        "key", in_slices(of_slices, col("text"), _LEAKS).alias("leaks")
    )
    leaks = materialize(matched.select("key", inline("leaks")), "block-leaks")
    shared.unpersist()
    return leaks
