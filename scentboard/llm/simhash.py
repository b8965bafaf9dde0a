"""Detect near-duplicate documents with SimHash, using pivot distance tables to find matching pairs.

Fingerprints are deduplicated first, then partitioned into cells of a few thousand, and a
``PivotTable`` finds the matching pairs in each cell. A cell skewed by a large cluster of near
duplicates is split into tiles. There are two partitioning strategies, and both guarantee that every
matching pair shares a cell:

- By default, a fingerprint is assigned to one cell per blocking mask. The masks are chosen so that
  two matching fingerprints agree under at least one. They widen as the corpus grows, which keeps
  the cost close to linear.
- Alternatively, cells are split by distance to pivots, overlapping by the search radius. Distances
  to a pivot concentrate around 32, so each overlap replicates about 30% of the rows, and the
  replication factor grows slightly faster than the square root of the fingerprint count. This is
  only suitable for small corpora.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    ceil,
    col,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from scentboard.llm.batches import map_in_slices
from scentboard.llm.forest import UnionFind
from scentboard.llm.pivot_table import FINGERPRINT_BITS, PivotTable, generate_pivots
from scentboard.llm.rows import (
    document_key,
    packed,
    unpack_row_with_results,
    to_utf8_bytes,
)
from scentboard.operators.components import with_connected_component
from scentboard.operators.skew import skew_safe_join
from scentboard.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_tidily,
)

HASH_SEED = 42

# Candidate pivots for splitting cells; each split adds one bit to the cell id.
_CANDIDATE_PIVOTS = generate_pivots(40, lot=2).view(np.int64).tolist()


@dataclass(frozen=True)
class SimHashConfig:
    """Matching criteria and partitioning settings for near-duplicate detection.

    Documents match if the fingerprints of their ``shingle_words``-word shingles differ in at most
    ``max_distance`` bits. The other settings only affect performance: the number of ``pivots``, the
    mean cell size (``cell_rows``), and the size above which a cell is split (``tile_rows``). Cells
    are defined by ``build_blocking_masks``, or by ``choose_pivot_splits`` if ``bit_blocks`` is off.
    """

    shingle_words: int = 3
    max_distance: int = 3
    pivots: int = 32
    cell_rows: int = 2048
    tile_rows: int = 16384
    bit_blocks: bool = True

    def __post_init__(self):
        if min(self.shingle_words, self.pivots, self.cell_rows, self.tile_rows) < 1:
            raise ValueError(
                "shingle_words, pivots, cell_rows and tile_rows must be at least 1"
            )
        if not 0 <= self.max_distance < FINGERPRINT_BITS:
            raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")


def compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Compute the SimHash of a text as eight little-endian bytes.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
    words forms a single shingle; a text with no words has a fingerprint of zero.
    """
    words = text.lower().split()
    shifted = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, FINGERPRINT_BITS)
    return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2).tobytes()


def fingerprint(text_column: str, shingle_words: int = 3) -> Column:
    """Return the SimHash of the full text as a signed 64-bit integer, or zero for null."""

    def fingerprint_slices(slices: Iterable[pa.Array]) -> Iterator[pa.Array]:
        for texts in slices:
            buffer = b"".join(
                compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
            )
            yield pa.array(np.frombuffer(buffer, "<i8"))

    return map_in_slices(fingerprint_slices, to_utf8_bytes(text_column), "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest non-null id in the row's connected component, or null if all
    its ids are null. Null and empty texts have a fingerprint of zero and are matched like any
    other. Long texts are not truncated. Duplicate rows each produce an output row. Other columns
    are ignored, and an empty input produces an empty result.
    """
    return _with_canonical_key(docs, settings, id_column, text_column).select(
        col("key.id").alias(id_column),
        "fingerprint",
        col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with ties broken by text hash. Among rows with the same id
    and text, the choice is arbitrary.
    """
    groups = _with_canonical_key(docs, settings, id_column, text_column)
    canonical_keys = groups.filter(col("key") == col("keeper")).select("key").distinct()
    rows = packed(docs, key=document_key(id_column, text_column))
    # The join casts the computed key to the stored key's type. Grouping by the stored (left) key
    # therefore reuses the join's partitioning, so the texts are shuffled only once.
    return unpack_row_with_results(
        canonical_keys.join(rows, "key").dropDuplicates(["key"])
    )


def choose_pivot_splits(
    fingerprints: DataFrame, count: int, settings: SimHashConfig
) -> list[tuple[int, int]]:
    """Choose ``(pivot, threshold)`` splits that reduce cells to the target size.

    The threshold is the largest distance on the near side of a split. Splits are chosen from the
    full distance histograms, starting with those that prune the most candidate pairs.
    """
    if count <= settings.cell_rows:
        return []
    distances = posexplode(array(*map(_hamming_distance, _CANDIDATE_PIVOTS)))
    histograms = np.zeros((len(_CANDIDATE_PIVOTS), FINGERPRINT_BITS + 1))
    for pivot, distance, row_count in (
        fingerprints.select(distances).groupBy(1, 2).count().collect()
    ):
        histograms[pivot, distance] = row_count / count
    near = histograms.cumsum(axis=1)
    far = 1 - np.pad(near, [(0, 0), (settings.max_distance, 0)])[:, : near.shape[1]]
    pair_fractions = near**2 + far**2
    splits = []
    cell_rows = count
    for pivot in pair_fractions.min(axis=1).argsort():
        best = pivot, int(pair_fractions[pivot].argmin())
        if cell_rows > settings.cell_rows and pair_fractions[best] < 0.95:
            splits.append((_CANDIDATE_PIVOTS[pivot], best[1]))
            cell_rows *= pair_fractions[best] / (near[best] + far[best])
    return splits


def _hamming_distance(pivot: int) -> Column:
    return bit_count(col("fingerprint").bitwiseXOR(pivot))


def _assign_pivot_cells(
    fingerprints: DataFrame, count: int, settings: SimHashConfig
) -> DataFrame:
    assignments = fingerprints.select("fingerprint", lit(0).cast("long").alias("cell"))
    near = 2 * col("cell")
    far = 2 * col("cell") + 1
    for pivot, threshold in choose_pivot_splits(fingerprints, count, settings):
        cells = when(_hamming_distance(pivot) > threshold, array(far))
        cells = cells.when(
            _hamming_distance(pivot) > threshold - settings.max_distance,
            array(near, far),
        )
        assignments = assignments.withColumn(
            "cell", explode_outer(cells.otherwise(array(near)))
        )
    return assignments


def build_blocking_masks(count: int, settings: SimHashConfig) -> list[int]:
    """Build bit masks such that any two matching fingerprints agree under at least one.

    The bits are divided into blocks, and a matching pair differs in at most ``max_distance`` of
    them. Each mask omits one combination of that many blocks (Manku, Jain and Das Sarma, "Detecting
    near-duplicates for web crawling", 2007). More blocks give more masks, but wider ones. The block
    count is chosen to minimize the candidate pairs among ``count`` fingerprints.
    """
    radius = settings.max_distance

    def estimate_candidates(num_blocks: int) -> float:
        cardinality = 2 ** (FINGERPRINT_BITS * (num_blocks - radius) / num_blocks)
        return math.comb(num_blocks, radius) * max(
            count / cardinality, settings.cell_rows
        )

    num_blocks = min(range(radius + 1, FINGERPRINT_BITS + 1), key=estimate_candidates)
    blocks = [
        sum(1 << bit for bit in range(i, FINGERPRINT_BITS, num_blocks))
        for i in range(num_blocks)
    ]
    return [sum(selected) for selected in combinations(blocks, num_blocks - radius)]


def _assign_mask_cells(
    fingerprints: DataFrame, count: int, settings: SimHashConfig
) -> DataFrame:
    masks = build_blocking_masks(count, settings)
    cell_count = len(masks) * count // settings.cell_rows + 1
    cells = [
        pmod(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)), lit(cell_count))
        for mask in np.array(masks, np.uint64).view(np.int64).tolist()
    ]
    cell = explode(array_distinct(array(*cells)))
    return fingerprints.select("fingerprint", cell.alias("cell"))


def find_near_duplicate_edges(
    fingerprints: DataFrame, count: int, settings: SimHashConfig
) -> DataFrame:
    """Find edges among ``count`` distinct fingerprints that preserve the match graph's components."""
    assign_cells = _assign_mask_cells if settings.bit_blocks else _assign_pivot_cells
    assignments = assign_cells(fingerprints, count, settings)

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        members = np.sort(tile["fingerprint"].to_numpy())
        table = PivotTable(
            members.view(np.uint64), settings.pivots, settings.max_distance
        )
        union_find = UnionFind(len(members))
        for left, right in table.close_pairs():
            union_find.link(left, right)
        roots = members[union_find.roots()]
        return pa.table({"fingerprint": members, "root": roots}).filter(
            members != roots
        )

    tiles = _assign_tiles(assignments, settings.tile_rows).groupBy("cell", "tile")
    return tiles.applyInArrow(find_tile_edges, "fingerprint long, root long")


def _assign_tiles(assignments: DataFrame, tile_rows: int) -> DataFrame:
    """Split oversized cells into chunks and create one tile per pair of chunks in a cell."""
    sizes = assignments.groupBy("cell").agg(
        ceil(F.count("*") * 2 / tile_rows).alias("chunks")
    )
    oversized = materialize(sizes.filter(col("chunks") > 2), "overfull-cells")
    rows = skew_safe_join(assignments, oversized, "cell", how="left").fillna(
        {"chunks": 2}
    )
    chunk = pmod(xxhash64("fingerprint"), "chunks")
    other_chunk = col("other")
    rows = rows.withColumn("other", explode(sequence(lit(0), col("chunks") - 1)))
    tile = least(chunk, other_chunk) * col("chunks") + greatest(chunk, other_chunk)
    return rows.filter(chunk != other_chunk).select(
        "cell", tile.alias("tile"), "fingerprint"
    )


def _with_canonical_key(
    docs: DataFrame, settings: SimHashConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its group's canonical key (``keeper``)."""

    def compute() -> DataFrame:
        keyed = docs.select(
            document_key(id_column, text_column).alias("key"),
            fingerprint(text_column, settings.shingle_words).alias("fingerprint"),
        )
        rows = materialize(keyed, "fingerprints")
        sort_key = struct(col("key.id").isNull().alias("nameless"), "key")
        distinct, metrics = materialize_with_metrics(
            rows.groupBy("fingerprint").agg(F.min(sort_key).alias("claim")),
            "distinct-fingerprints",
            count=F.count("*"),
        )
        edges = find_near_duplicate_edges(distinct, metrics["count"], settings)
        components = materialize(
            with_connected_component(distinct, "fingerprint", edges), "components"
        )
        canonical_keys = components.groupBy("component").agg(
            F.min("claim")["key"].alias("keeper")
        )
        lookup = skew_safe_join(
            components.drop("claim"), canonical_keys, "component"
        ).drop("component")
        return skew_safe_join(rows, lookup, "fingerprint")

    return materialize_tidily(docs.sparkSession, "near-duplicates", compute)
