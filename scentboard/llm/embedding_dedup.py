"""Find near-duplicate embeddings using product quantisation with an exact cosine rerank.

Identical vectors are first deduplicated into one node. Each node is encoded into one inverted list
and probes the lists that could contain a neighbour (see ``product_quantiser``). Neighbouring lists
form task-sized regions, and a node is shuffled once to each region it probes, however many lists it
probes there. A region's members and queries are compared in tiles of bounded size, so a skewed
region is split across many tasks. A tile emits link counts and a spanning forest, never the pairs.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from scentboard.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    map_in_slices,
    flatten_binary_array,
    runs,
)
from scentboard.llm.forest import UnionFind
from scentboard.llm.product_quantiser import Quantiser
from scentboard.operators.components import with_connected_component
from scentboard.operators.skew import skew_safe_join
from scentboard.sources.scratch import (
    discard,
    materialize,
    materialize_with_metrics,
    materialize_tidily,
)

# Batch sizes: the vectors encoded or queried at a time, and the members they are compared with.
_BLOCK_ROWS, _MEMBER_ROWS = 256, 4096
# Total number of vector elements on one side of a tile, unless the layout overrides it.
_MAX_TILE_ELEMENTS = 1 << 22
# k-means needs several training points per centroid.
_SAMPLE_ROWS_PER_LIST = 8

_CELL_COLUMNS = ("label", "dims", "region")
_DIGEST_COLUMNS = ("digest_high", "digest_low")
_INDEX_ENTRY_TYPE = (
    "struct<home: long, codes: binary, error: double, probes: array<long>>"
)
_TILE_RESULT_SCHEMA = "node long, root long, links long"


@dataclass(frozen=True)
class IndexLayout:
    """Index tuning parameters, which affect the cost of the search but never its result.

    There is one inverted list per ``list_rows`` distinct vectors, limited by the sample size.
    The quantiser is fitted on at most ``sample_rows`` vectors collected to the driver; increase it
    as the corpus grows. Each code represents ``subspace_dims`` dimensions. A tile has up to about
    ``tile_rows`` members and as many queries; by default, roughly 16 MB of each.
    """

    list_rows: int = 4096
    sample_rows: int = 16384
    subspace_dims: int = 8
    tile_rows: int | None = None


def embedding_groups(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    layout: IndexLayout = IndexLayout(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
) -> DataFrame:
    """Link vectors whose cosine similarity, in double precision, is at least ``min_cosine``.

    Returns each row's id, ``n_links`` (the number of other rows linked directly), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether that is its own id). With
    ``label_column``, only rows with the same label are compared.

    A row has no links if its label is null, or its vector is null, empty, zero, or has a null or
    non-finite element. Vectors of different lengths never link. Duplicate rows link to each other,
    and are all kept if they have the smallest id. A null id is kept only if its group has no
    non-null id. Other columns are ignored, and empty input produces an empty result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1")
    input_df = vectors.select(
        col(id_column).alias("id"),
        (col(label_column) if label_column else lit(0)).alias("label"),
        col(vector_column).alias("vector"),
    )
    is_valid = (
        col("label").isNotNull()
        & forall("vector", lambda x: F.abs(x) < math.inf)
        & exists("vector", lambda x: x != 0)
    )
    # Join rows back to their node on a 128-bit digest, so the vectors are shuffled only once.
    digest = {name: xxhash64(lit(name), "label", "vector") for name in _DIGEST_COLUMNS}
    invalid_df = input_df.filter(~is_valid.eqNullSafe(True)).select(
        "id", lit(0).cast("long").alias("n_links"), col("id").alias("component_id")
    )

    def compute_groups() -> DataFrame:
        copies = count("*").alias("copies")
        first_id = F.min("id").alias("first_id")
        distinct_df = (
            input_df.filter(is_valid).groupBy("label", "vector").agg(copies, first_id)
        )
        nodes_df, metrics = materialize_with_metrics(
            distinct_df.withColumns({"node": monotonically_increasing_id(), **digest}),
            "distinct-vectors",
            count=count("*"),
        )
        if not metrics["count"]:
            return invalid_df
        components_df = _assign_components(
            *_run_similarity_search(nodes_df, metrics["count"], min_cosine, layout)
        )
        keyed_df = (
            input_df.filter(is_valid).withColumns(digest).select("id", *_DIGEST_COLUMNS)
        )
        joined_df = skew_safe_join(
            keyed_df, components_df, *_DIGEST_COLUMNS, how="left"
        )
        coalesced_columns = nvl("n_links", lit(0)), nvl("component_id", "id")
        return invalid_df.union(joined_df.select("id", *coalesced_columns))

    groups_df = materialize_tidily(
        vectors.sparkSession, "embedding-groups", compute_groups
    )
    is_canonical = col("id").eqNullSafe(col("component_id")).alias("kept")
    return groups_df.select(
        col("id").alias(id_column), "n_links", "component_id", is_canonical
    )


def _assign_components(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return the digest, ``n_links`` and ``component_id`` of each node with a link or duplicate."""
    link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links")
    degrees_df = nodes_df.join(link_counts_df, "node", "left").select(
        "node", *_DIGEST_COLUMNS, "first_id", n_links
    )
    linked_df = with_connected_component(
        degrees_df.filter(col("n_links") > 0), "node", links_df["node", "root"]
    )
    components_df = materialize(linked_df, "components")
    min_ids_df = components_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_safe_join(components_df, min_ids_df, "component").select(
        *_DIGEST_COLUMNS, "n_links", "component_id"
    )


def _run_similarity_search(
    nodes_df: DataFrame, num_nodes: int, min_cosine: float, layout: IndexLayout
) -> tuple[DataFrame, DataFrame]:
    """Return the index, which replaces the materialized nodes, and the per-tile results.

    The results have a row per tile and linked node, with its ``links`` count and ``root`` there.
    """
    quantiser = _fit_quantiser(nodes_df, num_nodes, layout)
    worker = _SearchWorker(
        nodes_df.sparkSession.sparkContext.broadcast(vars(quantiser)), min_cosine
    )
    entry = map_in_slices(worker.index, col("vector"), _INDEX_ENTRY_TYPE)
    index_df = materialize(
        nodes_df.withColumns({"entry": entry, "dims": F.size("vector")}), "index"
    )
    discard(nodes_df)
    num_lists, dims = quantiser.centroids.shape
    tile_rows = layout.tile_rows or _MAX_TILE_ELEMENTS // dims + 1
    tiles = _assign_tiles(
        _assign_regions(index_df, num_lists, tile_rows), tile_rows
    ).groupBy(*_CELL_COLUMNS, "tile")
    return index_df, materialize(
        tiles.applyInArrow(lambda tile: worker.link(tile), _TILE_RESULT_SCHEMA), "links"
    )


def _fit_quantiser(
    nodes_df: DataFrame, num_nodes: int, layout: IndexLayout
) -> Quantiser:
    sample_hash = xxhash64("label", "vector")
    # Downsample first so that each task does not send a full sample to the final sort.
    downsampled_df = nodes_df.filter(
        pmod(sample_hash, lit(num_nodes)) < 2 * layout.sample_rows
    )
    sample = (
        downsampled_df.orderBy(sample_hash)
        .limit(layout.sample_rows)
        .select("vector")
        .toArrow()["vector"]
    )
    num_lists = (
        min(num_nodes // layout.list_rows, len(sample) // _SAMPLE_ROWS_PER_LIST) + 1
    )
    return Quantiser.fit(
        list(map(_l2_normalise, sample.to_numpy())), num_lists, layout.subspace_dims
    )


def _assign_regions(index_df: DataFrame, num_lists: int, tile_rows: int) -> DataFrame:
    """Return one row per node and probed ``region``. A region has about ``tile_rows / 2`` nodes."""
    num_regions = least(ceil(2 * count("*") / tile_rows), lit(num_lists)).alias(
        "regions"
    )
    region_counts_df = index_df.groupBy("label", "dims").agg(num_regions)
    large_labels_df = materialize(
        region_counts_df.filter(col("regions") > 1), "large-labels"
    )

    def get_region(list_id: Column) -> Column:
        return floor(list_id * nvl("regions", lit(1)) / num_lists)

    probed_region = explode(array_distinct(transform("entry.probes", get_region)))
    probes_df = skew_safe_join(
        index_df, large_labels_df, "label", "dims", how="left"
    ).withColumn("region", probed_region)
    is_home_region = (col("region") == get_region(col("entry.home"))).alias("at_home")
    entry_columns = "entry.home", "entry.codes", "entry.error"
    return probes_df.select(
        *_CELL_COLUMNS, "node", "vector", "copies", *entry_columns, is_home_region
    )


def _assign_tiles(probes_df: DataFrame, tile_rows: int) -> DataFrame:
    """Partition each region into a member-by-query grid of tiles; most regions need only one."""
    is_home_region = col("at_home")
    grids_df = probes_df.groupBy(*_CELL_COLUMNS).agg(
        greatest(ceil(count_if(is_home_region) / tile_rows), lit(1)).alias(
            "member_chunks"
        ),
        ceil(count("*") / tile_rows).alias("query_chunks"),
    )
    skewed_df = materialize(grids_df.filter(col("query_chunks") > 1), "crowded-lists")
    grid_columns = ["member_chunks", "query_chunks"]
    joined_df = skew_safe_join(probes_df, skewed_df, *_CELL_COLUMNS, how="left").fillna(
        1, grid_columns
    )
    member_salt = pmod(xxhash64("node"), "member_chunks")
    query_salt = pmod(xxhash64("node"), "query_chunks")

    def get_tile_id(member_chunk: Column, query_chunk: Column) -> Column:
        return member_chunk * col("query_chunks") + query_chunk

    def get_chunk_ids(count_column: str) -> Column:
        return sequence(lit(0), col(count_column) - 1)

    query_tiles = transform(
        get_chunk_ids("member_chunks"), lambda chunk: get_tile_id(chunk, query_salt)
    )
    member_tiles = transform(
        get_chunk_ids("query_chunks"), lambda chunk: get_tile_id(member_salt, chunk)
    )
    tiles = when(is_home_region, array_union(query_tiles, member_tiles)).otherwise(
        query_tiles
    )
    roles = {
        "is_member": is_home_region
        & (floor(col("tile") / col("query_chunks")) == member_salt),
        "is_query": col("tile") % col("query_chunks") == query_salt,
    }
    return (
        joined_df.withColumn("tile", explode(tiles))
        .withColumns(roles)
        .drop("at_home", *grid_columns)
    )


@dataclass(frozen=True)
class _SearchWorker:
    """The indexing and linking steps that run on executors."""

    quantiser: Broadcast
    min_cosine: float

    @property
    def radius(self) -> float:
        """The Euclidean distance between unit vectors whose cosine similarity is ``min_cosine``."""
        return math.sqrt(2 - 2 * self.min_cosine)

    def index(self, slices: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """Yield the inverted list, codes, quantisation error and probes of each vector."""
        quantiser = Quantiser(**self.quantiser.value)
        for block in (
            block for vectors in slices for block in _split_by_dimension(vectors)
        ):
            unit_vectors = _l2_normalise(_matrix(block))
            list_ids, codes, errors = quantiser.encode(unit_vectors)
            probes = quantiser.probes(unit_vectors, list_ids, self.radius)
            fields = {
                "home": list_ids,
                "codes": to_binary_array(
                    codes.ravel(), np.arange(0, codes.size + 1, codes.shape[1])
                ),
                "error": errors,
                "probes": pa.ListArray.from_arrays(
                    lengths_to_offsets(probes.sum(1)), probes.nonzero()[1]
                ),
            }
            yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def link(self, tile: pa.Table) -> pa.Table:
        """Count the links of a tile's nodes, and reduce them to a spanning forest."""
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        forest = UnionFind(len(nodes))
        link_counts = np.zeros(len(nodes), np.int64)
        for members, queries in self._linked_pairs(tile):
            np.add.at(link_counts, members, copies[queries])
            np.add.at(link_counts, queries, copies[members])
            forest.link(members, queries)
        result = pa.table(
            {"node": nodes, "root": nodes[forest.roots()], "links": link_counts}
        )
        return result.filter(link_counts > 0)

    def _linked_pairs(self, tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        quantiser = Quantiser(**self.quantiser.value)
        nodes, list_ids, errors = (
            tile[name].to_numpy() for name in ("node", "home", "error")
        )
        codes = flatten_binary_array(tile["codes"])[0].reshape(len(nodes), -1)
        vectors = _rescale_vectors(_matrix(tile["vector"].combine_chunks()))
        norms = np.linalg.norm(vectors, axis=1)
        unit_vectors = vectors / norms[:, None]
        for list_id, members, queries in self._meetings(quantiser, tile, unit_vectors):
            encoded_members = codes[members], errors[members]
            is_candidate = quantiser.shortlist(
                unit_vectors[queries], list_id, *encoded_members, self.radius
            )
            rows = np.flatnonzero(is_candidate.any(axis=1))
            columns = np.flatnonzero(is_candidate.any(axis=0))
            left = members[rows]
            right = queries[columns]
            is_candidate = is_candidate[np.ix_(rows, columns)]
            # Nodes that probe each other's list are paired twice; count each pair only once.
            query_list_ids, inverse = np.unique(list_ids[right], return_inverse=True)
            is_mutual = quantiser.probes(
                unit_vectors[left], list_ids[left], self.radius, query_list_ids
            )
            is_candidate &= (nodes[left, None] < nodes[right]) | ~is_mutual[:, inverse]
            cosines = (
                vectors[left] @ vectors[right].T / (norms[left, None] * norms[right])
            )
            pairs = np.nonzero(is_candidate & (cosines >= self.min_cosine))
            yield left[pairs[0]], right[pairs[1]]

    def _meetings(
        self, quantiser: Quantiser, tile: pa.Table, unit_vectors: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each inverted list in a tile with batches of its members and probing queries."""
        list_ids = tile["home"].to_numpy()
        members, queries = (
            np.flatnonzero(tile[role]) for role in ("is_member", "is_query")
        )
        for list_batch in _pieces(np.unique(list_ids[members]), _BLOCK_ROWS):
            for query_batch in _pieces(queries, _MEMBER_ROWS):
                probes = quantiser.probes(
                    unit_vectors[query_batch],
                    list_ids[query_batch],
                    self.radius,
                    list_batch,
                )
                for list_id, probe_mask in zip(list_batch, probes.T):
                    member_batches = _pieces(
                        members[list_ids[members] == list_id], _MEMBER_ROWS
                    )
                    yield from product(
                        [list_id],
                        member_batches,
                        _pieces(query_batch[probe_mask], _BLOCK_ROWS),
                    )


def _pieces(items: np.ndarray, size: int) -> list[np.ndarray]:
    return [items[start : start + size] for start in range(0, len(items), size)]


def _split_by_dimension(vectors: pa.ListArray) -> Iterator[pa.ListArray]:
    _, offsets = runs(vectors.value_lengths().to_numpy())
    offsets = np.union1d(offsets, np.arange(0, len(vectors), _BLOCK_ROWS))
    return (vectors[start:end] for start, end in zip(offsets[:-1], offsets[1:]))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by powers of two to avoid overflow or underflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
