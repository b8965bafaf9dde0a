"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from scentboard.llm.embedding_dedup import IndexLayout, embedding_groups
from scentboard.llm.product_quantiser import Quantiser
from tests.llm.corpus import table, with_conflicting_columns
from tests.llm.graphs import label_connected_components
from tests.support.comparison import assert_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_clustered_vectors(count: int, dims: int) -> np.ndarray:
    """Generate vectors with many cosine similarities near 0.98; a third belong to one cluster."""
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(count // 6, dims))
    cluster_ids = np.where(
        np.arange(count) % 3, rng.integers(0, len(centroids), count), 0
    )
    vectors = centroids[cluster_ids] + 0.14 * rng.normal(size=(count, dims))
    return (vectors * rng.uniform(0.1, 9, (count, 1))).astype(np.float32)


@pytest.mark.parametrize(
    "layout", [IndexLayout(), IndexLayout(40, 400, 4, tile_rows=60)]
)
def test_full_recall_without_duplicate_pairs(spark, layout):
    vectors = make_clustered_vectors(900, 30)
    vectors[800:] = vectors[:100]
    labels = np.arange(len(vectors)) % 2
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(900, dtype=bool)
    )
    component_ids = label_connected_components(len(vectors), np.argwhere(adjacency))
    assert adjacency.sum() > 5000
    rows = [(i, vector.tolist(), int(labels[i])) for i, vector in enumerate(vectors)]
    groups = embedding_groups(
        table(spark, rows, VECTORS_SCHEMA), 0.98, layout, label_column="label"
    )
    assert_rows(
        groups,
        [
            (i, int(adjacency[i].sum()), component_ids[i], component_ids[i] == i)
            for i in range(900)
        ],
    )


def test_index_prunes_most_inverted_lists_and_candidates():
    unit_vectors = np.random.default_rng(4).normal(size=(3000, 64))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    quantiser = Quantiser.fit(list(unit_vectors[:2000]), lists=64, subspace_dims=8)
    list_ids, codes, errors = quantiser.encode(unit_vectors)
    assert codes.shape == (3000, 8)
    assert quantiser.probes(unit_vectors, list_ids, radius=0.2).mean() < 0.2
    in_first_list = list_ids == 0
    assert (
        quantiser.shortlist(
            unit_vectors, 0, codes[in_first_list], errors[in_first_list], radius=0.2
        ).mean()
        < 0.01
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (None, [1e300, 0.0], 1),
        (2, [1e-300, 0.0], 1),
    ]
    rows += [
        (3, [1.0, 0.0], 2),
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], None),
        (6, [-1.0, 0.0], 1),
    ]
    rows += [(7, [1.0] * 99, 1), (8, [2.0] * 99, 1), (9, [1.0] * 9 + [-1.0] * 90, 1)]
    df = table(spark, rows, VECTORS_SCHEMA.replace("float", "double"))
    groups = embedding_groups(
        with_conflicting_columns(df, "vector", "kept"), label_column="label"
    )
    singletons = [(i, 0, i, True) for i in [*range(100, 112), 3, 4, 5, 6, 9]]
    first_group = [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (None, 3, 1, False),
        (2, 3, 1, False),
    ]
    assert_rows(groups, [*singletons, *first_group, (7, 1, 7, True), (8, 1, 7, False)])


def test_pair_at_threshold_matches_across_labels_without_label_column(spark):
    df = table(spark, [(1, [3.0, 4.0], 1), (2, [1.0, 0.0], None)], VECTORS_SCHEMA)
    assert_rows(
        embedding_groups(df, min_cosine=0.6), [(1, 1, 1, True), (2, 1, 1, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(table(spark, [], VECTORS_SCHEMA)).collect() == []
