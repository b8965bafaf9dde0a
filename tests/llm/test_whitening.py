"""Test spectrum slicing and whitening against NumPy's dense eigensolver."""

import math

import numpy as np
import pytest

from scentboard.llm import queries
from scentboard.llm.spectrum import count_eigenvalues_above, leading_eigenpairs
from scentboard.llm.whitening import (
    Moments,
    Whitening,
    fit_whitening,
    identity_error,
    compute_moments,
    whiten,
)
from tests.llm.corpus import CONFLICTING_COLUMNS, table, with_conflicting_columns
from tests.support.comparison import assert_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [None] * 12,
    [math.nan] * 12,
    [0.0] * 11 + [-math.inf],
    [1.0, 2.0],
]


def make_matrix_with_spectrum(eigenvalues, seed=0):
    basis, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues), len(eigenvalues)))
    )
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


def dense_solution(points, n_components):
    centred = points - points.mean(axis=0)
    eigvals, eigvecs = np.linalg.eigh(centred.T @ centred / len(points))
    top_eigvals = eigvals[::-1][:n_components]
    eigvecs = eigvecs[:, ::-1][:, :n_components]
    eigvecs = eigvecs * np.sign(
        eigvecs[np.abs(eigvecs).argmax(axis=0), range(n_components)]
    )
    return centred @ eigvecs / np.sqrt(top_eigvals), top_eigvals / eigvals.sum()


def test_inertia_counts_eigenvalues_above_shift():
    rng = np.random.default_rng(1)
    for size in (1, 2, 3, 9, 40):
        base_matrix = make_matrix_with_spectrum(rng.normal(size=size), size)
        zero_diagonal_matrix = base_matrix - np.diag(np.diag(base_matrix))
        for matrix in (base_matrix, zero_diagonal_matrix):
            for shift in (0.0, *rng.normal(size=20)):
                assert (
                    count_eigenvalues_above(matrix, shift)
                    == (np.linalg.eigvalsh(matrix) > shift).sum()
                )


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(2, 1, 64),
        10.0 ** -np.arange(12),
        [5, 5, 5, 2, 2, 1, 1, 1, 1, 1],
        [1 + 2e-9, 1 + 1e-9, 1, 1 - 1e-12, 1 - 1.01e-12, 1 - 1.011e-12, 0.5, 0.1],
        [3e200, 2e200, 0, 0],
        [7],
    ],
)
def test_leading_eigenpairs_handles_clustered_repeated_and_zero_eigenvalues(values):
    expected = np.array([value for value in values if value][:8])
    for matrix in [
        np.diag(np.array(values, float)),
        *(make_matrix_with_spectrum(values, s) for s in range(8)),
    ]:
        eigvals, eigvecs = leading_eigenpairs(matrix, 8)
        assert eigvals == pytest.approx(expected, abs=1e-13 * expected[0], rel=0)
        assert np.abs(eigvecs @ eigvecs.T - np.eye(len(eigvals))).max() < 1e-14
        assert (
            np.abs(eigvecs @ matrix - eigvals[:, None] * eigvecs).max()
            < 1e-13 * expected[0]
        )


def test_whitening_with_large_offset_matches_dense_solution(spark, like_a_cluster):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) + 1e7
    points[200:] = points[0]
    base_df = table(
        spark, enumerate(points.tolist() + INVALID_VECTORS), VECTORS_SCHEMA
    ).repartition(7)
    vectors_df = with_conflicting_columns(base_df, "whitened", "vector", "pos", "col")
    model = fit_whitening(vectors_df, 5)
    result = whiten(vectors_df, model).orderBy("vec_id").collect()

    expected, explained_ratio = dense_solution(points, 5)
    assert np.array([row["whitened"] for row in result[:300]]) == pytest.approx(
        expected, abs=1e-7
    )
    assert [row["whitened"] for row in result[300:]] == [None] * len(INVALID_VECTORS)
    assert (model.count, model.explained) == (300, pytest.approx(explained_ratio))
    assert [result[0][name] for name in CONFLICTING_COLUMNS] == list(
        CONFLICTING_COLUMNS
    )
    assert identity_error(whiten(vectors_df, model), model) < 1e-10
    assert identity_error(whiten(vectors_df.filter("vec_id < 20"), model), model) > 0.1


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([None], [None]),
        ([[0.1, 0.7]] * 3, [[]] * 3),
        ([[0.0, 0.0, 5.0], [2.0, 2.0, 5.0]], [[-1.0], [1.0]]),
    ],
)
def test_drops_zero_variance_components(spark, vectors, expected):
    vectors_df = table(spark, [(None, vector) for vector in vectors], VECTORS_SCHEMA)
    result = [
        row["whitened"]
        for row in whiten(vectors_df, fit_whitening(vectors_df, 8)).collect()
    ]
    assert result == [vector and pytest.approx(vector) for vector in expected]


def test_report_is_exact_in_fixed_point(spark, tmp_path):
    embeddings = np.random.default_rng(3).normal(size=(60, 12))
    vectors = [*embeddings.tolist(), *INVALID_VECTORS, [-1e30] * 12]
    table(spark, enumerate(vectors), VECTORS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    points = np.floor(1024 * embeddings).astype(np.int64) + 100_000
    deviations = ((60 * points - points.sum(axis=0)) ** 2).sum(axis=1).tolist()
    whitened, explained_ratio = (array.tolist() for array in dense_solution(points, 8))
    expected = [
        (
            vec_id,
            component + 1,
            60,
            deviations[vec_id],
            whitened[vec_id][component],
            explained_ratio[component],
            0.0,
        )
        for vec_id in range(60)
        for component in range(8)
    ]
    assert_rows(queries.whitened_embeddings(spark, str(tmp_path)), expected)


def test_report_is_empty_for_empty_table(spark, tmp_path):
    table(spark, [], VECTORS_SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("count", [0, 1, 50])
def test_reloaded_model_whitens_new_vectors_identically(spark, tmp_path, count):
    points = np.random.default_rng(5).normal(size=(count + 5, 12)).tolist()
    model = fit_whitening(table(spark, enumerate(points[:count]), VECTORS_SCHEMA), 4)
    model.save(spark, path := str(tmp_path / "fit"))
    loaded_model = Whitening.load(spark, path)
    np.testing.assert_equal(vars(loaded_model), vars(model))

    unseen_df = table(
        spark, enumerate([*points[count:], *INVALID_VECTORS]), VECTORS_SCHEMA
    )
    expected, actual = (
        whiten(unseen_df, m)["vec_id", "whitened"].collect()
        for m in (model, loaded_model)
    )
    assert actual == expected
    with pytest.raises(FileExistsError):
        model.save(spark, path)


def test_merging_saved_batch_moments_matches_full_fit(spark, tmp_path):
    points = np.random.default_rng(6).integers(-99, 99, size=(90, 12))
    points[60:] += np.arange(12) * 40
    # At this magnitude, a double can only represent the mean to the nearest 1/8.
    shifted_points = points + 10**15
    total_moments = Moments(0, (), np.zeros((0, 0)))
    for batch_id, batch in enumerate(
        [shifted_points[:60], shifted_points[:0], shifted_points[60:]]
    ):
        batch_df = table(
            spark, enumerate([*batch.tolist(), None]), "id long, embedding array<long>"
        )
        moments = compute_moments(batch_df)
        moments.save(spark, path := f"{tmp_path}/{batch_id}")
        loaded_moments = Moments.load(spark, path)
        np.testing.assert_equal(vars(loaded_moments), vars(moments))
        total_moments += loaded_moments

    model = total_moments.fit(5)
    expected, explained_ratio = dense_solution(points, 5)
    assert (model.count, model.sums) == (90, tuple(shifted_points.sum(axis=0)))
    assert model.explained == pytest.approx(explained_ratio, rel=1e-12)
    whitened = (
        (points - points.mean(axis=0)) @ model.components.T / np.sqrt(model.variances)
    )
    assert whitened == pytest.approx(expected, abs=1e-10)


def test_adding_moments_with_mismatched_dimensions_raises():
    with pytest.raises(ValueError, match="dimensions"):
        Moments(1, (1,), np.zeros((1, 1))) + Moments(1, (1, 2), np.zeros((2, 2)))
