"""Test the compression-based quality classifier on unseen texts."""

import pytest

from scentboard.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    with_quality_score,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    junk,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support.comparison import assert_rows

LABELS_SCHEMA = "doc_id long, quality int"
DOCS = [(n, (prose if n % 4 else junk)(n, 120)) for n in range(200)]
QUALITY_LABELS = [(n, int(n % 4 > 0)) for n in range(200)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        table(spark, DOCS), table(spark, QUALITY_LABELS, LABELS_SCHEMA)
    )


def test_classifies_unseen_texts_and_preserves_columns(spark, model):
    good_rows = [(n, prose(-n, 80)) for n in range(1, 20)]
    bad_rows = [(-n, junk(-n, 80)) for n in range(1, 20)]
    docs = with_conflicting_columns(table(spark, good_rows + bad_rows), "score")
    assert_rows(
        drop_low_quality(docs, model),
        [(*row, *CONFLICTING_COLUMNS, "score") for row in good_rows],
    )


def test_scores_edge_case_texts_without_truncation(spark, model):
    text_with_junk_suffix = f"{prose(0, 2000)} {junk(0, 300_000)}"
    texts = [None, "", prose(0, 2000), prose(0, 2000), text_with_junk_suffix]
    docs = with_conflicting_columns(
        table(spark, [(None, text) for text in texts]), "score"
    )
    scores = [row.score for row in with_quality_score(docs, model).collect()]
    assert scores[0] == scores[1] == 0
    assert 1 >= scores[2] == scores[3] > scores[4] >= 0


def test_fit_ignores_invalid_and_duplicate_rows(spark, model):
    docs = DOCS * 2 + [
        (None, "no id"),
        (300, None),
        (301, ""),
        (302, "unsure"),
        (303, DOCS[1][1]),
    ]
    labels = QUALITY_LABELS * 2 + [
        (None, 0),
        (300, 0),
        (301, 0),
        (302, None),
        (303, 1),
        (999, 0),
    ]
    training_dfs = (table(spark, docs), table(spark, labels, LABELS_SCHEMA))
    assert (
        fit_quality_model(
            *(with_conflicting_columns(df, "label", "draw") for df in training_dfs)
        )
        == model
    )


def test_fit_respects_sample_limits_and_trains_on_small_sample(spark):
    training_dfs = table(spark, DOCS), table(spark, QUALITY_LABELS, LABELS_SCHEMA)
    small_model = fit_quality_model(*training_dfs, sample_rows=4, sample_bytes=3000)
    assert 0 < len(small_model.good_dictionary) <= 3010
    assert small_model.slope > 0


@pytest.mark.parametrize(
    "docs, marks", [([], QUALITY_LABELS), (DOCS, []), (DOCS, QUALITY_LABELS[1:4])]
)
def test_fit_returns_untrained_model_when_a_class_is_missing(spark, docs, marks):
    assert (
        fit_quality_model(table(spark, docs), table(spark, marks, LABELS_SCHEMA))
        == QualityModel()
    )


def test_untrained_model_keeps_all_rows(spark):
    assert_rows(drop_low_quality(table(spark, DOCS[:4]), QualityModel()), DOCS[:4])


def test_empty_input_returns_no_rows(spark, model):
    assert with_quality_score(table(spark, []), model).collect() == []


def test_model_round_trips_through_json(model):
    assert QualityModel.from_json(model.to_json()) == model
