"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from scentboard.llm.queries import VOCABULARY_FILE, get_tokenizer_path
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    junk,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support.comparison import assert_rows, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = prose("item", 20)
PASSAGE = prose("passage", 60)
CLEAN_TEXTS = {n: prose(n, 300) for n in range(60)}
TEXTS = {
    **CLEAN_TEXTS,
    **{n: junk(n, 300) for n in range(60, 90)},
    100: CLEAN_TEXTS[0],
    101: CLEAN_TEXTS[1].replace(" ", "\n"),
    102: f"{prose(102, 300)} {PASSAGE}",
    103: f"{PASSAGE} {prose(103, 300)}",
    104: f"{prose(104, 300)} {ITEM}",
}


def documents(spark, texts):
    rows = [
        (doc_id, text, "xx", None, text and len(text) or None) for doc_id, text in texts
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents(spark, TEXTS.items()),
        "labels": table(
            spark, [(n, int(n < 60)) for n in range(90)], "doc_id long, quality int"
        ),
        "benchmark": table(spark, [(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_pipeline_applies_all_stages_and_drops_intermediate_tables(
    spark, folder, scratch_tables
):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(VOCABULARY_FILE)))
    rows = corpus_pipeline.run(spark, folder).collect()
    expected = CLEAN_TEXTS | {102: f"{prose(102, 300)} ", 103: prose(103, 300)}
    assert sorted(
        (row.doc_id, tokenizer.decode(row.token_ids)) for row in rows
    ) == list(expected.items())
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)
    assert len(scratch_tables()) == 1


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    text = prose("odd", 30)
    long_text = prose("long", 3000)
    rows = [(1, None), (2, ""), (None, long_text), (3, text), (3, text)]
    extra_columns = ("score", "n_words", "n_removed", "item_id", "token_ids", "decoded")
    docs = with_conflicting_columns(documents(spark, rows), *extra_columns)
    result = stage(spark, docs, folder)
    if name == "bpe_encoding":
        assert_rows(
            result.select("doc_id", "round_trip"), [(row[0], True) for row in rows]
        )
    else:
        assert result.columns == docs.columns
        expected_by_stage = {
            "quality_classifier": rows[2:],
            "simhash_near_dedup": [rows[0], *rows[2:4]],
        }
        expected = collect_sorted_rows(
            documents(spark, expected_by_stage.get(name, rows))
        )
        assert_rows(
            result, [(*row, *CONFLICTING_COLUMNS, *extra_columns) for row in expected]
        )
    assert stage(spark, docs.drop("n_chars").limit(0), folder).collect() == []


def test_drops_documents_containing_only_repeated_passages(spark, folder):
    passage = prose("shared", 40)
    docs = documents(spark, [(1, passage), (2, f"{passage} more")])
    cleaned = corpus_pipeline.cut_repeated_passages(spark, docs, folder)
    assert_rows(cleaned.select("doc_id", "text", "n_chars"), [(2, "more", 4)])
