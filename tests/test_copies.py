"""Tests for detecting duplicate searches without shuffling unique rows."""

import pytest

from scentboard.operators import picking
from scentboard.operators.copies import split_duplicate_candidates
from scentboard.operators.repair import repair_searches
from scentboard.sources.inputs import read_searches
from tests.support import rows
from tests.support.comparison import assert_rows


@pytest.mark.parametrize("batch_words", [picking.BATCH_WORDS, 1])
@pytest.mark.parametrize("is_stored", [True, False])
def test_split_preserves_all_rows_and_finds_all_duplicates(
    spark, tmp_path, monkeypatch, is_stored, batch_words
):
    monkeypatch.setattr(picking, "BATCH_WORDS", batch_words)
    duplicate_rows = [
        (None, "a"),
        (1, "a"),
        (2, "b"),
        (2, "b"),
        (3 << 20, None),
        (4 << 20, None),
    ]
    unique_rows = [(i << 14, str(i)) for i in range(300, 600)]
    df = spark.createDataFrame(duplicate_rows + unique_rows, "id bigint, value string")
    if is_stored:
        df.write.parquet(f"{tmp_path}/table")
        df = spark.read.parquet(f"{tmp_path}/table")
    candidates_df, unique_df = split_duplicate_candidates(df, ["value"], "id")
    assert_rows(candidates_df, duplicate_rows)
    assert_rows(unique_df, unique_rows)


def test_repair_groups_only_duplicate_candidates_and_handles_hash_collisions(
    spark, tmp_path, scratch_tables
):
    # Hashing skips nulls, so the first three searches have the same hash.
    colliding_rows = [rows.search(poang=7), rows.search(fel=7), rows.search(poang=7)]
    unique_rows = [rows.search(comp_id=i) for i in range(4, 500)]
    tables_dir = rows.write_tables(tmp_path, participants=colliding_rows + unique_rows)
    repaired_df = repair_searches(read_searches(spark, tables_dir))
    expected = [(1, 2), (2, 1), *((i, 1) for i in range(4, 500))]
    assert_rows(repaired_df.select("search_id", "copies"), expected)
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert (
        max(
            spark.read.parquet(f"{checkpoint_dir}/{name}").count()
            for name in scratch_tables()
        )
        == 2
    )
