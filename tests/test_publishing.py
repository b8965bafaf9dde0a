"""Test commit markers: readers never see an interrupted write, and a retry supersedes it."""

import pytest
from pyspark.sql.functions import col

from scentboard.jobs import archive, publishing
from scentboard.jobs.loading import load_searches
from scentboard.schemas import LOADED_SEARCH_SCHEMA
from scentboard.sources import filesystem, result_files
from scentboard.sources.data_folder import DataFolder
from scentboard.sources.inputs import read_table
from scentboard.sources.table import Table
from tests.support import rows
from tests.support.comparison import assert_rows
from tests.support.settings import stopping_before_a_mark

RUN_NAME = "competition_results_20260101_020000"


def records(spark, *urls):
    return rows.make_dataframe(
        spark, "competitions", [rows.stored(rows.record(url)) for url in urls]
    )


def test_uncommitted_run_files_are_never_read_or_modified(spark, tmp_path):
    folder = DataFolder(spark, str(tmp_path))
    for attempt in ("first", "second"):
        with stopping_before_a_mark():
            folder.save_records(records(spark, attempt), RUN_NAME)
        assert (folder.sources(), folder.parsed_data_set(RUN_NAME)) == ([], None)
        with pytest.raises(FileNotFoundError):
            folder.read_records([RUN_NAME])
    uncommitted_files = {path: path.read_bytes() for path in tmp_path.rglob("part-*")}
    assert len(uncommitted_files) >= 2

    folder.save_records(records(spark, "third"), RUN_NAME)
    committed_df = result_files.explode_records(folder.parsed_results())
    assert_rows(committed_df.select("url", "written_at"), [("third", rows.at(2))])
    assert_rows(folder.read_keys("url string"), [("third", RUN_NAME)])
    assert {path: path.read_bytes() for path in uncommitted_files} == uncommitted_files
    with pytest.raises(FileExistsError):
        folder.save_records(records(spark, "fourth"), RUN_NAME)


def test_table_version_is_unchanged_until_commit(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    table.upsert(spark.range(1))
    with stopping_before_a_mark():
        table.upsert(spark.range(1, 5))
    assert (table.version(), table.read().count()) == (0, 1)
    table.upsert(spark.range(2))
    assert_rows(table.read(), [(0,), (0,), (1,)])


def test_input_tables_are_unreadable_until_committed(spark, tmp_path):
    archive_dir = f"{tmp_path}/archive"
    tables_dir = f"{tmp_path}/tables"
    empty_results = DataFolder(spark, f"{tmp_path}/data").parsed_results()
    archive.merge_new(empty_results, archive_dir, records(spark, "a", "b"))
    with stopping_before_a_mark("competitions"):
        publishing.publish_tables(spark, archive_dir, tables_dir)
    with pytest.raises(FileNotFoundError):
        read_table(spark, tables_dir, "competitions")
    publishing.publish_tables(spark, archive_dir, tables_dir)
    assert_rows(
        read_table(spark, tables_dir, "competitions").select("url"), [("a",), ("b",)]
    )


def test_publishing_writes_directly_to_final_path(spark, tmp_path):
    with filesystem.publishing(spark, f"{tmp_path}/new") as output_dir:
        assert output_dir == f"{tmp_path}/new"
        assert filesystem.list_committed_names(spark, str(tmp_path)) == []
    assert filesystem.list_committed_names(spark, str(tmp_path)) == ["new"]


def test_stale_writer_cannot_overwrite_newer_commit(spark, tmp_path):
    path = f"{tmp_path}/new"
    with pytest.raises(OSError, match="another job"), filesystem.publishing(
        spark, path
    ):
        newer_path = filesystem.publish(
            spark, spark.range(3).write.format("parquet"), path
        )
    assert filesystem.resolve_read_path(spark, path) == newer_path != path


def test_publish_does_not_overwrite_unmanaged_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            filesystem.publish(spark, spark.range(1).write.format("parquet"), str(path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_dog_lookup_skips_non_matching_row_groups(spark, tmp_path, configure):
    def count_scanned_rows(searches_df):
        matches_df = searches_df.filter(col("stamtavlenamn") == "Dog 7919").select(
            "poang"
        )
        assert matches_df.collect() == [(1,)]
        scan = matches_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    entries = [
        {"dog_full_name": f"Dog {n * 7919 % 20_000}", "points": n}
        for n in range(20_000)
    ]
    file = rows.result_file(0, [rows.record("u", rows.result_set("total", *entries))])
    folder = DataFolder(
        spark, f"{tmp_path}/data", rows.make_dataframe(spark, "result_files", [file])
    )
    # Force many row groups, each with more distinct names than fit in its dictionary page.
    configure({"parquet.block.size": "50000", "parquet.dictionary.page.size": "500"})
    loaded_df = load_searches(folder, f"{tmp_path}/filtered").searches
    baseline_table = Table(spark, f"{tmp_path}/plain", LOADED_SEARCH_SCHEMA)
    baseline_table.replace(loaded_df)
    assert (
        count_scanned_rows(loaded_df)
        < 4000
        < 15_000
        < count_scanned_rows(baseline_table.read())
    )
