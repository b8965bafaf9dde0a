"""The ledger must match the result of a full scan without rereading every file."""

import os

import pytest

from scentboard.operators import listings
from scentboard.sources import key_tables, result_files
from scentboard.sources.data_folder import DataFolder
from scentboard.sources.ledger import snapshot_folder
from tests.support import rows
from tests.support.comparison import assert_rows, get_executed_plan, collect_sorted_rows
from tests.support.settings import stopping_before_a_mark


@pytest.fixture
def folder(spark, tmp_path):
    return DataFolder(spark, str(tmp_path / "the club's [data]"))


def write_result_file(folder, hours, *ids):
    file = rows.result_file(hours, [rows.record(f"?arr={comp_id}") for comp_id in ids])
    os.makedirs(folder.path, exist_ok=True)
    with open(
        path := f"{folder.path}/{file['file_name']}", "w", encoding="utf-8"
    ) as handle:
        handle.write(file["file_text"])
    return path


def links(spark, count):
    return spark.range(count).selectExpr("concat('?page=r&arr=', id) AS url")


def assert_collected_ids(snapshot, expected_ids):
    links_df = links(snapshot.folder.spark, 60)
    uncollected_df = listings.filter_uncollected(links_df, snapshot.ids_for(links_df))
    assert {
        int(comp_id) for (comp_id,) in collect_sorted_rows(uncollected_df, "comp_id")
    } == set(range(60)) - set(expected_ids)
    assert_rows(snapshot.url_count(), [(len(set(expected_ids)),)])


def test_reads_only_new_and_modified_files(spark, folder):
    unchanged_path = write_result_file(folder, 0, 1, 2)
    _ = write_result_file(folder, 1, 2, 3)
    removed_path = write_result_file(folder, 2, 4)
    # The truncated file is synthetic test data.
    os.truncate(write_result_file(folder, 3, 5), 9)
    snapshot_folder(folder).remember()

    # Zero out the file but preserve its size and mtime, so a reread would flag it as unreadable.
    original_stat = os.stat(unchanged_path)
    os.truncate(unchanged_path, 0)
    os.truncate(unchanged_path, original_stat.st_size)
    os.utime(unchanged_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    snapshot = snapshot_folder(folder)
    assert not snapshot.loose_sources
    assert_collected_ids(snapshot, [1, 2, 3, 4])
    assert_rows(
        result_files.unreadable(snapshot.files).select("written_at"), [(rows.at(3),)]
    )

    write_result_file(folder, 1, 30)
    write_result_file(folder, 3, 5)
    os.remove(removed_path)
    for _ in range(2):
        snapshot = snapshot_folder(folder)
        assert_collected_ids(snapshot, [1, 2, 30, 5])
        snapshot.remember()
    assert result_files.unreadable(snapshot.files).isEmpty()


def test_small_runs_do_not_rewrite_or_shuffle_large_ledger_segment(
    spark, folder, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(key_tables, "KEYS_PER_BUCKET", 4)
    write_result_file(folder, 0, *range(40))
    snapshot_folder(folder).remember()
    for comp_id in (39, 41, 42):
        run_df = rows.make_dataframe(
            spark, "competitions", [rows.record(f"?arr={comp_id}")]
        )
        folder.save_records(run_df, f"competition_results_{comp_id}")
        snapshot_folder(folder).remember()
    snapshot = snapshot_folder(folder)
    assert [(int(segment.name), segment.records) for segment in snapshot.volumes] == [
        (0, 40),
        (3, 3),
    ]
    assert_collected_ids(snapshot, [*range(40), 41, 42])

    plan = get_executed_plan(snapshot.ids_for(links(spark, 9)))
    assert plan.count("Bucketed: true") == 2
    for join_plan in plan.split("SortMergeJoin")[1:]:
        assert "Exchange" not in join_plan.split("FileScan")[0].rpartition("Sort [")[2]
    assert spark.catalog.listTables() == []


def test_interrupted_commit_has_no_effect_and_imported_files_are_not_indexed(
    spark, folder
):
    write_result_file(folder, 0, 1)
    imported_df = rows.make_dataframe(
        spark, "result_files", [rows.result_file(1, [rows.record("?arr=2")])]
    )
    folder_with_imports = DataFolder(spark, folder.path, imported_df)
    with stopping_before_a_mark():
        snapshot_folder(folder_with_imports).remember()
    assert snapshot_folder(folder).volumes == []
    snapshot_folder(folder_with_imports).remember()
    assert_collected_ids(snapshot_folder(folder_with_imports), [1, 2])
    assert_collected_ids(snapshot_folder(folder), [1])
