"""Tests for the data folder inventory. All corrupt files are synthetic test data."""

import json
import os

import pytest

from scentboard.cli import main
from scentboard.jobs.inventory import inventory
from scentboard.jobs.salvage import salvage_records
from scentboard.sources.data_folder import DataFolder, run_name
from scentboard.sources.ledger import snapshot_folder
from scentboard.sources.result_files import RESULTS_PREFIX
from tests.support import rows
from tests.support.comparison import assert_rows


def make_json_array(*urls):
    return json.dumps([{"url": url} for url in urls], ensure_ascii=False).encode()


def write_files(folder, *contents):
    names = [
        f"{run_name(RESULTS_PREFIX, rows.at(i))}.json" for i in range(len(contents))
    ]
    for name, content in zip(names, contents):
        (folder / name).write_bytes(content)
    return names


@pytest.mark.parametrize("whole_file_bytes", [0, 1 << 20])
def test_inventory_reports_contribution_per_source(spark, tmp_path, whole_file_bytes):
    truncated_mid_character = make_json_array("?arr=1", "?arr=7", "?arr=8", "å")[:-4]
    names = write_files(
        tmp_path,
        truncated_mid_character,
        make_json_array("?arr=1", "?arr=1&again", "?arr=2", None),
        make_json_array("?arr=2", "no id"),
        make_json_array("?arr=2"),
        make_json_array("?arr=8", "?arr=9")[:-1],
        b"[]",
        b"",
    )
    expected = [
        ("unreadable", 0, 0, 0, 0, 2),
        ("read", 4, 2, 2, 1, 0),
        ("read", 2, 2, 1, 1, 0),
        ("read", 1, 1, 0, 0, 0),
        ("unreadable", 0, 0, 0, 0, 1),
        ("read", 0, 0, 0, 0, 0),
        ("unreadable", 0, 0, 0, 0, 0),
    ]
    inventory_df = inventory(
        DataFolder(spark, str(tmp_path), whole_file_bytes=whole_file_bytes)
    )
    assert_rows(
        inventory_df.drop("written_at"),
        [(name, *row) for name, row in zip(names, expected)],
    )


def test_salvaged_run_supersedes_corrupt_file_and_indexed_files_are_not_reread(
    spark, tmp_path
):
    valid_file, truncated_file = write_files(
        tmp_path, make_json_array("?arr=1"), make_json_array("?arr=2", "?arr=3")[:-1]
    )
    folder = DataFolder(spark, str(tmp_path))
    salvage_records(folder, rows.at(5))
    snapshot_folder(folder).remember()
    original_stat = (tmp_path / valid_file).stat()
    (tmp_path / valid_file).write_bytes(b"x" * original_stat.st_size)
    os.utime(
        tmp_path / valid_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
    )

    main(["audit", "--data", str(tmp_path), "--output", f"{tmp_path}/report"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/report").drop("written_at"),
        [
            (valid_file, "read", 1, 1, 1, 1, 0),
            (truncated_file, "unreadable", 0, 0, 0, 0, 0),
            (run_name(RESULTS_PREFIX, rows.at(5)), "read", 2, 2, 2, 2, 0),
        ],
    )


def test_run_with_malformed_line_is_partly_read(spark, tmp_path, scratch_tables):
    (run_dir := tmp_path / run_name(RESULTS_PREFIX, rows.at(1))).mkdir()
    (run_dir / "part-0.json").write_text('{"url": "?arr=1"}\n{"url": \n')
    (run_dir / "_SUCCESS").touch()
    inventory_df = inventory(DataFolder(spark, str(tmp_path)))
    assert_rows(
        inventory_df.drop("written_at"), [(run_dir.name, "partly_read", 1, 1, 1, 1, 0)]
    )
    assert len(scratch_tables()) == 1
