"""Streaming results must match the batch results, regardless of row order and batching."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from scentboard.jobs.loading import load_searches
from scentboard.plans.catalog import load_sql
from scentboard.sources.data_folder import DataFolder
from scentboard.sources.inputs import stream_table
from scentboard.sources.table import Table
from scentboard.streaming.catalog import start_stream
from scentboard.streaming.crawl import start_current_pages_stream
from scentboard.streaming.results import ingest_data_folder
from tests.support import rows
from tests.support.comparison import assert_rows, collect_sorted_rows, run_sql
from tests.support.messy_tables import MessyTableGenerator
from tests.support.settings import stopping_before_a_mark

CURRENT_FETCHES_SQL = """
    SELECT * FROM result_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1"""

# Each stream's reference SQL query and its static (non-streaming) input tables.
STREAMS = {
    "searches": (load_sql("load_participants_table"), ()),
    "standings": (load_sql("stream_dog_standings"), ()),
    "crawl-queue": (load_sql("stream_new_competitions"), ("result_files",)),
    "current-pages": (CURRENT_FETCHES_SQL, ()),
    "readiness": (load_sql("stream_competition_readiness"), ("subpage_records",)),
    "fetch-health": (load_sql("stream_fetch_health"), ()),
}


def write_input_part(tmp_path, table_name, part_index, table_rows):
    rows.write_part(
        tmp_path / f"in/{table_name}.parquet/{part_index}.parquet",
        table_name,
        table_rows,
    )


def start(spark, tmp_path, name, interval=None):
    return start_stream(
        spark, name, str(tmp_path / "in"), str(tmp_path / "out"), interval
    )


def uncommit_last_batch(tmp_path, batch_id):
    """Delete a batch's checkpoint commit files to simulate a crash between write and commit."""
    commit_files = list(tmp_path.glob(f"out/**/commits/*{batch_id}*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_with_late_rows_duplicates_and_replay(
    spark, tmp_path, name
):
    sql, static_tables = STREAMS[name]
    tables = MessyTableGenerator(seed=3).all()
    for table_rows in tables.values():
        random.Random(0).shuffle(table_rows)

    for batch_id in range(3):
        for table_name, table_rows in tables.items():
            if table_name not in static_tables:
                write_input_part(
                    tmp_path, table_name, batch_id, table_rows[batch_id::3]
                )
            elif batch_id == 0:
                write_input_part(tmp_path, table_name, batch_id, table_rows)
        result_df = start(spark, tmp_path, name).finish()
        if batch_id == 1:
            uncommit_last_batch(tmp_path, batch_id)

    columns, expected = run_sql(sql, rows.write_tables(tmp_path / "whole", **tables))
    assert expected
    assert_rows(result_df.select(*columns), expected)


def test_small_batches_neither_read_nor_rewrite_a_large_table(spark, tmp_path):
    def process_available_files():
        fetches_df = stream_table(
            spark, str(tmp_path / "in"), "result_pages", files_per_batch=1
        )
        return start_current_pages_stream(fetches_df, str(tmp_path / "out")).finish()

    rng = random.Random(0)
    pages = [rows.fetch(str(n), rng.randbytes(200).hex(), hours=1) for n in range(5000)]
    write_input_part(tmp_path, "result_pages", 0, pages)
    process_available_files()
    initial_files = {
        path: path.read_bytes() for path in tmp_path.glob("out/*/*.parquet")
    }
    # Zero out the files so that any read of the large initial commit fails.
    for path, content in initial_files.items():
        path.write_bytes(bytes(len(content)))
    for n in range(1, 41):
        write_input_part(
            tmp_path, "result_pages", n, [rows.fetch(str(n), "new", hours=2 * (n % 2))]
        )
    process_available_files()
    new_files = set(tmp_path.glob("out/*/*.parquet")) - initial_files.keys()
    assert (
        sum(path.stat().st_size for path in new_files)
        < sum(map(len, initial_files.values())) / 10
    )

    for path, content in initial_files.items():
        path.write_bytes(content)
    current_df = process_available_files()
    assert len({path.rsplit("/", 1)[0] for path in current_df.inputFiles()}) < 32
    assert (current_df.count(), current_df.filter("html = 'new'").count()) == (5000, 20)


def test_batch_that_fails_before_commit_is_reprocessed(spark, tmp_path, monkeypatch):
    def compute_and_fail(_table, updates_df, version):
        updates_df.collect()
        raise InterruptedError(version)

    write_input_part(tmp_path, "participants", 0, [rows.search(poang=10)])
    start(spark, tmp_path, "standings").finish()
    write_input_part(
        tmp_path, "participants", 1, [rows.search(poang=10), rows.search(poang=20)]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "upsert", compute_and_fail)
        start(spark, tmp_path, "standings").finish()
    standings_df = start(spark, tmp_path, "standings").finish()
    assert_rows(standings_df.select("searches", "avg_points"), [(2, 15.0)])


def test_rejects_table_and_checkpoint_version_mismatch(spark, tmp_path):
    write_input_part(tmp_path, "participants", 0, [rows.search()])
    (tmp_path / "out/0000000005-snapshot").mkdir(parents=True)
    (tmp_path / "out/0000000005-snapshot/_SUCCESS").touch()
    with pytest.raises(StreamingQueryException, match="does not follow version 5"):
        start(spark, tmp_path, "standings").finish()


def test_running_stream_can_be_read_between_batches(spark, tmp_path):
    write_input_part(
        tmp_path, "subpage_records", 0, [rows.subpage_record("", ("a", ""), ("b", ""))]
    )
    write_input_part(
        tmp_path,
        "result_pages",
        0,
        [rows.fetch("a", "", hours=5), rows.fetch("b", None)],
    )
    stream = start(spark, tmp_path, "readiness", interval="1 second")
    try:
        stream.queries[0].processAllAvailable()
        assert_rows(stream.read(), [(1, 2, 1, None)])
        write_input_part(
            tmp_path,
            "result_pages",
            1,
            [rows.fetch("a", "", 1), rows.fetch("b", "", 2)],
        )
        stream.queries[0].processAllAvailable()
        assert_rows(stream.read(), [(1, 2, 2, rows.at(2))])
    finally:
        stream.stop()


def test_unreadable_files_are_quarantined_with_their_text(spark, tmp_path):
    # The truncated file is synthetic test data.
    truncated_file = rows.result_file(1, '[{"url":')
    ignored_file = {**truncated_file, "file_name": "notes.txt"}
    write_input_part(
        tmp_path,
        "result_files",
        0,
        [rows.result_file(0, []), truncated_file, ignored_file],
    )
    assert start(spark, tmp_path, "searches").finish().isEmpty()
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine")),
        [tuple(truncated_file.values())],
    )


def test_ingests_single_files_and_committed_runs_from_data_folder(spark, tmp_path):
    def run_ingestion():
        return ingest_data_folder(folder, str(tmp_path / "out")).finish()

    def make_records(points):
        return [rows.record("u", rows.result_set("total", {"points": points}))] * 2

    folder = DataFolder(spark, str(tmp_path))
    assert_rows(run_ingestion(), [])
    result_file = rows.result_file(0, make_records(1))
    (tmp_path / result_file["file_name"]).write_text(result_file["file_text"], "utf-8")
    run_df = rows.make_dataframe(spark, "competitions", make_records(2))
    with stopping_before_a_mark():
        folder.save_records(run_df, "competition_results_2")
    assert_rows(run_ingestion().select("poang"), [(1,), (1,)])
    folder.save_records(run_df, "competition_results_2")
    assert_rows(run_ingestion().select("poang"), [(1,), (1,), (2,), (2,)])
    uncommit_last_batch(tmp_path, 1)
    assert_rows(
        run_ingestion(),
        collect_sorted_rows(load_searches(folder, str(tmp_path / "loaded")).searches),
    )


def test_starting_stream_does_not_modify_session_config(spark, tmp_path):
    write_input_part(tmp_path, "participants", 0, [rows.search()])
    original_conf = spark.conf.getAll
    start(spark, tmp_path, "standings").finish()
    assert spark.conf.getAll == original_conf
