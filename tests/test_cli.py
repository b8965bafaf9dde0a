"""End-to-end tests that run CLI commands in sequence, as an operator would."""

import pytest

from scentboard.cli import main
from scentboard.sources.inputs import read_table


@pytest.fixture
def run(spark, data_dir, tmp_path, capsys):
    def run_command(command):
        main(
            [
                arg.format(tables=data_dir / "sf0.001", out=tmp_path)
                for arg in command.split()
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_pipeline_runs_from_crawl_to_dashboard(run, tmp_path):
    assert "new_results" in run("collect --tables {tables} --data {out}/data --dry-run")
    assert not (tmp_path / "data").exists()
    run(
        "collect --tables {tables} --data {out}/data --run-at 2026-03-01T05:00:00+01:00"
    )
    assert (tmp_path / "data/competition_results_20260301_040000").is_dir()
    run("resume --tables {tables} --data {out}/data --stored-tables {tables}")
    load_output = run("load --data {out}/data --into {out}/flat")
    assert "Loaded 0" not in load_output
    assert "Loaded " + run("ingest --data {out}/data --into {out}/live") == load_output
    panels_output = run(
        "panels --data {out}/data --into {out}/flat --search-type total --no-reload"
    )
    assert "points_histogram" in panels_output and "Latest searches" in panels_output


def test_exported_archive_merges_back_without_duplicates(run):
    initial_output = run(
        "merge --data {out}/data --archive {out}/archive --stored-tables {tables}"
    )
    assert "competition_results_" in run("export --tables {tables} --data {out}/data")
    for job in ("merge", "upsert"):
        updated_output = run(job + " --data {out}/data --archive {out}/archive")
        assert updated_output.split(",")[0] == initial_output.split(",")[0]


def test_queries_run_on_published_archive(run, spark, tmp_path):
    run("upsert --data {out}/data --archive {out}/archive --stored-tables {tables}")
    for _ in range(2):
        run("publish --archive {out}/archive --tables {out}/tables")
    for name in ("competitions", "participants"):
        df = read_table(spark, str(tmp_path / "tables"), name)
        ids = sorted(row[0] for row in df.select(df.columns[0]).collect())
        assert ids and ids == list(range(1, len(ids) + 1))
    assert "Inomhus" in run("query class_performance --tables {out}/tables")


def test_validate_sample_explore_stream_and_query_commands(run, spark, tmp_path):
    assert "in quarantine" in run("validate --tables {tables} --into {out}/checked")
    assert "sample_competition_results" in run(
        "sample --tables {tables} --data {out} --size 3"
    )
    assert "preview" in run("explore --tables {tables}")
    assert "failure_share" in run(
        "stream fetch-health --tables {tables} --into {out}/health"
    )
    assert "top_dogs:" in run("queries")
    run("query overview_counts --tables {tables} --output {out}/overview")
    assert spark.read.parquet(str(tmp_path / "overview")).count() == 1


def test_show_history_rewind_and_scorecards_commands(run):
    run("sample --tables {tables} --data {out}/data --size 3")
    output = run(
        "show sample_competition_results --data {out}/data --search-type total"
    )
    assert "preview" in output and "points_histogram" in output
    with pytest.raises(SystemExit, match="not_found"):
        run("show other --data {out}/data --search-type total")
    run("history --data {out}/data --archive {out}/archive --stored-tables {tables}")
    assert "first" in run("rewind --archive {out}/archive --at 2030-01-01")
    assert "full_scores" in run("scorecards --tables {tables} --into {out}/cards")


def test_nightly_and_maintenance_commands(run):
    output = run("nightly --tables {tables} --data {out}/data --archive {out}/archive")
    assert output.startswith("0 records resumed") and "rank_before" in output
    assert [run("index --data {out}/data").split()[0] for _ in range(2)] == ["1", "0"]
    assert "too_soon" in run("pace --tables {tables} --delays 5 5 1 --silence 600")
    assert "different searches" in run("repair --tables {tables} --into {out}/repaired")
