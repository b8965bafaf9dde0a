"""Tests for incremental collection: skipping, retrying and resuming interrupted runs."""

import pytest

from scentboard.jobs import collection
from scentboard.jobs.collection import Crawl
from scentboard.operators.listings import Site
from scentboard.sources.data_folder import DataFolder
from tests.support import rows
from tests.support.comparison import assert_rows, collect_sorted_rows

SITE = Site("http://site", years=[2024], list_types=["alla"])
WITH_ID = "?page=r&arr=1"
LATE = "?page=r&arr=2"
WITHOUT_ID = "?page=r&tavling=3"


def total_page_url(link):
    return f"http://site/{link}&m=0"


def make_crawl(spark, links, failing=(), responses=()):
    listing = rows.response(
        "".join(f'<a href="{link}">2024-05-11 Ort TSM</a>' for link in links)
    )
    button_template = """<button onclick="location='{}&amp;m=0'">Visa total</button>"""
    competition_pages = [
        rows.fetch(f"http://site/{link}", button_template.format(link))
        for link in links
    ]
    result_pages = [
        rows.fetch(
            total_page_url(link),
            None if link in failing else "<ul><li>Hund: Åke</li></ul>",
        )
        for link in links
    ]
    return Crawl(
        rows.make_dataframe(spark, "listing_responses", [listing, *responses]),
        rows.make_dataframe(spark, "competition_pages", competition_pages),
        rows.make_dataframe(spark, "result_pages", result_pages),
    )


def collect_urls(records_df):
    return sorted(url for (url,) in collect_sorted_rows(records_df, "url"))


def read_folder_contents(path):
    return {file: file.read_bytes() for file in path.rglob("*") if file.is_file()}


@pytest.fixture
def folder(spark, tmp_path):
    return DataFolder(spark, str(tmp_path))


def test_next_run_skips_collected_ids_and_retries_other_links(
    spark, folder, tmp_path, caplog
):
    links = [WITH_ID, LATE, WITHOUT_ID]
    first_run = collection.collect(
        make_crawl(spark, links, failing=[LATE]), folder, rows.at(1), SITE
    )
    assert collect_urls(first_run.records) == [
        total_page_url(WITH_ID),
        total_page_url(WITHOUT_ID),
    ]
    assert_rows(first_run.summary, [(0, 3, 3, 3, 2, 1.0)])
    assert_rows(first_run.backlog, [(f"http://site/{LATE}", "page_failed", 1, 1)])
    assert "Skipped 1 competitions (page_failed)" in caplog.text
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "competition_results_20260101_010000",
        "index",
        "new_subpages_20260101_010000",
    ]

    contents_before = read_folder_contents(tmp_path)
    second_run = collection.collect(make_crawl(spark, links), folder, rows.at(2), SITE)
    assert collect_urls(second_run.records) == [
        total_page_url(LATE),
        total_page_url(WITHOUT_ID),
    ]
    assert contents_before.items() <= read_folder_contents(tmp_path).items()


def test_writes_nothing_without_new_competitions(spark, folder, tmp_path, caplog):
    # The truncated file and response are synthetic test data.
    for file in (
        rows.result_file(0, [rows.record("?arr=1&m=7")]),
        rows.result_file(1, "[{"),
    ):
        (tmp_path / file["file_name"]).write_text(file["file_text"], "utf-8")
    other_year_response = rows.response(f'<a href="{LATE}"></a>', list_year=2023)
    crawl = make_crawl(
        spark,
        [WITH_ID],
        responses=[rows.response("", response_text="{"), other_year_response],
    )

    contents_before = read_folder_contents(tmp_path)
    run = collection.collect(crawl, folder, rows.at(2), SITE)
    assert read_folder_contents(tmp_path) == contents_before
    assert run.records.isEmpty()
    assert_rows(run.summary, [(1, 1, 0, 0, 0, None)])
    assert_rows(run.work.unreadable_files.select("written_at"), [(rows.at(1),)])
    assert "Skipped 1 result files (unreadable)" in caplog.text
    assert "Skipped 1 listing responses (bad_json)" in caplog.text


def test_resuming_interrupted_run_is_idempotent(spark, folder, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    crawl = make_crawl(spark, [WITH_ID, WITH_ID, LATE, WITHOUT_ID], failing=[LATE])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFolder, "save_records", raise_interrupted)
        collection.collect(crawl, folder, rows.at(1), SITE)

    pending_df = collection.read_subpage_records(folder)
    resumed_run = collection.resume(pending_df, crawl.result_pages, folder, rows.at(2))
    assert collect_urls(resumed_run.records) == [
        *[total_page_url(WITH_ID)] * 2,
        total_page_url(WITHOUT_ID),
    ]

    repeated_run = collection.resume(pending_df, crawl.result_pages, folder, rows.at(2))
    assert collect_sorted_rows(repeated_run.records) == collect_sorted_rows(
        resumed_run.records
    )
    assert len(folder.runs("competition_results_")) == 1

    retry_run = collection.resume(
        pending_df, make_crawl(spark, [LATE]).result_pages, folder, rows.at(3)
    )
    assert collect_urls(retry_run.records) == sorted(
        [*collect_urls(resumed_run.records), total_page_url(LATE)]
    )
    assert retry_run.backlog.isEmpty()


def test_dry_run_writes_nothing(spark, folder, tmp_path):
    run = collection.run_dry_collection(
        make_crawl(spark, [WITH_ID, LATE], failing=[LATE]), folder, SITE
    )
    assert_rows(run.summary, [(0, 2, 2, 2, 1, 1.0)])
    assert not read_folder_contents(tmp_path)


def test_resume_reads_only_runs_containing_its_records(spark, folder):
    crawl = make_crawl(spark, [WITH_ID, LATE])
    for hours, link in enumerate([WITH_ID, LATE]):
        page = (total_page_url(link), "Visa total")
        record = rows.subpage_record("", page, main_url=link, saved_at=rows.at(hours))
        pending_df = rows.make_dataframe(spark, "subpage_records", [record])
        resumed_run = collection.resume(
            pending_df, crawl.result_pages, folder, rows.at(hours)
        )
    input_dirs = {path.split("/")[-2] for path in resumed_run.records.inputFiles()}
    assert input_dirs == {"competition_results_20260101_010000"}
    assert collect_urls(resumed_run.records) == [total_page_url(LATE)]
