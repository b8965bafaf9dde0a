"""Test the nightly update: record precedence, new record detection and interruption recovery."""

import pytest

from scentboard.jobs import nightly
from scentboard.jobs.archive import get_archive_table
from scentboard.jobs.collection import Crawl
from scentboard.operators.listings import Site
from scentboard.schemas import SEARCH_COLUMNS
from scentboard.sources.data_folder import DataFolder
from scentboard.sources.table import Table
from tests.support import rows
from tests.support.comparison import assert_rows, get_executed_plan
from tests.support.settings import stopping_before_a_mark

SITE = Site("http://site", years=[2024], list_types=["alla"])

# Competition 1 is archived, 2 is pending twice and also listed, and 3 is listed twice. Each page
# has ten entries for one dog, so the points identify which version was kept.
PAGES = {
    "1&v=listed": 1,
    "2&v=late": 2,
    "2&v=early": 90,
    "2&v=listed": 3,
    "3&v=a": 70,
    "3&v=b": 4,
}
LISTED_VERSIONS = ["1&v=listed", "2&v=listed", "3&v=a", "3&v=b"]
STANDINGS = [
    ("Rex", "total", 10, 0, 50.0, 2, 1),
    ("Åke", "total", 20, 20, 80.0, 1, None),
]


def total_page_url(version):
    return f"http://site/?page=r&arr={version}&m=0"


@pytest.fixture
def update(spark, tmp_path):
    links = [f"?page=r&arr={version}" for version in LISTED_VERSIONS]
    listing = rows.response(
        "".join(f'<a href="{link}">2024-05-11 Ort TSM</a>' for link in links)
    )
    button = """<button onclick="location='{}&m=0'">Visa total</button>"""
    competition_pages = [
        rows.fetch(f"http://site/{link}", button.format(link)) for link in links
    ]
    result_pages = [
        rows.fetch(
            total_page_url(version),
            f"<ul>{f'<li>Poäng: {points} Hund: Åke</li>' * 10}</ul>",
        )
        for version, points in PAGES.items()
    ]
    crawl = Crawl(
        rows.make_dataframe(spark, "listing_responses", [listing]),
        rows.make_dataframe(spark, "competition_pages", competition_pages),
        rows.make_dataframe(spark, "result_pages", result_pages),
    )
    archived = rows.result_set("total", *[{"dog_full_name": "Rex", "points": 50}] * 10)
    pending_records = [
        rows.subpage_record(
            "TSM", (total_page_url(version), "Visa total"), record_id=record_id
        )
        for record_id, version in [(8, "2&v=late"), (7, "2&v=early")]
    ]
    seed_tables = {
        "stored": rows.make_dataframe(
            spark, "competitions", [rows.stored(rows.record("?arr=1", archived))]
        ),
        "waiting": rows.make_dataframe(spark, "subpage_records", pending_records),
    }
    folder = DataFolder(spark, f"{tmp_path}/data")
    return lambda hour: nightly.update(
        crawl, folder, str(tmp_path), rows.at(hour), SITE, **seed_tables
    )


def test_update_adds_one_record_per_competition_and_rerun_adds_none(
    spark, tmp_path, update
):
    first_run = update(1)
    assert (first_run.resumed, first_run.collected, first_run.added) == (2, 4, 2)
    assert_rows(first_run.standings, STANDINGS)
    searches_table = nightly.get_published_searches_table(spark, str(tmp_path))
    assert searches_table.read().columns[4:] == list(SEARCH_COLUMNS)

    with stopping_before_a_mark("/searches/"):
        update(25)
    assert searches_table.read().count() == 30
    second_run = update(25)
    assert (second_run.resumed, second_run.collected, second_run.added) == (0, 0, 0)
    assert_rows(
        second_run.standings,
        [(*row[:3], 0, row[4], row[5], row[5]) for row in STANDINGS],
    )


def test_update_recovers_from_repeated_interruptions(spark, tmp_path, update):
    for step in (
        "results_20260101_010000",
        "results_20260101_010001",
        "records/0000000001",
    ):
        with stopping_before_a_mark(step):
            update(1)
    assert_rows(
        get_archive_table(spark, str(tmp_path)).read().select("merge_key"), [("1",)]
    )
    final_run = update(1)
    assert (final_run.resumed, final_run.collected, final_run.added) == (2, 4, 2)
    assert_rows(final_run.standings, STANDINGS)


def test_publishing_avoids_shuffle_and_sorts_before_exploding_entries(
    update, monkeypatch
):
    plans, original_replace = [], Table.replace

    def spy_replace(table, searches_df):
        plans.append(get_executed_plan(searches_df))
        original_replace(table, searches_df)

    monkeypatch.setattr(Table, "replace", spy_replace)
    assert_rows(update(1).standings, STANDINGS)
    [plan] = plans
    assert "Exchange" not in plan
    assert plan.index("Generate") < plan.index("Sort")
