"""Tests for loading a single dataset by name."""

import pytest

from scentboard.jobs import exploration, publishing
from scentboard.jobs.dashboard import open_data_set_dashboard
from scentboard.jobs.data_sets import open_data_set
from scentboard.operators.selection import Selection
from scentboard.plans.catalog import load_sql
from scentboard.plans.dashboard.queries import open_named_dataset
from scentboard.sources.data_folder import DataFolder
from tests.support import rows
from tests.support.comparison import assert_rows, collect_sorted_rows, run_sql


def competition(url, *points):
    entries = [{"dog_full_name": "Oregistrerad", "points": score} for score in points]
    return rows.record(url, rows.result_set("total", *entries))


def test_sample_dashboard_and_exploration_exclude_other_data_sets(spark, tmp_path):
    folder = DataFolder(spark, str(tmp_path))
    records = [rows.stored(competition(url, 10, 30)) for url in "abc"]
    stored_df = rows.make_dataframe(spark, "competitions", records)
    publishing.export_snapshot(stored_df, folder)
    name = publishing.export_sample(stored_df, folder, size=2).name

    data_set, view = open_data_set_dashboard(folder, name, Selection("total"))
    assert (data_set.status, data_set.record_count) == ("loaded", 2)
    assert_rows(view.panels()["dog"], [("Oregistrerad", "total", 20.0, 4)])
    sizes_df = exploration.explore(data_set.records, view.dog).filter(
        "section = 'size'"
    )
    assert_rows(sizes_df.select("item", "n"), [("competitions", 2), ("searches", 4)])
    preview_df = exploration.preview_searches(data_set.records, 3)
    assert collect_sorted_rows(preview_df, "row_no", "poang") == [
        (1, 10),
        (2, 30),
        (3, 10),
    ]


@pytest.mark.parametrize(
    ("name", "status", "count"),
    [
        ("my [own] data.txt", "loaded", 1),
        ("none.json", "loaded", 0),
        ("cut-off.json", "unreadable", None),
        ("empty.json", "unreadable", None),
        ("damaged", "unreadable", None),
        ("unfinished", "not_found", None),
        ("*.json", "not_found", None),
        ("damaged/part-0.json", "not_found", None),
        ("", "not_found", None),
    ],
)
def test_open_data_set_is_all_or_nothing(spark, tmp_path, name, status, count):
    # The corrupt files are synthetic test data.
    contents = {
        "my [own] data.txt": '[{"url": "å"}]',
        "none.json": "[]",
        "cut-off.json": '[{"url": "a"}, {',
        "empty.json": "",
        "damaged/part-0.json": '{"url": "a"}\n{"url": \n',
        "damaged/_SUCCESS": "",
        "unfinished/part-0.json": '{"url": "a"}\n',
    }
    for path, text in contents.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text(text, "utf-8")
    data_set = open_data_set(DataFolder(spark, str(tmp_path)), name)
    assert (data_set.status, data_set.record_count) == (status, count)
    assert (data_set.records is None) == (count is None)


def test_panels_match_loading_each_data_set_in_isolation(spark, tmp_path):
    archived = [competition("a", 5, 95), competition("a", 50)]
    latest = [competition("b", *[7] * 10)]
    files = [rows.result_file(0, [competition("c", 1)]), rows.result_file(1, latest)]
    stored_records = map(rows.stored, archived)
    tables_dir = rows.write_tables(
        tmp_path, competitions=stored_records, result_files=files
    )

    expected = [("absent", "status", "not_found", None, None)]
    for label, records in {
        "snapshot": archived,
        "sample": archived[:1],
        "latest": latest,
    }.items():
        isolated_dir = rows.write_tables(
            tmp_path / label, result_files=[rows.result_file(0, records)]
        )
        _, panels = run_sql(load_sql("dashboard_refresh"), isolated_dir)
        expected += [
            (label, *row) for row in [("status", "loaded", len(records), None), *panels]
        ]
    assert_rows(open_named_dataset(spark, tables_dir), expected)


def test_data_set_statuses_for_empty_tables(spark, tmp_path):
    status_df = open_named_dataset(spark, rows.write_tables(tmp_path)).filter(
        "panel = 'status'"
    )
    loaded = [(label, "loaded", 0) for label in ("snapshot", "sample")]
    missing = [(label, "not_found", None) for label in ("latest", "absent")]
    assert_rows(status_df.select("dataset", "label", "n"), loaded + missing)
