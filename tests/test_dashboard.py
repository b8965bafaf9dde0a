"""Tests for selection filters, binning and the end-to-end dashboard."""

import random

import pandas as pd
import pytest

from scentboard.jobs.dashboard import open_dashboard, refresh_dashboard
from scentboard.operators import distributions
from scentboard.operators.selection import Selection, filter_by_selections
from scentboard.sources.data_folder import DataFolder
from tests.support import rows
from tests.support.comparison import assert_rows, collect_sorted_rows


def make_searches_df(spark, values):
    return rows.make_dataframe(
        spark, "participants", [rows.search(**row) for row in values]
    )


@pytest.mark.parametrize("search_type", [None, "All"])
def test_selection_requires_search_type(search_type):
    with pytest.raises(ValueError):
        Selection(search_type)


def test_search_appears_once_per_matching_selection(spark):
    searches_df = make_searches_df(
        spark, [{"domare": "A, B"}, {"domare": "A", "klass": ""}]
    )
    selections = [
        Selection("total"),
        Selection("total", domare="A"),
        Selection("total", klass=""),
    ]
    matched_df = filter_by_selections(searches_df, selections).select(
        "selection_no", "search_id"
    )
    assert_rows(matched_df, [(1, 1), (1, 2), (2, 2), (3, 2)])


def test_histogram_bin_widths_are_round_numbers(spark):
    ranges = {
        "same": (7, 7),
        "ten": (0, 10),
        "eleven": (3, 14),
        "big": (5, 506),
        "all": (0, 2**62),
    }
    values = [
        {"typ_av_sok": name, "fel": bound}
        for name, bounds in ranges.items()
        for bound in bounds
    ]
    histogram_df = distributions.compute_histogram(
        make_searches_df(spark, values), "fel"
    )
    expected_widths = {"same": 1, "ten": 1, "eleven": 2, "big": 100, "all": 5 * 10**17}
    assert (
        dict(collect_sorted_rows(histogram_df, "typ_av_sok", "bin_width"))
        == expected_widths
    )


def test_time_bins_match_pandas_cut(spark):
    rng = random.Random(5)
    times = {
        "spread": [round(rng.uniform(1, 400), 2) for _ in range(300)],
        "on the edges": [tenth / 10 for tenth in range(1, 12)],
        "equal": [5.0, 5.0],
        "zero": [0.0],
    }
    values = [
        {"typ_av_sok": k, "tid": t, "poang": 1}
        for k, group in times.items()
        for t in group
    ]
    expected = []
    for name, group in times.items():
        bins, edges = pd.cut(pd.Series(group), bins=10, labels=False, retbins=True)
        for index, count in bins.value_counts().items():
            expected.append(
                (name, index + 1, float(edges[index]), float(edges[index + 1]), count)
            )
    binned_df = distributions.points_by_time_bin(
        make_searches_df(spark, values), min_searches=1
    )
    assert_rows(binned_df.drop("label", "avg_points"), expected)


def test_time_bin_labels_have_enough_precision_to_distinguish_edges(spark):
    times = [("wide", 1.0), ("wide", 100.5), ("narrow", 1.0), ("narrow", 1.5)]
    values = [
        {"typ_av_sok": name, "tid": seconds, "poang": 1} for name, seconds in times
    ]
    binned_df = distributions.points_by_time_bin(
        make_searches_df(spark, values), min_searches=1
    )
    expected_labels = ["(1, 11]", "(91, 100]", "(1.00, 1.05]", "(1.45, 1.50]"]
    assert_rows(binned_df.select("label"), zip(expected_labels))


def test_start_bins_round_down_and_means_round_half_even(spark):
    placements = {0: [1] * 5, 4: [2] * 11 + [3] * 9, 5: [2] * 9 + [3] * 11, 40: [1] * 4}
    values = [
        {"start_position": k, "placering": p}
        for k, group in placements.items()
        for p in group
    ]
    binned_df = distributions.placement_by_start_bin(make_searches_df(spark, values))
    assert_rows(
        binned_df.select("start_binned", "avg_placement"),
        [(-3, 1.0), (1, 2.4), (5, 2.6)],
    )


def test_dog_report_applies_only_type_and_class_filters(spark, tmp_path):
    def make_competition(event_date, class_name, search_type, *dogs):
        entries = [
            {"dog_full_name": dog, "dog_breed": search_type, "points": 10}
            for dog in dogs
        ]
        return rows.record(
            "u",
            rows.result_set(search_type, *entries),
            datum=event_date,
            klass=class_name,
        )

    records = [
        make_competition("2024-01-01", "NW2", "total", "", "Tor"),
        make_competition("2024-02-01", "NW1", "total", "Tor", "Rex"),
        make_competition("2024-03-01", "NW1", "Fordon", "Tor"),
    ]
    files_df = rows.make_dataframe(
        spark, "result_files", [rows.result_file(0, records)]
    )
    folder = DataFolder(spark, str(tmp_path), files_df)
    table_dir = str(tmp_path / "searches")

    view = refresh_dashboard(
        folder, table_dir, Selection("total", klass="NW1", hundras="total")
    )
    assert_rows(view.dogs_on_offer(), [(1, "Tor", 1), (2, "Rex", 1)])
    assert_rows(
        view.panels()["dog"], [("Tor", "Fordon", 10.0, 1), ("Tor", "total", 10.0, 1)]
    )
    recent_df = view.recent_searches().select("recent_no", "datum")
    assert_rows(recent_df, [(1, "2024-03-01"), (2, "2024-02-01")])
    classes_df = view.filter_choices().where("field = 'klass'").drop("field")
    assert_rows(classes_df, [("NW2", 1, 2), ("NW1", 2, 3)])

    assert (
        open_dashboard(spark, table_dir, Selection("total")).panels()["dog"].isEmpty()
    )
    assert (
        open_dashboard(spark, table_dir, Selection("total"), "Tor")
        .dog_searches()
        .count()
        == 3
    )
