"""Query tests with small synthetic inputs and hand-computed results: ties, nulls and boundaries.

Query planning dominates the runtime on tables this small, so the checks run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from scentboard.plans.catalog import get_all_queries
from tests.support import rows
from tests.support.comparison import assert_rows
from tests.support.rows import (
    at,
    fetch,
    record,
    response,
    result_file,
    result_set,
    stored,
)

EXAMPLES = {}


def example(tables_and_result):
    """Register a function returning input tables and expected rows. Its name must match the query."""
    EXAMPLES[tables_and_result.__name__] = tables_and_result
    return tables_and_result


def searches(count=1, dog="Rex", sok="total", **overrides):
    return [rows.search(stamtavlenamn=dog, typ_av_sok=sok, **overrides)] * count


def make_participants_input(*row_lists):
    return {"participants": sum(row_lists, [])}


def archive(*records):
    return {"competitions": [stored(competition) for competition in records]}


@example
def top_dogs():
    tables = make_participants_input(
        *(searches(10, dog, poang=50) for dog in ["Åke", *"aZFEDCBA", ""]),
        searches(9, "Best", poang=100)
        + searches(2, "Best", poang=45)
        + searches(1, "Best"),
        searches(9, "Few", poang=100)
        + searches(3, "Few")
        + searches(9, "Few", "Fordon", poang=99),
    )
    tied_rows = [
        (rank, dog, 50.0, 10) for rank, dog in enumerate(["", *"ABCDEFZa"], start=2)
    ]
    return tables, [(1, "Best", 90.0, 11), *tied_rows]


@example
def top_dogs_per_selection():
    tables = make_participants_input(
        searches(10, "A", klass="", poang=10) + searches(5, "A", klass="All", poang=40),
        searches(9, "B", typ="TEM", poang=20)
        + searches(1, "B", poang=20)
        + searches(4, "B"),
    )
    return tables, [
        ("total", "TSM", "", 1, "A", 10.0, 10),
        ("total", "All", "", 1, "A", 10.0, 10),
        ("total", "TSM", "All", 1, "A", 20.0, 15),
        ("total", "All", "All", 1, "A", 20.0, 15),
        ("total", "All", "All", 2, "B", 20.0, 10),
        ("total", "All", "NW1", 1, "B", 20.0, 10),
    ]


@example
def time_buckets():
    times = [None, 0.0, 0.01, 30.0, 30.0, 30.01, 60.0, 120.0, 120.01, 300.0, 300.01]
    return make_participants_input(
        *(searches(tid=time) for time in times), searches(sok="", tid=9000.0)
    ), [
        ("total", 1, "<30s", 3),
        ("total", 2, "30-60s", 2),
        ("total", 3, "1-2min", 1),
        ("total", 4, "2-5min", 2),
        ("total", 5, ">5min", 1),
        ("", 5, ">5min", 1),
    ]


@example
def overview_counts():
    spellings = ["Åke", "A\N{COMBINING RING ABOVE}ke", "åke", "Åke ", ""]
    other_rows = searches(forare="Eva", hundras="tax", plats="Ort") + searches(
        forare="Bo"
    )
    return make_participants_input(
        *(searches(2, dog) for dog in spellings), other_rows
    ), [(12, 6, 3, 2, 2, 1)]


@example
def dog_fixed_category_report():
    tables = make_participants_input(
        searches(3, "", "Inomhus", poang=0) + searches(1, "", "Inomhus", poang=1),
        searches(3, "", "Fordon", poang=1) + searches(1, "", "Fordon", poang=0),
        searches(1, "", "Fordon")
        + searches(2, "", "Behållare")
        + searches(1, "Rex", poang=80),
    )
    return tables, [
        *[("", "Inomhus", 0.2, 4), ("", "Fordon", 0.8, 5), ("", "Behållare", None, 2)],
        *[
            ("Rex", "Inomhus", None, 0),
            ("Rex", "Fordon", None, 0),
            ("Rex", "Behållare", None, 0),
        ],
    ]


@example
def dog_points_by_search_type():
    tables = make_participants_input(
        searches(2, poang=10) + searches(poang=40),
        searches(sok="") + searches(typ="TEM", poang=0),
        searches(1, "Oregistrerad")
        + searches(1, "", poang=5)
        + searches(1, "No total", "Fordon"),
        searches(1, "Elsewhere", typ="TEM")
        + searches(1, "Elsewhere", "Fordon", poang=25),
    )
    rex_rows = [("Rex", "total", 20.0, 4), ("Rex", "", None, 4)]
    return tables, [*rex_rows, ("Oregistrerad", "total", None, 1)]


@example
def selection_totals():
    wildcard_values = {"typ": "All", "klass": "All"}
    tables = make_participants_input(
        searches(2, domare="A, B", hundras="", poang=10, **wildcard_values),
        searches(1, domare="A", hundras="All", poang=40, **wildcard_values),
        searches(1, sok="Fordon", domare="All", hundras="All", **wildcard_values),
    )
    return tables, [
        ("total", "All", "All", "A, B", "", 2, 10.0),
        ("total", "All", "All", "A, B", "All", 2, 10.0),
        ("total", "All", "All", "All", "", 2, 10.0),
        ("total", "All", "All", "A", "All", 1, 40.0),
        ("total", "All", "All", "All", "All", 3, 20.0),
        ("Fordon", "All", "All", "All", "All", 1, None),
    ]


@example
def field_completeness():
    entry = {"points": 0, "time_text": "::", "handler": "", "dog_breed": " "}
    month_end_record = stored(
        record("a", result_set("x", entry, entry, {"faults": 1}, {})), 743.9
    )
    empty_fields = [
        "placement",
        "dog_call_name",
        "start_number",
        "handler",
        "dog_full_name",
    ]
    missing_counts = {
        "points": 2,
        "time_text": 2,
        "dog_breed": 2,
        "faults": 3,
    } | dict.fromkeys(empty_fields, 4)
    expected = [
        (date(2026, 1, 1), field, 4, count, count / 4)
        for field, count in missing_counts.items()
    ]
    return {"competitions": [month_end_record, stored(record("b"), 744)]}, expected


@example
def reconcile_totals():
    def make_entry(start_number, points, faults=0, dog_name=None):
        return {
            "start_number": start_number,
            "points": points,
            "faults": faults,
            "dog_full_name": dog_name,
        }

    total_set = result_set(
        "total",
        make_entry(1, 30, 1, "A"),
        make_entry(2, 9, 7),
        make_entry(3, 9),
        make_entry(4, 9),
    )
    first_set = result_set(
        "Fordon",
        make_entry(1, 25, 1),
        make_entry(2, None, 2),
        *[make_entry(3, 1)] * 2,
        make_entry(4, 1),
    )
    second_set = result_set(
        None, make_entry(1, 25), make_entry(2, 1, 3), make_entry(3, 1)
    )
    skipped_records = record("b", total_set, total_set, first_set), record(
        "c", total_set, first_set, result_set("Inomhus")
    )
    tables = archive(
        record("a", first_set, total_set, second_set),
        *skipped_records,
        record("d", total_set),
    )
    return tables, [(1, 1, "points", "A", 30, 50), (1, 2, "faults", None, 7, 5)]


@example
def placement_audit():
    entry_values = [(1, 25, 0, "1,00"), (2, 25, 0, "1,0049999999"), (2, 25, 0, "1,005")]
    entry_values += [
        (4, 25, 0, "0:00,99"),
        (5, 26, 9, "9:00"),
        (6, 25, 1, ",1"),
        (7, 99, 0, "::"),
    ]
    entries = [
        dict(zip(("placement", "points", "faults", "time_text"), values))
        for values in entry_values
    ]
    tables = archive(
        record("a", result_set("x"), result_set("total", *entries, {"points": 99}))
    )
    return tables, [(1, 2, 2, 2, 1), (1, 2, 4, 4, 3), (1, 2, 5, 5, 4)]


@example
def monthly_performance_trend():
    tables = make_participants_input(
        searches(3, datum="2023-01-31,", poang=10)
        + searches(datum="2023-02-01", poang=30),
        searches(datum="2024-01-01", poang=50, comp_id=None)
        + searches(datum="2025-03-09"),
        searches(datum="2023-02-30", poang=99) + searches(datum="23/2/1", poang=99),
    )
    return tables, [
        ("NW1", "total", date(2023, 1, 1), 3, 1, 10.0, 10.0, None),
        ("NW1", "total", date(2023, 2, 1), 1, 1, 30.0, 15.0, None),
        ("NW1", "total", date(2024, 1, 1), 1, 0, 50.0, 40.0, 10.0),
        ("NW1", "total", date(2025, 3, 1), 1, 1, None, None, None),
    ]


@example
def organiser_activity():
    handlers_by_year = {
        2021: ["Bo", "Bo", "Eva", ""],
        2022: ["Bo", "bo"],
        2024: ["Bo", "Eva"],
    }
    tables = make_participants_input(
        *(
            searches(datum=f"{year}-01-01", forare=name)
            for year in handlers_by_year
            for name in handlers_by_year[year]
        ),
        searches(arrangor="K", forare="Bo", comp_id=None)
        + searches(arrangor="K", datum=""),
    )
    return tables, [
        ("", 2021, 4, 1, 2, 2, 0),
        ("", 2022, 2, 1, 2, 1, 1),
        ("", 2024, 2, 1, 2, 0, 0),
        ("K", 2024, 1, 0, 1, 1, 0),
    ]


@example
def breed_ranking():
    tables = make_participants_input(
        searches(5, hundras="SCHÄFER", poang=10)
        + searches(5, "", hundras="Schäfer", poang=30),
        searches(10, hundras="Tax", poang=20) + searches(11, hundras="Tax ", poang=5),
        searches(9, hundras="Mops", poang=99) + searches(hundras="Mops"),
        searches(10, hundras="", poang=99),
    )
    ranked_rows = [
        ("schäfer", 10, 2, 20.0, 1),
        ("tax", 10, 1, 20.0, 1),
        ("tax ", 11, 1, 5.0, 3),
    ]
    return tables, [("total", *row) for row in ranked_rows]


@example
def handler_season_ranking():
    tables = make_participants_input(
        searches(2, forare="Bo", placering=1, poang=60),
        searches(forare="Bo", placering=1, poang=60, collected_at=at(9)),
        *(
            searches(forare="Eva", placering=placement, poang=30)
            for placement in (3, 4)
        ),
        searches(forare="Li", placering=0)
        + searches(forare="Li", sok="Fordon", poang=25),
        searches(poang=99)
        + searches(forare="Li", klass="", datum="2025-01-01", poang=1),
    )
    return tables, [
        (2024, "NW1", "Bo", 1, 1, 1, 60, 1),
        (2024, "NW1", "Eva", 2, 0, 1, 60, 1),
        (2024, "NW1", "Li", 1, 0, 0, 0, 3),
        (2025, "", "Li", 1, 0, 0, 1, 1),
    ]


@example
def judge_scoring_profile():
    result_sets = [
        result_set(
            None,
            *[{"points": 20}] * 9,
            {"faults": 5},
            domare=["Ek", "Ek", "Al", "okänd"],
        ),
        result_set("", {"points": 10, "faults": 2}, domare=["Ek", "okänd", ""]),
        result_set("", *[{"points": 1}] * 10, domare=[]),
    ]
    return archive(record("a", *result_sets, klass=None)), [
        ("Ek", "", 2, 10, 19.0, 10.0, 2.0)
    ]


@example
def dog_class_progression():
    tables = make_participants_input(
        searches(2, datum="2024-02-01") + searches(datum="2024-02-28", comp_id=2),
        searches(klass="NW3", datum="2024-03-01", comp_id=None)
        + searches(klass="NW2", datum=""),
        searches(klass="ELIT", datum="2024-02-29"),
        searches(klass="") + searches(1, "Oregistrerad"),
    )
    return tables, [
        ("Rex", "NW1", date(2024, 2, 1), date(2024, 2, 28), 2, None),
        ("Rex", "NW3", date(2024, 3, 1), date(2024, 3, 1), 0, 29),
        ("Rex", "ELIT", date(2024, 2, 29), date(2024, 2, 29), 1, -1),
    ]


@example
def dog_diplomas():
    tables = make_participants_input(
        searches(2, poang=100, fel=3) + searches(comp_id=2, poang=100, fel=0, datum=""),
        searches(comp_id=3, poang=100, fel=4, datum="2020-01-01"),
        searches(comp_id=4, poang=99, fel=0) + searches(comp_id=None, poang=100, fel=0),
        searches(klass="NW2", poang=100)
        + searches(1, "Oregistrerad", poang=100, fel=0),
    )
    return tables, [("Rex", "NW1", 4, 2, date(2024, 5, 11)), ("Rex", "NW2", 1, 0, None)]


@example
def dog_form_trend():
    later_date = date(2024, 5, 11)
    earlier_date = date(2024, 1, 1)
    tables = make_participants_input(
        *(searches(poang=points) for points in (50, 60, 0, 0, 10)),
        searches(datum="2024-01-01,", poang=50) + searches() + searches(1, "", poang=1),
    )
    history = [
        (6, earlier_date, 1, 50.0, None, False),
        (1, later_date, 2, 50.0, 50, False),
        (2, later_date, 3, 160 / 3, 50, True),
        (3, later_date, 4, 40.0, 60, False),
        (4, later_date, 5, 32.0, 60, False),
        (5, later_date, 6, 24.0, 60, False),
    ]
    return tables, [(search_id, "Rex", "total", *rest) for search_id, *rest in history]


@example
def dog_name_variants():
    decomposed = "A\N{COMBINING RING ABOVE}sas Tor"
    counts = {
        "Åsas Tor": 2,
        decomposed: 2,
        " åsas\xa0 TOR": 1,
        "Asas Tor": 9,
        "": 1,
        " ": 1,
    }
    expected = [(name, decomposed, counts[name], 3) for name in list(counts)[:3]]
    return (
        make_participants_input(
            *(searches(count, name) for name, count in counts.items())
        ),
        expected,
    )


@example
def similar_dog_names():
    tables = make_participants_input(
        searches(2, "Rex", forare="Bo")
        + searches(1, "Rex")
        + searches(1, "Rexx", forare="Bo"),
        *(searches(1, name) for name in ("rex", "Rxe", "", "x")),
    )
    return tables, [("Rex", "Rexx", 3, 1, True), ("Rex", "rex", 3, 1, False)]


@example
def resolve_dog_identities():
    tables = make_participants_input(
        searches(1, "Tor", forare="Bo") + searches(1, "THOR", forare="Bo"),
        searches(1, "THOR", forare="Eva") + searches(2, "Thore ", forare="Eva"),
        searches(5, "tor", forare="Li") + searches(1, "Ask") + searches(1, "ask"),
        searches(1, "Oregistrerad", forare="Bo"),
    )
    merged_rows = [(name, "THOR", 3, 5) for name in ("Tor", "THOR", "Thore ")]
    return tables, [
        *merged_rows,
        ("tor", "tor", 1, 5),
        ("Ask", "Ask", 1, 1),
        ("ask", "ask", 1, 1),
    ]


@example
def handler_dog_groups():
    teams = [
        ("c", "X"),
        ("b", "X"),
        ("b", "Y"),
        ("Z", "Y"),
        ("X", "c"),
        ("d", "Oregistrerad"),
    ]
    teams += [("X", "Oregistrerad"), ("c", "Oregistrerad"), ("", "Y"), ("e", "")]
    tables = make_participants_input(
        *(searches(2, dog, forare=handler) for handler, dog in teams)
    )
    return tables, [
        ("Z", "Z", 3, 2),
        ("b", "Z", 3, 2),
        ("c", "Z", 3, 2),
        ("X", "X", 1, 1),
    ]


@example
def dog_strength_ratings():
    # One win each and a draw, so strength 1 is a fixed point: (1.5 + 1) / (1 + 3 / 2) = 1.
    placements = [
        (1, "A", 1),
        (1, "A", 9),
        (1, "B", 2),
        (2, "A", 5),
        (2, "B", 4),
        (3, "A", 1),
    ]
    placements += [(3, "B", 1), (3, "Oregistrerad", 2), (3, "C", None), (4, "Alone", 1)]
    tables = make_participants_input(
        *(
            searches(1, dog, comp_id=comp_id, placering=placement)
            for comp_id, dog, placement in placements
        )
    )
    return tables, [("A", 3, 1.5, 1.0), ("B", 3, 1.5, 1.0)]


@example
def unreadable_judge_texts():
    pages = {
        "t1": ("Visa total", '<div class="domardiv">Meddelas\n senare</div>'),
        "t2": ("Visa total", '<div class="domardiv">Domare 1: Anna Ek</div>'),
        "t3": ("Visa total", "<p>Domare saknas</p>"),
        "s1": ("Visa sök 1", "<p>Domare saknas</p>"),
        "s2": ("Visa sök 2", "<p>Domare: Anna Ek</p>"),
        "s3": ("Visa sök 3", None),
    }
    links = [(url, button_text) for url, (button_text, _) in pages.items()]
    fetches = [fetch(url, html) for url, (_, html) in pages.items()]
    fetches += [
        fetch("unlinked", "<p>Domare</p>"),
        fetch("s2", "<p>Domare</p>", hours=-1),
    ]
    tables = {
        "subpage_records": [rows.subpage_record("", *links)] * 2,
        "result_pages": fetches,
    }
    return tables, [("t1", True, "Meddelas senare"), ("s1", False, "Domare saknas")]


@example
def stream_fetch_health():
    fetches = [
        fetch("a", "", 0.99, http_status=status) for status in (399, 400, 429, None)
    ]
    tables = {
        "result_pages": [*fetches, {**fetches[1], "fetch_id": 2}, fetch("a", None, 1)],
        "listing_responses": [response("", 0)],
    }
    return tables, [
        ("result", at(0), 4, 1, 2, 1, 0.75),
        ("result", at(1), 1, 0, 0, 0, 0.0),
        ("listing", at(0), 1, 0, 0, 0, 0.0),
    ]


def listing(*links):
    return "".join(f'<a href="?page=r{query}">{text}</a>' for query, text in links)


@example
def stream_new_competitions():
    listing_with_duplicates = listing(
        ("&arr=1", "first"), ("&arr=1&m=2", "x"), ("", "no id")
    )
    first_response = response(listing_with_duplicates, 1, fetch_id=7)
    responses = [
        response(
            listing(("&arr=1", "late"), ("&arr=2", "saved"), ("&arr=01", "padded")), 5
        ),
        *[
            first_response,
            first_response,
            response(listing(("&arr=1", "higher id")), 1, fetch_id=8),
        ],
        response(listing(("&arr=3", "failed")), http_status=500),
        response(listing(("&arr=4", "other year")), list_year=2019),
    ]
    tables = {
        "listing_responses": responses,
        "result_files": [result_file(0, [record("?arr=2")])],
    }
    return tables, [
        ("1", at(1), f"{rows.SITE_URL}/?page=r&arr=1", "first", 4),
        ("01", at(5), f"{rows.SITE_URL}/?page=r&arr=01", "padded", 1),
    ]


@example
def collection_coverage():
    total_set = result_set("total", {}, {})
    subpage_records = [
        rows.subpage_record("", main_url=f"?arr={n}", list_year=2021) for n in (3, 4)
    ]
    tables = {
        "listing_responses": [
            response(listing(*[(f"&arr={n}", "") for n in (1, 4, "", "")]))
        ],
        "subpage_records": subpage_records,
        "result_files": [
            result_file(
                0, [record("?arr=1", total_set, total_set), record("?arr=2", total_set)]
            )
        ],
        **archive(
            record("?arr=1", total_set),
            record("?arr=2"),
            record("?arr=3"),
            record(None, total_set),
        ),
    }
    return tables, [
        ("1", "archived", 2024, 1, 2, 4),
        ("2", "file_only", None, 0, 2, 2),
        ("3", "saved_empty", 2021, 0, 1, 0),
        ("4", "stopped", 2021, 1, 0, None),
        ("", "listed_only", 2024, 2, 0, None),
    ]


@example
def competition_scorecards():
    def make_entry(points, **overrides):
        return {"handler": "Bo", "points": points, **overrides}

    result_sets = [
        result_set(
            "Fordon", make_entry(25, dog_call_name=""), make_entry(1), {"points": 25}
        ),
        result_set(
            "total", make_entry(None, placement=2, time_text="1:01,5"), make_entry(9)
        ),
        result_set(
            "total", make_entry(70, faults=1), {"dog_call_name": "Tor", "points": 5}
        ),
        *[
            result_set("Fordon", make_entry(24)),
            result_set(None, make_entry(25)),
            result_set("Inomhus", make_entry(None)),
        ],
    ]
    details = ("2024-05-11", None, "NW1")
    return archive(record("a", *result_sets, typ=None)), [
        (1, "Bo", "", "", *details, 2, None, None, 61.5, 4, 2, None, None, None, 49),
        (1, "", "", "Tor", *details, None, 5, None, None, 0, 0, None, None, None, None),
    ]


@example
def competition_history():
    def make_snapshot(faults, **details):
        return record("?arr=1", result_set("total", {"faults": faults}), **details)

    snapshots = [
        make_snapshot(1),
        make_snapshot(1),
        make_snapshot(2),
        make_snapshot(1),
        make_snapshot(1, plats=""),
        make_snapshot(None, plats=None),
    ]
    files = [
        result_file(hours, [make_snapshot(9), snapshot])
        for hours, snapshot in enumerate(snapshots)
    ]
    # The truncated file is synthetic test data.
    files.append(result_file(9, "[{"))
    tables = {"result_files": files[::-1], **archive(make_snapshot(7), record("x"))}
    return tables, [
        ("1", 1, at(0), at(2), "first", 1, 1),
        ("1", 2, at(2), at(3), "results", 1, 2),
        ("1", 3, at(3), at(4), "results", 1, 1),
        ("1", 4, at(4), at(5), "details", 1, 1),
        ("1", 5, at(5), None, "both", 1, 0),
    ]


@example
def flat_table_preview():
    def make_result_set(*scores):
        return result_set(None, *({"points": points} for points in scores), domare=[])

    empty_records = [record("empty", make_result_set())] * 6
    tables = archive(
        *empty_records,
        record("a", make_result_set(9, None), make_result_set(7)),
        record("b", make_result_set(1, 1, 3)),
    )
    details = (
        "NW1",
        "2024-05-11",
        "Ort",
        "TSM",
        "Klubben",
        "Sektionen",
        *[""] * 6,
        None,
        None,
    )
    preview_points = enumerate([9, None, 7, 1, 1], start=1)
    return tables, [
        (row_no, 6, 17, *details, points, None, None)
        for row_no, points in preview_points
    ]


@example
def repair_participants_table():
    def make_team_searches(count, dog, handler, call_name, breed, **overrides):
        return searches(
            count, dog, forare=handler, hund_namn=call_name, hundras=breed, **overrides
        )

    tables = make_participants_input(
        make_team_searches(3, "Bo", "Eva", "Rex", "Mops", datum="24/2/29"),
        make_team_searches(1, "Rex", "Eva", "Rex", "Tax", datum="23/2/29"),
        make_team_searches(1, "Rex", "Eva", "Rex", "", datum="2024-05-11,"),
        make_team_searches(1, "", "Eva", "Rex", "", datum="24/5/11,"),
        make_team_searches(1, "Bo", "", "", "Tax", datum=""),
        make_team_searches(1, "Bo", "", "", "", datum=""),
        make_team_searches(1, "", "", "", "", datum=""),
        make_team_searches(1, "Oregistrerad", "Ali", "Pim", "Blandras", datum=""),
        make_team_searches(1, "", "Ali", "Pim", "", datum=""),
    )
    return tables, [
        (1, date(2024, 2, 29), "Bo", "Rex", "Mops", 3),
        (4, None, "Rex", "Rex", "Tax", 1),
        (5, date(2024, 5, 11), "Rex", "Rex", "Tax", 1),
        (6, None, "Rex", "Rex", "Tax", 1),
        (7, None, "Bo", "Rex", "Tax", 1),
        (8, None, "Bo", "Rex", "", 1),
        (9, None, "", "", "", 1),
        (10, None, "Oregistrerad", "Pim", "Blandras", 1),
        (11, None, "Oregistrerad", "Pim", "", 1),
    ]


@example
def search_difficulty():
    def make_result_set(sok, *entries):
        return result_set(
            sok, *({"dog_full_name": dog, "points": points} for dog, points in entries)
        )

    first_set = make_result_set(
        "Fordon", ("Rex", 10), ("Bo", 25), ("Oregistrerad", 25), ("Pim", None)
    )
    tables = archive(
        record("?arr=1&old", make_result_set("Fordon", ("Rex", 1))),
        record(
            "?arr=1",
            make_result_set("total", ("Rex", 99)),
            first_set,
            make_result_set("Fordon", ("Rex", 20)),
        ),
        record(None, make_result_set("Fordon", ("Rex", 25), ("Oregistrerad", 0))),
        record(None, make_result_set("Fordon", ("Rex", 5)), klass=None),
    )
    return tables, [
        (2, 2, "NW1", "Fordon", 3, 2 / 3, 1, 10.0, 25.0),
        (2, 3, "NW1", "Fordon", 1, 0.0, 1, 20.0, 25.0),
        (3, 1, "NW1", "Fordon", 2, 0.5, 1, 25.0, 15.0),
        (4, 1, "", "Fordon", 1, 0.0, 0, None, None),
    ]


@example
def crawl_pace_audit():
    def make_timestamp(offset_seconds):
        return at(0) + timedelta(seconds=offset_seconds)

    offsets = [0, 0, 0.5, 0.999999, 3600, 5400.000001]
    pages = [
        fetch("u", None, fetched_at=make_timestamp(offset), fetch_id=n)
        for n, offset in enumerate(offsets)
    ]
    listing_response = response("", fetched_at=make_timestamp(1800))
    return {
        "result_pages": pages + pages[:3],
        "listing_responses": [listing_response],
    }, [
        (at(0), "result", at(1), 5, 2, 0.4999995),
        (at(0), "listing", at(1), 1, 0, None),
        (
            make_timestamp(offsets[-1]),
            "result",
            make_timestamp(offsets[-1]),
            1,
            0,
            None,
        ),
    ]


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    def check_example(name, input_dir):
        tables, expected = EXAMPLES[name]()
        assert_rows(
            get_all_queries()[name](spark, rows.write_tables(input_dir, **tables)),
            expected,
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(check_example, name, tmp_path_factory.mktemp(name))
            for name in query_names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(checks, name):
    checks[name].result()
