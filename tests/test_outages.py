"""Test listing outage detection. All failed and malformed responses are synthetic."""

import random
from itertools import groupby

from scentboard.cli import main
from scentboard.operators.outages import classify_failures, detect_outages
from tests.support import rows
from tests.support.comparison import assert_rows
from tests.support.rows import at

LINKS = "".join(f'<a href="?page=r&arr={comp_id}">Text</a>' for comp_id in range(3))
TRUNCATED_RESPONSE = rows.response(LINKS)["response_text"][:-8]


def make_responses_df(spark, responses):
    return rows.make_dataframe(spark, "listing_responses", responses)


def test_failures_are_classified_by_first_matching_cause(spark):
    cases = [
        (None, TRUNCATED_RESPONSE, "no_answer", 0),
        (503, "<html>", "server_error", 0),
        (429, '{"body": ""}', "refused", 0),
        (200, None, "empty", 0),
        (200, " \n", "empty", 0),
        (200, "\n<!DOCTYPE html>", "markup", 0),
        (200, TRUNCATED_RESPONSE, "bad_json", 2),
        (200, '{"body": 5}', "no_body", 0),
        (304, '{"body": ""}', None, 0),
    ]
    responses = [
        rows.response("", http_status=case[0], response_text=case[1]) for case in cases
    ]
    result_df = classify_failures(make_responses_df(spark, responses))[
        "fetch_id", "cause", "salvageable_links"
    ]
    assert_rows(
        result_df, [(fetch_id, *case[2:]) for fetch_id, case in enumerate(cases, 1)]
    )


def test_outages_handle_late_duplicate_and_simultaneous_responses(spark):
    responses = [
        rows.response("", 3, fetch_id=2),
        rows.response("", 3, fetch_id=3, http_status=404),
        rows.response("", 3, fetch_id=1, http_status=500),
        *[rows.response("", 1, fetch_id=9, response_text=TRUNCATED_RESPONSE)] * 2,
        rows.response("", 5, fetch_id=4, list_year=2023),
        rows.response("", 5, fetch_id=5, list_year=1999, http_status=404),
    ]
    expected = [
        (2024, "alla", at(1), at(3), at(3), 2, "bad_json, server_error", 2),
        (2024, "alla", at(3), at(3), None, 1, "refused", 0),
    ]
    assert_rows(detect_outages(make_responses_df(spark, responses)), expected)


def test_outages_are_not_split_at_partition_boundaries(spark, like_a_cluster):
    statuses = [*random.Random(1).choices([200, 500], k=100), *[500] * 150, 200, 500]
    expected = []
    for status, group in groupby(range(len(statuses)), key=statuses.__getitem__):
        hours = list(group)
        if status == 500:
            recovered_at = at(hours[-1] + 1) if hours[-1] + 1 < len(statuses) else None
            timestamps = at(hours[0]), at(hours[-1]), recovered_at
            expected.append((2024, "alla", *timestamps, len(hours), "server_error", 0))
    responses = [
        rows.response("", hour, http_status=status)
        for hour, status in enumerate(statuses)
    ]
    assert_rows(detect_outages(make_responses_df(spark, responses[::-1])), expected)


def test_listings_command_filters_by_year(spark, tmp_path, capsys):
    responses = [
        rows.response("", http_status=404),
        rows.response("", list_year=1, http_status=500),
    ]
    tables_dir = rows.write_tables(tmp_path, listing_responses=responses)
    main(["listings", "--tables", tables_dir, "--years", "1"])
    output = capsys.readouterr().out
    assert "server_error" in output and "refused" not in output
