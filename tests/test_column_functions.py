"""Tests for the text, clock, date and URL column functions."""

import sys
from datetime import date

import pytest
from pyspark.sql.functions import lit

from scentboard.functions import clock, dates, names, text, urls
from tests.support.comparison import assert_column_results, evaluate


def test_strip_and_words_handle_all_unicode_whitespace(spark):
    # Python also splits on the four information separators, which are not Unicode whitespace.
    python_whitespace = set(filter(str.isspace, map(chr, range(sys.maxunicode))))
    assert set(text.WHITE_SPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")
    padded = {f"{space}a{space * 2}b{space}": space for space in text.WHITE_SPACE}
    assert_column_results(
        spark, text.strip, {value: f"a{space * 2}b" for value, space in padded.items()}
    )
    assert_column_results(
        spark, text.words, dict.fromkeys(padded, ["a", "b"]) | {"": [], None: None}
    )


def test_first_match_distinguishes_no_match_from_empty_match(spark):
    expected = {"a=1 a=2": "1", "a=": "", "b": None, None: None}
    assert_column_results(
        spark, lambda value: text.first_match(value, r"a=(\d*)"), expected
    )


def test_lower_case_returns_plain_string_type(spark):
    assert_column_results(
        spark, text.lower_case, {"IRLÄNDSK Setter": "irländsk setter"}
    )
    assert spark.range(1).select(text.lower_case(lit("A"))).dtypes[0][1] == "string"


def test_normal_form_preserves_accents(spark):
    expected = {
        " A\N{COMBINING RING ABOVE}SAS\xa0 Tor\n": "åsas tor",
        "Asas": "asas",
        " ": "",
    }
    assert_column_results(spark, names.normal_form, expected)


def test_clock_seconds(spark):
    valid_times = {
        "02:30,45": 150.45,
        "1:05:30,12": 3930.12,
        "75,10": 75.1,
        ",5": 0.5,
        "1,5:2,": 92,
    }
    assert evaluate(spark, clock.clock_seconds, valid_times) == pytest.approx(
        list(valid_times.values())
    )
    invalid_times = [
        "",
        None,
        ":",
        "01:",
        "1:2:3:4",
        "1,2,3",
        ",",
        "12d",
        "NaN",
        "1.5",
        "5\n",
        " 5",
    ]
    assert_column_results(spark, clock.clock_seconds, dict.fromkeys(invalid_times))


def test_clock_hundredths_rounds_half_up(spark):
    midpoints = {
        f"{m}:07,{c:02d}5": m * 6000 + 701 + c for m in range(6) for c in range(100)
    }
    assert_column_results(spark, clock.clock_hundredths, midpoints | {"1,0049": 100})


def test_clock_hundredths_is_exact_near_midpoint_at_any_magnitude(spark):
    below_midpoint = dict.fromkeys(["1,0049999999", "1,004" + "9" * 40], 100)
    large_times = {"9999999:00:00,005": 3_599_999_640_001, "1" + "0" * 20: 1e22}
    assert_column_results(
        spark,
        clock.clock_hundredths,
        below_midpoint | large_times | {",00025:0,": 2, "1::": None},
    )


def test_clock_hundredths_rounds_using_full_decimal_precision(spark):
    repeating_decimal = "0,00008" + "3" * 40
    expected = {
        f"{repeating_decimal}:00": 0,
        f"{repeating_decimal}4:00": 1,
        f"{repeating_decimal}:0,{'0' * 43}2": 1,
    }
    assert_column_results(
        spark,
        clock.clock_hundredths,
        expected | {f"{repeating_decimal}:0,{'0' * 43}19": 0},
    )


def test_date_parsers_accept_only_valid_dates(spark):
    leap_day = date(2024, 2, 29)
    invalid_dates = [
        "2023-02-29",
        "2024-2-9",
        "24/5/11",
        "0000-01-01",
        " 2024-02-29",
        "2024",
        "",
        None,
    ]
    assert_column_results(
        spark, dates.held_on, {"2024-02-29,": leap_day, **dict.fromkeys(invalid_dates)}
    )
    full_match_cases = {
        "2024-02-29": leap_day,
        "2024-02-29,": None,
        "2024-02-29\n": None,
    }
    assert_column_results(spark, dates.real_date, full_match_cases)


def test_competition_id(spark):
    expected = {
        "?page=x&arr=17&m=0": "17",
        "?arr=3&arr=9": "3",
        "?arr=3arr=9": "3",
        "?arr=&m=1": "",
        "?ARR=3": None,
        None: None,
    }
    assert_column_results(spark, urls.competition_id, expected)


@pytest.mark.parametrize("base", ["https://b.test", "https://b.test/"])
def test_listing_and_button_urls_use_different_resolution_rules(spark, base):
    listing_urls = {"?a": "https://b.test/?a", "/p": "/p", "x.php": "x.php"}
    assert_column_results(
        spark, lambda href: urls.resolve_listing_url(href, base), listing_urls
    )
    button_urls = {
        "?a": "https://b.test/?a",
        "/p": "https://b.test/p",
        "x.php": "https://b.test/x.php",
        "http://q/z": "http://q/z",
    }
    assert_column_results(
        spark, lambda target: urls.resolve_button_url(target, base), button_urls
    )
