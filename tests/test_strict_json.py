"""Tests for strict JSON parsing, checked against Python's parser on deliberately corrupted input."""

import json

import pytest

from scentboard.functions import strict_json
from scentboard.operators import listings
from scentboard.sources import result_files
from tests.support import rows
from tests.support.comparison import assert_column_results, assert_rows

# Synthetic document that the tests corrupt at every position.
VALID_JSON = (
    '[{"url": "a\\"b", "sets": [{"n": 12}, {}], "other": {"k": [true]}}, {"sets": []}]'
)
FIELDS = "url string, sets array<struct<n bigint>>"
JSON_SHAPE_CASES = [
    "[]",
    " [ ]\n",
    "{}",
    "[null]",
    "[1]",
    '["{}"]',
    "[[]]",
    "[] x",
    "[],[]",
    "[]]",
    "null",
]


def generate_corrupt_texts():
    for position in range(len(VALID_JSON) + 1):
        prefix = VALID_JSON[:position]
        suffix = VALID_JSON[position:]
        yield from (prefix, suffix, prefix + suffix[1:])
        for character in "\"'\\,:[]{}\n0x":
            yield from (prefix + character + suffix, prefix + character + suffix[1:])


def try_parse_json(text):
    try:
        return [json.loads(text)]
    except ValueError:
        return []


def records(text):
    return strict_json.parse_object_array(text, FIELDS, text_field="url")


def test_parse_object_array_requires_single_complete_array_of_objects(spark):
    def is_object_array(text):
        return any(
            isinstance(value, list) and all(isinstance(item, dict) for item in value)
            for value in try_parse_json(text)
        )

    expected = {
        text: is_object_array(text)
        for text in [*generate_corrupt_texts(), *JSON_SHAPE_CASES]
    }
    assert_column_results(
        spark, lambda text: records(text).isNotNull(), expected | {None: False}
    )


def test_is_json_requires_single_complete_value(spark):
    expected = {
        text: bool(try_parse_json(text))
        for text in [*generate_corrupt_texts(), *JSON_SHAPE_CASES, "5", '"a"']
    }
    assert_column_results(spark, strict_json.is_json, expected | {"NaN": False})


def test_type_mismatch_nulls_only_the_affected_field(spark):
    text = '[{"url": "a", "sets": [{"n": "many"}, {"n": 2}]}, {"url": "b", "sets": 5}]'
    expected = [
        {"url": "a", "sets": [{"n": None}, {"n": 2}]},
        {"url": "b", "sets": None},
    ]
    assert_column_results(spark, records, {text: expected})


def test_get_string_member_returns_only_top_level_strings(spark):
    null_cases = [
        '{"body": 5}',
        '{"body": null}',
        '{"body": {}}',
        '{"a": {"body": "x"}}',
        '"body"',
    ]
    string_cases = {
        '{"body": "\\u00e5\\/"}': "å/",
        '{"body": "5"}': "5",
        '{"body": ""}': "",
    }
    expected = string_cases | dict.fromkeys(
        [*null_cases, '[{"body": "x"}]', '{"Body": "x"}']
    )
    assert_column_results(
        spark, lambda text: strict_json.get_string_member(text, "body"), expected
    )


def test_rejects_input_that_spoofs_the_end_sentinel(spark):
    invalid_texts = [
        '{"body":"x"},"end of text"',
        '{},"end of text"]}',
        "1]}",
        "1,2",
        '1,"a":2',
        '"',
    ]
    assert_column_results(
        spark, strict_json.is_json, dict.fromkeys(invalid_texts, False)
    )
    assert_column_results(
        spark, records, {'[{"url":"a"}],[{"url":"end of text"}]]} garbage': None}
    )


def test_accepts_very_long_numbers_and_strings(spark):
    assert_column_results(spark, strict_json.is_json, {"9" * 5000: True})
    body = "x" * 25_000_000 + '<a href="?page=r&arr=1">Last</a>'
    responses_df = rows.make_dataframe(
        spark, "listing_responses", [rows.response(body)]
    )
    listing = listings.parse_listings(responses_df, listings.Site()).first()
    assert (listing.outcome, [link.link_text for link in listing.links]) == (
        "ok",
        ["Last"],
    )


DEEP_LIST = "[" * 5000 + '"]"' + "]" * 5000
DEEP_OBJECT = '{"url":' * 5000 + "0" + ',"body":"inner"}' * 5000

# Valid members beyond Spark's parser limits, each with an (old, new) replacement that corrupts it.
OVERSIZED_CASES = {
    "deep list": (f'"x":{DEEP_LIST}', ('"]"', "'a'")),
    "deep object": (f'"x":{DEEP_OBJECT}', (":0", ":01")),
    "deep list for a string": (f'"plats":{DEEP_LIST}', ('"]"', ",")),
    "deep object for a string": (f'"plats":{DEEP_OBJECT}', (":0", ":")),
    "deep judge": (f'"resultat":[{{"domare":[{DEEP_OBJECT}]}}]', (":0", ":0]")),
    "key at the limit": (f'"{"k" * 50_000}":1', ('k"', '\n"')),
    "long key": (f'"{"k" * 100_000}" :1', ('k"', '\\x"')),
    "long inner key with escapes": (
        '"x":[{"' + r"\"\u00e5:å\\" * 30_000 + 'k":1}]',
        ('k"', "k"),
    ),
}


@pytest.mark.parametrize(
    ("member", "flaw"), OVERSIZED_CASES.values(), ids=OVERSIZED_CASES
)
def test_accepts_deep_nesting_and_long_keys_but_rejects_syntax_errors(
    spark, member, flaw
):
    variants = member, member.replace(*flaw)
    texts = [
        f'[{{{variant},"url":"a[","klass":"NW1"}},{{"url":"b"}}]'
        for variant in variants
    ]
    files_df = rows.make_dataframe(
        spark, "result_files", map(rows.result_file, range(2), texts)
    )
    audit_df = result_files.audit_files(files_df).drop("file_name")
    assert_rows(audit_df, [("read", 2, 2), ("unreadable", None, None)])
    records_df = result_files.explode_records(result_files.parse_records(files_df))
    assert_rows(records_df.select("url", "klass"), [("a[", "NW1"), ("b", None)])

    responses = [
        rows.response("", response_text=f'{{{variant},"body":"\\"ok"}}')
        for variant in variants
    ]
    unwrapped_df = listings.unwrap_responses(
        rows.make_dataframe(spark, "listing_responses", responses)
    )
    assert_rows(
        unwrapped_df.select("outcome", "body"), [("ok", '"ok'), ("bad_json", None)]
    )


def test_get_string_member_ignores_deeply_nested_body_and_reads_later_duplicate_key(
    spark,
):
    expected = {
        f'{{"body":{nested_json}}}': None for nested_json in (DEEP_LIST, DEEP_OBJECT)
    }
    expected |= {
        f'{{"body":{DEEP_OBJECT},"b\\u006fdy":"last"}}': "last",
        DEEP_LIST: None,
    }
    assert_column_results(
        spark, lambda text: strict_json.get_string_member(text, "body"), expected
    )
