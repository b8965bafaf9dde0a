"""Test that salvage recovers exactly the data before the corruption in a file or response.

All corrupt inputs are synthetic.
"""

import json

from pyspark.sql.functions import col, get

from scentboard.cli import main
from scentboard.functions.strict_json import (
    parse_partial_object_array,
    get_partial_string_member,
)
from scentboard.jobs import collection, salvage
from scentboard.operators.listings import Site
from scentboard.sources import result_files
from scentboard.sources.data_folder import DataFolder
from tests.support import rows
from tests.support.comparison import assert_rows

# Values that could be mistaken for JSON record or string delimiters.
EDGE_CASE_URLS = ['"},{"url":"', "}]", "\\", "å}🐕", "[{"]


def apply_to_texts(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def leading_urls(text):
    return parse_partial_object_array(text, "url string", "url")["url"]


def parse_urls_from_longest_valid_prefix(text):
    for end in range(len(text), 0, -1):
        try:
            items = json.loads(text[:end] + "]")
        except ValueError:
            continue
        if all(isinstance(item, dict) for item in items):
            return [item.get("url") for item in items]
    return []


def cut_off(*records):
    """Return JSON file contents with the given records followed by a truncated record."""
    return json.dumps(
        rows.to_file_format([*records, rows.record("?arr=99")]), indent=2
    )[:-4]


def test_recovers_objects_before_any_truncation_or_syntax_error(spark):
    intact = json.dumps(
        [{"url": url, "x": [{}, {url: 1}]} for url in EDGE_CASE_URLS],
        ensure_ascii=False,
    )
    texts = {
        intact,
        "[{}],[{}]",
        "[{},1,{}]",
        "[{},null,{}]",
        "[[{}]]",
        '{"a":{}}',
        "[{}{}]",
    }
    for offset in range(len(intact)):
        prefix, suffix = intact[:offset], intact[offset:]
        texts |= {
            prefix,
            prefix + suffix[1:],
            *(prefix + char + suffix for char in '"}{],'),
        }
    expected = {text: parse_urls_from_longest_valid_prefix(text) for text in texts}
    assert apply_to_texts(spark, leading_urls, [*texts, None]) == expected | {
        None: None
    }


def test_deep_nesting_and_long_keys_are_not_treated_as_corrupt(spark):
    deeply_nested = '{"a":' + "[" * 5000 + "]" * 5000
    long_key = f'{{"{"k" * 100_000}":1'
    text = f'[{deeply_nested},"url":"deep"}},{long_key},"url":"long"}},{{"url":"cut'
    assert apply_to_texts(spark, leading_urls, [text]) == {text: ["deep", "long"]}


def test_truncated_string_keeps_only_complete_characters(spark):
    body = 'a"å\\\n"body":"b'
    header = '{"title": "\\"body\\": \\"no", "n": [1], "body": "'
    intact = header + json.dumps(body)[1:] + ', "more": {"body": "no"}}'
    expected = dict.fromkeys(
        ['{"a": {"body": "inner', '["body": "x', '{"a" 1, "body": "x', None]
    )
    for end in range(len(intact)):
        prefixes = (body[:length] for length in range(len(body) + 1))
        recoverable = [
            part for part in prefixes if len(header) + len(json.dumps(part)) - 2 <= end
        ]
        expected[intact[:end]] = max(recoverable, default=None)
    assert (
        apply_to_texts(
            spark, lambda text: get_partial_string_member(text, "body"), expected
        )
        == expected
    )


def test_corrupt_files_are_classified_by_cause(spark):
    texts = [
        None,
        " \n",
        '{"url": "u"}',
        "[{}, 1]",
        cut_off(rows.record(), rows.record()),
        "[{}]",
    ]
    files = [rows.result_file(*file) for file in enumerate(texts)]
    assert_rows(
        result_files.report_corrupt_files(
            rows.make_dataframe(spark, "result_files", files)
        ).drop("file_name"),
        [
            ("no_text", 0),
            ("empty", 0),
            ("wrong_shape", 0),
            ("wrong_shape", 1),
            ("bad_syntax", 2),
        ],
    )


def test_salvage_saves_only_missing_competitions_and_is_idempotent(spark, tmp_path):
    scored_record = rows.record("?arr=2", rows.result_set("total", {"points": 75}))
    contents = [
        [rows.record("?arr=1"), rows.record("known")],
        cut_off(
            rows.record("?arr=1&again"),
            scored_record,
            rows.record(None),
            rows.record("known"),
        ),
        cut_off(
            rows.record("?arr=2&later"), rows.record("no id"), rows.record("no id")
        ),
    ]
    *local_files, imported = (rows.result_file(*file) for file in enumerate(contents))
    for file in local_files:
        (tmp_path / file["file_name"]).write_text(file["file_text"])
    folder = DataFolder(
        spark, str(tmp_path), rows.make_dataframe(spark, "result_files", [imported])
    )

    salvaged_df = salvage.salvage_records(folder, rows.at(5))
    points = get(get("resultat", 0)["tabell"], 0)["points"]
    assert_rows(
        salvaged_df.select("salvaged_from", "record_no", "url", points),
        [
            (local_files[1]["file_name"], 2, "?arr=2", 75),
            (imported["file_name"], 2, "no id", None),
        ],
    )
    assert salvage.salvage_records(folder, rows.at(6)).isEmpty()
    assert len(folder.runs(result_files.RESULTS_PREFIX)) == 1
    assert (tmp_path / local_files[1]["file_name"]).read_text() == local_files[1][
        "file_text"
    ]


def test_work_list_includes_salvaged_links_and_skips_salvaged_records(
    spark, tmp_path, capsys
):
    def make_listing(*ids):
        return "".join(
            f'<a href="?page=showres&amp;arr={id}">no. {id}</a>' for id in ids
        )

    def make_truncated(body):
        return rows.response("") | {"response_text": json.dumps({"body": body})[:-5]}

    responses = [
        rows.response(make_listing(1)),
        make_truncated(make_listing(1, 2, 3, 4)),
        make_truncated("<!--" + make_listing(5, 6)),
    ]
    responses_df = rows.make_dataframe(spark, "listing_responses", responses)
    salvageable_df = salvage.find_salvageable_links(responses_df).select(
        "link_no", "link_text"
    )
    assert_rows(salvageable_df, [(2, "no. 2"), (3, "no. 3")])

    (tmp_path / "competition_results_1.json").write_text(cut_off(rows.record("?arr=2")))
    main(["salvage", "--data", str(tmp_path)])
    assert capsys.readouterr().out == "1 records salvaged\n"
    previous_results = collection.load_previous_results(
        DataFolder(spark, str(tmp_path))
    )
    for site, expected in [
        (Site(), [("1",)]),
        (Site(salvage=True), [("1",), ("1",), ("3",)]),
    ]:
        assert_rows(
            collection.build_work_list(responses_df, previous_results, site).new_links[
                ["comp_id"]
            ],
            expected,
        )
