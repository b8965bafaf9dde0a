"""Chunked reads of JSON array files must match whole-file reads.

All corrupt files in this module are synthetic test data.
"""

import json
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, length

from scentboard.jobs.data_sets import open_data_set
from scentboard.jobs.loading import load_searches
from scentboard.jobs.salvage import salvage_records
from scentboard.plans.catalog import load_sql
from scentboard.sources import array_files, result_files
from scentboard.sources.data_folder import DataFolder
from tests.support.comparison import assert_equals_sql, assert_rows
from tests.support.rows import at

# Values that could be mistaken for record boundaries or string terminators.
EDGE_CASE_URLS = ['"},{"url":"', "}]", "\\", '\\"}', "}}}", "å}🐕", "[{", '"']
RECORDS = [
    {"url": url, "x": [{"y": {url: [url, {}]}}, {}], "z": -1.5e3}
    for url in EDGE_CASE_URLS
]
JSON_SHAPE_CASES = [
    "[]",
    " [ ]\n",
    "{}",
    "[{}]}",
    "[{}],[{}]",
    "[{},]",
    "[{}{}]",
    "[{},1,{}]",
    "}",
]


def try_parse_urls(content):
    try:
        value = json.loads(content.decode())
    except ValueError:
        return None
    if isinstance(value, list) and all(isinstance(item, dict) for item in value):
        return [item.get("url") for item in value]
    return None


def parse_urls_before_error(content):
    end_offsets = (
        end for end in range(len(content), 0, -1) if content[end - 1 : end] == b"}"
    )
    return next(
        filter(None, (try_parse_urls(content[:end] + b"]") for end in end_offsets)), []
    )


def generate_corrupt_files():
    rng = random.Random(9)
    for indent in (None, 2):
        valid_json = json.dumps(RECORDS, ensure_ascii=False, indent=indent).encode()
        yield from (
            valid_json,
            valid_json + b"\r\n",
            b"\xef\xbb\xbf" + valid_json,
            b'{"a":' + valid_json + b"}\n",
        )
        for position in rng.sample(range(len(valid_json)), 25):
            prefix = valid_json[:position]
            suffix = valid_json[position:]
            extra_byte = rng.choice([b'"', b"}", b"\xff"])
            yield from (prefix, prefix + suffix[1:], prefix + extra_byte + suffix)
    yield from map(str.encode, JSON_SHAPE_CASES)


@pytest.mark.parametrize("per_chunk", [1, 7])
def test_chunked_read_is_all_or_nothing_per_file(spark, tmp_path, configure, per_chunk):
    expected = {}
    for index, content in enumerate(generate_corrupt_files()):
        name = f"competition_results_{index} +å.json"
        (tmp_path / name).write_bytes(content)
        expected[name] = try_parse_urls(content)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(per_chunk)})
    parsed_df = DataFolder(spark, str(tmp_path), whole_file_bytes=0).parsed_results()

    unreadable = [(name,) for name, urls in expected.items() if urls is None]
    records = [
        (name, *url)
        for name, urls in expected.items()
        for url in enumerate(urls or [], 1)
    ]
    assert len(unreadable) > 100 and len(records) > 100
    assert_rows(result_files.unreadable(parsed_df).select("file_name"), unreadable)
    assert_rows(
        result_files.explode_records(parsed_df).select("file_name", "record_no", "url"),
        records,
    )


def test_loading_files_split_across_tasks_matches_reference_sql(
    spark, tmp_path, data_dir, configure
):
    tables_dir = data_dir / "sf0.01"
    for file in pq.read_table(tables_dir / "result_files.parquet").to_pylist():
        (tmp_path / file["file_name"]).write_bytes((file["file_text"] or "").encode())
    configure({"spark.sql.files.maxPartitionBytes": "100k"})
    folder = DataFolder(spark, str(tmp_path), whole_file_bytes=30_000)
    assert max(source.size for source in folder.sources()) > 200_000
    searches_df = load_searches(folder, f"{tmp_path}/searches").searches
    assert_equals_sql(searches_df, load_sql("load_participants_table"), tables_dir)


def test_large_file_is_parsed_in_bounded_chunks(spark, tmp_path):
    record = json.dumps({"url": "u" * 2000})
    (tmp_path / "large.json").write_text(f"[{','.join([record] * 25_000)}]")
    folder = DataFolder(spark, str(tmp_path))
    max_records = (
        folder.parsed_data_set("large.json")
        .agg(F.max(array_size("records")))
        .first()[0]
    )
    assert max_records * len(record) < 2 * array_files.CHUNK_BYTES + 2 * len(record)
    data_set = open_data_set(folder, "large.json")
    assert (data_set.status, data_set.record_count) == ("loaded", 25_000)


@pytest.mark.parametrize("whole_file_bytes, per_chunk", [(0, 1), (0, 7), (1 << 20, 7)])
def test_salvage_recovers_records_before_first_parse_error(
    spark, tmp_path, configure, whole_file_bytes, per_chunk
):
    multibyte_json = '[{"url":"\ufffd"},{"url":"å🐕"},{}]'.encode()
    contents = [
        *generate_corrupt_files(),
        *(multibyte_json[:end] for end in range(len(multibyte_json))),
    ]
    contents += [
        multibyte_json.replace(b"},", bad_token, 1)
        for bad_token in (b"},{", b"}},", b"}],[", b"},[")
    ]
    expected = []
    for index, content in enumerate(contents):
        (tmp_path / (name := f"competition_results_{index}.json")).write_bytes(content)
        expected += [
            (name, *url) for url in enumerate(parse_urls_before_error(content), 1)
        ]
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(per_chunk)})
    folder = DataFolder(spark, str(tmp_path), whole_file_bytes=whole_file_bytes)
    parsed_df = folder.parse_damaged(folder.result_files(), keys_only=True)
    assert len(expected) > 500
    assert_rows(
        result_files.explode_records(parsed_df).select("file_name", "record_no", "url"),
        expected,
    )


def test_chunks_stay_bounded_after_parse_error_in_large_file(
    spark, tmp_path, monkeypatch
):
    def pieces_with_size_check(chunks):
        pieces_df = original_pieces(chunks)
        assert pieces_df.filter(length("data") > 3 * array_files.CHUNK_BYTES).isEmpty()
        return pieces_df

    original_pieces = array_files._pieces
    monkeypatch.setattr(array_files, "_pieces", pieces_with_size_check)
    monkeypatch.setattr(array_files, "CHUNK_BYTES", 5000)
    bad_tokens = ["{", "[", '"', "}", "x", '{"a":[{"b":']
    for file_index, bad_token in enumerate(bad_tokens):
        records = [json.dumps({"url": f"?arr={file_index}-{i}"}) for i in range(5000)]
        records[1000] = bad_token + records[1000]
        (tmp_path / f"competition_results_{file_index}.json").write_text(
            f"[{','.join(records)}]"
        )
    salvaged_df = salvage_records(
        DataFolder(spark, str(tmp_path), whole_file_bytes=0), at(5)
    )
    expected = [
        (f"?arr={file_index}-{i}", i + 1)
        for file_index in range(len(bad_tokens))
        for i in range(1000)
    ]
    assert_rows(salvaged_df.select("url", "record_no"), expected)
