"""Tests for the schema audit of result files. The drifted records are synthetic test data."""

import json

from scentboard.cli import main
from scentboard.jobs.formats import audit_formats
from scentboard.sources import array_files
from scentboard.sources.data_folder import DataFolder
from scentboard.sources.result_files import explode_records
from tests.support import rows
from tests.support.comparison import assert_rows, get_executed_plan, collect_sorted_rows

ENTRY_PATH = "[].resultat[].tabell[]"
DRIFTED_RECORD = {
    "url": 7,
    "plats": {"ort": "Lund"},
    "klass": None,
    "arrangor": "Klubben",
    "resultat[]": {"sök": "total"},
    "resultat": [
        {
            "domare": "Anna Ek",
            "tabell": [{"points": "25", "faults": 0}, {"points": 2.5}],
        },
        {
            "domare": [True, '{"a": "]'],
            "tabell": [{"points": 2**63, "chip": [{"no": 1}]}],
        },
    ],
}


def make_data_folder(spark, path, *contents, **folder_options):
    for hours, content in enumerate(contents):
        file = rows.result_file(hours, content)
        (path / file["file_name"]).write_text(file["file_text"], encoding="utf-8")
    return DataFolder(spark, str(path), **folder_options)


def get_schema_drift(folder):
    drift_df = audit_formats(folder).filter("verdict <> 'read'")
    return drift_df["path", "kind", "verdict", "occurrences"]


def test_each_schema_mismatch_is_reported_once_and_matches_loader_behavior(
    spark, tmp_path
):
    folder = make_data_folder(spark, tmp_path, json.dumps([DRIFTED_RECORD]))
    expected = [
        ("[].url", "integer", "read_as_text", 1),
        ("[].plats", "object", "read_as_text", 1),
        ("[].arrangor", "string", "unknown_key", 1),
        ('[]."resultat[]"', "object", "unknown_key", 1),
        ("[].resultat[].domare", "string", "wrong_type", 1),
        ("[].resultat[].domare[]", "boolean", "read_as_text", 1),
        (f"{ENTRY_PATH}.points", "string", "wrong_type", 1),
        (f"{ENTRY_PATH}.points", "number", "wrong_type", 2),
        (f"{ENTRY_PATH}.chip", "list", "unknown_key", 1),
    ]
    assert_rows(get_schema_drift(folder), expected)

    (record,) = explode_records(folder.parsed_results()).collect()
    assert (record.url, json.loads(record.plats), record.arrangor) == (
        "7",
        {"ort": "Lund"},
        None,
    )
    assert [result_set.domare for result_set in record.resultat] == [
        None,
        ["true", '{"a": "]'],
    ]
    assert [
        entry.points for result_set in record.resultat for entry in result_set.tabell
    ] == [None] * 3


def test_audit_derives_first_and_last_seen_from_readable_files_in_one_scan(
    spark, tmp_path
):
    texts = (
        '[{"new": 1}',
        '[{"url": ""}]',
        '[{"new": 1, "new": 2}]',
        "[]",
        '[{"new": 3}]',
        None,
    )
    files = [rows.result_file(hours, text) for hours, text in enumerate(texts)]
    files += [
        rows.result_file(9, '[{"new": 4}, 5]'),
        {**files[2], "file_name": "backup.json"},
    ]
    rows.write_part(tmp_path / "files.parquet", "result_files", files)
    imported_df = spark.read.parquet(f"{tmp_path}/files.parquet")
    audit_df = audit_formats(DataFolder(spark, str(tmp_path), imported_df))

    def get_provenance(first, last):
        return files[first]["file_name"], rows.at(first), rows.at(last)

    expected = [
        ("[]", "object", "object", "read", 3, 3, *get_provenance(1, 4)),
        ("[].url", "string", "string", "read", 1, 1, *get_provenance(1, 1)),
        ("[].new", "integer", None, "unknown_key", 3, 2, *get_provenance(2, 4)),
    ]
    assert_rows(audit_df, expected)
    assert get_executed_plan(audit_df).count("FileScan") == 1


def test_deep_nesting_and_long_keys_do_not_mask_other_drift(spark, tmp_path):
    nested_json = '{"a":' * 5000 + "0" + "}" * 5000
    text = f'[{{"plats": {nested_json}, "resultat": [{{"{"k" * 100_000}": 1, "sök": 2}}], "x": "y"}}]'
    expected = [
        ("[].plats", "object", "read_as_text", 1),
        ("[].resultat[].", "integer", "unknown_key", 1),
        ("[].resultat[].sök", "integer", "read_as_text", 1),
        ("[].x", "string", "unknown_key", 1),
    ]
    assert_rows(get_schema_drift(make_data_folder(spark, tmp_path, text)), expected)


def test_chunked_audit_matches_whole_file_audit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(array_files, "CHUNK_BYTES", 500)
    text = json.dumps([DRIFTED_RECORD] * 20, ensure_ascii=False, indent=1)
    whole_file_folder = make_data_folder(
        spark, tmp_path, text, text[:-40], [rows.record()]
    )
    chunked_folder = DataFolder(spark, whole_file_folder.path, whole_file_bytes=1000)
    expected = collect_sorted_rows(audit_formats(whole_file_folder))
    assert ("[]", "object", "object", "read", 21, 2) in [row[:6] for row in expected]
    assert_rows(audit_formats(chunked_folder), expected)


def test_formats_command_prints_only_schema_drift(spark, tmp_path, capsys):
    make_data_folder(spark, tmp_path, '[{"url": "a", "weather": "rain"}]')
    main(["formats", "--data", str(tmp_path)])
    output = capsys.readouterr().out
    assert "[].weather" in output and "[].url" not in output
