"""Test the load, merge, validate and publish jobs across repeated runs."""

from pyspark.sql.functions import col, rand

from scentboard.jobs import archive, exploration, history, loading, publishing
from scentboard.schemas import RECORD_COLUMNS
from scentboard.sources.data_folder import DataFolder
from scentboard.sources.result_files import parse_records
from tests.support import rows
from tests.support.comparison import assert_rows, collect_sorted_rows


def version(url, location):
    return rows.record(url, rows.result_set("total", {"points": 1}), plats=location)


def make_files_df(spark, *files):
    return rows.make_dataframe(spark, "result_files", files)


def parse_test_files(spark, *files):
    return parse_records(make_files_df(spark, *files))


def test_reload_overwrites_table(spark, tmp_path, caplog):
    table_dir = str(tmp_path / "searches")
    # The truncated file is synthetic test data.
    files = rows.result_file(0, [version("a", "")]), rows.result_file(
        1, '[{"url": "b"},'
    )
    folder = DataFolder(spark, str(tmp_path / "data"), make_files_df(spark, *files))
    first_load = loading.load_searches(folder, table_dir)
    assert_rows(
        first_load.searches.select("plats", "forare", "poang", "fel"),
        [("", "", 1, None)],
    )
    assert_rows(first_load.unreadable_files, [(files[1]["file_name"], rows.at(1))])
    assert files[1]["file_name"] in caplog.text

    loading.load_searches(DataFolder(spark, str(tmp_path / "missing")), table_dir)
    assert loading.get_searches_table(spark, table_dir).read().isEmpty()


def test_merge_keeps_first_seen_record_per_key(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    stored_df = rows.make_dataframe(
        spark, "competitions", [rows.stored(version("?arr=1", "stored"), hours=9)]
    )
    records = [
        version("?arr=1", "x"),
        version("?arr=2", "first"),
        version("?arr=2&m=1", "x"),
    ]
    file = rows.result_file(
        5, [*records, version("no id", "by url"), version(None, "no url")]
    )
    first_merge = archive.merge_new(
        parse_test_files(spark, file), archive_dir, stored_df
    )
    expected = [("1", "stored"), ("2", "first"), ("no id", "by url")]
    assert_rows(first_merge.records.select("merge_key", "plats"), expected)

    older_file = rows.result_file(
        1, [version("?arr=2", "x"), version("?arr=3", "added")]
    )
    second_merge = archive.merge_new(
        parse_test_files(spark, file, older_file), archive_dir
    )
    assert_rows(
        second_merge.records.select("merge_key", "plats"), [*expected, ("3", "added")]
    )
    assert_rows(second_merge.set_aside.select("plats"), [("no url",)])
    assert (
        collect_sorted_rows(second_merge.records, "resultat")
        == collect_sorted_rows(stored_df, "resultat") * 4
    )
    assert spark.read.parquet(f"{archive_dir}/records/0000000001-changes").count() == 1


def test_upsert_is_independent_of_file_order(spark, tmp_path):
    stored_df = rows.make_dataframe(
        spark, "competitions", [rows.stored(version("?arr=1", "x"), hours=5)]
    )
    old_file = rows.result_file(1, [version("?arr=1", "x"), version("?arr=2", "only")])
    new_file = rows.result_file(
        5, [version("?arr=1", "x"), version("?arr=1", "last"), version("u", "")]
    )

    results = []
    for order, files in {
        "forward": (old_file, new_file),
        "backward": (new_file, old_file, new_file),
    }.items():
        for index, file in enumerate(files):
            incoming = parse_test_files(spark, file)
            initial_df = None if index else stored_df
            update = archive.upsert_corrected(
                incoming, str(tmp_path / order), initial_df
            )
        results.append(collect_sorted_rows(update.records))
        assert_rows(update.set_aside.select("url"), [("u",)])
    assert results[0] == results[1]
    assert_rows(
        update.records.select("merge_key", "change_kind", "plats"),
        [("1", "replaced", "last"), ("2", "inserted", "only")],
    )


def test_history_supports_point_in_time_reads(spark, tmp_path):
    first_file = rows.result_file(1, [version("?arr=1", "old"), version("no id", "")])
    second_file = rows.result_file(
        3, [version("?arr=1", "new"), version("?arr=2", "late")]
    )
    # The truncated file is synthetic test data.
    parsed_files = parse_test_files(
        spark, second_file, first_file, rows.result_file(2, "[")
    )
    result = history.rebuild_history(parsed_files, str(tmp_path))
    assert_rows(result.set_aside.select("url"), [("no id",)])
    assert_rows(result.unreadable_files.select("written_at"), [(rows.at(2),)])
    for hours, locations in {
        0: [],
        1: ["old"],
        2.9: ["old"],
        3: ["late", "new"],
    }.items():
        snapshot_df = history.read_archive_as_of(spark, str(tmp_path), rows.at(hours))
        points = col("resultat")[0]["tabell"][0]["points"]
        assert_rows(
            snapshot_df.select("plats", points),
            [(location, 1) for location in locations],
        )


def test_validate_routes_every_record_unchanged_to_clean_or_quarantine(spark, tmp_path):
    records = [
        version("?arr=1", "a"),
        version("?arr=1&m=1", "b"),
        dict.fromkeys(RECORD_COLUMNS),
    ]
    stored_df = rows.make_dataframe(spark, "competitions", map(rows.stored, records))
    archive.validate(stored_df.limit(1), str(tmp_path))
    result = archive.validate(stored_df, str(tmp_path))
    assert_rows(
        result.quarantine.select("record_id", "problems"),
        [(2, "repeated"), (3, "no_id,bad_date,bad_type,bad_class,no_entries")],
    )
    assert collect_sorted_rows(
        result.clean.union(result.quarantine).drop("problems")
    ) == collect_sorted_rows(stored_df)


def test_sample_is_complete_and_independent_of_row_order(spark, data_dir, tmp_path):
    stored_df = spark.read.parquet(str(data_dir / "sf0.001" / "competitions.parquet"))
    sample_df = publishing.export_sample(
        stored_df, DataFolder(spark, str(tmp_path)), size=5
    ).records
    shuffled_sample_df = publishing.sample_records(
        stored_df.orderBy(rand(3)).repartition(3), size=5
    )
    assert sample_df.count() == 5
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        shuffled_sample_df, *sample_df.columns
    )


def test_exploration_handles_missing_example_dog(spark):
    entries = [{"dog_full_name": name} for name in ("C", "A", "B")]
    stored_df = rows.make_dataframe(
        spark, "competitions", [rows.record("a", rows.result_set("x", *entries))]
    )
    assert exploration.explore(stored_df, "Nobody").filter("section = 'dog'").isEmpty()
    assert_rows(
        exploration.preview_searches(stored_df, 2).select("stamtavlenamn"),
        [("C",), ("A",)],
    )
