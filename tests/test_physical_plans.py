"""Test physical plan properties that determine whether a query scales to large tables."""

import re

import pytest
from pyspark.sql.functions import col, raise_error, when

from scentboard.operators import assembly
from scentboard.plans.catalog import get_all_queries
from scentboard.sources.inputs import read_table
from tests.support import rows
from tests.support.comparison import get_executed_plan


@pytest.fixture
def plan_of(spark, data_dir, configure, like_a_cluster):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda name: get_executed_plan(
        get_all_queries()[name](spark, str(data_dir / "sf0.001"))
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("top_dogs")
    assert "EqualTo(typ_av_sok,total)" in plan
    assert (
        "ReadSchema: struct<typ_av_sok:string,stamtavlenamn:string,poang:bigint>"
        in plan
    )


def test_scan_prunes_nested_entry_fields(plan_of):
    assert "tabell:array<struct<time_text:string>>" in plan_of("clock_seconds")


@pytest.mark.parametrize(
    "name",
    [
        "flatten_competitions",
        "listing_metadata",
        "result_file_audit",
        "filtered_searches",
    ],
)
def test_row_level_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize("name", ["dog_recent_searches", "top_dogs_per_selection"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["points_histogram", "points_by_time_bin", "placement_by_start_bin"]
)
def test_reused_table_is_scanned_once(plan_of, name):
    assert plan_of(name).count("FileScan") == 1


@pytest.mark.parametrize("name", ["collected_urls", "result_file_audit"])
def test_each_file_is_parsed_once(plan_of, name):
    assert plan_of(name).count("StructField(url") == 1


@pytest.mark.parametrize(
    ("name", "pattern"),
    [
        ("page_participants", "Startnr:"),
        ("competition_parse_outcomes", "(<h2"),
        ("total_page_judges", "(<div"),
        ("find_new_competitions", "page=|tavling"),
    ],
)
def test_page_regex_is_evaluated_once_without_python_udfs(plan_of, name, pattern):
    plan = plan_of(name)
    assert plan.count(pattern) == 1
    assert "Python" not in plan


@pytest.mark.parametrize("judge", [assembly.assemble, assembly.outcomes])
def test_unneeded_html_is_filtered_at_scan(spark, tmp_path, like_a_cluster, judge):
    fetches = [rows.fetch(f"page {n % 50}", "<ul></ul>", hours=n) for n in range(200)]
    pages_df = read_table(
        spark, rows.write_tables(tmp_path, result_pages=fetches), "result_pages"
    )
    is_needed = col("fetch_id").isin(152, 190)
    html_or_error = when(is_needed, col("html")).otherwise(raise_error(col("url")))
    pending = [
        rows.subpage_record("", ("page 1", "Visa total"), ("page 39", "Visa sök 1"))
    ]
    records_df = rows.make_dataframe(spark, "subpage_records", pending)
    result_df = judge(
        records_df, pages_df.withColumn("html", html_or_error), ["record_id"]
    )
    assert re.search(
        r"BroadcastHashJoin \[place_part.*LeftSemi", get_executed_plan(result_df)
    )
    assert result_df.first().outcome == "collected"
