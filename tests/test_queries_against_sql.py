"""Check that every query with a reference SQL statement returns the same rows as DuckDB.

Query planning dominates the runtime on tables this small, so the checks run concurrently.
"""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from scentboard.plans.catalog import get_all_queries, has_sql, load_sql
from tests.support.comparison import assert_equals_sql
from tests.support.messy_tables import MessyTableGenerator
from tests.support.rows import write_tables
from tests.support.settings import as_on_a_cluster, configured

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]


def run_selected_checks(request, spark, tables_dir: str) -> dict[str, Future]:
    """Run checks for selected tests using the calling fixture; return completed futures by query."""

    def check_query(name):
        assert_equals_sql(QUERIES[name](spark, tables_dir), load_sql(name), tables_dir)

    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(check_query, name) for name in query_names}


@pytest.fixture(scope="module")
def on_realistic(request, spark, data_dir):
    return run_selected_checks(request, spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="module")
def on_messy(request, spark, tmp_path_factory):
    tables_dir = write_tables(
        tmp_path_factory.mktemp("messy"), **MessyTableGenerator(seed=1).all()
    )
    with as_on_a_cluster(spark), configured(
        spark, {"spark.sql.session.timeZone": "Asia/Kabul"}
    ):
        return run_selected_checks(request, spark, tables_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, tmp_path_factory):
    return run_selected_checks(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_realistic_tables(on_realistic, name):
    on_realistic[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_messy_tables_in_non_default_time_zone(on_messy, name):
    on_messy[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_empty_tables(on_empty, name):
    on_empty[name].result()


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - {*QUERIES_WITH_SQL, "open_named_dataset"})
)
def test_estimates_and_models_return_no_rows_for_empty_tables(spark, tmp_path, name):
    assert QUERIES[name](spark, write_tables(tmp_path)).isEmpty()
