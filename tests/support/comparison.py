"""Compare results regardless of row order, with a tolerance for floating-point numbers."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scentboard.schemas import TABLE_SCHEMAS


def _to_tuples(table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_key(row: tuple) -> tuple:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [f"{value:.6e}" for value in row if isinstance(value, float)],
        str(row),
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order. Timestamps are timezone-aware."""
    return sorted(_to_tuples(df.select(*(columns or ["*"])).toArrow()), key=_sort_key)


def _equal(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows(df: DataFrame, expected, tolerance: float = 1e-9) -> None:
    """Assert that the DataFrame has exactly the expected rows, including duplicates."""
    actual = collect_sorted_rows(df)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _equal(a, b, tolerance) for a, b in pairs
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"surplus: {(actual[len(expected):] + expected[len(actual):])[:3]}"


def run_sql(sql: str, tables_dir) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``tables_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_name in TABLE_SCHEMAS:
            conn.read_parquet(f"{tables_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result = conn.sql(sql).to_arrow_table()
    return result.column_names, _to_tuples(result)


def assert_equals_sql(df: DataFrame, sql: str, tables_dir) -> None:
    """Assert that the DataFrame's columns and rows match the result of a DuckDB query."""
    columns, expected = run_sql(sql, tables_dir)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_rows(df, expected)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def evaluate(spark: SparkSession, column_fn, texts) -> list:
    """Apply a column function to each input string and return the results."""
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return df.select(column_fn(df["text"])).toArrow().column(0).to_pylist()


def assert_column_results(spark: SparkSession, column_fn, expected: dict) -> None:
    """Assert that a column function maps each input string to the expected value."""
    actual = dict(zip(expected, evaluate(spark, column_fn, expected)))
    mismatches = {
        text: (actual[text], value)
        for text, value in expected.items()
        if actual[text] != value
    }
    assert not mismatches, f"(got, expected) by text: {str(mismatches)[:2000]}"
