"""Track each known competition's collection stage, from listing to archive."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from scentboard.functions.records import count_entries
from scentboard.functions.urls import competition_id


def compute_collection_coverage(
    links: DataFrame,
    pending_records: DataFrame,
    file_records: DataFrame,
    archived_records: DataFrame,
) -> DataFrame:
    """Return one row per competition id in the links, sub-page records, result files or archive.

    ``stage`` is the furthest stage reached: ``listed_only``, ``stopped``, ``saved_empty``,
    ``file_only`` or ``archived``. A competition saved without entries counts as collected, so it is
    never retried. ``entries`` is the maximum entry count across its saved ``copies``.
    """
    year, null_col = col("list_year"), lit(None)
    sources = [
        _to_coverage_rows(links, "listing", "url", year, null_col),
        _to_coverage_rows(pending_records, "waiting", "main_url", year, null_col),
        _to_coverage_rows(file_records, "file", "url", null_col, count_entries()),
        _to_coverage_rows(
            archived_records, "archive", "url", null_col, count_entries()
        ),
    ]
    source = col("place")
    has_entries = col("entries") > 0
    stage = (
        when(bool_or(has_entries & (source == "archive")), "archived")
        .when(bool_or(has_entries), "file_only")
        .when(count("entries") > 0, "saved_empty")
        .when(bool_or(source == "waiting"), "stopped")
        .otherwise("listed_only")
    )
    return (
        reduce(DataFrame.union, sources)
        .filter(col("comp_id").isNotNull())
        .groupBy("comp_id")
        .agg(
            stage.alias("stage"),
            F.min("list_year").alias("list_year"),
            count_if(source == "listing").alias("listings"),
            count("entries").alias("copies"),
            F.max("entries").alias("entries"),
        )
    )


def _to_coverage_rows(
    df: DataFrame, source: str, url_col: str, year: Column, entry_count: Column
) -> DataFrame:
    projected = df.select(competition_id(url_col), lit(source), year, entry_count)
    return projected.toDF("comp_id", "place", "list_year", "entries")
