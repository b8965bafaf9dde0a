"""Profile an archive: its size, a sample record, category counts, and one example dog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from scentboard.functions.arrays import size_of
from scentboard.functions.records import count_entries
from scentboard.operators.dog_reports import build_fixed_category_report
from scentboard.operators.flatten import flatten
from scentboard.operators.overview import DISTINCT_COUNT_COLUMNS, value_counts
from scentboard.schemas import SEARCH_COLUMNS

# Source columns for the value-count sections and the distinct-count items.
CATEGORY_SECTIONS = {"sok": "typ_av_sok", "typ": "typ", "klass": "klass"}
DISTINCT_ITEMS = {
    item: DISTINCT_COUNT_COLUMNS[item]
    for item in ("dogs", "handlers", "places", "organisers")
}

PREVIEW_FIELDS = ("datum", "plats", "typ", "klass")
NOT_AVAILABLE = "N/A"


def explore(records: DataFrame, example_dog: str) -> DataFrame:
    """Build the report as rows of ``section``, ``item``, count ``n`` and, for the dog, ``mean``.

    The sections are ``size``, ``preview`` (the first record), ``sok``, ``typ``, ``klass``,
    ``distinct``, and ``dog``, which is absent if the example dog has no entries.
    """
    searches = flatten(records)
    counts = (
        _record_summary_rows(records)
        .union(_search_summary_rows(searches))
        .filter(col("item").isNotNull())
        .groupBy("section", "item")
        .agg(F.sum("n").alias("n"), lit(None).cast("double").alias("mean"))
    )
    dog_report = build_fixed_category_report(
        searches.filter(col("stamtavlenamn") == example_dog)
    )
    return counts.union(
        dog_report.select(lit("dog"), "typ_av_sok", "searches", "avg_points")
    )


def preview_searches(records: DataFrame, count: int = 5) -> DataFrame:
    """Return the first rows of the flattened archive, with its total row and column counts.

    These rows come from the first ``count`` records that have entries, so only those are flattened.
    """
    sort_columns = ["record_id", "set_no", "entry_no"]
    first_records = (
        records.filter(count_entries() > 0).orderBy("record_id").limit(count)
    )
    first_rows = (
        flatten(first_records, keep=["record_id"]).orderBy(*sort_columns).limit(count)
    )
    return first_rows.select(
        row_number().over(Window.orderBy(*sort_columns)).alias("row_no"),
        records.agg(F.sum(count_entries())).scalar().alias("table_rows"),
        lit(len(SEARCH_COLUMNS)).alias("table_columns"),
        *SEARCH_COLUMNS,
    )


def _summary_row(section: Column | str, item: Column | str, n: Column | int) -> Column:
    return struct(
        lit(section).alias("section"),
        lit(item).alias("item"),
        lit(n).cast("bigint").alias("n"),
    )


def _record_summary_rows(records: DataFrame) -> DataFrame:
    """Build record-level summary rows, plus zero defaults so an empty archive still has counts."""
    preview = concat_ws(
        "|", *[coalesce(name, lit(NOT_AVAILABLE)) for name in PREVIEW_FIELDS]
    )
    summary_rows = array(
        _summary_row("size", "competitions", F.count("*")),
        min_by(_summary_row("preview", preview, size_of("resultat.sok")), "record_id"),
        _summary_row("size", "searches", 0),
        *[_summary_row("distinct", item, 0) for item in DISTINCT_ITEMS],
    )
    return records.agg(summary_rows.alias("lines")).select(inline("lines"))


def _search_summary_rows(searches: DataFrame) -> DataFrame:
    """Build partial counts for each distinct value of the reported columns in a single scan."""
    counts = value_counts(
        searches, [*CATEGORY_SECTIONS.values(), *DISTINCT_ITEMS.values()]
    )
    field = col("field")
    value = col("choice")
    count = col("searches")
    summary_rows = [when(field == "klass", _summary_row("size", "searches", count))]
    for section, name in CATEGORY_SECTIONS.items():
        summary_rows.append(when(field == name, _summary_row(section, value, count)))
    for item, name in DISTINCT_ITEMS.items():
        summary_rows.append(when(field == name, _summary_row("distinct", item, 1)))
    return counts.select(inline(array(*summary_rows)))
