"""Assemble competition records from their result pages.

Each page is parsed once, however many records link to it. Every window and aggregation covers only
the sub-pages exploded from one input record, and they all share a single shuffle on ``key``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    first,
    lit,
    min_by,
    sort_array,
    struct,
    transform,
    when,
)

from scentboard.functions import result_page
from scentboard.functions.competition_page import parse_button_search_type
from scentboard.operators.fetches import (
    current_pages,
    get_current_fetches_for_urls,
    extract_page_fields,
)
from scentboard.operators.skew import skew_safe_join
from scentboard.operators.subpages import explode_subpages, with_details
from scentboard.schemas import DETAIL_COLUMNS
from scentboard.vocabulary import ALL_ELEMENTS, SINGLE_ELEMENT, TOTAL

COLLECTED = "collected"


def _subpages_for_type(records: DataFrame, competition_type: str) -> DataFrame:
    return explode_subpages(
        with_details(records).filter(col("typ") == competition_type), ["record_id"]
    )


def _with_element(pages: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``element``: the search type taken from the heading of a preceding total page."""
    has_element_heading = col("is_total") & ~col("heading").isin("", TOTAL)
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy("page_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    element = first(when(has_element_heading, col("heading")), ignorenulls=True).over(
        preceding_window
    )
    return pages.withColumn("element", element)


def _element_or_total() -> Column:
    return coalesce("element", when(col("is_total"), TOTAL))


def derive_single_element_search_types(
    records: DataFrame, result_pages: DataFrame
) -> DataFrame:
    """Derive the search type (``sok``) for each sub-page of the TEM records.

    TEM button labels only number the searches, so the type is read from the total page's heading
    and forward-filled to all subsequent pages.
    """
    pages = _subpages_for_type(records, SINGLE_ELEMENT)
    total_pages = get_current_fetches_for_urls(result_pages, pages.filter("is_total"))
    pages = skew_safe_join(
        pages,
        extract_page_fields(total_pages, heading=result_page.heading),
        "url",
        how="left",
    )
    return _with_element(pages, ["record_id"]).select(
        "record_id", "page_no", _element_or_total().alias("sok")
    )


def derive_all_elements_search_types(records: DataFrame) -> DataFrame:
    """Derive the search type (``sok``) for each TSM sub-page from its button label."""
    return _subpages_for_type(records, ALL_ELEMENTS).select(
        "record_id",
        "page_no",
        "page_type",
        parse_button_search_type(col("page_type")).alias("sok"),
    )


def _aggregate_pages_by_record(
    records: DataFrame, pages: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate pages (``url``, ``good``, ``heading``, ...) by record and derive its outcome."""
    record_columns = [*key, "main_url", "fetch_error", *DETAIL_COLUMNS]
    links = explode_subpages(with_details(records), record_columns, keep_empty=True)
    record_pages = _with_element(skew_safe_join(links, pages, "url", how="left"), key)

    needs_heading = (
        (col("typ") == SINGLE_ELEMENT) & col("is_total") & col("element").isNull()
    )
    is_unparsable = col("is_total").isNull() | (needs_heading & (col("heading") == ""))
    num_subpages = count("page_no")
    num_failed_pages = num_subpages - count_if("good")
    outcome = (
        when(num_subpages == 0, "no_subpages")
        .when(num_failed_pages > 0, "page_failed")
        .when(bool_or(is_unparsable), "unparsable")
        .otherwise(COLLECTED)
    )
    return record_pages.groupBy(*record_columns).agg(
        outcome.alias("outcome"),
        num_subpages.alias("subpages"),
        num_failed_pages.alias("failed_pages"),
        *aggregates,
    )


def outcomes(
    records: DataFrame, result_pages: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Determine the assembly outcome of each sub-page record without parsing its entries.

    ``outcome`` is one of ``collected``, ``no_subpages``, ``page_failed`` or ``unparsable``. A single
    bad page rejects the entire competition, so that it is retried on the next run.
    """
    fetches = get_current_fetches_for_urls(result_pages, explode_subpages(records, []))
    pages = extract_page_fields(
        fetches, heading=result_page.heading, has_list=result_page.has_result_list
    )
    record_outcomes = _aggregate_pages_by_record(
        records, pages, key, count_if("has_list").alias("result_sets")
    )
    collected_result_sets = when(col("outcome") == COLLECTED, col("result_sets"))
    return record_outcomes.withColumn("result_sets", collected_result_sets)


def assemble(
    records: DataFrame, result_pages: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Build one nested competition record per sub-page record, with ``outcome`` as in ``outcomes``.

    Only the records whose outcome is ``collected`` are complete.
    """
    html = col("html")
    links = explode_subpages(records, [])
    page_roles = links.groupBy("url").agg(
        bool_or("is_total").alias("as_total"),
        bool_or(~col("is_total")).alias("as_search"),
    )
    pages = current_pages(result_pages, page_roles).select(
        "url",
        lit(True).alias("good"),
        when(col("as_total"), result_page.heading(html)).alias("heading"),
        when(col("as_total"), result_page.panel_judges(html)).alias("panel"),
        when(col("as_search"), result_page.search_judge(html)).alias("judge"),
        result_page.entries(html).alias("tabell"),
    )
    search_type = when(col("typ") == SINGLE_ELEMENT, _element_or_total()).when(
        col("typ") == ALL_ELEMENTS, parse_button_search_type(col("page_type"))
    )
    judges = when(col("is_total"), col("panel")).otherwise(array("judge"))
    result_set = struct(
        "page_no", search_type.alias("sok"), judges.alias("domare"), "tabell"
    )
    sorted_results = sort_array(
        collect_list(when(col("tabell").isNotNull(), result_set))
    )
    return _aggregate_pages_by_record(
        records,
        pages,
        key,
        min_by("url", "page_no").alias("url"),
        transform(sorted_results, lambda item: item.dropFields("page_no")).alias(
            "resultat"
        ),
    )


def build_retry_backlog(record_outcomes: DataFrame) -> DataFrame:
    """Aggregate uncollected links from ``outcomes`` or ``assemble`` by ``main_url`` and reason."""
    return (
        record_outcomes.filter(col("outcome") != COLLECTED)
        .groupBy("main_url", coalesce("fetch_error", "outcome").alias("reason"))
        .agg(count("*").alias("listings"), F.max("subpages").alias("subpages"))
    )
