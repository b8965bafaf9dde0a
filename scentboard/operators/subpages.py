"""Resolve listed competitions to their result pages (sub-pages).

A *sub-page record* is one listed link with the listing's details and its list of sub-pages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, when

from scentboard.functions import competition_page, listing_page
from scentboard.functions.text import last_word, words
from scentboard.operators.fetches import (
    get_current_fetches_for_urls,
    extract_page_fields,
)
from scentboard.operators.lists import unnest
from scentboard.operators.skew import skew_safe_join
from scentboard.vocabulary import TOTAL


def _parse_page_buttons(competition_pages: DataFrame, base_url: str) -> DataFrame:
    pages = extract_page_fields(
        competition_pages,
        subpages=lambda page: competition_page.extract_result_buttons(page, base_url),
    )
    return pages.withColumnRenamed("url", "main_url")


def extract_subpage_buttons(competition_pages: DataFrame, base_url: str) -> DataFrame:
    """Return one row per result button on the current version of each competition page."""
    pages = _parse_page_buttons(competition_pages, base_url)
    return unnest(pages, ["main_url"], "subpages", "page_no").select(
        "main_url", "page_no", "item.*"
    )


def build_subpage_records(
    links: DataFrame, competition_pages: DataFrame, base_url: str
) -> DataFrame:
    """Build one sub-page record per listed link.

    If the competition page is missing or its fetch failed, the record has no sub-pages and its
    ``fetch_error`` is ``not_fetched`` or ``fetch_failed``, respectively.
    """
    listed_links = links.withColumnsRenamed(
        {"url": "main_url", "link_text": "original_text"}
    )
    pages = _parse_page_buttons(
        get_current_fetches_for_urls(competition_pages, links), base_url
    )
    is_successful = col("good")
    return skew_safe_join(listed_links, pages, "main_url", how="left").select(
        "fetch_id",
        "link_no",
        "main_url",
        coalesce("subpages", array()).alias("subpages"),
        when(is_successful.isNull(), "not_fetched")
        .when(~is_successful, "fetch_failed")
        .alias("fetch_error"),
        "original_text",
        "list_year",
        "list_type",
    )


def with_details(records: DataFrame) -> DataFrame:
    """Add date, place, type, class, organiser and coordinator, parsed from ``original_text``."""
    tokenized = records.withColumn("words", words("original_text"))
    return tokenized.withColumns(
        listing_page.parse_competition_details(col("words"))
    ).drop("words")


def explode_subpages(
    records: DataFrame, keep_columns: Sequence[str], keep_empty: bool = False
) -> DataFrame:
    """Explode records into one row per sub-page, numbered by ``page_no``.

    ``is_total`` distinguishes total pages from single-search pages; it is null if the button text
    is blank.
    """
    pages = unnest(records, keep_columns, "subpages", "page_no", keep_empty)
    is_total = last_word("item.page_type") == TOTAL
    return pages.select(*keep_columns, "page_no", "item.*", is_total.alias("is_total"))
