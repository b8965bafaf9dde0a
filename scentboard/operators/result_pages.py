"""Extract judges, entries and corrections from result pages."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, max_by, min_by, struct, when

from scentboard.functions import result_page
from scentboard.functions.text import words
from scentboard.operators.fetches import (
    RECENCY_COLUMNS,
    current_pages,
    is_successful_fetch,
    get_current_fetches_for_urls,
    extract_page_fields,
)
from scentboard.operators.lists import unnest
from scentboard.operators.selection import drop_null_measures
from scentboard.operators.subpages import explode_subpages


def _extract_linked_page_fields(
    records: DataFrame,
    result_pages: DataFrame,
    is_total: bool,
    **extractors: Callable[[Column], Column]
) -> DataFrame:
    urls = (
        explode_subpages(records, [])
        .filter(col("is_total") == is_total)
        .select("url")
        .distinct()
    )
    pages = extract_page_fields(
        get_current_fetches_for_urls(result_pages, urls), **extractors
    )
    return pages.join(urls, "url", "left_semi").filter("good")


def total_page_judges(records: DataFrame, result_pages: DataFrame) -> DataFrame:
    """Return one row per judge on each total page linked from the sub-page records."""
    panels = _extract_linked_page_fields(
        records, result_pages, is_total=True, judges=result_page.panel_judges
    )
    return unnest(panels, ["url"], "judges", "judge_no").withColumnRenamed(
        "item", "judge"
    )


def extract_search_page_judges(
    records: DataFrame, result_pages: DataFrame
) -> DataFrame:
    """Extract the judge of each single-search page linked from the sub-page records."""
    judges = _extract_linked_page_fields(
        records, result_pages, is_total=False, judge=result_page.search_judge
    )
    return judges.select("url", "judge")


def find_unparsable_judges(records: DataFrame, result_pages: DataFrame) -> DataFrame:
    """Find linked pages that have judge text from which no name can be parsed."""
    links = (
        drop_null_measures(explode_subpages(records, []), "is_total")
        .select("url", "is_total")
        .distinct()
    )
    fetches = get_current_fetches_for_urls(result_pages, links)
    judge_texts = extract_page_fields(
        fetches, panel=result_page.panel_text, paragraph=result_page.judge_paragraph
    )
    is_total = col("is_total")
    panel = col("panel")
    paragraph = col("paragraph")
    text = when(is_total, panel).otherwise(paragraph)
    has_no_name = when(is_total, result_page.names_in_panel(panel).isNull()).otherwise(
        result_page.extract_judge_name(paragraph).isNull()
    )
    return (
        judge_texts.join(links, "url")
        .filter(text.isNotNull() & has_no_name)
        .select("url", "is_total", array_join(words(text), " ").alias("judge_text"))
    )


def extract_page_entries(result_pages: DataFrame) -> DataFrame:
    """Return one row per entry on the current version of each result page."""
    entries = result_page.entries(col("html"))
    exploded = unnest(current_pages(result_pages), ["url"], entries, "entry_no")
    return exploded.select("url", "entry_no", "item.*")


def detect_corrections(result_pages: DataFrame) -> DataFrame:
    """Find entries that differ between the first and last successful fetch of a page.

    Entries are matched by start number; if a page has duplicate numbers, the first entry is used.
    Only pages whose result list has changed are parsed.
    """
    result_lists = result_pages.filter(is_successful_fetch()).select(
        "url",
        struct(*RECENCY_COLUMNS).alias("recency"),
        result_page.extract_result_list(col("html")).alias("list"),
    )
    changed_lists = (
        result_lists.groupBy("url")
        .agg(
            min_by("list", "recency").alias("old"),
            max_by("list", "recency").alias("new"),
        )
        .filter(~col("old").eqNullSafe(col("new")))
        .unpivot("url", ["old", "new"], "version", "list")
    )
    entries = unnest(
        changed_lists, ["url", "version"], result_page.entries(col("list")), "entry_no"
    )

    def get_first_result(version: str) -> Column:
        result = struct(
            "item.placement", "item.points", "item.faults", "item.time_text"
        )
        position = when(col("version") == version, col("entry_no"))
        return min_by(result, position).alias(version)

    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        entries.filter(col("item.start_number").isNotNull())
        .groupBy("url", "item.start_number")
        .agg(get_first_result("old"), get_first_result("new"))
        .filter(~old.eqNullSafe(new))
        .select(
            "url",
            "start_number",
            change_kind.alias("change_kind"),
            old["points"].alias("old_points"),
            new["points"].alias("new_points"),
            old["faults"].alias("old_faults"),
            new["faults"].alias("new_faults"),
        )
    )
