"""Derive each page's current state from a fetch log that contains retries and duplicates."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from scentboard.operators.picking import ROW_POSITION_COLUMNS, pick, with_row_positions
from scentboard.operators.skew import estimate_num_tasks

MIN_ERROR_STATUS = 400

# HTML compresses well in a shuffle but is slow to parse, so sizing by bytes gives a few long tasks.
PAGES_PER_TASK = 2000

# Sort key for fetches of the same URL; greater values are more recent.
RECENCY_COLUMNS = ("fetched_at", "fetch_id")


def is_successful_fetch(body_col: str = "html") -> Column:
    """Return whether a fetch has a non-error status and a body. The result is never null."""
    has_ok_status = coalesce(col("http_status") < MIN_ERROR_STATUS, lit(False))
    return has_ok_status & col(body_col).isNotNull()


def current_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch for each URL, whether or not it succeeded.

    Uses an aggregation rather than a window, so a frequently fetched URL is reduced to one row
    per task before the shuffle.
    """
    fetch_struct = struct(*[name for name in fetches.columns if name != "url"])
    latest_fetch = max_by(fetch_struct, struct(*RECENCY_COLUMNS)).alias("fetch")
    return fetches.groupBy("url").agg(latest_fetch).select("url", "fetch.*")


def get_current_fetches_for_urls(
    fetches: DataFrame, requested_urls: DataFrame
) -> DataFrame:
    """Return only the latest fetch for each ``url`` in ``requested_urls``.

    Row positions are computed from the log's narrow columns and then used to filter at scan time,
    so old versions and unrequested pages are never parsed, sorted or shuffled.
    """
    positioned = with_row_positions(fetches, "fetch_id")
    latest_positions = current_fetches(
        positioned.select("url", *RECENCY_COLUMNS, *ROW_POSITION_COLUMNS)
    )
    return pick(
        positioned,
        latest_positions.join(
            requested_urls.select("url").distinct(), "url", "left_semi"
        ),
    )


def extract_page_fields(
    fetches: DataFrame, **extractors: Callable[[Column], Column]
) -> DataFrame:
    """Return a success flag (``good``) and small extracted fields for each URL's latest fetch.

    The ``extractors`` run before the shuffle, so the HTML itself is never shuffled.
    """
    fields = [
        when(is_successful_fetch(), extract(col("html"))).alias(name)
        for name, extract in extractors.items()
    ]
    pages = fetches.select(
        "url", *RECENCY_COLUMNS, is_successful_fetch().alias("good"), *fields
    )
    return current_fetches(pages).drop(*RECENCY_COLUMNS)


def current_pages(
    fetches: DataFrame, requested_urls: DataFrame | None = None
) -> DataFrame:
    """Return the ``html`` of each URL whose latest fetch succeeded.

    Use this before expensive parsing to skip old versions. If given, ``requested_urls`` must have
    one row per ``url``; the result is limited to those pages and includes its other columns.
    """
    if requested_urls is not None:
        num_tasks = estimate_num_tasks(
            fetches.sparkSession, requested_urls.count(), PAGES_PER_TASK
        )
        requested_fetches = get_current_fetches_for_urls(
            fetches, requested_urls
        ).repartition(num_tasks, "url")
        return current_pages(requested_fetches).join(
            requested_urls.repartition(num_tasks, "url"), "url"
        )
    pages = fetches.select(
        "url", *RECENCY_COLUMNS, when(is_successful_fetch(), col("html")).alias("html")
    )
    return current_fetches(pages).dropna(subset="html").select("url", "html")
