"""Discover uncollected competitions from the site's listing responses."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_extract, when

from scentboard.functions import listing_page, strict_json
from scentboard.functions.urls import competition_id
from scentboard.operators.fetches import is_successful_fetch
from scentboard.operators.lists import unnest
from scentboard.operators.skew import skew_safe_join

_RESPONSE_COLUMNS = ("fetch_id", "list_year", "list_type", "fetched_at")


@dataclass(frozen=True)
class Site:
    """The site's base URL and the years and list types to collect (``alla`` means all types).

    With ``salvage``, links that precede the error in a malformed JSON response are recovered.
    """

    base_url: str = "https://hundsok.example"
    years: Sequence[int] = (2020, 2021, 2022, 2023, 2024, 2025)
    list_types: Sequence[str] = ("alla",)
    link_keywords: Sequence[str] = listing_page.LINK_KEYWORDS
    salvage: bool = False


def filter_requested_responses(responses: DataFrame, site: Site) -> DataFrame:
    """Filter responses to the configured years and list types."""
    return responses.filter(
        col("list_year").isin(*site.years) & col("list_type").isin(*site.list_types)
    )


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate redelivered responses by ``fetch_id``."""
    return responses.dropDuplicates(["fetch_id"])


def unwrap_responses(
    responses: DataFrame, salvage: bool = False, keep: Sequence[Column] = ()
) -> DataFrame:
    """Extract the HTML ``body`` from each response's JSON envelope.

    ``outcome`` is ``ok`` or the reason the body is missing: ``failed``, ``bad_json`` or ``no_body``.
    With ``salvage``, the body of malformed JSON is recovered up to its last complete link. ``keep``
    adds columns computed from the response.
    """
    text = col("response_text")
    is_valid_json = col("is_json")
    body = when(is_valid_json, strict_json.get_string_member(text, "body"))
    if salvage:
        partial_body = strict_json.get_partial_string_member(text, "body")
        body = body.when(
            ~is_valid_json, regexp_extract(partial_body, r"(?is)\A.*</a\s*+>", 0)
        )
    outcome = (
        when(is_valid_json.isNull(), "failed")
        .when(~is_valid_json, "bad_json")
        .when(col("body").isNull(), "no_body")
        .otherwise("ok")
    )
    return (
        responses.withColumn(
            "is_json",
            when(is_successful_fetch("response_text"), strict_json.is_json(text)),
        )
        .withColumn("body", body)
        .select(*_RESPONSE_COLUMNS, outcome.alias("outcome"), "body", *keep)
    )


def parse_listings(responses: DataFrame, site: Site) -> DataFrame:
    """Parse each response into an ``outcome`` and an array of competition ``links``."""
    links = listing_page.extract_competition_links(
        col("body"), site.base_url, site.link_keywords
    )
    return unwrap_responses(responses, site.salvage).select(
        *_RESPONSE_COLUMNS, "outcome", links.alias("links")
    )


def explode_links(listings: DataFrame) -> DataFrame:
    """Explode parsed listings to one row per link; ``link_no`` is its position in the response."""
    return unnest(listings, _RESPONSE_COLUMNS, "links", "link_no").select(
        "fetch_id", "link_no", "item.*", "list_year", "list_type", "fetched_at"
    )


def extract_listed_links(responses: DataFrame, site: Site) -> DataFrame:
    """Extract all competition links from the requested responses, keeping duplicate links."""
    return explode_links(
        parse_listings(
            deduplicate_responses(filter_requested_responses(responses, site)), site
        )
    )


def filter_uncollected(
    df: DataFrame, collected_ids: DataFrame, url: str = "url"
) -> DataFrame:
    """Add ``comp_id`` from ``url`` and keep rows where it is null or not yet collected."""
    with_comp_id = df.withColumn("comp_id", competition_id(url))
    return skew_safe_join(with_comp_id, collected_ids, "comp_id", how="left_anti")
