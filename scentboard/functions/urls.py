"""URL helpers for the results site."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    regexp_replace,
    split,
    substring_index,
    when,
)


def competition_id(url: Column | str) -> Column:
    """Extract the text after the first ``arr=`` up to the next ``&`` or ``arr=``; null if absent."""
    return substring_index(get(split(url, "arr="), 1), "&", 1)


def merge_key(url: Column | str) -> Column:
    """Return a competition's merge key: its id, falling back to the full URL."""
    return coalesce(competition_id(url), url)


def resolve_listing_url(href: Column, base_url: str) -> Column:
    """Resolve a listing link against ``base_url``, but only if it is a bare query string."""
    root = lit(base_url.rstrip("/") + "/")
    return when(href.startswith("?"), concat(root, href)).otherwise(href)


def resolve_button_url(target: Column, base_url: str) -> Column:
    """Resolve any relative button target against ``base_url``."""
    absolute_url = concat(
        lit(base_url.rstrip("/") + "/"), regexp_replace(target, r"\A/", "")
    )
    return when(target.startswith("http"), target).otherwise(absolute_url)
