"""Parse a competition listing page: its links and the details in each link's text."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    coalesce,
    get,
    greatest,
    lit,
    struct,
    transform,
    when,
)

from scentboard.functions import markup
from scentboard.functions.arrays import find_first
from scentboard.functions.text import null_to_empty
from scentboard.functions.urls import resolve_listing_url
from scentboard.vocabulary import CLASSES, COMPETITION_TYPES

# A link points to a competition if its URL contains one of these keywords (case-insensitive).
LINK_KEYWORDS = ("page=", "tavling")

# Link text format: "DATE PLACE - TYPE - CLASS Arrangör: NAME Anordnare: NAME".
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
LOOSE_DATE_PATTERN = r"\A[0-9]{2,4}[-/][0-9]{1,2}[-/][0-9]{2,4}"
VENUE_TYPES = ("Utomhus", "Inomhus")
ORGANISER_LABEL = "Arrangör:"
COORDINATOR_LABEL = "Anordnare:"
MAX_UNDELIMITED_ORGANISER_WORDS = 5
NON_PLACE_TOKENS = (*COMPETITION_TYPES, *CLASSES, ORGANISER_LABEL, COORDINATOR_LABEL)


def extract_competition_links(
    body: Column, base_url: str, keywords: Sequence[str] = LINK_KEYWORDS
) -> Column:
    """Extract a listing's competition links, in document order, as (url, link_text)."""
    keyword_pattern = "(?i)" + "|".join(map(re.escape, keywords))
    anchors = transform(
        markup.find_elements(body, "a"),
        lambda anchor: struct(
            markup.get_attribute(anchor, "href").alias("href"), anchor.alias("a")
        ),
    )
    return transform(
        F.filter(anchors, lambda anchor: anchor["href"].rlike(keyword_pattern)),
        lambda anchor: struct(
            resolve_listing_url(anchor["href"], base_url).alias("url"),
            markup.spaced_text_of(anchor["a"]).alias("link_text"),
        ),
    )


def parse_competition_type(tokens: Column) -> Column:
    """Return the first TEM or TSM token, else the fourth token if a venue type, else ``''``."""
    fourth_token = get(tokens, 3)
    explicit_type = find_first(tokens, lambda token: token.isin(*COMPETITION_TYPES))
    return coalesce(
        explicit_type, when(fourth_token.isin(*VENUE_TYPES), fourth_token), lit("")
    )


def parse_competition_details(tokens: Column) -> dict[str, Column]:
    """Parse a link's date, place, type, class, organiser and coordinator; ``''`` if absent."""
    first_token = get(tokens, 0)
    second_token = get(tokens, 1)
    organiser_pos = array_position(tokens, ORGANISER_LABEL)
    coordinator_pos = array_position(tokens, COORDINATOR_LABEL)
    organiser_token_count = when(
        coordinator_pos == 0, MAX_UNDELIMITED_ORGANISER_WORDS
    ).otherwise(greatest(coordinator_pos - organiser_pos - 1, lit(0)))

    def extract_after_label(label_pos: Column, token_count: Column) -> Column:
        value = array_join(F.slice(tokens, label_pos + 1, token_count), " ")
        return when(label_pos > 0, value).otherwise("")

    return {
        "datum": coalesce(
            find_first(tokens, lambda token: token.rlike(ISO_DATE_PATTERN)),
            when(first_token.rlike(LOOSE_DATE_PATTERN), first_token),
            lit(""),
        ),
        "plats": when(~second_token.isin(*NON_PLACE_TOKENS), second_token).otherwise(
            ""
        ),
        "typ": parse_competition_type(tokens),
        "klass": null_to_empty(find_first(tokens, lambda token: token.isin(*CLASSES))),
        "arrangor": extract_after_label(organiser_pos, organiser_token_count),
        "anordnare": extract_after_label(coordinator_pos, array_size(tokens)),
    }
