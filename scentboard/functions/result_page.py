"""Parse a result page: its heading, judges and list of entries."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_size,
    coalesce,
    get,
    lit,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from scentboard.functions import markup
from scentboard.functions.arrays import find_first, last_element, let_bind
from scentboard.functions.text import (
    first_match,
    last_word,
    null_to_empty,
    strip,
    words,
)
from scentboard.vocabulary import UNKNOWN_JUDGE

# Judges are listed in a panel div on total pages and in a paragraph on single-search pages.
# A panel with one of these word counts is parsed as groups of four words, "Domare 1: First Last".
PANEL_CLASS = "domardiv"
REGULAR_PANEL_WORD_COUNTS = (4, 8, 9, 12, 13)
PANEL_JUDGE_PATTERN = (
    r"(?iuU)Domare\s*\d*\s*:\s*([A-ZÅÄÖ][\w\-\s]+?)(?=\s*(?:Domare\s*\d*\s*:|\z))"
)
JUDGE_LABEL = "Domare"
SEARCH_JUDGE_PATTERN = r"(?U)Domare[^:]*+:\s*+([^\n]*)"

# Labels for each entry field; where a field has two, the first takes precedence.
LABELS = {
    "placement": ("Placering",),
    "points": ("Totalpoäng", "Poäng"),
    "faults": ("Totalfel", "Fel"),
    "time_text": ("Totaltid", "Tid"),
    "start_number": ("Startnr",),
    "handler": ("Förare",),
    "dog_full_name": ("Hund",),
    "dog_breed": ("Ras",),
}
# The team is the bold text "Handler & Dog"; bold text with these labels is a score instead.
SCORE_LABEL_PATTERN = "Placering|Totalpoäng"
# Matches HTML that is unambiguously a team: its only entity is the "&", and it has no score label.
_NO_LABEL_PATTERN = f"(?:[^<&PT]+|(?!{SCORE_LABEL_PATTERN})[PT])*+"
_PLAIN_TEAM_PATTERN = f"{_NO_LABEL_PATTERN}&amp;{_NO_LABEL_PATTERN}"


def heading(page: Column) -> Column:
    """Return the last word of the last ``h2``: ``''`` if it is blank, null if there is no ``h2``."""
    return let_bind(
        markup.text_of(last_element(markup.find_elements(page, "h2"))),
        lambda text: when(text.isNotNull(), null_to_empty(last_word(text))),
    )


def panel_text(page: Column) -> Column:
    """Return the text of a total page's judge panel, or null if it has none."""
    divs = markup.find_elements(when(page.contains(PANEL_CLASS), page), "div")

    def is_panel(div: Column) -> Column:
        return array_contains(words(markup.get_attribute(div, "class")), PANEL_CLASS)

    return markup.text_of(find_first(divs, is_panel))


def names_in_panel(text: Column) -> Column:
    """Return the judge names in a panel's text, in order, or null if none can be parsed."""
    normalized_text = array_join(words(text), " ")
    names_by_position = regexp_extract_all(
        normalized_text, lit("[^ ]++ [^ ]++ ([^ ]++ [^ ]++)"), 1
    )
    names_by_label = transform(
        regexp_extract_all(text, lit(PANEL_JUDGE_PATTERN), 1), strip
    )
    is_regular = array_size(words(text)).isin(*REGULAR_PANEL_WORD_COUNTS)
    return when(is_regular, names_by_position).when(
        text.rlike(PANEL_JUDGE_PATTERN), names_by_label
    )


def panel_judges(page: Column) -> Column:
    """Return a total page's judges in order, or ``[UNKNOWN_JUDGE]`` if none can be parsed."""
    return coalesce(
        let_bind(panel_text(page), names_in_panel), array(lit(UNKNOWN_JUDGE))
    )


def judge_paragraph(page: Column) -> Column:
    """Return the text of the first text-only paragraph containing the judge label, or null."""
    paragraphs = markup.find_elements(page, "p", until_text=f"{JUDGE_LABEL}[^<]*")
    texts = transform(paragraphs, markup.sole_text_of)
    return find_first(texts, lambda text: text.contains(JUDGE_LABEL))


def extract_judge_name(text: Column) -> Column:
    """Extract the name from a judge paragraph's text; null if none can be parsed."""
    return strip(first_match(text, SEARCH_JUDGE_PATTERN))


def search_judge(page: Column) -> Column:
    """Return the judge of a single search, or ``UNKNOWN_JUDGE`` if none can be parsed."""
    return coalesce(extract_judge_name(judge_paragraph(page)), lit(UNKNOWN_JUDGE))


def has_result_list(page: Column) -> Column:
    """Return whether the page contains a ``ul`` element, even an empty one."""
    return markup.has_element(page, "ul")


def extract_result_list(page: Column) -> Column:
    """Return the HTML of the page's first list, which holds the results; null if there is none."""
    return get(markup.find_elements(page, "ul"), 0)


def entries(page: Column) -> Column:
    """Parse each result list item into an entry struct; null if the page has no list."""
    items = markup.find_elements_in_first(page, "ul", "li")
    return transform(
        items,
        lambda item: let_bind(
            markup.text_of(item), lambda text: _parse_entry(item, text)
        ),
    )


def _parse_entry(item: Column, text: Column) -> Column:
    def extract_field(field: str, value_pattern: str) -> Column:
        def extract_after_label(label: str) -> Column:
            return first_match(text, rf"(?U){label}:\s*({value_pattern})")

        # Most entries lack the preferred label, so run a cheap substring check before the regex.
        *preferred_labels, fallback_label = LABELS[field]
        preferred_values = [
            when(text.contains(label), extract_after_label(label))
            for label in preferred_labels
        ]
        return coalesce(*preferred_values, extract_after_label(fallback_label))

    def extract_integer(field: str) -> Column:
        return extract_field(field, "[0-9]+").try_cast("bigint").alias(field)

    def extract_line(field: str) -> Column:
        return strip(extract_field(field, r"[^\n\r]+")).alias(field)

    return struct(
        extract_integer("placement"),
        _extract_call_name(item).alias("dog_call_name"),
        extract_integer("points"),
        extract_integer("faults"),
        extract_field("time_text", "[0-9:,]+").alias("time_text"),
        extract_integer("start_number"),
        extract_line("handler"),
        extract_line("dog_full_name"),
        extract_line("dog_breed"),
    )


def _extract_call_name(item: Column) -> Column:
    strong_elements = markup.find_elements(
        item, "strong", until_text=_PLAIN_TEAM_PATTERN
    )
    candidates = F.filter(strong_elements, lambda element: element.contains("&"))
    candidate_texts = transform(
        candidates, lambda element: strip(markup.text_of(element))
    )
    team = find_first(
        candidate_texts,
        lambda text: text.contains("&") & ~text.rlike(SCORE_LABEL_PATTERN),
    )
    return strip(first_match(team, "(?s) & (.*)"))
