"""Extract elements, attributes and text from the site's HTML with regular expressions.

Content inside comments, scripts and styles is ignored. This is not a general HTML parser; it assumes
the site never nests elements with the same tag. Repeated groups are possessive, so matching neither
backtracks nor overflows the stack, regardless of page size.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from scentboard.functions.arrays import let_bind
from scentboard.functions.text import first_match, strip

# HTML entities used by the site. "&amp;" is last to avoid double decoding: "&amp;lt;" becomes "&lt;".
ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": "\xa0",
    "&aring;": "å",
    "&auml;": "ä",
    "&ouml;": "ö",
    "&Aring;": "Å",
    "&Auml;": "Ä",
    "&Ouml;": "Ö",
    "&amp;": "&",
}

# Regex fragments. Those that match whole tags omit the leading "<".
_QUOTED_VALUE_PATTERN = r""""[^"]*+"|'[^']*+'"""
_TAG_REMAINDER_PATTERN = rf"(?:>|(?:[^>=]+|=\s*+(?:{_QUOTED_VALUE_PATTERN})?)++>)"
_HIDDEN_CONTENT_PATTERN = (
    r"!--.*?(?:-->|\z)"
    r"|script[\s/>].*?(?:</script\s*+>|\z)"
    r"|style[\s/>].*?(?:</style\s*+>|\z)"
)
_TAG_WITH_ATTRIBUTES_PATTERN = rf"[a-z][a-z0-9]*+\s{_TAG_REMAINDER_PATTERN}"
# Fast path: the most common tags have no hidden content, so skip the attribute scan.
_BARE_TAG_PATTERN = "(?-i:/|br>|strong>|span>)"
_WRAPPER_TAG_PATTERN = (
    rf"(?!(?:br|hr|img|input|wbr)[\s/>])[a-z]{_TAG_REMAINDER_PATTERN}(?<!/>)"
)

_NON_TEXT_PATTERN = rf"(?is)<(?:/[a-z]++>|{_HIDDEN_CONTENT_PATTERN}|[/!?]?[a-z]++{_TAG_REMAINDER_PATTERN})"
_TEXT_ONLY_ELEMENT_PATTERN = rf"(?i)\A(?:<{_WRAPPER_TAG_PATTERN})++((?:[^<]+|<(?![/!?]?[a-z]))++)(?:</[^>]*+>)*+\z"


def _build_pattern_until(boundary: str) -> str:
    """Build a regex matching all HTML before the next actual tag that starts with ``boundary``."""
    return rf"(?:<(?!{boundary})(?:{_BARE_TAG_PATTERN}|{_HIDDEN_CONTENT_PATTERN}|{_TAG_WITH_ATTRIBUTES_PATTERN}|)[^<]*|[^<]+)*+"


def has_element(html: Column, tag: str) -> Column:
    """Return whether the HTML contains a ``tag`` element."""
    open_tag = rf"{tag}(?=[\s/>])"
    return html.rlike(
        rf"(?is)\A{_build_pattern_until(open_tag)}<{open_tag}{_TAG_REMAINDER_PATTERN}"
    )


def find_elements(html: Column, tag: str, until_text: str | None = None) -> Column:
    """Return the ``tag`` elements in document order, each as its opening tag and its content.

    If ``until_text`` is given, the search stops at the first element whose entire content matches
    that pattern. The pattern must not match a "<".
    """
    open_tag = rf"{tag}(?=[\s/>])"
    element = (
        f"(<{open_tag}{_TAG_REMAINDER_PATTERN}{_build_pattern_until('/?' + open_tag)})"
    )
    if until_text:
        stop_pattern = f"(?<!/>)(?-i:{until_text})(?=</{tag}>)()"
        # The empty second group is captured only at the stop element, and lets the match skip the rest.
        element = rf"(<{open_tag}{_TAG_REMAINDER_PATTERN}(?:{stop_pattern}|{_build_pattern_until('/?' + open_tag)}))(?:\2.*)?"
    # Each match starts where the previous one ended, so none can start inside a comment or a tag.
    pattern = rf"(?is)\G{_build_pattern_until(open_tag)}(?:{element}|\z)"
    return array_remove(regexp_extract_all(html, lit(pattern), 1), "")


def find_elements_in_first(html: Column, outer_tag: str, tag: str) -> Column:
    """Extract the ``tag`` elements of the first ``outer_tag`` in one pass; null if it is absent."""
    open_tag = rf"{tag}(?=[\s/>])"
    outer_open_tag = rf"{outer_tag}(?=[\s/>])"
    start = rf"\G(?:(?!\A)|\A{_build_pattern_until(outer_open_tag)}<{outer_open_tag}{_TAG_REMAINDER_PATTERN})"
    gap = _build_pattern_until(f"{open_tag}|/?{outer_open_tag}")
    content = _build_pattern_until(f"/?+(?:{open_tag}|{outer_open_tag})")
    pattern = f"(?is){start}{gap}(<{open_tag}{_TAG_REMAINDER_PATTERN}{content})"
    return when(has_element(html, outer_tag), regexp_extract_all(html, lit(pattern), 1))


def decode(text: Column) -> Column:
    """Decode the HTML entities used by the site."""

    def replace_all(value: Column, replacements: dict[str, str]) -> Column:
        for old, new in replacements.items():
            value = replace(value, lit(old), lit(new))
        return value

    def decode_entities(value: Column) -> Column:
        # Fast path: most strings have no entity other than "&amp;", so skip the other replacements.
        has_other_entities = replace_all(value, {"&amp;": ""}).contains("&")
        ampersands_decoded = replace_all(value, {"&amp;": "&"})
        return when(has_other_entities, replace_all(value, ENTITIES)).otherwise(
            ampersands_decoded
        )

    return let_bind(text, decode_entities)


def get_attribute(element: Column, name: str) -> Column:
    """Return the decoded value of an attribute on the element's opening tag, or null."""
    other_attribute_pattern = rf"[\s/]*+(?!{name}[\s=/>])[^\s=/>]++(?:\s*+=\s*+(?:{_QUOTED_VALUE_PATTERN}|[^\s>]*+))?+"
    value_pattern = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    pattern = rf"(?i)\A<[^\s/>]++(?:{other_attribute_pattern})*+[\s/]*+{name}\s*+=\s*+{value_pattern}"
    return decode(first_match(element, pattern))


def text_of(element: Column) -> Column:
    """Concatenate the element's decoded text nodes, preserving line breaks."""
    return decode(regexp_replace(element, _NON_TEXT_PATTERN, ""))


def spaced_text_of(element: Column) -> Column:
    """Decode and strip the element's text nodes, and join them with single spaces."""
    nodes = transform(
        split(element, _NON_TEXT_PATTERN), lambda node: strip(decode(node))
    )
    return array_join(array_remove(nodes, ""), " ")


def sole_text_of(element: Column) -> Column:
    """Return the decoded text if the content is one text node, possibly inside tags; else null."""
    return decode(
        first_match(
            regexp_replace(element, f"(?is)<(?:{_HIDDEN_CONTENT_PATTERN})", ""),
            _TEXT_ONLY_ELEMENT_PATTERN,
        )
    )
