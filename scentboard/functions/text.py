"""String functions that handle Unicode whitespace and distinguish no match from an empty match."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    collate,
    expr,
    get,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    replace,
    substring,
    substring_index,
)

from scentboard.functions.arrays import last_element

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def words(text: Column | str) -> Column:
    """Split the text into whitespace-separated words."""
    return regexp_extract_all(text, lit(r"(?U)\S+"), 0)


def last_word(text: Column | str) -> Column:
    """Return the last word, or null if there is none."""
    return last_element(words(text))


def first_match(text: Column | str, pattern: str) -> Column:
    """Return the first capture group of the first match, or null if nothing matches."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def is_in_strings(column: str, values: Iterable[str]) -> Column:
    """Test membership like ``isin``, but send many values to the JVM as a single string."""
    hex_literals = ", ".join(f"'{text.encode().hex().upper()}'" for text in values)
    return expr(f"hex({column}) IN ({hex_literals})") if hex_literals else lit(False)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def lower_case(text: Column | str) -> Column:
    """Convert to lowercase using Unicode rules, regardless of the system locale."""
    return lower(collate(text, "UNICODE")).cast("string collate UTF8_BINARY")


def valid_start(data: Column) -> Column:
    """Decode bytes up to the first invalid UTF-8 sequence, such as a truncated character."""
    # Mask existing replacement characters with a placeholder of the same byte length.
    masked = replace(data.cast("string"), lit("\ufffd"), lit("???"))
    valid_prefix = substring_index(make_valid_utf8(masked), "\ufffd", 1)
    return substring(data, lit(1), octet_length(valid_prefix)).cast("string")
