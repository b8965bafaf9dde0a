"""Strict JSON parsing: accept text of any size only if it is one value of the expected shape.

``from_json`` alone ignores trailing content after the first value and accepts an object where an
array is expected. The text is therefore wrapped in an object and followed by an end sentinel. The
sentinel is random, so no input contains it, and it is parsed at the expected position only if the
input is well formed.

Spark's parser also has two non-configurable limits: it rejects keys of over 50,000 characters, and
misparses a value nested a thousand levels deep where it expects a string. No schema needs either,
so input that fails is syntax-checked and then parsed again without long keys or deep nesting.
"""

import json
import re
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_size,
    concat,
    exists,
    expr,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    map_entries,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    split,
    transform,
    when,
    zip_with,
)

from scentboard.functions.arrays import last_element, prefix_sums, let_bind

# By default the parser treats long strings, long numbers and deep nesting as syntax errors.
UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **UNLIMITED_JSON_OPTIONS,
}
_END_SENTINEL = uuid.uuid4().hex

# No schema has longer keys or deeper nesting.
_MAX_KEY_LENGTH = 1000
_MAX_NESTING_DEPTH = 100

# These patterns never backtrack, so they run in linear time and constant stack space.
_STRING_CHAR_PATTERN = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_STRING_CONTENT_PATTERN = r'(?s:[^"\\]++|\\.)*+'
_KEY_END_LOOKAHEAD = r'(?="\s*+:)'


def is_json(text: Column) -> Column:
    """Return whether the entire text is a single JSON value of any type.

    Only a single value is valid both inside array brackets and after an object key. The schema
    omits the wrapping field, so the parser checks the syntax without building the value.
    """

    def parses_when_wrapped(value: Column, brackets: Column) -> Column:
        suffix = lit(f',"end":"{_END_SENTINEL}"}}')
        wrapped = concat(lit('{"skipped":'), brackets[0], value, brackets[1], suffix)
        return from_json(wrapped, "end string", _STRICT_JSON_OPTIONS)["end"].eqNullSafe(
            _END_SENTINEL
        )

    def is_single_value(is_retry: Column) -> Column:
        value = when(is_retry, _blank_long_keys(text)).otherwise(text)
        return forall(
            expr("array(array('[', ']'), array('', ''))"),
            partial(parses_when_wrapped, value),
        )

    return exists(lit([False, True]), is_single_value)


def parse_object_array(text: Column, fields: str, text_field: str) -> Column:
    """Parse a JSON array of objects into structs with ``fields``; return null for other input.

    ``text_field`` names any string field, which is used to carry the end sentinel. A value of the
    wrong type is read as null and leaves the rest of the array intact.
    """

    def validate_items(items: Column) -> Column:
        objects = get(items, 0)
        sentinel = get(get(items, 1), 0)
        is_complete = (array_size(items) == 2) & (sentinel[text_field] == _END_SENTINEL)
        return when(is_complete & forall(objects, isnotnull), objects)

    wrapper = '{"items":[', f",{json.dumps([{text_field: _END_SENTINEL}])}]}}"
    return let_bind(
        _parse_strict(text, f"items array<array<struct<{fields}>>>", *wrapper)["items"],
        validate_items,
    )


def get_string_member(text: Column, key: str) -> Column:
    """Return the string value of a top-level key in a valid JSON object, otherwise null.

    Spark returns non-string members as JSON text, so ``5`` and ``"5"`` are indistinguishable.
    The type is checked against the JSON skeleton, in which only string values are empty.
    """

    def parse_member(source: Column) -> Column:
        return _parse_strict(source, f"`{key}` string")[key]

    members = transform(array(_to_skeleton(text), text), parse_member)
    return let_bind(members, lambda values: when(values[0] == "", values[1]))


def extract_item_skeletons(text: Column) -> Column:
    """Return the *skeleton* of each item in a valid array: its JSON with string values blanked.

    The skeleton of a string is ``''``, and the skeleton of a null is null.
    """
    return _parse_strict(_to_skeleton(text), "items array<string>", '{"items":', "}")[
        "items"
    ]


def get_array_items(skeleton: Column) -> Column:
    """Parse an array skeleton into the skeletons of its items."""
    return from_json(skeleton, "array<string>", _STRICT_JSON_OPTIONS)


def get_object_members(skeleton: Column) -> Column:
    """Parse an object skeleton into ``key``/``value`` entries whose values are skeletons."""
    return map_entries(from_json(skeleton, "map<string, string>", _STRICT_JSON_OPTIONS))


def get_json_type(skeleton: Column) -> Column:
    """Return a skeleton's JSON type; a whole ``number`` that fits in 64 bits is an ``integer``."""
    return (
        when(skeleton.isNull(), "null")
        .when(skeleton == "", "string")
        .when(skeleton.startswith("{"), "object")
        .when(skeleton.startswith("["), "list")
        .when(skeleton.isin("true", "false"), "boolean")
        .when(skeleton.try_cast("bigint").isNotNull(), "integer")
        .otherwise("number")
    )


def parse_partial_object_array(text: Column, fields: str, text_field: str) -> Column:
    """Recover the objects before the first error in a malformed array; see ``parse_object_array``.

    The objects come from the longest prefix that a closing bracket would make valid. The text is
    split after each top-level object, so each chunk is parsed only once.
    """

    def mark_object_end(piece: Column, depth_after: Column) -> Column:
        is_object_end = (depth_after == 1) & piece.endswith("}")
        return when(is_object_end, concat(piece, lit(f"]{_END_SENTINEL}"))).otherwise(
            piece
        )

    def parse_chunk(chunk: Column, index: Column) -> Column:
        # Chunks after the first start with a comma, so prepend an empty placeholder object.
        wrapped = concat(when(index > 0, "[{}").otherwise(""), chunk)
        return last_element(parse_object_array(wrapped, fields, text_field))

    def take_until_error(objects: Column) -> Column:
        return F.slice(objects, 1, array_position(transform(objects, isnull), True) - 1)

    # Force the trailing chunk to be invalid, so there is always an error to stop at.
    chunks = split(
        concat(_rewrite_segments(text, mark_object_end), lit("[")), _END_SENTINEL
    )
    return let_bind(transform(chunks, parse_chunk), take_until_error)


def get_partial_string_member(text: Column, key: str) -> Column:
    """Recover a malformed object's string member up to the first error; null if there is none."""
    key_pattern = rf'{re.escape(key)}"\s*+:\s*+"'
    prefix_pattern = rf'\A(?:[^"]++|"(?!{key_pattern}){_STRING_CONTENT_PATTERN}")*+"{key_pattern}{_STRING_CHAR_PATTERN}*+'
    repaired = concat(regexp_extract(text, prefix_pattern, 0), lit('"}'))
    return let_bind(
        repaired,
        lambda candidate: when(is_json(candidate), get_string_member(candidate, key)),
    )


def _parse_strict(
    text: Column, fields: str, prefix: str = "", suffix: str = ""
) -> Column:
    """Parse ``fields`` from the text wrapped in ``prefix`` and ``suffix``; null on a syntax error.

    Spark continues after type mismatches, exceeded limits and some syntax errors alike, and only
    flags the record as corrupt. A retry, which is skipped for clean input, distinguishes them.
    """
    schema = f"struct<{fields}, flawed string>"
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "flawed"}

    def try_parse(previous: Column, is_retry: Column) -> Column:
        source = when(~is_retry, text).when(
            is_json(text), _truncate_nesting(_blank_long_keys(text))
        )
        parsed = from_json(concat(lit(prefix), source, lit(suffix)), schema, options)
        return when(is_retry & previous["flawed"].isNull(), previous).otherwise(parsed)

    return aggregate(lit([False, True]), lit(None).cast(schema), try_parse)


def _to_skeleton(text: Column) -> Column:
    """Blank all strings in valid JSON, except keys within the length limit."""
    string_pattern = rf'"(?:({_STRING_CHAR_PATTERN}{{0,{_MAX_KEY_LENGTH}}}+){_KEY_END_LOOKAHEAD}|{_STRING_CONTENT_PATTERN})("?)'
    return regexp_replace(text, string_pattern, '"$1$2')


def _blank_long_keys(text: Column) -> Column:
    """Blank well-formed keys over the length limit in any text, without affecting its validity."""
    string_pattern = rf'"(?:{_STRING_CHAR_PATTERN}{{{_MAX_KEY_LENGTH + 1},}}+{_KEY_END_LOOKAHEAD}|({_STRING_CONTENT_PATTERN}))("?)'
    return regexp_replace(text, string_pattern, '"$1$2')


def _truncate_nesting(text: Column) -> Column:
    """Empty the containers nested beyond the maximum depth in a valid JSON array or object."""

    def truncate_segment(piece: Column, depth_after: Column) -> Column:
        within_limit = when(
            depth_after - _depth_delta(piece) <= _MAX_NESTING_DEPTH, piece
        )
        return within_limit.when(
            depth_after <= _MAX_NESTING_DEPTH, right(piece, lit(1))
        )

    return _rewrite_segments(text, truncate_segment)


def _rewrite_segments(
    text: Column, rewrite: Callable[[Column, Column], Column]
) -> Column:
    """Replace each segment ending in an unquoted bracket with ``rewrite(segment, depth_after)``."""

    def rewrite_and_join(segments: Column) -> Column:
        depths = prefix_sums(transform(segments, _depth_delta))
        return array_join(zip_with(segments, depths, rewrite), "")

    segment_pattern = rf'\G(?:[^"\[\]{{}}]++|"{_STRING_CONTENT_PATTERN}")*+[\[\]{{}}]'
    return let_bind(regexp_extract_all(text, lit(segment_pattern), 0), rewrite_and_join)


def _depth_delta(piece: Column) -> Column:
    return when(piece.endswith("[") | piece.endswith("{"), 1).otherwise(-1)
