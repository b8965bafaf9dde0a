"""Detect credentials in text by pattern and entropy, using only built-in Spark functions.

Regular expressions match known secret formats. Other secrets are detected by sliding a window over
each long run of a character class and reporting the run if any window's Shannon entropy reaches
the class's threshold. An allow list excludes harmless high-entropy strings. The scan is a single
column expression, so it needs no shuffle and also works on streaming DataFrames.
"""

import codecs
import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    array_repeat,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    explode_outer,
    format_string,
    get,
    least,
    length,
    lit,
    nvl,
    position,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from scentboard.functions.arrays import (
    array_literal,
    last_element,
    prefix_sums,
    let_bind,
)

# Fixed-point scale for sums of c * log2(c), so window updates do not accumulate rounding error.
_ENTROPY_SCALE = 1 << 40


@dataclass(frozen=True)
class Pattern:
    """A known secret format: ``group`` of the leftmost non-overlapping matches of ``regex``.

    The group must end the match, and matches must be non-empty. A match whose group has fewer than
    ``min_length`` characters is dropped, and its text is not searched again.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """A rule matching runs of ``alphabet`` where any ``window`` reaches ``min_bits`` of entropy."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    def __post_init__(self):
        max_symbols = min(self.window, len(set(self.alphabet)))
        if max_symbols < 1 or self.min_bits > math.log2(max_symbols):
            raise ValueError(f"no window of {self.kind} can have {self.min_bits} bits")

    @property
    def candidates(self) -> Pattern:
        """The pattern matching maximal runs of the alphabet that are at least one window long."""
        return Pattern(self.kind, f"[{re.escape(self.alphabet)}]{{{self.window},}}")


# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal strings.
PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Pattern("access", "AKIA[A-Z0-9]{16,}"),
    Pattern("hex", "[0-9a-f]{24,}"),
)

# Each threshold is about two standard deviations below the entropy of a random window of its class.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 2.95),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 3.95
    ),
)

# Known false positives: UUIDs, integrity digests, placeholders, alphabets, numbers, single words,
# camelCase names, and path-like sequences of words or numbers.
ALLOW_LIST = (
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    r"sha(?:1|256|384|512)-.*",
    r"(?i).*(?:example|placeholder|abcdefgh|01234567).*",
    r"[0-9]+",
    r"[a-z]*+(?:[A-Z][a-z]{2,}+)*+",
    r"[/_-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++|v?[0-9]++)(?:[/_+-]++|\z))++",
)


@dataclass(frozen=True)
class SecretScanConfig:
    """Secret detection rules. Runs that fully match an ``allow_list`` regex are ignored.

    The allow list applies only to entropy detection; pattern matches are always reported.
    """

    patterns: Sequence[Pattern] = PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def __post_init__(self):
        if not (self.patterns or self.classes):
            raise ValueError("give at least one pattern or character class")


def with_secrets(
    docs: DataFrame,
    config: SecretScanConfig = SecretScanConfig(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``secrets`` array of structs with ``kind``, ``start``, ``end`` and ``entropy``.

    Offsets are zero-based code point positions with an exclusive end. ``entropy`` is the maximum
    window entropy in bits per character, or null for pattern matches. Spans of different kinds may
    overlap. They are sorted by start, then by rule order in ``config``, and omit the secret values.

    Null and empty texts yield an empty array. Long texts are scanned in full in near-linear time.
    Duplicate rows are each scanned, other columns are preserved, and empty input stays empty.
    """
    text = nvl(col(text_column), lit(""))
    matches_by_rule = [
        _find_pattern_secrets(text, pattern) for pattern in config.patterns
    ]
    matches_by_rule += [
        _find_high_entropy_secrets(text, char_class, config.allow_list)
        for char_class in config.classes
    ]
    kinds = [rule.kind for rule in (*config.patterns, *config.classes)]

    def label_matches(rule_index: int) -> Column:
        def to_sortable_span(match: Column) -> Column:
            order = lit(rule_index).alias("order")
            kind = lit(kinds[rule_index]).alias("kind")
            start, end, entropy = (
                match[name].alias(name) for name in ("start", "end", "entropy")
            )
            return struct(start, order, struct(kind, start, end, entropy).alias("span"))

        return transform(matches_by_rule[rule_index], to_sortable_span)

    spans = sort_array(concat(*map(label_matches, range(len(matches_by_rule)))))
    return docs.withColumn("secrets", spans["span"])


def redact_secrets(
    docs: DataFrame,
    config: SecretScanConfig = SecretScanConfig(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Apply ``with_secrets`` and replace each secret with a tag for its kind, such as ``<hex>``.

    Overlapping spans are merged and take the first span's kind. Everything else is unchanged,
    including null and empty texts. Offsets in ``secrets`` refer to the text before redaction.
    """
    text = col(text_column)
    secrets = col("secrets")
    redacted = when(size(secrets) > 0, _redact_spans(text, secrets)).otherwise(text)
    return with_secrets(docs, config, text_column=text_column).withColumn(
        text_column, redacted
    )


def find_distinct_secrets(
    docs: DataFrame,
    salt: str,
    config: SecretScanConfig = SecretScanConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per distinct secret and ``kind``, to help scope and prioritize revocation.

    A secret is identified by its ``length`` and ``digest``, the hexadecimal SHA-256 of ``salt``
    plus the secret in UTF-8. Keep the salt private, or short passwords can be brute-forced from the
    report. ``documents`` counts the rows containing the secret, including duplicates, and
    ``first_id`` is their minimum ID.

    Null and empty texts yield no secrets, ``first_id`` skips null IDs, and other columns are
    ignored. Only partial aggregates are shuffled, so very common secrets do not cause skew.
    """

    def build_distinct_keys(codes: Column) -> Column:
        def build_key(span: Column) -> Column:
            start, end = span["start"], span["end"]
            digest = sha2(concat(lit(salt), _slice_utf32(codes, start, end)), 256)
            return concat_ws(" ", digest, end - start, span["kind"])

        # Use string keys: array_distinct hashes strings but compares structs pairwise.
        return array_distinct(transform("secrets", build_key))

    texts_df = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    keys = when(
        size("secrets") > 0, let_bind(_encode_utf32(col("text")), build_distinct_keys)
    )
    # With an inner explode, Spark would scan each text again just to filter out empty arrays.
    secrets_df = with_secrets(texts_df, config).select(
        "id", explode_outer(keys).alias("identity")
    )
    grouped = secrets_df.dropna(subset="identity").groupBy("identity")
    key_parts = split("identity", " ", 3)
    return grouped.agg(
        F.count("*").alias("documents"), F.min("id").alias("first_id")
    ).select(
        key_parts[2].alias("kind"),
        key_parts[1].cast("int").alias("length"),
        key_parts[0].alias("digest"),
        "documents",
        "first_id",
    )


def _encode_utf32(text: Column) -> Column:
    """Encode as UTF-32 for random access by offset; UTF-8 must be scanned from the start."""
    return encode(text, "UTF-32")


def _slice_utf32(codes: Column, start: Column, end: Column) -> Column:
    byte_slice = substring(codes, 4 * start + 1, 4 * (end - start))
    # The decoder strips a leading byte order mark, so prepend one to preserve any in the text.
    return decode(concat(lit(codecs.BOM_UTF32_BE), byte_slice), "UTF-32")


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags for their kinds, merging overlaps.

    With starts and ends sorted independently, a gap occurs wherever an end precedes the next start.
    """

    def build_redacted_text(bindings: Column) -> Column:
        slice_text = partial(_slice_utf32, bindings["codes"])
        ends = bindings["ends"]

        def concat_gap_and_mask(span: Column, index: Column) -> Column:
            end = get(ends, index)
            mask = format_string("<%s>", span["kind"])
            return when(
                end <= span["start"], concat(slice_text(end, span["start"]), mask)
            )

        suffix = slice_text(last_element(ends), length(text))
        return concat(array_join(transform(spans, concat_gap_and_mask), ""), suffix)

    codes = _encode_utf32(text).alias("codes")
    ends = array_prepend(sort_array(spans["end"]), 0).alias("ends")
    return let_bind(struct(codes, ends), build_redacted_text)


def max_window_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum window entropy, in bits per character, of a run at least one window long.

    A window's entropy is ``log2(window) - sum(c * log2(c)) / window`` over its symbol counts.
    Each step decrements one count and increments another, updating only those two terms of the sum.
    """
    window = char_class.window
    alphabet = char_class.alphabet
    terms = [
        0,
        *(round(c * math.log2(c) * _ENTROPY_SCALE) for c in range(1, window + 1)),
    ]
    term_deltas = array_literal(
        [curr - prev for prev, curr in zip(terms, terms[1:])], "bigint"
    )

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def slide_window(acc: Column, step: Column) -> Column:
        counts = acc["counts"]
        incoming = step["enters"]
        outgoing = step["leaves"]

        def update_count(count: Column, symbol: Column) -> Column:
            updated = when(symbol == incoming, count + 1).when(
                symbol == outgoing, count - 1
            )
            return updated.otherwise(count)

        increase = get(term_deltas, get(counts, incoming))
        decrease = nvl(get(term_deltas, get(counts, outgoing) - 1), lit(0))
        # Update the minimum only when a symbol is evicted, which means the window is full.
        min_total = least(acc["least"], when(outgoing.isNotNull(), acc["total"]))
        next_state = build_state(
            transform(counts, update_count),
            acc["total"] + increase - decrease,
            min_total,
        )
        return when(incoming == outgoing, acc).otherwise(next_state)

    def build_steps(symbols: Column) -> Column:
        def build_step(symbol: Column, index: Column) -> Column:
            return struct(
                symbol.alias("enters"), get(symbols, index - window).alias("leaves")
            )

        return transform(symbols, build_step)

    symbols = transform(split(run, ""), lambda char: position(char, lit(alphabet)) - 1)
    zero = lit(0).cast("bigint")
    null = lit(None).cast("bigint")
    initial_state = build_state(array_repeat(lit(0), len(alphabet)), zero, null)
    min_total = aggregate(
        let_bind(symbols, build_steps),
        initial_state,
        slide_window,
        lambda acc: least(acc["least"], acc["total"]),
    )
    return (terms[window] - min_total) / (window * _ENTROPY_SCALE)


def _find_pattern_secrets(text: Column, pattern: Pattern) -> Column:
    matches = _find_match_spans(text, pattern)
    matches = F.filter(
        matches, lambda match: length(match["value"]) >= pattern.min_length
    )
    return transform(
        matches, lambda match: match.withField("entropy", lit(None).cast("double"))
    )


def _find_high_entropy_secrets(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    matches = _find_match_spans(text, char_class.candidates)
    if allow_list:
        allow_regex = "|".join(f"(?:{regex})" for regex in allow_list)
        matches = F.filter(
            matches, lambda match: ~match["value"].rlike(rf"\A(?:{allow_regex})\z")
        )

    def add_entropy(match: Column) -> Column:
        return match.withField(
            "entropy", max_window_entropy(match["value"], char_class)
        )

    matches = transform(matches, add_entropy)
    return F.filter(matches, lambda match: match["entropy"] >= char_class.min_bits)


def _find_match_spans(text: Column, pattern: Pattern) -> Column:
    """Return the ``value``, ``start`` and ``end`` of the capture group in every match.

    Spark does not expose match offsets, so they are computed as prefix sums of the match lengths
    and the gaps between matches. A text with no matches is searched only once.
    """

    def extract_group(group_index: int) -> Column:
        return regexp_extract_all(text, lit(pattern.regex), group_index)

    def build_span(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(value.alias("value"), start.alias("start"), end.alias("end"))

    gaps = split(text, pattern.regex)
    segment_lengths = zip_with(
        gaps, extract_group(0), lambda gap, match: length(gap) + length(match)
    )

    def add_offsets(values: Column) -> Column:
        spans = zip_with(
            values, prefix_sums(array_compact(segment_lengths)), build_span
        )
        return when(size(values) > 0, spans).otherwise(array())

    return let_bind(extract_group(pattern.group), add_offsets)
