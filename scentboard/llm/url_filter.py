"""Apply allow and block rules to URLs, using only built-in functions and no join.

A URL's lookup keys are its host and parent domains, each followed by a prefix of its path. One
Bloom cascade over all keys in the corpus identifies those that match a rule, and a second over the
rules identifies the block rules. Both are exact, so matching is a projection and hot hosts cause
no skew.
"""

import string
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    call_function,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    left,
    lit,
    nvl,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from scentboard.llm.bloom_cascade import BloomCascade
from scentboard.llm.rows import packed, unpack_row_with_results
from scentboard.sources.scratch import discard, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """Matches URLs on a host or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def create_rules_df(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Create the rules DataFrame for ``apply_url_rules`` from a small collection of rules."""
    schema = pa.schema([(name, pa.string()) for name in Rule._fields])
    return spark.createDataFrame(
        pa.Table.from_pylist([rule._asdict() for rule in rules], schema)
    )


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    return _lower_ascii(regexp_extract(nvl(url, lit("")), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return regexp_extract(nvl(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    url_column: str = "url",
    default: str = ALLOW,
    rules_per_pass: int = 1_000_000,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (host and path of the longest match) and ``verdict``.

    ``rules`` has the columns of ``Rule``. Ties in length go to the rule with the longer host, and
    a rule listed with both verdicts blocks. If no rule matches, ``rule`` is null and the verdict
    is ``default``. A null rule path is treated as empty. Rules are ignored if they have an unknown
    verdict, no host, a slash in the host or a non-empty path without a leading slash.

    A URL that is null or has no ``://`` gets an empty host and path; long URLs are not truncated.
    Rows are evaluated independently, including duplicates, and empty input gives an empty result.
    The cascades are exact only for the rows they were built on, so ``pages`` must be deterministic.

    Cascades are embedded in the query plan, at about six bytes per rule. To limit the plan size,
    larger rule sets are applied in several passes of about ``rules_per_pass`` rules.
    """
    rules = _prepare_rules(rules)
    num_passes = rules.count() // rules_per_pass + 1
    url = col(url_column)
    best_match = lit(None).cast("struct<rule: string, blocks: boolean>")
    packed_df = packed(
        pages, host=extract_host(url), path=extract_path(url), best=best_match
    )
    rule_bucket = pmod(xxhash64("key"), lit(num_passes))
    for bucket in range(1, num_passes):
        updated_df = materialize(
            _update_longest_match(packed_df, rules.filter(rule_bucket == bucket)),
            "judged-urls",
        )
        discard(packed_df)
        packed_df = updated_df
    is_blocked = col("best.blocks")
    return unpack_row_with_results(
        _update_longest_match(packed_df, rules.filter(rule_bucket == 0)),
        host=col("host"),
        path=col("path"),
        rule=col("best.rule"),
        verdict=when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default),
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _prepare_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(col("host"))
    path = nvl("path", lit(""))
    is_valid = (
        (host != "") & ~host.contains("/") & ((path == "") | path.startswith("/"))
    )
    return rules.filter(is_valid & col("verdict").isin(ALLOW, BLOCK)).select(
        concat(host, path).alias("key"),
        (col("verdict") == BLOCK).alias("blocks"),
        size(split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    )


def _update_longest_match(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Update ``best``, the longest match so far, with any better match in ``rules``."""
    keys = _candidate_join_keys(rules)
    rule_cascade = BloomCascade.build(rules, df.select(explode(keys).alias("key")))
    block_cascade = BloomCascade.build(rules.filter("blocks"), rules)

    def get_precedence(rule: Column) -> Column:
        return array(F.length(rule), F.length(substring_index(rule, "/", 1)))

    def select_best_match(best_match: Column, key: Column) -> Column:
        takes_precedence = best_match.isNull() | (
            get_precedence(key) > get_precedence(best_match["rule"])
        )
        candidate = struct(
            key.alias("rule"), block_cascade.contains(key).alias("blocks")
        )
        return when(rule_cascade.contains(key) & takes_precedence, candidate).otherwise(
            best_match
        )

    return df.withColumn("best", aggregate(keys, col("best"), select_best_match))


def _candidate_join_keys(rules: DataFrame) -> Column:
    """Build each row's lookup keys for the host label counts and path lengths in ``rules``."""
    label_counts, path_lengths = (
        lit(sorted(values)).cast("array<int>")
        for values in rules.agg(
            collect_set("labels"), collect_set("path_length")
        ).first()
    )
    hosts = transform(
        label_counts,
        lambda count: call_function("substring_index", col("host"), lit("."), -count),
    )
    paths = array_distinct(transform(path_lengths, lambda length: left("path", length)))
    return flatten(
        transform(
            array_distinct(hosts),
            lambda host: transform(paths, lambda path: concat(host, path)),
        )
    )
