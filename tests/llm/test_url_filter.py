"""Test Bloom cascades and URL filtering against exact sets and a naive matcher, using synthetic URLs."""

import random

import pytest
from pyspark.sql.functions import col

from scentboard.llm.bloom_cascade import BloomCascade
from scentboard.llm.queries import URL_RULES
from scentboard.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_url_rules,
    create_rules_df,
)
from tests.llm.corpus import CONFLICTING_COLUMNS, table, with_conflicting_columns
from tests.support.comparison import assert_rows, get_executed_plan


def test_bloom_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(20_000).toDF("key")
    is_listed = col("key") % 20 == 0
    cascade = BloomCascade.build(
        universe_df.filter(is_listed), universe_df, error_rate=1 / 8
    )
    assert len(cascade.levels) >= 4
    assert sum(8 * len(level.words) for level in cascade.levels) < 3000
    assert (
        universe_df.filter(cascade.levels[0].accepts(col("key")) & ~is_listed).count()
        > 100
    )
    assert universe_df.filter(cascade.contains(col("key")) != is_listed).count() == 0


def test_classifies_edge_case_urls_without_joins_shuffles_or_udfs(spark):
    long_path = "/en/" + "x/" * 100_000
    expected = {
        "https://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, ALLOW),
        "http://example.net:80/": ("example.net:80", "/", None, ALLOW),
        "x://net/a://b": ("net", "/a://b", "net/", BLOCK),
        "http://É.example.com/de/\n": (
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            BLOCK,
        ),
        "http://example.com/de": ("example.com", "/de", None, ALLOW),
        f"http://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            ALLOW,
        ),
        **dict.fromkeys(["example.net/", "://", "", None], ("", "", None, ALLOW)),
    }
    pages_df = table(spark, [(url,) for url in expected] * 2, "url string")
    invalid_rules = [
        Rule(BLOCK, ""),
        Rule(BLOCK, None),
        Rule(None, "com"),
        Rule(BLOCK, "c", "om/"),
    ]
    rules_df = with_conflicting_columns(
        create_rules_df(spark, [*URL_RULES, *URL_RULES, *invalid_rules])
    )
    result_df = apply_url_rules(
        with_conflicting_columns(pages_df, "host", "path", "rule").coalesce(2), rules_df
    )
    assert_rows(
        result_df,
        [(url, *CONFLICTING_COLUMNS, *values) for url, values in expected.items()] * 2,
    )
    assert not any(
        node in get_executed_plan(result_df) for node in ("Join", "Exchange", "Python")
    )


@pytest.mark.parametrize("rules_per_pass", [1000, 40])
def test_longest_matching_rule_takes_precedence(spark, rules_per_pass):
    rng = random.Random(7)

    def make_host_and_path(max_length):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_length)))
        return (
            host,
            ("/" + "".join(rng.choices("x/", k=3)))[: rng.randint(0, max_length)],
        )

    def get_expected_match(host, path):
        host_rules = (rule for rule in rules if f".{host}".endswith(f".{rule.host}"))
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        if not matching_rules:
            return None, "unlisted"
        best_rule = max(
            matching_rules,
            key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == BLOCK),
        )
        return best_rule.host + best_rule.path, best_rule.verdict

    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), *make_host_and_path(3)) for _ in range(50)
    ]
    urls = {
        f"http://{host}{path}": (host, path)
        for host, path in (make_host_and_path(4) for _ in range(400))
    }
    pages_df = table(spark, [(url,) for url in urls], "url string")
    result_df = apply_url_rules(
        pages_df,
        create_rules_df(spark, rules),
        default="unlisted",
        rules_per_pass=rules_per_pass,
    )
    assert_rows(
        result_df,
        [(url, *parts, *get_expected_match(*parts)) for url, parts in urls.items()],
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(
            table(spark, [], "url string"), create_rules_df(spark, URL_RULES)
        ).collect()
        == []
    )
    result_df = apply_url_rules(
        table(spark, [("http://a.net/",)], "url string"), create_rules_df(spark, [])
    )
    assert_rows(result_df, [("http://a.net/", "a.net", "/", None, ALLOW)])
