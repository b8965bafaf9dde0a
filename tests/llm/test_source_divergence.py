"""Test source divergence against a dense reference implementation in pure Python."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from scentboard.llm import source_divergence as divergence
from scentboard.llm.source_divergence import (
    DivergenceConfig,
    deduplicate_texts,
    source_divergence,
)
from tests.llm.corpus import prose, table, with_conflicting_columns
from tests.support.comparison import assert_rows, get_executed_plan

SCHEMA = "text string, lang string, source string"


def extract_terms(text):
    return re.findall(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower())


def add_ranks(items):
    sorted_items = sorted(items, key=lambda item: (-item[1], item[0].encode()))
    return [(*item, rank) for rank, item in enumerate(sorted_items, 1)]


def audit_language(docs, config):
    doc_frequencies = Counter(
        term for text, _ in docs for term in set(extract_terms(text))
    )
    vocab = [
        term for term, count in doc_frequencies.items() if count >= config.min_documents
    ]
    counts = {source: Counter() for _, source in docs}
    for text, source in docs:
        counts[source].update(extract_terms(text))

    def smoothed_probabilities(term_counts):
        total = max(sum(term_counts[term] + config.smoothing for term in vocab), 1)
        return {
            term: 1 + 10**9 * (term_counts[term] + config.smoothing) // total
            for term in vocab
        }

    p = {
        source: smoothed_probabilities(term_counts)
        for source, term_counts in counts.items()
    }
    q = smoothed_probabilities(sum(counts.values(), Counter()))
    for source, probs in p.items():
        other_sources = set(p) - {source}
        pairs = [
            (other, sum(abs(probs[t] - p[other][t]) for t in vocab))
            for other in other_sources
        ]
        terms = [
            (t.decode(), probs[t] - q[t])
            for t in vocab
            if counts[source][t] and probs[t] > q[t]
        ]
        yield from ((source, "pair", *row) for row in add_ranks(pairs))
        yield from (
            (source, "term", *row) for row in add_ranks(terms)[: config.top_terms]
        )


def brute_force(rows, config):
    rows = [[value or "" for value in row] for row in rows]
    return [
        (lang, *row)
        for lang in {row[1] for row in rows}
        for row in audit_language(
            [(t, s) for t, doc_lang, s in rows if doc_lang == lang], config
        )
    ]


def make_edge_case_corpus():
    rng = random.Random(1)
    words = "the The THE É é straße İ K 語 🐕 a_b x1y don't \x00z\x7f  ".split(" ")
    words += [letter * size for letter in "mnop" for size in range(1, 9)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(9))) for _ in range(80)]
    sources = [None, "", "å", "🐕", "￿", *"abcdef"]
    rows = [
        tuple(map(rng.choice, (texts, ["en", "sv", None], sources))) for _ in range(240)
    ]
    rows += [("the same page", "en", source) for source in "aab" * 40]
    rows += [(None, "en", "silent"), ("", "en", "mute"), ("12 + 3", "en", "digits")]
    return [
        *rows,
        ("once", "rare", "a"),
        ("only", "rare", "b"),
        ("the the", "alone", "a"),
    ]


@pytest.mark.parametrize(
    "audit",
    [
        DivergenceConfig(min_documents=8, top_terms=4),
        DivergenceConfig(
            min_documents=1, smoothing=0, tile_sources=3, terms_per_source=2
        ),
    ],
)
def test_edge_cases_match_brute_force_regardless_of_tiling(
    spark, like_a_cluster, audit
):
    rows = make_edge_case_corpus()
    docs = with_conflicting_columns(
        table(spark, rows, SCHEMA), "term", "digest", "sources", "p"
    )
    assert_rows(source_divergence(docs, audit), brute_force(rows, audit))


def test_counts_duplicate_documents_and_does_not_truncate_long_texts(spark):
    rows = [("copy", "en", "a")] * 29 + [("word " * 1_000_000 + "copy copy", "en", "b")]
    rows += [("word scarce", "en", "c")] * 29
    result = source_divergence(table(spark, rows, SCHEMA))
    assert_rows(result, brute_force(rows, DivergenceConfig()))
    assert {row["item"] for row in result.filter("part = 'term'").collect()} == {
        "copy",
        "word",
    }


def test_texts_are_deduplicated_per_language_and_shuffled_once(spark, like_a_cluster):
    rows = [("x", "en", "a")] * 500 + [("x", "en", "b"), ("x", "de", "a")]
    deduplicated = deduplicate_texts(table(spark, rows, SCHEMA))
    sources_by_lang = {
        row["lang"]: sorted(map(tuple, row["sources"]))
        for row in deduplicated.collect()
    }
    assert sources_by_lang == {"en": [("a", 500), ("b", 1)], "de": [("a", 1)]}
    assert get_executed_plan(deduplicated).count("Exchange hashpartitioning") == 3


def test_probabilities_are_exact_for_counts_exceeding_double_precision(spark):
    count, total = 2**60 + 1, 3 * 2**60 + 4
    df = spark.range(1).select(lit(total).alias("total"), lit(3).alias("vocabulary"))
    probability = divergence._smoothed_probability(
        lit(count), "total", DivergenceConfig()
    )
    assert df.select(probability).first()[0] == 1 + 10**9 * (count + 5) // (total + 15)


def test_empty_input_returns_no_rows_and_drops_intermediate_tables(
    spark, scratch_tables
):
    assert source_divergence(table(spark, [], SCHEMA)).isEmpty()
    assert len(scratch_tables()) == 1


def test_text_shared_by_many_sources_is_expanded_in_batches(spark, monkeypatch):
    def ranges_with_size_check(starts, lengths):
        assert lengths.sum() < 1000
        return original_ranges(starts, lengths)

    original_ranges = divergence.ranges
    monkeypatch.setattr(divergence, "ranges", ranges_with_size_check)
    monkeypatch.setattr(divergence, "_HELD_ROWS", 500)
    rows = [
        (prose("licence", 400), "en", f"site {n % 40}") for n in range(100)
    ] + make_edge_case_corpus()
    assert_rows(
        source_divergence(table(spark, rows, SCHEMA)),
        brute_force(rows, DivergenceConfig()),
    )


def test_divergence_from_incremental_counts_matches_full_corpus(spark, tmp_path):
    # This term only reaches min_documents when the batches are combined.
    rows = [("split", "en", source) for source in "abcd" * 2] + make_edge_case_corpus()
    for batch in (rows[::2], [], rows[1::2]):
        counts = divergence.count_terms(
            with_conflicting_columns(table(spark, batch, SCHEMA), "term")
        )
        counts.write.mode("append").parquet(str(tmp_path))
    config = DivergenceConfig(min_documents=8)
    expected = brute_force(rows, config)
    assert {"split", "silent"} <= {row[3] for row in expected}
    assert_rows(
        divergence.divergence_from_counts(spark.read.parquet(str(tmp_path)), config),
        expected,
    )
