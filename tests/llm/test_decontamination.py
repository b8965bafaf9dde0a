"""Tests for greedy string tiling and benchmark leak detection against a brute-force reference."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scentboard.llm import decontamination
from scentboard.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    with_contamination,
)
from scentboard.llm.tiling import Passage, greedy_tiles
from scentboard.llm.words import RollingHash, TokenizedTexts
from tests.llm.corpus import CONFLICTING_COLUMNS, prose, table, with_conflicting_columns
from tests.support.comparison import assert_rows

ITEMS_SCHEMA = "item_id long, text string"


def passage(words):
    tokenized = TokenizedTexts([" ".join(words).encode()])
    return Passage(tokenized.of_text(0), RollingHash(tokenized.hashes()))


def reference_greedy_tiling(item, doc, min_match):
    item, doc, tiles = [*item, None], [*doc, None], []

    def extend_match(start):
        length = 0
        while (
            item[start[0] + length]
            and item[start[0] + length] == doc[start[1] + length]
        ):
            length += 1
        return *start, length

    while True:
        matches = map(extend_match, product(range(len(item)), range(len(doc))))
        item_start, doc_start, length = max(matches, key=lambda match: match[2])
        if length < min_match:
            return tiles
        item[item_start : item_start + length] = doc[doc_start : doc_start + length] = [
            None
        ] * length
        tiles.append((item_start, doc_start, length))


@settings(deadline=None, max_examples=300)
@given(st.text("ab", max_size=45), st.text("abc", max_size=45), st.integers(1, 5))
def test_greedy_tiles_match_reference(item, doc, min_match):
    doc += item[5:]
    assert greedy_tiles(
        passage(item), passage(doc), min_match
    ) == reference_greedy_tiling(item, doc, min_match)


def test_tiling_scales_to_long_run_of_repeated_word():
    assert greedy_tiles(passage("a" * 50), passage("a" * 10_000), 4) == [(0, 0, 50)]


@pytest.mark.parametrize("block_bytes", [1 << 20, 120])
def test_leaks_match_brute_force_for_any_block_size(spark, block_bytes):
    rng = random.Random(8)
    items = [rng.choices("abcd", k=rng.randint(6, 14)) for _ in range(14)]
    docs = [rng.choices("abcd", k=rng.randint(0, 30)) for _ in range(60)]
    expected = []
    for (item_id, item), (doc_id, doc) in product(enumerate(items), enumerate(docs)):
        tiles = reference_greedy_tiling(item, doc, 3)
        if (coverage := sum(tile[2] for tile in tiles) / len(item)) >= 0.6:
            tile_structs = [
                dict(zip(["item_start", "doc_start", "length"], tile)) for tile in tiles
            ]
            expected.append((doc_id, item_id, coverage, tile_structs))
    assert len(expected) > 20
    docs_df = table(spark, enumerate(map(" ".join, docs)))
    benchmark = table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    assert_rows(find_leaks(docs_df, benchmark, LeakRule(3, 0.6, block_bytes)), expected)


def test_detects_reordered_and_reformatted_items_among_edge_case_rows(spark):
    a, b, c, d = (prose(seed, 5) for seed in "abcd")
    item = f"{a} {b} {c} {d}"
    items = [
        (7, item),
        (7, item),
        (9, item),
        (None, item),
        (1, None),
        (2, ""),
        (3, "too short"),
    ]
    coverage_by_row = {
        (1, f"{d} x {c} x {b} x {a}"): 1.0,
        (2, "“" + item.upper().replace(" ", ",\n—") + "”"): 1.0,
        (3, f"{prose('long', 200_000)} {a} {b}"): 0.5,
        (None, item): 1.0,
    }
    clean_rows = [(4, f"{a} {a} {a} {a}"), (5, None), (6, ""), (1, "far too short")]
    clean_rows.append((None, prose(0, 50)))
    docs = with_conflicting_columns(table(spark, [*coverage_by_row, *clean_rows] * 2))
    benchmark = with_conflicting_columns(table(spark, items, ITEMS_SCHEMA), "item_hash")
    expected = [
        (*row, *CONFLICTING_COLUMNS, True, 7, coverage)
        for row, coverage in coverage_by_row.items()
    ]
    expected += [(*row, *CONFLICTING_COLUMNS, False, None, None) for row in clean_rows]
    assert_rows(with_contamination(docs, benchmark), expected * 2)
    assert_rows(
        drop_contaminated(docs, benchmark),
        [(*row, *CONFLICTING_COLUMNS) for row in clean_rows * 2],
    )


def test_detects_short_items_and_scripts_without_spaces(spark):
    items = [
        "世界上最高的山是哪一座？",
        "ภูเขาที่สูงที่สุดในโลก",
        "Who wrote Hamlet?",
        "Spell rhythm",
        "42",
    ]
    item_id_by_text = {
        "请问：世界上最高的山是哪一座呢": 0,
        "哪一座是世界上最高的山": 0,
        "คำถามภูเขาที่สูงที่สุดในโลกคือ": 1,
        "So, WHO wrote Hamlet, then?": 2,
        "spell: rhythm.": 3,
        "42": 4,
        "世界很大，山也很高": None,
        "Who wrote to Hamlet?": None,
        "They spell rhythm in 42 ways": None,
    }
    benchmark = table(spark, enumerate(items), ITEMS_SCHEMA)
    result_df = with_contamination(table(spark, enumerate(item_id_by_text)), benchmark)
    assert_rows(result_df.select("text", "item_id"), item_id_by_text.items())


def test_block_index_is_built_once_for_all_tasks(spark, monkeypatch):
    def spy_seed_indexes(*args):
        built_indexes.append(original_seed_indexes(*args))
        return built_indexes[-1]

    built_indexes = []
    original_seed_indexes = decontamination.seed_indexes
    rows = [(1, prose(1, 20))]
    monkeypatch.setattr(decontamination, "seed_indexes", spy_seed_indexes)
    clean_df = drop_contaminated(
        table(spark, rows * 9).repartition(3), table(spark, rows, ITEMS_SCHEMA)
    )
    assert (clean_df.count(), len(built_indexes)) == (0, 1)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    rows = [(1, prose(1, 20))]
    assert_rows(
        drop_contaminated(table(spark, rows), table(spark, [], ITEMS_SCHEMA)), rows
    )
    assert (
        with_contamination(table(spark, []), table(spark, rows, ITEMS_SCHEMA)).collect()
        == []
    )
