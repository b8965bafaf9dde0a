"""Test substring deduplication against a brute-force count of all sliding windows."""

import random
from collections import Counter

import pytest

from scentboard.llm import substring_dedup
from scentboard.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    prose,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support.comparison import assert_rows, get_executed_plan


def brute_force(rows, window_size):
    tokenized = [split_words(text) for _, text in rows]
    windows = [
        [tuple(w[i : i + window_size]) for i in range(len(w) - window_size + 1)]
        for w in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), words, doc_windows in zip(rows, tokenized, windows):
        starts = [i for i, window in enumerate(doc_windows) if counts[window] > 1]
        removed_indices = {
            start + offset for start in starts for offset in range(window_size)
        }
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), remaining_words, tuple(
            sorted(removed_indices)
        )


def outcome(row):
    removed_indices = tuple(
        i for start, end in row.removed_spans for i in range(start, end)
    )
    return (
        row.doc_id,
        row.n_words,
        row.n_removed,
        tuple(split_words(row.text)),
        removed_indices,
    )


@pytest.mark.parametrize("counters_per_byte", [2.0, 0.0001])
def test_result_is_exact_despite_sketch_collisions(
    spark, like_a_cluster, counters_per_byte
):
    shared = prose("shared", 35)
    below_threshold = prose("short", 34)
    rows = [
        *((n, f"{prose(n, 50)}\n{shared} {prose(-n, 9)}") for n in range(1, 30)),
        (30, f"one {below_threshold} two"),
        (31, f"three {below_threshold} four"),
        (32, f"{prose('twice', 40)} between {prose('twice', 40)}"),
        (33, "again " * 500),
        (34, shared.replace(" ", " \t\r\n")),
        (35, shared.upper()),
        (36, f"{prose('long', 200_000)} {shared}"),
        *[(37, prose("repeated row", 60))] * 2,
        (37, prose("same id", 60)),
        *[(None, shared), (38, None), (39, ""), (40, " \n "), (None, None)],
    ]
    cleaned = remove_repeated_passages(
        table(spark, rows), counters_per_byte=counters_per_byte
    )
    assert Counter(map(outcome, cleaned.collect())) == Counter(brute_force(rows, 35))


def test_overlapping_short_windows(spark):
    rng = random.Random(3)
    rows = [
        (n, " ".join(rng.choices("abcdefgh", k=rng.randrange(25)))) for n in range(150)
    ]
    cleaned = remove_repeated_passages(
        table(spark, rows), window_words=4, block_bytes=200
    )
    assert Counter(map(outcome, cleaned.collect())) == Counter(brute_force(rows, 4))


def test_preserves_whitespace_and_other_columns_and_shuffles_texts_once(spark):
    rows = [(1, " a\tb\nx y  z c \n"), (2, "x y z"), (3, "clean\n\n text "), (4, None)]
    cleaned = remove_repeated_passages(
        with_conflicting_columns(table(spark, rows), "n_words"), 3
    )
    assert cleaned.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    assert get_executed_plan(cleaned).count("ReusedExchange") == 2
    expected = [
        (1, " a\tb\nc \n", 6, 3),
        (2, "", 3, 3),
        (3, rows[2][1], 2, 0),
        (4, None, 0, 0),
    ]
    assert_rows(
        cleaned.drop("removed_spans"),
        [(*e[:2], *CONFLICTING_COLUMNS, *e[2:]) for e in expected],
    )


def test_block_size_stays_bounded_with_many_duplicate_rows(spark, monkeypatch):
    def sketch_with_size_check(processor, block):
        assert block["text"].nbytes < 3 * block_bytes
        return original_sketch(processor, block)

    block_bytes = 50_000
    original_sketch = substring_dedup._BlockProcessor.sketch
    monkeypatch.setattr(
        substring_dedup._BlockProcessor, "sketch", sketch_with_size_check
    )
    duplicate_text = prose("copied", 5)
    rows = (
        [(None, duplicate_text)] * 100_000
        + [(7, "too short")] * 5000
        + [(None, None)] * 5000
    )
    rows += [(n, prose(n, 9)) for n in range(50)] + [
        (50, f"before {duplicate_text} after")
    ]
    cleaned = remove_repeated_passages(table(spark, rows), 4, block_bytes=block_bytes)
    assert Counter(map(outcome, cleaned.collect())) == Counter(brute_force(rows, 4))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []
