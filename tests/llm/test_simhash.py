"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from scentboard.llm.simhash import (
    SimHashConfig,
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
    choose_pivot_splits,
    build_blocking_masks,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    prose,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.llm.graphs import label_connected_components
from tests.support.comparison import assert_rows, get_executed_plan


def plain_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bits = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return sum(is_set << bit for bit, is_set in enumerate(bits)) - (bits[63] << 64)


def close_pairs(fingerprints, radius=3):
    return [
        (a, b)
        for a in range(len(fingerprints))
        for b in range(a)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]


def test_groups_match_brute_force(spark, like_a_cluster):
    texts = [f"{prose(n % 8, 300)} {prose(-n, n % 7)}" for n in range(56)]
    texts += [
        None,
        "",
        " \t",
        "one",
        "ONE",
        "two words",
        "Two\nwords",
        "É",
        "é",
        "a b c d",
    ]
    texts += [prose("long", 20_000), prose("long", 20_000) + prose("tail", 20_000)]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[1]),
        (None, "without any id"),
    ]
    fingerprints = [plain_fingerprint(text) for _, text in rows]
    labels = label_connected_components(len(rows), close_pairs(fingerprints))
    assert len(set(labels)) < len(set(fingerprints))
    expected = [
        (row[0], value, rows[label][0])
        for row, value, label in zip(rows, fingerprints, labels)
    ]
    docs = with_conflicting_columns(table(spark, rows), "fingerprint", "component_id")
    assert_rows(find_near_duplicate_groups(docs), expected)


@pytest.mark.parametrize("radius", [0, 3, 5])
def test_tiling_oversized_cells_preserves_connected_components(spark, radius):
    rng = random.Random(5)
    cluster = {sum(1 << bit for bit in rng.sample(range(63), 3)) for _ in range(250)}
    chain = {(1 << length) - 1 for length in range(9, 63, 3)}
    fingerprints = sorted(
        cluster | chain | {rng.getrandbits(64) - 2**63 for _ in range(100)}
    )
    df = table(spark, [(value,) for value in fingerprints], "fingerprint long")
    config = SimHashConfig(max_distance=radius, cell_rows=20, tile_rows=40)
    edges = find_near_duplicate_edges(df, len(fingerprints), config).collect()
    labels = label_connected_components(
        len(fingerprints), [tuple(map(fingerprints.index, edge)) for edge in edges]
    )
    assert labels == label_connected_components(
        len(fingerprints), close_pairs(fingerprints, radius)
    )


@pytest.mark.parametrize(
    ("count", "copies"), [(0, 4), (10**8, 4), (10**10, 10), (10**12, 20)]
)
def test_blocking_masks_bound_cell_size_without_false_negatives(count, copies):
    masks = build_blocking_masks(count, SimHashConfig())
    assert len(masks) == copies
    assert all(count >> mask.bit_count() <= SimHashConfig().cell_rows for mask in masks)
    for flipped_bits in map(sum, combinations([1 << bit for bit in range(64)], 3)):
        assert any(not mask & flipped_bits for mask in masks)


def test_large_corpus_blocking_preserves_connected_components(spark):
    rng = random.Random(7)
    centres = [rng.getrandbits(64) for _ in range(150)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 5 + 1)) for n in range(150)
    ]
    fingerprints = [
        value - 2**63
        for value in centres + [a ^ b for a, b in zip(centres, flip_masks)]
    ]
    df = table(spark, [(value,) for value in fingerprints], "fingerprint long")
    edges = find_near_duplicate_edges(df, 10**10, SimHashConfig(pivots=4)).collect()
    labels = label_connected_components(
        len(fingerprints), [tuple(map(fingerprints.index, edge)) for edge in edges]
    )
    assert labels == label_connected_components(
        len(fingerprints), close_pairs(fingerprints)
    )


def test_partitioning_by_many_pivots_finds_all_near_duplicate_pairs(spark):
    rng = random.Random(11)
    centres = [rng.getrandbits(63) for _ in range(3000)]
    flip_masks = [sum(1 << bit for bit in rng.sample(range(63), 3)) for _ in centres]
    pairs = {
        tuple(sorted([centre, centre ^ mask]))
        for centre, mask in zip(centres, flip_masks)
    }
    df = table(
        spark, [(value,) for pair in pairs for value in pair], "fingerprint long"
    )
    config = SimHashConfig(cell_rows=200, bit_blocks=False)
    assert len(choose_pivot_splits(df, 6000, config)) >= 7
    assert {
        edge[::-1] for edge in find_near_duplicate_edges(df, 6000, config).collect()
    } == pairs


def test_keeps_one_row_per_group_and_shuffles_texts_once(spark, like_a_cluster):
    a, b, c = (prose(seed, 200) for seed in "abc")
    rows = [
        (5, a),
        (2, a.upper().replace("É", "é").replace("Ñ", "ñ").replace("Ü", "ü")),
        (None, a),
    ]
    rows += [(7, b), (7, b), (None, c), (None, c), (9, None), (8, "")]
    deduplicated = drop_near_duplicates(with_conflicting_columns(table(spark, rows)))
    assert_rows(
        deduplicated,
        [(*row, *CONFLICTING_COLUMNS) for row in [rows[1], (7, b), (None, c), (8, "")]],
    )
    assert (
        "Exchange" not in get_executed_plan(deduplicated).partition("SortMergeJoin")[0]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []
