"""Tests for executor-side kernels against pure-Python reference implementations."""

import io
import pickle
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from scentboard.llm import (
    batches,
    bpe,
    decontamination,
    gaps,
    quality,
    warc,
    zip_directory,
)
from scentboard.llm.batches import lengths_to_offsets
from scentboard.llm.count_min import CountMin
from scentboard.llm.forest import UnionFind
from scentboard.llm.pivot_table import PivotTable
from scentboard.llm.tiling import Passage, greedy_tiles
from scentboard.llm.words import RollingHash, TokenizedTexts
from tests.llm.graphs import label_connected_components

no_deadline = settings(deadline=None)
texts = st.lists(st.text("ab é\n\t\0", max_size=40).map(str.encode), max_size=5)
nodes = st.integers(0, 14)
sentences = st.lists(
    st.text("abc", max_size=14).map(" ".join).map(str.encode), max_size=8
)


@no_deadline
@given(texts, st.integers(1, 3))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, length):
    tokenized = TokenizedTexts(texts)
    word_lists = [text.split() for text in texts]
    ngrams = [
        tuple(words[i : i + length])
        for words in word_lists
        for i in range(len(words) - length + 1)
    ]
    hashes = (
        RollingHash(tokenized.hashes()).of(tokenized.windows(length), length).tolist()
    )
    assert len(hashes) == len(ngrams)
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))
    assert [tokenized.of_text(i) for i in range(len(texts))] == word_lists
    assert tokenized.single_spaced()[0] == b"".join(
        word + b" " for words in word_lists for word in words
    )


@no_deadline
@given(st.lists(st.lists(st.integers(0, 2**40), max_size=6).map(sorted), max_size=5))
def test_gap_encoding_round_trips(lists):
    values = np.array(sum(lists, []), np.int64)
    offsets = lengths_to_offsets([len(sublist) for sublist in lists])
    packed = gaps.pack(values, offsets)
    assert [part.tolist() for part in gaps.unpack(packed)] == [
        values.tolist(),
        offsets.tolist(),
    ]
    assert gaps.unpack(packed[1:])[0].tolist() == sum(lists[1:], [])


@pytest.mark.parametrize("slice_size", [1, 1 << 20])
def test_merged_sketches_find_all_duplicates_with_few_false_positives(
    monkeypatch, slice_size
):
    monkeypatch.setattr(batches, "SLICE_SIZE", slice_size)
    blocks = np.random.default_rng(0).integers(0, 100_000, (4, 3000)).astype(np.uint64)
    count_min = CountMin(depth=2, width=120_000, stripes=3)
    sketches = pa.concat_tables(
        count_min.sketch(block_id, keys) for block_id, keys in enumerate(blocks)
    )
    merged = pa.concat_tables(
        count_min.merge(sketches.filter(pc.field("stripe") == stripe))
        for stripe in range(3)
    )
    counts = Counter(blocks.ravel().tolist())
    for block_id, keys in enumerate(blocks):
        candidates = set(
            count_min.may_repeat(
                keys, merged.filter(pc.field("block") == block_id)
            ).tolist()
        )
        duplicates = {i for i, key in enumerate(keys.tolist()) if counts[key] > 1}
        assert duplicates <= candidates
        assert len(candidates - duplicates) < 0.03 * len(keys)


@pytest.mark.parametrize("blocks", [1, 2, 256, 257])
def test_counters_do_not_overflow_when_key_is_in_every_block(monkeypatch, blocks):
    monkeypatch.setattr(batches, "SLICE_SIZE", 1)
    count_min = CountMin(depth=2, width=1000, stripes=1)
    key = np.array([7], np.uint64)
    merged = count_min.merge(
        pa.concat_tables(count_min.sketch(block_id, key) for block_id in range(blocks))
    )
    assert len(count_min.may_repeat(key, merged[:1])) == (blocks > 1)


def passage(text):
    tokenized = TokenizedTexts([text])
    return Passage(tokenized.of_text(0), RollingHash(tokenized.hashes()))


@settings(deadline=None, max_examples=300)
@given(
    sentences, sentences, st.integers(1, 3), st.sampled_from([0.1, 0.3, 0.5, 0.7, 1.0])
)
def test_seed_index_finds_same_leaks_as_brute_force_tiling(
    items, docs, min_match, min_coverage
):
    def is_leak(item, doc):
        if len(item.split()) < min_match:
            return item.split() and item.split() == doc.split()
        covered_words = sum(
            tile.length for tile in greedy_tiles(passage(item), passage(doc), min_match)
        )
        return covered_words and covered_words / len(item.split()) >= min_coverage

    rule = decontamination.LeakRule(min_match, min_coverage)
    block = pa.table(
        {"item_hash": range(len(items)), "text": pa.array(items, pa.binary())}
    )
    actual = decontamination.find_leaks_in_texts(
        docs, decontamination.seed_indexes(block, rule)
    )
    expected = [
        [i for i, item in enumerate(items) if is_leak(item, doc)] for doc in docs
    ]
    assert [
        sorted(leak["item_hash"] for leak in leaks) for leaks in actual.to_pylist()
    ] == expected


def test_prefix_filter_keeps_template_seeds_only_for_mostly_template_item():
    # Synthetic questions that all share the same prefix.
    template = "which of the following statements is true of"
    questions = [
        f"{template} " + " ".join(f"w{i}x{j}" for j in range(12)) for i in range(500)
    ]
    items = TokenizedTexts([text.encode() for text in [*questions, f"{template} dogs"]])
    starts = items.windows(4)
    seeds = RollingHash(items.hashes()).of(starts, 4)
    is_selected = decontamination.prefix_filter_seeds(
        items, starts, seeds, decontamination.LeakRule()
    )
    assert set(items.text_of(starts[is_selected & np.isin(seeds, seeds[:5])])) == {500}


def test_pivots_prune_most_pairs_without_false_negatives():
    rng = np.random.default_rng(1)
    originals = rng.integers(0, 2**64, 300, np.uint64).tolist()
    perturbed = [
        original
        ^ sum(1 << int(bit) for bit in rng.choice(64, i % 6 + 1, replace=False))
        for i, original in enumerate(originals)
    ]
    fingerprints = originals + perturbed
    table = PivotTable(np.array(fingerprints, np.uint64), pivots=32, radius=3)
    pairs = combinations(range(len(fingerprints)), 2)
    expected_pairs = {
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    }
    assert {
        pair for batch in table.close_pairs() for pair in zip(*batch)
    } == expected_pairs
    assert len(expected_pairs) == 150
    assert sum(len(left) for left, _ in table.survivors()) < 200


@no_deadline
@given(st.lists(st.lists(st.tuples(nodes, nodes), min_size=1), max_size=3))
def test_union_find_root_is_smallest_node_in_component(edge_batches):
    union_find = UnionFind(15)
    for batch in edge_batches:
        union_find.link(*np.array(batch).T)
    assert union_find.roots().tolist() == label_connected_components(
        15, sum(edge_batches, [])
    )


def test_executor_code_unpickles_without_library_installed():
    class LibraryBlockingUnpickler(pickle.Unpickler):
        def find_class(self, module, name):
            assert not module.startswith("scentboard")
            return super().find_class(module, name)

    classes = [
        bpe.Encoder,
        CountMin,
        PivotTable,
        decontamination.SeedIndex,
        quality.QualityModel,
    ]
    pickled = cloudpickle.dumps([*classes, warc.parse_record, zip_directory.members])
    assert LibraryBlockingUnpickler(io.BytesIO(pickled)).load()
