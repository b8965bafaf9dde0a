"""Tests for BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scentboard.llm import bpe
from scentboard.llm.queries import VOCABULARY_FILE, get_tokenizer_path
from tests.llm.corpus import CONFLICTING_COLUMNS, prose, table, with_conflicting_columns
from tests.support.comparison import assert_rows


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary(get_tokenizer_path(VOCABULARY_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(get_tokenizer_path(VOCABULARY_FILE)))


def test_encoding_matches_reference_tokenizer(vocabulary, library):
    encoder = bpe.Encoder(vocabulary)
    edge_cases = [
        "<|endoftext|>",
        "<|",
        "'s",
        "'LL",
        " ",
        "  ",
        "\n",
        "\x85",
        "\x1c",
        "\xa0",
        "aaa",
    ]

    @settings(deadline=None, max_examples=400)
    @given(st.lists(st.text(max_size=6) | st.sampled_from(edge_cases)).map("".join))
    def assert_matches_reference(text):
        expected_ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text, "", text])).to_pylist() == [
            expected_ids,
            [],
            expected_ids,
        ]

    assert_matches_reference()


def test_pretokenization_matches_reference_across_unicode_versions(vocabulary, library):
    code_points = [*range(0x2200), *range(0x10000, 0x34000, 37)]
    text = "".join(
        f"a{chr(code_point)}'s\n\n {chr(code_point)} " for code_point in code_points
    )
    expected_ids = library.encode(text, add_special_tokens=False).ids
    assert bpe.Encoder(vocabulary).encode(pa.array([text])).to_pylist() == [
        expected_ids
    ]


def test_stale_queue_entries_are_skipped():
    # Synthetic vocabulary in which the b + c merge ranks first and invalidates the a + b merge.
    a, b, c = b"abc"
    ranks = [{} for _ in range(261)]
    ranks[b], ranks[a] = {c: 0}, {b: 1, a: 2, 256: 3}
    vocabulary = bpe.Vocabulary([], list(range(256)), ranks, [256, 257, 258, 259], {})
    assert vocabulary.merge(b"abc") == [259]
    assert vocabulary.merge(b"aabc") == [258, 256]
    assert vocabulary.merge(b"aaa") == [258, a]
    assert vocabulary.merge(b"") == []


def test_round_trip_handles_edge_case_rows(spark, vocabulary, library):
    texts = [
        None,
        "",
        " ",
        "a<|endoftext|>b",
        "🐕\0",
        "x" * 100_000,
        prose("long", 180_000),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = with_conflicting_columns(table(spark, rows), "token_ids", "decoded")
    expected = [
        (
            doc_id,
            text,
            *CONFLICTING_COLUMNS,
            library.encode(text or "", add_special_tokens=False).ids,
            text or "",
        )
        for doc_id, text in rows
    ]
    assert_rows(bpe.decode(bpe.encode(docs, vocabulary), vocabulary), expected)
    assert_rows(bpe.round_trip(docs, vocabulary), expected)


def test_decode_handles_arbitrary_token_ids(spark, vocabulary, library):
    id_lists = [[], [127], [158, 224, 64], [50256, 64], [64, 60_000]]
    rows = [(ids,) for ids in [*id_lists, None, [None, 64, -1]]]
    decoded_df = bpe.decode(table(spark, rows, "token_ids array<int>"), vocabulary)
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        "",
        "a",
    ]
    assert [row.decoded for row in decoded_df.collect()] == expected


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(table(spark, []), vocabulary), vocabulary).collect() == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(get_tokenizer_path("word_bpe_49k.json"))
