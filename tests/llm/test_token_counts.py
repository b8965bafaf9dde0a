"""Test token counts against ``tokenizers`` and the rollup against manually computed totals."""

import pytest
import tokenizers
from pyspark.errors import PySparkException

from scentboard.llm.queries import get_tokenizer_path
from scentboard.llm.token_counts import (
    Tokenizer,
    TokenRollup,
    count_tokens,
    build_delete_deltas,
    inserted,
    build_update_deltas,
)
from tests.llm.corpus import CONFLICTING_COLUMNS, prose, table, with_conflicting_columns
from tests.support.comparison import assert_rows

COUNTS_SCHEMA = (
    "source string, lang string, tokenizer string, n_bytes long, n_tokens long"
)

# Byte-level test tokenizer with no BPE merges.
BYTE_TOKENIZER = Tokenizer("bytes", {bytes([byte]): byte for byte in range(256)})


def test_counts_tokens_per_row_and_tokenizer(spark):
    bpe_tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(get_tokenizer_path("byte_bpe_50k.json"))
    )
    reference_tokenizer.encode_special_tokens = True
    texts = [
        None,
        "",
        "a<|endoftext|>",
        "å",
        "å",
        prose(1, 30_000),
        "a" + "\n" * 1_200_000 + " b",
    ]
    docs = with_conflicting_columns(
        table(spark, [(None, text) for text in texts]), "tokenizer"
    )
    expected = []
    for text in texts:
        n_bytes = len((text or "").encode())
        n_tokens = len(reference_tokenizer.encode(text or "").ids)
        expected += [
            (*CONFLICTING_COLUMNS, bpe_tokenizer.version, n_bytes, n_tokens),
            (*CONFLICTING_COLUMNS, "bytes", n_bytes, n_bytes),
        ]
    assert_rows(
        count_tokens(docs, [bpe_tokenizer, BYTE_TOKENIZER]).drop("doc_id", "text"),
        expected,
    )


def test_commits_update_totals_and_are_idempotent(spark, tmp_path):
    def make_counts_df(*rows):
        return with_conflicting_columns(table(spark, rows, COUNTS_SCHEMA), "n_docs")

    web = ("web", "en", "v1", 40, 10)
    book = ("books", "sv", "v1", 90, 30)
    unknown = (None, None, "v1", 8, None)
    rollup = TokenRollup(spark, f"{tmp_path}/totals")
    assert rollup.commit(inserted(make_counts_df(web, web, book, unknown)), "2026/01")
    assert rollup.commit(build_delete_deltas(make_counts_df(book)), 2)
    updated_counts = make_counts_df(
        ("web", "en", "v2", 40, 7), (None, None, "v1", 8, 3)
    )
    assert rollup.commit(
        build_update_deltas(make_counts_df(web, unknown), updated_counts), "recount"
    )
    assert not TokenRollup(spark, rollup.folder).commit(
        inserted(make_counts_df(web)), "2026/01"
    )

    assert rollup.batches() == ["2026/01", "2", "recount"]
    expected_web_totals = [
        ("web", "en", "v1", 1, 40, 10),
        ("web", "en", "v2", 1, 40, 7),
    ]
    assert_rows(rollup.totals(), [*expected_web_totals, (None, None, "v1", 1, 8, 3)])
    assert_rows(
        rollup.totals(2), [("web", "en", "v1", 2, 80, 20), (None, None, "v1", 1, 8, 0)]
    )


def test_failed_batch_is_not_committed_and_can_be_retried(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    counts = table(spark, [("web", "en", "v1", 4, 1)], COUNTS_SCHEMA)
    with pytest.raises(PySparkException, match="never put in"):
        rollup.commit(build_delete_deltas(counts), 1)
    assert rollup.batches() == []
    assert rollup.commit(inserted(counts), 1)
    assert_rows(rollup.totals(), [("web", "en", "v1", 1, 4, 1)])


def test_empty_rollup_and_empty_batch_produce_no_totals(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    assert rollup.totals().collect() == []
    docs = table(spark, [], "source string, lang string, text string")
    assert rollup.commit(inserted(count_tokens(docs, [BYTE_TOKENIZER])), "empty")
    assert (rollup.batches(), rollup.totals().collect()) == (["empty"], [])
