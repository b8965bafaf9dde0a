"""Remove every passage that occurs more than once in a corpus, using a count-min prefilter.

A single shuffle partitions the documents into blocks of a few megabytes. Three passes reuse it:

1. Build a sketch of each block's word windows and merge the sketches (see ``count_min``).
2. Group the windows that the merged sketch estimates as repeated by a 128-bit digest of their
   words. The sketch never undercounts, so no duplicate is missed; false positives are dropped here.
3. Send the confirmed duplicate windows back to their blocks and remove their words from the texts.

Each block emits a distinct window only once. Even a passage found in a third of all documents
therefore costs the task that groups it only one entry per block. Rows with the same id and text
would all hash to one block and skew it, so each such hot key sends a single representative row.
The hot rows themselves need no search, since all their windows repeat, and are cleaned map-side.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    nvl,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from scentboard.llm import gaps
from scentboard.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    flatten_binary_array,
    runs,
    iter_slices,
)
from scentboard.llm.count_min import SATURATED_COUNTERS_SCHEMA, SKETCH_SCHEMA, CountMin
from scentboard.llm.rows import packed, unpack_row_with_results
from scentboard.llm.words import RollingHash, TokenizedTexts
from scentboard.operators.skew import skew_safe_join
from scentboard.sources.scratch import discard, materialize_with_metrics

_DIGEST_BYTES = 16
# Per-row overhead in a block, and the fraction of a block above which a duplicated text is hot.
_ROW_BYTES = 16
_HOT_TEXT_FRACTION = 0.25
# A window is identified by the index of its first word in its block. ``digests`` and ``windows``
# are parallel arrays; ``repeated`` lists windows already known to be duplicates.
_CANDIDATES_SCHEMA = (
    "stripe long, block long, digests binary, windows binary, repeated binary"
)
_REPEATS_SCHEMA = "block long, repeated binary"
_CLEANED_SCHEMA = "text binary, n_words long, n_removed long, spans array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 35,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    sketch_depth: int = 2,
    counters_per_byte: float = 2.0,
    block_bytes: int = 4 << 20,
    blocks_per_stripe: int = 8,
) -> DataFrame:
    """Remove every word covered by a duplicated window of ``window_words`` consecutive words.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, within
    and across documents, and duplicates are detected on the original input. Returns every input
    row with its text cleaned, plus ``n_words`` (before cleaning), ``n_removed`` and
    ``removed_spans`` (zero-based word positions, end exclusive). A word is removed together with
    its trailing whitespace; the rest of the text is preserved byte for byte.

    Null and empty texts have no words and are unchanged, as are texts shorter than a window.
    Long texts are not truncated. Ids only distribute copies across blocks, so they may be null or
    non-unique; duplicate rows are treated like any other copies. Empty input gives an empty result.

    The sketch has ``counters_per_byte`` columns per byte of the corpus. Its shape and the block
    and stripe sizes affect performance only. A task needs about thirty times the block size in
    memory, for either a block or a stripe of eight. Make both as large as memory allows: each
    block sends a row to every stripe, so small sizes split a huge sketch into many tiny rows.
    """
    if min(window_words, sketch_depth, block_bytes, blocks_per_stripe) < 1:
        raise ValueError(
            "the window, the sketch's depth, blocks and stripes must be at least 1"
        )
    key = struct(
        *(xxhash64(lit(salt), id_column, text_column).alias(salt) for salt in "ab")
    )
    keyed_df = packed(docs, key=key, text=col(text_column).cast("binary"))
    keyed_df = keyed_df.withColumn("row", col("row").withField(text_column, lit("")))
    search_df, hot_df, corpus_bytes = _split_hot_texts(keyed_df, block_bytes)
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = max(num_partitions, corpus_bytes // block_bytes + 1)
    sketch_width = int(corpus_bytes * counters_per_byte) + 1
    num_stripes = max(num_partitions, -(-num_blocks // blocks_per_stripe))
    processor = _BlockProcessor(
        window_words, CountMin(sketch_depth, sketch_width, num_stripes)
    )

    blocks_df = search_df.select(
        "row", pmod("key.a", lit(num_blocks)).alias("block"), "text"
    )
    row_schema = StructType().add("row", blocks_df.schema["row"].dataType)
    cleaned_schema = StructType([*row_schema, *StructType.fromDDL(_CLEANED_SCHEMA)])

    def group_by_block() -> GroupedData:
        # Re-alias the columns to avoid ambiguity when cogrouping with a derived DataFrame.
        return blocks_df.toDF(*blocks_df.columns).groupBy("block")

    sketches_df = group_by_block().applyInArrow(
        lambda block: processor.sketch(block), SKETCH_SCHEMA
    )
    merged_df = sketches_df.groupBy("stripe").applyInArrow(
        lambda stripe: processor.counts.merge(stripe), SATURATED_COUNTERS_SCHEMA
    )
    candidates_df = (
        group_by_block()
        .cogroup(merged_df.groupBy("block"))
        .applyInArrow(
            lambda block, counters: processor.suspects(block, counters),
            _CANDIDATES_SCHEMA,
        )
    )
    repeats_df = candidates_df.groupBy("stripe").applyInArrow(
        _verify_candidates, _REPEATS_SCHEMA
    )
    cleaned_df = (
        group_by_block()
        .cogroup(repeats_df.groupBy("block"))
        .applyInArrow(
            lambda block, windows: processor.clean(block, windows), cleaned_schema
        )
    )
    if hot_df is not None:
        cleaned_hot_df = hot_df.mapInArrow(
            lambda batches: processor.clean_copies(batches), cleaned_schema
        )
        cleaned_df = cleaned_df.filter(col("row").isNotNull()).union(cleaned_hot_df)
    return unpack_row_with_results(
        cleaned_df,
        **{text_column: col("text").cast("string")},
        n_words=col("n_words"),
        n_removed=col("n_removed"),
        removed_spans=col("spans"),
    )


def _split_hot_texts(
    df: DataFrame, block_bytes: int
) -> tuple[DataFrame, DataFrame | None, int]:
    """Return the rows to search, the hot rows (or None) and the corpus size in bytes.

    The rows to search include one representative per hot key, with a null ``row``.
    """
    row_bytes = nvl(length("text"), lit(0)) + _ROW_BYTES
    key_stats_df = df.groupBy("key").agg(
        count("*").alias("copies"), F.sum(row_bytes).alias("bytes")
    )
    is_hot = (col("copies") > 1) & (col("bytes") > block_bytes * _HOT_TEXT_FRACTION)
    sizes_df = key_stats_df.groupBy(when(is_hot, col("key")).alias("key")).agg(
        F.sum("bytes")
    )
    hot_keys_df, metrics = materialize_with_metrics(
        sizes_df.toDF("key", "bytes"),
        "crowds",
        bytes=F.sum("bytes"),
        crowds=count("key"),
    )
    if not metrics["crowds"]:
        discard(hot_keys_df)
        return df, None, metrics["bytes"] or 0
    regular_df, hot_df = (
        skew_safe_join(df, hot_keys_df, "key", how=how)
        for how in ("left_anti", "left_semi")
    )
    representatives_df = hot_df.select("key", "text").distinct()
    search_df = regular_df.unionByName(representatives_df, allowMissingColumns=True)
    return search_df, hot_df.select("row", "text"), metrics["bytes"]


@dataclass(frozen=True)
class _BlockProcessor:
    """Per-block logic for the three passes.

    The last two sort the block by text so that word indices agree regardless of row order.
    """

    window_words: int
    counts: CountMin

    def sketch(self, block: pa.Table) -> pa.Table:
        _, hashes = self._windows(_tokenize_block(block))
        return self.counts.sketch(block["block"][0].as_py(), hashes)

    def suspects(self, block: pa.Table, counters: pa.Table) -> pa.Table:
        words = _tokenize_block(block.sort_by("text"))
        windows, hashes = self._windows(words)
        windows = windows[self.counts.may_repeat(hashes, counters)]
        normalized, offsets = words.single_spaced()
        spans = zip(
            offsets[windows].tolist(), offsets[windows + self.window_words].tolist()
        )
        digests = b"".join(
            [xxhash.xxh3_128_digest(normalized[start:end]) for start, end in spans]
        )
        return self._by_stripe(
            block["block"][0].as_py(), windows, np.frombuffer(digests, np.uint8)
        )

    def clean(self, block: pa.Table, repeats: pa.Table) -> pa.Table:
        block = block.sort_by("text")
        return self._cut(
            block,
            _tokenize_block(block),
            np.unique(gaps.unpack(repeats["repeated"])[0]),
        )

    def clean_copies(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = lengths_to_offsets(
                [len(texts) for texts in iter_slices(batch["text"].fill_null(b""))]
            )
            for start, end in zip(offsets[:-1], offsets[1:]):
                words = _tokenize_block(table := pa.table(batch[start:end]))
                yield from self._cut(
                    table, words, words.windows(self.window_words)
                ).to_batches()

    def _cut(
        self, block: pa.Table, words: TokenizedTexts, windows: np.ndarray
    ) -> pa.Table:
        starts, ends = self._spans(words, windows)
        text_indices = words.text_of(starts)
        span_offsets = np.searchsorted(starts, words.first)
        texts = block["text"].to_pylist()
        for text_index in np.unique(text_indices):
            span_slice = slice(span_offsets[text_index], span_offsets[text_index + 1])
            texts[text_index] = _remove_spans(
                texts[text_index],
                words,
                text_index,
                starts[span_slice],
                ends[span_slice],
            )
        word_offsets = words.first[text_indices]
        spans = pa.StructArray.from_arrays(
            [starts - word_offsets, ends - word_offsets], ["start", "end"]
        )
        return pa.table(
            {
                "row": block["row"],
                "text": pa.array(texts, pa.binary()),
                "n_words": np.diff(words.first),
                "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
            }
        )

    def _windows(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        windows = words.windows(self.window_words)
        return windows, RollingHash(words.hashes()).of(windows, self.window_words)

    def _by_stripe(
        self, block_id: int, windows: np.ndarray, digests: np.ndarray
    ) -> pa.Table:
        """Return one window per digest, by stripe, plus a final row of within-block duplicates."""
        codes = _factorize_digests(digests)
        _, unique_indices, counts = np.unique(
            codes, return_index=True, return_counts=True
        )
        digest_halves = digests.view(np.int64).reshape(-1, 2)
        stripe_ids = digest_halves[:, 0] % self.counts.stripes
        unique_indices = unique_indices[
            np.lexsort([unique_indices, stripe_ids[unique_indices]])
        ]
        stripes, offsets = runs(stripe_ids[unique_indices])
        repeated = windows[counts[codes] > 1]
        repeated_offsets = np.append(np.zeros_like(offsets), len(repeated))
        offsets = np.append(offsets, len(unique_indices))
        return pa.table(
            {
                "stripe": np.append(stripes, block_id % self.counts.stripes),
                "block": np.full(len(stripes) + 1, block_id, np.int64),
                "digests": to_binary_array(
                    digest_halves[unique_indices].ravel(), _DIGEST_BYTES * offsets
                ),
                "windows": gaps.pack(windows[unique_indices], offsets),
                "repeated": gaps.pack(repeated, repeated_offsets),
            }
        )

    def _spans(
        self, words: TokenizedTexts, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge sorted windows into contiguous word spans that do not cross text boundaries."""
        is_boundary = (np.diff(windows) > self.window_words) | (
            np.diff(words.text_of(windows)) > 0
        )
        first_windows = np.concatenate([windows[:1], windows[1:][is_boundary]])
        last_windows = np.concatenate([windows[:-1][is_boundary], windows[-1:]])
        return first_windows, last_windows + self.window_words


def _tokenize_block(block: pa.Table) -> TokenizedTexts:
    return TokenizedTexts(block["text"].fill_null(b"").to_pylist())


def _factorize_digests(digests: np.ndarray) -> np.ndarray:
    """Dictionary-encode the digests, giving equal digests the same integer code."""
    values = to_binary_array(digests, np.arange(0, len(digests) + 1, _DIGEST_BYTES))
    return values.dictionary_encode().indices.to_numpy()


def _verify_candidates(suspects: pa.Table) -> pa.Table:
    """Return a stripe's windows whose digest occurs in another block, plus known duplicates."""
    codes = _factorize_digests(flatten_binary_array(suspects["digests"])[0])
    is_duplicate = np.bincount(codes)[codes] > 1
    windows, offsets = gaps.unpack(suspects["windows"])
    confirmed = gaps.pack(
        windows[is_duplicate], lengths_to_offsets(is_duplicate)[offsets]
    )
    cross_block_repeats = suspects.select(["block"]).append_column(
        "repeated", confirmed
    )
    repeats = pa.concat_tables(
        [cross_block_repeats, suspects.select(["block", "repeated"])]
    )
    return repeats.filter(np.diff(flatten_binary_array(repeats["repeated"])[1]) > 0)


def _remove_spans(
    text: bytes,
    words: TokenizedTexts,
    text_index: int,
    starts: np.ndarray,
    ends: np.ndarray,
) -> bytes:
    """Remove the given word spans from ``text``, which is at ``text_index`` in ``words``."""
    word_start, word_end = words.first[text_index : text_index + 2]
    offsets = np.append(
        words.starts[word_start:word_end] - words.text_starts[text_index], len(text)
    )
    retained_ranges = zip(
        [0, *offsets[ends - word_start]], [*offsets[starts - word_start], len(text)]
    )
    return b"".join(text[start:end] for start, end in retained_ranges)
