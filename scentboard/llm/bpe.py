"""Byte-level BPE encoding and decoding, using a vocabulary file in the ``tokenizers`` format."""

import json
import re
import sys
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from scentboard.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    map_in_slices,
    flatten_binary_array,
    runs,
)
from scentboard.llm.rows import packed, unpack_row_with_results, to_utf8_bytes

# The byte-level pre-tokenizer pattern, which splits a text into pieces that merges never cross.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits for the per-task token id cache: the number of words and the maximum word length.
WORD_CACHE_SIZE = 1 << 19
MAX_CACHED_WORD_BYTES = 64

_TOMBSTONE = -1
_NEVER_MATCH_PATTERN = "(?!)"

# Lookup table of the UTF-8 leading bytes that can start a whitespace character.
_MAYBE_WHITESPACE_BYTES = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token id, the merge rules, and the added tokens matched before merging.

    ``ranks[left][right]`` is the rank of merging two ids, and ``merged[rank]`` is the resulting id;
    ``ranks`` ends with an empty entry for the tombstone, which never merges. ``unknown_letters``
    is a pattern for the letters and digits that the tokenizer treats as symbols.
    """

    tokens: list[bytes]
    byte_ids: list[int]
    ranks: list[dict[int, int]]
    merged: list[int]
    added_tokens: dict[str, int]
    unknown_letters: str = _NEVER_MATCH_PATTERN

    def merge(self, piece: bytes) -> list[int]:
        """Return the token ids of one piece, applying merges by rank and leftmost first on ties.

        The symbols form a doubly linked list, and a heap holds the candidate merges of adjacent
        symbols, each with its rank and position packed into one integer. The heap uses lazy
        deletion: stale entries are skipped when popped. This takes O(n log n) time for n bytes.
        """
        ranks = self.ranks
        merged = self.merged
        size = len(piece)
        # One sentinel serves as both the last symbol's successor and the first's predecessor.
        symbols = [*map(self.byte_ids.__getitem__, piece), _TOMBSTONE]
        prev_links = [*range(-1, size)]
        next_links = [*range(1, size + 2)]
        pair_ranks = [
            *map(dict.get, map(ranks.__getitem__, symbols), symbols[1:]),
            None,
        ]
        heap = [
            rank * size + left
            for left, rank in enumerate(pair_ranks)
            if rank is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            rank, left = entry // size, entry % size
            if pair_ranks[left] != rank:
                continue
            prev_pos = prev_links[left]
            right = next_links[left]
            next_links[left] = next_pos = next_links[right]
            prev_links[next_pos] = left
            symbols[left] = symbol = merged[rank]
            symbols[right], pair_ranks[right] = _TOMBSTONE, None
            pair_ranks[prev_pos] = rank = ranks[symbols[prev_pos]].get(symbol)
            if rank is not None:
                heappush(heap, rank * size + prev_pos)
            pair_ranks[left] = rank = ranks[symbol].get(symbols[next_pos])
            if rank is not None:
                heappush(heap, rank * size + left)
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a tokenizer file, raising ``ValueError`` if it is not plain byte-level BPE."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_byte_level_bpe(config)
    token_to_id = config["model"]["vocab"]
    byte_to_char = _bytes_to_unicode()
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}
    id_to_bytes = {token_id: token.encode() for token, token_id in added_tokens.items()}
    for token, token_id in token_to_id.items():
        if token_id not in id_to_bytes:
            id_to_bytes[token_id] = bytes(char_to_byte[char] for char in token)
    tokens = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
    ]
    ranks = [{} for _ in range(len(tokens) + 1)]
    merged = []
    for rank, merge in enumerate(config["model"]["merges"]):
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        ranks[token_to_id[left]][token_to_id[right]] = rank
        merged.append(token_to_id[left + right])
    byte_ids = [token_to_id[char] for char in byte_to_char]
    return Vocabulary(tokens, byte_ids, ranks, merged, added_tokens, _unknown_letters())


class Encoder:
    """Encodes whole texts, processing each distinct word only once.

    A word starts at a space followed by a non-whitespace character. That is always a pre-tokenizer
    boundary too, so words can be split and merged independently.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        longest_first = map(
            re.escape, sorted(vocabulary.added_tokens, key=len, reverse=True)
        )
        self._added_pattern = re.compile(
            f"({'|'.join(longest_first) or _NEVER_MATCH_PATTERN})"
        )
        self._piece_pattern = regex.compile(PRETOKENIZE_PATTERN)
        self._unknown_letters = re.compile(vocabulary.unknown_letters)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each UTF-8 text. Added tokens are matched but never inserted."""
        data, text_offsets = flatten_binary_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_MAYBE_WHITESPACE_BYTES[data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()

        if len(self._known) > WORD_CACHE_SIZE:
            self._known.clear()
        get_cached = self._known.get
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        encoded_words = [
            get_cached(word) or self._encode_word(word) for word in distinct_words
        ]
        ids, byte_offsets = flatten_binary_array(
            pa.array(encoded_words, pa.large_binary()).take(words.indices)
        )
        id_offsets = byte_offsets[word_offsets.searchsorted(text_offsets)] // 4
        return pa.ListArray.from_arrays(id_offsets, ids.view(np.int32))

    def _encode_word(self, word: bytes) -> bytes:
        """Return the token ids of a word, packed as four bytes each."""
        if word.removeprefix(b" ").isalpha():
            return self._encode_piece(word)
        ids = []
        for position, part in enumerate(
            self._added_pattern.split(word.decode(errors="replace"))
        ):
            if position % 2:
                ids.append(array("i", [self._vocabulary.added_tokens[part]]).tobytes())
            else:
                pieces = map(str.encode, self._pieces(part))
                ids += [
                    self._known.get(piece) or self._encode_piece(piece)
                    for piece in pieces
                ]
        return self._remembered(word, b"".join(ids))

    def _encode_piece(self, piece: bytes) -> bytes:
        return self._remembered(
            piece, array("i", self._vocabulary.merge(piece)).tobytes()
        )

    def _remembered(self, word: bytes, ids: bytes) -> bytes:
        if len(word) <= MAX_CACHED_WORD_BYTES:
            self._known[word] = ids
        return ids

    def _pieces(self, text: str) -> list[str]:
        masked, num_replaced = self._unknown_letters.subn("?", text)
        if num_replaced:
            return [
                text[slice(*match.span())]
                for match in self._piece_pattern.finditer(masked)
            ]
        return self._piece_pattern.findall(text, concurrent=False)


class Decoder:
    """Decodes lists of token ids by concatenating their vocabulary entries."""

    def __init__(self, tokens: list[bytes]):
        self._tokens = pa.array([*tokens, b""], pa.large_binary())
        self._unknown = len(tokens)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Return the decoded text for each list of token ids."""
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        data, token_offsets = flatten_binary_array(self._tokens.take(ids))
        offsets = token_offsets[lengths_to_offsets(id_lists.value_lengths().to_numpy())]
        raw_texts = (
            data[start:end].tobytes() for start, end in zip(offsets[:-1], offsets[1:])
        )
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_column: str = "text",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Add the token ids of each whole text, without truncation, padding or a shuffle.

    Null and empty texts produce no ids. Every row, including duplicates, is encoded independently
    and keeps its other columns. Empty input produces an empty result.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def encode_slices(slices: Iterable[pa.Array]) -> Iterator[pa.Array]:
        return map(Encoder(Vocabulary(**broadcast_vocab.value)).encode, slices)

    return docs.withColumn(
        ids_column,
        map_in_slices(encode_slices, to_utf8_bytes(text_column), "array<int>"),
    )


def decode(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids_column: str = "token_ids",
    text_column: str = "decoded",
) -> DataFrame:
    """Add the text decoded from each list of token ids by concatenating their vocabulary entries.

    Added tokens are included in the output. Null lists, null ids and out-of-vocabulary ids decode
    to the empty string, and invalid UTF-8 bytes become U+FFFD.
    """
    broadcast_tokens = encoded_df.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def decode_slices(slices: Iterable[pa.Array]) -> Iterator[pa.Array]:
        return map(Decoder(broadcast_tokens.value).decode, slices)

    ids = coalesce(col(ids_column), F.array().cast("array<int>"))
    return encoded_df.withColumn(
        text_column, map_in_slices(decode_slices, ids, "string")
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, *, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``decoded``, as ``encode`` and then ``decode`` would, in one pass."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def round_trip_slices(slices: Iterable[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(Vocabulary(**broadcast_vocab.value))
        decoder = Decoder(broadcast_vocab.value["tokens"])
        for ids in map(encoder.encode, slices):
            yield pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], ["ids", "text"]
            )

    ids_and_text = map_in_slices(
        round_trip_slices,
        to_utf8_bytes(text_column),
        "struct<ids: array<int>, text: string>",
    )
    packed_df = packed(docs, both=ids_and_text)
    return unpack_row_with_results(
        packed_df, token_ids=col("both.ids"), decoded=col("both.text")
    )


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 to itself, the rest from U+0100 on."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != ord(" ") else next(substitutes)
        for byte in range(256)
    ]


@cache
def _unknown_letters() -> str:
    """Return a pattern for letters and digits newer than the Unicode tables of ``tokenizers``."""
    alphanumeric = r"[\p{L}\p{N}]+"
    all_letters = "".join(
        regex.findall(alphanumeric, "".join(map(chr, range(sys.maxunicode))))
    )
    normalizer = tokenizers.normalizers.Replace(tokenizers.Regex(alphanumeric), "")
    unknown = normalizer.normalize_str(all_letters)
    _, offsets = runs(
        np.array([ord(letter) - index for index, letter in enumerate(unknown)])
    )
    char_ranges = "".join(
        f"{unknown[start]}-{unknown[end - 1]}"
        for start, end in zip(offsets, offsets[1:])
    )
    return f"[{char_ranges}]" if char_ranges else _NEVER_MATCH_PATTERN


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ["dropout", "continuing_subword_prefix", "end_of_word_suffix"]),
        model.get("ignore_merges"),
    ]
    for token in config["added_tokens"]:
        unsupported += [
            *map(token.get, ["single_word", "lstrip", "rstrip"]),
            " " in token["content"],
        ]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(
            "only byte-level BPE without normalisation or affixes is supported"
        )
