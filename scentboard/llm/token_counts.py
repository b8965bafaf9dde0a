"""Token totals by source, language and tokenizer version, updated incrementally with signed deltas.

Documents are counted once. Each later batch of inserts, deletes and updates is aggregated per
group and added to the stored totals, so the cost depends on the batch size and the number of
groups, not on the size of the corpus.
"""

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle
from pathlib import Path
from urllib.parse import quote, unquote

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    format_string,
    get,
    greatest,
    least,
    length,
    lit,
    nvl,
    posexplode,
    raise_error,
    struct,
    to_json,
    when,
)

from scentboard.llm.batches import map_in_slices
from scentboard.llm.bpe import PRETOKENIZE_PATTERN
from scentboard.llm.rows import packed, unpack_row_with_results, to_utf8_bytes
from scentboard.sources import filesystem
from scentboard.sources.inputs import empty_dataframe

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURE_COLUMNS = ("n_docs", "n_bytes", "n_tokens")

_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in GROUP_COLUMNS),
        *(f"{name} long" for name in MEASURE_COLUMNS),
    ]
)
_COMMIT_NAME_PATTERN = re.compile(r"[0-9]{10}-(.*)")


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE vocabulary as token ranks, with the version that keys its counts."""

    version: str
    ranks: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str | Path) -> "Tokenizer":
        """Load a ``.tiktoken`` file. The version combines the file stem and a content hash."""
        content = Path(path).read_bytes()
        entries = map(bytes.split, content.strip().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return cls(
            f"{Path(path).stem}@{hashlib.sha256(content).hexdigest()[:8]}", ranks
        )


def count_tokens(
    docs: DataFrame, tokenizers: Sequence[Tokenizer], *, text_column: str = "text"
) -> DataFrame:
    """Return each row once per tokenizer, adding ``tokenizer``, ``n_bytes`` and ``n_tokens``.

    Texts are counted in full, in one scan; null and empty texts have zero bytes and tokens. Special
    tokens are treated as ordinary text. Duplicate rows are each counted, and empty input gives an
    empty result.
    """
    broadcast_tokenizers = docs.sparkSession.sparkContext.broadcast(
        [vars(tokenizer) for tokenizer in tokenizers]
    )

    def count_slice_tokens(slices: Iterable[pa.Array]) -> Iterator[pa.Array]:
        counters = [
            _TokenCounter(Tokenizer(**fields)) for fields in broadcast_tokenizers.value
        ]
        for text_slice in slices:
            texts = [text.decode(errors="replace") for text in text_slice.to_pylist()]
            counts = [[counter.count(text) for text in texts] for counter in counters]
            yield pa.array(list(zip(*counts)), pa.list_(pa.int64()))

    counts = map_in_slices(
        count_slice_tokens, to_utf8_bytes(text_column), "array<long>"
    )
    packed_df = packed(
        docs, n_bytes=length(to_utf8_bytes(text_column)).cast("long"), counts=counts
    )
    versions = lit([tokenizer.version for tokenizer in tokenizers])
    return unpack_row_with_results(
        packed_df.select(
            "row", "n_bytes", posexplode("counts").alias("number", "n_tokens")
        ),
        tokenizer=get(versions, col("number")),
        n_bytes=col("n_bytes"),
        n_tokens=col("n_tokens"),
    )


def estimate_tokens(
    docs: DataFrame,
    tokenizers: Sequence[Tokenizer],
    bytes_per_token: float = 4,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Approximate ``count_tokens`` from byte lengths; exact counts can replace the result later."""
    n_bytes = length(to_utf8_bytes(text_column)).cast("long")
    versions = explode(lit([tokenizer.version for tokenizer in tokenizers]))
    packed_df = packed(docs, n_bytes=n_bytes).withColumn("tokenizer", versions)
    n_tokens = ceil(col("n_bytes") / bytes_per_token)
    return unpack_row_with_results(
        packed_df, tokenizer=col("tokenizer"), n_bytes=col("n_bytes"), n_tokens=n_tokens
    )


class _TokenCounter:
    """Counts the tokens in a text without truncating it.

    tiktoken's pre-tokenizer overflows the stack on a very long run of whitespace. Such a run is a
    single pre-token, so it is extracted first and BPE-encoded without further splitting.
    """

    _LONG_RUN = 10_000

    def __init__(self, tokenizer: Tokenizer):
        self._long_runs = regex.compile(rf"(?<!\s)(\s{{{self._LONG_RUN},}})(?!\S)")
        name, ranks = tokenizer.version, tokenizer.ranks
        self._splitting, self._whole = (
            tiktoken.Encoding(
                name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            for pattern in (PRETOKENIZE_PATTERN, "(?s).+")
        )

    def count(self, text: str) -> int:
        parts = self._long_runs.split(text) if len(text) >= self._LONG_RUN else [text]
        encodings = cycle([self._splitting, self._whole])
        return sum(
            len(encoding.encode_ordinary(part))
            for part, encoding in zip(parts, encodings)
        )


def inserted(counts: DataFrame) -> DataFrame:
    """Build insert deltas for rows from ``count_tokens``, treating null counts as zero."""
    return _to_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Build delete deltas for these rows, which must match the rows originally inserted."""
    return _to_signed_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas that replace earlier counts; a document may also move to another group."""
    return build_delete_deltas(before).union(inserted(after))


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    measures = [lit(1), *(nvl(name, lit(0)) for name in MEASURE_COLUMNS[1:])]
    deltas = [
        (sign * measure.cast("long")).alias(name)
        for name, measure in zip(MEASURE_COLUMNS, measures)
    ]
    return counts.select(*(col(name).cast("string") for name in GROUP_COLUMNS), *deltas)


@dataclass(frozen=True)
class TokenRollup:
    """A directory with a snapshot of the totals after each batch. Supports one writer at a time.

    A commit becomes visible once it is marked complete, and its name contains the batch id. The
    totals and the batch id are thus published atomically, so replaying a batch is idempotent.
    """

    spark: SparkSession
    folder: str

    def batches(self) -> list[str]:
        """Return the ids of the committed batches, oldest first."""
        return list(self._commits())

    def totals(self, after_batch: str | int | None = None) -> DataFrame:
        """Return document, byte and token totals per group, latest or as of ``after_batch``."""
        commits = self._commits()
        if after_batch is None and not commits:
            return empty_dataframe(self.spark, _SCHEMA)
        commit_name = (
            max(commits.values()) if after_batch is None else commits[str(after_batch)]
        )
        path = filesystem.resolve_read_path(self.spark, f"{self.folder}/{commit_name}")
        return self.spark.read.schema(_SCHEMA).parquet(filesystem.literal(path))

    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Apply a batch unless its id is already committed, and return whether it was applied.

        Compatible with ``foreachBatch``. A null source or language is a valid group key. A group
        is dropped when its last document is deleted, and an empty batch is recorded as a no-op.
        The whole batch fails if it subtracts more than a group contains.
        """
        commits = self._commits()
        if str(batch_id) in commits:
            return False
        combined_df = self.totals().union(
            deltas.select(*GROUP_COLUMNS, *MEASURE_COLUMNS)
        )
        totals_df = combined_df.groupBy(*GROUP_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in MEASURE_COLUMNS)
        )
        is_empty = col("n_docs") == 0
        is_invalid = (least(*MEASURE_COLUMNS) < 0) | (
            is_empty & (greatest(*MEASURE_COLUMNS) > 0)
        )
        group_json = to_json(struct(*GROUP_COLUMNS))
        error_message = format_string(
            "the batch takes out of %s what was never put in", group_json
        )
        validated_df = totals_df.filter(
            when(is_invalid, raise_error(error_message)).otherwise(~is_empty)
        )
        commit_name = f"{len(commits):010d}-{quote(str(batch_id), safe='')}"
        filesystem.publish(
            self.spark,
            validated_df.write.format("parquet"),
            f"{self.folder}/{commit_name}",
        )
        return True

    def _commits(self) -> dict[str, str]:
        """Map each committed batch id to its directory name."""
        names = filesystem.list_committed_names(self.spark, self.folder)
        matches = filter(None, map(_COMMIT_NAME_PATTERN.fullmatch, names))
        return {unquote(match[1]): match[0] for match in matches}
