"""Read JSON array files of any size in parallel, with all-or-nothing semantics per file.

Each file is read as text with the closing brace as its line separator, and the fragments are
grouped into chunks of a few megabytes. A task cannot know whether its chunk starts inside a string,
so it summarizes the chunk for both cases. Running totals over these small summaries determine each
chunk's actual starting state and where a record ends in it. The splits between those boundaries
are wrapped as standalone arrays and parsed like any small file. A file is valid if and only if all
its splits are. The same split points can be used to salvage records from a corrupt file.

A task only needs enough memory for a single record, not a whole file.
"""

import re
import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    every,
    get,
    inline_outer,
    isnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nvl,
    sort_array,
    struct,
    substring,
    try_validate_utf8,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from scentboard.functions.arrays import let_bind
from scentboard.functions.text import valid_start
from scentboard.sources.result_files import salvage_records, outlines_in, records_in
from scentboard.sources.scratch import discard, materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEPARATOR = "}"
CHUNK_BYTES = 4 << 20

_PARSE_RESULT_FIELDS = {
    "is_sound": pa.bool_(),
    "rise": pa.int64(),
    "lowest": pa.int64(),
    "inner_lowest": pa.int64(),
    "cut": pa.int32(),
}
_CHUNK_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "file_size": pa.int64(),
        "place": pa.list_(pa.int64()),
        "data": pa.binary(),
        "size": pa.int64(),
        "quotes": pa.int64(),
        "opens_array": pa.bool_(),
        "readings": pa.list_(pa.struct(_PARSE_RESULT_FIELDS)),
    }
)

# Bytes that JSON allows outside string literals.
_JSON_SYNTAX_BYTES = b'[]{},:" \t\r\n0123456789+-.Etruefalsenull'


def parse_in_splits(fragments: DataFrame, fields: str) -> DataFrame:
    """Parse valid files into rows of ``file_name``, ``records_before`` and ``records``.

    ``fragments`` is a text file scan with ``SEPARATOR`` as the line separator and the columns
    ``file_name`` and ``value``. Files that are not a single complete array of objects are dropped.
    """
    return _parse_valid_files(fragments, partial(records_in, fields=fields))


def parse_outlines_in_splits(fragments: DataFrame) -> DataFrame:
    """Parse files like ``parse_in_splits``, but return the ``outline`` of each record."""
    return _parse_valid_files(fragments, outlines_in)


def salvage_in_splits(fragments: DataFrame, fields: str) -> DataFrame:
    """Parse corrupt files like ``parse_in_splits``, keeping records before each file's first error.

    Split points before that error are true record boundaries, so it lies in the first split that
    fails to parse. That split's leading records are kept; later splits are dropped even if they parse.
    """
    valid_prefix = concat(_split_prefix(), valid_start(col("data")))
    salvaged_records = _drop_placeholder_record(salvage_records(valid_prefix, fields))
    records = _parse_complete_split(partial(records_in, fields=fields))
    parsed = _parse_splits(
        fragments, _find_split_points_before_error, records, otherwise=salvaged_records
    )
    return _add_record_offsets(
        parsed, _sum_preceding_rows((~col("is_whole")).cast("int"), "piece_no") == 0
    )


def _parse_valid_files(
    fragments: DataFrame, read: Callable[[Column], Column]
) -> DataFrame:
    parsed = _parse_splits(fragments, _find_split_points, _parse_complete_split(read))
    return _add_record_offsets(
        parsed, every("is_whole").over(Window.partitionBy("file_name"))
    )


def _parse_splits(
    fragments: DataFrame,
    find_split_points: Callable[[DataFrame], DataFrame],
    records: Column,
    otherwise: Column | None = None,
) -> DataFrame:
    """Evaluate ``records`` per split. If null, ``is_whole`` is false and ``otherwise`` is used."""
    numbered = fragments.select(
        "file_name",
        "_metadata.file_size",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("fragment_no"),
        concat(col("value").cast("binary"), lit(SEPARATOR.encode())).alias("data"),
    )
    chunks = materialize(
        numbered.mapInArrow(_build_chunks, from_arrow_schema(_CHUNK_SCHEMA)), "chunks"
    )
    split_no = _sum_preceding_rows(col("cut").isNotNull().cast("int"), "place").alias(
        "piece_no"
    )
    split_plan = find_split_points(_resolve_chunk_states(chunks))[
        "file_name", "place", "cut", "is_last", "is_padded"
    ]
    split_points = materialize(split_plan.select("*", split_no), "cuts")

    splits = _pieces(chunks.join(split_points, ["file_name", "place"])).withColumn(
        "records", records
    )
    splits = splits.withColumn("is_whole", col("records").isNotNull())
    if otherwise is not None:
        splits = splits.withColumn("records", coalesce("records", otherwise))
    parsed = materialize(splits.drop("data", "is_last"), "pieces")
    discard(chunks, split_points)
    return parsed


def _split_prefix() -> Column:
    """Open an array with a placeholder record, as splits after the first start with a comma."""
    return when(col("piece_no") > 0, "[{}").otherwise("")


def _drop_placeholder_record(records: Column) -> Column:
    """Remove the placeholder record added by ``_split_prefix``."""
    return F.filter(records, lambda _, index: (col("piece_no") == 0) | (index > 0))


def _parse_complete_split(read: Callable[[Column], Column]) -> Column:
    text = try_validate_utf8(col("data").cast("string"))
    suffix = when(col("is_last"), "").otherwise("]")
    json_array = concat(_split_prefix(), text, suffix)
    return _drop_placeholder_record(let_bind(json_array, lambda array: read(array)))


def _add_record_offsets(parsed: DataFrame, keep_condition: Column) -> DataFrame:
    """Filter splits and add ``records_before``. Only the record counts are shuffled by file."""
    counts = parsed.withColumn("count", array_size("records")).drop("records")
    offsets = counts.select(
        "file_name",
        "piece_no",
        _sum_preceding_rows("count", "piece_no").cast("int").alias("records_before"),
        keep_condition.alias("is_trusted"),
    )
    valid_offsets = materialize(
        offsets.where("is_trusted").drop("is_trusted"), "offsets"
    )
    return valid_offsets.join(parsed, ["file_name", "piece_no"]).drop(
        "piece_no", "is_whole"
    )


def _sum_preceding_rows(value: Column | str, order_by: str) -> Column:
    """Sum ``value`` over a file's preceding rows. The window has one row per few megabytes."""
    window = Window.partitionBy("file_name").orderBy(order_by)
    return nvl(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _resolve_chunk_states(chunks: DataFrame) -> DataFrame:
    """Select the summary for each chunk's actual quote state and add its starting depth, ``level``.

    The scan strips a byte order mark (BOM) and does not report whether a file ends in a separator.
    The file size reveals both: ``surplus`` is negative with a BOM, and 1 if a separator was added.
    """
    file_window = Window.partitionBy("file_name")
    summary = get("readings", (_sum_preceding_rows("quotes", "place") % 2).cast("int"))
    resolved = (
        chunks.drop("data").withColumn("reading", summary).select("*", "reading.*")
    )
    size_delta = F.sum("size").over(file_window) - col("file_size")
    is_padded = (col("place") == F.max("place").over(file_window)) & (size_delta == 1)
    depth = _sum_preceding_rows("rise", "place")
    return resolved.withColumns(
        {"level": depth, "surplus": size_delta, "is_padded": is_padded}
    )


def _find_split_points(chunks: DataFrame) -> DataFrame:
    """Set ``cut`` to the last record boundary in each resolved chunk, or null if it has none.

    Files that fail basic structural checks are dropped here, since they may have no split points.
    """
    file_window = Window.partitionBy("file_name")
    # The appended separator makes a valid file end at depth -1 instead of 0.
    has_valid_structure = (
        min_by("opens_array", "place").over(file_window)
        & every("is_sound").over(file_window)
        & (F.sum("rise").over(file_window) == -1)
        & (col("surplus") == 1)
    )
    split_point = when(col("level") + col("lowest") == 1, col("cut"))
    columns = {
        "cut": split_point,
        "is_last": col("is_padded"),
        "is_plausible": has_valid_structure,
    }
    return chunks.withColumns(columns).where("is_plausible")


def _find_split_points_before_error(chunks: DataFrame) -> DataFrame:
    """Find split points up to the last chunk where a record may end before the file's first error.

    Data after an error often has no split points, so it is dropped to avoid one oversized split.
    """
    unpadded_min_depth = when(col("is_padded"), col("inner_lowest")).otherwise(
        col("lowest")
    )
    min_depth = col("level") + unpadded_min_depth
    has_error = ~col("is_sound") | (min_depth < 1)
    flagged = chunks.withColumn(
        "earlier_flaws", _sum_preceding_rows(has_error.cast("int"), "place")
    )
    may_end_record = (
        (min_depth <= 1) & (col("earlier_flaws") == 0) & (col("surplus") >= 0)
    )

    file_window = Window.partitionBy("file_name")
    last_position = F.max(when(may_end_record, col("place"))).over(file_window)
    last_position = when(
        min_by("opens_array", "place").over(file_window), last_position
    )
    leading_chunks = flagged.withColumn("last", last_position).where(
        col("place") <= col("last")
    )
    is_last = col("place") == col("last")
    split_point = when((min_depth == 1) & ~is_last, col("cut"))
    return leading_chunks.withColumns({"cut": split_point, "is_last": is_last})


def _pieces(chunks: DataFrame) -> DataFrame:
    """Assemble splits by concatenating the ``data`` between consecutive split points."""
    end = length("data") - col("is_padded").cast("int")
    offset = nvl("cut", end)
    split_no = col("piece_no")

    def build_part(number: Column, data: Column, is_last: Column) -> Column:
        return struct(
            number.alias("piece_no"), data.alias("data"), is_last.alias("is_last")
        )

    head = build_part(
        split_no, substring("data", lit(1), offset), col("is_last") & isnull("cut")
    )
    tail = build_part(
        split_no + 1, substring("data", offset + 1, end - offset), col("is_last")
    )
    parts = when(isnull("cut"), F.array(head)).otherwise(F.array(head, tail))
    sorted_data = sort_array(collect_list(struct("place", "data")))["data"]
    concatenated = aggregate(sorted_data, lit(b""), lambda acc, data: concat(acc, data))
    return (
        chunks.select("file_name", "place", inline_outer(parts))
        .groupBy("file_name", "piece_no")
        .agg(concatenated.alias("data"), bool_or("is_last").alias("is_last"))
    )


def _build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        file_ids = batch["file_name"].dictionary_encode().indices
        block_starts = batch["file_block_start"]
        size_buckets = (
            np.cumsum(pc.binary_length(batch["data"]), dtype=np.int64) // CHUNK_BYTES
        )
        starts = np.flatnonzero(
            np.diff([file_ids, block_starts, size_buckets], prepend=-1).any(axis=0)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            first_row = batch[start : start + 1].to_pylist()[0]
            data = b"".join(batch["data"][start:end].to_pylist())
            chunk = {name: first_row[name] for name in ("file_name", "file_size")}
            chunk |= {
                "place": [first_row["file_block_start"], first_row["fragment_no"]],
                "data": data,
            }
            yield pa.RecordBatch.from_pylist(
                [chunk | _summarize_nesting(data)], _CHUNK_SCHEMA
            )


def _summarize_nesting(data: bytes) -> dict:
    """Summarize a chunk's nesting depth changes for both start states: outside and inside a string.

    ``lowest`` is the minimum relative depth after a closing brace, and ``cut`` is the offset just
    past the last such brace. ``inner_lowest`` excludes the final brace, which may not be in the file.
    """
    codes = np.frombuffer(data.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8)
    is_quote = codes == ord('"')
    quote_parity = np.logical_xor.accumulate(is_quote)
    is_non_syntax_byte = ~np.isin(np.arange(256), list(_JSON_SYNTAX_BYTES))[codes]
    delta_by_byte = np.zeros(256, np.int8)
    delta_by_byte[list(b"[{")], delta_by_byte[list(b"]}")] = 1, -1
    bracket_offsets = np.flatnonzero(delta_by_byte[codes])

    def summarize(starts_in_string: bool) -> dict:
        is_outside_string = quote_parity == starts_in_string
        offsets = bracket_offsets[is_outside_string[bracket_offsets]]
        deltas = delta_by_byte[codes[offsets]]
        is_closing_brace = codes[offsets] == ord(SEPARATOR)
        depths = np.cumsum(deltas, dtype=np.int64)[is_closing_brace]
        min_depth = depths.min(initial=len(data) + 2)
        return {
            "is_sound": not (is_non_syntax_byte & is_outside_string).any(),
            "rise": int(deltas.sum(dtype=np.int64)),
            "lowest": int(min_depth),
            "inner_lowest": int(
                depths[offsets[is_closing_brace] < len(data) - 1].min(
                    initial=len(data) + 2
                )
            ),
            "cut": int(offsets[is_closing_brace][depths == min_depth].max(initial=0))
            + 1,
        }

    return {
        "size": len(data),
        "quotes": int(is_quote.sum()),
        "opens_array": bool(re.match(rb"\s*\[\s*[{\]]", data)),
        "readings": [summarize(False), summarize(True)],
    }
