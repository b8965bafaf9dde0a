"""Read WARC records from ZIP packages (WACZ) by byte range, without extracting the packages.

``read_index`` turns each package's central directory and CDXJ indexes into a table of byte ranges.
That table can be filtered, by url for instance, before ``read_records`` fetches the ranges. Indexes
and records are partitioned by position, so one huge package is read with the same parallelism as
many small ones. Packages are opened on the executors; see ``locations``.
"""

import hashlib
import json
import posixpath
import string
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor
from pyspark.sql.pandas.types import from_arrow_schema

from scentboard.llm import zip_directory
from scentboard.llm.archive_writer import PAGE_ID_FIELD
from scentboard.llm.locations import resolve_executor_filesystem
from scentboard.llm.warc import decompress_gzip, parse_record
from scentboard.llm.zip_directory import STORED, Member, read_range
from scentboard.operators.skew import skew_safe_join
from scentboard.sources import filesystem

INDEX_SUFFIXES = (".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")

_INDEX_MEMBERS_SCHEMA = pa.schema(
    {"package": pa.string(), "member_no": pa.int64(), "error": pa.string()}
)
_INDEX_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "url": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "error": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "http_status": pa.int32(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_INDEX_BATCH_ROWS = 10_000
# Exceptions raised by corrupt data. File system errors are excluded so that they fail the task.
_CORRUPTION_ERRORS = (ValueError, zlib.error)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per indexed record in the folder's ``.wacz`` and ``.zip`` files.

    The columns are ``package``, ``url``, and the ``offset`` and ``length`` within the package.
    An unreadable package, index or line, including a zero-byte package, yields a row with ``error``
    set and does not affect the others. A folder without packages yields no rows.
    """
    fs, folder_path = filesystem.resolve_hadoop_path(spark, folder)
    base_uri = fs.getFileStatus(folder_path).getPath().toUri().toASCIIString()
    uris = [
        f"{base_uri}/{quote(name)}"
        for name in filesystem.list_names(spark, folder, "*.{wacz,zip}")
    ]
    packages = _repartition_by_position(
        spark.createDataFrame(pa.table({"package": pa.array(uris, pa.string())}))
    )
    indexes = packages.mapInArrow(
        _list_index_members, from_arrow_schema(_INDEX_MEMBERS_SCHEMA)
    )
    sorted_indexes = _repartition_by_position(
        indexes, "member_no"
    ).sortWithinPartitions("package", "member_no")
    return sorted_indexes.mapInArrow(
        _read_index_batches, from_arrow_schema(_INDEX_SCHEMA)
    )


def read_records(
    index: DataFrame, *, payloads: bool = True, range_bytes: int = 1 << 20
) -> DataFrame:
    """Read the record for each row of ``index``, computing its payload's length and SHA-256.

    Records that start in the same ``range_bytes`` block of a package are fetched in one request. If
    ``payloads`` is false, ``payload`` is null. A corrupt record yields a row with ``error`` set,
    and existing errors are passed through. Revisits have no payload; see ``resolve_revisits``.
    """
    range_no = floor(col("offset") / range_bytes).alias("range")
    entries = index.select("package", range_no, "offset", "length", "error")

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for package, package_rows in groupby(rows, itemgetter("package")):
            with _open_package(package) as file:
                for _, range_rows in groupby(package_rows, itemgetter("range")):
                    records = _read_records_in_range(file, list(range_rows), payloads)
                    yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)

    sorted_entries = _repartition_by_position(entries, "range").sortWithinPartitions(
        "package", "offset"
    )
    return sorted_entries.mapInArrow(fetch_records, from_arrow_schema(_RECORDS_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its original response, adding that payload and page id (``refers_to``).

    These columns are null if the response is not in ``records``; other records are unchanged.
    ``records`` is scanned three times, so pass a materialized table.
    """
    payload_columns = ["payload_bytes", "payload_digest", "payload"]
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop(*payload_columns)
    join_key = "refers_to_record"
    responses = records.where(col("record_type") == "response").select(
        col("record_id").alias(join_key),
        col("page_id").alias("refers_to"),
        *payload_columns,
    )
    originals = responses.join(
        revisits.select(join_key).distinct(), join_key, "left_semi"
    )
    resolved = skew_safe_join(
        revisits, originals.dropDuplicates([join_key]), join_key, how="left"
    )
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _repartition_by_position(df: DataFrame, *position_columns: str) -> DataFrame:
    # Each small row triggers a much larger read, so AQE must not coalesce these partitions.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, "package", *position_columns)


def _open_package(package: str) -> pa.NativeFile:
    fs, path = resolve_executor_filesystem(quote(package, safe=string.punctuation))
    return fs.open_input_file(path)


def _list_index_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for package in (path for batch in batches for path in batch.column(0).to_pylist()):
        with _open_package(package) as file:
            rows = [{"package": package} | index for index in _find_indexes(file)]
        yield pa.RecordBatch.from_pylist(rows, _INDEX_MEMBERS_SCHEMA)


def _find_indexes(file: pa.NativeFile) -> list[dict]:
    try:
        members = list(enumerate(zip_directory.members(file)))
    except _CORRUPTION_ERRORS as error:
        return [{"error": str(error)}]
    indexes = [
        {"member_no": member_no}
        for member_no, member in members
        if member.name.endswith(INDEX_SUFFIXES)
    ]
    return indexes or [{"error": "the package has no index"}]


def _read_index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    indexes = (row for batch in batches for row in batch.to_pylist())
    for package, package_indexes in groupby(indexes, itemgetter("package")):
        with _open_package(package) as file:
            entries = (
                {"package": package} | entry
                for entry in _iter_index_entries(file, list(package_indexes))
            )
            while rows := list(islice(entries, _INDEX_BATCH_ROWS)):
                yield pa.RecordBatch.from_pylist(rows, _INDEX_SCHEMA)


def _iter_index_entries(file: pa.NativeFile, indexes: list[dict]) -> Iterator[dict]:
    if indexes[0]["error"]:
        yield from indexes
        return
    members = list(zip_directory.members(file))
    get_warc_range = _make_warc_range_lookup(file, members)
    for member in (members[index["member_no"]] for index in indexes):
        try:
            chunks = zip_directory.chunks(file, member)
            for line in _iter_lines(
                decompress_gzip(chunks) if member.name.endswith(".gz") else chunks
            ):
                if line.strip() and not line.startswith(b"!"):
                    yield _parse_index_entry(line, get_warc_range)
        except _CORRUPTION_ERRORS as error:
            yield {"error": str(error)}


def _make_warc_range_lookup(
    file: pa.NativeFile, members: list[Member]
) -> Callable[[str], tuple[int, int]]:
    """Build a cached lookup of stored WARC offsets and sizes by name; a miss costs one request."""
    stored_warcs = {
        posixpath.basename(member.name): member
        for member in members
        if member.name.endswith((".warc", ".warc.gz")) and member.method == STORED
    }
    return cache(
        lambda name: (
            zip_directory.read_data_offset(file, stored_warcs[name]),
            stored_warcs[name].size,
        )
    )


def _parse_index_entry(
    line: bytes, get_warc_range: Callable[[str], tuple[int, int]]
) -> dict:
    try:
        entry = json.loads(line.split(b" ", 2)[-1])
        warc_start, warc_size = get_warc_range(posixpath.basename(entry["filename"]))
        offset = int(entry["offset"])
        length = int(entry["length"])
    except (ValueError, KeyError, TypeError):
        return {
            "error": f"this index line names no place in a stored WARC file: {line[:200]!r}"
        }
    if min(offset, length) < 0 or offset + length > warc_size:
        return {"error": f"{length} bytes at {offset} lie outside {entry['filename']}"}
    return {"url": entry.get("url"), "offset": warc_start + offset, "length": length}


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _read_records_in_range(
    file: pa.NativeFile, entries: list[dict], payloads: bool
) -> list[dict]:
    if (start := entries[0]["offset"]) is None:
        return entries
    end = max(entry["offset"] + entry["length"] for entry in entries)
    data = memoryview(read_range(file, start, end - start))
    return [
        entry
        | _parse_warc_record(
            bytes(data[entry["offset"] - start :][: entry["length"]]), payloads
        )
        for entry in entries
    ]


def _parse_warc_record(data: bytes, payloads: bool) -> dict:
    try:
        headers, status, payload = parse_record(data)
        page_id = (
            int(headers[PAGE_ID_FIELD.lower()])
            if PAGE_ID_FIELD.lower() in headers
            else None
        )
    except _CORRUPTION_ERRORS as error:
        return {"error": str(error)}
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "page_id": page_id,
        "refers_to_record": headers.get("warc-refers-to"),
        "http_status": status,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
        "payload": payload if payloads else None,
    }
