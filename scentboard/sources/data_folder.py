"""The collector's data folder: one timestamped JSON dataset per run.

Each run is written as a folder of JSON Lines part files, so it can be written and read in parallel.
Standalone JSON array files, as produced by a single-node collector, are also supported: small files
are read by a single task, and large files in splits (see ``array_files``).
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    row_number,
    struct,
    substring_index,
    timestamp_seconds,
    try_to_timestamp,
    try_validate_utf8,
    unix_millis,
    url_decode,
    when,
)

from scentboard import schemas
from scentboard.functions.strict_json import UNLIMITED_JSON_OPTIONS
from scentboard.functions.text import first_match, is_in_strings, valid_start
from scentboard.sources import array_files, filesystem
from scentboard.sources.inputs import FILES_PER_BATCH, empty_dataframe
from scentboard.sources.result_files import (
    RESULTS_PREFIX,
    URL_FIELD,
    from_file_keys,
    parse_files,
    salvage_files,
    parse_outlines,
    parse_records,
    to_file_keys,
)

SUBPAGES_PREFIX = "new_subpages_"
SAMPLE_NAME = "sample_competition_results"
INDEX_FOLDER = "index"

# These limits keep each part file to a few tens of megabytes.
RECORDS_PER_PART = 2000
SMALL_ROWS_PER_PART = 100_000

_ARRAY_FILE_GLOB = f"{RESULTS_PREFIX}*.json"
# File streams ignore commit markers, so each run also writes a notification file here.
_NOTICES_FOLDER = f"{INDEX_FOLDER}/notices"
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC, treating a naive datetime as already in UTC."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def run_name(prefix: str, run_at: datetime) -> str:
    """Return a run's dataset name: the prefix followed by ``YYYYMMDD_HHMMSS`` in UTC."""
    return f"{prefix}{as_utc(run_at):%Y%m%d_%H%M%S}"


def _try_decode_utf8(content: Column) -> Column:
    return try_validate_utf8(content.cast("string"))


class Source(NamedTuple):
    """An immutable committed run, or a JSON array file with its size and modification time."""

    name: str
    is_run: bool = True
    size: int = 0
    modified_ms: int = 0


@dataclass(frozen=True)
class DataFolder:
    """Reader and writer for the runs stored under ``path``.

    ``imported_files`` is an optional table of files (``file_name``, ``written_at``, ``file_text``)
    that are treated as part of the folder, such as the history of an earlier installation. Array
    files larger than ``whole_file_bytes`` are read in splits, with the same result.
    """

    spark: SparkSession
    path: str
    imported_files: DataFrame | None = None
    whole_file_bytes: int = 16 << 20

    def runs(self, prefix: str) -> list[str]:
        """List the names of committed datasets that start with ``prefix``, oldest first."""
        return filesystem.list_committed_names(self.spark, self.path, f"{prefix}*")

    def has_run(self, name: str) -> bool:
        """Return whether a committed dataset with this name exists."""
        return (
            filesystem.find_committed_path(self.spark, f"{self.path}/{name}")
            is not None
        )

    def save(
        self, df: DataFrame, name: str, rows_per_part: int = SMALL_ROWS_PER_PART
    ) -> None:
        """Publish a DataFrame as UTF-8 JSON, omitting null fields. The name must be unused."""
        writer = df.write.format("json").options(
            ignoreNullFields=True,
            compression="none",
            maxRecordsPerFile=rows_per_part,
            timestampFormat=_TIMESTAMP_FORMAT,
        )
        filesystem.publish(self.spark, writer, f"{self.path}/{name}")

    def read(self, names: list[str], schema: str) -> DataFrame:
        """Read the named datasets with an explicit schema."""
        if not names:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).options(
            mode="FAILFAST", timestampFormat=_TIMESTAMP_FORMAT, **UNLIMITED_JSON_OPTIONS
        )
        return reader.json(self._paths(names))

    def save_records(self, records_df: DataFrame, name: str) -> None:
        """Publish competition records using the result files' JSON keys."""
        self.save(to_file_keys(records_df), name, RECORDS_PER_PART)
        self._post_notices()

    def read_records(self, names: list[str], extra_fields: str = "") -> DataFrame:
        """Read competition records from the named datasets, along with any ``extra_fields``."""
        schema = ", ".join(filter(None, [extra_fields, schemas.FILE_RECORD_SCHEMA]))
        return from_file_keys(self.read(names, schema))

    def save_index(self, keys_df: DataFrame, name: str) -> None:
        """Write a saved run's URLs and other keys to a separate index that is cheap to read."""
        self.save(keys_df, f"{INDEX_FOLDER}/{name}")

    def read_keys(self, schema: str) -> DataFrame:
        """Read the key fields of all saved records from the indexes, adding the ``run`` name."""
        if not (names := self._indexes(self.runs(RESULTS_PREFIX))):
            return empty_dataframe(self.spark, f"{schema}, run string")
        run = substring_index(_run_and_part_path(), "/", 1)
        return self.read(names, schema).withColumn("run", run)

    def sources(self, ignoring: Collection[str] = ()) -> list[Source]:
        """List stored result files and committed runs not in ``ignoring``, without opening them."""
        all_sources = [
            *self._array_files(_ARRAY_FILE_GLOB),
            *map(Source, self.runs(RESULTS_PREFIX)),
        ]
        return sorted(source for source in all_sources if source.name not in ignoring)

    def parse(self, sources: Sequence[Source], keys_only: bool = False) -> DataFrame:
        """Read only the given ``sources`` into a parsed table (see ``result_files``).

        With ``keys_only``, records contain only their URL, and runs are read from their index.
        """
        fields = URL_FIELD if keys_only else schemas.RECORD_SCHEMA
        files = [source for source in sources if not source.is_run]
        parsed_df = self._parsed_files(files, _ARRAY_FILE_GLOB, fields)
        if runs := [source.name for source in sources if source.is_run]:
            names = self._indexes(runs) if keys_only else runs
            return parsed_df.unionByName(self._parsed_runs(names, fields))
        return parsed_df

    def parse_imported(self, keys_only: bool = False) -> DataFrame:
        """Parse the result files in ``imported_files`` into the same format as ``parse``."""
        files_df = self.imported_files or empty_dataframe(
            self.spark, schemas.TABLE_SCHEMAS["result_files"]
        )
        return parse_records(
            files_df, URL_FIELD if keys_only else schemas.RECORD_SCHEMA
        )

    def parsed_results(
        self,
        since: datetime | None = None,
        keys_only: bool = False,
        ignoring: Collection[str] = (),
    ) -> DataFrame:
        """Parse the ``sources`` and imported files, without opening any older than ``since``."""
        min_name = run_name(RESULTS_PREFIX, since) if since else ""
        parsed_df = self.parse_imported(keys_only)
        if sources := [
            source for source in self.sources(ignoring) if source.name >= min_name
        ]:
            parsed_df = parsed_df.unionByName(self.parse(sources, keys_only))
        return (
            parsed_df.filter(col("written_at") >= as_utc(since)) if since else parsed_df
        )

    def result_files(self) -> DataFrame:
        """Return the standalone result files, including imported ones, with their full text."""
        files_df = self._texts(self._array_files(_ARRAY_FILE_GLOB), _ARRAY_FILE_GLOB)
        return (
            files_df
            if self.imported_files is None
            else files_df.unionByName(self.imported_files)
        )

    def parsed_outlines(self) -> DataFrame:
        """Parse the ``result_files``, regardless of size, into an ``outline`` for each record."""
        small_files, large_names = self._by_size(self._array_files(_ARRAY_FILE_GLOB))
        texts_df = self._texts(small_files, _ARRAY_FILE_GLOB)
        if self.imported_files is not None:
            texts_df = texts_df.unionByName(self.imported_files)
        if not large_names:
            return parse_outlines(texts_df)
        splits_df = array_files.parse_outlines_in_splits(
            self._fragments(_ARRAY_FILE_GLOB, large_names)
        )
        return parse_outlines(texts_df).unionByName(_with_run_timestamp(splits_df))

    def parse_damaged(
        self, requested_df: DataFrame, keys_only: bool = False
    ) -> DataFrame:
        """Recover the records before the first parse error in each result file in ``requested_df``.

        No other files are opened. Invalid UTF-8 is treated like any other parse error.
        """
        fields = URL_FIELD if keys_only else schemas.RECORD_SCHEMA
        files = self._array_files(_ARRAY_FILE_GLOB)
        names_df = requested_df.select("file_name")
        rows = names_df.filter(
            is_in_strings("file_name", [file.name for file in files])
        ).collect()
        matched_names = {row["file_name"] for row in rows}
        small_files, large_names = self._by_size(
            [file for file in files if file.name in matched_names]
        )
        texts_df = self._texts(small_files, _ARRAY_FILE_GLOB, decode=valid_start)
        if self.imported_files is not None:
            texts_df = texts_df.unionByName(
                self.imported_files.join(names_df, "file_name", "left_semi")
            )
        parsed_df = salvage_files(texts_df, fields)
        if not large_names:
            return parsed_df
        splits_df = array_files.salvage_in_splits(
            self._fragments(_ARRAY_FILE_GLOB, large_names), fields
        )
        return parsed_df.unionByName(_with_run_timestamp(splits_df))

    def parsed_data_set(self, name: str) -> DataFrame | None:
        """Parse the named committed dataset or JSON array file, or return None if not found."""
        if "/" in name or name in ("", ".", ".."):
            return None
        if filesystem.is_folder(self.spark, f"{self.path}/{name}"):
            return (
                self._parsed_runs([name], schemas.RECORD_SCHEMA)
                if self.has_run(name)
                else None
            )
        if files := self._array_files(pattern := filesystem.literal(name)):
            return self._parsed_files(files, pattern, schemas.RECORD_SCHEMA)
        if self.imported_files is None:
            return None
        imported_df = self.imported_files.filter(col("file_name") == name)
        return None if imported_df.isEmpty() else parse_files(imported_df)

    def arrivals(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Return a streaming DataFrame with the ``name`` of each of the ``sources``.

        A run appears once committed. Standalone files must be moved in only when fully written.
        """
        self._post_notices()
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        pattern = f"{filesystem.literal(self.path)}/{{{_ARRAY_FILE_GLOB},{_NOTICES_FOLDER}/{RESULTS_PREFIX}*}}"
        files_df = reader.option("maxFilesPerTrigger", files_per_batch).load(pattern)
        return files_df.select(substring_index("path", "/", -1).alias("name"))

    def _post_notices(self) -> None:
        """Backfill notification files for committed runs, so an interrupted job loses none."""
        notified_runs = filesystem.list_names(
            self.spark, f"{self.path}/{_NOTICES_FOLDER}"
        )
        for name in set(self.runs(RESULTS_PREFIX)).difference(notified_runs):
            filesystem.write_text(
                self.spark, f"{self.path}/{_NOTICES_FOLDER}/{name}", "finished\n"
            )

    def _paths(self, names: list[str]) -> list[str]:
        folders = (
            filesystem.resolve_read_path(self.spark, f"{self.path}/{name}")
            for name in names
        )
        return list(map(filesystem.literal, folders))

    def _indexes(self, runs: Iterable[str]) -> list[str]:
        """Return each run's index name, falling back to the run name if it has no index."""
        indexed_runs = set(
            filesystem.list_committed_names(self.spark, f"{self.path}/{INDEX_FOLDER}")
        )
        return [
            f"{INDEX_FOLDER}/{name}" if name in indexed_runs else name for name in runs
        ]

    def _array_files(self, pattern: str) -> list[Source]:
        if not (names := filesystem.list_names(self.spark, self.path, pattern)):
            return []
        files_df = self._scan(self.spark.read.format("binaryFile"), pattern, names)
        rows = files_df.select(
            "file_name", "length", unix_millis("modificationTime")
        ).collect()
        # Spark's file scans skip empty files.
        metadata = {name: (size, modified_ms) for name, size, modified_ms in rows}
        return [Source(name, False, *metadata.get(name, ())) for name in names]

    def _scan(
        self, reader: DataFrameReader, pattern: str, names: Iterable[str]
    ) -> DataFrame:
        """Read the named files that match a glob pattern, adding a ``file_name`` column."""
        df = reader.load(f"{filesystem.literal(self.path)}/{pattern}")
        with_name_df = df.withColumn(
            "file_name", _decode_path(col("_metadata.file_name"))
        )
        return with_name_df.filter(is_in_strings("file_name", names))

    def _named(self, names: list[str]) -> DataFrame:
        return self.spark.createDataFrame(pa.table({"file_name": names}))

    def _by_size(self, files: Sequence[Source]) -> tuple[list[Source], list[str]]:
        """Return the small files to read whole, and the names of large files to read in splits."""
        small_files = [file for file in files if file.size <= self.whole_file_bytes]
        return small_files, [
            file.name for file in files if file.size > self.whole_file_bytes
        ]

    def _fragments(self, pattern: str, names: list[str]) -> DataFrame:
        reader = self.spark.read.format("text").option("lineSep", array_files.SEPARATOR)
        return self._scan(reader, pattern, names)

    def _texts(
        self,
        files: Sequence[Source],
        pattern: str,
        decode: Callable[[Column], Column] = _try_decode_utf8,
    ) -> DataFrame:
        texts_df = empty_dataframe(self.spark, "file_name string, file_text string")
        if names := [file.name for file in files if file.size]:
            binary_df = self._scan(self.spark.read.format("binaryFile"), pattern, names)
            texts_df = texts_df.union(
                binary_df.select("file_name", decode(col("content")))
            )
        if names := [file.name for file in files if not file.size]:
            texts_df = texts_df.union(
                self._named(names).withColumn("file_text", lit(""))
            )
        return _with_run_timestamp(texts_df)

    def _parsed_files(
        self, files: Sequence[Source], pattern: str, fields: str
    ) -> DataFrame:
        small_files, large_names = self._by_size(files)
        parsed_df = parse_files(self._texts(small_files, pattern), fields)
        if not large_names:
            return parsed_df
        splits_df = array_files.parse_in_splits(
            self._fragments(pattern, large_names), fields
        )
        corrupt_df = self._named(large_names).subtract(splits_df.select("file_name"))
        return parsed_df.unionByName(
            _with_run_timestamp(
                splits_df.unionByName(corrupt_df, allowMissingColumns=True)
            )
        )

    def _parsed_runs(self, names: list[str], fields: str) -> DataFrame:
        """Read the runs' part files in parallel, returning one row per line.

        Numbering the lines requires a shuffle by part file, but only if a job uses the numbers.
        """
        reader = self.spark.read.schema(
            f"{schemas.with_file_keys(fields)}, flawed string"
        )
        reader = reader.options(
            columnNameOfCorruptRecord="flawed", **UNLIMITED_JSON_OPTIONS
        )
        lines_df = reader.json(self._paths(names))
        record = struct(*lines_df.columns[:-1]).cast(f"struct<{fields}>")
        with_position_df = lines_df.select(
            _run_and_part_path().alias("file_name"),
            array("_metadata.file_block_start", monotonically_increasing_id()).alias(
                "place"
            ),
            when(col("flawed").isNull(), array(record)).alias("records"),
        )
        line_no = row_number().over(Window.partitionBy("file_name").orderBy("place"))
        return _with_run_timestamp(
            with_position_df.select(
                "file_name", (line_no - 1).alias("records_before"), "records"
            )
        )


def _decode_path(path: Column) -> Column:
    return url_decode(replace(path, lit("+"), lit("%2B")))


def _run_and_part_path() -> Column:
    retry_pattern = rf"/{filesystem.RETRY_PREFIX}[0-9]+(?=/[^/]*\z)"
    path = regexp_replace("_metadata.file_path", retry_pattern, "")
    return _decode_path(substring_index(path, "/", -2))


def _with_run_timestamp(files_df: DataFrame) -> DataFrame:
    """Add ``written_at`` from ``file_name``, defaulting to the epoch (older than every run)."""
    timestamp_str = concat(first_match("file_name", "([0-9]{8}_[0-9]{6})"), lit("Z"))
    timestamp = try_to_timestamp(timestamp_str, lit("yyyyMMdd_HHmmssX"))
    written_at = coalesce(timestamp, timestamp_seconds(lit(0))).alias("written_at")
    return files_df.select("file_name", written_at, *files_df.columns[1:])
