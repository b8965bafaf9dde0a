"""Parsers for the collector's result files: JSON arrays of nested competition records.

These functions take a table of files (``file_name``, ``written_at``, ``file_text``), which may be
a stored table or come from ``DataFolder.result_files``. A *parsed* table has the columns
``file_name``, ``written_at`` and a ``records`` array, which is null if parsing failed. A file may
span several rows; ``records_before`` is the number of records in its preceding rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    btrim,
    col,
    count,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
)

from scentboard import schemas
from scentboard.functions.arrays import size_of
from scentboard.functions.strict_json import (
    parse_object_array,
    is_json,
    extract_item_skeletons,
    parse_partial_object_array,
)
from scentboard.functions.urls import competition_id

RESULTS_PREFIX = "competition_results_"
URL_FIELD = "url string"


def to_file_keys(records_df: DataFrame) -> DataFrame:
    """Rename record fields from table column names to the files' JSON keys."""
    renamed_df = records_df.withColumnsRenamed(schemas.FILE_KEY_MAPPING)
    return renamed_df.withColumn(
        "resultat", col("resultat").cast(schemas.FILE_RESULT_SETS_SCHEMA)
    )


def from_file_keys(records_df: DataFrame) -> DataFrame:
    """Rename record fields from the files' JSON keys to table column names."""
    renamed_df = records_df.withColumnsRenamed(
        {key: name for name, key in schemas.FILE_KEY_MAPPING.items()}
    )
    return renamed_df.withColumn(
        "resultat", col("resultat").cast(schemas.RESULT_SETS_SCHEMA)
    )


def is_result_file() -> Column:
    """Return whether ``file_name`` follows the naming convention for result files."""
    name = col("file_name")
    return name.startswith(RESULTS_PREFIX) & name.endswith(".json")


def records_in(text: Column, fields: str) -> Column:
    """Parse JSON text into records with these ``fields``; null unless it is an array of objects."""
    records = parse_object_array(text, schemas.with_file_keys(fields), text_field="url")
    return records.cast(f"array<struct<{fields}>>")


def _parse_file_text(fields: str) -> Column:
    return records_in(col("file_text"), fields)


def parse_files(files_df: DataFrame, fields: str = schemas.RECORD_SCHEMA) -> DataFrame:
    """Parse files regardless of name, keeping the given ``fields`` of each record."""
    offset = lit(0).alias("records_before")
    return files_df.select(
        "file_name", "written_at", offset, _parse_file_text(fields).alias("records")
    )


def parse_records(
    files_df: DataFrame, fields: str = schemas.RECORD_SCHEMA
) -> DataFrame:
    """Parse each result file into one row with a ``records`` array, null if the file is corrupt."""
    return parse_files(files_df.filter(is_result_file()), fields)


def parse_urls(files_df: DataFrame) -> DataFrame:
    """Parse only the ``url`` of each record, which is much cheaper than full ``parse_records``."""
    return parse_records(files_df, URL_FIELD)


def outlines_in(text: Column) -> Column:
    """Like ``records_in``, but return each record's ``outline``, regardless of its fields."""
    outlines = transform(
        extract_item_skeletons(text), lambda item: struct(item.alias("outline"))
    )
    return when(records_in(text, URL_FIELD).isNotNull(), outlines)


def parse_outlines(files_df: DataFrame) -> DataFrame:
    """Like ``parse_records``, but parse the records with ``outlines_in``."""
    offset = lit(0).alias("records_before")
    records = outlines_in(col("file_text"))
    result_files_df = files_df.filter(is_result_file())
    return result_files_df.select(
        "file_name", "written_at", offset, records.alias("records")
    )


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed files to one row per record; ``record_no`` is its 1-based file position."""
    file_columns = ["file_name", "written_at"]
    # An inner explode would make Spark parse each file again just to check for an empty array.
    exploded_df = parsed_df.select(
        *file_columns, "records_before", posexplode_outer("records")
    )
    record_no = (col("records_before") + col("pos") + 1).alias("record_no")
    return exploded_df.filter(col("pos").isNotNull()).select(
        *file_columns, record_no, "col.*"
    )


def unreadable(parsed_df: DataFrame) -> DataFrame:
    """Return the names and timestamps of files that are not a valid JSON array of objects."""
    return parsed_df.filter(col("records").isNull()).select("file_name", "written_at")


def unreadable_files(files_df: DataFrame) -> DataFrame:
    """Return the result files that cannot be parsed, including their text."""
    return files_df.filter(is_result_file() & _parse_file_text(URL_FIELD).isNull())


def salvage_files(
    files_df: DataFrame, fields: str = schemas.RECORD_SCHEMA
) -> DataFrame:
    """Like ``parse_files``, but recover each corrupt file's records up to its first parse error."""
    offset = lit(0).alias("records_before")
    return files_df.select(
        "file_name", "written_at", offset, _salvage_file_text(fields).alias("records")
    )


def salvage_records(text: Column, fields: str) -> Column:
    """Like ``records_in``, but recover the records that precede the first parse error."""
    records = parse_partial_object_array(
        text, schemas.with_file_keys(fields), text_field="url"
    )
    return records.cast(f"array<struct<{fields}>>")


def _salvage_file_text(fields: str) -> Column:
    return salvage_records(col("file_text"), fields)


def report_corrupt_files(files_df: DataFrame) -> DataFrame:
    """Report the error type and recoverable record count of each corrupt result file.

    ``damage`` is ``no_text``, ``empty``, ``bad_syntax``, or ``wrong_shape`` for valid JSON with an
    unexpected structure. ``whole_records`` counts the complete records before the first error.
    """
    text = col("file_text")
    error_type = (
        when(text.isNull(), "no_text")
        .when(btrim(text, lit(" \t\r\n")) == "", "empty")
        .when(is_json(text), "wrong_shape")
        .otherwise("bad_syntax")
    )
    recoverable_count = size_of(_salvage_file_text(URL_FIELD)).alias("whole_records")
    return unreadable_files(files_df).select(
        "file_name", error_type.alias("damage"), recoverable_count
    )


def audit_files(files_df: DataFrame) -> DataFrame:
    """Report each file's outcome (``read``, ``unreadable`` or ``ignored``) and record counts."""
    urls = col("urls")
    was_read = urls.isNotNull()
    outcome = (
        when(was_read, "read").when(is_result_file(), "unreadable").otherwise("ignored")
    )
    return files_df.select(
        "file_name",
        when(is_result_file(), _parse_file_text(URL_FIELD)["url"]).alias("urls"),
    ).select(
        "file_name",
        outcome.alias("outcome"),
        when(was_read, size_of(urls)).alias("records"),
        when(was_read, size_of(array_compact(urls))).alias("with_url"),
    )


def collected_urls(parsed_df: DataFrame) -> DataFrame:
    """Return each distinct URL with its competition ID, record count and earliest write time."""
    return (
        explode_records(parsed_df)
        .filter(col("url").isNotNull())
        .groupBy("url")
        .agg(count("*").alias("copies"), F.min("written_at").alias("first_written_at"))
        .select(
            "url", competition_id("url").alias("comp_id"), "copies", "first_written_at"
        )
    )


def get_collected_ids(parsed_df: DataFrame) -> DataFrame:
    """Return the distinct competition IDs (``comp_id``) of the parsed files' records."""
    return (
        explode_records(parsed_df)
        .select(competition_id("url").alias("comp_id"))
        .dropna()
        .distinct()
    )
