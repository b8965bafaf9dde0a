"""Maintain the archive: a persisted table with one complete nested record per competition.

Parsed result files (see ``DataFolder.parsed_results``) are merged using one of two strategies.
``merge_new`` keeps the earliest collected version, and ``upsert_corrected`` keeps the latest. Both
read the archive's keys and write only changed rows in a single commit, so an interrupted job leaves
the archive unchanged and can be rerun. Both are idempotent: files that were already merged can be
omitted or passed again.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, max_by, min_by, struct, when

from scentboard import schemas
from scentboard.functions.urls import competition_id, merge_key
from scentboard.jobs.reporting import report_unreadable
from scentboard.operators.quality import with_validation_errors
from scentboard.sources import result_files
from scentboard.sources.scratch import materialize
from scentboard.sources.table import Table

# The ``origin`` of a record that came from a competitions table rather than a result file.
ARCHIVE_ORIGIN = "archive"

# A competition version: its origin, its record_id or position in its file, and its collection time.
_VERSION_SCHEMA = (
    f"origin string, position bigint, collected_at timestamp, {schemas.RECORD_SCHEMA}"
)


@dataclass(frozen=True)
class ArchiveUpdate:
    """The updated archive, the records without a merge key, and the unreadable files."""

    records: DataFrame
    set_aside: DataFrame
    unreadable_files: DataFrame


@dataclass(frozen=True)
class ValidationResult:
    """The valid and quarantined records, each with its validation errors in ``problems``."""

    clean: DataFrame
    quarantine: DataFrame


def get_archive_table(spark: SparkSession, archive_dir: str) -> Table:
    """Return the archive table in ``archive_dir``.

    ``merge_key`` is the competition id, or the URL if there is no id. ``change_kind`` is ``kept``
    for a row from a stored table, ``inserted`` for a new row, or ``replaced`` for an updated row.
    """
    schema = f"merge_key string, change_kind string, {_VERSION_SCHEMA}"
    return Table(spark, f"{archive_dir}/records", schema, key=["merge_key"])


def merge_new(
    files: DataFrame, archive_dir: str, stored: DataFrame | None = None
) -> ArchiveUpdate:
    """Insert competitions missing from the archive, leaving existing rows unchanged.

    ``stored`` is a competitions table to seed from or import; its rows take precedence over files.
    Otherwise the earliest version wins. Records without a URL go to the ``set_aside`` table.
    """
    table = get_archive_table(files.sparkSession, archive_dir)
    versions, unreadable = collect_record_versions(files, stored)
    key = merge_key("url")
    unkeyed = set_aside(versions.filter(key.isNull()), archive_dir)

    precedence = struct(_is_from_file(), "collected_at", "origin", "position")
    first_version = min_by(struct(*versions.columns), precedence).alias("first")
    change_kind = when(_is_from_file(), "inserted").otherwise("kept")
    table.upsert(
        versions.filter(key.isNotNull())
        .groupBy(key.alias("merge_key"))
        .agg(first_version)
        .join(table.read(), "merge_key", "left_anti")
        .select("merge_key", "first.*")
        .withColumn("change_kind", change_kind)
    )
    return ArchiveUpdate(table.read(), unkeyed, unreadable)


def upsert_corrected(
    files: DataFrame, archive_dir: str, stored: DataFrame | None = None
) -> ArchiveUpdate:
    """Upsert the latest version of each competition, ignoring late-arriving older versions.

    ``stored`` is a competitions table to seed from or import. Timestamp ties prefer files to stored
    rows, then the later name or position. Records without an id go to the ``set_aside`` table.
    """
    table = get_archive_table(files.sparkSession, archive_dir)
    versions, unreadable = collect_record_versions(files, stored)
    key = competition_id("url")
    unkeyed = set_aside(versions.filter(key.isNull()), archive_dir)

    latest_version = max_by(struct(*versions.columns), recency()).alias("newest")
    existing_recency = table.read().select("merge_key", recency().alias("held"))
    change_kind = (
        when(~_is_from_file(), "kept")
        .when(col("was_stored") | col("held").isNotNull(), "replaced")
        .otherwise("inserted")
    )
    table.upsert(
        versions.filter(key.isNotNull())
        .groupBy(key.alias("merge_key"))
        .agg(latest_version, bool_or(~_is_from_file()).alias("was_stored"))
        .select("merge_key", "was_stored", "newest.*")
        .join(existing_recency, "merge_key", "left")
        .filter(col("held").isNull() | (recency() > col("held")))
        .withColumn("change_kind", change_kind)
        .drop("was_stored", "held")
    )
    return ArchiveUpdate(table.read(), unkeyed, unreadable)


def validate(records: DataFrame, output_dir: str) -> ValidationResult:
    """Split competitions into clean and quarantined records, overwriting previous output.

    Both partitions are written in one commit, so every record is always in exactly one of them.
    """
    schema = f"{schemas.TABLE_SCHEMAS['competitions']}, problems string, verdict string"
    table = Table(records.sparkSession, output_dir, schema)
    validation_status = when(col("problems") == "", "clean").otherwise("quarantine")
    table.replace(
        with_validation_errors(records).withColumn("verdict", validation_status),
        partition_by=["verdict"],
    )
    validated = table.read()
    clean, quarantine = (
        validated.filter(col("verdict") == name).drop("verdict")
        for name in ("clean", "quarantine")
    )
    return ValidationResult(clean, quarantine)


def _is_from_file() -> Column:
    return col("origin") != ARCHIVE_ORIGIN


def recency() -> Column:
    """Return the sort key for versions of a competition; greater means newer."""
    return struct("collected_at", _is_from_file(), "origin", "position")


def collect_record_versions(
    files: DataFrame, stored: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return all candidate record versions and the unreadable files."""
    parsed = materialize(files, "result-files")
    unreadable = result_files.unreadable(parsed)
    report_unreadable(unreadable)
    versions = result_files.explode_records(parsed).select(
        col("file_name").alias("origin"),
        col("record_no").cast("bigint").alias("position"),
        col("written_at").alias("collected_at"),
        *schemas.RECORD_COLUMNS,
    )
    if stored is not None:
        renamed = stored.withColumnRenamed("record_id", "position")
        versions = versions.unionByName(
            renamed.withColumn("origin", lit(ARCHIVE_ORIGIN))
        )
    return versions, unreadable


def set_aside(versions: DataFrame, archive_dir: str) -> DataFrame:
    """Insert unkeyed versions not yet in the ``set_aside`` table and return the full table."""
    key = ["origin", "position"]
    table = Table(
        versions.sparkSession, f"{archive_dir}/set_aside", _VERSION_SCHEMA, key
    )
    table.upsert(versions.join(table.read(), key, "left_anti"))
    return table.read()
