"""Read, merge, validate and publish collected records."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from scentboard.functions.arrays import size_of, sum_by
from scentboard.functions.records import count_entries, sum_over_entries
from scentboard.jobs import (
    archive,
    exploration,
    history,
    loading,
    nightly,
    publishing,
    salvage,
)
from scentboard.jobs.collection import Crawl
from scentboard.jobs.formats import audit_formats
from scentboard.jobs.inventory import inventory
from scentboard.operators import numbering, quality
from scentboard.operators.flatten import flatten
from scentboard.plans.work_folder import create_data_folder
from scentboard.schemas import DETAIL_COLUMNS
from scentboard.sources import result_files
from scentboard.sources.inputs import read_archive_fields, read_searches, read_table
from scentboard.sources.scratch import new_work_folder
from scentboard.vocabulary import UNREGISTERED_DOG


def _read_competitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "competitions")


def _read_result_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "result_files")


def _parsed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return result_files.parse_records(_read_result_files(spark, tables_dir))


def result_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which files in the data folder parse as results, and the record count of each."""
    return result_files.audit_files(_read_result_files(spark, tables_dir))


def result_file_damage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the error in each corrupt result file and the number of complete records before it."""
    return result_files.report_corrupt_files(_read_result_files(spark, tables_dir))


def result_file_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List every key and value type in the readable result files, and whether loading keeps it."""
    return audit_formats(create_data_folder(spark, tables_dir))


def salvage_result_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save competitions found only in corrupt result files, and summarize each as read back."""
    saved = salvage.salvage_records(
        create_data_folder(spark, tables_dir), datetime.now(timezone.utc)
    )
    return saved.select(
        "salvaged_from",
        "record_no",
        "url",
        *DETAIL_COLUMNS,
        count_entries().alias("entries"),
        sum_over_entries(lambda entry: entry["points"]).alias("total_points"),
    )


def data_folder_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report what each result file adds to the archive, and its exclusive and recoverable data."""
    return inventory(create_data_folder(spark, tables_dir))


def collected_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the competition URLs collected by previous runs, with their competition IDs."""
    parsed = result_files.parse_urls(_read_result_files(spark, tables_dir))
    return result_files.collected_urls(parsed)


def load_participants_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the result files and write them to a flat table with one row per dog and search."""
    folder = create_data_folder(spark, tables_dir)
    return loading.load_searches(folder, new_work_folder(spark, "searches")).searches


def flatten_competitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the nested archive to one row per dog and search for analysis."""
    return flatten(_read_competitions(spark, tables_dir), keep=["record_id"])


def numbered_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert the archive to a participants table with searches numbered in collection order."""
    return numbering.to_participants_table(_read_competitions(spark, tables_dir))


def clock_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every time string in the archive to seconds; unparsable strings yield null."""
    return quality.summarize_clock_texts(
        read_archive_fields(spark, tables_dir, "time_text")
    )


def merge_new_competitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the result files into a stored archive, keeping the first collected version."""
    files = _parsed_files(spark, tables_dir)
    archive_dir = new_work_folder(spark, "archive")
    merged = archive.merge_new(
        files, archive_dir, _read_competitions(spark, tables_dir)
    )
    return merged.records.select(
        "merge_key",
        "origin",
        "url",
        "datum",
        "klass",
        "collected_at",
        size_of("resultat").alias("result_sets"),
        count_entries().alias("entries"),
    )


def upsert_corrected_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the result files into a stored archive, keeping each competition's latest version."""
    files = _parsed_files(spark, tables_dir)
    archive_dir = new_work_folder(spark, "archive")
    updated = archive.upsert_corrected(
        files, archive_dir, _read_competitions(spark, tables_dir)
    )
    return updated.records.select(
        col("merge_key").alias("comp_id"),
        "change_kind",
        col("collected_at").alias("version_at"),
        "url",
        count_entries().alias("entries"),
        sum_over_entries(lambda entry: entry["faults"]).alias("total_faults"),
    )


def nightly_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume, collect, merge and publish, then report the change in each dog's standing."""
    return nightly.update(
        Crawl.from_tables(spark, tables_dir),
        create_data_folder(spark, tables_dir),
        new_work_folder(spark, "archive"),
        datetime.now(timezone.utc),
        stored=_read_competitions(spark, tables_dir),
        waiting=read_table(spark, tables_dir, "subpage_records"),
    ).standings


def repair_participants_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a deduplicated flat table with parsed dates and imputed dog attributes."""
    searches = read_searches(spark, tables_dir)
    table_dir = new_work_folder(spark, "repaired")
    return publishing.publish_repaired_searches(searches, table_dir).select(
        "search_id", "held_on", "stamtavlenamn", "hund_namn", "hundras", "copies"
    )


def competition_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every version of each competition record with its validity period (SCD Type 2)."""
    files = _parsed_files(spark, tables_dir)
    history_dir = new_work_folder(spark, "history")
    rebuilt = history.rebuild_history(
        files, history_dir, _read_competitions(spark, tables_dir)
    )
    return rebuilt.records.select(
        "comp_id",
        "version_no",
        "valid_from",
        "valid_to",
        "changed",
        count_entries().alias("entries"),
        sum_over_entries(lambda entry: entry["faults"]).alias("total_faults"),
    )


def competition_scorecards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one row per competition and team, with its total and its points by search type."""
    records = _read_competitions(spark, tables_dir)
    return publishing.publish_scorecards(records, new_work_folder(spark, "scorecards"))


def validate_competitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate each record's format and write it to the clean table or the quarantine table."""
    validated = archive.validate(
        _read_competitions(spark, tables_dir), new_work_folder(spark, "checked")
    )
    is_valid = (col("problems") == "").alias("is_valid")
    return validated.clean.union(validated.quarantine).select(
        "record_id", is_valid, "problems"
    )


def field_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how often each entry field is missing per collection month, to detect layout changes."""
    return quality.compute_field_completeness(_read_competitions(spark, tables_dir))


def reconcile_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find dogs whose published total differs from the sum of their individual searches."""
    fields = ("points", "faults", "start_number", "dog_full_name")
    return quality.find_unreconciled_totals(
        read_archive_fields(spark, tables_dir, *fields)
    )


def placement_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find placements that conflict with the points, faults and times in their result list."""
    fields = ("placement", "points", "faults", "time_text")
    return quality.find_placement_conflicts(
        read_archive_fields(spark, tables_dir, *fields)
    )


def export_archive_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the archive as a timestamped JSON dataset, and summarize each record as read back."""
    snapshot = publishing.export_snapshot(
        _read_competitions(spark, tables_dir), create_data_folder(spark)
    )
    return snapshot.records.select(
        lit(snapshot.name).alias("run_name"),
        "url",
        *DETAIL_COLUMNS,
        size_of("resultat").alias("result_sets"),
        sum_by("resultat.domare", size_of).alias("judges"),
        count_entries().alias("entries"),
        sum_over_entries(
            lambda entry: entry["time_text"].isNotNull().cast("int")
        ).alias("timed"),
        sum_over_entries(lambda entry: entry["points"]).alias("total_points"),
    )


def demo_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save a deterministic sample of 50 complete competitions as a demo dataset."""
    sample = publishing.export_sample(
        _read_competitions(spark, tables_dir), create_data_folder(spark)
    )
    return sample.records.select(
        "sample_no",
        "record_id",
        "url",
        "datum",
        "klass",
        count_entries().alias("entries"),
    )


def archive_exploration_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the archive: size, a preview, categories, distinct counts and one example dog."""
    return exploration.explore(
        _read_competitions(spark, tables_dir), example_dog=UNREGISTERED_DOG
    )


def flat_table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview the flattened archive: row count, column count and five rows."""
    return exploration.preview_searches(_read_competitions(spark, tables_dir))
