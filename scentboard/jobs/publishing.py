"""Publish the archive as analysis tables, or export it as a full or sampled JSON data set."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number, sha2, unix_seconds

from scentboard.functions.records import count_entries
from scentboard.jobs.archive import get_archive_table
from scentboard.jobs.loading import BLOOM_FILTER_OPTIONS
from scentboard.operators.numbering import to_competitions_table, to_participants_table
from scentboard.operators.repair import repair_searches
from scentboard.operators.scorecards import scorecards
from scentboard.schemas import RECORD_COLUMNS, TABLE_SCHEMAS
from scentboard.sources import filesystem
from scentboard.sources.data_folder import SAMPLE_NAME, DataFolder, run_name
from scentboard.sources.inputs import read_table, table_path
from scentboard.sources.result_files import RESULTS_PREFIX
from scentboard.sources.scratch import discarding_intermediates
from scentboard.sources.table import Table

log = logging.getLogger(__name__)

SAMPLE_SIZE = 50


@dataclass(frozen=True)
class Snapshot:
    """A published data set: its name in the data folder, and its records as read back."""

    name: str
    records: DataFrame


def publish_tables(spark: SparkSession, archive_dir: str, tables_dir: str) -> None:
    """Write an archive as the input tables ``competitions`` and ``participants``.

    Tables that already exist in ``tables_dir`` are skipped, so an interrupted job can resume.
    """

    def publish_if_absent(
        name: str, build_df: Callable[[], DataFrame], **options: str
    ) -> None:
        path = table_path(tables_dir, name)
        if filesystem.is_occupied(spark, path):
            log.warning("Kept the existing %s", path)
        else:
            filesystem.publish(
                spark, build_df().write.format("parquet").options(**options), path
            )

    archive = get_archive_table(spark, archive_dir).read()
    publish_if_absent(
        "competitions",
        lambda: to_competitions_table(archive, ["origin", "position", "merge_key"]),
    )
    competitions = read_table(spark, tables_dir, "competitions")
    publish_if_absent(
        "participants",
        lambda: to_participants_table(competitions),
        **BLOOM_FILTER_OPTIONS,
    )


def publish_scorecards(records: DataFrame, table_dir: str) -> DataFrame:
    """Overwrite the table in ``table_dir`` with the records' scorecards, and read it back."""
    scorecards_df = scorecards(records)
    table = Table(records.sparkSession, table_dir, scorecards_df.schema.toDDL())
    table.replace(scorecards_df)
    return table.read()


def publish_repaired_searches(searches: DataFrame, table_dir: str) -> DataFrame:
    """Overwrite the table in ``table_dir`` with ``repair_searches`` output, and read it back."""
    schema = f"{TABLE_SCHEMAS['participants']}, copies bigint, held_on date"
    table = Table(
        searches.sparkSession, table_dir, schema, options=BLOOM_FILTER_OPTIONS
    )
    with discarding_intermediates(searches.sparkSession):
        table.replace(repair_searches(searches))
    return table.read()


def export_snapshot(records: DataFrame, folder: DataFolder) -> Snapshot:
    """Save all records as one run, named after their latest ``collected_at`` (now, if empty)."""
    latest_seconds = records.agg(F.max(unix_seconds("collected_at"))).first()[0]
    utc = timezone.utc
    run_at = (
        datetime.now(utc)
        if latest_seconds is None
        else datetime.fromtimestamp(latest_seconds, utc)
    )
    name = run_name(RESULTS_PREFIX, run_at)
    folder.save_records(records.select(*RECORD_COLUMNS), name)
    return Snapshot(name, folder.read_records([name]))


def sample_records(records: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """Return a deterministic sample of full records, one per url, numbered by ``sample_no``.

    Among records with entries, select the ``size`` urls with the lowest SHA-256 digests. Only urls
    and ids are shuffled; the sampled ids are then broadcast-joined back to their records.
    """
    digest = sha2("url", 256)
    sampled_keys = (
        records.filter(col("url").isNotNull() & (count_entries() > 0))
        .groupBy("url")
        .agg(F.min("record_id").alias("record_id"))
        .orderBy(digest)
        .limit(size)
        .withColumn("sample_no", row_number().over(Window.orderBy(digest)))
    )
    return records.join(broadcast(sampled_keys.drop("url")), "record_id")


def export_sample(
    records: DataFrame, folder: DataFolder, size: int = SAMPLE_SIZE
) -> Snapshot:
    """Save the output of ``sample_records`` as the demo data set."""
    sample = sample_records(records, size).select(
        *RECORD_COLUMNS, "sample_no", "record_id"
    )
    folder.save_records(
        sample.repartition(1).sortWithinPartitions("sample_no"), SAMPLE_NAME
    )
    saved = folder.read_records(
        [SAMPLE_NAME], extra_fields="sample_no int, record_id bigint"
    )
    return Snapshot(SAMPLE_NAME, saved)
