"""Track every version of a competition record (SCD Type 2), so past statistics can be reproduced.

Changes are detected by hash, so full records are never sorted or compared. They are shuffled only
once, in the join with their validity periods.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from scentboard import schemas
from scentboard.functions.urls import competition_id
from scentboard.jobs.archive import (
    ArchiveUpdate,
    recency,
    set_aside,
    collect_record_versions,
)
from scentboard.operators.ordered import with_previous_value, with_running_total
from scentboard.sources.data_folder import as_utc
from scentboard.sources.scratch import discarding_intermediates, materialize
from scentboard.sources.table import Table

_PERIOD_SCHEMA = "comp_id string, version_no int, valid_from timestamp, valid_to timestamp, changed string"
_SOURCE_COLUMNS = ["origin", "position"]


def get_history_table(spark: SparkSession, history_dir: str) -> Table:
    """Return the history table in ``history_dir``: one record per competition and validity period.

    ``valid_from`` is inclusive; ``valid_to`` is exclusive, and null for the current period.
    ``changed`` is ``first`` for the initial version, and otherwise names what differs from the
    previous one: ``details``, ``results`` or ``both``.
    """
    return Table(
        spark, f"{history_dir}/periods", f"{_PERIOD_SCHEMA}, {schemas.RECORD_SCHEMA}"
    )


def rebuild_history(
    parsed_files: DataFrame, history_dir: str, stored: DataFrame | None = None
) -> ArchiveUpdate:
    """Rebuild the history table from ``parsed_files`` and the ``stored`` competitions.

    This is always a full refresh, since a late-arriving file can fall between two identical
    versions. Timestamp ties are resolved as in ``upsert_corrected``. Records without a competition
    id are quarantined.
    """
    table = get_history_table(parsed_files.sparkSession, history_dir)
    versions, unreadable = collect_record_versions(parsed_files, stored)
    has_id = competition_id("url").isNotNull()
    without_id = set_aside(versions.filter(~has_id), history_dir)
    with discarding_intermediates(table.spark):
        periods = _build_validity_periods(versions.filter(has_id))
        table.replace(
            periods.join(versions, _SOURCE_COLUMNS).drop(
                *_SOURCE_COLUMNS, "collected_at"
            )
        )
    return ArchiveUpdate(table.read(), without_id, unreadable)


def read_archive_as_of(
    spark: SparkSession, history_dir: str, as_of: datetime
) -> DataFrame:
    """Return each competition's record valid at ``as_of``, omitting those not yet collected."""
    is_expired = coalesce(col("valid_to") <= as_utc(as_of), lit(False))
    periods = get_history_table(spark, history_dir).read()
    return periods.filter((col("valid_from") <= as_utc(as_of)) & ~is_expired)


def _hash_columns(*columns: str) -> Column:
    return unhex(sha2(to_json(struct(*columns)), 256))


def _build_validity_periods(versions: DataFrame) -> DataFrame:
    state_hashes = struct(
        _hash_columns(*schemas.DETAIL_COLUMNS).alias("details"),
        _hash_columns("resultat").alias("results"),
    )
    states = versions.withColumns(
        {"comp_id": competition_id("url"), "state": state_hashes}
    )
    # Materialize first, or Spark would sort the full records and only then hash them.
    states = materialize(states.drop(*schemas.RECORD_COLUMNS), "states")
    deduplicated = (
        states.groupBy("comp_id", "collected_at")
        .agg(max_by(struct(*_SOURCE_COLUMNS, "state"), recency()).alias("winner"))
        .select("comp_id", col("collected_at").alias("valid_from"), "winner.*")
    )
    partition_by = ["comp_id"]
    order_by = ["valid_from"]
    lagged = with_previous_value(
        deduplicated, partition_by, order_by, "state", "before"
    )
    details_changed = col("state.details") != col("before.details")
    results_changed = col("state.results") != col("before.results")
    change_type = (
        when(col("before").isNull(), "first")
        .when(details_changed & results_changed, "both")
        .when(details_changed, "details")
        .when(results_changed, "results")
    )
    changes = lagged.select(
        *partition_by, *order_by, *_SOURCE_COLUMNS, change_type.alias("changed")
    ).dropna()
    numbered = with_running_total(changes, partition_by, order_by, lit(1), "version_no")
    numbered = numbered.withColumn("version_no", col("version_no").cast("int"))
    join_keys = ["comp_id", "version_no"]
    period_ends = numbered.select("comp_id", col("version_no") - 1, "valid_from").toDF(
        *join_keys, "valid_to"
    )
    return numbered.join(period_ends, join_keys, "left")
