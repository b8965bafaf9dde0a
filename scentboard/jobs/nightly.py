"""Run the end-to-end pipeline, from the site to the statistics, as one nightly job.

The job resumes interrupted collection runs, collects new competitions, merges both into the
archive, publishes the flat table, and computes each dog's rank change. Every step is atomic and
idempotent, so an interrupted update leaves the previous tables readable and can be completed by
rerunning it with the same run time.
"""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from scentboard.jobs import collection
from scentboard.jobs.archive import get_archive_table, merge_new
from scentboard.jobs.collection import Crawl
from scentboard.jobs.loading import BLOOM_FILTER_OPTIONS, SIDEBAR_ORDER
from scentboard.operators.flatten import flatten
from scentboard.operators.listings import Site
from scentboard.operators.rankings import compute_rank_changes
from scentboard.schemas import SEARCH_SCHEMA
from scentboard.sources.data_folder import DataFolder, Source, as_utc, run_name
from scentboard.sources.result_files import RESULTS_PREFIX
from scentboard.sources.scratch import discarding_intermediates
from scentboard.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Update:
    """Counts of records resumed, collected and added to the archive, and the standings."""

    resumed: int
    collected: int
    added: int
    standings: DataFrame


def get_published_searches_table(spark: SparkSession, archive_dir: str) -> Table:
    """Return the flat table written by ``update``; each row references its archive record."""
    schema = (
        f"merge_key string, origin string, set_no int, entry_no int, {SEARCH_SCHEMA}"
    )
    return Table(spark, f"{archive_dir}/searches", schema, options=BLOOM_FILTER_OPTIONS)


def update(
    crawl: Crawl,
    folder: DataFolder,
    archive_dir: str,
    run_at: datetime,
    site: Site = Site(),
    *,
    stored: DataFrame | None = None,
    waiting: DataFrame | None = None,
    since: datetime | None = None,
) -> Update:
    """Update the archive and its flat table from a crawl.

    Resumed records are saved as a run at ``run_at``, and collected ones as a run one second later.
    Duplicate competitions resolve to the archived record, then the first resumed, then the first
    listed. ``stored`` competitions and ``waiting`` sub-page records are migrated from an earlier
    installation. Result files older than ``since`` are assumed to be in the archive already.
    """
    run_times = as_utc(run_at), as_utc(run_at) + timedelta(seconds=1)
    current_runs = [run_name(RESULTS_PREFIX, run_time) for run_time in run_times]
    is_added = substring_index("origin", "/", 1).isin(current_runs)
    searches = get_published_searches_table(folder.spark, archive_dir)

    with discarding_intermediates(folder.spark):
        previous_results = collection.load_previous_results(
            folder, ignoring=current_runs
        )
        pending = collection.read_subpage_records(folder).filter(
            col("saved_at") != run_times[1]
        )
        if waiting is not None:
            pending = pending.unionByName(waiting, allowMissingColumns=True)
        if not folder.has_run(current_runs[0]):
            collection.resume(
                pending, crawl.result_pages, folder, run_times[0], previous_results
            )
        if not folder.has_run(current_runs[1]):
            collection.collect(crawl, folder, run_times[1], site, previous_results)

        saved_runs = [Source(name) for name in current_runs if folder.has_run(name)]
        counts = {
            run.name: folder.parse([run], keys_only=True).count() for run in saved_runs
        }
        baseline = merge_new(
            folder.parsed_results(since, ignoring=current_runs), archive_dir, stored
        )
        merge_new(folder.parse(saved_runs), archive_dir)
        # The merge is insert-only, so existing records need no join against the new keys.
        archive = get_archive_table(folder.spark, archive_dir)
        records = baseline.records.unionByName(archive.read_commit(archive.version()))
        searches.replace(
            flatten(records, keep=["merge_key", "origin"], sort_by=SIDEBAR_ORDER)
        )

    metrics = (
        *(counts.get(name, 0) for name in current_runs),
        records.filter(is_added).count(),
    )
    log.info("Update finished: %d records resumed, %d collected, %d added", *metrics)
    return Update(*metrics, compute_rank_changes(searches.read(), is_added))
