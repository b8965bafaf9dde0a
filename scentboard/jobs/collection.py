"""Incremental collection: turn crawled pages into a new run of competition records.

A run finds the listed competitions that no previous run has collected, follows their links to the
result pages, saves these sub-page records, then parses and saves the results. A competition with a
bad page is dropped entirely; it appears in no result file, so the next run retries it.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    lit,
    monotonically_increasing_id,
    try_divide,
)

from scentboard import schemas
from scentboard.jobs.reporting import report_skipped, report_unreadable
from scentboard.operators import assembly, listings
from scentboard.operators.listings import Site
from scentboard.operators.subpages import build_subpage_records
from scentboard.sources import result_files
from scentboard.sources.data_folder import SUBPAGES_PREFIX, DataFolder, as_utc, run_name
from scentboard.sources.inputs import read_table
from scentboard.sources.ledger import FolderSnapshot, snapshot_folder
from scentboard.sources.result_files import RESULTS_PREFIX
from scentboard.sources.scratch import materialize

log = logging.getLogger(__name__)

# Key of a saved sub-page record. Each saved competition references its source record by this key.
SOURCE_KEY = ("saved_at", "record_id")
_SOURCE_FIELDS = "saved_at timestamp, record_id bigint"
_SAVED_SUBPAGES_SCHEMA = (
    f"fetch_id bigint, link_no int, {schemas.TABLE_SCHEMAS['subpage_records']}"
)


@dataclass(frozen=True)
class Crawl:
    """The three fetch logs produced by a crawler."""

    listing_responses: DataFrame
    competition_pages: DataFrame
    result_pages: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "Crawl":
        """Read the fetch logs from the input tables of the same names."""
        names = ("listing_responses", "competition_pages", "result_pages")
        return cls(*[read_table(spark, tables_dir, name) for name in names])

    def by_page_kind(self) -> dict[str, DataFrame]:
        """Return the fetch logs keyed by page kind."""
        logs = self.listing_responses, self.competition_pages, self.result_pages
        return dict(zip(("listing", "competition", "result"), logs))


@dataclass(frozen=True)
class DiscoveryResult:
    """The discovered competition links and the bad listing responses that were skipped."""

    links: DataFrame
    skipped_responses: DataFrame


@dataclass(frozen=True)
class WorkList:
    """The discovered links, a snapshot of previous results, and the links not yet collected."""

    discovery: DiscoveryResult
    earlier: FolderSnapshot
    new_links: DataFrame

    @property
    def unreadable_files(self) -> DataFrame:
        """Previous result files that could not be read; their competitions are treated as new."""
        return result_files.unreadable(self.earlier.files)


@dataclass(frozen=True)
class CollectionRun:
    """A run's work list, the ``outcomes`` of its new links, and its saved ``records``."""

    work: WorkList
    outcomes: DataFrame
    records: DataFrame

    @property
    def backlog(self) -> DataFrame:
        """The links that the run did not collect, each with the reason."""
        return assembly.build_retry_backlog(self.outcomes)

    @cached_property
    def summary(self) -> DataFrame:
        """One row of counts: existing URLs, listed and new links, sub-pages and saved results."""
        metrics = [
            self.work.earlier.url_count().toDF("existing_urls"),
            self.work.discovery.links.agg(count("*").alias("listed")),
            self.outcomes.agg(
                count("*").alias("new_competitions"),
                F.sum("subpages").alias("subpages"),
            ),
            self._results().agg(count("*").alias("new_results")),
        ]
        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), metrics
        )
        counts = combined.agg(
            *[F.sum(name).alias(name) for name in combined.columns]
        ).fillna(0)
        avg_subpages = bround(try_divide("subpages", "new_competitions"), 1)
        arrow_table = counts.withColumn("avg_subpages", avg_subpages).toArrow()
        return counts.sparkSession.createDataFrame(arrow_table)

    def _results(self) -> DataFrame:
        return self.records


class DryRunResult(CollectionRun):
    """A run that saved no ``records``; its summary counts those that it would have saved."""

    def _results(self) -> DataFrame:
        return self.outcomes.filter(col("outcome") == assembly.COLLECTED)


@dataclass(frozen=True)
class ResumedRun:
    """The competitions saved by any run for the resumed sub-page records, and the retry backlog."""

    records: DataFrame
    backlog: DataFrame


def discover_links(responses: DataFrame, site: Site = Site()) -> DiscoveryResult:
    """Extract competition links for the configured years and list types; report bad responses."""
    requested = listings.deduplicate_responses(
        listings.filter_requested_responses(responses, site)
    )
    parsed = materialize(listings.parse_listings(requested, site), "listings")
    skipped = parsed.filter(col("outcome") != "ok").drop("links")
    report_skipped(skipped, "listing responses", "fetch_id", col("outcome"))
    return DiscoveryResult(listings.explode_links(parsed), skipped)


def load_previous_results(
    folder: DataFolder, ignoring: Collection[str] = ()
) -> FolderSnapshot:
    """Snapshot the folder, excluding the runs in ``ignoring``, and report unreadable files."""
    snapshot = snapshot_folder(folder, ignoring)
    report_unreadable(result_files.unreadable(snapshot.files))
    return snapshot


def build_work_list(
    responses: DataFrame, snapshot: FolderSnapshot, site: Site = Site()
) -> WorkList:
    """Find the listed links that are missing from the ``load_previous_results`` snapshot."""
    discovery = discover_links(responses, site)
    new_links = listings.filter_uncollected(
        discovery.links, snapshot.ids_for(discovery.links)
    )
    return WorkList(discovery, snapshot, materialize(new_links, "new-links"))


def save_subpage_records(
    records: DataFrame, folder: DataFolder, run_at: datetime
) -> DataFrame:
    """Checkpoint the output of ``build_subpage_records`` for a run and return the saved records.

    Record ids increase in listing order. A restarted run reuses the records it already saved.
    """
    name = run_name(SUBPAGES_PREFIX, run_at)
    key_columns = {
        "record_id": monotonically_increasing_id(),
        "saved_at": lit(as_utc(run_at)),
    }
    if not folder.has_run(name):
        folder.save(
            records.orderBy("fetch_id", "link_no").withColumns(key_columns), name
        )
    return folder.read([name], _SAVED_SUBPAGES_SCHEMA)


def read_subpage_records(folder: DataFolder) -> DataFrame:
    """Read the sub-page records of all runs in the folder, whether interrupted or completed."""
    return folder.read(folder.runs(SUBPAGES_PREFIX), _SAVED_SUBPAGES_SCHEMA)


def collect(
    crawl: Crawl,
    folder: DataFolder,
    run_at: datetime,
    site: Site = Site(),
    snapshot: FolderSnapshot | None = None,
) -> CollectionRun:
    """Collect the new competitions into ``folder``. If nothing is new, nothing is written.

    ``snapshot`` defines what is already collected; it defaults to the folder's current contents.
    """
    work = build_work_list(
        crawl.listing_responses, snapshot or load_previous_results(folder), site
    )
    if work.new_links.isEmpty():
        # limit(0) tells the optimizer that there are no links, so the summary scans no pages.
        run = _build_dry_run_result(
            replace(work, new_links=work.new_links.limit(0)), crawl, folder, site
        )
    else:
        subpage_records = build_subpage_records(
            work.new_links, crawl.competition_pages, site.base_url
        )
        outcomes = _parse_results(
            save_subpage_records(subpage_records, folder, run_at), crawl.result_pages
        )
        run = CollectionRun(
            work,
            outcomes,
            _save_run(_select_complete_records(outcomes), folder, run_at),
        )
        work.earlier.remember()
    log.info("Collection finished: %s", run.summary.first().asDict())
    return run


def run_dry_collection(
    crawl: Crawl, folder: DataFolder, site: Site = Site()
) -> DryRunResult:
    """Compute the summary and backlog of ``collect`` without parsing or saving results."""
    work = build_work_list(crawl.listing_responses, load_previous_results(folder), site)
    return _build_dry_run_result(work, crawl, folder, site)


def resume(
    records: DataFrame,
    result_pages: DataFrame,
    folder: DataFolder,
    run_at: datetime,
    snapshot: FolderSnapshot | None = None,
) -> ResumedRun:
    """Resume interrupted runs from their sub-page ``records``, without repeating link discovery.

    A record is skipped if its competition is already collected or its source key is already saved,
    which covers links without a competition id. The job is therefore safe to interrupt and rerun.
    """
    join_keys = list(SOURCE_KEY)
    snapshot = snapshot or load_previous_results(folder)
    collected_ids = snapshot.ids_for(records, url="main_url")
    saved_keys = folder.read_keys(_SOURCE_FIELDS).dropna()
    matching_runs = (
        saved_keys.join(records, join_keys, "left_semi").select("run").distinct()
    )
    runs = [row["run"] for row in matching_runs.collect()]
    pending = listings.filter_uncollected(records, collected_ids, url="main_url")
    pending = materialize(pending.join(saved_keys, join_keys, "left_anti"), "waiting")
    outcomes = _parse_results(pending, result_pages)
    if not _select_complete_records(outcomes).isEmpty():
        _save_run(_select_complete_records(outcomes), folder, run_at)
        runs.append(run_name(RESULTS_PREFIX, run_at))
        snapshot.remember()
    saved_records = folder.read_records(runs, _SOURCE_FIELDS)
    return ResumedRun(
        saved_records.join(records, join_keys, "left_semi"),
        assembly.build_retry_backlog(outcomes),
    )


def _build_dry_run_result(
    work: WorkList, crawl: Crawl, folder: DataFolder, site: Site
) -> DryRunResult:
    subpage_records = build_subpage_records(
        work.new_links, crawl.competition_pages, site.base_url
    )
    subpage_records = materialize(subpage_records, "followed")
    outcomes = assembly.outcomes(
        subpage_records, crawl.result_pages, key=["fetch_id", "link_no"]
    )
    return DryRunResult(work, outcomes, folder.read_records([]))


def _parse_results(records: DataFrame, result_pages: DataFrame) -> DataFrame:
    outcomes = materialize(
        assembly.assemble(records, result_pages, SOURCE_KEY), "competitions"
    )
    report_skipped(
        assembly.build_retry_backlog(outcomes),
        "competitions",
        "main_url",
        col("reason"),
    )
    return outcomes


def _select_complete_records(outcomes: DataFrame) -> DataFrame:
    complete = outcomes.filter(col("outcome") == assembly.COLLECTED)
    return complete.select(*schemas.RECORD_COLUMNS, *SOURCE_KEY)


def _save_run(records: DataFrame, folder: DataFolder, run_at: datetime) -> DataFrame:
    """Save records in listing order, which breaks ties between duplicates in a merge."""
    name = run_name(RESULTS_PREFIX, run_at)
    folder.save_records(records.orderBy("record_id", "saved_at"), name)
    folder.save_index(records.select("url", *SOURCE_KEY), name)
    return folder.read_records([name])
