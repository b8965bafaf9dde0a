"""Queries for individual collection steps and end-to-end collection runs."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scentboard.jobs import collection, salvage
from scentboard.jobs.collection import Crawl
from scentboard.operators import (
    assembly,
    coverage,
    listings,
    pace,
    result_pages,
    subpages,
)
from scentboard.operators.flatten import explode_entries
from scentboard.operators.listings import Site
from scentboard.operators.outages import detect_outages
from scentboard.plans.work_folder import create_data_folder
from scentboard.schemas import DETAIL_COLUMNS, result_sets
from scentboard.sources import result_files
from scentboard.sources.data_folder import DataFolder
from scentboard.sources.inputs import read_archive_fields, read_table
from scentboard.sources.ledger import snapshot_folder

SITE = Site()


def _read_records_and_pages(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, tables_dir, name)
        for name in ("subpage_records", "result_pages")
    ]


def listing_response_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unwrap each listing response, or report why it has no markup, to show gaps in discovery."""
    responses = listings.deduplicate_responses(
        read_table(spark, tables_dir, "listing_responses")
    )
    return listings.unwrap_responses(responses).drop("fetched_at")


def listing_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each listing's outage periods, their causes, and whether it has recovered."""
    return detect_outages(read_table(spark, tables_dir, "listing_responses"), SITE)


def discover_competitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract all competition links from the listings of the configured years."""
    responses = read_table(spark, tables_dir, "listing_responses")
    return collection.discover_links(responses, SITE).links.drop("fetched_at")


def salvaged_listing_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find competitions that discovery misses because they appear only in corrupt responses."""
    links = salvage.find_salvageable_links(
        read_table(spark, tables_dir, "listing_responses"), SITE
    )
    return links.drop("fetched_at")


def find_new_competitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the next crawl's work list: listed competitions that no previous run has collected."""
    links = listings.extract_listed_links(
        read_table(spark, tables_dir, "listing_responses"), SITE
    )
    previous_results = result_files.parse_urls(
        read_table(spark, tables_dir, "result_files")
    )
    return listings.filter_uncollected(
        links, result_files.get_collected_ids(previous_results)
    ).select(
        "fetch_id", "link_no", "comp_id", "url", "link_text", "list_year", "list_type"
    )


def subpage_buttons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract result page links from the buttons on each competition page."""
    pages = read_table(spark, tables_dir, "competition_pages")
    return subpages.extract_subpage_buttons(pages, SITE.base_url)


def extract_subpage_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save each new competition's sub-pages; a competition with none is returned as page 0."""
    crawl = Crawl.from_tables(spark, tables_dir)
    folder = create_data_folder(spark, tables_dir)
    work_list = collection.build_work_list(
        crawl.listing_responses, collection.load_previous_results(folder), SITE
    )
    subpage_records = subpages.build_subpage_records(
        work_list.new_links, crawl.competition_pages, SITE.base_url
    )
    saved = collection.save_subpage_records(
        subpage_records, folder, datetime.now(timezone.utc)
    )

    link_keys = ["fetch_id", "link_no"]
    listing_columns = ["main_url", "original_text", "list_year", "list_type", "failed"]
    records = saved.withColumn("failed", col("fetch_error").isNotNull())
    exploded = subpages.explode_subpages(
        records, [*link_keys, *listing_columns], keep_empty=True
    ).fillna({"page_no": 0})
    return exploded.select(
        *link_keys,
        "page_no",
        *listing_columns,
        "url",
        "page_type",
        "button_id",
        "onclick",
    )


def listing_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse date, place, type, class, organiser and coordinator from each link's text."""
    records = read_table(spark, tables_dir, "subpage_records")
    return subpages.with_details(records).select("record_id", *DETAIL_COLUMNS)


def tem_search_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive each page's search type in a single-element competition from the total page."""
    return assembly.derive_single_element_search_types(
        *_read_records_and_pages(spark, tables_dir)
    )


def tsm_search_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive each page's search type in an all-elements competition from the page's button."""
    return assembly.derive_all_elements_search_types(
        read_table(spark, tables_dir, "subpage_records")
    )


def total_page_judges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the judge panel from each total page."""
    return result_pages.total_page_judges(*_read_records_and_pages(spark, tables_dir))


def search_page_judges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the judge from each single-search page."""
    return result_pages.extract_search_page_judges(
        *_read_records_and_pages(spark, tables_dir)
    )


def unreadable_judge_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find pages whose judge text yields no name, to detect layouts the parser does not support."""
    return result_pages.find_unparsable_judges(
        *_read_records_and_pages(spark, tables_dir)
    )


def page_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each result page's entries: placement, points, faults, time, handler and dog."""
    return result_pages.extract_page_entries(
        read_table(spark, tables_dir, "result_pages")
    )


def result_page_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find results that the site changed between the first and last successful fetch of a page."""
    return result_pages.detect_corrections(
        read_table(spark, tables_dir, "result_pages")
    )


def competition_parse_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each pending competition can be collected; one failed page excludes it."""
    outcomes = assembly.outcomes(
        *_read_records_and_pages(spark, tables_dir), key=["record_id"]
    )
    return outcomes.select(
        "record_id", "outcome", "subpages", "failed_pages", "result_sets"
    )


def collect_new_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the collector from listings to saved records, and return the saved entries."""
    crawl = Crawl.from_tables(spark, tables_dir)
    folder = create_data_folder(spark, tables_dir)
    run = collection.collect(crawl, folder, datetime.now(timezone.utc), SITE)
    return explode_entries(run.records, ["url", *DETAIL_COLUMNS], keep_empty=True)


def resume_stopped_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume interrupted runs from their sub-page records, and return the saved entries."""
    folder = create_data_folder(spark, tables_dir)
    now = datetime.now(timezone.utc)
    run = collection.resume(*_read_records_and_pages(spark, tables_dir), folder, now)
    return explode_entries(
        run.records, ["record_id", "url", *DETAIL_COLUMNS], keep_empty=True
    )


def collection_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the collector and report its listed, new, followed and saved counts."""
    crawl = Crawl.from_tables(spark, tables_dir)
    folder = create_data_folder(spark, tables_dir)
    return collection.collect(crawl, folder, datetime.now(timezone.utc), SITE).summary


def collection_retry_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the links that a run leaves uncollected, with the reason; the next run retries them."""
    crawl = Crawl.from_tables(spark, tables_dir)
    folder = create_data_folder(spark, tables_dir)
    return collection.run_dry_collection(crawl, folder, SITE).backlog


def next_run_work_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the collector and return the links that are still new according to the next run's ledger."""
    crawl = Crawl.from_tables(spark, tables_dir)
    folder = create_data_folder(spark, tables_dir)
    collection.collect(crawl, folder, datetime.now(timezone.utc), SITE)
    snapshot_folder(DataFolder(spark, folder.path)).remember()
    work_list = collection.build_work_list(
        crawl.listing_responses, snapshot_folder(folder), SITE
    )
    return work_list.new_links.select("fetch_id", "link_no", "comp_id", "url")


def collection_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each known competition's pipeline stage, from listing to archive, to show gaps."""
    # Entries are only counted, so reading one field of each is enough.
    schema = f"url string, resultat {result_sets(['placement'])}"
    files = result_files.parse_records(
        read_table(spark, tables_dir, "result_files"), schema
    )
    return coverage.compute_collection_coverage(
        listings.extract_listed_links(
            read_table(spark, tables_dir, "listing_responses"), SITE
        ),
        read_table(spark, tables_dir, "subpage_records"),
        result_files.explode_records(files),
        read_archive_fields(spark, tables_dir, "placement"),
    )


def crawl_pace_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify the crawls in the fetch logs and report how well each respected the request delays."""
    return pace.pace_audit(Crawl.from_tables(spark, tables_dir).by_page_kind())
