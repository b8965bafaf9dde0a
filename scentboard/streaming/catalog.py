"""Registry of the named streaming jobs and their input tables."""

from functools import partial

from pyspark.sql import SparkSession

from scentboard.sources import result_files
from scentboard.sources.inputs import read_table, stream_table
from scentboard.streaming import crawl, results
from scentboard.streaming.live_table import LiveTable

STREAMS = (
    "searches",
    "standings",
    "crawl-queue",
    "current-pages",
    "readiness",
    "fetch-health",
)

# Maps each kind of crawled page to its fetch log table.
FETCH_LOGS = {
    "listing": "listing_responses",
    "competition": "competition_pages",
    "result": "result_pages",
}


def start_stream(
    spark: SparkSession,
    name: str,
    tables_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> LiveTable:
    """Start or resume one of ``STREAMS``, storing its table and checkpoint in ``output_dir``."""
    read_stream = partial(stream_table, spark, tables_dir)
    read_static = partial(read_table, spark, tables_dir)
    match name:
        case "searches":
            return results.ingest_result_files(
                read_stream("result_files"), output_dir, interval
            )
        case "standings":
            return results.start_dog_standings_stream(
                read_stream("participants"), output_dir, interval
            )
        case "crawl-queue":
            collected_ids = result_files.get_collected_ids(
                result_files.parse_urls(read_static("result_files"))
            )
            responses = read_stream("listing_responses")
            return crawl.start_crawl_queue_stream(
                responses, collected_ids, output_dir, interval=interval
            )
        case "current-pages":
            return crawl.start_current_pages_stream(
                read_stream("result_pages"), output_dir, interval
            )
        case "readiness":
            records = read_static("subpage_records")
            return crawl.start_readiness_stream(
                read_stream("result_pages"), records, output_dir, interval
            )
        case "fetch-health":
            fetches_by_kind = {
                kind: read_stream(table_name) for kind, table_name in FETCH_LOGS.items()
            }
            return crawl.start_fetch_health_stream(
                fetches_by_kind, output_dir, interval
            )
    raise ValueError(f"unknown stream {name!r}; choose one of {', '.join(STREAMS)}")
