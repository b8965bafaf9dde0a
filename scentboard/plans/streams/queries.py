"""Each query starts a streaming job, processes all available input and returns its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from scentboard.operators.fetches import is_successful_fetch
from scentboard.sources.scratch import new_work_folder
from scentboard.streaming import results
from scentboard.streaming.catalog import start_stream


def _run_stream_to_completion(
    spark: SparkSession, tables_dir: str, name: str
) -> DataFrame:
    return start_stream(spark, name, tables_dir, new_work_folder(spark, name)).finish()


def stream_ingest_result_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append incoming result files to the flat table and summarize the rows added per file."""
    return results.summarize_ingested_files(
        _run_stream_to_completion(spark, tables_dir, "searches")
    )


def stream_dog_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain dog standings per search type, ignoring duplicate competitions."""
    return _run_stream_to_completion(spark, tables_dir, "standings").drop("points")


def stream_new_competitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain a deduplicated queue of competitions to crawl as listing responses arrive."""
    return _run_stream_to_completion(spark, tables_dir, "crawl-queue").drop(
        "fetch_id", "link_no"
    )


def stream_current_result_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the current version of each result page, handling out-of-order fetches."""
    return _run_stream_to_completion(spark, tables_dir, "current-pages").select(
        "url",
        "fetch_id",
        "fetched_at",
        "http_status",
        is_successful_fetch().alias("good"),
        octet_length("html").cast("bigint").alias("html_bytes"),
    )


def stream_competition_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report when each pending competition had all its result pages and was ready to parse."""
    return _run_stream_to_completion(spark, tables_dir, "readiness")


def stream_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate crawl request volume and failures by hour and page type."""
    return _run_stream_to_completion(spark, tables_dir, "fetch-health")
