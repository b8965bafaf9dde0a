"""Streaming jobs that update the analysis tables as results arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from scentboard.functions.means import mean_from_partial_aggregates
from scentboard.jobs.loading import extract_searches, get_searches_table
from scentboard.jobs.reporting import report_unreadable
from scentboard.operators.rankings import MIN_RANKED_SEARCHES
from scentboard.schemas import LOADED_SEARCH_SCHEMA, SEARCH_DEDUP_KEY
from scentboard.sources import result_files
from scentboard.sources.data_folder import DataFolder
from scentboard.sources.scratch import materialize
from scentboard.sources.table import Table
from scentboard.streaming.live_table import (
    LiveTable,
    deduplicate_stream,
    start_table_stream,
    start,
)


def ingest_result_files(
    files: DataFrame, output_dir: str, interval: str | None = None
) -> LiveTable:
    """Append the searches in each incoming result file to the table ``<output_dir>/searches``.

    Unreadable files are written with their raw text to ``<output_dir>/quarantine``. Both outputs
    are file sinks with their own commit logs, so neither needs state or a shuffle.
    """
    outputs = {
        "searches": extract_searches(result_files.parse_records(files)),
        "quarantine": result_files.unreadable_files(files),
    }
    queries = [
        start(
            df.writeStream.format("parquet").option("path", f"{output_dir}/{name}"),
            f"{output_dir}/checkpoints/{name}",
            interval,
        )
        for name, df in outputs.items()
    ]
    reader = files.sparkSession.read.schema(LOADED_SEARCH_SCHEMA)
    return LiveTable(queries, lambda: reader.parquet(f"{output_dir}/searches"))


def ingest_data_folder(
    folder: DataFolder, table_dir: str, interval: str | None = None
) -> LiveTable:
    """Append the searches from each new run or file in a data folder to the flat table.

    A run is ingested in full, and only once it is complete. The rows match ``load_searches``, so
    the dashboard can read the table at any time. Unreadable files are reported.
    """

    def load_new_searches(batch_df: DataFrame) -> DataFrame:
        source_names = {name for (name,) in batch_df.collect()}
        sources = [source for source in folder.sources() if source.name in source_names]
        parsed_df = materialize(folder.parse(sources), "arrivals")
        report_unreadable(result_files.unreadable(parsed_df))
        return extract_searches(parsed_df)

    table = get_searches_table(folder.spark, table_dir)
    return start_table_stream(folder.arrivals(), table, interval, load_new_searches)


def summarize_ingested_files(searches: DataFrame) -> DataFrame:
    """Aggregate search counts, points and distinct dogs per source file and search type."""
    return searches.groupBy("file_name", "typ_av_sok").agg(
        count("*").alias("searches"),
        count("poang").alias("scored"),
        coalesce(F.sum("poang"), lit(0)).alias("total_points"),
        count_distinct("stamtavlenamn").alias("dogs"),
    )


def start_dog_standings_stream(
    searches: DataFrame, table_dir: str, interval: str | None = None
) -> LiveTable:
    """Maintain standings per dog and search type, counting duplicate searches once."""
    key_columns = ["stamtavlenamn", "typ_av_sok"]
    schema = (
        "stamtavlenamn string, typ_av_sok string, searches bigint, scored bigint, points double, "
        "avg_points double, best_seconds double, qualified boolean"
    )
    # Deduplication state never expires, so store a digest in place of most columns.
    digest = unhex(sha2(to_json(struct(*SEARCH_DEDUP_KEY)), 256)).alias("digest")
    search_metrics = deduplicate_stream(
        searches.select(digest, *key_columns, "poang", "tid")
    ).select(
        *key_columns,
        lit(1).alias("searches"),
        col("poang").isNotNull().cast("int").alias("scored"),
        col("poang").cast("double").alias("points"),
        when(col("tid") > 0, col("tid")).alias("best_seconds"),
    )

    def aggregate_standings(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_columns).agg(
            *[F.sum(name).alias(name) for name in ("searches", "scored", "points")],
            mean_from_partial_aggregates().alias("avg_points"),
            F.min("best_seconds").alias("best_seconds"),
            (F.sum("scored") >= MIN_RANKED_SEARCHES).alias("qualified"),
        )

    table = Table(
        searches.sparkSession, table_dir, schema, key_columns, aggregate_standings
    )
    return start_table_stream(search_metrics, table, interval)
