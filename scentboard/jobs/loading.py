"""Load the result files into the flat analysis table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from scentboard.jobs.reporting import log_skipped
from scentboard.operators.flatten import flatten
from scentboard.schemas import LOADED_SEARCH_SCHEMA
from scentboard.sources import result_files
from scentboard.sources.data_folder import DataFolder
from scentboard.sources.table import Table

# A search's position in the result files, which defines the load order.
LOAD_ORDER = ("file_name", "record_no", "set_no", "entry_no")

# Each partition is sorted by the sidebar's first three filter columns. That order does not help
# filters on dog, judges or breed, so those use Bloom filters to skip non-matching row groups.
SIDEBAR_ORDER = ("typ_av_sok", "klass", "typ")
BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#stamtavlenamn": "true",
    "parquet.bloom.filter.enabled#domare": "true",
    "parquet.bloom.filter.enabled#hundras": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


@dataclass(frozen=True)
class LoadResult:
    """The flat table as written, and the result files that could not be read."""

    searches: DataFrame
    unreadable_files: DataFrame


def get_searches_table(spark: SparkSession, table_dir: str) -> Table:
    """Return the flat table that ``load_searches`` writes to ``table_dir``."""
    return Table(spark, table_dir, LOADED_SEARCH_SCHEMA, options=BLOOM_FILTER_OPTIONS)


def extract_searches(parsed_files: DataFrame) -> DataFrame:
    """Flatten the output of ``result_files.parse_records`` to one row per dog and search."""
    return flatten(
        result_files.explode_records(parsed_files), keep=["file_name", "record_no"]
    )


def load_searches(folder: DataFolder, table_dir: str) -> LoadResult:
    """Overwrite the flat table with the searches from all readable result files, in one pass.

    Rows are sorted within each partition so that the dashboard's filters can skip most of the data.
    """
    files = folder.parsed_results()
    skipped_metrics = Observation()
    name_if_unreadable = when(col("records").isNull(), col("file_name"))
    observed_files = files.observe(
        skipped_metrics,
        count(name_if_unreadable).alias("count"),
        F.min(name_if_unreadable).alias("example"),
    )
    table = get_searches_table(folder.spark, table_dir)
    table.replace(extract_searches(observed_files).sortWithinPartitions(*SIDEBAR_ORDER))
    log_skipped("result files", "unreadable", **skipped_metrics.get)
    return LoadResult(table.read(), result_files.unreadable(files))
