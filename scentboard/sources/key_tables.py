"""Key tables, bucketed so that joining with them shuffles only the other side.

Spark stores bucketing metadata in the catalog. The folder is registered there as a uniquely named
external table, only for as long as it takes to write it or to plan a read.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from scentboard.sources import filesystem

KEYS_PER_BUCKET = 2_000_000


def choose_bucket_count(spark: SparkSession, keys: int) -> int:
    """Return the bucket count for a given number of keys.

    Spark ignores bucketing if there are fewer buckets than shuffle partitions.
    """
    return max(
        keys // KEYS_PER_BUCKET, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def write_keys(keys: DataFrame, folder: str, buckets: int) -> None:
    """Write the distinct non-null values of a single string column to a new folder."""
    (column,) = keys.columns
    distinct_df = keys.dropna().distinct().repartition(buckets, column)
    writer = (
        distinct_df.write.format("parquet").bucketBy(buckets, column).sortBy(column)
    )
    # Spark lists the folder after writing it, and would otherwise treat its path as a glob.
    path_options = {
        "path": filesystem.qualified(keys.sparkSession, folder),
        "__globPaths__": "false",
    }
    with _temp_table_name(keys.sparkSession) as table_name:
        writer.options(**path_options).saveAsTable(table_name)


def read_keys(spark: SparkSession, folder: str, column: str, buckets: int) -> DataFrame:
    """Read keys saved by ``write_keys``. The column and bucket count must match the write."""
    location = filesystem.literal(filesystem.qualified(spark, folder))
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({column} string) USING parquet "
            f"CLUSTERED BY ({column}) INTO {buckets} BUCKETS LOCATION '{escaped_location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"scentboard_keys_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
