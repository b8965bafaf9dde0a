"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from scentboard.schemas import RESULT_SETS_SCHEMA, TABLE_SCHEMAS, result_sets
from scentboard.sources import filesystem

# Maximum number of files per micro-batch when a stream processes a backlog.
FILES_PER_BATCH = 10_000


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    return spark.createDataFrame([], schema).limit(0)


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table with its predefined schema. Raise if its write is uncommitted."""
    return _read_parquet(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name])


def _read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(filesystem.resolve_read_path(spark, path))


def read_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the flat ``participants`` table, which has one row per dog and search."""
    return read_table(spark, tables_dir, "participants")


def read_archive_fields(
    spark: SparkSession, tables_dir: str, *entry_fields: str
) -> DataFrame:
    """Read the ``competitions`` table with only the given fields of its entries.

    Spark does not prune columns through two levels of arrays, so the schema is pruned explicitly.
    """
    schema = TABLE_SCHEMAS["competitions"].replace(
        RESULT_SETS_SCHEMA, result_sets(entry_fields)
    )
    return _read_parquet(spark, table_path(tables_dir, "competitions"), schema)


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table's existing and newly added files as a stream."""
    parent, _, basename = filesystem.resolve_read_path(
        spark, table_path(tables_dir, name)
    ).rpartition("/")
    # A file stream rejects the path of a single file, but accepts a glob that matches one.
    pattern = f"{parent}/{{{basename}}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a stored table with fewer partitions than cores, for expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
